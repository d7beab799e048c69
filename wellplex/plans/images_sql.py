"""The image jobs stated in SQL over the raw tables."""

from wellplex.plans.manifest_sql import MANIFEST_SITES

_CHANNEL_ROWS = """,
cr AS (
  SELECT id, 'AGP' AS channel, s3_OrigAGP AS url FROM ms UNION ALL
  SELECT id, 'DNA', s3_OrigDNA FROM ms UNION ALL
  SELECT id, 'ER', s3_OrigER FROM ms UNION ALL
  SELECT id, 'Mito', s3_OrigMito FROM ms UNION ALL
  SELECT id, 'RNA', s3_OrigRNA FROM ms)
"""

FETCH_OBJECTS_SQL = MANIFEST_SITES + _CHANNEL_ROWS + """
SELECT w.url,
  CASE WHEN o.url IS NULL THEN 'not_found' WHEN octet_length(o.content) = 0 THEN 'empty_body' ELSE 'ok' END AS status,
  CAST(octet_length(o.content) AS BIGINT) AS n_bytes,
  CASE WHEN octet_length(o.content) > 0 THEN o.content END AS content
FROM (SELECT DISTINCT url FROM cr WHERE url IS NOT NULL) w LEFT JOIN image_objects o ON w.url = o.url
"""

MISSING_OBJECTS_SQL = MANIFEST_SITES + _CHANNEL_ROWS + """
SELECT id, channel, url FROM cr WHERE url IS NULL OR url NOT IN (SELECT url FROM image_objects)
"""

IMAGE_STORE_AUDIT_SQL = """
WITH u AS (
  SELECT PathName_OrigAGP AS p, FileName_OrigAGP AS f FROM load_data UNION ALL
  SELECT PathName_OrigDNA, FileName_OrigDNA FROM load_data UNION ALL
  SELECT PathName_OrigER, FileName_OrigER FROM load_data UNION ALL
  SELECT PathName_OrigMito, FileName_OrigMito FROM load_data UNION ALL
  SELECT PathName_OrigRNA, FileName_OrigRNA FROM load_data),
n AS (SELECT p || f AS plain, p || CASE WHEN ends_with(p, '/') THEN '' ELSE '/' END || f AS repaired
      FROM u WHERE p IS NOT NULL AND f IS NOT NULL)
SELECT url, CAST(octet_length(content) AS BIGINT) AS n_bytes, size, octet_length(content) < size AS short,
  url IN (SELECT plain FROM n) AS named_plain, url IN (SELECT repaired FROM n) AS named_repaired
FROM image_objects
"""

BUCKET_KEY_SQL = """
WITH p AS (SELECT url, list_filter(regexp_split_to_array(url, '/+'), lambda x: x <> '') AS parts FROM image_objects)
SELECT url, parts[2] AS bucket, CASE WHEN len(parts) >= 2 THEN array_to_string(parts[3:], '/') END AS key FROM p
"""

PLATE_QC_SUMMARY_SQL = MANIFEST_SITES + _CHANNEL_ROWS + """,
pl AS (SELECT DISTINCT Metadata_Source, Metadata_Batch, Metadata_Plate FROM plate),
wl AS (SELECT Metadata_Source, Metadata_Plate, count(DISTINCT Metadata_Well) AS n FROM well GROUP BY ALL),
mc AS (SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, count(DISTINCT Metadata_Well) AS t, count(*) AS m
       FROM ms GROUP BY ALL),
found AS (SELECT cr.id, count(o.url) AS f FROM cr LEFT JOIN (SELECT url FROM image_objects WHERE octet_length(content) > 0) o
          ON cr.url = o.url GROUP BY cr.id),
cc AS (SELECT ms.Metadata_Source, ms.Metadata_Batch, ms.Metadata_Plate, count(*) FILTER (WHERE f = 5) AS c
       FROM ms JOIN found USING (id) GROUP BY ALL),
lds AS (SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, count(DISTINCT (Metadata_Well, Metadata_Site)) AS s
       FROM load_data GROUP BY ALL),
ce AS (SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, count(DISTINCT (id, cell_id)) AS n FROM cell_crops GROUP BY ALL)
SELECT pl.Metadata_Source, pl.Metadata_Batch, pl.Metadata_Plate, coalesce(wl.n, 0) AS n_wells,
  coalesce(mc.t, 0) AS n_treated, coalesce(lds.s, 0) AS n_sites, coalesce(mc.m, 0) AS n_manifest,
  coalesce(cc.c, 0) AS n_complete, coalesce(ce.n, 0) AS n_cells
FROM pl LEFT JOIN wl USING (Metadata_Source, Metadata_Plate)
LEFT JOIN mc USING (Metadata_Source, Metadata_Batch, Metadata_Plate)
LEFT JOIN lds USING (Metadata_Source, Metadata_Batch, Metadata_Plate)
LEFT JOIN cc USING (Metadata_Source, Metadata_Batch, Metadata_Plate)
LEFT JOIN ce USING (Metadata_Source, Metadata_Batch, Metadata_Plate)
"""
