"""The selection jobs stated in SQL over the raw tables."""

from wellplex.plans.manifest_sql import TREATED_WELLS

_PARSED = """
s AS (SELECT spec_id, body, CASE WHEN json_valid(body) THEN json_type(body) END AS jt FROM sample_specs),
st AS (
  SELECT spec_id, body,
    CASE WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN json_type(body, '$.samples') IS DISTINCT FROM 'ARRAY' THEN 'no_samples'
         WHEN EXISTS (SELECT 1 FROM json_each(body, '$.samples') e WHERE e.type <> 'OBJECT') THEN 'bad_filter'
    END AS reason
  FROM s),
f AS (
  SELECT st.spec_id, CAST(e.key AS INTEGER) AS filter_pos, e.value AS fv
  FROM st LEFT JOIN LATERAL json_each(st.body, '$.samples') e ON true WHERE st.reason IS NULL),
parsed AS (
  SELECT f.spec_id, 'accepted' AS status, CAST(NULL AS VARCHAR) AS reason, f.filter_pos,
         e.key AS "column", CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS value
  FROM f LEFT JOIN LATERAL json_each(f.fv) e ON true
  UNION ALL
  SELECT spec_id, 'rejected', reason, NULL, NULL, NULL FROM st WHERE reason IS NOT NULL)
"""

READ_SELECTION_SQL = "WITH " + _PARSED + "SELECT * FROM parsed"

READ_SELECTION_QUARANTINED_SQL = READ_SELECTION_SQL

_RESOLVED = "WITH " + _PARSED + "," + TREATED_WELLS + """,
vals AS (
  SELECT DISTINCT col, val FROM (
    SELECT 'Metadata_Source' AS col, Metadata_Source AS val FROM wells UNION ALL
    SELECT 'Metadata_Plate', Metadata_Plate FROM wells UNION ALL
    SELECT 'Metadata_Batch', Metadata_Batch FROM wells UNION ALL
    SELECT 'Metadata_PlateType', Metadata_PlateType FROM wells UNION ALL
    SELECT 'Metadata_Well', Metadata_Well FROM wells UNION ALL
    SELECT 'Metadata_JCP2022', Metadata_JCP2022 FROM wells UNION ALL
    SELECT 'Metadata_InChIKey', Metadata_InChIKey FROM wells UNION ALL
    SELECT 'Metadata_InChI', Metadata_InChI FROM wells) WHERE val IS NOT NULL),
resolved AS (
  SELECT p.spec_id, p.filter_pos, p."column", p.value,
    CASE WHEN p."column" IS NULL THEN 'empty_filter'
         WHEN p."column" NOT IN ('Metadata_Source', 'Metadata_Plate', 'Metadata_Batch', 'Metadata_PlateType',
              'Metadata_Well', 'Metadata_JCP2022', 'Metadata_InChIKey', 'Metadata_InChI') THEN 'unknown_column'
         WHEN p.value IS NULL OR NOT EXISTS (SELECT 1 FROM vals WHERE vals.col = p."column" AND vals.val = p.value)
           THEN 'no_match'
         ELSE 'applied' END AS outcome
  FROM parsed p WHERE p.status = 'accepted' AND p.filter_pos IS NOT NULL),
bad AS (SELECT DISTINCT spec_id FROM resolved GROUP BY spec_id, filter_pos HAVING count(*) FILTER (WHERE outcome = 'applied') = 0),
acc AS (SELECT DISTINCT spec_id FROM parsed WHERE status = 'accepted' AND spec_id NOT IN (SELECT spec_id FROM bad)),
empty_specs AS (SELECT spec_id FROM acc WHERE spec_id NOT IN (SELECT spec_id FROM parsed WHERE filter_pos IS NOT NULL)),
applied AS (SELECT * FROM resolved WHERE outcome = 'applied' AND spec_id IN (SELECT spec_id FROM acc)),
napplied AS (SELECT spec_id, filter_pos, count(*) AS n FROM applied GROUP BY ALL),
hits AS (
  SELECT a.spec_id, a.filter_pos, w.Metadata_Source, w.Metadata_Plate, w.Metadata_Well, count(*) AS n
  FROM applied a JOIN wells w ON
    (a."column" = 'Metadata_Source' AND w.Metadata_Source = a.value) OR
    (a."column" = 'Metadata_Plate' AND w.Metadata_Plate = a.value) OR
    (a."column" = 'Metadata_Batch' AND w.Metadata_Batch = a.value) OR
    (a."column" = 'Metadata_PlateType' AND w.Metadata_PlateType = a.value) OR
    (a."column" = 'Metadata_Well' AND w.Metadata_Well = a.value) OR
    (a."column" = 'Metadata_JCP2022' AND w.Metadata_JCP2022 = a.value) OR
    (a."column" = 'Metadata_InChIKey' AND w.Metadata_InChIKey = a.value) OR
    (a."column" = 'Metadata_InChI' AND w.Metadata_InChI = a.value)
  GROUP BY ALL),
chosen_keys AS (
  SELECT DISTINCT h.spec_id, h.Metadata_Source, h.Metadata_Plate, h.Metadata_Well
  FROM hits h JOIN napplied n ON h.spec_id = n.spec_id AND h.filter_pos = n.filter_pos AND h.n = n.n
  UNION
  SELECT e.spec_id, w.Metadata_Source, w.Metadata_Plate, w.Metadata_Well FROM empty_specs e, wells w),
chosen AS (
  SELECT k.spec_id, w.* FROM chosen_keys k JOIN wells w USING (Metadata_Source, Metadata_Plate, Metadata_Well))
"""

RESOLVE_PREDICATES_SQL = _RESOLVED + "SELECT * FROM resolved"

APPLY_SELECTION_SQL = _RESOLVED + """
SELECT spec_id, Metadata_Source, Metadata_Batch, Metadata_Plate, Metadata_Well FROM chosen
"""

_SELECTION_MANIFEST = _RESOLVED + """,
ld AS (SELECT DISTINCT * FROM load_data),
sites AS (
  SELECT c.spec_id, ld.*, c.Metadata_PlateType, c.Metadata_InChIKey, c.Metadata_InChI
  FROM chosen c JOIN ld ON c.Metadata_Source = ld.Metadata_Source AND c.Metadata_Batch = ld.Metadata_Batch
                    AND c.Metadata_Plate = ld.Metadata_Plate AND c.Metadata_Well = ld.Metadata_Well),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY spec_id, Metadata_Source
            ORDER BY Metadata_Batch, Metadata_Plate, Metadata_Well,
                     TRY_CAST(Metadata_Site AS BIGINT) NULLS FIRST, Metadata_Site) - 1 AS position
  FROM sites),
sm AS (
  SELECT spec_id,
       Metadata_Source || '__' || Metadata_Batch || '__' || Metadata_Plate || '__' || Metadata_Well || '__' || Metadata_Site AS id,
       Metadata_Source || '_snakemake_batch_' || CAST(position // 250 AS VARCHAR) AS snakemake_batch,
       Metadata_Source, Metadata_PlateType, Metadata_InChIKey, Metadata_InChI,
       PathName_OrigAGP || FileName_OrigAGP AS s3_OrigAGP,
       PathName_OrigDNA || FileName_OrigDNA AS s3_OrigDNA,
       PathName_OrigER || FileName_OrigER AS s3_OrigER,
       PathName_OrigMito || FileName_OrigMito AS s3_OrigMito,
       PathName_OrigRNA || FileName_OrigRNA AS s3_OrigRNA
  FROM ranked)
"""

SELECTION_TO_MANIFEST_SQL = _SELECTION_MANIFEST + "SELECT * FROM sm"

SELECTION_SIZE_ESTIMATE_SQL = _SELECTION_MANIFEST + """,
urls AS (
  SELECT spec_id, u AS url FROM sm, unnest([s3_OrigAGP, s3_OrigDNA, s3_OrigER, s3_OrigMito, s3_OrigRNA]) t(u)),
found AS (SELECT urls.spec_id, o.size FROM urls LEFT JOIN image_objects o ON urls.url = o.url),
img AS (SELECT spec_id, count(size) AS n_images, count(*) FILTER (WHERE size IS NULL) AS n_missing,
               sum(size) AS n_bytes FROM found GROUP BY spec_id),
sz AS (SELECT spec_id, count(*) AS n_sites, count(DISTINCT snakemake_batch) AS n_work_batches FROM sm GROUP BY spec_id)
SELECT acc.spec_id, coalesce(n_sites, 0) AS n_sites, coalesce(n_work_batches, 0) AS n_work_batches,
       coalesce(n_images, 0) AS n_images, coalesce(n_missing, 0) AS n_missing,
       CAST(coalesce(n_bytes, 0) AS BIGINT) AS n_bytes
FROM acc LEFT JOIN sz USING (spec_id) LEFT JOIN img USING (spec_id)
"""
