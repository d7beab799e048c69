"""The metadata jobs stated in SQL over the raw tables."""

_PLATE_WELLS = """
p AS (SELECT DISTINCT Metadata_Source, Metadata_Plate, Metadata_Batch FROM plate),
w AS (SELECT DISTINCT Metadata_Source, Metadata_Plate, Metadata_Well, Metadata_JCP2022 FROM well),
pw AS (SELECT w.*, p.Metadata_Batch FROM w JOIN p
       ON w.Metadata_Source = p.Metadata_Source AND w.Metadata_Plate = p.Metadata_Plate)
"""

WELLS_PER_PLATE_SQL = "WITH " + _PLATE_WELLS + """
SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, count(DISTINCT Metadata_Well) AS n_wells
FROM pw GROUP BY ALL
"""

_QUOTA = "WITH " + _PLATE_WELLS + """,
n AS (SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, count(DISTINCT Metadata_Well) AS n_wells
      FROM pw GROUP BY ALL HAVING count(DISTINCT Metadata_Well) > 250),
q AS (SELECT 150000 // nullif(count(DISTINCT Metadata_Source), 0) AS quota FROM n),
r AS (SELECT n.*, q.quota, sum(n_wells) OVER (PARTITION BY Metadata_Source ORDER BY Metadata_Batch, Metadata_Plate
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM n, q),
kept AS (SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, n_wells, CAST(quota AS BIGINT) AS quota
         FROM r WHERE prior IS NULL OR prior < quota)
"""

DESIGN_QUOTA_SAMPLE_SQL = _QUOTA + "SELECT * FROM kept"

SAMPLED_WELLS_PER_SOURCE_SQL = _QUOTA + """
SELECT Metadata_Source, count(*) AS n_plates, CAST(sum(n_wells) AS BIGINT) AS wells, max(quota) AS quota,
       sum(n_wells) >= max(quota) AS reached
FROM kept GROUP BY Metadata_Source
"""

DROPPED_WELLS_SQL = "WITH " + _PLATE_WELLS + """,
d AS (
  SELECT Metadata_Source, Metadata_Batch, Metadata_Plate,
    CASE WHEN Metadata_JCP2022 IS NULL THEN 'null_id'
         WHEN Metadata_JCP2022 IN (SELECT Metadata_JCP2022 FROM compound) THEN NULL
         WHEN Metadata_JCP2022 IN (SELECT Metadata_JCP2022 FROM orf) THEN 'orf'
         ELSE 'unknown' END AS reason
  FROM pw)
SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, reason, count(*) AS n_wells
FROM d WHERE reason IS NOT NULL GROUP BY ALL
"""


def _health(name: str, keys: str, null_pred: str) -> str:
    return f"""
SELECT '{name}' AS table_name, CAST(sum(rows_) AS BIGINT) AS n_rows, CAST(sum(variants) AS BIGINT) AS n_distinct,
       CAST(coalesce(sum(null_rows), 0) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE variants >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT {keys}, count(*) AS variants, sum(c) AS rows_, sum(CASE WHEN {null_pred} THEN c ELSE 0 END) AS null_rows
      FROM (SELECT *, count(*) AS c FROM {name} GROUP BY ALL) GROUP BY {keys})
"""


SCAN_DIMENSIONS_SQL = " UNION ALL ".join(
    [
        _health("plate", "Metadata_Source, Metadata_Plate", "Metadata_Source IS NULL OR Metadata_Plate IS NULL"),
        _health("well", "Metadata_Source, Metadata_Plate, Metadata_Well",
                "Metadata_Source IS NULL OR Metadata_Plate IS NULL OR Metadata_Well IS NULL"),
        _health("compound", "Metadata_JCP2022", "Metadata_JCP2022 IS NULL"),
        _health("orf", "Metadata_JCP2022", "Metadata_JCP2022 IS NULL"),
    ]
)

LOAD_DATA_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM load_data GROUP BY ALL),
k AS (SELECT DISTINCT Metadata_Source, Metadata_Plate, Metadata_Well FROM well),
f AS (
  SELECT d.*, k.Metadata_Well IS NULL AS orphan,
    FileName_OrigAGP IS NULL OR FileName_OrigDNA IS NULL OR FileName_OrigER IS NULL OR FileName_OrigMito IS NULL
      OR FileName_OrigRNA IS NULL AS null_file,
    coalesce(NOT ends_with(PathName_OrigAGP, '/'), false) OR coalesce(NOT ends_with(PathName_OrigDNA, '/'), false)
      OR coalesce(NOT ends_with(PathName_OrigER, '/'), false) OR coalesce(NOT ends_with(PathName_OrigMito, '/'), false)
      OR coalesce(NOT ends_with(PathName_OrigRNA, '/'), false) AS no_slash
  FROM d LEFT JOIN k ON d.Metadata_Source = k.Metadata_Source AND d.Metadata_Plate = k.Metadata_Plate
                    AND d.Metadata_Well = k.Metadata_Well),
pl AS (SELECT DISTINCT Metadata_Source, Metadata_Plate, Metadata_Batch FROM plate)
SELECT f.Metadata_Source, f.Metadata_Batch, f.Metadata_Plate,
       CAST(sum(c) AS BIGINT) AS n_rows,
       count(DISTINCT (Metadata_Well, Metadata_Site)) AS n_sites,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE null_file) AS null_file_rows,
       count(*) FILTER (WHERE no_slash) AS no_slash_rows,
       count(DISTINCT (Metadata_Well, Metadata_Site)) FILTER (WHERE orphan) AS orphan_sites,
       bool_or(pl.Metadata_Plate IS NOT NULL) AS in_plate
FROM f LEFT JOIN pl ON f.Metadata_Source = pl.Metadata_Source AND f.Metadata_Plate = pl.Metadata_Plate
                   AND f.Metadata_Batch = pl.Metadata_Batch
GROUP BY ALL
"""
