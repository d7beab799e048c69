"""The manifest jobs stated in SQL over the raw tables."""

TREATED_WELLS = """
p AS (SELECT DISTINCT Metadata_Source, Metadata_Plate, Metadata_Batch, Metadata_PlateType FROM plate),
w AS (SELECT DISTINCT Metadata_Source, Metadata_Plate, Metadata_Well, Metadata_JCP2022 FROM well),
c AS (SELECT DISTINCT Metadata_JCP2022, Metadata_InChIKey, Metadata_InChI FROM compound),
wells AS (
  SELECT w.Metadata_Source, w.Metadata_Plate, w.Metadata_Well, w.Metadata_JCP2022, p.Metadata_Batch,
         p.Metadata_PlateType, c.Metadata_InChIKey, c.Metadata_InChI
  FROM w JOIN p ON w.Metadata_Source = p.Metadata_Source AND w.Metadata_Plate = p.Metadata_Plate
         JOIN c ON w.Metadata_JCP2022 = c.Metadata_JCP2022)
"""

MANIFEST_SITES = "WITH " + TREATED_WELLS + """,
ld AS (SELECT DISTINCT * FROM load_data),
sites AS (
  SELECT ld.*, wells.Metadata_PlateType, wells.Metadata_InChIKey, wells.Metadata_InChI
  FROM wells JOIN ld ON wells.Metadata_Source = ld.Metadata_Source AND wells.Metadata_Batch = ld.Metadata_Batch
                    AND wells.Metadata_Plate = ld.Metadata_Plate AND wells.Metadata_Well = ld.Metadata_Well),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Metadata_Source
            ORDER BY Metadata_Batch, Metadata_Plate, Metadata_Well,
                     TRY_CAST(Metadata_Site AS BIGINT) NULLS FIRST, Metadata_Site) - 1 AS position
  FROM sites),
ms AS (
  SELECT *,
       Metadata_Source || '__' || Metadata_Batch || '__' || Metadata_Plate || '__' || Metadata_Well || '__' || Metadata_Site AS id,
       Metadata_Source || '_snakemake_batch_' || CAST(position // 250 AS VARCHAR) AS snakemake_batch,
       PathName_OrigAGP || FileName_OrigAGP AS s3_OrigAGP,
       PathName_OrigDNA || FileName_OrigDNA AS s3_OrigDNA,
       PathName_OrigER || FileName_OrigER AS s3_OrigER,
       PathName_OrigMito || FileName_OrigMito AS s3_OrigMito,
       PathName_OrigRNA || FileName_OrigRNA AS s3_OrigRNA
  FROM ranked),
manifest AS (
  SELECT id, snakemake_batch, Metadata_Source, Metadata_PlateType, Metadata_InChIKey, Metadata_InChI,
         s3_OrigAGP, s3_OrigDNA, s3_OrigER, s3_OrigMito, s3_OrigRNA FROM ms)
"""

BUILD_MANIFEST_SQL = MANIFEST_SITES + "SELECT * FROM manifest"

WRITE_MANIFEST_SQL = BUILD_MANIFEST_SQL

ASSIGN_BATCHES_SQL = MANIFEST_SITES + "SELECT id, Metadata_Source, position, snakemake_batch FROM ms"

INDEX_IN_BATCH_SQL = MANIFEST_SITES + "SELECT id, snakemake_batch, position % 250 AS index FROM ms"

MANIFEST_SLICE_SQL = MANIFEST_SITES + """
SELECT position % 250 AS index, id, snakemake_batch, Metadata_Source, Metadata_PlateType, Metadata_InChIKey, Metadata_InChI
FROM ms WHERE Metadata_Source = 'source_3' AND snakemake_batch = 'source_3_snakemake_batch_0'
"""

DISTINCT_UNITS_SQL = MANIFEST_SITES + """
SELECT split_part(id, '__', 1) AS Metadata_Source,
       count(DISTINCT (split_part(id, '__', 2), split_part(id, '__', 3))) AS n_plates,
       count(DISTINCT split_part(id, '__', 2)) AS n_batches,
       count(DISTINCT snakemake_batch) AS n_work_batches,
       count(*) AS n_sites
FROM manifest GROUP BY 1
"""

LOOKUP_UNIQUE_SQL = MANIFEST_SITES + """,
wanted AS (SELECT DISTINCT id FROM cell_crops),
counts AS (SELECT id, count(*) AS n, any_value(Metadata_InChIKey) AS k FROM manifest GROUP BY id)
SELECT wanted.id, coalesce(n, 0) AS n_matches, coalesce(n, 0) = 1 AS ok,
       CASE WHEN n = 1 THEN k END AS Metadata_InChIKey
FROM wanted LEFT JOIN counts ON wanted.id = counts.id
"""

SCAN_LOAD_DATA_SQL = """
WITH p AS (SELECT DISTINCT Metadata_Source, Metadata_Plate, Metadata_Batch FROM plate),
w AS (SELECT DISTINCT Metadata_Source, Metadata_Plate FROM well),
wanted AS (SELECT DISTINCT p.Metadata_Source, p.Metadata_Batch, p.Metadata_Plate FROM p JOIN w
           ON p.Metadata_Source = w.Metadata_Source AND p.Metadata_Plate = w.Metadata_Plate)
SELECT DISTINCT ld.* FROM load_data ld SEMI JOIN wanted
  ON ld.Metadata_Source = wanted.Metadata_Source AND ld.Metadata_Batch = wanted.Metadata_Batch
 AND ld.Metadata_Plate = wanted.Metadata_Plate
"""

SITE_ID_SQL = """
SELECT DISTINCT Metadata_Source, Metadata_Batch, Metadata_Plate, Metadata_Well, Metadata_Site,
       Metadata_Source || '__' || Metadata_Batch || '__' || Metadata_Plate || '__' || Metadata_Well || '__' || Metadata_Site AS id
FROM load_data
"""

CHANNEL_URLS_SQL = """
SELECT Metadata_Source, Metadata_Plate, Metadata_Well, Metadata_Site,
       PathName_OrigAGP || FileName_OrigAGP AS s3_OrigAGP,
       PathName_OrigDNA || FileName_OrigDNA AS s3_OrigDNA,
       PathName_OrigER || FileName_OrigER AS s3_OrigER,
       PathName_OrigMito || FileName_OrigMito AS s3_OrigMito,
       PathName_OrigRNA || FileName_OrigRNA AS s3_OrigRNA,
       coalesce(NOT ends_with(PathName_OrigAGP, '/'), false) OR coalesce(NOT ends_with(PathName_OrigDNA, '/'), false)
       OR coalesce(NOT ends_with(PathName_OrigER, '/'), false) OR coalesce(NOT ends_with(PathName_OrigMito, '/'), false)
       OR coalesce(NOT ends_with(PathName_OrigRNA, '/'), false) AS no_slash
FROM (SELECT DISTINCT * FROM load_data)
"""

ARTIFACT_PATHS_SQL = MANIFEST_SITES + """,
ch AS (SELECT * FROM (VALUES ('AGP'), ('DNA'), ('ER'), ('Mito'), ('RNA')) t(channel))
SELECT id, channel,
       Metadata_Source || '/' || Metadata_Batch || '/' || Metadata_Plate || '/' || Metadata_Well || '/Orig' || channel
         || '_s' || Metadata_Site || '_' ||
         CASE channel WHEN 'AGP' THEN FileName_OrigAGP WHEN 'DNA' THEN FileName_OrigDNA WHEN 'ER' THEN FileName_OrigER
                      WHEN 'Mito' THEN FileName_OrigMito ELSE FileName_OrigRNA END AS image_path,
       'results/images/' || snakemake_batch || '.npy' AS stack_path,
       'results/segmentation/' || Metadata_Source || '/' || snakemake_batch || '/input_segmentation.h5' AS segmentation_path,
       'results/extraction/' || Metadata_Source || '/' || snakemake_batch || '/extracted_single_cells.h5' AS extraction_path
FROM ms, ch
"""

PLATE_URLS_SQL = """
SELECT DISTINCT Metadata_Source, Metadata_Batch, Metadata_Plate,
  's3://dataset/' || Metadata_Source || '/workspace/load_data_csv/' || Metadata_Batch || '/' || Metadata_Plate || '/load_data_with_illum.parquet' AS load_data_url,
  's3://dataset/' || Metadata_Source || '/workspace/profiles/' || Metadata_Batch || '/' || Metadata_Plate || '/' || Metadata_Plate || '.parquet' AS profile_url,
  Metadata_Source || '__' || Metadata_Batch || '__' || Metadata_Plate || '.parquet' AS cache_name
FROM plate
"""

PARSE_SITE_ID_SQL = """
SELECT id, CAST(len(string_split(id, '__')) AS INTEGER) AS n_parts, len(string_split(id, '__')) = 5 AS ok,
  CASE WHEN len(string_split(id, '__')) = 5 THEN string_split(id, '__')[1] END AS Metadata_Source,
  CASE WHEN len(string_split(id, '__')) = 5 THEN string_split(id, '__')[2] END AS Metadata_Batch,
  CASE WHEN len(string_split(id, '__')) = 5 THEN string_split(id, '__')[3] END AS Metadata_Plate,
  CASE WHEN len(string_split(id, '__')) = 5 THEN string_split(id, '__')[4] END AS Metadata_Well,
  CASE WHEN len(string_split(id, '__')) = 5 THEN string_split(id, '__')[5] END AS Metadata_Site
FROM (SELECT DISTINCT id FROM cell_crops)
"""
