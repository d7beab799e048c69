"""The published-cell jobs stated in SQL over the raw tables."""

from wellplex.plans.manifest_sql import MANIFEST_SITES

_CELLS = """
cells AS (SELECT DISTINCT ON (id, cell_id) * FROM cell_crops)
"""

SCAN_CELLS_SQL = "WITH " + _CELLS + """
SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, id, cell_id,
  CAST(list_product(crop.shape) AS BIGINT) AS n_values,
  coalesce(crop IS NOT NULL AND crop.shape IS NOT NULL AND crop.dtype IS NOT NULL AND crop.data IS NOT NULL
    AND crop.dtype = 'float32' AND octet_length(crop.data) = 4 * list_product(crop.shape), false) AS valid
FROM cells
"""

CHANNEL_NAME_SQL = """
WITH idx AS (SELECT DISTINCT unnest(range(crop.shape[1])) AS i FROM cell_crops WHERE crop.shape[1] > 0)
SELECT CAST(i AS INTEGER) AS channel_index,
  CASE i WHEN 0 THEN 'NucleusMask' WHEN 1 THEN 'CellMask' WHEN 2 THEN 'DNA' WHEN 3 THEN 'AGP'
         WHEN 4 THEN 'ER' WHEN 5 THEN 'Mito' WHEN 6 THEN 'RNA' END AS channel_name
FROM idx
"""

COUNT_CELLS_SQL = "WITH " + _CELLS + """
SELECT 'site' AS level, Metadata_Source, Metadata_Batch, Metadata_Plate, id, count(*) AS n_cells FROM cells GROUP BY ALL
UNION ALL
SELECT 'plate', Metadata_Source, Metadata_Batch, Metadata_Plate, NULL, count(*) FROM cells GROUP BY ALL
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, count(*) FROM cells
"""

BATCH_SOURCE_SQL = """
SELECT snakemake_batch,
  CASE WHEN length(snakemake_batch) - length(replace(snakemake_batch, '_', '')) >= 2
       THEN split_part(snakemake_batch, '_', 1) || '_' || split_part(snakemake_batch, '_', 2)
       ELSE snakemake_batch END AS Metadata_Source,
  bool_and(Metadata_Source = CASE WHEN length(snakemake_batch) - length(replace(snakemake_batch, '_', '')) >= 2
       THEN split_part(snakemake_batch, '_', 1) || '_' || split_part(snakemake_batch, '_', 2)
       ELSE snakemake_batch END) AS matches
FROM cell_crops GROUP BY snakemake_batch
"""

CELLS_TO_PLATE_STORES_SQL = "WITH " + _CELLS + """
SELECT string_split(id, '__')[1] AS Metadata_Source, string_split(id, '__')[2] AS Metadata_Batch,
       string_split(id, '__')[3] AS Metadata_Plate, string_split(id, '__')[-2] AS Metadata_Well,
       string_split(id, '__')[-1] AS Metadata_Site, id, cell_id,
       count(*) OVER (PARTITION BY id) AS n_site_cells, crop
FROM cells
"""

_LABELLED = MANIFEST_SITES + """, cells AS (SELECT DISTINCT ON (id, cell_id) * FROM cell_crops),
lab AS (SELECT m.Metadata_Source, m.Metadata_InChIKey, c.id, c.cell_id, m.Metadata_PlateType, c.crop
        FROM cells c JOIN manifest m ON c.id = m.id)
"""

CELLS_TO_COMPOUND_STORES_SQL = _LABELLED + "SELECT * FROM lab"

COMPOUND_SITE_INDEX_SQL = _LABELLED + """
SELECT Metadata_Source, Metadata_InChIKey, id, count(DISTINCT cell_id) AS n_cells,
       list_sort(list(DISTINCT cell_id)) AS cell_ids, Metadata_PlateType
FROM lab GROUP BY ALL
"""

COMPOUND_CELL_COUNTS_SQL = _LABELLED + """
SELECT Metadata_Source, Metadata_InChIKey, count(DISTINCT id) AS n_sites, count(*) AS n_cells
FROM lab GROUP BY ALL
"""

PLATE_STORE_COMPACTION_SQL = "WITH " + _CELLS + """,
o AS (SELECT id, cell_id, row_number() OVER (PARTITION BY id ORDER BY cell_id) - 1 AS ordinal, crop FROM cells)
SELECT id, cell_id, ordinal, ordinal // 4096 AS shard, ordinal % 4096 AS "offset", crop FROM o
"""

COMPACT_PER_SITE_SQL = "WITH " + _CELLS + """
SELECT id, cell_id, row_number() OVER (PARTITION BY id ORDER BY cell_id) - 1 AS position, crop FROM cells
"""

PUBLISH_BY_PLATE_SQL = MANIFEST_SITES + """,
plates AS (SELECT DISTINCT Metadata_Source, Metadata_Batch, Metadata_Plate FROM cell_crops),
psites AS (SELECT split_part(id, '__', 1) AS Metadata_Source, split_part(id, '__', 2) AS Metadata_Batch,
                 split_part(id, '__', 3) AS Metadata_Plate, id FROM manifest),
per_site AS (SELECT id, count(DISTINCT cell_id) AS n, list_sort(list(DISTINCT cell_id)) AS ids FROM cell_crops GROUP BY id)
SELECT s.Metadata_Source, s.Metadata_Batch, s.Metadata_Plate, s.id, coalesce(n, 0) AS n_cells,
       coalesce(ids, CAST([] AS BIGINT[])) AS cell_ids
FROM psites s SEMI JOIN plates p ON s.Metadata_Source = p.Metadata_Source AND s.Metadata_Batch = p.Metadata_Batch
     AND s.Metadata_Plate = p.Metadata_Plate
LEFT JOIN per_site USING (id)
"""
