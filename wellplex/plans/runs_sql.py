"""The results-tree and ledger jobs stated in SQL over the raw tables."""

from wellplex.plans.manifest_sql import MANIFEST_SITES

_STORE = r"/aggregated/(by_plate|by_plate_compressed)/[^/]+/[^/]+/([^/]+)/workspace/segmentation/objects/([^/]+)/([^/]+)/"

_STORE_FILES = f"""
sf AS (
  SELECT path, size, regexp_extract(path, '{_STORE}', 1) AS tier, regexp_extract(path, '{_STORE}', 2) AS Metadata_Source,
         regexp_extract(path, '{_STORE}', 3) AS Metadata_Batch, regexp_extract(path, '{_STORE}', 4) AS Metadata_Plate
  FROM results_listing WHERE regexp_matches(path, '{_STORE}'))
"""

PLATE_CATALOG_SQL = "WITH " + _STORE_FILES + """
SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, count(*) AS n_files, CAST(sum(size) AS BIGINT) AS total_bytes
FROM sf WHERE tier = 'by_plate' GROUP BY ALL
"""

ORDERED_PLATES_SQL = "WITH " + _STORE_FILES + """,
c AS (SELECT DISTINCT Metadata_Source, Metadata_Batch, Metadata_Plate FROM sf WHERE tier = 'by_plate')
SELECT *, row_number() OVER (PARTITION BY Metadata_Source ORDER BY Metadata_Batch, Metadata_Plate) AS rank FROM c
"""

LAYOUT_COMPARISON_SQL = "WITH " + _STORE_FILES + """
SELECT Metadata_Source, Metadata_Batch, Metadata_Plate,
       count(*) FILTER (WHERE tier = 'by_plate') AS by_plate_files,
       count(*) FILTER (WHERE tier = 'by_plate_compressed') AS compressed_files
FROM sf GROUP BY ALL
"""

TIER_PATH_SQL = """
SELECT l.path, replace(l.path, '/by_plate/', '/by_plate_compressed/') AS twin_path,
       EXISTS (SELECT 1 FROM results_listing t WHERE t.path = replace(l.path, '/by_plate/', '/by_plate_compressed/')) AS twin_listed
FROM results_listing l WHERE contains(l.path, '/by_plate/')
"""

TARGET_KEY_SQL = r"""
SELECT path, CASE WHEN regexp_matches(path, 'screen-0001/source_[0-9]+')
  THEN 's3://release/' || substr(path, strpos(path, regexp_extract(path, 'screen-0001/source_[0-9]+', 0))) END AS target_key
FROM results_listing
"""

_CHANNELS = """
ch AS (SELECT * FROM (VALUES (0, 'NucleusMask'), (1, 'CellMask'), (2, 'DNA'), (3, 'AGP'), (4, 'ER'), (5, 'Mito'), (6, 'RNA'))
       t(channel_index, channel_name))
"""

RELEASE_METADATA_SQL = "WITH " + _STORE_FILES + "," + _CHANNELS + """,
c AS (SELECT DISTINCT Metadata_Source, Metadata_Batch, Metadata_Plate FROM sf WHERE tier = 'by_plate')
SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, CAST(channel_index AS INTEGER) AS channel_index, channel_name,
       'v1' AS release
FROM c, ch
"""

_COMPACTED = r"^(.*/aggregated/by_plate_compressed/(?:.*/)?([^/]+)/workspace/segmentation/objects/([^/]+)/([^/]+))/([^/]+)\.store/"

RELEASE_AND_JOB_LIST_SQL = f"""
WITH m AS (
  SELECT regexp_extract(path, '{_COMPACTED}', 1) AS plate_path, regexp_extract(path, '{_COMPACTED}', 2) AS Metadata_Source,
         regexp_extract(path, '{_COMPACTED}', 3) AS Metadata_Batch, regexp_extract(path, '{_COMPACTED}', 4) AS Metadata_Plate,
         regexp_extract(path, '{_COMPACTED}', 5) AS store
  FROM results_listing WHERE regexp_matches(path, '{_COMPACTED}')),
p AS (SELECT Metadata_Source, Metadata_Batch, Metadata_Plate, min(plate_path) AS plate_path FROM m
      WHERE store = Metadata_Plate GROUP BY ALL)
SELECT Metadata_Source || '__' || Metadata_Batch || '__' || Metadata_Plate AS job_name,
       Metadata_Source, Metadata_Batch, Metadata_Plate, 'todo' AS status, plate_path
FROM p WHERE Metadata_Source || '__' || Metadata_Batch || '__' || Metadata_Plate || '.txt' NOT IN (SELECT file_name FROM job_files)
"""

_JOBS = r"""
jl AS (
  SELECT file_name, body,
    CASE WHEN body = '' THEN []
         WHEN ends_with(body, chr(10)) THEN string_split(body, chr(10))[1:-2]
         ELSE string_split(body, chr(10)) END AS raw
  FROM job_files),
jt AS (SELECT file_name, body, list_transform(raw, lambda x: regexp_replace(x, '\r$', '')) AS lines FROM jl),
jobs AS (
  SELECT regexp_replace(file_name, '\.txt$', '') AS job_name, file_name, body,
    regexp_replace(lines[1], '^\s+|\s+$', '', 'g') AS status,
    regexp_replace(lines[2], '^\s+|\s+$', '', 'g') AS plate_path,
    coalesce(regexp_replace(lines[3], '^\s+|\s+$', '', 'g') = '---', false) AS valid,
    list_filter(lines[3:], lambda x: regexp_matches(x, '^\[(\d{8}-\d{6})\] (.*)$')) AS log,
    contains(body, 'Successfully uploaded') AS has_marker
  FROM jt)
"""

SCAN_JOBS_SQL = "WITH " + _JOBS + r"""
SELECT job_name, status, plate_path, valid, CAST(len(log) AS BIGINT) AS n_log_lines,
  list_max(list_transform(log, lambda x: try_strptime(regexp_extract(x, '^\[(\d{8}-\d{6})\]', 1) || '+0000', '%Y%m%d-%H%M%S%z'))) AS last_logged_at,
  has_marker
FROM jobs
"""

INCOMPLETE_JOBS_SQL = "WITH " + _JOBS + """
SELECT job_name, status FROM jobs WHERE NOT contains(body, 'Successfully uploaded')
"""

JOB_SUMMARY_SQL = "WITH " + _JOBS + """
SELECT count(*) AS total,
  count(*) FILTER (WHERE status = 'todo') AS todo, count(*) FILTER (WHERE status = 'ongoing') AS ongoing,
  count(*) FILTER (WHERE status = 'success') AS success, count(*) FILTER (WHERE status = 'error') AS error,
  count(*) FILTER (WHERE status = 'done') AS done,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('todo', 'ongoing', 'success', 'error', 'done')) AS other
FROM jobs
"""

LEDGER_REPAIR_RUN_SQL = "WITH " + _JOBS + """
SELECT job_name, status AS old_status,
  CASE WHEN status = 'error' AND has_marker THEN 'done' WHEN status = 'ongoing' AND NOT has_marker THEN 'todo'
       ELSE status END AS new_status,
  has_marker,
  CASE WHEN status = 'error' AND has_marker THEN 'done' WHEN status = 'ongoing' AND NOT has_marker THEN 'todo'
       ELSE status END <> status AS changed
FROM jobs WHERE valid
"""

TRANSFER_SUMMARY_SQL = "WITH " + _JOBS + r""",
v AS (SELECT * FROM jobs WHERE valid),
planned AS (SELECT v.job_name, count(l.path) AS n FROM v LEFT JOIN results_listing l ON starts_with(l.path, v.plate_path || '/')
            GROUP BY v.job_name),
rep AS (SELECT job_name,
   TRY_CAST(regexp_extract(list_filter(log, lambda x: regexp_matches(x, '^\[\d{8}-\d{6}\] Successfully uploaded (\d+) files\.$'))[-1],
        '^\[\d{8}-\d{6}\] Successfully uploaded (\d+) files\.$', 1) AS BIGINT) AS reported FROM v)
SELECT v.job_name, v.status, coalesce(planned.n, 0) AS planned, rep.reported,
       coalesce(rep.reported = coalesce(planned.n, 0) AND coalesce(planned.n, 0) > 0, false) AS complete
FROM v LEFT JOIN planned USING (job_name) LEFT JOIN rep USING (job_name)
"""

PLATE_TRANSFER_RUN_SQL = "WITH " + _JOBS + """,
c AS (SELECT job_name, plate_path FROM jobs WHERE valid AND status = 'todo' ORDER BY file_name LIMIT 1)
SELECT c.job_name, l.path AS src_path,
  CASE WHEN regexp_matches(l.path, 'screen-0001/source_[0-9]+')
    THEN 's3://release/' || substr(l.path, strpos(l.path, regexp_extract(l.path, 'screen-0001/source_[0-9]+', 0))) END AS dst_key,
  l.size AS bytes
FROM c JOIN results_listing l ON starts_with(l.path, c.plate_path || '/')
"""

_UPDATES = """
u AS (SELECT DISTINCT ON (update_id) * FROM job_updates)
"""

LOG_LINE_SQL = "WITH " + _UPDATES + """
SELECT update_id, job_name, '[' || strftime(updated_at AT TIME ZONE 'UTC', '%Y%m%d-%H%M%S') || '] ' || message AS line,
       date_trunc('second', updated_at) AS parsed_at
FROM u WHERE message IS NOT NULL
"""

TRANSFER_DURATIONS_SQL = "WITH " + _UPDATES + """,
s AS (SELECT job_name, min((updated_at, update_id)) AS k FROM u WHERE status = 'success' GROUP BY job_name),
c AS (SELECT s.job_name, max((u.updated_at, u.update_id)) AS k FROM s JOIN u ON s.job_name = u.job_name
      WHERE u.status = 'ongoing' AND (u.updated_at, u.update_id) < s.k GROUP BY s.job_name)
SELECT s.job_name, c.k[1] AS claimed_at, s.k[1] AS finished_at,
       CAST(floor((epoch_us(s.k[1]) - epoch_us(c.k[1])) / 1000000) AS BIGINT) AS seconds
FROM s LEFT JOIN c USING (job_name)
"""

_STAGES = r"""
st AS (
  SELECT path, size, modified_at, 'images' AS stage, regexp_extract(path, 'results/images/([^/]+)\.npy$', 1) AS b,
         NULL AS folder, size > 0 AS ok
  FROM results_listing WHERE regexp_matches(path, 'results/images/([^/]+)\.npy$')
  UNION ALL
  SELECT path, size, modified_at, 'segmentation', regexp_extract(path, 'results/segmentation/([^/]+)/([^/]+)/input_segmentation\.h5$', 2),
         regexp_extract(path, 'results/segmentation/([^/]+)/([^/]+)/input_segmentation\.h5$', 1), size > 0
  FROM results_listing WHERE regexp_matches(path, 'results/segmentation/([^/]+)/([^/]+)/input_segmentation\.h5$')
  UNION ALL
  SELECT path, size, modified_at, 'extraction', regexp_extract(path, 'results/extraction/([^/]+)/([^/]+)/extracted_single_cells\.h5$', 2),
         regexp_extract(path, 'results/extraction/([^/]+)/([^/]+)/extracted_single_cells\.h5$', 1), size > 0
  FROM results_listing WHERE regexp_matches(path, 'results/extraction/([^/]+)/([^/]+)/extracted_single_cells\.h5$')
  UNION ALL
  SELECT path, size, modified_at, 'aggregation', regexp_extract(path, 'results/checkpoints/aggregate_plate_batch/([^/]+)/([^/]+)\.ckpt$', 2),
         regexp_extract(path, 'results/checkpoints/aggregate_plate_batch/([^/]+)/([^/]+)\.ckpt$', 1), true
  FROM results_listing WHERE regexp_matches(path, 'results/checkpoints/aggregate_plate_batch/([^/]+)/([^/]+)\.ckpt$')),
sts AS (SELECT *, CASE WHEN strpos(b, '_snakemake_batch_') > 0 THEN substr(b, 1, strpos(b, '_snakemake_batch_') - 1) ELSE b END AS src
        FROM st),
dn AS (SELECT * FROM sts WHERE ok AND (folder IS NULL OR folder = src)),
bs AS (
  SELECT b.b AS snakemake_batch, b.src AS Metadata_Source,
    EXISTS (SELECT 1 FROM dn WHERE dn.b = b.b AND dn.stage = 'images') AS images,
    EXISTS (SELECT 1 FROM dn WHERE dn.b = b.b AND dn.stage = 'segmentation') AS segmentation,
    EXISTS (SELECT 1 FROM dn WHERE dn.b = b.b AND dn.stage = 'extraction') AS extraction,
    EXISTS (SELECT 1 FROM dn WHERE dn.b = b.b AND dn.stage = 'aggregation') AS aggregation
  FROM (SELECT DISTINCT b, src FROM sts) b)
"""

RESUME_AFTER_STOP_SQL = "WITH " + _STAGES + """
SELECT snakemake_batch, Metadata_Source,
  CASE WHEN NOT images THEN 'images' WHEN NOT segmentation THEN 'segmentation' WHEN NOT extraction THEN 'extraction'
       WHEN NOT aggregation THEN 'aggregation' END AS restart_stage
FROM bs WHERE NOT (images AND segmentation AND extraction AND aggregation)
"""

PROGRESS_REPORT_SQL = "WITH " + _STAGES + r""",
fin AS (SELECT DISTINCT regexp_extract(path, 'results/aggregated/aggregate_(.+)\.txt$', 1) AS s FROM results_listing
        WHERE regexp_matches(path, 'results/aggregated/aggregate_(.+)\.txt$'))
SELECT Metadata_Source, count(*) AS total, count(*) FILTER (WHERE images) AS fetched,
  count(*) FILTER (WHERE segmentation) AS segmented, count(*) FILTER (WHERE extraction) AS extracted,
  count(*) FILTER (WHERE aggregation) AS aggregated,
  CAST(round_even(100.0 * count(*) FILTER (WHERE extraction) / count(*), 0) AS BIGINT) AS pct_extracted,
  Metadata_Source IN (SELECT s FROM fin) AS finished
FROM bs GROUP BY Metadata_Source
"""

DAILY_THROUGHPUT_SQL = "WITH " + _STAGES + """
SELECT stage, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT b) AS n_batches
FROM dn GROUP BY ALL
"""

PENDING_BATCHES_SQL = MANIFEST_SITES + "," + _STAGES + """,
exp AS (SELECT DISTINCT Metadata_Source, snakemake_batch FROM manifest),
want AS (SELECT exp.*, s.stage FROM exp, (VALUES ('images'), ('segmentation'), ('extraction'), ('aggregation')) s(stage)),
fine AS (SELECT DISTINCT e.snakemake_batch, sts.stage FROM sts JOIN exp e ON sts.b = e.snakemake_batch
         WHERE sts.ok AND (sts.folder IS NULL OR sts.folder = e.Metadata_Source))
SELECT want.Metadata_Source, want.snakemake_batch, want.stage FROM want
WHERE NOT EXISTS (SELECT 1 FROM fine WHERE fine.snakemake_batch = want.snakemake_batch AND fine.stage = want.stage)
"""
