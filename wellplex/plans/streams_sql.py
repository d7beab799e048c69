"""The streaming jobs' final results stated in SQL over the raw tables."""

from wellplex.plans.runs_sql import PROGRESS_REPORT_SQL

JOB_STATUS_STREAM_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM job_updates),
l AS (SELECT job_name, max((updated_at, update_id, status)) AS m, count(*) AS n FROM u GROUP BY job_name)
SELECT job_name, m[3] AS status, m[1] AS last_update_at, n AS n_updates FROM l
"""

PROGRESS_STREAM_SQL = PROGRESS_REPORT_SQL
