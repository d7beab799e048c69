"""The append-only ledger of transfer jobs.

Every change of a job is one more update; nothing is rewritten. A job's status is that of its latest
update, or of its job file before the first. Claims and outcomes go through the same ledger, so each
run sees what the last one left. One application at a time claims jobs from a ledger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPDATES = (
    "update_id bigint, job_name string, updated_at timestamp, status string, message string, worker string, claim_no bigint"
)
TODO, ONGOING, SUCCESS, ERROR = "todo", "ongoing", "success", "error"


class Ledger:
    """The updates stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def updates(self) -> DataFrame:
        """All updates; none before the first append."""
        try:
            return self.spark.read.schema(UPDATES).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], UPDATES)

    def append(self, jobs: DataFrame, status: str | Column, message: Column | None = None, claims: bool = False) -> None:
        """Append one update for each row of ``jobs``, in the order of ``job_name``.

        ``jobs`` are those of one run, so numbering them in one task is safe.
        """
        last = self.updates().agg(F.max("update_id"), F.max("claim_no")).first()
        place = F.row_number().over(Window.orderBy("job_name"))
        rows = jobs.select(
            (F.lit(last[0] or 0) + place).cast("long").alias("update_id"),
            "job_name",
            F.current_timestamp().alias("updated_at"),
            (F.lit(status) if isinstance(status, str) else status).alias("status"),
            (F.lit(None).cast("string") if message is None else message).alias("message"),
            F.lit(self.spark.sparkContext.applicationId).alias("worker"),
            (F.lit(last[1] or 0) + place if claims else F.lit(None)).cast("long").alias("claim_no"),
        )
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame:
        """Per job with updates: its latest status, and the number and id of its latest claim."""
        claim = F.struct("update_id", "claim_no")
        latest = self.updates().groupBy("job_name").agg(
            F.max_by("status", "update_id").alias("new_status"),
            F.max(F.when(F.col("status") == ONGOING, claim)).alias("_claim"),
        )
        return latest.select("job_name", "new_status", F.col("_claim.claim_no").alias("claim_no"))

    def jobs(self, scanned: DataFrame) -> DataFrame:
        """Valid jobs of :func:`wellplex.operators.ledger.scan_jobs` with the status the ledger gives them now."""
        valid = scanned.where("valid").select("file_name", "job_name", "plate_path", F.col("status").alias("old_status"))
        status = F.coalesce("new_status", "old_status").alias("new_status")
        return valid.join(self.current(), "job_name", "left").select(*valid.columns, status, "claim_no")

    def next_jobs(self, scanned: DataFrame, k: int) -> DataFrame:
        """The next ``k`` jobs to do, in file-name order. Requeued jobs count; claimed ones don't."""
        return self.jobs(scanned).where(F.col("new_status") == TODO).orderBy("file_name").limit(k).select("job_name", "plate_path")

    def claim(self, scanned: DataFrame, k: int) -> DataFrame:
        """Mark the next ``k`` jobs ongoing and return them with their ``claim_no``; no rows if nothing is left to do.

        The jobs are read back from the ledger, so they stay the same however the ledger grows later.
        """
        found = self.next_jobs(scanned, k).collect()
        jobs = self.spark.createDataFrame(found, "job_name string, plate_path string")
        if not found:
            return jobs.withColumn("claim_no", F.lit(0).cast("long"))
        self.append(jobs, ONGOING, claims=True)
        numbers = {r.job_name: r.claim_no for r in self.current().join(F.broadcast(jobs), "job_name", "left_semi").collect()}
        rows = [(r.job_name, r.plate_path, numbers[r.job_name]) for r in found]
        return self.spark.createDataFrame(rows, "job_name string, plate_path string, claim_no long")

    def requeue(self, names: list[str]) -> None:
        """Let these jobs be claimed again."""
        self.append(self.spark.createDataFrame([(n,) for n in names], "job_name string"), TODO)

    def finish(self, claimed: DataFrame, outcomes: DataFrame) -> None:
        """Append the final status of every claimed job: success if all its files were copied, also
        where it has none, else error."""
        per_job = outcomes.groupBy("job_name").agg(F.count_if(~F.col("ok")).alias("failed"), F.count(F.lit(1)).alias("n"))
        ended = claimed.join(per_job, "job_name", "left").na.fill(0, ["failed", "n"])
        good = F.col("failed") == 0
        message = F.when(good, F.format_string("Successfully uploaded %d files.", "n")).otherwise(
            F.format_string("%d of %d files failed", "failed", "n")
        )
        self.append(ended, F.when(good, F.lit(SUCCESS)).otherwise(F.lit(ERROR)), message)
