"""Transfer campaigns: every queued plate copied to its release location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.functions.keys import target_key
from wellplex.operators import ledger as L
from wellplex.operators.results import files_under
from wellplex.sinks.ledger import Ledger
from wellplex.sinks.tables import output_root
from wellplex.sinks.transfer import OUTCOME, copy_files
from wellplex.sources.tables import Tables

RELEASE = "release"


def planned_copies(claimed: DataFrame, files: DataFrame, prefix: str) -> DataFrame:
    """The files below each claimed job's folder, with their target keys. Other columns of both sides stay."""
    return files_under(claimed, files).withColumn("dst_key", target_key("path", prefix)).withColumnRenamed("path", "src_path")


def run_campaign(
    jobs: DataFrame, files: DataFrame, out: str, target: str | None = None, prefix: str = RELEASE, per_run: int = 500
) -> Ledger:
    """Claim jobs run after run until none is left to do, and copy their files.

    ``jobs`` are job files, ``files`` (path, content) what they transfer. Each run marks its jobs ongoing in the
    ledger ``{out}/ledger``, copies their files below ``target``, stores an outcome per file under ``{out}/outcomes``
    and appends each job's final status. A failed file or job stops no other.

    Files are copied where Spark reads them: the claimed jobs are few and go to the files, so one job's
    many files spread over tasks. More jobs ``per_run`` mean fewer reads of ``files``.
    """
    spark = jobs.sparkSession
    ledger, scanned = Ledger(spark, f"{out}/ledger"), L.scan_jobs(jobs)
    while claimed := (found := ledger.claim(scanned, per_run)).collect():
        run = f"{out}/outcomes/first_claim={min(r.claim_no for r in claimed)}"
        copy_files(planned_copies(found, files, prefix), target or f"{out}/target").write.mode("overwrite").parquet(run)
        ledger.finish(found, spark.read.schema(OUTCOME).parquet(run))
    return ledger


def _outcomes(spark: SparkSession, ledger: Ledger, out: str) -> DataFrame:
    """Outcomes of each job's latest claim, with the job's latest status."""
    jobs = ledger.current().where(F.col("claim_no").isNotNull())
    if jobs.isEmpty():
        return spark.createDataFrame([], OUTCOME + ", job_status string")
    every = spark.read.schema(OUTCOME + ", first_claim bigint").parquet(f"{out}/outcomes")
    # A run's claims are numbered one after the other, so a job's latest outcomes lie in the last run up to its claim.
    latest = every.select("job_name", "first_claim").join(jobs, "job_name").where("first_claim <= claim_no")
    latest = latest.groupBy("job_name").agg(F.max("first_claim").alias("first_claim"), F.first("new_status").alias("job_status"))
    return every.join(latest, ["job_name", "first_claim"]).drop("first_claim")


def _queue(spark: SparkSession, root: str, out_path: str | None) -> tuple[DataFrame, DataFrame, str]:
    t = Tables(spark, root)
    return t.transfer_queue, t.transfer_files, out_path or output_root(spark, "transfer_campaign", root)


def transfer_campaign(
    spark: SparkSession, root: str, out_path: str | None = None, target: str | None = None, dry_run: bool = False, per_run: int = 500
) -> DataFrame:
    """Transfer all queued plates and report how each job ended.

    A campaign that is run again goes on with what its ledger leaves to do, so it claims nothing once all is
    done. A dry run changes neither ledger nor target, and returns the files it would copy.
    """
    jobs, files, out = _queue(spark, root, out_path)
    if dry_run:
        ledger, scanned = Ledger(spark, f"{out}/ledger"), L.scan_jobs(jobs)
        todo = ledger.jobs(scanned).where("new_status = 'todo'").select("job_name", "plate_path")
        plan = planned_copies(todo, files.select("path", F.octet_length("content").alias("bytes")), RELEASE)
        return plan.select("job_name", "src_path", "dst_key", "bytes")
    ledger = run_campaign(jobs, files, out, target, per_run=per_run)
    counts = _outcomes(spark, ledger, out).groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("ok")).alias("failed")
    )
    ended = ledger.jobs(L.scan_jobs(jobs)).join(counts, "job_name", "left")

    def of_claimed(count: str):
        return F.when(F.col("claim_no").isNotNull(), F.coalesce(count, F.lit(0))).cast("long")

    return ended.select(
        "job_name", "old_status", "new_status", "claim_no", of_claimed("n").alias("n_files"), of_claimed("failed").alias("n_failed")
    )


def transfer_outcomes(spark: SparkSession, root: str, out_path: str | None = None, target: str | None = None) -> DataFrame:
    """The outcome of every file of a transfer of all queued plates, with the status its job ended with."""
    jobs, files, out = _queue(spark, root, out_path)
    return _outcomes(spark, run_campaign(jobs, files, out, target), out)
