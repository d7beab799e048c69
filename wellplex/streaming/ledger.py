"""Streaming views of a run: job statuses and per-source progress.

Both read their table as a stream of appended files with Structured
Streaming. The checkpoint records which files were consumed and the
operator state, so a restarted stream neither loses nor double-counts
input; sinks are written idempotently per micro-batch, so a replayed batch
rewrites the same output.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.operators import ledger as L
from wellplex.operators import results as R
from wellplex.sinks.tables import output_root
from wellplex.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the folder ``root`` read as a stream of appended files.

    The last letter as a pattern makes one path for a table that is a folder
    of part files and for one that is a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _state_dir(spark: SparkSession, kind: str, root: str) -> str:
    return output_root(spark, f"streams/{kind}", root)


def job_status_stream(spark: SparkSession, root: str, out_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current status of every transfer job up to date from the
    stream of appended status updates, and return the current table.

    Retried appends (same update id) are dropped by streaming
    de-duplication; the latest update per job is a streaming aggregate of
    max (time, update id), which does not depend on arrival order or on
    how the stream is cut into micro-batches. Each micro-batch replaces the
    stored table with the complete current state.
    """
    base = out_path or _state_dir(spark, "job_status", root)
    updates = read_stream(spark, root, "job_updates", max_files=max_files)
    latest = F.max(F.struct("updated_at", "update_id", "status"))
    current = (
        updates.dropDuplicates(["update_id"])
        .groupBy("job_name")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_updates"))
        .select(
            "job_name",
            F.col("_l.status").alias("status"),
            F.col("_l.updated_at").alias("last_update_at"),
            "n_updates",
        )
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/current")

    q = (
        current.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    try:
        return spark.read.schema(
            "job_name string, status string, last_update_at timestamp, n_updates bigint"
        ).parquet(f"{base}/current")
    except Exception:  # an empty stream never wrote a batch
        return L.current_status(spark.createDataFrame([], SCHEMAS["job_updates"]))


def progress_stream(spark: SparkSession, root: str, out_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the per-source progress report current while a run writes new
    result files, and return the report.

    Each micro-batch keeps only the listed files that matter for progress
    (stage outputs and finished-source markers) and stores them under its
    batch id, overwriting on replay. The report is then computed from the
    stored facts, with a path listed again counted once.
    """
    base = out_path or _state_dir(spark, "progress", root)
    listing = read_stream(spark, root, "results_listing", max_files=max_files)
    stage_any = "|".join(p for p, _ in R.STAGE_PATTERNS.values())
    relevant = listing.where(
        F.col("path").rlike(stage_any) | F.col("path").rlike(r"results/aggregated/aggregate_.+\.txt$")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/facts/batch_id={batch_id}")

    q = (
        relevant.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    try:
        facts = spark.read.schema(SCHEMAS["results_listing"]).parquet(f"{base}/facts")
    except Exception:  # an empty stream never wrote a batch
        facts = spark.createDataFrame([], SCHEMAS["results_listing"])
    latest = facts.groupBy("path").agg(F.max(F.struct("modified_at", "size")).alias("_m"))
    deduped = latest.select("path", F.col("_m.size").alias("size"), F.col("_m.modified_at").alias("modified_at"))
    return R.progress_report(deduped)
