"""Jobs over the results tree of a run and its transfer ledger."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.functions.keys import ID_SEP, plate_keys_from_id
from wellplex.operators import ledger as L
from wellplex.operators import results as R
from wellplex.plans.cells import channel_map_rows
from wellplex.plans.manifest import build_manifest
from wellplex.plans.transfers import planned_copies
from wellplex.sinks.ledger import Ledger
from wellplex.sinks.tables import output_root, write_parquet
from wellplex.sinks.transfer import OUTCOME, copy_files
from wellplex.sources.tables import BATCH, PLATE, PLATE_KEYS, SCHEMAS, SOURCE, Tables

DEFAULT_TARGET_PREFIX = "s3://release"
DEFAULT_RELEASE = "v1"


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).results_listing


def _job_files(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).job_files


def plate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Plates with a store in the results tree, with file count and bytes."""
    return R.plate_catalog(_listing(spark, root))


def ordered_plates(spark: SparkSession, root: str) -> DataFrame:
    """Plates with stores in path order, ranked inside their source."""
    return R.ordered_plates(R.plate_catalog(_listing(spark, root)))


def layout_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Files per plate before and after compaction."""
    return R.layout_comparison(_listing(spark, root))


def tier_path(spark: SparkSession, root: str) -> DataFrame:
    """Compacted twin of every plate-store file and whether it exists."""
    return R.tier_paths(_listing(spark, root))


def target_key(spark: SparkSession, root: str, prefix: str = DEFAULT_TARGET_PREFIX) -> DataFrame:
    """Transfer target key of every listed file."""
    return R.target_keys(_listing(spark, root), prefix)


def release_metadata(
    spark: SparkSession, root: str, release: str = DEFAULT_RELEASE, out_path: str | None = None
) -> DataFrame:
    """A row per published plate and crop plane with the channel name and
    release tag; the map is written beside each plate of the release."""
    plates = R.plate_catalog(_listing(spark, root)).select(*PLATE_KEYS)
    rows = channel_map_rows(spark, plates, release)
    out = out_path or output_root(spark, f"release/{release}/channel_map", root)
    rows.write.mode("overwrite").partitionBy(*PLATE_KEYS).json(out)
    return rows


def new_jobs(spark: SparkSession, root: str) -> DataFrame:
    """A todo job for every compacted plate store without a job file."""
    plates = R.compacted_plates(_listing(spark, root))
    name = F.concat_ws(ID_SEP, SOURCE, BATCH, PLATE)
    existing = _job_files(spark, root).select(F.col("file_name"))
    jobs = plates.withColumn("job_name", name).withColumn("file_name", F.concat(F.col("job_name"), F.lit(".txt")))
    jobs = jobs.join(existing, "file_name", "left_anti")
    return jobs.select("job_name", *PLATE_KEYS, F.lit("todo").alias("status"), "plate_path")


def _added_jobs(spark: SparkSession, out: str) -> DataFrame:
    """Job files that earlier releases appended."""
    try:
        return spark.read.schema(SCHEMAS["job_files"]).parquet(f"{out}/jobs")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS["job_files"])


def _all_jobs(spark: SparkSession, root: str, out: str) -> DataFrame:
    return _job_files(spark, root).unionByName(_added_jobs(spark, out))


def release_and_job_list(
    spark: SparkSession, root: str, release: str = DEFAULT_RELEASE, out_path: str | None = None, jobs_path: str | None = None
) -> DataFrame:
    """Stamp the release on every compacted plate and append a todo job for
    each plate that has none; existing jobs are left as they are.

    Jobs go where :func:`plate_transfer_run` claims them (its ``out_path``). Those
    appended by an earlier run are not appended again, so a rerun adds nothing.
    """
    out = out_path or output_root(spark, f"release/{release}", root)
    plates = R.compacted_plates(_listing(spark, root)).select(*PLATE_KEYS)
    channel_map_rows(spark, plates, release).write.mode("overwrite").partitionBy(*PLATE_KEYS).json(
        f"{out}/channel_map"
    )
    jobs = new_jobs(spark, root)
    ledger = jobs_path or output_root(spark, "transfer", root)
    files = jobs.select(
        F.concat("job_name", F.lit(".txt")).alias("file_name"),
        F.concat_ws("\n", "status", "plate_path", F.lit("---"), F.lit("")).alias("body"),
        F.current_timestamp().alias("modified_at"),
    )
    fresh = files.join(_added_jobs(spark, ledger).select("file_name"), "file_name", "left_anti")
    fresh.write.mode("append").parquet(f"{ledger}/jobs")
    return jobs


def scan_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Status, plate folder, validity and log facts of every job file."""
    return L.job_facts(_job_files(spark, root))


def incomplete_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose file does not show a finished upload."""
    return L.incomplete_jobs(_job_files(spark, root))


def job_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total jobs and jobs per status."""
    return L.job_summary(_job_files(spark, root))


def ledger_repair_run(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Repair statuses and write the repaired job files: only the status
    line of changed jobs is rewritten, path and log lines stay as they were."""
    out = out_path or output_root(spark, "repaired_jobs", root)
    r = L.repair_jobs(_job_files(spark, root))
    files = r.where("changed").select(
        F.concat(F.col("job_name"), F.lit(".txt")).alias("file_name"),
        L.rewritten_body(F.col("body"), F.col("new_status")).alias("body"),
    )
    write_parquet(files, out)
    return r.select("job_name", "old_status", "new_status", "has_marker", "changed")


def log_line(spark: SparkSession, root: str) -> DataFrame:
    """Each job update with a message as a log line, and its time read back."""
    return L.render_log(Tables(spark, root).job_updates)


def transfer_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time from the last claim to the first success of each transfer."""
    return L.transfer_durations(Tables(spark, root).job_updates)


def transfer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files each valid job's plate folder holds against the number its log
    reports uploaded."""
    jobs = L.scan_jobs(_job_files(spark, root)).where(F.col("valid"))
    folders = jobs.select("plate_path").where(F.col("plate_path").isNotNull()).distinct()
    planned = R.files_under(folders, _listing(spark, root)).groupBy("plate_path").agg(
        F.count(F.lit(1)).alias("planned")
    )
    j = jobs.join(planned, "plate_path", "left")
    n = F.coalesce(F.col("planned"), F.lit(0)).cast("long")
    reported = L.uploaded_count(F.col("_log"))
    return j.select(
        "job_name",
        "status",
        n.alias("planned"),
        reported.alias("reported"),
        F.coalesce((reported == n) & (n > 0), F.lit(False)).alias("complete"),
    )


def plate_transfer_run(
    spark: SparkSession,
    root: str,
    k: int = 1,
    prefix: str = DEFAULT_TARGET_PREFIX,
    dry_run: bool = True,
    out_path: str | None = None,
) -> DataFrame:
    """Claim the next ``k`` todo jobs and plan (or, with ``dry_run=False``, run) the copy of every file
    of each claimed plate.

    A dry run changes nothing. A real run marks its jobs ongoing in the ledger before any copy, stores one outcome
    per file, and then appends each job's final status: ``success`` (with ``Successfully uploaded N files.``) only if
    every file was copied, else ``error``. The next run claims other jobs. Jobs that
    :func:`release_and_job_list` appended are claimed too. The plan is returned either way.
    """
    out = out_path or output_root(spark, "transfer", root)
    ledger, jobs = Ledger(spark, f"{out}/updates"), L.scan_jobs(_all_jobs(spark, root, out))
    claimed = ledger.next_jobs(jobs, k) if dry_run else ledger.claim(jobs, k)
    plan = planned_copies(claimed, _listing(spark, root), prefix)
    plan = plan.select("job_name", "src_path", "dst_key", F.col("size").alias("bytes"))
    if dry_run:
        return plan
    # Listed files are rows without their bytes: only a number of tasks of its own spreads the copies.
    write_parquet(copy_files(plan.repartition(spark.sparkContext.defaultParallelism * 4, "src_path")), f"{out}/outcomes")
    ledger.finish(claimed, spark.read.schema(OUTCOME).parquet(f"{out}/outcomes"))
    return plan


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished work batches of an earlier run and where to restart each."""
    return R.resume_after_stop(_listing(spark, root))


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """(work batch, stage) pairs of the current manifest still to do."""
    expected = build_manifest(spark, root).select(SOURCE, "snakemake_batch")
    return R.pending_batches(expected, _listing(spark, root)).select(SOURCE, "snakemake_batch", "stage")


def progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source progress of a run."""
    return R.progress_report(_listing(spark, root))


def daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Work batches finishing each stage per day."""
    return R.daily_throughput(_listing(spark, root))


def rerun_sites(spark: SparkSession, root: str) -> DataFrame:
    """Manifest sites of every unfinished work batch with the stage to
    restart from; sites of finished batches are left out, so their outputs
    stay untouched."""
    todo = R.resume_after_stop(_listing(spark, root)).select("snakemake_batch", "restart_stage")
    return build_manifest(spark, root).join(todo, "snakemake_batch")


def release_check(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Check every published plate before a release. The missing and foreign sites of plates that aren't ready are stored."""
    out = out_path or output_root(spark, "release_check", root)
    expected = build_manifest(spark, root).select("id", *plate_keys_from_id("id"))
    sites, plates = R.release_sites(_listing(spark, root), expected)
    sites = sites.checkpoint()
    checked = R.release_check(sites, plates).checkpoint()
    wrong = sites.where(~(F.col("expected") & F.col("stored") & F.col("compacted")))
    write_parquet(wrong.join(checked.where(~F.col("ready")), PLATE_KEYS, "left_semi"), f"{out}/sites_to_mend")
    return checked
