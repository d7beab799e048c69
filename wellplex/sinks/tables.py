"""Writers for the tables a run produces.

Every writer replaces its target atomically through Spark's commit
protocol: a task that runs twice, or an executor lost half-way, never
leaves a partial or doubled copy behind.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    **options: str,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``dynamic=True`` only the partitions present in ``df`` are
    replaced, so rewriting some plates leaves the other plates untouched.
    """
    w = df.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    for k, v in options.items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


OUTPUT_DIR = "spark.wellplex.output.dir"


def output_root(spark: SparkSession, name: str, root: str) -> str:
    """The folder of a job's outputs for the tables in ``root``.

    It lies under ``spark.wellplex.output.dir``, or else under
    ``spark.checkpoint.dir``. Both must name shared storage. The path is the
    same in every application, so ledgers and streams go on after a restart,
    and differs between inputs. Where only ``setCheckpointDir`` was called,
    outputs last as long as the application.
    """
    base = spark.conf.get(OUTPUT_DIR, None) or spark.conf.get("spark.checkpoint.dir", None)
    base = base or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(f"set {OUTPUT_DIR} to a shared folder for job outputs")
    return f"{base.rstrip('/')}/wellplex/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}/{name}"
