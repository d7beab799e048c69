"""Jobs over plate and well metadata: sampling designs and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.operators import audit as A
from wellplex.operators import manifest as M
from wellplex.operators import sampling as SP
from wellplex.sinks.tables import output_root, write_parquet
from wellplex.sources.tables import PLATE_KEYS, SCHEMAS, WELL_KEYS, Tables


def _plate_wells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.plate_wells(t.plate, t.well)


def wells_per_plate(spark: SparkSession, root: str) -> DataFrame:
    """Distinct wells of every plate, the basis of plate sampling."""
    return SP.wells_per_plate(_plate_wells(spark, root))


def _save_design(spark: SparkSession, root: str, rows: DataFrame, columns: list[str], name: str, out_path: str | None) -> str:
    """Store the designed rows as a table and as a spec body (one JSON text file)."""
    out = out_path or output_root(spark, f"designs/{name}", root)
    write_parquet(rows, f"{out}/rows")
    body = SP.selection_body(spark.read.parquet(f"{out}/rows"), columns)
    body.write.mode("overwrite").text(f"{out}/spec")
    return out


def design_one_well_per_plate(
    spark: SparkSession, root: str, seed: int = 0, out_path: str | None = None
) -> DataFrame:
    """One random well of every plate, stored as a selection spec."""
    rows = SP.one_well_per_plate(_plate_wells(spark, root), seed)
    out = _save_design(spark, root, rows, WELL_KEYS, "one_well_per_plate", out_path)
    return spark.read.parquet(f"{out}/rows").select(*WELL_KEYS)


def design_hierarchical_sample(
    spark: SparkSession, root: str, seed: int = 0, out_path: str | None = None
) -> DataFrame:
    """First 3 batches per source, first 3 plates per batch and 5 random
    wells per plate, stored as a selection spec."""
    rows = SP.hierarchical_sample(_plate_wells(spark, root), 3, 3, 5, seed)
    out = _save_design(spark, root, rows, WELL_KEYS, "hierarchical_sample", out_path)
    return spark.read.parquet(f"{out}/rows").select(*WELL_KEYS)


def design_quota_sample(
    spark: SparkSession, root: str, total_wells: int = 150_000, out_path: str | None = None
) -> DataFrame:
    """Whole plates per source up to a well quota, stored as a spec of plate filters."""
    rows = SP.quota_sample(_plate_wells(spark, root), total_wells)
    out = _save_design(spark, root, rows, PLATE_KEYS, "quota_sample", out_path)
    return spark.read.parquet(f"{out}/rows").select(*PLATE_KEYS, "n_wells", "quota")


def sampled_wells_per_source(spark: SparkSession, root: str, total_wells: int = 150_000) -> DataFrame:
    """Wells the quota sample reaches in each source against its quota."""
    return SP.sampled_wells_per_source(SP.quota_sample(_plate_wells(spark, root), total_wells))


def dropped_wells(spark: SparkSession, root: str) -> DataFrame:
    """Wells the compound join drops, per plate and reason."""
    t = Tables(spark, root)
    return A.dropped_wells(t.plate, t.well, t.compound, t.orf)


def scan_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Size and key health of the four dimension tables, read as text."""
    t = Tables(spark, root)
    parts = [A.key_health(name, getattr(t, name), keys) for name, keys in A.TABLE_KEYS.items()]
    assert all(f.dataType.simpleString() == "string" for n in A.TABLE_KEYS for f in SCHEMAS[n].fields)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_data_audit(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Per plate checks of the site tables; malformed rows are set aside."""
    t = Tables(spark, root)
    out = out_path or output_root(spark, "load_data_quarantine", root)
    write_parquet(A.quarantined_site_rows(t.load_data), out)
    return A.load_data_audit(t.load_data, t.plate, t.well)
