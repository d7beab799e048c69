"""Health checks of the raw metadata tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellplex.sources.tables import BATCH, CHANNELS, PLATE, PLATE_KEYS, SITE, SOURCE, WELL

TABLE_KEYS = {
    "plate": [SOURCE, PLATE],
    "well": [SOURCE, PLATE, WELL],
    "compound": ["Metadata_JCP2022"],
    "orf": ["Metadata_JCP2022"],
}


def key_health(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct rows, rows with a null key, and keys that occur with
    two or more different whole rows, for one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = per_row.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_variants"),
        F.sum("_copies").alias("_rows"),
        F.sum(F.when(null_key, F.col("_copies")).otherwise(0)).alias("_null_rows"),
    )
    totals = per_key.agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_variants").alias("n_distinct"),
        F.sum("_null_rows").alias("null_key_rows"),
        F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["n_rows", "n_distinct", "null_key_rows", "conflicting_keys"]],
    )


def dropped_wells(plate: DataFrame, well: DataFrame, compound: DataFrame, orf: DataFrame) -> DataFrame:
    """Wells the compound join drops, counted per plate and reason:
    ``null_id``, ``orf`` (a gene perturbation) or ``unknown``."""
    p = plate.select(SOURCE, PLATE, BATCH).distinct()
    w = well.select(SOURCE, PLATE, WELL, "Metadata_JCP2022").distinct().join(p, [SOURCE, PLATE])
    c = compound.select("Metadata_JCP2022").distinct().withColumn("_compound", F.lit(True))
    o = orf.select("Metadata_JCP2022").distinct().withColumn("_orf", F.lit(True))
    j = w.join(c, "Metadata_JCP2022", "left").join(o, "Metadata_JCP2022", "left")
    reason = (
        F.when(F.col("Metadata_JCP2022").isNull(), F.lit("null_id"))
        .when(F.col("_compound").isNotNull(), F.lit(None))
        .when(F.col("_orf").isNotNull(), F.lit("orf"))
        .otherwise(F.lit("unknown"))
    )
    dropped = j.select(*PLATE_KEYS, reason.alias("reason")).where(F.col("reason").isNotNull())
    return dropped.groupBy(*PLATE_KEYS, "reason").agg(F.count(F.lit(1)).alias("n_wells"))


def _file_null() -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(f"FileName_Orig{c}").isNull() for c in CHANNELS])


def _no_slash() -> F.Column:
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(~F.col(f"PathName_Orig{c}").endswith("/"), F.lit(False)) for c in CHANNELS],
    )


def load_data_audit(load_data: DataFrame, plate: DataFrame, well: DataFrame) -> DataFrame:
    """Per plate of the load data: rows, sites, repeated rows, rows with a
    missing file name or a folder without a final slash, sites of wells the
    well table does not know, and whether the plate table lists the plate."""
    per_row = load_data.groupBy(*load_data.columns).agg(F.count(F.lit(1)).alias("_copies"))
    known = well.select(SOURCE, PLATE, WELL).distinct().withColumn("_known", F.lit(True))
    rows = per_row.join(known, [SOURCE, PLATE, WELL], "left")
    site = F.struct(F.col(WELL), F.col(SITE))
    agg = rows.groupBy(*PLATE_KEYS).agg(
        F.sum("_copies").alias("n_rows"),
        F.count_distinct(WELL, SITE).alias("n_sites"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(_file_null()).alias("null_file_rows"),
        F.count_if(_no_slash()).alias("no_slash_rows"),
        F.count_distinct(F.when(F.col("_known").isNull(), site)).alias("orphan_sites"),
    )
    listed = plate.select(*PLATE_KEYS).distinct().withColumn("in_plate", F.lit(True))
    out = agg.join(listed, PLATE_KEYS, "left")
    return out.select(
        *PLATE_KEYS,
        *[F.col(c).cast("long").alias(c) for c in
          ["n_rows", "n_sites", "repeated_rows", "null_file_rows", "no_slash_rows", "orphan_sites"]],
        F.coalesce(F.col("in_plate"), F.lit(False)).alias("in_plate"),
    )


def quarantined_site_rows(load_data: DataFrame) -> DataFrame:
    """Site rows to set aside: extra copies of a repeated row, rows with a
    missing file name, and rows whose folder lacks its final slash."""
    per_row = load_data.groupBy(*load_data.columns).agg(F.count(F.lit(1)).alias("copies"))
    reasons = F.filter(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated")),
            F.when(_file_null(), F.lit("null_file_name")),
            F.when(_no_slash(), F.lit("no_final_slash")),
        ),
        lambda r: r.isNotNull(),
    )
    return per_row.withColumn("reasons", reasons).where(F.size("reasons") > 0)
