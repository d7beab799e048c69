"""Design trial selections by sampling wells and plates.

Draws are reproducible: a well's rank inside its plate comes from a seeded
64-bit hash of its keys, never from row order, so the same seed picks the
same wells however the data is partitioned. Every ranking window is
bounded by one plate (at most 384 wells) or by the small per-plate and
per-batch tables, never by a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellplex.sources.tables import BATCH, PLATE, PLATE_KEYS, SOURCE, WELL, WELL_KEYS


def draw_key(seed: int) -> Column:
    """Seeded pseudo-random order of wells, stable across partitionings."""
    return F.xxhash64(F.lit(seed), F.col(SOURCE), F.col(PLATE), F.col(WELL))


def one_well_per_plate(wells: DataFrame, seed: int = 0) -> DataFrame:
    """One uniformly drawn well of every plate.

    ``min_by`` is an aggregate with a map-side partial step, so no plate's
    wells are gathered in one place.
    """
    w = wells.select(*WELL_KEYS).distinct()
    picked = w.groupBy(*PLATE_KEYS).agg(
        F.min_by(F.col(WELL), F.struct(draw_key(seed), F.col(WELL))).alias(WELL)
    )
    return picked.select(*WELL_KEYS)


def wells_per_plate(wells: DataFrame) -> DataFrame:
    """Distinct wells of every (source, batch, plate)."""
    return wells.groupBy(*PLATE_KEYS).agg(F.count_distinct(WELL).alias("n_wells"))


def random_wells(wells: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """``min(n, wells of the plate)`` distinct wells drawn per plate."""
    w = wells.select(*WELL_KEYS).distinct()
    order = Window.partitionBy(*PLATE_KEYS).orderBy(draw_key(seed), F.col(WELL))
    return w.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")


def first_ranked(df: DataFrame, part: list[str], order: str, k: int) -> DataFrame:
    """Distinct ``part + [order]`` rows whose ``order`` value is among the
    first ``k`` in ascending text order within ``part``."""
    keys = df.select(*part, order).distinct()
    w = Window.partitionBy(*part).orderBy(order)
    return keys.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def hierarchical_sample(
    wells: DataFrame, n_batches: int = 3, n_plates: int = 3, n_wells: int = 5, seed: int = 0
) -> DataFrame:
    """First batches per source, first plates per batch, random wells per plate."""
    batches = first_ranked(wells, [SOURCE], BATCH, n_batches)
    kept = wells.join(batches, [SOURCE, BATCH], "left_semi")
    plates = first_ranked(kept, [SOURCE, BATCH], PLATE, n_plates)
    kept = kept.join(plates, PLATE_KEYS, "left_semi")
    return random_wells(kept, n_wells, seed)


def quota_sample(wells: DataFrame, total_wells: int = 150_000, min_wells: int = 250) -> DataFrame:
    """Whole plates per source until each source reaches its well quota.

    Plates with more than ``min_wells`` distinct wells qualify. The quota is
    ``total_wells`` floor-divided by the sources that still have a plate.
    Per source, plates in (batch, plate) order are kept while the wells of
    the plates before them stay below the quota, so the plate that reaches
    or crosses it is kept. The windows run over the per-plate table only;
    the number of sources reaches the driver as one scalar.
    """
    plates = wells_per_plate(wells).where(F.col("n_wells") > min_wells)
    n_sources = plates.select(F.count_distinct(SOURCE)).first()[0]
    quota = total_wells // n_sources if n_sources else None
    before = Window.partitionBy(SOURCE).orderBy(BATCH, PLATE).rowsBetween(Window.unboundedPreceding, -1)
    ranked = plates.withColumn("_prior", F.sum("n_wells").over(before)).withColumn(
        "quota", F.lit(quota).cast("long")
    )
    kept = ranked.where(F.coalesce("_prior", F.lit(0)) < F.col("quota"))
    return kept.select(*PLATE_KEYS, F.col("n_wells").cast("long").alias("n_wells"), "quota")


def sampled_wells_per_source(kept_plates: DataFrame) -> DataFrame:
    """Per source: plates kept, wells reached, quota and whether it is met."""
    return kept_plates.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("n_plates"),
        F.sum("n_wells").cast("long").alias("wells"),
        F.max("quota").alias("quota"),
    ).withColumn("reached", F.col("wells") >= F.col("quota"))


def selection_body(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row holding a spec body whose filters are exactly ``rows``.

    Filters are sorted by their values so the same rows always give the
    same text. A design holds at most one filter per well of a small trial
    (or one per plate), so the body is bounded by the plate count; larger
    selections should stay tables.
    """
    filt = F.struct(*[F.col(c) for c in columns])
    agg = rows.agg(F.array_sort(F.collect_list(filt)).alias("samples"))
    return agg.select(F.to_json(F.struct("samples")).alias("body"))
