"""From plate, well and compound metadata to a manifest of imaging sites.

The manifest is the unit of all later work: one row per imaged site of a
treated well, with its id, its work batch of 250 sites, the compound labels
and the five channel URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellplex.functions.keys import (
    BATCH_SIZE,
    channel_url,
    id_part,
    site_id,
    work_batch_name,
)
from wellplex.sources.tables import (
    BATCH,
    CHANNELS,
    PLATE,
    PLATE_KEYS,
    SITE,
    SITE_KEYS,
    SOURCE,
    WELL,
    WELL_KEYS,
)

WELL_COLUMNS = [
    SOURCE,
    PLATE,
    BATCH,
    "Metadata_PlateType",
    WELL,
    "Metadata_JCP2022",
    "Metadata_InChIKey",
    "Metadata_InChI",
]
"""Columns of a joined well that a selection may filter on."""

MANIFEST_COLUMNS = [
    "id",
    "snakemake_batch",
    SOURCE,
    "Metadata_PlateType",
    "Metadata_InChIKey",
    "Metadata_InChI",
] + [f"s3_Orig{c}" for c in CHANNELS]


def plate_wells(plate: DataFrame, well: DataFrame) -> DataFrame:
    """Wells with their plate's batch and type; repeated rows count once.

    Inner join on (source, plate); null keys never match.
    """
    p = plate.select(SOURCE, PLATE, BATCH, "Metadata_PlateType").distinct()
    w = well.select(SOURCE, PLATE, WELL, "Metadata_JCP2022").distinct()
    return w.join(p, [SOURCE, PLATE])


def treated_wells(plate: DataFrame, well: DataFrame, compound: DataFrame) -> DataFrame:
    """Wells joined to their plate and compound, one row per treated well.

    Wells whose perturbation id is null or not a compound drop out. The
    compound catalogue is small next to the wells, so the optimizer
    broadcasts it when its measured size allows.
    """
    c = compound.select("Metadata_JCP2022", "Metadata_InChIKey", "Metadata_InChI").distinct()
    return plate_wells(plate, well).join(c, "Metadata_JCP2022").select(*WELL_COLUMNS)


def distinct_sites(load_data: DataFrame) -> DataFrame:
    """Site rows of the load data with identical repeated rows once."""
    return load_data.distinct()


SITES_AT_ONCE = 50_000
"""Site rows that one task removes repeated rows from and joins, about 100 MB."""


def site_parts(load_data: DataFrame) -> int | None:
    """In how many parts a stored site table is worked on; None where it is small enough for Spark to choose.

    Spark chooses by compressed size, but URLs and paths take many times that room in memory.
    """
    n = -(-load_data.count() // SITES_AT_ONCE)
    return max(n, load_data.sparkSession.sparkContext.defaultParallelism) if n > 1 else None


def well_sites(
    wells: DataFrame, load_data: DataFrame, extra_keys: list[str] | None = None, parts: int | None = None
) -> DataFrame:
    """Expand wells to their imaged sites.

    Wells are joined to the load data on source, batch, plate and well;
    identical repeated load-data rows count once. ``extra_keys`` columns of
    ``wells`` (such as a spec id) are carried along.

    The site rows are hash-partitioned by well once: removing repeated rows and
    the join with the wells both reuse that exchange. The join merges sorted rows,
    as site tables compress so well that their file size makes them look small
    enough to broadcast when they are not.
    """
    extra = list(extra_keys or [])
    w = wells.select(*extra, *WELL_KEYS, "Metadata_PlateType", "Metadata_InChIKey", "Metadata_InChI")
    return w.join(_sites_by_well(load_data, parts).hint("merge"), WELL_KEYS)


def _sites_by_well(load_data: DataFrame, parts: int | None) -> DataFrame:
    return distinct_sites(load_data.repartition(parts, *WELL_KEYS) if parts else load_data.repartition(*WELL_KEYS))


def site_number(site: Column | str = SITE) -> Column:
    """The site read as a number, null when it is not one."""
    s = F.col(site) if isinstance(site, str) else site
    return s.try_cast("long")


def assign_batches(sites: DataFrame, group_keys: list[str] | None = None, size: int = BATCH_SIZE) -> DataFrame:
    """Number the sites of each source and cut them into work batches.

    Within ``group_keys`` and source, sites are ordered by batch, plate,
    well (text order) and the site read as a number. ``position`` counts
    from 0 in that order and ``snakemake_batch`` is
    ``{source}_snakemake_batch_{position div size}``.

    A source can hold millions of sites, so no single task ranks a whole
    source. Sites are ranked inside their plate (at most a few thousand
    rows), plate sizes are summed into running offsets over the small
    per-plate table, and the offset is added back by a join that needs no
    new shuffle of the site rows: they are already partitioned by plate.
    """
    group = list(group_keys or [])
    plate_part = group + PLATE_KEYS
    within_plate = Window.partitionBy(*plate_part).orderBy(
        F.col(WELL), site_number().asc_nulls_first(), F.col(SITE)
    )
    ranked = sites.withColumn("_rank", F.row_number().over(within_plate) - F.lit(1))
    plate_sizes = ranked.groupBy(*plate_part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = plate_sizes.select(*plate_part, _sites_before([*group, SOURCE], [BATCH, PLATE]).alias("_offset"))
    out = ranked.hint("merge").join(offsets, plate_part).withColumn("position", (F.col("_offset") + F.col("_rank")).cast("long"))
    return out.withColumn("snakemake_batch", work_batch_name(SOURCE, "position", size)).drop("_rank", "_offset")


def _sites_before(within: list[str], order: list[str]) -> Column:
    """The sum of ``_n`` over the rows before this one."""
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(before), F.lit(0))


def batched_sites(
    wells: DataFrame, load_data: DataFrame, group_keys: list[str], parts: int | None = None, size: int = BATCH_SIZE
) -> DataFrame:
    """The sites of every group's wells, numbered and cut into work batches as by :func:`assign_batches`.

    Groups share wells, so the expanded rows are many times larger than the site table. They are made last and never
    shuffled here: sites are ranked once, inside their well, and each group's wells carry the number of sites before them.
    """
    sites, plate_part = _sites_by_well(load_data, parts), [*group_keys, *PLATE_KEYS]
    w = wells.select(*group_keys, *WELL_KEYS, "Metadata_PlateType", "Metadata_InChIKey", "Metadata_InChI")
    w = w.join(sites.groupBy(*WELL_KEYS).agg(F.count(F.lit(1)).alias("_n")).hint("merge"), WELL_KEYS)
    plate_sizes = w.groupBy(*plate_part).agg(F.sum("_n").alias("_n"))
    offsets = plate_sizes.select(*plate_part, _sites_before([*group_keys, SOURCE], [BATCH, PLATE]).alias("_offset"))
    w = w.withColumn("_first", _sites_before(plate_part, [WELL])).drop("_n").join(offsets, plate_part)

    within_well = Window.partitionBy(*WELL_KEYS).orderBy(site_number().asc_nulls_first(), F.col(SITE))
    ranked = sites.withColumn("_rank", F.row_number().over(within_well) - F.lit(1))
    out = w.join(ranked.hint("merge"), WELL_KEYS)
    out = out.withColumn("position", (F.col("_offset") + F.col("_first") + F.col("_rank")).cast("long"))
    return out.withColumn("snakemake_batch", work_batch_name(SOURCE, "position", size)).drop("_rank", "_first", "_offset")


def with_channel_urls(df: DataFrame) -> DataFrame:
    return df.select("*", *[channel_url(c).alias(f"s3_Orig{c}") for c in CHANNELS])


def imaged_sites(plate: DataFrame, well: DataFrame, compound: DataFrame, load_data: DataFrame) -> DataFrame:
    """All imaged sites of all treated wells with ids and URLs, for work that needs no batches."""
    sites = well_sites(treated_wells(plate, well, compound), load_data, parts=site_parts(load_data))
    return with_channel_urls(sites).withColumn("id", site_id())


def manifest_sites(plate: DataFrame, well: DataFrame, compound: DataFrame, load_data: DataFrame) -> DataFrame:
    """All imaged sites of all treated wells with ids, batches and URLs.

    Keeps the site keys and ``position`` next to the manifest columns, for
    operators that need them.
    """
    return assign_batches(imaged_sites(plate, well, compound, load_data))


def build_manifest(plate: DataFrame, well: DataFrame, compound: DataFrame, load_data: DataFrame) -> DataFrame:
    """The full manifest: one row per imaged site of every treated well."""
    return manifest_sites(plate, well, compound, load_data).select(*MANIFEST_COLUMNS)


def index_in_batch(batched: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """0-based position of each site within its work batch."""
    return batched.select("id", "snakemake_batch", (F.col("position") % F.lit(size)).alias("index"))


def manifest_slice(batched: DataFrame, source: str, batch: str, size: int = BATCH_SIZE) -> DataFrame:
    """Manifest rows of one source and work batch, with their batch index.

    Both filters are plain equalities on stored columns, so a stored
    manifest is read only where its statistics allow.
    """
    rows = batched.filter((F.col(SOURCE) == F.lit(source)) & (F.col("snakemake_batch") == F.lit(batch)))
    return rows.select(
        (F.col("position") % F.lit(size)).alias("index"),
        "id",
        "snakemake_batch",
        SOURCE,
        "Metadata_PlateType",
        "Metadata_InChIKey",
        "Metadata_InChI",
    )


def distinct_units(manifest: DataFrame) -> DataFrame:
    """Per source: plates, imaging batches, work batches and sites."""
    m = manifest.select(
        id_part("id", 0).alias("_source"),
        id_part("id", 1).alias("_batch"),
        id_part("id", 2).alias("_plate"),
        "snakemake_batch",
    )
    return m.groupBy(F.col("_source").alias(SOURCE)).agg(
        F.count_distinct("_batch", "_plate").alias("n_plates"),
        F.count_distinct("_batch").alias("n_batches"),
        F.count_distinct("snakemake_batch").alias("n_work_batches"),
        F.count(F.lit(1)).alias("n_sites"),
    )


def lookup_unique(wanted_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Look up each wanted site id in the manifest.

    ``n_matches`` counts manifest rows with the id; anything but exactly one
    is a violation. Counting per id before the join keeps the join one to
    one, so a repeated id cannot multiply rows.
    """
    counts = manifest.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_matches"), F.first("Metadata_InChIKey").alias("_key")
    )
    w = wanted_ids.select("id").distinct()
    j = w.join(counts, "id", "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("long")
    return j.select(
        "id",
        n.alias("n_matches"),
        (n == 1).alias("ok"),
        F.when(n == 1, F.col("_key")).alias("Metadata_InChIKey"),
    )


def wanted_plates(plate: DataFrame, well: DataFrame) -> DataFrame:
    """Distinct (source, batch, plate) of the wells the metadata knows."""
    return plate_wells(plate, well).select(*PLATE_KEYS).distinct()


def scan_load_data(load_data: DataFrame, plates: DataFrame) -> DataFrame:
    """Distinct load-data rows of the wanted plates only.

    A left-semi join against the small plate list; when the site tables
    are stored partitioned by plate, the same join prunes whole files at
    run time (dynamic partition pruning).
    """
    return load_data.join(plates, PLATE_KEYS, "left_semi").distinct()


def site_ids(load_data: DataFrame) -> DataFrame:
    """One row per distinct site key with its id."""
    return load_data.select(*SITE_KEYS).distinct().withColumn("id", site_id())
