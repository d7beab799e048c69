"""Operators over published cells: one row per cell with its crop.

The cell table is by far the largest table of a screen (a crop of
7 x 150 x 150 float32 values is 630 KB), so these operators follow three
rules:

* Work that needs no pixels selects key columns only, so the Parquet scan
  never reads the crops.
* Per-cell results are computed where the cell lies and repeated copies of
  a cell are removed afterwards on the small result rows: copies are
  identical, so their results are too, and no crop is shuffled just to
  remove duplicates.
* When crops must move (regrouping by plate or compound), one range
  exchange on the site id both removes the copies and lays out the output,
  so each task writes a contiguous run of sites and few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellplex.functions import crops as C
from wellplex.functions.keys import CROP_CHANNELS, ID_SEP, batch_source, channel_name, equivalent_diameter, id_parts
from wellplex.sources.tables import BATCH, PLATE, PLATE_KEYS, SITE, SOURCE, WELL

CELL_KEY = ["id", "cell_id"]
SHARD_SIZE = 4096


def cell_keys(cells: DataFrame) -> DataFrame:
    """Distinct cells with their plate keys, without reading crops."""
    return cells.select(*CELL_KEY, *PLATE_KEYS).dropDuplicates(CELL_KEY)


def distinct_cells_by_site(cells: DataFrame) -> DataFrame:
    """Cells with repeated copies removed, range-partitioned by site id.

    The range exchange on ``id`` satisfies the de-duplication on
    ``(id, cell_id)``, so the crops cross the network once.
    """
    return cells.repartitionByRange("id").dropDuplicates(CELL_KEY)


def scan_cells(cells: DataFrame) -> DataFrame:
    """Every distinct cell with its plate keys and crop layout checks."""
    per_row = cells.select(
        *PLATE_KEYS, *CELL_KEY, C.n_values("crop").alias("n_values"), C.is_valid("crop").alias("valid")
    )
    return per_row.dropDuplicates(CELL_KEY)


def cell_channel(cells: DataFrame, channel: str = "DNA") -> DataFrame:
    """One named plane of every distinct cell's crop."""
    idx = CROP_CHANNELS.index(channel)
    per_row = cells.select(*CELL_KEY, F.lit(channel).alias("channel"), C.plane("crop", idx).alias("plane"))
    return per_row.dropDuplicates(CELL_KEY)


def channel_names(cells: DataFrame) -> DataFrame:
    """Every plane index that occurs in the crops, with its channel name.

    Every crop's indexes run from 0, so their union is 0 up to the largest
    plane count minus one: one aggregate instead of a row per plane.
    """
    top = cells.agg(F.max(F.get(F.col("crop.shape"), 0)).alias("_n"))
    idx = top.where("_n > 0").select(F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("channel_index"))
    return idx.select(F.col("channel_index").cast("int"), channel_name("channel_index").alias("channel_name"))


def cell_diameters(cells: DataFrame) -> DataFrame:
    """Area and equivalent diameter of the nucleus and cell of every crop."""
    per_row = cells.select(*CELL_KEY, C.mask_areas("crop").alias("a"))
    out = per_row.select(
        *CELL_KEY,
        F.col("a.nucleus_area").alias("nucleus_area"),
        F.col("a.cell_area").alias("cell_area"),
        equivalent_diameter("a.nucleus_area").alias("nucleus_diameter"),
        equivalent_diameter("a.cell_area").alias("cell_diameter"),
    )
    return out.dropDuplicates(CELL_KEY)


def diameters_long(diameters: DataFrame) -> DataFrame:
    """One row per cell and compartment with a known diameter."""
    return diameters.select(
        *CELL_KEY,
        F.explode(
            F.array(
                F.struct(F.lit("nucleus").alias("compartment"), F.col("nucleus_diameter").alias("diameter")),
                F.struct(F.lit("cell").alias("compartment"), F.col("cell_diameter").alias("diameter")),
            )
        ).alias("d"),
    ).select(*CELL_KEY, "d.compartment", "d.diameter").where(F.col("diameter").isNotNull())


def diameter_stats(diameters: DataFrame) -> DataFrame:
    """Per compartment: n, mean, population sd, max and the 1, 2, 3 sd bands."""
    agg = diameters_long(diameters).groupBy("compartment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("diameter").alias("mean"),
        F.stddev_pop("diameter").alias("sd"),
        F.max("diameter").alias("max"),
    )
    bands = []
    for k in (1, 2, 3):
        bands += [
            (F.col("mean") - F.lit(k) * F.col("sd")).alias(f"lo{k}"),
            (F.col("mean") + F.lit(k) * F.col("sd")).alias(f"hi{k}"),
        ]
    return agg.select("compartment", "n", "mean", "sd", "max", *bands)


def diameter_distribution(diameters: DataFrame) -> DataFrame:
    """Exact extremes and quartiles per compartment, linearly interpolated.

    ``percentile`` keeps a count per distinct value and merges partial
    counts across tasks. Diameters derive from integer pixel areas bounded
    by the crop size, so the state stays small however many cells there are.
    """
    q = diameters_long(diameters).groupBy("compartment").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("diameter").alias("min"),
        F.percentile("diameter", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("diameter").alias("max"),
    )
    return q.select(
        "compartment", "n", "min",
        F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q3"), "max",
    )


def diameter_quantiles_approx(diameters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per compartment; rank error at most n / accuracy."""
    levels = [0.25, 0.5, 0.75]
    q = diameters_long(diameters).groupBy("compartment").agg(
        F.percentile_approx("diameter", levels, accuracy).alias("_q")
    )
    return q.select(
        "compartment",
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("q"), F.col("_q").alias("value"))).alias("z"),
    ).select("compartment", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def count_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells per site, per plate and overall, in one pass."""
    keys = cell_keys(cells)
    r = keys.rollup(SOURCE, BATCH, PLATE, "id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, F.lit("site")).when(F.col("_g") == 1, F.lit("plate")).when(
        F.col("_g") == 15, F.lit("all")
    )
    return r.select(level.alias("level"), SOURCE, BATCH, PLATE, "id", "n_cells").where(F.col("level").isNotNull())


def plate_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells with the plate, well and site their id names.

    Source, batch and plate are the first three parts of the id, well and
    site the last two, so a cell always lands in the plate of its id, never
    in the plate of the work batch that produced it.
    """
    d = distinct_cells_by_site(cells)
    parts = id_parts("id")
    per_site = Window.partitionBy("id")
    return d.select(
        F.get(parts, 0).alias(SOURCE),
        F.get(parts, 1).alias(BATCH),
        F.get(parts, 2).alias(PLATE),
        F.element_at(parts, -2).alias(WELL),
        F.element_at(parts, -1).alias(SITE),
        "id",
        "cell_id",
        F.count(F.lit(1)).over(per_site).alias("n_site_cells"),
        "crop",
    )


def site_ordinals(cells: DataFrame) -> DataFrame:
    """Distinct cells with their 0-based rank by ``cell_id`` within the site."""
    d = distinct_cells_by_site(cells)
    w = Window.partitionBy("id").orderBy("cell_id")
    return d.withColumn("ordinal", (F.row_number().over(w) - 1).cast("long"))


def shard_cells(cells: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Each cell's ordinal in its site, its shard and its offset in the shard."""
    o = site_ordinals(cells)
    return o.select(
        "id", "cell_id", "ordinal",
        (F.col("ordinal") / F.lit(shard_size)).cast("long").alias("shard"),
        (F.col("ordinal") % F.lit(shard_size)).alias("offset"),
        "crop",
    )


def site_index(cell_sites: DataFrame, site_columns: list[str]) -> DataFrame:
    """Per site: distinct cells and their ids in ascending order, plus the
    given site columns. Bounded by the cells of one site."""
    return cell_sites.groupBy("id", *site_columns).agg(
        F.count_distinct("cell_id").alias("n_cells"),
        F.array_sort(F.collect_set("cell_id")).alias("cell_ids"),
    )


def work_batch_sources(cells: DataFrame) -> DataFrame:
    """Source named by each work batch, and whether all its cells agree."""
    b = cells.select("snakemake_batch", SOURCE).withColumn("_named", batch_source("snakemake_batch"))
    return b.groupBy("snakemake_batch").agg(
        F.first("_named").alias(SOURCE),
        F.bool_and(F.col("_named") == F.col(SOURCE)).alias("matches"),
    )


def first_cell_planes(cells: DataFrame) -> DataFrame:
    """The seven named planes of the first cell (smallest id, then cell_id).

    The first key is found on key columns only; the scan then looks for
    that key, so it skips files and row groups without it.
    """
    first = cells.select(*CELL_KEY).orderBy(*CELL_KEY).first()
    wanted = F.lit(False) if first is None else F.col("id").eqNullSafe(first[0]) & F.col("cell_id").eqNullSafe(first[1])
    row = cells.where(wanted).dropDuplicates(CELL_KEY)
    idx = F.explode(F.sequence(F.lit(0), F.lit(len(CROP_CHANNELS) - 1))).alias("channel_index")
    planes = row.select(*CELL_KEY, "crop", idx)
    return planes.select(
        *CELL_KEY,
        F.col("channel_index").cast("int").alias("channel_index"),
        channel_name("channel_index").alias("channel_name"),
        C.plane("crop", F.col("channel_index")).alias("plane"),
    )


def well_profiles(cells: DataFrame) -> DataFrame:
    """Per well: its cells, and the means of their diameters and channel intensities.

    Crops are reduced to seven numbers where they lie, and copies are removed from these.
    """
    usable = C.is_valid("crop") & (F.size("crop.shape") == 3) & (F.get("crop.shape", 0) == 7)
    per_row = cells.where(usable).select(*CELL_KEY, C.mask_areas("crop").alias("a"), C.channel_means("crop").alias("m"))
    distinct = per_row.dropDuplicates(CELL_KEY).withColumn("_parts", F.split("id", ID_SEP, -1)).where(F.size("_parts") == 5)
    names = [SOURCE, BATCH, PLATE, WELL]
    diameters = {f"{x}_diameter": equivalent_diameter(F.col(f"a.{x}_area")) for x in ("nucleus", "cell")}
    return distinct.groupBy(*[F.get("_parts", k).alias(n) for k, n in enumerate(names)]).agg(
        F.count(F.lit(1)).alias("n_cells"),
        *[F.avg(value).alias(name) for name, value in diameters.items()],
        *[F.avg(f"m.{c}").alias(c) for c in C.CHANNEL_MEANS],
    )


def file_counts(stored: DataFrame) -> DataFrame:
    """Per written file of a cell table: its cells, its sites, and the sites that another file has too. Crops aren't read."""
    per_site = stored.select("id", F.col("_metadata.file_name").alias("file")).groupBy("id", "file").agg(F.count(F.lit(1)).alias("n"))
    split = per_site.groupBy("id").agg(F.count(F.lit(1)).alias("n_files"))
    return per_site.join(split, "id").groupBy("file").agg(
        F.sum("n").alias("n_cells"), F.count(F.lit(1)).alias("n_sites"), F.count_if(F.col("n_files") > 1).alias("n_split_sites")
    )
