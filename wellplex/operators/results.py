"""Read the state of a run from the listing of its results tree.

Every finished step of the pipeline leaves a file at a known path, so the
listing alone tells which work batches finished which stage, which plates
have stores, and what a restart must redo.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellplex.functions.keys import compacted_twin, source_of_batch, target_key
from wellplex.sources.tables import BATCH, PLATE, PLATE_KEYS, SOURCE

STAGES = ["images", "segmentation", "extraction", "aggregation"]
"""Processing stages of a work batch, in order."""

STAGE_PATTERNS = {
    "images": (r"results/images/([^/]+)\.npy$", None),
    "segmentation": (r"results/segmentation/([^/]+)/([^/]+)/input_segmentation\.h5$", 1),
    "extraction": (r"results/extraction/([^/]+)/([^/]+)/extracted_single_cells\.h5$", 1),
    "aggregation": (r"results/checkpoints/aggregate_plate_batch/([^/]+)/([^/]+)\.ckpt$", 1),
}
"""Path of each stage's output: the batch name, and for all but images the
source folder before it (group 1)."""

NEEDS_BYTES = {"images": True, "segmentation": True, "extraction": True, "aggregation": False}
"""Whether a stage's output must be non-empty to count as done (a checkpoint may be empty)."""

STORE_TIER_PATTERN = (
    r"/aggregated/({tier})/[^/]+/[^/]+/([^/]+)/workspace/segmentation/objects/([^/]+)/([^/]+)/"
)


def stage_files(listing: DataFrame) -> DataFrame:
    """One row per listing path that is a stage output: stage, batch, the
    source folder in the path (null for images), and whether it counts as done."""
    parts = []
    for stage, (pattern, src_group) in STAGE_PATTERNS.items():
        batch_group = 1 if src_group is None else 2
        b = F.regexp_extract("path", pattern, batch_group)
        folder = F.lit(None).cast("string") if src_group is None else F.regexp_extract("path", pattern, src_group)
        ok = F.lit(True) if not NEEDS_BYTES[stage] else F.col("size") > 0
        parts.append(
            F.when(
                F.col("path").rlike(pattern),
                F.struct(F.lit(stage).alias("stage"), b.alias("snakemake_batch"), folder.alias("folder"), ok.alias("ok")),
            )
        )
    found = listing.select("path", "size", "modified_at", F.filter(F.array(*parts), lambda x: x.isNotNull()).alias("m"))
    rows = found.select("path", "size", "modified_at", F.explode("m").alias("m"))
    return rows.select("path", "size", "modified_at", "m.stage", "m.snakemake_batch", "m.folder", "m.ok")


def done_stage_files(files: DataFrame, source: Column) -> DataFrame:
    """Stage files that mark their batch done: non-empty where required and
    filed under the batch's source."""
    return files.where(F.col("ok") & (F.col("folder").isNull() | (F.col("folder") == source)))


def batch_stages(listing: DataFrame) -> DataFrame:
    """Per work batch named in any stage path: its source and whether each
    stage is done."""
    files = stage_files(listing).withColumn(SOURCE, source_of_batch("snakemake_batch"))
    done = done_stage_files(files, F.col(SOURCE))
    flags = done.groupBy("snakemake_batch").agg(
        *[F.bool_or(F.col("stage") == s).alias(s) for s in STAGES]
    )
    batches = files.select("snakemake_batch", SOURCE).distinct()
    j = batches.join(flags, "snakemake_batch", "left")
    return j.select("snakemake_batch", SOURCE, *[F.coalesce(F.col(s), F.lit(False)).alias(s) for s in STAGES])


def first_missing_stage() -> Column:
    return reduce(
        lambda acc, s: acc.when(~F.col(s), F.lit(s)),
        STAGES[1:],
        F.when(~F.col(STAGES[0]), F.lit(STAGES[0])),
    )


def resume_after_stop(listing: DataFrame) -> DataFrame:
    """Work batches with an unfinished stage and the first stage to redo."""
    b = batch_stages(listing)
    return b.select("snakemake_batch", SOURCE, first_missing_stage().alias("restart_stage")).where(
        F.col("restart_stage").isNotNull()
    )


def pending_batches(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """(batch, stage) pairs of the expected work batches whose output is
    missing or empty.

    ``expected`` holds (Metadata_Source, snakemake_batch).
    """
    files = stage_files(listing)
    exp = expected.select(SOURCE, "snakemake_batch").distinct()
    wanted = exp.select(SOURCE, "snakemake_batch", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    done = files.join(exp, "snakemake_batch")
    done = done_stage_files(done, F.col(SOURCE)).select("snakemake_batch", "stage").distinct()
    return wanted.join(done, ["snakemake_batch", "stage"], "left_anti")


def progress_report(listing: DataFrame) -> DataFrame:
    """Per source: work batches, batches done per stage, percent extracted
    (rounded half to even) and whether the source is marked finished."""
    b = batch_stages(listing)
    agg = b.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(s)).alias(n) for s, n in zip(STAGES, ["fetched", "segmented", "extracted", "aggregated"])],
    )
    finished = listing.select(
        F.regexp_extract("path", r"results/aggregated/aggregate_(.+)\.txt$", 1).alias(SOURCE)
    ).where(F.col(SOURCE) != "").distinct().withColumn("finished", F.lit(True))
    out = agg.join(finished, SOURCE, "left")
    pct = F.bround(F.lit(100.0) * F.col("extracted") / F.col("total"), 0).cast("long")
    return out.select(
        SOURCE, "total", "fetched", "segmented", "extracted", "aggregated",
        pct.alias("pct_extracted"), F.coalesce(F.col("finished"), F.lit(False)).alias("finished"),
    )


def daily_throughput(listing: DataFrame) -> DataFrame:
    """Work batches finishing each stage per UTC day."""
    files = stage_files(listing).withColumn(SOURCE, source_of_batch("snakemake_batch"))
    done = done_stage_files(files, F.col(SOURCE))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    return done.groupBy("stage", day.alias("day")).agg(F.count_distinct("snakemake_batch").alias("n_batches"))


def store_files(listing: DataFrame, tiers: list[str]) -> DataFrame:
    """Listing paths inside a plate store of the given tiers, with the tier
    and plate keys."""
    pattern = STORE_TIER_PATTERN.format(tier="|".join(tiers))
    return listing.select(
        "path",
        "size",
        F.regexp_extract("path", pattern, 1).alias("tier"),
        F.regexp_extract("path", pattern, 2).alias(SOURCE),
        F.regexp_extract("path", pattern, 3).alias(BATCH),
        F.regexp_extract("path", pattern, 4).alias(PLATE),
    ).where(F.col("tier") != "")


def plate_catalog(listing: DataFrame) -> DataFrame:
    """Plates with an (uncompacted) store: file count and bytes."""
    files = store_files(listing, ["by_plate"])
    return files.groupBy(*PLATE_KEYS).agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("total_bytes"))


def ordered_plates(catalog: DataFrame) -> DataFrame:
    """Plates in path order with their rank inside the source."""
    w = Window.partitionBy(SOURCE).orderBy(BATCH, PLATE)
    return catalog.select(*PLATE_KEYS, F.row_number().over(w).cast("long").alias("rank"))


def layout_comparison(listing: DataFrame) -> DataFrame:
    """Files per plate in the plain and the compacted store."""
    files = store_files(listing, ["by_plate", "by_plate_compressed"])
    p = files.groupBy(*PLATE_KEYS).agg(
        F.count_if(F.col("tier") == "by_plate").alias("by_plate_files"),
        F.count_if(F.col("tier") == "by_plate_compressed").alias("compressed_files"),
    )
    return p


def tier_paths(listing: DataFrame) -> DataFrame:
    """Each plate-store file with its compacted twin and whether it exists."""
    src = listing.select("path").where(F.col("path").contains("/by_plate/"))
    twins = src.select("path", compacted_twin("path").alias("twin_path"))
    present = listing.select(F.col("path").alias("twin_path")).withColumn("twin_listed", F.lit(True))
    j = twins.join(present, "twin_path", "left")
    return j.select("path", "twin_path", F.coalesce(F.col("twin_listed"), F.lit(False)).alias("twin_listed"))


def target_keys(listing: DataFrame, prefix: str) -> DataFrame:
    return listing.select("path", target_key("path", prefix).alias("target_key"))


COMPACTED_STORE = (
    r"^(.*/aggregated/by_plate_compressed/(?:.*/)?([^/]+)/workspace/segmentation/objects/([^/]+)/([^/]+))/([^/]+)\.store/"
)


def compacted_plates(listing: DataFrame) -> DataFrame:
    """Plates with a compacted store whose folder is named after the plate,
    with the plate folder path."""
    p = listing.select(
        F.regexp_extract("path", COMPACTED_STORE, 1).alias("plate_path"),
        F.regexp_extract("path", COMPACTED_STORE, 2).alias(SOURCE),
        F.regexp_extract("path", COMPACTED_STORE, 3).alias(BATCH),
        F.regexp_extract("path", COMPACTED_STORE, 4).alias(PLATE),
        F.regexp_extract("path", COMPACTED_STORE, 5).alias("_store"),
    ).where((F.col("plate_path") != "") & (F.col("_store") == F.col(PLATE)))
    return p.groupBy(*PLATE_KEYS).agg(F.min("plate_path").alias("plate_path"))


def files_under(folders: DataFrame, files: DataFrame, folder_col: str = "plate_path") -> DataFrame:
    """Files lying below each folder (path starts with folder + "/"), with all columns of both sides.

    Each path is cut at the depths that folders have, so the prefix test is an equi-join with a row per file
    and depth, and folders usually all have one depth.
    """
    depth = F.size(F.split(folder_col, "/", -1))
    depths = sorted(r[0] for r in folders.where(F.col(folder_col).isNotNull()).select(depth).distinct().collect())
    cuts = F.array(*[F.substring_index("path", "/", d) for d in depths]) if depths else F.array().cast("array<string>")
    below = files.withColumn(folder_col, F.explode(F.array_distinct(cuts)))
    return folders.join(below.where(F.length("path") > F.length(folder_col)), folder_col)


def release_sites(listing: DataFrame, expected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the stores of each published plate hold, against the sites they should hold.

    ``expected`` has the plate keys and ``id`` of every site. Returns (plate, site) rows with the flags expected,
    stored and compacted, and plate rows with the flags published and has_channel_map.
    """
    rest = STORE_TIER_PATTERN.format(tier="by_plate|by_plate_compressed") + "(.*)$"
    files = store_files(listing, ["by_plate", "by_plate_compressed"]).withColumn("_rest", F.regexp_extract("path", rest, 5))
    store = F.concat(F.col(PLATE), F.lit(".store/"))
    below = F.when(F.startswith("_rest", store), F.substr("_rest", F.length(store) + 1))
    compact = F.col("tier") == "by_plate_compressed"
    plates = files.groupBy(*PLATE_KEYS).agg(
        F.bool_or(~compact).alias("published"),
        F.bool_or(compact & (F.col("_rest") == "channel_mapping.json") & (F.col("size") > 0)).alias("has_channel_map"),
    )
    held = files.where((F.col("size") > 0) & below.rlike("^[^/]+/.")).groupBy(*PLATE_KEYS, F.substring_index(below, "/", 1).alias("id")).agg(
        F.bool_or(~compact).alias("stored"), F.bool_or(compact).alias("compacted")
    )
    sites = held.join(expected.select(*PLATE_KEYS, "id", F.lit(True).alias("expected")), [*PLATE_KEYS, "id"], "full")
    return sites.na.fill(False, ["expected", "stored", "compacted"]), plates


def release_check(sites: DataFrame, plates: DataFrame) -> DataFrame:
    """Whether each published plate is ready: all its sites stored and compacted, none foreign, and the channel map there."""
    expected = F.col("expected")
    counts = sites.groupBy(*PLATE_KEYS).agg(
        F.count_if(expected).alias("n_expected"),
        F.count_if(expected & F.col("stored")).alias("n_stored"),
        F.count_if(expected & F.col("compacted")).alias("n_compacted"),
        F.count_if(~expected).alias("n_foreign"),
    )
    found = plates.where("published").join(counts, PLATE_KEYS, "left").na.fill(0)
    ready = F.expr("n_expected > 0 and n_stored = n_expected and n_compacted = n_expected and n_foreign = 0 and has_channel_map")
    return found.select(*PLATE_KEYS, "n_expected", "n_stored", "n_compacted", "n_foreign", "has_channel_map", ready.alias("ready"))
