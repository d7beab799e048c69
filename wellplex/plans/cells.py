"""Jobs over published cells: checks, measurements, regrouping and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplex.functions.keys import CROP_CHANNELS, plate_keys_from_id
from wellplex.operators import cells as CL
from wellplex.plans.manifest import build_manifest
from wellplex.sinks.tables import output_root, write_parquet
from wellplex.sources.tables import BATCH, CROP_TYPE, PLATE, PLATE_KEYS, SOURCE, Tables


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).cell_crops


def scan_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct cell with its plate keys and whether its crop is well-formed."""
    return CL.scan_cells(_cells(spark, root))


def cell_channel(spark: SparkSession, root: str, channel: str = "DNA") -> DataFrame:
    """One named plane of every published crop."""
    return CL.cell_channel(_cells(spark, root), channel)


def channel_name(spark: SparkSession, root: str) -> DataFrame:
    """Name of every crop plane index that occurs."""
    return CL.channel_names(_cells(spark, root))


def cell_diameters(spark: SparkSession, root: str) -> DataFrame:
    """Nucleus and cell areas and equivalent diameters of every crop."""
    return CL.cell_diameters(_cells(spark, root))


def measure_published_cells(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Store per-cell diameters, then report count, mean, spread and sigma
    bands per compartment from the stored table.

    Storing the diameters cuts the lineage: the statistics read a small
    table instead of decoding every crop again.
    """
    out = out_path or output_root(spark, "cell_diameters", root)
    write_parquet(CL.cell_diameters(_cells(spark, root)), out)
    return CL.diameter_stats(spark.read.parquet(out))


def diameter_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Exact extremes and quartiles of nucleus and cell diameters."""
    return CL.diameter_distribution(CL.cell_diameters(_cells(spark, root)))


def diameter_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of nucleus and cell diameters."""
    return CL.diameter_quantiles_approx(CL.cell_diameters(_cells(spark, root)))


def count_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells per site, per plate and overall; no pixels are read."""
    return CL.count_cells(_cells(spark, root))


def batch_source(spark: SparkSession, root: str) -> DataFrame:
    """Source named by each work batch and whether its cells agree."""
    return CL.work_batch_sources(_cells(spark, root))


def preview_cell(spark: SparkSession, root: str) -> DataFrame:
    """The seven named planes of the first published cell."""
    return CL.first_cell_planes(_cells(spark, root))


PLATE_STORE_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE, T.StringType()),
        T.StructField(BATCH, T.StringType()),
        T.StructField(PLATE, T.StringType()),
        T.StructField("Metadata_Well", T.StringType()),
        T.StructField("Metadata_Site", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("n_site_cells", T.LongType()),
        T.StructField("crop", CROP_TYPE),
    ]
)


def channel_map_rows(spark: SparkSession, plates: DataFrame, release: str | None = None) -> DataFrame:
    """One row per plate and crop plane with the plane's channel name."""
    names = F.array(*[F.struct(F.lit(i).alias("channel_index"), F.lit(n).alias("channel_name"))
                      for i, n in enumerate(CROP_CHANNELS)])
    rows = plates.select(*PLATE_KEYS, F.explode(names).alias("c")).select(
        *PLATE_KEYS, F.col("c.channel_index").cast("int").alias("channel_index"), "c.channel_name"
    )
    if release is not None:
        rows = rows.withColumn("release", F.lit(release))
    return rows


def cells_to_plate_stores(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Regroup cells by the plate their id names and store them per plate.

    Each touched plate is rebuilt from all of its cells (dynamic partition
    overwrite replaces exactly the plates present), and the channel map is
    written beside every plate.
    """
    out = out_path or output_root(spark, "plate_stores", root)
    rows = CL.plate_cells(_cells(spark, root)).sortWithinPartitions(*PLATE_KEYS, "id", "cell_id")
    write_parquet(rows, f"{out}/cells", partition_by=PLATE_KEYS, dynamic=True)
    stored = spark.read.schema(PLATE_STORE_SCHEMA).parquet(f"{out}/cells")
    plates = _cells(spark, root).select(*plate_keys_from_id("id")).distinct()
    stored = stored.join(plates, PLATE_KEYS, "left_semi")  # an earlier input may have left other plates there
    channel_map_rows(spark, plates).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *PLATE_KEYS
    ).json(f"{out}/channel_map")
    return stored.select(*[f.name for f in PLATE_STORE_SCHEMA.fields])


def _site_labels(spark: SparkSession, root: str) -> DataFrame:
    return build_manifest(spark, root).select("id", SOURCE, "Metadata_InChIKey", "Metadata_PlateType")


def compound_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells whose site has manifest labels, with source, compound
    and plate type of the site."""
    cells = _cells(spark, root).select("id", "cell_id", "crop")
    j = cells.join(_site_labels(spark, root), "id").dropDuplicates(CL.CELL_KEY)
    return j.select(SOURCE, "Metadata_InChIKey", "id", "cell_id", "Metadata_PlateType", "crop")


COMPOUND_STORE_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE, T.StringType()),
        T.StructField("Metadata_InChIKey", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("Metadata_PlateType", T.StringType()),
        T.StructField("crop", CROP_TYPE),
    ]
)


def cells_to_compound_stores(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Regroup cells by source, compound and site and store them per source.

    A range exchange on (source, compound, site) spreads even the most
    common compound (the negative control) over many tasks, and sorting
    within them gives files with tight compound ranges.
    """
    out = out_path or output_root(spark, "compound_stores", root)
    rows = compound_cells(spark, root).repartitionByRange(SOURCE, "Metadata_InChIKey", "id").sortWithinPartitions(
        SOURCE, "Metadata_InChIKey", "id", "cell_id"
    )
    write_parquet(rows, out, partition_by=[SOURCE])
    stored = spark.read.schema(COMPOUND_STORE_SCHEMA).parquet(out)
    return stored.select(*[f.name for f in COMPOUND_STORE_SCHEMA.fields])


def _compound_cell_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = _cells(spark, root).select("id", "cell_id").distinct()
    return keys.join(_site_labels(spark, root), "id")


def compound_site_index(spark: SparkSession, root: str) -> DataFrame:
    """Per site with labelled cells: source, compound, cell count, cell ids
    and plate type. No crops are read."""
    idx = CL.site_index(_compound_cell_keys(spark, root), [SOURCE, "Metadata_InChIKey", "Metadata_PlateType"])
    return idx.select(SOURCE, "Metadata_InChIKey", "id", "n_cells", "cell_ids", "Metadata_PlateType")


def compound_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells and sites per source and compound. No crops are read."""
    k = _compound_cell_keys(spark, root)
    return k.groupBy(SOURCE, "Metadata_InChIKey").agg(
        F.count_distinct("id").alias("n_sites"), F.count(F.lit(1)).alias("n_cells")
    )


def diameter_ratio_by_compound(spark: SparkSession, root: str) -> DataFrame:
    """Mean nucleus and cell diameters per source and compound and their ratio.

    Diameters are measured from the crops once; only the small per-cell
    results meet the site labels.
    """
    d = CL.cell_diameters(_cells(spark, root)).where(
        F.col("nucleus_diameter").isNotNull() & F.col("cell_diameter").isNotNull()
    )
    j = d.join(_site_labels(spark, root), "id")
    agg = j.groupBy(SOURCE, "Metadata_InChIKey").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.avg("nucleus_diameter").alias("mean_nucleus"),
        F.avg("cell_diameter").alias("mean_cell"),
    )
    return agg.withColumn(
        "ratio", F.when(F.col("mean_cell") != 0, F.col("mean_nucleus") / F.col("mean_cell"))
    )


SHARDED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("shard", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("crop", CROP_TYPE),
    ]
)


def plate_store_compaction(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rewrite cells compactly: zstd level 3, at most 4,096 cells per file,
    every cell addressable by (site, shard, offset)."""
    out = out_path or output_root(spark, "compacted_cells", root)
    rows = CL.shard_cells(_cells(spark, root)).sortWithinPartitions("id", "ordinal")
    write_parquet(
        rows,
        out,
        compression="zstd",
        maxRecordsPerFile=str(CL.SHARD_SIZE),
        **{"parquet.compression.codec.zstd.level": "3"},
    )
    return spark.read.schema(SHARDED_SCHEMA).parquet(out)


PER_SITE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("crop", CROP_TYPE),
    ]
)


def compact_per_site(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rewrite cells so that each site lies in one file, cells in order.

    Range partitioning never splits one key over two tasks and no record
    limit is set, so all cells of a site land in one file.
    """
    out = out_path or output_root(spark, "cells_per_site", root)
    rows = CL.site_ordinals(_cells(spark, root)).select(
        "id", "cell_id", F.col("ordinal").alias("position"), "crop"
    ).sortWithinPartitions("id", "position")
    write_parquet(rows, out)
    return spark.read.schema(PER_SITE_SCHEMA).parquet(out)


PUBLISHED_SITES_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE, T.StringType()),
        T.StructField(BATCH, T.StringType()),
        T.StructField(PLATE, T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("n_cells", T.LongType()),
        T.StructField("cell_ids", T.ArrayType(T.LongType())),
    ]
)


def published_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest site of each published plate with its cells; sites
    without cells are kept with 0 and an empty list."""
    cells = _cells(spark, root)
    plates = cells.select(*PLATE_KEYS).distinct()
    sites = build_manifest(spark, root).select("id", *plate_keys_from_id("id"))
    sites = sites.join(plates, PLATE_KEYS, "left_semi")
    per_site = CL.site_index(cells.select("id", "cell_id"), [])
    j = sites.join(per_site, "id", "left")
    return j.select(
        *PLATE_KEYS,
        "id",
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce(F.col("cell_ids"), F.array().cast("array<bigint>")).alias("cell_ids"),
    )


def publish_by_plate(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Store one row per manifest site of each published plate, partitioned
    by plate; every touched plate is rebuilt from all of its cells."""
    out = out_path or output_root(spark, "published_sites", root)
    rows = published_sites(spark, root).repartition(*PLATE_KEYS).sortWithinPartitions(*PLATE_KEYS, "id")
    write_parquet(rows, out, partition_by=PLATE_KEYS, dynamic=True)
    plates = _cells(spark, root).select(*PLATE_KEYS).distinct()
    stored = spark.read.schema(PUBLISHED_SITES_SCHEMA).parquet(out).join(plates, PLATE_KEYS, "left_semi")
    return stored.select(*[f.name for f in PUBLISHED_SITES_SCHEMA.fields])


def well_profiles(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Mean size and channel intensities of the cells of every well, stored by source, batch and plate."""
    out = out_path or output_root(spark, "well_profiles", root)
    rows = CL.well_profiles(_cells(spark, root))
    write_parquet(rows.repartition(*PLATE_KEYS), out, partition_by=PLATE_KEYS)
    return spark.read.schema(rows.schema).parquet(out).select(rows.columns)


def layout_file_counts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write both compact layouts and count the cells and sites of every file, to check their rules on the output."""
    out = out_path or output_root(spark, "layout_check", root)
    writers = {"plate_store_compaction": plate_store_compaction, "compact_per_site": compact_per_site}
    found = [CL.file_counts(write(spark, root, f"{out}/{name}")).select(F.lit(name).alias("layout"), "*") for name, write in writers.items()]
    return found[0].unionByName(found[1])
