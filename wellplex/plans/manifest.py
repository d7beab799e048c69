"""Jobs over a folder of raw tables: the manifest and what derives from it.

Each job takes a session and the folder holding the raw tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.functions import keys as K
from wellplex.operators import manifest as M
from wellplex.sources.tables import CHANNELS, SITE_KEYS, SOURCE, Tables


def manifest_sites(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.manifest_sites(t.plate, t.well, t.compound, t.load_data)


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every imaged site of every treated well, with id, work batch,
    compound labels and the five channel URLs."""
    return manifest_sites(spark, root).select(*M.MANIFEST_COLUMNS)


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Position of every manifest site in its source and its work batch."""
    return manifest_sites(spark, root).select("id", SOURCE, "position", "snakemake_batch")


def index_in_batch(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of every manifest site within its work batch."""
    return M.index_in_batch(manifest_sites(spark, root))


def manifest_slice(
    spark: SparkSession,
    root: str,
    source: str = "source_3",
    batch: str = "source_3_snakemake_batch_0",
) -> DataFrame:
    """The manifest rows one processing job of a work batch needs."""
    return M.manifest_slice(manifest_sites(spark, root), source, batch)


def distinct_units(spark: SparkSession, root: str) -> DataFrame:
    """Per source: plates, imaging batches, work batches and sites."""
    return M.distinct_units(build_manifest(spark, root))


def lookup_unique(spark: SparkSession, root: str) -> DataFrame:
    """The manifest row of each published cell's site; violations flagged."""
    cells = Tables(spark, root).cell_crops
    return M.lookup_unique(cells.select("id"), build_manifest(spark, root))


def scan_load_data(spark: SparkSession, root: str) -> DataFrame:
    """Site tables of the plates the well metadata knows, and no others."""
    t = Tables(spark, root)
    return M.scan_load_data(t.load_data, M.wanted_plates(t.plate, t.well))


def site_id(spark: SparkSession, root: str) -> DataFrame:
    """The id of every distinct site key of the load data."""
    return M.site_ids(Tables(spark, root).load_data)


def channel_urls(spark: SparkSession, root: str) -> DataFrame:
    """Five channel URLs per distinct site row; flags folders without a final slash."""
    ld = M.distinct_sites(Tables(spark, root).load_data)
    no_slash = F.exists(
        F.array(*[F.col(f"PathName_Orig{c}") for c in CHANNELS]),
        lambda p: p.isNotNull() & ~p.endswith("/"),
    )
    return ld.select(
        SOURCE,
        "Metadata_Plate",
        "Metadata_Well",
        "Metadata_Site",
        *[K.channel_url(c).alias(f"s3_Orig{c}") for c in CHANNELS],
        no_slash.alias("no_slash"),
    )


def artifact_paths(spark: SparkSession, root: str) -> DataFrame:
    """Local image files and work-batch output files of every manifest site."""
    sites = manifest_sites(spark, root)
    per_channel = sites.select(
        "id",
        "snakemake_batch",
        *SITE_KEYS,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("channel"), F.col(f"FileName_Orig{c}").alias("file_name"))
                    for c in CHANNELS
                ]
            )
        ).alias("ch"),
    )
    return per_channel.select(
        "id",
        F.col("ch.channel").alias("channel"),
        K.image_path(F.col("ch.channel"), F.col("ch.file_name")).alias("image_path"),
        K.stack_path("snakemake_batch").alias("stack_path"),
        K.segmentation_path(SOURCE, "snakemake_batch").alias("segmentation_path"),
        K.extraction_path(SOURCE, "snakemake_batch").alias("extraction_path"),
    )


def plate_urls(spark: SparkSession, root: str, url_root: str = "s3://dataset") -> DataFrame:
    """Load-data URL, profile URL and local cache name of every plate."""
    plates = Tables(spark, root).plate.select("Metadata_Source", "Metadata_Batch", "Metadata_Plate").distinct()
    return plates.select("*", *K.plate_urls(url_root))


def parse_site_id(spark: SparkSession, root: str) -> DataFrame:
    """Every published site id split back into its five keys."""
    ids = Tables(spark, root).cell_crops.select("id").distinct()
    parts = K.id_parts("id")
    ok = F.size(parts) == 5
    names = ["Metadata_Source", "Metadata_Batch", "Metadata_Plate", "Metadata_Well", "Metadata_Site"]
    return ids.select(
        "id",
        F.size(parts).alias("n_parts"),
        ok.alias("ok"),
        *[F.when(ok, F.get(parts, i)).alias(n) for i, n in enumerate(names)],
    )


def write_manifest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Store the full manifest as Parquet, replacing an earlier copy, and
    return what was stored.

    Rows are range-partitioned by id and sorted, so the stored files have
    tight id ranges and a lookup by id skips most row groups.
    """
    from wellplex.sinks.tables import output_root, write_parquet

    out_path = out_path or output_root(spark, "manifest", root)
    m = build_manifest(spark, root)
    write_parquet(m.repartitionByRange("id").sortWithinPartitions("id"), out_path)
    return spark.read.parquet(out_path)
