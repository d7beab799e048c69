"""Readers for the raw tables of an imaging screen.

Every table is read with a declared schema, never an inferred one: plate
names such as ``0000000000`` and site numbers must stay text, and a schema
fixed in code keeps a run from changing meaning when a file changes.

A table folder holds one Parquet dataset per table, ``{root}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANNELS = ["AGP", "DNA", "ER", "Mito", "RNA"]
"""Channel names in the column order of the site tables."""

SOURCE, BATCH, PLATE, WELL, SITE = (
    "Metadata_Source",
    "Metadata_Batch",
    "Metadata_Plate",
    "Metadata_Well",
    "Metadata_Site",
)
PLATE_KEYS = [SOURCE, BATCH, PLATE]
WELL_KEYS = [SOURCE, BATCH, PLATE, WELL]
SITE_KEYS = [SOURCE, BATCH, PLATE, WELL, SITE]


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


CROP_TYPE = T.StructType(
    [
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("dtype", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "plate": T.StructType(_text(SOURCE, PLATE, BATCH, "Metadata_PlateType")),
    "well": T.StructType(_text(SOURCE, PLATE, WELL, "Metadata_JCP2022")),
    "compound": T.StructType(_text("Metadata_JCP2022", "Metadata_InChIKey", "Metadata_InChI")),
    "orf": T.StructType(_text("Metadata_JCP2022", "Metadata_Sample", "Metadata_Symbol")),
    "load_data": T.StructType(
        _text(SOURCE, BATCH, PLATE, WELL, SITE)
        + _text(*[f"FileName_Orig{c}" for c in CHANNELS])
        + _text(*[f"PathName_Orig{c}" for c in CHANNELS])
    ),
    "sample_specs": T.StructType(
        [
            T.StructField("spec_id", T.LongType()),
            T.StructField("spec_name", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "image_objects": T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("content", T.BinaryType()),
            T.StructField("size", T.LongType()),
            T.StructField("last_modified", T.TimestampType()),
        ]
    ),
    "cell_crops": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("cell_id", T.LongType()),
            T.StructField("snakemake_batch", T.StringType()),
            T.StructField(SOURCE, T.StringType()),
            T.StructField(BATCH, T.StringType()),
            T.StructField(PLATE, T.StringType()),
            T.StructField("crop", CROP_TYPE),
        ]
    ),
    "job_files": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("modified_at", T.TimestampType()),
        ]
    ),
    "job_updates": T.StructType(
        [
            T.StructField("update_id", T.LongType()),
            T.StructField("job_name", T.StringType()),
            T.StructField("updated_at", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("worker", T.StringType()),
        ]
    ),
    "results_listing": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("modified_at", T.TimestampType()),
        ]
    ),
    "transfer_files": T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())]),
    "calibration_stacks": T.StructType([T.StructField("id", T.StringType()), T.StructField("content", T.BinaryType())]),
}
SCHEMAS["transfer_queue"] = SCHEMAS["job_files"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The raw tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
