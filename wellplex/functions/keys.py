"""Column expressions for the keys, names and paths of a screen.

All of them are native Spark expressions, so they run inside whole-stage
code generation and are pushed through joins and projections by the
optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellplex.sources.tables import BATCH, PLATE, SITE, SOURCE, WELL

ID_SEP = "__"
"""Separator between the five parts of a site id."""

CROP_CHANNELS = ["NucleusMask", "CellMask", "DNA", "AGP", "ER", "Mito", "RNA"]
"""Names of the seven planes of a cell crop, in plane order 0 to 6."""

STACK_CHANNELS = ["DNA", "AGP", "ER", "Mito", "RNA"]
"""Plane order of a five-channel site stack."""

BATCH_SIZE = 250
"""Sites per work batch."""


def col_or_name(c: Column | str) -> Column:
    """A column given as a Column or by name."""
    return F.col(c) if isinstance(c, str) else c


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_id(
    source: Column | str = SOURCE,
    batch: Column | str = BATCH,
    plate: Column | str = PLATE,
    well: Column | str = WELL,
    site: Column | str = SITE,
) -> Column:
    """``source__batch__plate__well__site``; null when any part is null.

    ``concat`` is used on purpose: ``concat_ws`` would skip a null part and
    silently produce a shorter id.
    """
    parts = [_c(source), _c(batch), _c(plate), _c(well), _c(site)]
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(ID_SEP))
        out.append(p)
    return F.concat(*out)


def id_parts(id_col: Column | str = "id") -> Column:
    """The pieces of a site id split at every ``__``."""
    return F.split(_c(id_col), ID_SEP, -1)


def id_part(id_col: Column | str, i: int) -> Column:
    """Piece ``i`` (0-based) of a site id, null when absent."""
    return F.get(id_parts(id_col), i)


def plate_keys_from_id(id_col: Column | str = "id") -> list[Column]:
    """Source, batch and plate taken from the first three parts of an id."""
    return [
        id_part(id_col, 0).alias(SOURCE),
        id_part(id_col, 1).alias(BATCH),
        id_part(id_col, 2).alias(PLATE),
    ]


def channel_url(channel: str) -> Column:
    """Folder followed directly by file name; no separator is added."""
    return F.concat(F.col(f"PathName_Orig{channel}"), F.col(f"FileName_Orig{channel}"))


def repaired_channel_url(channel: str) -> Column:
    """Like :func:`channel_url` but inserts ``/`` when the folder lacks it."""
    path = F.col(f"PathName_Orig{channel}")
    sep = F.when(path.endswith("/"), F.lit("")).otherwise(F.lit("/"))
    return F.concat(path, sep, F.col(f"FileName_Orig{channel}"))


def work_batch_name(source: Column | str, position: Column | str, size: int = BATCH_SIZE) -> Column:
    """``{source}_snakemake_batch_{position div size}``."""
    return F.concat(
        _c(source), F.lit("_snakemake_batch_"), (_c(position) / F.lit(size)).cast("long").cast("string")
    )


def batch_source(batch: Column | str) -> Column:
    """Source of a work batch name: the text before its second underscore."""
    return F.substring_index(_c(batch), "_", 2)


def source_of_batch(batch: Column | str) -> Column:
    """Source of a work batch name: the text before ``_snakemake_batch_``."""
    return F.substring_index(_c(batch), "_snakemake_batch_", 1)


def bucket_and_key(url: Column | str) -> tuple[Column, Column]:
    """Split an object URL at runs of slashes into bucket and key.

    The first non-empty piece is the scheme, the second the bucket and the
    rest, joined by single slashes, the key.
    """
    pieces = F.filter(F.split(_c(url), "/+", -1), lambda p: p != F.lit(""))
    bucket = F.get(pieces, 1)
    rest = F.slice(pieces, 3, F.greatest(F.size(pieces) - 2, F.lit(0)))
    key = F.when(F.size(pieces) >= 2, F.array_join(rest, "/"))
    return bucket, key


def plate_urls(root: str) -> list[Column]:
    """Load-data URL, profile URL and cache file name of a plate."""
    r = root.rstrip("/")
    return [
        F.format_string(
            f"{r}/%s/workspace/load_data_csv/%s/%s/load_data_with_illum.parquet",
            F.col(SOURCE),
            F.col(BATCH),
            F.col(PLATE),
        ).alias("load_data_url"),
        F.format_string(
            f"{r}/%s/workspace/profiles/%s/%s/%s.parquet",
            F.col(SOURCE),
            F.col(BATCH),
            F.col(PLATE),
            F.col(PLATE),
        ).alias("profile_url"),
        F.concat(F.col(SOURCE), F.lit(ID_SEP), F.col(BATCH), F.lit(ID_SEP), F.col(PLATE), F.lit(".parquet")).alias(
            "cache_name"
        ),
    ]


def image_path(channel: Column | str, file_name: Column | str) -> Column:
    """Local image file of one channel of a site:
    ``{source}/{batch}/{plate}/{well}/Orig{channel}_s{site}_{file}``."""
    return F.concat(
        F.col(SOURCE), F.lit("/"), F.col(BATCH), F.lit("/"), F.col(PLATE), F.lit("/"), F.col(WELL),
        F.lit("/Orig"), _c(channel), F.lit("_s"), F.col(SITE), F.lit("_"), _c(file_name),
    )


def stack_path(batch: Column | str = "snakemake_batch") -> Column:
    return F.concat(F.lit("results/images/"), _c(batch), F.lit(".npy"))


def segmentation_path(source: Column | str, batch: Column | str) -> Column:
    return F.concat(F.lit("results/segmentation/"), _c(source), F.lit("/"), _c(batch), F.lit("/input_segmentation.h5"))


def extraction_path(source: Column | str, batch: Column | str) -> Column:
    return F.concat(
        F.lit("results/extraction/"), _c(source), F.lit("/"), _c(batch), F.lit("/extracted_single_cells.h5")
    )


def checkpoint_path(source: Column | str, batch: Column | str) -> Column:
    return F.concat(F.lit("results/checkpoints/aggregate_plate_batch/"), _c(source), F.lit("/"), _c(batch), F.lit(".ckpt"))


def compacted_twin(path: Column | str) -> Column:
    """Path of the compacted copy of a plate-store file."""
    return F.replace(_c(path), F.lit("/by_plate/"), F.lit("/by_plate_compressed/"))


TARGET_SEGMENT = r"screen-0001/source_[0-9]+"
"""Dataset and source segment from which transfer target keys start."""


def target_key(path: Column | str, prefix: str) -> Column:
    """``prefix/`` plus the path from its first dataset-and-source segment on;
    null when the path has no such segment."""
    pos = F.regexp_instr(_c(path), F.lit(TARGET_SEGMENT))
    tail = F.substring(_c(path), pos, F.length(_c(path)))
    return F.when(pos > 0, F.concat(F.lit(prefix + "/"), tail))


def channel_name(index: Column | str) -> Column:
    """Crop plane index to its channel name, null for any other index."""
    m = F.create_map(*[x for i, n in enumerate(CROP_CHANNELS) for x in (F.lit(i), F.lit(n))])
    return F.try_element_at(m, _c(index))


LOG_TIME_FORMAT = "yyyyMMdd-HHmmss"


def log_line(ts: Column | str, message: Column | str) -> Column:
    """``[YYYYMMDD-HHMMSS] message`` with the time in the session time zone."""
    return F.concat(F.lit("["), F.date_format(_c(ts), LOG_TIME_FORMAT), F.lit("] "), _c(message))


LOG_LINE_PATTERN = r"^\[(\d{8}-\d{6})\] (.*)$"


def log_time(line: Column | str) -> Column:
    """Time of a log line read as UTC; null when the line is not one."""
    stamp = F.regexp_extract(_c(line), LOG_LINE_PATTERN, 1)
    return F.try_to_timestamp(F.concat(F.nullif(stamp, F.lit("")), F.lit("Z")), F.lit(LOG_TIME_FORMAT + "X"))


def equivalent_diameter(area: Column | str) -> Column:
    """Diameter of the disc with the given pixel area; 0 for an empty mask."""
    return F.sqrt(F.lit(4.0) * _c(area).cast("double") / F.pi())
