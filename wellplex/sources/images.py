"""Channel images: decode stored objects and fetch objects by URL.

Images are uncompressed 16-bit greyscale TIFF files, one page per plane.
The decoder is a small NumPy reader of that layout (both byte orders, any
number of strips and pages) run inside Arrow-batched pandas functions, so
decoding happens in the task that holds the bytes and only decoded planes
move on.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplex.functions.parts import parts

OK, MISSING, EMPTY, DECODE_ERROR, NOT_2D, SHAPE_MISMATCH = (
    "ok",
    "missing_object",
    "empty_body",
    "decode_error",
    "not_2d",
    "shape_mismatch",
)

_TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8, 16: 8}


class DecodeError(ValueError):
    """The bytes are not an uncompressed 16-bit greyscale TIFF."""


def _tags(buf: bytes, off: int, endian: str) -> tuple[dict[int, list[int]], int]:
    if off + 2 > len(buf):
        raise DecodeError("IFD outside the file")
    (n,) = struct.unpack_from(endian + "H", buf, off)
    if off + 2 + 12 * n + 4 > len(buf):
        raise DecodeError("IFD truncated")
    tags: dict[int, list[int]] = {}
    for i in range(n):
        tag, typ, count, raw = struct.unpack_from(endian + "HHI4s", buf, off + 2 + 12 * i)
        size = _TYPE_SIZES.get(typ)
        if size is None:
            continue
        fmt = {1: "B", 3: "H", 4: "I", 16: "Q"}.get(typ)
        if fmt is None:
            continue
        if size * count <= 4:
            data, base = raw, 0
        else:
            (base,) = struct.unpack_from(endian + "I", raw)
            data = buf
            if base + size * count > len(buf):
                raise DecodeError("tag values outside the file")
        tags[tag] = list(struct.unpack_from(endian + fmt * count, data, base))
    (nxt,) = struct.unpack_from(endian + "I", buf, off + 2 + 12 * n)
    return tags, nxt


def decode_tiff(buf: bytes) -> list[np.ndarray]:
    """Every page of an uncompressed 16-bit greyscale TIFF, as 2-D uint16 arrays.

    Whatever is wrong with the bytes is a ``DecodeError``.
    """
    try:
        return _pages(buf)
    except (IndexError, OverflowError, TypeError, struct.error) as e:
        raise DecodeError(f"malformed: {e}") from e
    except ValueError as e:
        raise DecodeError(str(e)) from e


def _pages(buf: bytes) -> list[np.ndarray]:
    if buf is None or len(buf) < 8:
        raise DecodeError("too short")
    if buf[:4] == b"II*\x00":
        endian = "<"
    elif buf[:4] == b"MM\x00*":
        endian = ">"
    else:
        raise DecodeError("not a TIFF header")
    (off,) = struct.unpack_from(endian + "I", buf, 4)
    pages = []
    seen = set()
    while off:
        if off in seen:
            raise DecodeError("IFD loop")
        seen.add(off)
        tags, off = _tags(buf, off, endian)
        try:
            width, height = tags[256][0], tags[257][0]
        except KeyError as e:
            raise DecodeError("no image size") from e
        if tags.get(258, [16])[0] != 16 or tags.get(277, [1])[0] != 1:
            raise DecodeError("not 16-bit greyscale")
        if tags.get(259, [1])[0] != 1:
            raise DecodeError("compressed")
        offsets, counts = tags.get(273), tags.get(279)
        if not offsets:
            raise DecodeError("no strips")
        need = width * height * 2
        if counts is None:
            counts = [need] if len(offsets) == 1 else None
            if counts is None:
                raise DecodeError("no strip sizes")
        chunks = []
        for o, c in zip(offsets, counts):
            if o + c > len(buf):
                raise DecodeError("strip outside the file")
            chunks.append(buf[o : o + c])
        data = b"".join(chunks)
        if len(data) < need:
            raise DecodeError("shorter than its image data")
        pages.append(np.frombuffer(data[:need], dtype=endian + "u2").reshape(height, width))
    if not pages:
        raise DecodeError("no pages")
    return pages


def encode_tiff(pages: list[np.ndarray]) -> bytes:
    """Little-endian uncompressed 16-bit greyscale TIFF of the given pages."""
    out = bytearray(b"II*\x00\x00\x00\x00\x00")
    prev_next = 4
    for page in pages:
        page = np.asarray(page, dtype="<u2")
        h, w = page.shape
        data_off = len(out)
        out += page.tobytes()
        ifd_off = len(out)
        struct.pack_into("<I", out, prev_next, ifd_off)
        entries = [(256, 4, 1, w), (257, 4, 1, h), (258, 3, 1, 16), (259, 3, 1, 1), (262, 3, 1, 1),
                   (273, 4, 1, data_off), (277, 3, 1, 1), (278, 4, 1, h), (279, 4, 1, h * w * 2)]
        out += struct.pack("<H", len(entries))
        for tag, typ, count, value in entries:
            out += struct.pack("<HHII", tag, typ, count, value) if typ == 4 else struct.pack("<HHIHH", tag, typ, count, value, 0)
        prev_next = len(out)
        out += b"\x00\x00\x00\x00"
    return bytes(out)


PLANE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]
)


def _plane_of(content) -> tuple:
    if content is None:
        return (MISSING, None, None, None)
    if len(content) == 0:
        return (EMPTY, None, None, None)
    try:
        pages = decode_tiff(bytes(content))
    except DecodeError:
        return (DECODE_ERROR, None, None, None)
    if len(pages) != 1:
        return (NOT_2D, None, None, None)
    p = pages[0]
    return (OK, int(p.shape[0]), int(p.shape[1]), p.ravel().astype(np.int32))


@F.pandas_udf(PLANE)
def _decode_plane(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for content in (part for batch in contents for part in parts(batch, batch)):
        rows = [_plane_of(c) for c in content]
        yield pd.DataFrame(
            {
                "status": [r[0] for r in rows],
                "height": pd.array([r[1] for r in rows], dtype="Int32"),
                "width": pd.array([r[2] for r in rows], dtype="Int32"),
                "pixels": [r[3] for r in rows],
            }
        )


def decode_plane(content: Column | str) -> Column:
    """Status, height, width and row-major pixels of a single-plane image.

    Status is ``missing_object`` (null content), ``empty_body``,
    ``decode_error``, ``not_2d`` (more than one page) or ``ok``; plane fields
    are null unless ok.
    """
    c = F.col(content) if isinstance(content, str) else content
    return _decode_plane(c)


SHAPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
    ]
)


@F.pandas_udf(SHAPE)
def _decode_shape(content: pd.Series) -> pd.DataFrame:
    rows = [_plane_of(c)[:3] for c in content]
    return pd.DataFrame(
        {
            "status": [r[0] for r in rows],
            "height": pd.array([r[1] for r in rows], dtype="Int32"),
            "width": pd.array([r[2] for r in rows], dtype="Int32"),
        }
    )


def decode_shape(content: Column | str) -> Column:
    """Like :func:`decode_plane` without the pixels, for shape checks."""
    c = F.col(content) if isinstance(content, str) else content
    return _decode_shape(c)


def file_stack(content: bytes | None, pages: int = 5) -> np.ndarray | None:
    """The stack that one file holds, or None unless it decodes as this many pages of one size."""
    try:
        planes = decode_tiff(bytes(content)) if content is not None else []
    except DecodeError:
        return None
    return np.stack(planes).astype(np.int64) if len(planes) == pages and len({x.shape for x in planes}) == 1 else None


PAGE_ROWS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]
)


def _page_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in (part for batch in batches for part in parts(batch, batch["content"])):
        url, page, status, h, w, px = [], [], [], [], [], []
        for u, content in zip(b["url"], b["content"]):
            try:
                pages = decode_tiff(bytes(content)) if content is not None and len(content) else None
            except DecodeError:
                pages = None
            if pages is None:
                url.append(u), page.append(None), status.append("error"), h.append(None), w.append(None), px.append(None)
                continue
            for i, p in enumerate(pages):
                url.append(u)
                page.append(i)
                status.append(OK)
                h.append(int(p.shape[0]))
                w.append(int(p.shape[1]))
                px.append(p.ravel().astype(np.int32))
        yield pd.DataFrame(
            {
                "url": url,
                "page": pd.array(page, dtype="Int32"),
                "status": status,
                "height": pd.array(h, dtype="Int32"),
                "width": pd.array(w, dtype="Int32"),
                "pixels": px,
            }
        )


def stack_pages(objects: DataFrame) -> DataFrame:
    """One row per page of every stored object (a table function): page
    number, size and pixels with status ``ok``; an object that is empty or
    cannot be decoded gives one row with status ``error`` and no page."""
    return objects.select("url", "content").mapInPandas(_page_batches, PAGE_ROWS)


FETCHED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _fetch_batches(retries: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for b in batches:
            status, n, content = [], [], []
            for url in b["url"]:
                st, body = "not_found", None
                for _ in range(max(1, retries)):
                    try:
                        f, path = fs.FileSystem.from_uri(url if "://" in url else "file://" + url)
                        with f.open_input_stream(path) as s:
                            body = s.read()
                    except FileNotFoundError:
                        st, body = "not_found", None
                        break
                    except Exception:  # an unreadable object is an outcome once all tries are used
                        st, body = "not_found", None
                        continue
                    if body:
                        st = OK
                        break
                    st = EMPTY
                status.append(st)
                n.append(None if body is None else len(body))
                content.append(body if st == OK else None)
            yield pd.DataFrame(
                {"url": b["url"], "status": status, "n_bytes": pd.array(n, dtype="Int64"), "content": content}
            )

    return run


def fetch_urls(urls: DataFrame, retries: int = 5) -> DataFrame:
    """Fetch each object of a URL column from its file system.

    An empty body is retried up to ``retries`` times (stores sometimes
    return empty bodies for objects being written); missing or unreadable
    objects become rows with status ``not_found``, never task failures.
    """
    return urls.select("url").mapInPandas(_fetch_batches(retries), FETCHED)
