"""Image decoding, plane ingest, shape checks and stacks against plain Python."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import rows_of
from conftest import duck
from wellplex import sql
from wellplex.sources.images import DecodeError, decode_tiff, encode_tiff

import pytest


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 3), st.integers(1, 20), st.integers(1, 20), st.integers(0, 2**31 - 1))
def test_tiff_round_trip(n_pages, h, w, seed):
    rng = np.random.default_rng(seed)
    pages = [rng.integers(0, 65536, size=(h, w), dtype=np.uint16) for _ in range(n_pages)]
    back = decode_tiff(encode_tiff(pages))
    assert len(back) == n_pages
    for a, b in zip(pages, back):
        assert np.array_equal(a, b)


def test_bad_bodies_raise():
    good = encode_tiff([np.zeros((4, 4), dtype=np.uint16)])
    for bad in [b"", b"II*\x00", good[: len(good) - 40], b"not a tiff at all"]:
        with pytest.raises(DecodeError):
            decode_tiff(bad)


def _expected_planes(root):
    con = duck(root)
    manifest = con.execute(sql.all_statements()["build_manifest"]).df()
    objects = dict(con.execute("SELECT url, content FROM image_objects").fetchall())
    out = {}
    for r in manifest.itertuples():
        for c in ["AGP", "DNA", "ER", "Mito", "RNA"]:
            url = getattr(r, f"s3_Orig{c}")
            body = objects.get(url) if url is not None else None
            if body is None:
                out[(r.id, c)] = ("missing_object", None, None, None)
            elif len(body) == 0:
                out[(r.id, c)] = ("empty_body", None, None, None)
            else:
                try:
                    pages = decode_tiff(bytes(body))
                except DecodeError:
                    out[(r.id, c)] = ("decode_error", None, None, None)
                    continue
                if len(pages) != 1:
                    out[(r.id, c)] = ("not_2d", None, None, None)
                else:
                    p = pages[0]
                    out[(r.id, c)] = ("ok", p.shape[0], p.shape[1], tuple(int(x) for x in p.ravel()))
    return manifest, out
