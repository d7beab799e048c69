"""Pixel jobs over published crops, checked against brute force."""

import glob
import math
import os
from collections import deque

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wellplex.functions.regions import label, largest_region_area
from wellplex.plans import cells as jobs


def _bfs_largest(mask):
    h, w = mask.shape
    seen = np.zeros_like(mask, dtype=bool)
    best = 0
    for y in range(h):
        for x in range(w):
            if mask[y, x] and not seen[y, x]:
                n, q = 0, deque([(y, x)])
                seen[y, x] = True
                while q:
                    cy, cx = q.popleft()
                    n += 1
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            ny, nx = cy + dy, cx + dx
                            if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                                seen[ny, nx] = True
                                q.append((ny, nx))
                best = max(best, n)
    return best


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 24), st.integers(1, 24), st.floats(0.05, 0.9), st.integers(0, 2**31 - 1))
def test_largest_region_matches_flood_fill(h, w, p, seed):
    mask = np.random.default_rng(seed).random((h, w)) < p
    assert largest_region_area(mask) == _bfs_largest(mask)


def test_labels_are_in_raster_order():
    m = np.zeros((5, 5), dtype=bool)
    m[0, 4] = m[1, 3] = True  # diagonal pair: one region under 8-connectivity
    m[3, 0] = m[4, 1] = True
    m[2, 2] = False
    lab, n = label(m)
    assert n == 2 and lab[0, 4] == 1 and lab[1, 3] == 1 and lab[3, 0] == 2


def _crops(root):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT ON (id, cell_id) id, cell_id, crop.shape, crop.dtype, crop.data "
        f"FROM '{root}/cell_crops.parquet'"
    ).fetchall()


def _expected_areas(root):
    out = {}
    for id_, cid, shape, dtype, data in _crops(root):
        if shape is None or dtype != "float32" or data is None or len(data) != 4 * math.prod(shape) or shape[0] < 2:
            out[(id_, cid)] = (None, None)
            continue
        a = np.frombuffer(data, "<f4").reshape(shape)
        out[(id_, cid)] = (_bfs_largest(a[0] > 0), _bfs_largest(a[1] > 0))
    return out


def test_cell_diameters(spark, root):
    want = _expected_areas(root)
    got = {(r.id, r.cell_id): r for r in jobs.cell_diameters(spark, root).collect()}
    assert set(got) == set(want)
    for k, (na, ca) in want.items():
        r = got[k]
        assert (r.nucleus_area, r.cell_area) == (na, ca)
        if na is not None:
            assert r.nucleus_diameter == pytest.approx(math.sqrt(4 * na / math.pi))
            assert r.cell_diameter == pytest.approx(math.sqrt(4 * ca / math.pi))


def _diams(root, comp):
    idx = 0 if comp == "nucleus" else 1
    v = [math.sqrt(4 * a[idx] / math.pi) for a in _expected_areas(root).values() if a[idx] is not None]
    return np.array(sorted(v))


def test_measure_and_distribution(spark, root, tmp_path):
    stats = {r.compartment: r for r in jobs.measure_published_cells(spark, root, str(tmp_path)).collect()}
    dist = {r.compartment: r for r in jobs.diameter_distribution(spark, root).collect()}
    approx = jobs.diameter_quantiles_approx(spark, root).collect()
    for comp in ("nucleus", "cell"):
        v = _diams(root, comp)
        s = stats[comp]
        assert s.n == len(v)
        assert s.mean == pytest.approx(v.mean())
        assert s.sd == pytest.approx(v.std())
        assert s.max == pytest.approx(v.max())
        assert s.hi2 == pytest.approx(v.mean() + 2 * v.std())
        d = dist[comp]
        assert (d.min, d.max) == (pytest.approx(v.min()), pytest.approx(v.max()))
        assert [d.q1, d.median, d.q3] == pytest.approx(list(np.quantile(v, [0.25, 0.5, 0.75])))
        for r in approx:
            if r.compartment == comp:
                rank_lo = np.searchsorted(v, r.value, "left")
                rank_hi = np.searchsorted(v, r.value, "right")
                target = r.q * len(v)
                assert rank_lo - 0.01 * len(v) - 1 <= target <= rank_hi + 0.01 * len(v) + 1


def test_cell_channel_and_preview(spark, root):
    crops = {(r[0], r[1]): r for r in _crops(root)}
    got = jobs.cell_channel(spark, root, "AGP").collect()
    assert len(got) == len(crops)
    for r in got:
        _, _, shape, dtype, data = crops[(r.id, r.cell_id)]
        a = np.frombuffer(data, "<f4").reshape(shape[0], -1)
        assert r.channel == "AGP"
        assert np.array_equal(np.array(r.plane, dtype=np.float32), a[3])
    prev = sorted(jobs.preview_cell(spark, root).collect(), key=lambda r: r.channel_index)
    first = min(crops)
    assert [r.channel_index for r in prev] == list(range(7))
    assert [r.channel_name for r in prev] == ["NucleusMask", "CellMask", "DNA", "AGP", "ER", "Mito", "RNA"]
    a = np.frombuffer(crops[first][4], "<f4").reshape(7, -1)
    for r in prev:
        assert (r.id, r.cell_id) == first
        assert np.array_equal(np.array(r.plane, dtype=np.float32), a[r.channel_index])


def test_compact_per_site_puts_each_site_in_one_file(spark, root, tmp_path):
    jobs.compact_per_site(spark, root, str(tmp_path))
    files = glob.glob(os.path.join(str(tmp_path), "*.parquet"))
    con = duckdb.connect()
    per_site = con.execute(
        f"SELECT id, count(DISTINCT filename) AS f FROM read_parquet({files!r}, filename=true) GROUP BY id"
    ).fetchall()
    assert per_site and all(f == 1 for _, f in per_site)


def test_compaction_shards_and_file_limit(spark, root, tmp_path):
    jobs.plate_store_compaction(spark, root, str(tmp_path))
    files = glob.glob(os.path.join(str(tmp_path), "*.parquet"))
    con = duckdb.connect()
    sizes = con.execute(f"SELECT count(*) FROM read_parquet({files!r}, filename=true) GROUP BY filename").fetchall()
    assert all(n <= 4096 for (n,) in sizes)
    codecs = con.execute(f"SELECT DISTINCT compression FROM parquet_metadata({files!r})").fetchall()
    assert {c for (c,) in codecs} == {"ZSTD"}
