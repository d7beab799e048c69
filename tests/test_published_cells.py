"""Reports on published cells and plates. Crops and listings are made up for the tests."""

import datetime

import numpy as np
import pytest

from wellplex.operators import cells as CL
from wellplex.operators import results as R
from wellplex.plans import cells
from wellplex.sources.tables import PLATE_KEYS, SCHEMAS


def crop(planes):
    return list(planes.shape), "float32", planes.astype("<f4").tobytes()


@pytest.fixture()
def crops(spark):
    rng = np.random.default_rng(6)
    planes = rng.random((4, 7, 6, 5))
    planes[:, :2] = planes[:, :2] > 0.4
    planes[2, :2] = 0
    rows = [("s__b__p__A01__1", 1, crop(planes[0])), ("s__b__p__A01__2", 1, crop(planes[1])), ("s__b__p__A01__2", 2, crop(planes[2])),
            ("s__b__p__A02__1", 1, crop(planes[2])), ("s__b__p__A03__1", 1, crop(np.zeros((7, 0, 5)))), ("odd__id", 1, crop(planes[3])),
            ("s__b__p__A04__1", 1, crop(planes[0][:5])), ("s__b__p__A05__1", 1, ([7, 6, 5], "float32", b"short"))]
    rows = [(i, c, "w", "s", "b", "p", x) for i, c, x in [*rows, rows[0]]]
    return planes, spark.createDataFrame(rows, SCHEMAS["cell_crops"])


def test_profiles_average_the_cells_of_a_well(crops):
    planes, data = crops
    found = {r.Metadata_Well: r for r in CL.well_profiles(data).collect()}
    assert {w: r.n_cells for w, r in found.items()} == {"A01": 3, "A02": 1, "A03": 1}
    means = [p[2:, p[1] > 0].mean(axis=1) for p in planes[:2]]
    assert [found["A01"][c] for c in ("dna", "agp", "er", "mito", "rna")] == pytest.approx(np.mean(means, axis=0).tolist())
    assert (found["A02"].nucleus_diameter, found["A02"].cell_diameter, found["A02"].dna) == (0, 0, None)
    assert (found["A03"].cell_diameter, found["A03"].rna) == (0, None)


def test_layouts_keep_their_rules_on_disk(spark, crops, tmp_path):
    crops[1].write.parquet(f"{tmp_path}/tables/cell_crops.parquet")
    for _ in range(2):  # files of an earlier run don't count
        found = cells.layout_file_counts(spark, f"{tmp_path}/tables", f"{tmp_path}/out").collect()
    for layout in ("plate_store_compaction", "compact_per_site"):
        assert sum(r.n_cells for r in found if r.layout == layout) == 8
    assert all(r.n_split_sites == 0 and r.n_cells <= 4096 for r in found)


def test_release_check_finds_missing_and_foreign_sites(spark):
    now = datetime.datetime(2024, 5, 1)

    def files(tier, plate, sites, size=5):
        base = f"/run/aggregated/{tier}/archive/screen/s/workspace/segmentation/objects/b/{plate}"
        return [(f"{base}/{plate}.store/{x}/data/0", size, now) for x in sites]

    chart = [(f"/run/aggregated/by_plate_compressed/archive/screen/s/workspace/segmentation/objects/b/{p}/channel_mapping.json", n, now)
             for p, n in (("good", 9), ("lost", 9), ("alien", 0))]
    both = ("by_plate", "by_plate_compressed")
    listing = [*chart, *(f for t in both for f in files(t, "good", ["s__b__good__A__1", "s__b__good__A__2"])),
               *files("by_plate", "lost", ["s__b__lost__A__1"]), *files("by_plate_compressed", "lost", ["s__b__lost__A__1"], 0),
               *(f for t in both for f in files(t, "alien", ["s__b__alien__A__1", "s__b__good__A__1"])), *files("by_plate_compressed", "new", ["x"])]
    ids = ["s__b__good__A__1", "s__b__good__A__2", "s__b__lost__A__1", "s__b__alien__A__1", "s__b__unpublished__A__1"]
    expected = spark.createDataFrame([(*i.split("__")[:3], i) for i in ids], [*PLATE_KEYS, "id"])
    sites, plates = R.release_sites(spark.createDataFrame(listing, SCHEMAS["results_listing"]), expected)
    found = {r.Metadata_Plate: tuple(r)[3:] for r in R.release_check(sites, plates).collect()}
    assert found == {"good": (2, 2, 2, 0, True, True), "lost": (1, 1, 0, 0, True, False), "alien": (1, 1, 1, 1, False, False)}
