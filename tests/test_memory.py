"""Images and crops pass through Python in bounded parts, however many rows come at once."""

import weakref

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wellplex.functions import crops
from wellplex.functions.parts import parts
from wellplex.operators import images as IM
from wellplex.operators import manifest as M
from wellplex.sources import images as I
from wellplex.sources.tables import CHANNELS, SCHEMAS, SOURCE, WELL_KEYS


def _stacks(n):
    # made-up sites of four bright cells each
    stack = np.random.default_rng(1).integers(90, 110, (5, 96, 96))
    for y, x in [(12, 12), (12, 60), (60, 12), (60, 60)]:
        stack[:, y : y + 14, x : x + 14] += 4000
    row = {"snakemake_batch": "b", SOURCE: "s", "status": "ok", "height": 96, "width": 96, "stack": stack.ravel()}
    return pd.DataFrame([{"id": f"site{k}", **row} for k in range(n)])


def test_decoded_pages_leave_in_bounded_frames():
    content = I.encode_tiff([np.zeros((1000, 1000))])
    objects = pd.DataFrame({"url": [f"u{k}" for k in range(7)], "content": [content] * 7})
    frames = list(I._page_batches(iter([objects])))
    assert len(frames) > 2 and [u for f in frames for u in f["url"]] == list(objects["url"])


def test_parts_keep_every_row_in_order():
    rows = pd.Series([b"12345", None, b"", b"1234567890123", b"1", b"2"])
    found = list(parts(rows, rows, 5))
    assert pd.concat(found).equals(rows) and len(found) > 2
    assert [len(x) for x in parts(rows[:0], rows[:0])] == [0]


def test_areas_need_only_the_masks():
    masks = np.zeros((2, 4, 4), dtype="<f4")
    masks[0, 1, 1], masks[1, 1:3, 1:3] = 1, 1
    areas = crops._mask_areas.func(pd.Series([masks.tobytes()]), pd.Series([[7, 4, 4]]))
    assert areas.values.tolist() == [[1, 4]]


def test_image_sizes_are_found_once_per_site(spark):
    site = ["source_1", "B", "P", "A01", "1", "a", "b", "c", "d", None] + ["s3://x/"] * 5
    load_data = spark.createDataFrame([site, site], SCHEMAS["load_data"])
    objects = spark.createDataFrame([("s3://x/a", 5), ("s3://x/c", 7), ("s3://x/z", 9)], "url string, size bigint")
    (row,) = IM.with_image_sizes(load_data, objects).collect()
    assert (row.n_images, row.n_missing, row.n_bytes) == (2, 3, 12)


def test_shapes_are_read_before_images_are_shuffled(spark):
    sites = spark.createDataFrame([("a", *["u"] * 4, None)], "id string, " + ", ".join(f"s3_Orig{c} string" for c in CHANNELS))
    image = bytes(I.encode_tiff([np.zeros((3, 4))]))
    objects = spark.createDataFrame([("u", image), ("v", b"")], "url string, content binary")
    planes = IM.channel_planes(sites, objects, ["id"], with_pixels=False)
    plan = planes._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("ArrowEvalPython") :]
    assert sorted((r.status, r.height, r.width) for r in planes.collect()) == [("missing_object", None, None)] + [("ok", 3, 4)] * 4


def test_large_site_tables_are_cut_by_their_rows(spark, monkeypatch):
    rows = spark.range(100)
    assert M.site_parts(rows) is None
    monkeypatch.setattr(M, "SITES_AT_ONCE", 3)
    assert M.site_parts(rows) == 34
    site = spark.createDataFrame([["source_1", "B", "P", "A01", str(k), *["a"] * 5, *["s3://x/"] * 5] for k in range(100)], SCHEMAS["load_data"])
    wells = site.select(*WELL_KEYS).distinct().selectExpr("*", "'' Metadata_PlateType", "'' Metadata_InChIKey", "'' Metadata_InChI")
    found = M.well_sites(wells, site, parts=M.site_parts(site))
    assert found.count() == 100 and "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_sites_of_many_specs_are_numbered_before_they_are_expanded(spark):
    # made-up plates: two specs share one of them, and the site table holds a repeated row
    keys = [["source_1", "B", plate, well, site] for plate in ("P1", "P2") for well in ("A02", "A10", "B01") for site in ("10", "9", "x")]
    load_data = spark.createDataFrame([[*k, *["a"] * 5, *["s3://x/"] * 5] for k in [*keys, keys[0]]], SCHEMAS["load_data"])
    chosen = [(1, "P1", "A10"), (1, "P2", "A02"), (1, "P2", "B01"), (2, "P2", "A02"), (2, "P2", "C01")]
    rows = [(spec, "source_1", "B", plate, well, "", "", "") for spec, plate, well in chosen]
    labels = ["Metadata_PlateType", "Metadata_InChIKey", "Metadata_InChI"]
    wells = spark.createDataFrame(rows, ", ".join(["spec_id long", *(f"{c} string" for c in [*WELL_KEYS, *labels])]))
    found = M.batched_sites(wells, load_data, ["spec_id"], size=4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")] and "Metadata_Well" in plan[plan.index("SortMergeJoin") :].split("\n")[0]
    want = M.assign_batches(M.well_sites(wells, load_data, ["spec_id"]), ["spec_id"], 4)
    columns = ["spec_id", *WELL_KEYS, "Metadata_Site", "position", "snakemake_batch"]
    assert sorted(found.select(columns).collect()) == sorted(want.select(columns).collect()) and found.count() == 12


def test_stacks_of_a_work_batch_are_made_in_one_task(spark):
    rows = [(f"site{k}", f"batch{k % 3}", c, "ok", 1, 1, [k]) for k in range(60) for c in CHANNELS]
    planes = spark.createDataFrame(rows, "id string, snakemake_batch string, channel string, status string, height int, width int, pixels array<int>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        stacks = IM.site_stacks(planes, ["id", "snakemake_batch"], together=["snakemake_batch"])
        found = stacks.select("id", "snakemake_batch", "stack", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(coalesce)
    assert len({(r.snakemake_batch, r.task) for r in found}) == 3
    assert sorted(r.stack for r in found) == [[k] * 5 for k in range(60)]
