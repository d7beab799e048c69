"""Random designs: fixed counts, reproducible draws, partitioning-independent."""

import json

from pyspark.sql import functions as F

from wellplex.operators import manifest as M
from wellplex.operators import sampling as SP
from wellplex.plans import metadata as jobs
from wellplex.sources.tables import Tables


def _wells(spark, root):
    t = Tables(spark, root)
    return M.plate_wells(t.plate, t.well)


def test_one_well_per_plate_covers_every_plate_once(spark, root, tmp_path):
    got = jobs.design_one_well_per_plate(spark, root, seed=7, out_path=str(tmp_path))
    plates = _wells(spark, root).select("Metadata_Source", "Metadata_Plate").distinct()
    assert got.count() == plates.count()
    assert got.select("Metadata_Source", "Metadata_Plate").distinct().count() == plates.count()
    known = _wells(spark, root).select("Metadata_Source", "Metadata_Batch", "Metadata_Plate", "Metadata_Well")
    assert got.join(known, got.columns, "left_anti").count() == 0
    body = json.loads(spark.read.text(str(tmp_path / "spec")).first()[0])
    assert sorted(tuple(f.values()) for f in body["samples"]) == sorted(tuple(r) for r in got.collect())


def test_draw_does_not_depend_on_partitioning(spark, root):
    w = _wells(spark, root)
    a = sorted(SP.one_well_per_plate(w, seed=3).collect())
    b = sorted(SP.one_well_per_plate(w.repartition(7, "Metadata_Well"), seed=3).collect())
    assert a == b
    c = sorted(SP.random_wells(w.repartition(5), 5, seed=3).collect())
    d = sorted(SP.random_wells(w.coalesce(1), 5, seed=3).collect())
    assert c == d


def test_hierarchical_sample_counts(spark, root, tmp_path):
    got = jobs.design_hierarchical_sample(spark, root, seed=1, out_path=str(tmp_path))
    w = _wells(spark, root)
    per_plate = got.groupBy("Metadata_Source", "Metadata_Batch", "Metadata_Plate").count()
    sizes = SP.wells_per_plate(w)
    j = per_plate.join(sizes, ["Metadata_Source", "Metadata_Batch", "Metadata_Plate"])
    assert j.where(F.col("count") != F.least(F.col("n_wells"), F.lit(5))).count() == 0
    assert got.groupBy("Metadata_Source").agg(F.count_distinct("Metadata_Batch").alias("n")).where("n > 3").count() == 0
    assert (
        got.groupBy("Metadata_Source", "Metadata_Batch").agg(F.count_distinct("Metadata_Plate").alias("n"))
        .where("n > 3").count() == 0
    )
    # the first batches in text order are the ones kept
    first = sorted(r[0] for r in w.where("Metadata_Source = 'source_9'").select("Metadata_Batch").distinct().collect())[:3]
    kept = sorted(r[0] for r in got.where("Metadata_Source = 'source_9'").select("Metadata_Batch").distinct().collect())
    assert kept == first


def test_quota_keeps_plate_that_crosses(spark):
    # made-up plates: three plates of 300, 300 and 260 wells in one source
    rows = []
    for plate, n in [("P1", 300), ("P2", 300), ("P3", 260)]:
        rows += [("s", "B", plate, f"W{i:03d}") for i in range(n)]
    wells = spark.createDataFrame(rows, "Metadata_Source string, Metadata_Batch string, Metadata_Plate string, Metadata_Well string")
    kept = SP.quota_sample(wells, total_wells=301).orderBy("Metadata_Plate").collect()
    assert [r["Metadata_Plate"] for r in kept] == ["P1", "P2"]
    assert SP.quota_sample(wells, total_wells=300).count() == 1
    assert SP.quota_sample(wells, total_wells=0).count() == 0
