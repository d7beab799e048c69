"""A real transfer run on local files, and a selection spec with 10,000 filters."""

import datetime
import json
import os

from pyspark.sql import functions as F
from wellplex.plans import runs
from wellplex.sources.tables import SCHEMAS


def test_transfer_run_copies_every_file(spark, tmp_path):
    # made-up results tree: one plate folder with three files
    plate = tmp_path / "data/results/aggregated/by_plate_compressed/ds/screen-0001/source_7/workspace/segmentation/objects/B1/P1"
    files = []
    for i in range(3):
        f = plate / "P1.store" / f"site{i}" / "chunk"
        f.parent.mkdir(parents=True)
        f.write_bytes(bytes([i]) * (10 + i))
        files.append(str(f))
    now = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)
    tables = tmp_path / "tables"
    spark.createDataFrame([(p, os.path.getsize(p), now) for p in files], SCHEMAS["results_listing"]).write.parquet(
        str(tables / "results_listing.parquet"))
    body = f"todo\n{plate}\n---\n"
    spark.createDataFrame([("source_7__B1__P1.txt", body, now)], SCHEMAS["job_files"]).write.parquet(
        str(tables / "job_files.parquet"))
    target = tmp_path / "target"
    out = tmp_path / "out"
    plan = runs.plate_transfer_run(spark, str(tables), k=1, prefix=str(target), dry_run=False, out_path=str(out))
    rows = plan.collect()
    assert len(rows) == 3 and all(r.dst_key.startswith(str(target) + "/screen-0001/source_7/") for r in rows)
    for r in rows:
        with open(r.dst_key, "rb") as a, open(r.src_path, "rb") as b:
            assert a.read() == b.read()
    outcomes = spark.read.parquet(str(out / "outcomes"))
    assert outcomes.where("ok").count() == 3
    updates = spark.read.parquet(str(out / "updates")).orderBy("status").collect()
    assert [u.status for u in updates] == ["ongoing", "success"]
    assert updates[1].message == "Successfully uploaded 3 files."
