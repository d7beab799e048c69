"""Transfer campaigns over queued jobs. Jobs and file bodies are made up for the tests."""

import datetime
import os

import pytest

from wellplex.plans import runs, transfers
from wellplex.sinks.ledger import Ledger
from wellplex.sources.tables import SCHEMAS

NOW = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)
BASE = "/store/screen-0001/source_7/B1"


@pytest.fixture()
def tables(spark, tmp_path):
    bodies = {
        "a.txt": f"todo\n{BASE}/P1\n---\n", "b.txt": f" todo \r\n{BASE}/P2\r\n---\r\n", "c.txt": f"todo\n{BASE}/empty\n---",
        "d.txt": "todo\n/store/elsewhere/P4\n---\n", "e.txt": f"success\n{BASE}/P5\n---\n", "f.txt": f"todo\n{BASE}/P6\n", "g.txt": "",
    }
    files = [(f"{BASE}/P1/{k}.bin", bytes([k]) * k) for k in range(4)] + [
        (f"{BASE}/P10/x.bin", b"another plate"), (f"{BASE}/P2/ok.bin", b"ok"), (f"{BASE}/P2/lost.bin", None),
        ("/store/elsewhere/P4/x.bin", b"no target"), (f"{BASE}/P5/x.bin", b"done before"), (f"{BASE}/P6/x.bin", b"invalid job"),
    ]
    root = tmp_path / "tables"
    spark.createDataFrame([(n, b, NOW) for n, b in bodies.items()], SCHEMAS["transfer_queue"]).write.parquet(f"{root}/transfer_queue.parquet")
    spark.createDataFrame(files, SCHEMAS["transfer_files"]).write.parquet(f"{root}/transfer_files.parquet")
    return str(root)


ENDED = [
    ("a", "todo", "success", 1, 4, 0), ("b", "todo", "error", 2, 2, 1), ("c", "todo", "success", 3, 0, 0),
    ("d", "todo", "error", 4, 1, 1), ("e", "success", "success", None, None, None),
]


@pytest.mark.parametrize("per_run", [500, 2])
def test_campaign_ends_every_job_once(spark, tables, tmp_path, per_run):
    out, target = str(tmp_path / "out"), str(tmp_path / "target")
    planned = transfers.transfer_campaign(spark, tables, out, target, dry_run=True)
    assert planned.count() == 7 and not os.path.exists(out) and not os.path.exists(target)
    for _ in range(2):  # the second campaign finds nothing to do
        ended = transfers.transfer_campaign(spark, tables, out, target, per_run=per_run).collect()
        assert sorted(map(tuple, ended)) == ENDED
        updates = Ledger(spark, f"{out}/ledger").updates().orderBy("update_id").collect()
        assert len(updates) == 8 and len({u.update_id for u in updates}) == 8
        assert [u.job_name for u in updates if u.status == "ongoing"] == ["a", "b", "c", "d"]
    assert {u.job_name: u.message for u in updates if u.status == "success"} == {
        "a": "Successfully uploaded 4 files.", "c": "Successfully uploaded 0 files."}
    outcomes = transfers.transfer_outcomes(spark, tables, out, target).collect()
    assert len(outcomes) == 7
    for r in outcomes:
        assert r.ok == (r.error is None) and r.job_status == ("success" if r.job_name == "a" else "error")
        if r.ok:
            assert r.bytes == os.path.getsize(f"{target}/{r.dst_key}") and r.dst_key.startswith("release/screen-0001/source_7/B1/")
    written = [f for _, _, names in os.walk(target) for f in names]
    assert sorted(written) == ["0.bin", "1.bin", "2.bin", "3.bin", "ok.bin"]


def test_requeued_jobs_are_claimed_again(spark, tables, tmp_path):
    out, target = str(tmp_path / "out"), str(tmp_path / "target")
    transfers.transfer_campaign(spark, tables, out, target)
    Ledger(spark, f"{out}/ledger").requeue(["b"])
    ended = {r.job_name: r for r in transfers.transfer_campaign(spark, tables, out, target).collect()}
    assert (ended["b"].claim_no, ended["b"].new_status, ended["b"].n_files) == (5, "error", 2)
    assert ended["a"].claim_no == 1


def test_new_jobs_of_a_release_are_claimed_and_end_without_files(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    plate = "/run/aggregated/by_plate_compressed/screen-0001/source_2/workspace/segmentation/objects/B/P"
    spark.createDataFrame([(f"{plate}/P.store/missing", 5, NOW)], SCHEMAS["results_listing"]).write.parquet(f"{root}/results_listing.parquet")
    spark.createDataFrame([("x.txt", "todo\n/nowhere\n---\n", NOW)], SCHEMAS["job_files"]).write.parquet(f"{root}/job_files.parquet")
    for _ in range(2):
        assert runs.release_and_job_list(spark, root, out_path=str(tmp_path / "release"), jobs_path=out).count() == 1
    assert spark.read.parquet(f"{out}/jobs").count() == 1
    for _ in range(3):
        runs.plate_transfer_run(spark, root, prefix=str(tmp_path / "target"), dry_run=False, out_path=out)
    status = {r.job_name: r.new_status for r in Ledger(spark, f"{out}/updates").current().collect()}
    assert status == {"source_2__B__P": "error", "x": "success"}
