"""Streams give the batch result whatever the arrival order and survive restarts."""

import os

import duckdb

from conftest import duck
from wellplex import sql
from wellplex.streaming import ledger as streams


def _split_table(spark, root, name, folder, parts, seed):
    os.makedirs(folder, exist_ok=True)
    df = spark.read.parquet(f"{root}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=seed)
    return pieces


def test_job_status_stream_order_and_restart(spark, root, tmp_path):
    # the table arrives as several appended files, in shuffled order, and the
    # stream is stopped and restarted in between
    src = tmp_path / "tables"
    table = src / "job_updates.parquet"
    pieces = _split_table(spark, root, "job_updates", str(table), 3, seed=5)
    out = str(tmp_path / "state")
    for i, piece in enumerate(reversed(pieces)):
        piece.write.mode("append").parquet(str(table))
        got = streams.job_status_stream(spark, str(src), out)
    rows = sorted(tuple(r) for r in got.collect())
    again = sorted(tuple(r) for r in streams.job_status_stream(spark, str(src), out).collect())
    con = duck(root)
    want = con.execute(sql.all_statements()["job_status_stream"]).fetchall()
    assert rows == again
    assert [(r[0], r[1], r[3]) for r in rows] == sorted((w[0], w[1], w[3]) for w in want)


def test_progress_stream_matches_report(spark, root, tmp_path):
    src = tmp_path / "tables"
    table = src / "results_listing.parquet"
    pieces = _split_table(spark, root, "results_listing", str(table), 4, seed=9)
    out = str(tmp_path / "state")
    for piece in pieces:
        piece.write.mode("append").parquet(str(table))
        streams.progress_stream(spark, str(src), out)
    # a path listed again counts once
    pieces[0].write.mode("append").parquet(str(table))
    got = sorted(tuple(r) for r in streams.progress_stream(spark, str(src), out).collect())
    want = sorted(tuple(r) for r in duck(root).execute(sql.all_statements()["progress_report"]).fetchall())
    assert got == want
