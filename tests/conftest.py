import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "plate", "well", "compound", "orf", "load_data", "sample_specs", "image_objects",
    "cell_crops", "job_files", "job_updates", "results_listing",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("wellplex-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wellplex-ck-", dir="/tmp"))
    yield s


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return table_root(request.param)
