import tempfile

import pytest
from pyspark.sql import SparkSession

from gamekeep.sources.tables import Sources
from table_checks import data_folder


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[8]")
        .appName("gamekeep-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)


@pytest.fixture(scope="session")
def src_cache(spark):
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = Sources.from_parquet(spark, folder)
        return cache[folder]

    return get
