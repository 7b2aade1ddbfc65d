"""Targets of full refreshes: a table's new content replaces the old only when it is complete.

A Parquet target writes each refresh to a fresh folder and then records that
folder's name. A database target has one table to empty and refill, so the
rows are computed and staged first. A stop at any point leaves a state that a
rerun completes: the targets end identical.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gamekeep.session import scratch_path

log = logging.getLogger("gamekeep")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


@dataclass(frozen=True)
class ParquetTarget:
    """Tables as Parquet folders ``<root>/<table>/<time>-<id>``, the newest recorded one being current.

    Readers that have opened a table keep its files, and nothing is ever
    overwritten or deleted. ``outdated`` lists the folders that a retention
    job may remove once no reader uses them. One job at a time may write to a
    table.
    """

    root: str

    def _recorded(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_current/{table}"

    def _folders(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.schema("folder string").parquet(self._recorded(table))

    def exists(self, spark: SparkSession, table: str) -> bool:
        return table_exists(spark, self._recorded(table))

    def path(self, spark: SparkSession, table: str) -> str:
        """The folder that holds the table's current content."""
        folder = self._folders(spark, table).agg(F.max("folder")).first()[0]
        return f"{self.root.rstrip('/')}/{table}/{folder}"

    def outdated(self, spark: SparkSession, table: str) -> list[str]:
        """Folders of earlier refreshes, oldest first."""
        names = sorted(r[0] for r in self._folders(spark, table).collect())
        return [f"{self.root.rstrip('/')}/{table}/{name}" for name in names[:-1]]

    def write(self, df: DataFrame, table: str) -> int:
        """Make ``df`` the table's content; return its number of rows."""
        spark = df.sparkSession
        folder = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root.rstrip('/')}/{table}/{folder}"
        df.write.parquet(path)
        rows = spark.read.parquet(path).count()
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(
            self._recorded(table)
        )
        return rows

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to the table's current content."""
        df.write.mode("append").parquet(self.path(df.sparkSession, table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(spark, table))


@dataclass(frozen=True)
class JdbcTarget:
    """Tables in a database reached over JDBC, replaced by TRUNCATE then insert.

    The table definition (columns, types, constraints) is kept: Spark's
    overwrite with ``truncate=true`` empties the table instead of dropping it.
    ``cascade`` makes the truncate also empty tables whose foreign keys point at
    it; it is on for a full rebuild (children are refilled right after) and
    off for a single table, so refreshing a parent alone fails instead of
    silently emptying its children. ``stringtype=unspecified`` lets the server
    coerce UUID text into a ``uuid`` column.
    """

    url: str
    schema: str = "app"
    properties: dict = field(default_factory=dict)
    batch_size: int = 5000
    num_partitions: int | None = None
    cascade: bool = False

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def write(self, df: DataFrame, table: str) -> int:
        """Make ``df`` the table's content; return its number of rows.

        The rows are staged first, so that no failure while computing them
        leaves the table empty.
        """
        with Staging() as staging:
            staged = staging.stage(df, f"stage-{table}")
            w = (
                staged.write.format("jdbc")
                .mode("overwrite")
                .option("url", self.url)
                .option("dbtable", self.qualified(table))
                .option("truncate", "true")
                .option("batchsize", str(self.batch_size))
                .option("stringtype", "unspecified")
            )
            if self.cascade:
                w = w.option("cascadeTruncate", "true")
            if self.num_partitions:
                w = w.option("numPartitions", str(self.num_partitions))
            for k, v in self.properties.items():
                w = w.option(k, v)
            w.save()
            return staged.count()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        r = spark.read.format("jdbc").option("url", self.url).option(
            "dbtable", self.qualified(table)
        )
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r.load()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return it re-read.

    Used to materialise a snapshot or a shared intermediate that several jobs
    read: later reads scan files instead of repeating the upstream plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Staging:
    """Staged copies that are removed when the ``with`` block ends.

    For jobs that are finished by then: frames that still read a copy fail
    afterwards. Only folders that this object made are removed.
    """

    def __init__(self) -> None:
        self._made: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> Staging:
        return self

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """As the function ``stage``."""
        spark = df.sparkSession
        path = scratch_path(spark, label)
        self._made.append((spark, path))
        df.write.parquet(path)
        return spark.read.parquet(path)

    def __exit__(self, *error) -> None:
        for spark, made in self._made:
            path = spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made.clear()


def replace_table(df: DataFrame, target, table: str) -> int:
    """Replace ``table`` in ``target`` by ``df``; return the number of rows written."""
    started = time.time()
    rows = target.write(df, table)
    log.info("replaced %s: %d rows in %.1fs", table, rows, time.time() - started)
    return rows
