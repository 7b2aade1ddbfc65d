"""Idempotent per-batch sink for ``foreachBatch`` streams.

Structured Streaming replays a micro-batch after a failure with the same batch
id, the same input and the same state, so a replay gives the same rows. Every
attempt at a batch goes to a folder of its own, and readers take the newest one:
no loss, no duplicates, and nothing written earlier is read or removed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch to the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        batch.write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")

    return write


def read_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows of all batches; ``columns`` declares them, so a table without rows can be read too."""
    rows = spark.read.schema(f"{columns}, batch_id long, attempt string").parquet(path)
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(newest, ["batch_id", "attempt"], "left_semi").select(*rows.columns[:-1])
