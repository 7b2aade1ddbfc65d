"""Erasing players from the stored sources and the tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekeep.functions.keys import stable_key
from gamekeep.sinks.refresh import ParquetTarget, Staging, replace_table

# The column that names the player, for each stored table that has one.
SOURCE_PLAYERS = {"raw_user_profile": "id", "raw_user_played_title": "user_id", "raw_user_earned_trophy": "user_id"}
TABLE_PLAYERS = {"user_profile": "id", "user_game": "user_id", "user_trophy_collection": "user_id", "user_trophy": "user_id"}


def _count_of(rows: DataFrame, players: DataFrame, column: str) -> int:
    """How many ``rows`` are of ``players``; rows are counted by player before they meet them."""
    counts = rows.groupBy(column).agg(F.count("*").alias("n")).join(players, column, "left_semi")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def erase_players(spark: SparkSession, players: DataFrame, sources: ParquetTarget, target: ParquetTarget) -> DataFrame:
    """Erase the players whose source ids ``players`` (id) lists; others keep all their rows.

    Returns table_name, rows_removed and rows_left for the seven tables that
    name players. Sources come first, so that no refresh brings a player back,
    and each table is replaced as a whole: after a stop, running it again with
    the same ids completes the erasure. Tables without such rows aren't written.

    A target deletes no files. What ``outdated`` lists for these tables still
    holds the erased rows until a retention job removes it.
    """
    counts = []
    with Staging() as staging:
        ids = staging.stage(players.select("id").where("id is not null").distinct(), "erased-players")
        keys = staging.stage(ids.select(stable_key(F.col("id")).alias("id")), "erased-keys")
        for store, tables, gone in ((sources, SOURCE_PLAYERS, ids), (target, TABLE_PLAYERS, keys)):
            for table, column in tables.items():
                erased = gone.withColumnRenamed("id", column)
                rows = store.read(spark, table)
                removed = _count_of(rows, erased, column)
                if removed:
                    left = replace_table(rows.join(erased, column, "left_anti").select(rows.columns), store, table)
                    if _count_of(store.read(spark, table), erased, column):
                        raise RuntimeError(f"{table} still holds rows of erased players")
                else:
                    left = rows.count()
                counts.append((table, removed, left))
    return spark.createDataFrame(counts, "table_name string, rows_removed long, rows_left long")
