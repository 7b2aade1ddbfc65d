"""Approximate and sampled views for cheap, frequent refreshes at full scale.

Distinct counts use HyperLogLog sketches, merged map-side like any partial
aggregate, so no (group, player) pairs are ever shuffled. A sketch keeps its
first values one by one, which makes small counts exact in the same pass.
Quantiles use Spark's ``percentile_approx`` sketch, which returns actual
values of the group. Samples use a seeded hash as a random sort key and keep
the k smallest per group; the top-k filter runs map-side first, so a game
played by most players ships at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.operators import crosswalks as xw
from gamekeep.operators.joins import salted_join
from gamekeep.plans import activity, tables
from gamekeep.sinks.refresh import stage
from gamekeep.sources.tables import Sources


# Base-2 logarithm of a sketch's slots: standard error below 1%, and small groups are counted exactly.
SKETCH_SIZE = 14


def approx_players_per_game(src: Sources) -> DataFrame:
    """Estimated distinct players per game, from the keyed plays in one pass."""
    plays = xw.known_users(src, src.user_played_title.select("user_id", "title_id"))
    return (
        salted_join(plays, xw.title_games(src), "title_id", rows=src.user_played_title)
        .groupBy(F.col("game_uuid").alias("game_id"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_SIZE)).cast("double").alias("players_estimate"))
    )


def approx_trophy_rarity(src: Sources) -> DataFrame:
    """Estimated rarity per trophy: estimated earners over estimated collection players.

    The earns are read once, for one sketch per trophy; a collection's players
    are the union of its trophies' sketches.
    """
    trophies = stage(xw.trophy_crosswalk(src), "rarity-trophies")
    keys = trophies.select(
        F.col("trophy_id").alias("source_id"),
        F.col("trophy_uuid").alias("trophy_id"),
        F.col("trophy_collection_uuid").alias("trophy_collection_id"),
    )
    raw = src.user_earned_trophy.select("user_id", F.col("trophy_id").alias("source_id"))
    group = ["trophy_id", "trophy_collection_id"]
    sketches = stage(
        salted_join(xw.known_users(src, raw), keys, "source_id", rows=raw)
        .groupBy(*group)
        .agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("sketch")),
        "rarity-sketches",
    )
    earners = sketches.select(*group, F.hll_sketch_estimate("sketch").alias("earners"))
    players = sketches.groupBy("trophy_collection_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players")
    )
    out = keys.select(*group).distinct().join(earners, group, "left").join(players, "trophy_collection_id", "left")
    rarity = F.least(F.coalesce("earners", F.lit(0)) / F.col("players"), F.lit(1.0))
    return out.select(*group, F.when(F.col("players") > 0, rarity).alias("rarity_estimate"))


def approx_time_to_platinum_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Per collection: players with a platinum, approximate median and 90th percentile."""
    t = activity.time_to_platinum(src)
    return t.groupBy("trophy_collection_id").agg(
        F.count("*").alias("n_players"),
        F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "trophy_collection_id",
        "n_players",
        F.col("q")[0].cast("bigint").alias("p50_seconds"),
        F.col("q")[1].cast("bigint").alias("p90_seconds"),
    )


def approx_fetch_lag_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Per fetch day: raw earn rows and approximate median and 99th percentile fetch lag."""
    e = src.user_earned_trophy.where(F.col("earned_at").isNotNull())
    lag = activity.seconds_between("earned_at", "fetched_at")
    return (
        e.select(F.to_date("fetched_at").alias("fetch_day"), lag.alias("lag"))
        .groupBy("fetch_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("q"),
        )
        .select(
            "fetch_day",
            "n_rows",
            F.col("q")[0].cast("bigint").alias("p50_lag_seconds"),
            F.col("q")[1].cast("bigint").alias("p99_lag_seconds"),
        )
    )


def sample_players_per_game(src: Sources, seed: int = 42, k: int = 100) -> DataFrame:
    """Up to ``k`` distinct players per game, uniformly at random, repeatable per seed.

    Each (game, player) pair gets the sort key ``xxhash64(seed, game, player)``;
    the ``k`` smallest per game form the sample. The filter on ``row_number``
    becomes a partial top-k per map task before the shuffle on the game key.
    """
    ug = tables.user_game_table(src).select("game_id", "user_id")
    score = F.xxhash64(F.lit(seed), F.col("game_id"), F.col("user_id"))
    w = Window.partitionBy("game_id").orderBy(score, F.col("user_id"))
    return (
        ug.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("game_id", "user_id")
    )
