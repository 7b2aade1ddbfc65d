"""Reports on how players reach a collection's platinum trophy.

A platinum is granted once all other base-game trophies of its collection are
earned. ``impossible_platinums`` finds players for whom that cannot have been so;
``platinum_roadmap`` gives the order in which trophies were usually earned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.functions.sqltext import USER_TROPHY_CTE
from gamekeep.plans.activity import Facts
from gamekeep.sources.tables import Sources


def _first_earns(f: Facts, *attributes: str) -> DataFrame:
    """One row per player and trophy with its earliest known earn time, null if none is known."""
    earns = f.earns("trophy_collection_id", *attributes)
    return earns.groupBy("user_id", "trophy_collection_id", "trophy_id", *attributes).agg(
        F.min("earned_at").alias("earned_at")
    )


def impossible_platinums(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Platinums whose base-game trophies are missing or were earned only later.

    One row per player and collection: platinum_at, n_missing (base trophies never
    earned) and n_later (base trophies first earned after the platinum). A player's
    trophies of one collection are gathered into one row, whose size the collection
    bounds, and only rows with a platinum meet the collection's base trophies.
    """
    f = facts or Facts(src)
    base = (
        f.trophies.groupBy("trophy_collection_uuid", "trophy_uuid")
        .agg(
            F.coalesce(F.max(F.col("trophy_type") == "platinum"), F.lit(False)).alias("is_platinum"),
            F.coalesce(F.max(F.col("game_group_id") == "default"), F.lit(False)).alias("is_base"),
        )
        .groupBy(F.col("trophy_collection_uuid").alias("trophy_collection_id"))
        .agg(F.collect_list(F.when(F.col("is_base") & ~F.col("is_platinum"), F.col("trophy_uuid"))).alias("base"))
    )
    earned = (
        _first_earns(f, "is_platinum")
        .groupBy("user_id", "trophy_collection_id")
        .agg(
            F.max("is_platinum").alias("has_platinum"),
            F.min(F.when(F.col("is_platinum"), F.col("earned_at"))).alias("platinum_at"),
            F.collect_list(F.struct("trophy_id", "earned_at")).alias("earned"),
        )
        .where("has_platinum")
    )
    later = F.filter("earned", lambda e: F.array_contains("base", e.trophy_id) & (e.earned_at > F.col("platinum_at")))
    return (
        earned.join(base, "trophy_collection_id")
        .select(
            "user_id",
            "trophy_collection_id",
            "platinum_at",
            F.size(F.array_except("base", F.col("earned.trophy_id"))).cast("bigint").alias("n_missing"),
            F.size(later).cast("bigint").alias("n_later"),
        )
        .where("n_missing > 0 or n_later > 0")
    )


IMPOSSIBLE_PLATINUMS_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT trophy_uuid AS trophy_id, any_value(trophy_collection_uuid) AS trophy_collection_id,
                bool_or(coalesce(trophy_type = 'platinum', false)) AS is_platinum,
                bool_or(coalesce(game_group_id = 'default', false)) AS is_base
         FROM trophy_xw GROUP BY trophy_uuid),
firsts AS (SELECT user_id, trophy_id, min(earned_at) AS earned_at FROM user_trophy GROUP BY 1, 2),
plat AS (SELECT f.user_id, i.trophy_collection_id, min(f.earned_at) AS platinum_at
         FROM firsts f JOIN info i ON i.trophy_id = f.trophy_id WHERE i.is_platinum GROUP BY 1, 2),
checked AS (
    SELECT p.user_id, p.trophy_collection_id, p.platinum_at,
           count(*) FILTER (WHERE f.user_id IS NULL) AS n_missing,
           count(*) FILTER (WHERE f.earned_at > p.platinum_at) AS n_later
    FROM plat p
    JOIN info b ON b.trophy_collection_id = p.trophy_collection_id AND b.is_base AND NOT b.is_platinum
    LEFT JOIN firsts f ON f.user_id = p.user_id AND f.trophy_id = b.trophy_id
    GROUP BY 1, 2, 3
)
SELECT * FROM checked WHERE n_missing > 0 OR n_later > 0
"""


def platinum_roadmap(src: Sources, facts: Facts | None = None) -> DataFrame:
    """The order in which players with the platinum usually earned a collection's trophies.

    Only trophies earned no later than the platinum count; equal times share a
    place. n_players and mean_place are taken per trophy over these players, and
    step ranks the trophies of a collection by mean place. Windows run over one
    player's trophies, or one collection's, never over all players of a game.
    """
    f = facts or Facts(src)
    own = Window.partitionBy("user_id", "trophy_collection_id")
    platinum_at = F.min(F.when(F.col("is_platinum"), F.col("earned_at"))).over(own)
    kept = (
        _first_earns(f, "is_platinum")
        .where("earned_at is not null")
        .withColumn("platinum_at", platinum_at)
        .where("earned_at <= platinum_at")
    )
    places = kept.withColumn("place", F.rank().over(own.orderBy("earned_at")))
    # Whole places are summed first, so equal means come out equal in any order of rows.
    means = places.groupBy("trophy_collection_id", "trophy_id").agg(
        F.count("*").alias("n_players"), (F.sum("place") / F.count("*")).alias("mean_place")
    )
    step = F.rank().over(Window.partitionBy("trophy_collection_id").orderBy("mean_place"))
    return means.withColumn("step", step.cast("bigint"))


PLATINUM_ROADMAP_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT trophy_uuid AS trophy_id, any_value(trophy_collection_uuid) AS trophy_collection_id,
                bool_or(coalesce(trophy_type = 'platinum', false)) AS is_platinum
         FROM trophy_xw GROUP BY trophy_uuid),
firsts AS (SELECT u.user_id, i.trophy_collection_id, u.trophy_id, i.is_platinum, min(u.earned_at) AS earned_at
           FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id
           WHERE u.earned_at IS NOT NULL GROUP BY 1, 2, 3, 4),
plat AS (SELECT user_id, trophy_collection_id, min(earned_at) AS platinum_at
         FROM firsts WHERE is_platinum GROUP BY 1, 2),
places AS (SELECT f.*, rank() OVER (PARTITION BY f.user_id, f.trophy_collection_id ORDER BY f.earned_at) AS place
           FROM firsts f JOIN plat p USING (user_id, trophy_collection_id) WHERE f.earned_at <= p.platinum_at),
means AS (SELECT trophy_collection_id, trophy_id, count(*) AS n_players, sum(place) / count(*) AS mean_place
          FROM places GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY trophy_collection_id ORDER BY mean_place) AS step FROM means
"""
