"""Each player's year in review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.functions.keys import key_bytes, key_text
from gamekeep.functions.sqltext import USER_TROPHY_CTE
from gamekeep.plans.activity import Facts, rank_by_count, trophy_rarity
from gamekeep.sinks.refresh import stage
from gamekeep.sources.tables import Sources


def player_year_review(src: Sources, year: int = 2025, facts: Facts | None = None) -> DataFrame:
    """One row for each player who first earned a trophy in ``year``.

    A trophy counts in the year, and on the day, of the player's earliest known
    earn of it. Returns n_trophies, n_platinums, busiest_day (the earliest of
    equals), top_game_id (the game with most of the trophies; null if none
    belongs to a game with a name), rarest_trophy_id (by rarity over all years)
    and year_rank (players with equally many trophies share it). Ties between
    ids go to the smallest.

    Trophies are added up by day and by game before anything is gathered for a player.
    """
    f = facts or Facts(src)
    firsts = (
        f.earns("game_id", "is_platinum", as_bytes=True)
        .where("earned_at is not null")
        .groupBy("user_id", "trophy_id", "game_id", "is_platinum")
        .agg(F.min("earned_at").alias("earned_at"))
        .where(F.year("earned_at") == year)
    )
    rarity = trophy_rarity(src, f).select(key_bytes(F.col("trophy_id")).alias("trophy_id"), "rarity")
    firsts = firsts.join(rarity, "trophy_id")
    parts = stage(
        firsts.groupBy("user_id", "game_id", F.to_date("earned_at").alias("day")).agg(
            F.count("*").alias("n"),
            F.count_if("is_platinum").alias("n_platinums"),
            F.min(F.struct("rarity", "trophy_id")).alias("rarest"),
        ),
        "year-parts",
    )
    days = parts.groupBy("user_id", "day").agg(
        F.sum("n").alias("n"), F.sum("n_platinums").alias("n_platinums"), F.min("rarest").alias("rarest")
    )
    players = days.groupBy("user_id").agg(
        F.sum("n").alias("n_trophies"),
        F.sum("n_platinums").alias("n_platinums"),
        F.min(F.struct(-F.col("n"), "day"))["day"].alias("busiest_day"),
        F.min("rarest")["trophy_id"].alias("rarest_trophy_id"),
    )
    games = parts.where("game_id is not null").groupBy("user_id", "game_id").agg(F.sum("n").alias("n"))
    top = games.groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "game_id"))["game_id"].alias("top_game_id"))
    reviews = rank_by_count(stage(players.join(top, "user_id", "left"), "year-players"), "n_trophies", "year_rank")
    keys = ("user_id", "top_game_id", "rarest_trophy_id")
    return reviews.withColumns({c: key_text(F.col(c)) for c in keys}).select(
        "user_id", "n_trophies", "n_platinums", "busiest_day", "top_game_id", "rarest_trophy_id", F.col("year_rank").cast("long")
    )


PLAYER_YEAR_REVIEW_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (
    SELECT x.trophy_uuid AS trophy_id, any_value(x.trophy_collection_uuid) AS collection_id,
           any_value(c.game_uuid) AS game_id, bool_or(coalesce(x.trophy_type = 'platinum', false)) AS is_platinum
    FROM trophy_xw x JOIN coll_xw c ON c.trophy_collection_uuid = x.trophy_collection_uuid GROUP BY 1
),
players AS (
    SELECT i.collection_id, count(DISTINCT u.user_id) AS n
    FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id GROUP BY 1
),
rarity AS (
    SELECT u.trophy_id, count(DISTINCT u.user_id) / any_value(p.n) AS rarity
    FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id JOIN players p ON p.collection_id = i.collection_id
    GROUP BY 1
),
firsts AS (
    SELECT u.user_id, u.trophy_id, i.game_id, i.is_platinum, r.rarity, min(u.earned_at)::DATE AS day
    FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id JOIN rarity r ON r.trophy_id = u.trophy_id
    WHERE u.earned_at IS NOT NULL GROUP BY ALL HAVING year(min(u.earned_at)) = 2025
),
days AS (
    SELECT user_id, day, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, day) AS place
    FROM firsts GROUP BY user_id, day
),
games AS (
    SELECT user_id, game_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, game_id) AS place
    FROM firsts WHERE game_id IS NOT NULL GROUP BY user_id, game_id
),
rarest AS (
    SELECT user_id, trophy_id, row_number() OVER (PARTITION BY user_id ORDER BY rarity, trophy_id) AS place FROM firsts
),
totals AS (
    SELECT user_id, count(*) AS n_trophies, count(*) FILTER (is_platinum) AS n_platinums FROM firsts GROUP BY 1
)
SELECT t.user_id, t.n_trophies, t.n_platinums, d.day AS busiest_day, g.game_id AS top_game_id,
       r.trophy_id AS rarest_trophy_id, rank() OVER (ORDER BY t.n_trophies DESC) AS year_rank
FROM totals t JOIN days d ON d.user_id = t.user_id AND d.place = 1
JOIN rarest r ON r.user_id = t.user_id AND r.place = 1
LEFT JOIN games g ON g.user_id = t.user_id AND g.place = 1
"""
