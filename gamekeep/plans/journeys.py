"""Reports on how players move through trophies, collections and games over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.functions.keys import stable_key
from gamekeep.functions.sqltext import USER_TROPHY_CTE, key_sql
from gamekeep.plans.activity import Facts, seconds_between
from gamekeep.sinks.refresh import stage
from gamekeep.sources.tables import Sources

_DAY_SECONDS = 86400

_FIRST_EARNS_CTE = f"""{USER_TROPHY_CTE},
info AS (SELECT trophy_uuid AS trophy_id, any_value(trophy_collection_uuid) AS trophy_collection_id,
                bool_or(coalesce(trophy_type = 'platinum', false)) AS is_platinum
         FROM trophy_xw GROUP BY trophy_uuid),
firsts AS (SELECT u.user_id, u.trophy_id, i.trophy_collection_id, min(u.earned_at) AS earned_at
           FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id
           WHERE u.earned_at IS NOT NULL GROUP BY ALL)"""


def first_times(facts: Facts, collections: list[str] | None = None) -> DataFrame:
    """When each player first earned each trophy, and whether that was their start in its collection.

    ``collections`` limits the rows to those of a few collections.
    """
    firsts = (
        facts.earns("trophy_collection_id", collections=collections)
        .where(F.col("earned_at").isNotNull())
        .groupBy("user_id", "trophy_id", "trophy_collection_id")
        .agg(F.min("earned_at").alias("earned_at"))
    )
    order = F.row_number().over(Window.partitionBy("user_id", "trophy_collection_id").orderBy("earned_at"))
    return firsts.withColumn("starts", (order == 1).cast("long"))


def rarity_at_earn_time(src: Sources, facts: Facts | None = None) -> DataFrame:
    """How rare each trophy was at the moment a player first earned it.

    One row per player and trophy with a known time: earners_then (players who
    had the trophy by then, this one included), players_then (players who had
    any trophy of its collection by then) and their quotient rarity_then.
    Later earns never change a row.

    A collection's rows are sorted together, and both counts run over them. Those
    of the few collections that hold much of the table are sorted month by month and
    get the totals of earlier months, so that they are spread over many tasks.
    """
    f = facts or Facts(src)
    popular = f.popular_collections
    month = F.trunc("earned_at", "month")
    part = F.when(F.col("trophy_collection_id").isin(popular), month) if popular else F.lit(None).cast("date")
    by_collection = Window.partitionBy("trophy_collection_id", "month").orderBy("earned_at")
    by_trophy = Window.partitionBy("trophy_collection_id", "month", "trophy_id").orderBy("earned_at")
    rows = (
        first_times(f)
        .withColumn("month", part)
        .repartition("trophy_collection_id", "month")
        .withColumn("players_then", F.sum("starts").over(by_collection))
        .withColumn("earners_then", F.count("*").over(by_trophy))
    )
    if popular:
        months = stage(
            first_times(f, popular)
            .groupBy("trophy_collection_id", "trophy_id", month.alias("month"))
            .agg(F.count("*").alias("earners"), F.sum("starts").alias("players")),
            "popular-months",
        )

        def before(key: str):
            return Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

        earners = months.select(
            "trophy_id", "month", F.sum("earners").over(before("trophy_id")).alias("earners_before")
        )
        players = months.groupBy("trophy_collection_id", "month").agg(F.sum("players").alias("players"))
        players = players.select(
            "trophy_collection_id", "month", F.sum("players").over(before("trophy_collection_id")).alias("players_before")
        )
        rows = rows.join(F.broadcast(earners), ["trophy_id", "month"], "left")
        rows = rows.join(F.broadcast(players), ["trophy_collection_id", "month"], "left")
        rows = rows.withColumns(
            {f"{who}_then": F.col(f"{who}_then") + F.coalesce(f"{who}_before", F.lit(0)) for who in ("earners", "players")}
        )
    return rows.select(
        "user_id",
        "trophy_id",
        "earned_at",
        "earners_then",
        "players_then",
        (F.col("earners_then") / F.col("players_then")).alias("rarity_then"),
    )


RARITY_AT_EARN_TIME_SQL = f"""
WITH {_FIRST_EARNS_CTE},
starts AS (SELECT user_id, trophy_collection_id, min(earned_at) AS earned_at FROM firsts GROUP BY ALL),
events AS (
    SELECT trophy_collection_id, user_id, trophy_id, earned_at, 0 AS n FROM firsts
    UNION ALL
    SELECT trophy_collection_id, NULL, NULL, earned_at, 1 FROM starts
),
players AS (
    SELECT user_id, trophy_id, sum(n) OVER (PARTITION BY trophy_collection_id ORDER BY earned_at) AS players_then
    FROM events
),
earners AS (
    SELECT user_id, trophy_id, earned_at, count(*) OVER (PARTITION BY trophy_id ORDER BY earned_at) AS earners_then
    FROM firsts
)
SELECT e.user_id, e.trophy_id, e.earned_at, e.earners_then, p.players_then,
       e.earners_then / p.players_then AS rarity_then
FROM earners e JOIN players p ON p.user_id = e.user_id AND p.trophy_id = e.trophy_id
"""


def platinum_survival(src: Sources, facts: Facts | None = None) -> DataFrame:
    """What share of a collection's players is still without its platinum after so many days.

    A Kaplan-Meier estimate: players who have not finished count as long as
    they were watched, from their first trophy to their latest fetch, so that
    quick finishers alone don't make a platinum look fast. One row per
    collection and day on which someone finished: n_at_risk (players who took or
    were watched that long or longer), n_finished and unfinished_share. Players
    whose platinum has no known time are left out.
    """
    f = facts or Facts(src)
    runs = (
        f.earns("trophy_collection_id", "is_platinum")
        .groupBy("user_id", "trophy_collection_id")
        .agg(
            F.min("earned_at").alias("started_at"),
            F.max("is_platinum").alias("finished"),
            F.min(F.when(F.col("is_platinum"), F.col("earned_at"))).alias("finished_at"),
        )
        .where("started_at is not null and (finished_at is not null or not finished)")
    )
    seen = src.user_earned_trophy.groupBy("user_id").agg(F.max("fetched_at").alias("seen_at"))
    runs = runs.join(seen.withColumn("user_id", stable_key(F.col("user_id"))), "user_id")
    seconds = F.greatest(seconds_between("started_at", "ended_at"), F.lit(0))
    runs = runs.withColumn("ended_at", F.coalesce("finished_at", "seen_at"))
    days = (
        runs.withColumn("day", F.floor(seconds / _DAY_SECONDS))
        .groupBy("trophy_collection_id", "day")
        .agg(F.count("*").alias("n_ended"), F.count_if("finished").alias("n_finished"))
    )
    longer = Window.partitionBy("trophy_collection_id").orderBy(F.desc("day"))
    days = days.withColumn("n_at_risk", F.sum("n_ended").over(longer)).where("n_finished > 0")
    so_far = Window.partitionBy("trophy_collection_id").orderBy("day")
    left = F.product(1 - F.col("n_finished") / F.col("n_at_risk")).over(so_far)
    return days.select("trophy_collection_id", "day", "n_at_risk", "n_finished", left.alias("unfinished_share"))


PLATINUM_SURVIVAL_SQL = f"""
WITH {_FIRST_EARNS_CTE},
runs AS (
    SELECT u.user_id, i.trophy_collection_id, min(u.earned_at) AS started_at, bool_or(i.is_platinum) AS finished,
           min(CASE WHEN i.is_platinum THEN u.earned_at END) AS finished_at
    FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id GROUP BY 1, 2
),
seen AS (SELECT {key_sql('user_id')} AS user_id, max(fetched_at) AS seen_at FROM raw_user_earned_trophy GROUP BY 1),
lengths AS (
    SELECT trophy_collection_id, finished,
           greatest(0, epoch_us(coalesce(finished_at, seen_at) - started_at) // 86400000000) AS day
    FROM runs JOIN seen USING (user_id)
    WHERE started_at IS NOT NULL AND (finished_at IS NOT NULL OR NOT finished)
),
days AS (
    SELECT trophy_collection_id, day, count(*) AS n_ended, count(*) FILTER (finished) AS n_finished
    FROM lengths GROUP BY 1, 2
),
risks AS (
    SELECT *, sum(n_ended) OVER (PARTITION BY trophy_collection_id ORDER BY day DESC) AS n_at_risk FROM days
)
SELECT trophy_collection_id, day, n_at_risk, n_finished,
       product(1 - n_finished / n_at_risk) OVER (PARTITION BY trophy_collection_id ORDER BY day) AS unfinished_share
FROM risks WHERE n_finished > 0
"""


def next_game_sequences(src: Sources, min_players: int = 10, facts: Facts | None = None) -> DataFrame:
    """Orders in which at least ``min_players`` players started games.

    A game starts with its first trophy; a player follows a sequence by starting
    its games in that order, each strictly later, with any others in between.
    Returns games (ids joined by ','), n_games, n_players and follow_share: of
    the players who followed the sequence up to its last game, the share that
    went on to it.
    """
    f = facts or Facts(src)
    starts = (
        f.earns("game_id")
        .where("earned_at is not null and game_id is not null")
        .groupBy("user_id", "game_id")
        .agg(F.min("earned_at").alias("started_at"))
    )
    players = F.count("*").alias("n_players")
    games = starts.groupBy("game_id").agg(players).where(F.col("n_players") >= min_players)
    games = stage(games.withColumn("game", F.monotonically_increasing_id()), "started-games")
    starts = stage(starts.join(games, "game_id").select("user_id", "game", "started_at"), "game-starts")
    # A player starts a game once, so there is one way at most to follow a sequence. Sequences
    # grow by one game at a time, and only those with enough players grow on.
    next_start = starts.toDF("user_id", "next", "next_at")
    followed = starts.select("user_id", F.array("game").alias("sequence"), "started_at")
    levels = [games.select(F.array("game").alias("sequence"), "n_players")]
    while not levels[-1].isEmpty():
        longer = followed.join(next_start, "user_id").where("next_at > started_at")
        longer = longer.select("user_id", F.array_append("sequence", F.col("next")).alias("sequence"), F.col("next_at").alias("started_at"))
        counts = longer.groupBy("sequence").agg(players).where(F.col("n_players") >= min_players)
        levels.append(stage(counts, "game-sequences"))
        followed = stage(longer.join(levels[-1].select("sequence"), "sequence", "left_semi"), "followed-sequences")
    found = reduce(DataFrame.unionByName, levels)
    before = found.select(F.col("sequence").alias("before"), F.col("n_players").alias("n_before"))
    found = found.where(F.size("sequence") > 1).withColumn("before", F.slice("sequence", 1, F.size("sequence") - 1))
    found = found.join(before, "before").select("sequence", "n_players", (F.col("n_players") / F.col("n_before")).alias("follow_share"))
    named = found.select("*", F.posexplode("sequence").alias("place", "game")).join(games.select("game", "game_id"), "game")
    places = F.array_sort(F.collect_list(F.struct("place", "game_id")))
    return named.groupBy("sequence", "n_players", "follow_share").agg(places.alias("places")).select(
        F.array_join("places.game_id", ",").alias("games"), F.size("places").alias("n_games"), "n_players", "follow_share"
    )
