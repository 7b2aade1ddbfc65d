"""Player-activity analytics over the keyed fact tables.

Everything here reads the player-trophy and player-game tables as the
refresh jobs build them (``plans.tables``) plus per-trophy attributes, and
is expressed as aggregates, joins and small windows:

- Aggregations keyed by a possibly hot value (the trophy everyone earns, the
  release everyone plays) are plain ``groupBy`` aggregates, whose partial
  step combines rows map-side before the shuffle; distinct counts are planned
  by Spark as a (key, value) pre-aggregation first, which spreads a hot key.
- Windows are only partitioned by the player, and only over per-player
  aggregates or top-k filters (which Spark turns into a partial top-k before
  the shuffle); no window is partitioned by a trophy or a game.
- A trophy's collection, game and grades come with the lookup that finds its
  key; where earns meet a per-trophy result later, Spark's adaptive execution
  splits a popular trophy's rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.functions.keys import composite_key, key_bytes, key_text
from gamekeep.functions.sqltext import USER_GAME_CTE, USER_TROPHY_CTE, key_sql
from gamekeep.operators import crosswalks as xw
from gamekeep.operators.joins import frequent_keys, salted_join
from gamekeep.plans import tables
from gamekeep.sinks.refresh import stage
from gamekeep.sources.tables import Sources

GRADES = ("platinum", "gold", "silver", "bronze")


class Facts:
    """The keyed fact and dimension frames of one snapshot, each built on first use.

    ``user_trophy`` and ``user_game`` are the application tables; ``earns``
    gives the player-trophy rows along with attributes of their trophies.
    ``trophy_info`` has one row per trophy key with its collection and one
    flag per grade (true when any source row of that key has the grade);
    ``trophy_game`` maps a trophy key to its game. The crosswalks are
    dimension-sized and feed several joins, so they are staged once.
    """

    def __init__(self, src: Sources):
        self.src = src

    @cached_property
    def links(self) -> DataFrame:
        return stage(xw.game_crosswalk(self.src), "facts-links")

    @cached_property
    def collections(self) -> DataFrame:
        return stage(xw.collection_crosswalk(self.src, self.links), "facts-collections")

    @cached_property
    def trophies(self) -> DataFrame:
        return stage(xw.trophy_crosswalk(self.src, self.collections), "facts-trophies")

    @cached_property
    def user_trophy(self) -> DataFrame:
        return tables.user_trophy_table(self.src, trophies=self.trophies)

    @cached_property
    def user_game(self) -> DataFrame:
        return tables.user_game_table(self.src, links=self.links)

    @property
    def trophy_info(self) -> DataFrame:
        return self.trophies.groupBy(F.col("trophy_uuid").alias("trophy_id")).agg(
            F.first("trophy_collection_uuid").alias("trophy_collection_id"),
            *[F.max(F.col("trophy_type") == g).alias(f"is_{g}") for g in GRADES],
        ).select(
            "trophy_id",
            "trophy_collection_id",
            *[F.coalesce(F.col(f"is_{g}"), F.lit(False)).alias(f"is_{g}") for g in GRADES],
        )

    @property
    def trophy_game(self) -> DataFrame:
        colls = self.collections.select(
            F.col("trophy_collection_uuid").alias("trophy_collection_id"),
            F.col("game_uuid").alias("game_id"),
        )
        return self.trophy_info.select("trophy_id", "trophy_collection_id").join(
            colls, "trophy_collection_id"
        )

    @cached_property
    def _trophy_lookup(self) -> DataFrame:
        """Source trophy ids with the key, collection, game and grades they stand for.

        Trophies with one key share their set and rank, so one shuffle by set is
        enough to find what they have in common.
        """
        collections = self.collections.select(
            "trophy_set_id", F.col("trophy_collection_uuid").alias("trophy_collection_id"), F.col("game_uuid").alias("game_id"), "platform"
        )
        trophies = self.src.trophy.select(F.col("id").alias("source_id"), "trophy_set_id", "rank", "trophy_type")
        one_collection = Window.partitionBy("trophy_set_id", "trophy_collection_id")
        one_key = Window.partitionBy("trophy_set_id", "trophy_collection_id", "rank")
        key = composite_key(F.col("trophy_collection_id"), F.col("rank"))
        flags = {f"is_{g}": F.coalesce(F.max(F.col("trophy_type") == g).over(one_key), F.lit(False)) for g in GRADES}
        found = trophies.join(collections, "trophy_set_id").withColumns({"trophy_id": key} | flags)
        found = found.withColumns(
            {
                "n_total": F.size(F.collect_set("trophy_id").over(one_collection)).cast("bigint"),
                "can_be_completed": F.max("is_platinum").over(one_collection),
            }
        )
        return stage(found.drop("rank", "trophy_type").distinct().drop("trophy_set_id"), "facts-trophy-lookup")

    @cached_property
    def popular_collections(self) -> list[str]:
        """The few collections with a trophy that very many earns are of."""
        popular = frequent_keys(self.src.user_earned_trophy, "trophy_id", most=20)
        found = self._trophy_lookup.where(F.col("source_id").isin(popular)).select("trophy_collection_id").distinct()
        return sorted(row[0] for row in found.collect())

    @cached_property
    def played(self) -> DataFrame:
        """Who played which game with a name: distinct user_id and game_id."""
        return stage(self.user_game.where(F.col("game_id").isNotNull()).select("user_id", "game_id"), "played-games")

    def earns(self, *attributes: str, collections: list[str] | None = None, as_bytes: bool = False) -> DataFrame:
        """Player-trophy rows with the named attributes of their trophy.

        Attributes: trophy_collection_id, game_id, platform (as its set lists them), is_platinum, is_gold,
        is_silver, is_bronze, n_total (trophies of the collection),
        can_be_completed (whether it has a platinum). They come with the one
        lookup that finds the trophy key, so jobs never join earns to a popular
        trophy again. The rows are grouped by player. With ``as_bytes`` all keys are
        their 16 bytes, in the same order, for jobs that move the rows again.
        """
        raw = self.src.user_earned_trophy.select("user_id", F.col("trophy_id").alias("source_id"), "earned_at")
        found = self._trophy_lookup
        if as_bytes:
            found = found.withColumns({c: key_bytes(F.col(c)) for c in ("trophy_id", "trophy_collection_id", "game_id")})
        lookup = found.select("source_id", "trophy_id", *attributes)
        if collections is None:
            credited = salted_join(raw, lookup, "source_id")
        else:
            few = self._trophy_lookup.where(F.col("trophy_collection_id").isin(collections))
            credited = raw.join(F.broadcast(few.select("source_id", "trophy_id", *attributes)), "source_id")
        credited = credited.select("user_id", "trophy_id", "earned_at", *attributes)
        return xw.of_known_users(self.src, credited, as_bytes).distinct()

    @property
    def timed_earns(self) -> DataFrame:
        """Player-trophy rows with a known earn time."""
        return self.user_trophy.where(F.col("earned_at").isNotNull())


def latest_play_per_user_title(src: Sources) -> DataFrame:
    """One row per (player, release) of the raw plays: latest play and fetch, row count."""
    return src.user_played_title.groupBy("user_id", "title_id").agg(
        F.max("last_played_at").alias("last_played_at"),
        F.max("fetched_at").alias("fetched_at"),
        F.count("*").alias("n_rows"),
    )


LATEST_PLAY_PER_USER_TITLE_SQL = """
SELECT user_id, title_id, max(last_played_at) AS last_played_at,
       max(fetched_at) AS fetched_at, count(*) AS n_rows
FROM raw_user_played_title GROUP BY user_id, title_id
"""


def distinct_earned_rows(src: Sources) -> DataFrame:
    """One row per distinct raw earn (player, trophy, time), first fetch and row count."""
    return src.user_earned_trophy.groupBy("user_id", "trophy_id", "earned_at").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count("*").alias("n_rows")
    )


DISTINCT_EARNED_ROWS_SQL = """
SELECT user_id, trophy_id, earned_at, min(fetched_at) AS first_fetched_at, count(*) AS n_rows
FROM raw_user_earned_trophy GROUP BY user_id, trophy_id, earned_at
"""


def trophy_rarity(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per trophy: earners over the collection's active players (null when none).

    Earns are first gathered per (player, collection), a list bounded by the
    collection's trophies. Each list then counts once for every trophy in it and
    once, under a null trophy, for the collection: one pass gives both counts.
    """
    f = facts or Facts(src)
    info = f.trophy_info.select("trophy_id", "trophy_collection_id")
    earned = (
        f.earns("trophy_collection_id", as_bytes=True)
        .groupBy("user_id", "trophy_collection_id")
        .agg(F.collect_set("trophy_id").alias("trophies"))
    )
    no_trophy = F.array(F.lit(None).cast("binary"))
    counts = stage(
        earned.select("trophy_collection_id", F.explode(F.concat("trophies", no_trophy)).alias("trophy_id"))
        .groupBy("trophy_collection_id", "trophy_id")
        .agg(F.count("*").alias("n"))
        .withColumns({c: key_text(F.col(c)) for c in ("trophy_collection_id", "trophy_id")}),
        "rarity-counts",
    )
    earners = counts.where(F.col("trophy_id").isNotNull()).select("trophy_id", F.col("n").alias("earners"))
    coll_players = counts.where(F.col("trophy_id").isNull()).select(
        "trophy_collection_id", F.col("n").alias("collection_players")
    )
    return rarity_from_counts(info, earners, coll_players)


def rarity_from_counts(info: DataFrame, earners: DataFrame, coll_players: DataFrame) -> DataFrame:
    """Rarity of every trophy of ``info`` from the earners of trophies and the players of collections."""
    out = info.join(earners, "trophy_id", "left").join(coll_players, "trophy_collection_id", "left")
    e = F.coalesce("earners", F.lit(0)).cast("bigint")
    c = F.coalesce("collection_players", F.lit(0)).cast("bigint")
    return out.select(
        "trophy_id",
        "trophy_collection_id",
        e.alias("earners"),
        c.alias("collection_players"),
        F.when(c > 0, e / c).alias("rarity"),
    )


TROPHY_RARITY_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT DISTINCT trophy_uuid AS trophy_id, trophy_collection_uuid AS trophy_collection_id FROM trophy_xw),
pairs AS (SELECT DISTINCT user_id, trophy_id FROM user_trophy),
e AS (SELECT trophy_id, count(*) AS earners FROM pairs GROUP BY trophy_id),
cp AS (SELECT i.trophy_collection_id, count(DISTINCT p.user_id) AS collection_players
       FROM pairs p JOIN info i ON i.trophy_id = p.trophy_id GROUP BY i.trophy_collection_id)
SELECT i.trophy_id, i.trophy_collection_id,
       coalesce(e.earners, 0) AS earners, coalesce(cp.collection_players, 0) AS collection_players,
       CASE WHEN coalesce(cp.collection_players, 0) > 0
            THEN coalesce(e.earners, 0) / cp.collection_players END AS rarity
FROM info i LEFT JOIN e ON e.trophy_id = i.trophy_id
LEFT JOIN cp ON cp.trophy_collection_id = i.trophy_collection_id
"""


def player_collections(facts: Facts) -> DataFrame:
    """Per (player, collection) with an earn: distinct trophies earned, by grade too, all its trophies, first and last earn."""
    grades = [f"is_{g}" for g in GRADES]
    return (
        facts.earns("trophy_collection_id", "n_total", *grades)
        .groupBy("user_id", "trophy_collection_id", "n_total", "trophy_id", *grades)
        .agg(F.min("earned_at").alias("first_earned_at"), F.max("earned_at").alias("last_earned_at"))
        .groupBy("user_id", "trophy_collection_id", "n_total")
        .agg(
            F.count("*").alias("n_earned"),
            *[F.count_if(f"is_{g}").alias(f"n_{g}") for g in GRADES],
            F.min("first_earned_at").alias("first_earned_at"),
            F.max("last_earned_at").alias("last_earned_at"),
        )
    )


def collection_completion(
    src: Sources, facts: Facts | None = None, collections: DataFrame | None = None
) -> DataFrame:
    """Per (player, collection) with an earn: earned and total trophies, platinum, last earn.

    ``collections`` is ``player_collections``, if the caller has it at hand.
    """
    per = player_collections(facts or Facts(src)) if collections is None else collections
    return per.select(
        "user_id",
        "trophy_collection_id",
        "n_earned",
        "n_total",
        (F.col("n_earned") / F.col("n_total")).alias("completion"),
        (F.col("n_platinum") > 0).alias("has_platinum"),
        "last_earned_at",
    )


COLLECTION_COMPLETION_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT trophy_uuid AS trophy_id, any_value(trophy_collection_uuid) AS trophy_collection_id,
                bool_or(coalesce(trophy_type = 'platinum', false)) AS is_platinum
         FROM trophy_xw GROUP BY trophy_uuid),
totals AS (SELECT trophy_collection_id, count(*) AS n_total FROM info GROUP BY trophy_collection_id)
SELECT u.user_id, i.trophy_collection_id, count(DISTINCT u.trophy_id) AS n_earned,
       any_value(t.n_total) AS n_total,
       count(DISTINCT u.trophy_id) / any_value(t.n_total) AS completion,
       bool_or(i.is_platinum) AS has_platinum, max(u.earned_at) AS last_earned_at
FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id
JOIN totals t ON t.trophy_collection_id = i.trophy_collection_id
GROUP BY u.user_id, i.trophy_collection_id
"""


def user_trophy_summary(
    src: Sources, facts: Facts | None = None, collections: DataFrame | None = None
) -> DataFrame:
    """Per player: distinct trophies in total and by grade, collections, first and last earn.

    Repeated earns collapse to trophies, trophies to collections, and collections
    to players, so plain sums give every distinct count. ``collections`` is
    ``player_collections``, if the caller has it at hand.
    """
    per = player_collections(facts or Facts(src)) if collections is None else collections
    return per.groupBy("user_id").agg(
        F.sum("n_earned").alias("n_total"),
        *[F.sum(f"n_{g}").alias(f"n_{g}") for g in GRADES],
        F.count("*").alias("n_collections"),
        F.min("first_earned_at").alias("first_earned_at"),
        F.max("last_earned_at").alias("last_earned_at"),
    )


USER_TROPHY_SUMMARY_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT trophy_uuid AS trophy_id, any_value(trophy_collection_uuid) AS trophy_collection_id,
                bool_or(coalesce(trophy_type = 'platinum', false)) AS is_platinum,
                bool_or(coalesce(trophy_type = 'gold', false)) AS is_gold,
                bool_or(coalesce(trophy_type = 'silver', false)) AS is_silver,
                bool_or(coalesce(trophy_type = 'bronze', false)) AS is_bronze
         FROM trophy_xw GROUP BY trophy_uuid)
SELECT u.user_id, count(DISTINCT u.trophy_id) AS n_total,
       count(DISTINCT CASE WHEN is_platinum THEN u.trophy_id END) AS n_platinum,
       count(DISTINCT CASE WHEN is_gold THEN u.trophy_id END) AS n_gold,
       count(DISTINCT CASE WHEN is_silver THEN u.trophy_id END) AS n_silver,
       count(DISTINCT CASE WHEN is_bronze THEN u.trophy_id END) AS n_bronze,
       count(DISTINCT i.trophy_collection_id) AS n_collections,
       min(u.earned_at) AS first_earned_at, max(u.earned_at) AS last_earned_at
FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id
GROUP BY u.user_id
"""


def top_trophy_hunters(src: Sources, k: int = 100, facts: Facts | None = None) -> DataFrame:
    """The ``k`` players with most distinct trophies (ties: more platinums, then user id).

    ``orderBy(...).limit(k)`` runs as a per-partition top-k merged once, so
    only ``k`` rows per partition ever move; the position is numbered on
    those ``k`` rows.
    """
    s = user_trophy_summary(src, facts).select("user_id", "n_total", "n_platinum")
    order = [F.col("n_total").desc(), F.col("n_platinum").desc(), F.col("user_id").asc()]
    top = s.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), "user_id", "n_total", "n_platinum")


TOP_TROPHY_HUNTERS_SQL = f"""
WITH s AS ({USER_TROPHY_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_total DESC, n_platinum DESC, user_id) AS INTEGER) AS position,
       user_id, n_total, n_platinum
FROM s ORDER BY position LIMIT 100
"""


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add a competition rank (1 + rows with a strictly larger count).

    The rank is computed over the distinct count values only (a running sum
    of how many rows share each value, in one small window), then joined
    back, so no single task ever sorts all rows.
    """
    per_value = df.groupBy(count_col).agg(F.count("*").alias("_rows"))
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        count_col, (F.coalesce(F.sum("_rows").over(w), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return df.join(ranks, count_col)


def game_popularity_rank(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Every game of the player-game table with its player count and popularity rank."""
    f = facts or Facts(src)
    counts = f.user_game.groupBy("game_id").agg(F.count_distinct("user_id").alias("n_players"))
    return rank_by_count(counts, "n_players", "popularity_rank").select(
        "game_id", "n_players", "popularity_rank"
    )


GAME_POPULARITY_RANK_SQL = f"""
WITH {USER_GAME_CTE},
c AS (SELECT game_id, count(DISTINCT user_id) AS n_players FROM user_game GROUP BY game_id)
SELECT game_id, n_players, CAST(rank() OVER (ORDER BY n_players DESC) AS INTEGER) AS popularity_rank FROM c
"""


def daily_earn_counts(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per calendar day of earned_at: earn rows and distinct earning players."""
    f = facts or Facts(src)
    return f.timed_earns.groupBy(F.to_date("earned_at").alias("day")).agg(
        F.count("*").alias("n_earns"), F.count_distinct("user_id").alias("n_players")
    )


DAILY_EARN_COUNTS_SQL = f"""
WITH {USER_TROPHY_CTE}
SELECT CAST(earned_at AS DATE) AS day, count(*) AS n_earns, count(DISTINCT user_id) AS n_players
FROM user_trophy WHERE earned_at IS NOT NULL GROUP BY 1
"""


def monthly_active_players(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per month: distinct players who earned, and whose latest play fell in it."""
    f = facts or Facts(src)
    earning = f.timed_earns.groupBy(F.trunc("earned_at", "month").alias("month")).agg(
        F.count_distinct("user_id").alias("earning_players")
    )
    playing = (
        f.user_game.where(F.col("last_played_at").isNotNull())
        .groupBy(F.trunc("last_played_at", "month").alias("month"))
        .agg(F.count_distinct("user_id").alias("playing_players"))
    )
    return earning.join(playing, "month", "full").select(
        "month",
        F.coalesce("earning_players", F.lit(0)).cast("bigint").alias("earning_players"),
        F.coalesce("playing_players", F.lit(0)).cast("bigint").alias("playing_players"),
    )


MONTHLY_ACTIVE_PLAYERS_SQL = f"""
WITH {USER_TROPHY_CTE},
ug AS (
    SELECT {key_sql('p.user_id')} AS user_id, g.game_uuid AS game_id, max(p.last_played_at) AS last_played_at
    FROM raw_user_played_title p
    JOIN (SELECT DISTINCT title_id, game_uuid FROM game_xw) g ON g.title_id = p.title_id
    WHERE p.user_id IN (SELECT id FROM raw_user_profile)
    GROUP BY 1, 2
),
e AS (SELECT CAST(date_trunc('month', earned_at) AS DATE) AS month, count(DISTINCT user_id) AS earning_players
      FROM user_trophy WHERE earned_at IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', last_played_at) AS DATE) AS month, count(DISTINCT user_id) AS playing_players
      FROM ug WHERE last_played_at IS NOT NULL GROUP BY 1)
SELECT coalesce(e.month, p.month) AS month, coalesce(earning_players, 0) AS earning_players,
       coalesce(playing_players, 0) AS playing_players
FROM e FULL OUTER JOIN p ON e.month = p.month
"""


def first_earners(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per trophy: every player whose earn is at the trophy's earliest time.

    The earliest time is an aggregate per trophy (partial min map-side), joined
    back on (trophy, time), so no window is partitioned by a popular trophy.
    """
    f = facts or Facts(src)
    e = f.timed_earns
    first = e.groupBy("trophy_id").agg(F.min("earned_at").alias("earned_at"))
    return e.join(first, ["trophy_id", "earned_at"], "left_semi").select(
        "trophy_id", "user_id", "earned_at"
    ).distinct()


FIRST_EARNERS_SQL = f"""
WITH {USER_TROPHY_CTE},
f AS (SELECT trophy_id, min(earned_at) AS t FROM user_trophy WHERE earned_at IS NOT NULL GROUP BY trophy_id)
SELECT DISTINCT u.trophy_id, u.user_id, u.earned_at
FROM user_trophy u JOIN f ON f.trophy_id = u.trophy_id AND f.t = u.earned_at
"""


def seconds_between(start: str, end: str):
    """Whole seconds from ``start`` to ``end``, rounded down (negative allowed)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def time_to_platinum(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per (player, collection) with a platinum: first earn, platinum time, seconds between."""
    f = facts or Facts(src)
    per = (
        f.earns("trophy_collection_id", "is_platinum")
        .groupBy("user_id", "trophy_collection_id")
        .agg(
            F.min("earned_at").alias("first_earned_at"),
            F.min(F.when(F.col("is_platinum"), F.col("earned_at"))).alias("platinum_at"),
        )
        .where(F.col("platinum_at").isNotNull())
    )
    return per.select(
        "user_id",
        "trophy_collection_id",
        "first_earned_at",
        "platinum_at",
        seconds_between("first_earned_at", "platinum_at").alias("duration_seconds"),
    )


TIME_TO_PLATINUM_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT trophy_uuid AS trophy_id, any_value(trophy_collection_uuid) AS trophy_collection_id,
                bool_or(coalesce(trophy_type = 'platinum', false)) AS is_platinum
         FROM trophy_xw GROUP BY trophy_uuid),
per AS (
    SELECT u.user_id, i.trophy_collection_id, min(u.earned_at) AS first_earned_at,
           min(CASE WHEN i.is_platinum THEN u.earned_at END) AS platinum_at
    FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id
    WHERE u.earned_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id, trophy_collection_id, first_earned_at, platinum_at,
       CAST(floor(epoch_us(platinum_at - first_earned_at) / 1000000) AS BIGINT) AS duration_seconds
FROM per WHERE platinum_at IS NOT NULL
"""


def recent_games_per_user(src: Sources, k: int = 5, facts: Facts | None = None) -> DataFrame:
    """Each player's ``k`` most recently played games (ties: game id, null last)."""
    f = facts or Facts(src)
    w = Window.partitionBy("user_id").orderBy(
        F.col("last_played_at").desc(), F.col("game_id").asc_nulls_last()
    )
    return (
        f.user_game.where(F.col("last_played_at").isNotNull())
        .select("user_id", "game_id", "last_played_at", F.row_number().over(w).alias("position"))
        .where(F.col("position") <= k)
        .select("user_id", "position", "game_id", "last_played_at")
    )


RECENT_GAMES_PER_USER_SQL = f"""
WITH {USER_GAME_CTE},
r AS (SELECT user_id, game_id, last_played_at,
             row_number() OVER (PARTITION BY user_id ORDER BY last_played_at DESC, game_id ASC NULLS LAST) AS position
      FROM user_game WHERE last_played_at IS NOT NULL)
SELECT user_id, CAST(position AS INTEGER) AS position, game_id, last_played_at FROM r WHERE position <= 5
"""


def game_coplay_pairs(
    src: Sources, min_common: int = 10, facts: Facts | None = None, chunks: int = 8, heavy_at: int = 100
) -> DataFrame:
    """Pairs of games (a < b) played by at least ``min_common`` common players, with Jaccard.

    Games with fewer than ``min_common`` players cannot be in a qualifying
    pair, so they are removed exactly before the pairs are formed, and the others
    are numbered. The games of a player with more than ``heavy_at`` are dealt into
    ``chunks`` parts by hash and each pair of parts is joined under its own key,
    so no task forms all pairs of one player with many games; other players have
    one part. Pair counts are combined map-side before the shuffle on (a, b).
    """
    f = facts or Facts(src)
    players = f.played.groupBy("game_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_common)
    players = stage(players.withColumn("game", F.monotonically_increasing_id()), "coplay-players")
    n_games = F.count("*").over(Window.partitionBy("user_id"))
    n_parts = F.when(n_games > heavy_at, F.lit(chunks)).otherwise(F.lit(1))
    frequent = f.played.join(players.select("game_id", "game"), "game_id").select("user_id", "game")
    frequent = stage(frequent.withColumn("n_parts", n_parts), "coplay-games")
    part = F.pmod(F.xxhash64("game"), F.col("n_parts")).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    a = frequent.select("user_id", F.col("game").alias("a"), part.alias("part_a"), parts.alias("part_b"))
    b = frequent.select("user_id", F.col("game").alias("b"), parts.alias("part_a"), part.alias("part_b"))
    pairs = (
        a.join(b, ["user_id", "part_a", "part_b"])
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_common"))
        .where(F.col("n_common") >= min_common)
    )
    na = players.select(F.col("game").alias("a"), F.col("game_id").alias("id_a"), F.col("n").alias("na"))
    nb = players.select(F.col("game").alias("b"), F.col("game_id").alias("id_b"), F.col("n").alias("nb"))
    return pairs.join(na, "a").join(nb, "b").select(
        F.least("id_a", "id_b").alias("game_a"),
        F.greatest("id_a", "id_b").alias("game_b"),
        "n_common",
        (F.col("n_common") / (F.col("na") + F.col("nb") - F.col("n_common"))).alias("jaccard"),
    )


GAME_COPLAY_PAIRS_SQL = f"""
WITH {USER_GAME_CTE},
ug AS (SELECT DISTINCT user_id, game_id FROM user_game WHERE game_id IS NOT NULL),
n AS (SELECT game_id, count(*) AS n FROM ug GROUP BY game_id),
p AS (SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS n_common
      FROM ug a JOIN ug b ON a.user_id = b.user_id AND a.game_id < b.game_id
      GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT p.game_a, p.game_b, p.n_common, p.n_common / (na.n + nb.n - p.n_common) AS jaccard
FROM p JOIN n na ON na.game_id = p.game_a JOIN n nb ON nb.game_id = p.game_b
"""


def earning_streaks(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Each player's longest run of consecutive earning days (earliest among ties).

    Days are first reduced to distinct (player, day); runs are found as
    islands (day minus its rank within the player is constant along a run).
    """
    f = facts or Facts(src)
    days = f.timed_earns.select("user_id", F.to_date("earned_at").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    runs = (
        days.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w)))
        .groupBy("user_id", "grp")
        .agg(F.count("*").alias("len"), F.min("day").alias("start"), F.max("day").alias("end"))
    )
    best = runs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("len")).alias("neg_len"), "start", "end")).alias("b")
    )
    return best.select(
        "user_id",
        (-F.col("b.neg_len")).cast("int").alias("longest_streak_days"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )


EARNING_STREAKS_SQL = f"""
WITH {USER_TROPHY_CTE},
d AS (SELECT DISTINCT user_id, CAST(earned_at AS DATE) AS day FROM user_trophy WHERE earned_at IS NOT NULL),
g AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT user_id, count(*) AS len, min(day) AS s, max(day) AS e FROM g GROUP BY user_id, grp),
b AS (SELECT user_id, len, s, e, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s) AS rn FROM r)
SELECT user_id, CAST(len AS INTEGER) AS longest_streak_days, s AS streak_start, e AS streak_end FROM b WHERE rn = 1
"""


def earned_without_play(src: Sources, facts: Facts | None = None) -> DataFrame:
    """(player, game) pairs with earned trophies but no play of that game (null games match)."""
    f = facts or Facts(src)
    credited = (
        f.earns("game_id")
        .select("user_id", "trophy_id", "game_id")
        .distinct()
        .groupBy("user_id", "game_id")
        .agg(F.count("*").alias("n_trophies"))
    )
    played = f.user_game.select(F.col("user_id").alias("p_user"), F.col("game_id").alias("p_game"))
    cond = (credited["user_id"] == played["p_user"]) & credited["game_id"].eqNullSafe(played["p_game"])
    return credited.join(played, cond, "left_anti")


EARNED_WITHOUT_PLAY_SQL = f"""
WITH {USER_TROPHY_CTE},
ug AS (
    SELECT DISTINCT {key_sql('p.user_id')} AS user_id, g.game_uuid AS game_id
    FROM raw_user_played_title p
    JOIN (SELECT DISTINCT title_id, game_uuid FROM game_xw) g ON g.title_id = p.title_id
    WHERE p.user_id IN (SELECT id FROM raw_user_profile)
),
tg AS (SELECT DISTINCT x.trophy_uuid AS trophy_id, c.game_uuid AS game_id
       FROM trophy_xw x JOIN coll_xw c ON c.trophy_collection_uuid = x.trophy_collection_uuid),
cr AS (SELECT u.user_id, tg.game_id, count(DISTINCT u.trophy_id) AS n_trophies
       FROM user_trophy u JOIN tg ON tg.trophy_id = u.trophy_id GROUP BY 1, 2)
SELECT cr.* FROM cr
WHERE NOT EXISTS (SELECT 1 FROM ug WHERE ug.user_id = cr.user_id AND ug.game_id IS NOT DISTINCT FROM cr.game_id)
"""


def rarest_trophies_per_user(src: Sources, k: int = 3, facts: Facts | None = None) -> DataFrame:
    """Each player's ``k`` rarest distinct trophies (ties by trophy id)."""
    f = facts or Facts(src)
    rarity = trophy_rarity(src, f).select(key_bytes(F.col("trophy_id")).alias("trophy_id"), "rarity")
    mine = f.earns(as_bytes=True).select("user_id", "trophy_id").distinct().join(rarity, "trophy_id")
    w = Window.partitionBy("user_id").orderBy(F.col("rarity").asc(), F.col("trophy_id").asc())
    return (
        mine.select("user_id", "trophy_id", "rarity", F.row_number().over(w).alias("position"))
        .where(F.col("position") <= k)
        .select(key_text(F.col("user_id")).alias("user_id"), "position", key_text(F.col("trophy_id")).alias("trophy_id"), "rarity")
    )


RAREST_TROPHIES_PER_USER_SQL = f"""
WITH rr AS ({TROPHY_RARITY_SQL}),
{USER_TROPHY_CTE},
m AS (SELECT DISTINCT u.user_id, u.trophy_id, rr.rarity FROM user_trophy u JOIN rr ON rr.trophy_id = u.trophy_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rarity, trophy_id) AS position FROM m)
SELECT user_id, CAST(position AS INTEGER) AS position, trophy_id, rarity FROM r WHERE position <= 3
"""


def session_collections(
    src: Sources, gap_minutes: int = 30, facts: Facts | None = None, by: str = "trophy_collection_id"
) -> DataFrame:
    """Each player's earning sessions by collection: user_id, session, first, last and n earns.

    ``by`` names another attribute of earns to split sessions by. Keys are their 16 bytes.

    A gap of more than ``gap_minutes`` between earns starts a new session.

    Rows are ordered only within (player, day) chunks, so even a player with
    a huge share of all earns is sorted by many tasks. Within a day, a row
    starts a new part when the gap to the previous row exceeds the limit, and
    the rows of each part are added up by ``by`` at once. Whether a day's
    first part goes on with the session of an earlier day, and how many sessions
    earlier days started, come from one row per (player, day), over which
    the only per-player window runs.
    """
    f = facts or Facts(src)
    gap_us = gap_minutes * 60 * 1_000_000

    def gap_over(prev: str, cur: str) -> F.Column:
        return F.expr(f"timestampdiff(MICROSECOND, {prev}, {cur})") > gap_us

    e = f.earns(by, as_bytes=True).where(F.col("earned_at").isNotNull())
    chunk = Window.partitionBy("user_id", "day").orderBy("earned_at")
    # A RANGE frame gives rows with equal times the same running count, so ties
    # never split across sessions whatever order they were read in.
    so_far = chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (
        e.withColumn("day", F.to_date("earned_at"))
        .withColumn("_prev", F.lag("earned_at").over(chunk))
        .withColumn("_starts", F.when(F.col("_prev").isNotNull() & gap_over("_prev", "earned_at"), 1).otherwise(0))
        .withColumn("part", F.sum("_starts").over(so_far))
        .groupBy("user_id", "day", "part", by)
        .agg(F.min("earned_at").alias("first"), F.max("earned_at").alias("last"), F.count("*").alias("n"))
    )
    # The day rows and the final grouping both read the parts: write them once.
    parts = stage(parts, "session-parts")
    per_user = Window.partitionBy("user_id").orderBy("day")
    before = per_user.rowsBetween(Window.unboundedPreceding, -1)
    days = (
        parts.groupBy("user_id", "day")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("part").alias("n_parts"))
        .withColumn("_prev", F.lag("last").over(per_user))
        .withColumn("_starts", F.when(F.col("_prev").isNull() | gap_over("_prev", "first"), 1).otherwise(0))
        .withColumn("_earlier", F.coalesce(F.sum(F.col("_starts") + F.col("n_parts")).over(before), F.lit(0)))
        .select("user_id", "day", (F.col("_earlier") + F.col("_starts")).alias("offset"))
    )
    span = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")]
    return (
        parts.join(days, ["user_id", "day"])
        .groupBy("user_id", (F.col("offset") + F.col("part")).alias("session"), by)
        .agg(*span)
    )


def earning_sessions(
    src: Sources, gap_minutes: int = 30, facts: Facts | None = None
) -> DataFrame:
    """Each player's earns in sessions broken by gaps over ``gap_minutes``: span, earns, collections."""
    return (
        session_collections(src, gap_minutes, facts)
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("n"),
            F.count("*").alias("n_collections"),
        )
        .select(
            key_text(F.col("user_id")).alias("user_id"),
            F.col("first").alias("session_start"),
            F.col("last").alias("session_end"),
            F.col("n").alias("n_earns"),
            "n_collections",
        )
    )


EARNING_SESSIONS_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT trophy_uuid AS trophy_id, any_value(trophy_collection_uuid) AS trophy_collection_id
         FROM trophy_xw GROUP BY trophy_uuid),
e AS (SELECT u.user_id, u.earned_at, i.trophy_collection_id,
             lag(u.earned_at) OVER (PARTITION BY u.user_id ORDER BY u.earned_at) AS prev
      FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id WHERE u.earned_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR earned_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY earned_at RANGE UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_id, min(earned_at) AS session_start, max(earned_at) AS session_end,
       count(*) AS n_earns, count(DISTINCT trophy_collection_id) AS n_collections
FROM s GROUP BY user_id, sid
"""


def session_platform_mix(src: Sources, gap_minutes: int = 30, facts: Facts | None = None) -> DataFrame:
    """Platforms touched in each earning session, and whether the player must have switched.

    cross_platform is true when no single platform carries every collection of the
    session that has any platform. Earns carry their set's platforms from the start, so
    sessions are split by the few texts that name platforms, not by collection.
    """
    pieces = F.transform(F.split("platform", ","), lambda p: F.trim(p))
    pieces = F.array_distinct(F.filter(pieces, lambda p: p != ""))
    known = session_collections(src, gap_minutes, facts, by="platform").groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.collect_set(F.when(F.size(pieces) > 0, F.array_sort(pieces))).alias("sets"),
    )
    touched = F.array_sort(F.array_distinct(F.flatten("sets")))
    everywhere = F.exists("platforms", lambda p: F.forall("sets", lambda s: F.array_contains(s, p)))
    return known.withColumn("platforms", touched).select(
        key_text(F.col("user_id")).alias("user_id"), "session_start", "platforms", ((F.size("sets") > 0) & ~everywhere).alias("cross_platform")
    )


SESSION_PLATFORM_MIX_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (SELECT DISTINCT x.trophy_uuid AS trophy_id, c.trophy_set_id
         FROM trophy_xw x JOIN coll_xw c ON c.trophy_collection_uuid = x.trophy_collection_uuid),
e AS (SELECT u.user_id, u.earned_at, i.trophy_set_id,
             lag(u.earned_at) OVER (PARTITION BY u.user_id ORDER BY u.earned_at) AS prev
      FROM user_trophy u JOIN info i ON i.trophy_id = u.trophy_id WHERE u.earned_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR earned_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY earned_at RANGE UNBOUNDED PRECEDING) AS sid FROM e),
starts AS (SELECT user_id, sid, min(earned_at) AS session_start FROM s GROUP BY 1, 2),
pieces AS (SELECT DISTINCT id AS trophy_set_id, trim(p, ' ') AS platform
           FROM (SELECT id, unnest(string_split(platform, ',')) AS p FROM raw_trophy_set)
           WHERE trim(p, ' ') <> ''),
touched AS (SELECT DISTINCT s.user_id, s.sid, p.trophy_set_id, p.platform FROM s JOIN pieces p USING (trophy_set_id)),
sets AS (SELECT user_id, sid, count(DISTINCT trophy_set_id) AS n_sets FROM touched GROUP BY 1, 2),
per AS (SELECT user_id, sid, platform, count(*) AS n FROM touched GROUP BY 1, 2, 3),
mix AS (SELECT user_id, sid, list(platform ORDER BY platform) AS platforms, max(n) AS most FROM per GROUP BY 1, 2)
SELECT t.user_id, t.session_start, coalesce(m.platforms, CAST([] AS VARCHAR[])) AS platforms,
       coalesce(m.most < n.n_sets, false) AS cross_platform
FROM starts t LEFT JOIN mix m USING (user_id, sid) LEFT JOIN sets n USING (user_id, sid)
"""


def cumulative_trophies_by_month(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per (player, month): earns that month and the running total up to it."""
    f = facts or Facts(src)
    monthly = f.timed_earns.groupBy("user_id", F.trunc("earned_at", "month").alias("month")).agg(
        F.count("*").alias("n_month")
    )
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("user_id", "month", "n_month", F.sum("n_month").over(w).alias("n_cumulative"))


CUMULATIVE_TROPHIES_BY_MONTH_SQL = f"""
WITH {USER_TROPHY_CTE},
m AS (SELECT user_id, CAST(date_trunc('month', earned_at) AS DATE) AS month, count(*) AS n_month
      FROM user_trophy WHERE earned_at IS NOT NULL GROUP BY 1, 2)
SELECT user_id, month, n_month,
       CAST(sum(n_month) OVER (PARTITION BY user_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n_cumulative
FROM m
"""


def owned_collections_without_earns(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Collections a player owns (through a played release) but has earned nothing in.

    Owned collections follow the owned-collection table; earned collections
    come with the player-trophy rows. A left anti-join on (player,
    collection) leaves the owned ones with no earn, e.g. for "start this
    game" prompts.
    """
    f = facts or Facts(src)
    owned = tables.user_trophy_collection_table(src, links=f.links, collections=f.collections)
    earned = f.earns("trophy_collection_id").select("user_id", "trophy_collection_id")
    return owned.join(earned.distinct(), ["user_id", "trophy_collection_id"], "left_anti")


OWNED_COLLECTIONS_WITHOUT_EARNS_SQL = f"""
WITH {USER_TROPHY_CTE},
owned AS (
    SELECT DISTINCT {key_sql('p.user_id')} AS user_id, c.trophy_collection_uuid AS trophy_collection_id
    FROM raw_user_played_title p JOIN coll_xw c ON c.title_id = p.title_id
    WHERE p.user_id IN (SELECT id FROM raw_user_profile)
),
earned AS (
    SELECT DISTINCT u.user_id, x.trophy_collection_uuid AS trophy_collection_id
    FROM user_trophy u JOIN trophy_xw x ON x.trophy_uuid = u.trophy_id
)
SELECT o.* FROM owned o
WHERE NOT EXISTS (SELECT 1 FROM earned e WHERE e.user_id = o.user_id
                  AND e.trophy_collection_id = o.trophy_collection_id)
"""


def game_grade_mix(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per game of the collection table: distinct trophy keys by grade, and hidden ones.

    A key whose rows carry two grades counts under both; the null game is one row.
    """
    f = facts or Facts(src)
    hidden = f.trophies.groupBy(F.col("trophy_uuid").alias("trophy_id")).agg(
        F.max(F.coalesce(F.col("is_hidden"), F.lit(False))).alias("is_hidden")
    )
    per = f.trophy_info.join(hidden, "trophy_id").join(
        f.collections.select(
            F.col("trophy_collection_uuid").alias("trophy_collection_id"),
            F.col("game_uuid").alias("game_id"),
        ),
        "trophy_collection_id",
    )
    return per.groupBy("game_id").agg(
        F.count("*").alias("n_trophies"),
        *[F.count(F.when(F.col(f"is_{g}"), 1)).alias(f"n_{g}") for g in GRADES],
        F.count(F.when(F.col("is_hidden"), 1)).alias("n_hidden"),
    )


GAME_GRADE_MIX_SQL = f"""
WITH {USER_TROPHY_CTE},
info AS (
    SELECT x.trophy_uuid AS trophy_id, any_value(c.game_uuid) AS game_id,
           bool_or(coalesce(x.trophy_type = 'platinum', false)) AS is_platinum,
           bool_or(coalesce(x.trophy_type = 'gold', false)) AS is_gold,
           bool_or(coalesce(x.trophy_type = 'silver', false)) AS is_silver,
           bool_or(coalesce(x.trophy_type = 'bronze', false)) AS is_bronze,
           bool_or(coalesce(x.is_hidden, false)) AS is_hidden
    FROM trophy_xw x JOIN coll_xw c ON c.trophy_collection_uuid = x.trophy_collection_uuid
    GROUP BY x.trophy_uuid
)
SELECT game_id, count(*) AS n_trophies,
       count(*) FILTER (WHERE is_platinum) AS n_platinum, count(*) FILTER (WHERE is_gold) AS n_gold,
       count(*) FILTER (WHERE is_silver) AS n_silver, count(*) FILTER (WHERE is_bronze) AS n_bronze,
       count(*) FILTER (WHERE is_hidden) AS n_hidden
FROM info GROUP BY game_id
"""


def player_retention_cohorts(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Per starting month and months since: players of the cohort who earned, and their share.

    A player's cohort is the month of the first earn. Earns collapse to (player,
    month) before the window over each player's months. A cohort's size is its
    row for month 0, in which every one of its players earned.
    """
    f = facts or Facts(src)
    months = f.timed_earns.select("user_id", F.trunc("earned_at", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("n_players"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_players"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_players", size).withColumn(
        "retention", F.col("n_players") / F.col("cohort_players")
    )


PLAYER_RETENTION_COHORTS_SQL = f"""
WITH {USER_TROPHY_CTE},
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', earned_at) AS DATE) AS month
      FROM user_trophy WHERE earned_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_players FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS n_players, any_value(s.cohort_players) AS cohort_players,
       count(*) / any_value(s.cohort_players) AS retention
FROM m JOIN c ON c.user_id = m.user_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""
