"""The seven application tables, each computed from one source snapshot.

Each function returns the rows its target table should hold; writing them is
left to ``gamekeep.sinks`` so the same computation can refresh a JDBC table,
a Parquet folder, or feed another job. Next to each job is a SQL statement
of what it returns, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.functions.keys import composite_key, key_bytes, key_text
from gamekeep.functions.sqltext import (
    COLLECTION_CROSSWALK_CTE,
    GAME_CROSSWALK_CTE,
    TROPHY_CROSSWALK_CTE,
    USER_GAME_CTE,
    USER_TROPHY_CTE,
    composite_key_sql,
    key_sql,
)
from gamekeep.operators import crosswalks as xw
from gamekeep.operators.joins import salted_join
from gamekeep.operators.merge import pick_by_smallest, sorted_distinct_text
from gamekeep.sources.tables import Sources


def user_profile_table(src: Sources) -> DataFrame:
    """Player table: one row per profile row, keyed by the stable user key."""
    return xw.user_crosswalk(src).select(
        F.col("user_uuid").alias("id"), "name", "avatar_url"
    )


USER_PROFILE_TABLE_SQL = f"""
SELECT {key_sql('id')} AS id, name, avatar_url FROM raw_user_profile
"""


def game_table(src: Sources, links: DataFrame | None = None) -> DataFrame:
    """Game table: releases merged by slug.

    One row per game over valid links (a null name is the null game). Name
    and image come from the linked title with the smallest id, nulls
    included; platforms are the distinct set platform texts, sorted and
    joined by ','. One shuffle on the game key; the representative pick and
    the platform set are both combined map-side before it.
    """
    g = links if links is not None else xw.game_crosswalk(src)
    agg = g.groupBy("game_uuid").agg(
        pick_by_smallest("title_id", "title_name", "image_url").alias("rep"),
        sorted_distinct_text("platform").alias("platform_list"),
    )
    return agg.select(
        F.col("game_uuid").alias("id"),
        F.col("rep.title_name").alias("title"),
        F.array_join("platform_list", ",").alias("platforms"),
        F.col("rep.image_url").alias("image_url"),
    )


GAME_TABLE_SQL = f"""
WITH {GAME_CROSSWALK_CTE}
SELECT game_uuid AS id,
       first(title_name ORDER BY title_id) AS title,
       coalesce(string_agg(DISTINCT platform, ',' ORDER BY platform), '') AS platforms,
       first(image_url ORDER BY title_id) AS image_url
FROM game_xw GROUP BY game_uuid
"""


def trophy_collection_table(src: Sources, collections: DataFrame | None = None) -> DataFrame:
    """Collection table: one row per (game, set); title and image are the set's."""
    c = collections if collections is not None else xw.collection_crosswalk(src)
    return c.select(
        F.col("trophy_collection_uuid").alias("id"),
        F.col("game_uuid").alias("game_id"),
        F.col("trophy_set_name").alias("title"),
        "platform",
        F.col("icon_url").alias("image_url"),
    )


TROPHY_COLLECTION_TABLE_SQL = f"""
WITH {COLLECTION_CROSSWALK_CTE}
SELECT trophy_collection_uuid AS id, game_uuid AS game_id, trophy_set_name AS title,
       platform, icon_url AS image_url
FROM coll_xw
"""


def trophy_table(src: Sources, trophies: DataFrame | None = None) -> DataFrame:
    """Trophy table: every trophy copied into each collection of its set."""
    t = trophies if trophies is not None else xw.trophy_crosswalk(src)
    return t.select(
        F.col("trophy_uuid").alias("id"),
        F.col("trophy_collection_uuid").alias("trophy_collection_id"),
        "game_group_id",
        "rank",
        "title",
        F.col("detail").alias("description"),
        "trophy_type",
        "is_hidden",
        "icon_url",
    )


TROPHY_TABLE_SQL = f"""
WITH {TROPHY_CROSSWALK_CTE}
SELECT trophy_uuid AS id, trophy_collection_uuid AS trophy_collection_id, game_group_id,
       rank, title, detail AS description, trophy_type, is_hidden, icon_url
FROM trophy_xw
"""


def user_game_table(
    src: Sources, plays: DataFrame | None = None, links: DataFrame | None = None
) -> DataFrame:
    """Player-game table: latest play time per (known player, game).

    Plays of unknown players or of titles without a valid link drop out. The
    title-to-game lookup is distinct per (title, game), so plays do not fan
    out per trophy set; re-fetches then collapse by player, where the rows
    already are once they have met the profiles.
    """
    p = (plays if plays is not None else src.user_played_title).select(
        "user_id", "title_id", "last_played_at"
    )
    keyed = salted_join(p, xw.title_games(src, links), "title_id").drop("title_id")
    return xw.of_known_users(src, keyed).groupBy("user_id", F.col("game_uuid").alias("game_id")).agg(
        F.max("last_played_at").alias("last_played_at")
    )


USER_GAME_TABLE_SQL = f"""
WITH {USER_GAME_CTE}
SELECT user_id, game_id, last_played_at FROM user_game
"""


def user_trophy_collection_table(
    src: Sources,
    all_titles: bool = False,
    links: DataFrame | None = None,
    collections: DataFrame | None = None,
) -> DataFrame:
    """Owned collections per known player, from the titles they played.

    By default a play grants a collection only when the played title is the
    collection's representative (its smallest linked title id): the rule the
    application has always applied. ``all_titles=True`` grants every
    collection (game, set) that the played title is validly linked to.
    """
    plays = src.user_played_title.select("user_id", "title_id")
    if all_titles:
        grants = (
            (links if links is not None else xw.game_crosswalk(src))
            .select("title_id", "trophy_set_id", "game_uuid")
            .distinct()
            .select(
                "title_id",
                composite_key(F.col("trophy_set_id"), F.col("game_uuid")).alias(
                    "trophy_collection_id"
                ),
            )
        )
    else:
        c = collections if collections is not None else xw.collection_crosswalk(src, links)
        grants = c.select(
            "title_id", F.col("trophy_collection_uuid").alias("trophy_collection_id")
        )
    grants = grants.withColumn("trophy_collection_id", key_bytes(F.col("trophy_collection_id")))
    owned = salted_join(plays, grants, "title_id").select("user_id", "trophy_collection_id")
    rows = xw.of_known_users(src, owned, as_bytes=True).distinct()
    return rows.withColumns({c: key_text(F.col(c)) for c in rows.columns})


USER_TROPHY_COLLECTION_TABLE_SQL = f"""
WITH {COLLECTION_CROSSWALK_CTE}
SELECT DISTINCT {key_sql('p.user_id')} AS user_id, c.trophy_collection_uuid AS trophy_collection_id
FROM raw_user_played_title p JOIN coll_xw c ON c.title_id = p.title_id
WHERE p.user_id IN (SELECT id FROM raw_user_profile)
"""

USER_TROPHY_COLLECTION_ALL_TITLES_SQL = f"""
WITH {GAME_CROSSWALK_CTE}
SELECT DISTINCT {key_sql('p.user_id')} AS user_id,
       {composite_key_sql('g.trophy_set_id', 'g.game_uuid')} AS trophy_collection_id
FROM raw_user_played_title p JOIN game_xw g ON g.title_id = p.title_id
WHERE p.user_id IN (SELECT id FROM raw_user_profile)
"""


def user_trophy_table(
    src: Sources, earns: DataFrame | None = None, trophies: DataFrame | None = None
) -> DataFrame:
    """Earned trophies per known player, credited in every collection of the set.

    One row per distinct (user key, trophy key, earned_at); a null time is one
    value. Two source trophies with the same key (equal ranks in a set) earned
    at the same time give one row. Keys move as their 16 bytes and become text at the end.
    """
    e = (earns if earns is not None else src.user_earned_trophy).select(
        "user_id", "trophy_id", "earned_at"
    )
    keys = (trophies if trophies is not None else xw.trophy_crosswalk(src)).select(
        "trophy_id", key_bytes(F.col("trophy_uuid")).alias("trophy")
    )
    credited = salted_join(e, keys, "trophy_id").select("user_id", F.col("trophy").alias("trophy_id"), "earned_at")
    rows = xw.of_known_users(src, credited, as_bytes=True).distinct()
    return rows.withColumns({c: key_text(F.col(c)) for c in ("user_id", "trophy_id")})


USER_TROPHY_TABLE_SQL = f"""
WITH {USER_TROPHY_CTE}
SELECT user_id, trophy_id, earned_at FROM user_trophy
"""

# Target table name -> job, in the order parents come before children.
TABLE_JOBS = {
    "user_profile": user_profile_table,
    "game": game_table,
    "user_game": user_game_table,
    "trophy_collection": trophy_collection_table,
    "user_trophy_collection": user_trophy_collection_table,
    "trophy": trophy_table,
    "user_trophy": user_trophy_table,
}
