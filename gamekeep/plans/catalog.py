"""Catalogue views and reports built on the crosswalks.

They answer review questions about how releases were merged into games:
which release stands for a game, which platforms it spans, which names were
merged, which sets are shared between games, which names fall into the
empty slug. All aggregate on the game or set key; the arrays they return are
bounded by the number of distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.functions.keys import slug
from gamekeep.functions.sqltext import GAME_CROSSWALK_CTE, USER_TROPHY_CTE, key_sql, slug_sql
from gamekeep.operators import crosswalks as xw
from gamekeep.operators.merge import pick_by_smallest, sorted_distinct_text
from gamekeep.plans import activity, tables
from gamekeep.sources.tables import Sources


def game_representative(src: Sources) -> DataFrame:
    """Per game: the release with the smallest title id, and how many releases."""
    g = xw.game_crosswalk(src)
    return g.groupBy("game_uuid").agg(
        pick_by_smallest("title_id", "title_name", "image_url").alias("rep"),
        F.count_distinct("title_id").alias("n_titles"),
    ).select(
        "game_uuid",
        F.col("rep.title_id").alias("title_id"),
        F.col("rep.title_name").alias("title_name"),
        F.col("rep.image_url").alias("image_url"),
        "n_titles",
    )


GAME_REPRESENTATIVE_SQL = f"""
WITH {GAME_CROSSWALK_CTE}
SELECT game_uuid, min(title_id) AS title_id,
       first(title_name ORDER BY title_id) AS title_name,
       first(image_url ORDER BY title_id) AS image_url,
       count(DISTINCT title_id) AS n_titles
FROM game_xw GROUP BY game_uuid
"""


def game_platform_sets(src: Sources) -> DataFrame:
    """Per game: the distinct platform texts as a sorted list and joined by ','."""
    g = xw.game_crosswalk(src)
    return g.groupBy("game_uuid").agg(
        sorted_distinct_text("platform").alias("platform_list")
    ).select("game_uuid", "platform_list", F.array_join("platform_list", ",").alias("platforms"))


GAME_PLATFORM_SETS_SQL = f"""
WITH {GAME_CROSSWALK_CTE}
SELECT game_uuid,
       list_sort(list_distinct(list(platform))) AS platform_list,
       array_to_string(list_sort(list_distinct(list(platform))), ',') AS platforms
FROM game_xw GROUP BY game_uuid
"""


def empty_slug_titles(src: Sources) -> DataFrame:
    """Releases with a non-null name whose slug is empty, with their valid link count.

    All of them merge into the one game of the empty slug, which usually joins
    unrelated games written only in non-Latin scripts or symbols.
    """
    t = xw.title_slugs(src).filter(F.col("name").isNotNull() & (F.col("slug") == ""))
    links = xw.game_crosswalk(src).groupBy("title_id").agg(F.count("*").alias("n_links"))
    return t.join(links, "title_id", "left").select(
        "title_id", "name", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )


EMPTY_SLUG_TITLES_SQL = f"""
WITH {GAME_CROSSWALK_CTE}
SELECT t.id AS title_id, t.name,
       (SELECT count(*) FROM game_xw g WHERE g.title_id = t.id) AS n_links
FROM raw_title t
WHERE t.name IS NOT NULL AND {slug_sql('t.name')} = ''
"""


def shared_set_report(src: Sources) -> DataFrame:
    """Trophy sets linked to releases of two or more games (the null game counts)."""
    g = xw.game_crosswalk(src)
    per_set = g.groupBy("trophy_set_id").agg(
        # A struct keeps the null game as one distinct value.
        F.count_distinct(F.struct("game_uuid")).alias("n_games"),
        F.count_distinct("title_id").alias("n_titles"),
    ).filter(F.col("n_games") >= 2)
    trophies = src.trophy.groupBy("trophy_set_id").agg(F.count("*").alias("n_trophies"))
    return per_set.join(trophies, "trophy_set_id", "left").select(
        "trophy_set_id",
        "n_games",
        "n_titles",
        F.coalesce("n_trophies", F.lit(0)).cast("bigint").alias("n_trophies"),
    )


SHARED_SET_REPORT_SQL = f"""
WITH {GAME_CROSSWALK_CTE},
per_set AS (
    SELECT trophy_set_id,
           count(DISTINCT coalesce(game_uuid, '<null game>')) AS n_games,
           count(DISTINCT title_id) AS n_titles
    FROM game_xw GROUP BY trophy_set_id
)
SELECT p.trophy_set_id, p.n_games, p.n_titles,
       (SELECT count(*) FROM raw_trophy r WHERE r.trophy_set_id = p.trophy_set_id) AS n_trophies
FROM per_set p WHERE n_games >= 2
"""


def spelling_variant_report(src: Sources) -> DataFrame:
    """Games whose releases carry two or more distinct names (compared exactly)."""
    g = xw.game_crosswalk(src).filter(F.col("game_uuid").isNotNull())
    per_game = g.groupBy("game_uuid").agg(
        F.count_distinct("title_id").alias("n_titles"),
        sorted_distinct_text("title_name").alias("names"),
        F.min(slug(F.col("title_name"))).alias("slug"),
    )
    return per_game.filter(F.size("names") >= 2).select(
        F.col("game_uuid").alias("game_id"), "slug", "n_titles", "names"
    )


SPELLING_VARIANT_REPORT_SQL = f"""
WITH {GAME_CROSSWALK_CTE}
SELECT game_uuid AS game_id, min({slug_sql('title_name')}) AS slug,
       count(DISTINCT title_id) AS n_titles,
       list_sort(list_distinct(list(title_name))) AS names
FROM game_xw WHERE game_uuid IS NOT NULL
GROUP BY game_uuid
HAVING count(DISTINCT title_name) >= 2
"""


def game_catalog_stats(src: Sources) -> DataFrame:
    """One line per game: releases, collections, trophies, players and earns.

    Every count is an aggregate on the game key computed on its own and joined
    to the game table null-safely (the null game matches itself). Earns are
    mapped to games through a distinct (trophy key -> game) lookup, so a
    trophy every player earns costs one partial count per map task.
    """
    games = tables.game_table(src).select(F.col("id").alias("game_id"), "title")
    facts = activity.Facts(src)
    links, colls, trophies = facts.links, facts.collections, facts.trophies
    coll_game = colls.select(
        F.col("trophy_collection_uuid").alias("trophy_collection_id"), F.col("game_uuid").alias("game_id")
    )
    trophy_game = (
        trophies.select(F.col("trophy_uuid").alias("trophy_id"), F.col("trophy_collection_uuid").alias("trophy_collection_id"))
        .distinct()
        .join(coll_game, "trophy_collection_id")
        .select("trophy_id", "game_id")
    )
    n_titles = links.groupBy(F.col("game_uuid").alias("game_id")).agg(
        F.count_distinct("title_id").alias("n_titles")
    )
    n_colls = coll_game.groupBy("game_id").agg(F.count("*").alias("n_collections"))
    n_trophies = trophy_game.groupBy("game_id").agg(F.count_distinct("trophy_id").alias("n_trophies"))
    n_players = tables.user_game_table(src, links=links).groupBy("game_id").agg(
        F.count_distinct("user_id").alias("n_players")
    )
    n_earns = facts.earns("game_id").groupBy("game_id").agg(F.count("*").alias("n_earns"))
    out = games
    for part in (n_titles, n_colls, n_trophies, n_players, n_earns):
        p = part.withColumnRenamed("game_id", "_g")
        out = out.join(p, F.col("game_id").eqNullSafe(p["_g"]), "left").drop("_g")
    counts = ["n_titles", "n_collections", "n_trophies", "n_players", "n_earns"]
    return out.select(
        "game_id", "title", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


GAME_CATALOG_STATS_SQL = f"""
WITH {USER_TROPHY_CTE},
ug AS (
    SELECT {key_sql('p.user_id')} AS user_id, g.game_uuid AS game_id
    FROM raw_user_played_title p
    JOIN (SELECT DISTINCT title_id, game_uuid FROM game_xw) g ON g.title_id = p.title_id
    WHERE p.user_id IN (SELECT id FROM raw_user_profile)
),
games AS (
    SELECT game_uuid AS game_id, first(title_name ORDER BY title_id) AS title
    FROM game_xw GROUP BY game_uuid
),
tg AS (
    SELECT DISTINCT x.trophy_uuid AS trophy_id, c.game_uuid AS game_id
    FROM trophy_xw x JOIN coll_xw c ON c.trophy_collection_uuid = x.trophy_collection_uuid
)
SELECT g.game_id, g.title,
  (SELECT count(DISTINCT title_id) FROM game_xw x WHERE x.game_uuid IS NOT DISTINCT FROM g.game_id) AS n_titles,
  (SELECT count(*) FROM coll_xw c WHERE c.game_uuid IS NOT DISTINCT FROM g.game_id) AS n_collections,
  (SELECT count(DISTINCT trophy_id) FROM tg WHERE tg.game_id IS NOT DISTINCT FROM g.game_id) AS n_trophies,
  (SELECT count(DISTINCT user_id) FROM ug WHERE ug.game_id IS NOT DISTINCT FROM g.game_id) AS n_players,
  (SELECT count(*) FROM user_trophy u JOIN tg ON tg.trophy_id = u.trophy_id
     WHERE tg.game_id IS NOT DISTINCT FROM g.game_id) AS n_earns
FROM games g
"""


def platform_game_counts(src: Sources) -> DataFrame:
    """Per single platform: distinct sets carrying it and distinct games linked to them.

    A set's platform text is split on ',' and each piece trimmed of spaces;
    empty pieces are dropped and case is kept.
    """
    pieces = src.trophy_set.select(
        F.col("id").alias("trophy_set_id"),
        F.explode(F.split(F.col("platform"), ",")).alias("piece"),
    ).select("trophy_set_id", F.trim(F.col("piece")).alias("platform")).filter(F.col("platform") != "")
    pieces = pieces.distinct()
    set_games = (
        xw.game_crosswalk(src)
        .filter(F.col("game_uuid").isNotNull())
        .select("trophy_set_id", "game_uuid")
        .distinct()
    )
    n_sets = pieces.groupBy("platform").agg(F.count_distinct("trophy_set_id").alias("n_sets"))
    n_games = pieces.join(set_games, "trophy_set_id").groupBy("platform").agg(
        F.count_distinct("game_uuid").alias("n_games")
    )
    return n_sets.join(n_games, "platform", "left").select(
        "platform", "n_sets", F.coalesce("n_games", F.lit(0)).cast("bigint").alias("n_games")
    )


PLATFORM_GAME_COUNTS_SQL = f"""
WITH {GAME_CROSSWALK_CTE},
pieces AS (
    SELECT DISTINCT id AS trophy_set_id, trim(p, ' ') AS platform
    FROM (SELECT id, unnest(string_split(platform, ',')) AS p FROM raw_trophy_set WHERE platform IS NOT NULL)
    WHERE trim(p, ' ') <> ''
)
SELECT p.platform, count(DISTINCT p.trophy_set_id) AS n_sets,
       count(DISTINCT g.game_uuid) AS n_games
FROM pieces p LEFT JOIN game_xw g ON g.trophy_set_id = p.trophy_set_id
GROUP BY p.platform
"""
