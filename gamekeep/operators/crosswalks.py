"""Crosswalks from source ids to stable keys.

A *title* is one release; titles relate many-to-many to *trophy sets* through
link rows. A *game* is every title whose name gives the same slug; a
*collection* is one trophy set within one game. Keys are computed from content
(see ``gamekeep.functions.keys``), so every job derives the same keys on its
own, without reading another job's output.

Design notes for scale:

- Titles are keyed *before* they fan out over their links, so the slug and
  hash run once per title, not once per link.
- Catalogue joins are plain equi-joins on text ids between dimension-sized
  tables. Fact rows (plays, earns) meet releases and trophies through
  ``operators.joins.salted_join``, which spreads hot ids over many tasks.
- A null game (a title with a null name) is an ordinary grouping value; no
  join is ever made on the game key itself, so it needs no null-safe join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekeep.functions.keys import composite_key, game_key, key_bytes, slug, stable_key
from gamekeep.functions.sqltext import (
    COLLECTION_CROSSWALK_CTE,
    GAME_CROSSWALK_CTE,
    TROPHY_CROSSWALK_CTE,
    key_sql,
    slug_sql,
)
from gamekeep.sources.tables import Sources


def title_slugs(src: Sources) -> DataFrame:
    """Every release with its name and match key: title_id, name, slug."""
    t = src.title
    return t.select(F.col("id").alias("title_id"), "name", slug(F.col("name")).alias("slug"))


def game_keys_by_title(src: Sources) -> DataFrame:
    """Every release with its slug and game key: title_id, slug, game_key."""
    return title_slugs(src).select(
        "title_id", "slug", stable_key(F.col("slug")).alias("game_key")
    )


def user_keys(src: Sources) -> DataFrame:
    """Each distinct source player id with its stable key: user_raw_id, user_key."""
    ids = src.user_profile.select(F.col("id").alias("user_raw_id")).distinct()
    return ids.select("user_raw_id", stable_key(F.col("user_raw_id")).alias("user_key"))


def user_crosswalk(src: Sources) -> DataFrame:
    """One row per profile row: user_raw_id, user_uuid, name, avatar_url.

    Profiles are not deduplicated; a re-fetched, renamed player keeps both rows.
    """
    p = src.user_profile
    return p.select(
        F.col("id").alias("user_raw_id"),
        stable_key(F.col("id")).alias("user_uuid"),
        "name",
        "avatar_url",
    )


def keyed_titles(src: Sources) -> DataFrame:
    """Titles with their game key: title_id, title_name, image_url, game_uuid."""
    return src.title.select(
        F.col("id").alias("title_id"),
        F.col("name").alias("title_name"),
        "image_url",
        game_key(F.col("name")).alias("game_uuid"),
    )


def game_crosswalk(src: Sources) -> DataFrame:
    """One row per valid link row (repeats kept), with the title's game key.

    A link is valid when both its title and its set exist; links to unknown
    titles or sets, and titles without links, drop out here.
    Columns: game_uuid, title_id, trophy_set_id, title_name, platform, image_url.
    """
    sets = src.trophy_set.select(F.col("id").alias("trophy_set_id"), "platform")
    links = src.title_trophy_set.select("title_id", "trophy_set_id")
    return (
        links.join(keyed_titles(src), "title_id")
        .join(sets, "trophy_set_id")
        .select("game_uuid", "title_id", "trophy_set_id", "title_name", "platform", "image_url")
    )


def collection_crosswalk(src: Sources, links: DataFrame | None = None) -> DataFrame:
    """One row per (game, trophy set) over valid links, with the collection key.

    The representative ``title_id`` is the smallest linked title id in binary
    order. Name, platform and icon are the set's. Links are first reduced to
    (game, set) pairs, then the set attributes are joined once per pair.
    Columns: trophy_collection_uuid, trophy_set_id, trophy_set_name, title_id,
    game_uuid, platform, icon_url.
    """
    pairs = (
        (links if links is not None else game_crosswalk(src))
        .groupBy("game_uuid", "trophy_set_id")
        .agg(F.min("title_id").alias("title_id"))
    )
    sets = src.trophy_set.select(
        F.col("id").alias("trophy_set_id"),
        F.col("name").alias("trophy_set_name"),
        "platform",
        "icon_url",
    )
    return pairs.join(sets, "trophy_set_id").select(
        composite_key(F.col("trophy_set_id"), F.col("game_uuid")).alias("trophy_collection_uuid"),
        "trophy_set_id",
        "trophy_set_name",
        "title_id",
        "game_uuid",
        "platform",
        "icon_url",
    )


def trophy_crosswalk(src: Sources, collections: DataFrame | None = None) -> DataFrame:
    """One row per (source trophy, collection of its set), with the trophy key.

    The key is made of the collection key and the rank, so trophies of one set
    with equal or null ranks share a key; all such rows are kept. A set that
    belongs to n games gives n copies of each trophy.
    Columns: trophy_id, trophy_uuid, trophy_collection_uuid, game_group_id,
    rank, title, detail, trophy_type, is_hidden, icon_url.
    """
    coll = (collections if collections is not None else collection_crosswalk(src)).select(
        "trophy_collection_uuid", "trophy_set_id"
    )
    tr = src.trophy.select(
        F.col("id").alias("trophy_id"),
        "trophy_set_id",
        "rank",
        "title",
        "detail",
        "is_hidden",
        "trophy_type",
        "icon_url",
        "game_group_id",
    )
    return tr.join(coll, "trophy_set_id").select(
        "trophy_id",
        composite_key(F.col("trophy_collection_uuid"), F.col("rank")).alias("trophy_uuid"),
        "trophy_collection_uuid",
        "game_group_id",
        "rank",
        "title",
        "detail",
        "trophy_type",
        "is_hidden",
        "icon_url",
    )


def title_games(src: Sources, links: DataFrame | None = None) -> DataFrame:
    """Distinct (title_id, game_uuid) over valid links.

    A title linked to several sets of one game appears once, so a play does
    not fan out per set only to be collapsed again.
    """
    g = links if links is not None else game_crosswalk(src)
    return g.select("title_id", "game_uuid").distinct()


def known_users(src: Sources, facts: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Keep fact rows whose user id names a profile (a semi-join).

    Repeated profile ids never duplicate fact rows, and the stable user key is
    a function of the id itself, so no profile column needs to be carried.
    """
    ids = src.user_profile.select(F.col("id").alias(user_col))
    return facts.join(ids, user_col, "left_semi")


def of_known_users(src: Sources, facts: DataFrame, as_bytes: bool = False) -> DataFrame:
    """``facts`` of players with a profile, under their stable user key (or its 16 bytes).

    The rows meet the profiles by that key, so they leave the join grouped by
    player: what follows by player needs no further shuffle. (Spark would move a
    semi-join ahead of earlier joins, which lose that grouping.)
    """

    def key(column: str) -> Column:
        text = stable_key(F.col(column))
        return key_bytes(text) if as_bytes else text

    ids = src.user_profile.select(key("id").alias("user_id")).distinct()
    return facts.withColumn("user_id", key("user_id")).join(ids, "user_id")


# SQL statements of what the views above return (DuckDB dialect), for tests.
TITLE_SLUGS_SQL = f"SELECT id AS title_id, name, {slug_sql('name')} AS slug FROM raw_title"

GAME_KEYS_BY_TITLE_SQL = (
    f"SELECT id AS title_id, {slug_sql('name')} AS slug, {key_sql(slug_sql('name'))} AS game_key FROM raw_title"
)

USER_KEYS_SQL = f"SELECT DISTINCT id AS user_raw_id, {key_sql('id')} AS user_key FROM raw_user_profile"

USER_CROSSWALK_SQL = (
    f"SELECT id AS user_raw_id, {key_sql('id')} AS user_uuid, name, avatar_url FROM raw_user_profile"
)

GAME_CROSSWALK_SQL = f"WITH {GAME_CROSSWALK_CTE} SELECT * FROM game_xw"

COLLECTION_CROSSWALK_SQL = f"WITH {COLLECTION_CROSSWALK_CTE} SELECT * FROM coll_xw"

TROPHY_CROSSWALK_SQL = f"WITH {TROPHY_CROSSWALK_CTE} SELECT * FROM trophy_xw"
