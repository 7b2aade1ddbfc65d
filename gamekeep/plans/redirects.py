"""Successors of keys that vanished when releases were renamed.

Keys are made from names, so a renamed release moves to another game, and its
collections and trophies get new keys as well. Redirects keep saved links working.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.operators import crosswalks as xw
from gamekeep.sinks.refresh import stage
from gamekeep.sources.tables import Sources


def key_redirects(before: Sources, now: Sources) -> DataFrame:
    """(table_name, old_id, new_id) for keys of ``before`` that ``now`` no longer gives.

    A game leads to the present games of its releases, so one that was split has
    several rows; a collection leads to that of the same trophy set through the
    same release; a trophy to the same source trophy in such a collection. Keys
    that still exist have no row, nor has anything that left the catalogue.
    """
    old_links, new_links = (
        stage(xw.game_crosswalk(s).select("title_id", "trophy_set_id", "game_uuid").distinct(), "redirect-links")
        for s in (before, now)
    )
    old_sets, new_sets = (
        stage(xw.collection_crosswalk(s, links), "redirect-collections")
        for s, links in ((before, old_links), (now, new_links))
    )
    games = _moved(
        old_links.select("title_id", F.col("game_uuid").alias("old_id")),
        new_links.select("title_id", F.col("game_uuid").alias("new_id")),
        ["title_id"],
    )
    through = ["title_id", "trophy_set_id"]
    collections = _moved(
        _collections_of_releases(old_links, old_sets, "old_id"),
        _collections_of_releases(new_links, new_sets, "new_id"),
        through,
        "trophy_set_id",
    )
    collections = stage(collections, "redirect-moved")
    # A trophy's key follows from that of its collection, so only moved collections are looked up.
    old_trophies, new_trophies = (
        xw.trophy_crosswalk(s, c).select(
            "trophy_id", F.col("trophy_collection_uuid").alias(f"{side}_collection"), F.col("trophy_uuid").alias(f"{side}_id")
        )
        for s, c, side in (
            (before, old_sets.join(collections, F.col("trophy_collection_uuid") == F.col("old_id"), "left_semi"), "old"),
            (now, new_sets, "new"),
        )
    )
    pairs = collections.select(F.col("old_id").alias("old_collection"), F.col("new_id").alias("new_collection"))
    trophies = old_trophies.join(pairs, "old_collection").join(new_trophies, ["trophy_id", "new_collection"])
    trophies = _vanished(trophies.select("old_id", "new_id"), new_trophies.select("new_id"))
    named = {"game": games, "trophy_collection": collections, "trophy": trophies}
    games, collections, trophies = (
        rows.select(F.lit(table).alias("table_name"), "old_id", "new_id").distinct() for table, rows in named.items()
    )
    return games.unionByName(collections).unionByName(trophies)


def _collections_of_releases(links: DataFrame, collections: DataFrame, name: str) -> DataFrame:
    """(title_id, trophy_set_id, collection key) for each link; releases without a name have no game."""
    keys = collections.select("trophy_set_id", "game_uuid", F.col("trophy_collection_uuid").alias(name))
    return links.join(keys, ["trophy_set_id", "game_uuid"]).select("title_id", "trophy_set_id", name)


def _vanished(moves: DataFrame, present: DataFrame) -> DataFrame:
    """The moves whose old key is not among the present ones."""
    return moves.where("old_id is not null").join(present.select(F.col("new_id").alias("old_id")), "old_id", "left_anti")


def _moved(old: DataFrame, new: DataFrame, keys: list[str], *keep: str) -> DataFrame:
    new = new.where("new_id is not null")
    return _vanished(old.join(new, keys).select("old_id", "new_id", *keep).distinct(), new)
