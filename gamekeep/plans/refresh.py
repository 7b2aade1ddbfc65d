"""Refresh jobs: rebuild application tables and replace their targets.

``refresh_all`` rebuilds the seven tables from one snapshot of the sources and
replaces targets parents before children. Only what several tables need is
staged, and only until the run ends: the three catalogue crosswalks and, with
``snapshot=True``, the sources that more than one table reads. The earns, the
largest source, go straight into their table.

Snapshot: a Parquet source's file list is fixed when its DataFrame is
created, so one ``Sources`` object already reads the same files in every job
of a run. A database is queried anew by every job; ``snapshot=True`` makes a
run read each of its tables once.
``run_named_job`` is the entry point that picks one job by name.
"""

from __future__ import annotations

import dataclasses
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gamekeep.operators import crosswalks as xw
from gamekeep.plans import tables
from gamekeep.sinks.refresh import JdbcTarget, Staging, replace_table
from gamekeep.sources.tables import Sources

log = logging.getLogger("gamekeep")

# Target tables in refresh order: every parent before the tables that refer to it.
REFRESH_ORDER = (
    "user_profile",
    "game",
    "user_game",
    "trophy_collection",
    "user_trophy_collection",
    "trophy",
    "user_trophy",
)

JOB_NAMES = frozenset(REFRESH_ORDER) | {"all"}

COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


REFRESH_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("user_profile", tables.USER_PROFILE_TABLE_SQL),
        ("game", tables.GAME_TABLE_SQL),
        ("user_game", tables.USER_GAME_TABLE_SQL),
        ("trophy_collection", tables.TROPHY_COLLECTION_TABLE_SQL),
        ("user_trophy_collection", tables.USER_TROPHY_COLLECTION_TABLE_SQL),
        ("trophy", tables.TROPHY_TABLE_SQL),
        ("user_trophy", tables.USER_TROPHY_TABLE_SQL),
    )
)


# Sources that more than one table reads, apart from what the shared crosswalks hold.
SHARED_SOURCES = {
    "user_profile": {"user_profile", "user_game", "user_trophy_collection", "user_trophy"},
    "user_played_title": {"user_game", "user_trophy_collection"},
}


def snapshot_sources(src: Sources, wanted: list[str], staging: Staging) -> Sources:
    """Copy the sources that the ``wanted`` tables would read more than once."""
    shared = [name for name, readers in SHARED_SOURCES.items() if len(readers.intersection(wanted)) > 1]
    if set(wanted) - {"user_profile", "game", "user_game"}:
        shared.append("trophy_set")  # links and collections both read it
    return src.replace(**{name: staging.stage(getattr(src, name), f"snapshot-{name}") for name in shared})


def build_table(src: Sources, table: str, shared: dict[str, DataFrame] | None = None) -> DataFrame:
    """The content of one application table, optionally from shared crosswalks."""
    s = shared or {}
    links, colls, trophies = s.get("links"), s.get("collections"), s.get("trophies")
    if table == "user_profile":
        return tables.user_profile_table(src)
    if table == "game":
        return tables.game_table(src, links=links)
    if table == "user_game":
        return tables.user_game_table(src, links=links)
    if table == "trophy_collection":
        return tables.trophy_collection_table(src, collections=colls)
    if table == "user_trophy_collection":
        return tables.user_trophy_collection_table(src, links=links, collections=colls)
    if table == "trophy":
        return tables.trophy_table(src, trophies=trophies)
    if table == "user_trophy":
        return tables.user_trophy_table(src, trophies=trophies)
    raise ValueError(f"unknown table {table!r}")


def shared_crosswalks(src: Sources, staging: Staging) -> dict[str, DataFrame]:
    """Stage the link, collection and trophy crosswalks used by several tables."""
    links = staging.stage(xw.game_crosswalk(src), "xw-links")
    colls = staging.stage(xw.collection_crosswalk(src, links), "xw-collections")
    trophies = staging.stage(xw.trophy_crosswalk(src, colls), "xw-trophies")
    return {"links": links, "collections": colls, "trophies": trophies}


def refresh_tables(
    spark: SparkSession, src: Sources, target, names=REFRESH_ORDER, snapshot: bool = False
) -> DataFrame:
    """Rebuild the named tables (in refresh order) and replace them in ``target``.

    Returns one row per table: table_name, row_count (rows written).
    """
    started = time.time()
    wanted = [n for n in REFRESH_ORDER if n in set(names)]
    if isinstance(target, JdbcTarget) and len(wanted) == len(REFRESH_ORDER) and not target.cascade:
        # A full rebuild refills every child table right after its parent, so
        # the truncate may cascade; a single-table refresh never does.
        target = dataclasses.replace(target, cascade=True)
    counts = []
    with Staging() as staging:
        if snapshot:
            src = snapshot_sources(src, wanted, staging)
        shared = shared_crosswalks(src, staging) if len(wanted) > 1 else None
        for name in wanted:
            counts.append((name, replace_table(build_table(src, name, shared), target, name)))
    log.info("refreshed %s in %.1fs", ", ".join(wanted), time.time() - started)
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def refresh_all(spark: SparkSession, src: Sources, target, snapshot: bool = False) -> DataFrame:
    """Rebuild all seven tables from one snapshot; row count per table written."""
    return refresh_tables(spark, src, target, REFRESH_ORDER, snapshot)


def run_named_job(
    spark: SparkSession,
    job_name: str,
    load_sources: Callable[[], Sources],
    target,
    snapshot: bool = False,
) -> DataFrame:
    """Run the refresh job called ``job_name`` (a table name, or ``all``).

    The name is checked, exactly and case-sensitively, before any source is
    opened; an unknown name raises ``ValueError`` and touches nothing.
    """
    if job_name not in JOB_NAMES:
        raise ValueError(f"no job named {job_name!r}; choose one of {sorted(JOB_NAMES)}")
    log.info("running job %s", job_name)
    started = time.time()
    names = REFRESH_ORDER if job_name == "all" else (job_name,)
    out = refresh_tables(spark, load_sources(), target, names, snapshot=snapshot)
    log.info("job %s finished in %.1fs", job_name, time.time() - started)
    return out
