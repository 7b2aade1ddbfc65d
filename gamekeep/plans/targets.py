"""Checks of the application tables as they were written, before they go live.

A database with primary and foreign keys would refuse some rows: those with a
null in their key, those whose key is taken, and those that refer to a missing
parent. ``refused_rows`` finds them, ``count_refused`` counts them by check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.operators.joins import salted_join
from gamekeep.plans import tables
from gamekeep.sinks.refresh import stage

# Primary key of each table.
KEYS = {
    "user_profile": ["id"],
    "game": ["id"],
    "trophy_collection": ["id"],
    "trophy": ["id"],
    "user_game": ["user_id", "game_id"],
    "user_trophy_collection": ["user_id", "trophy_collection_id"],
    "user_trophy": ["user_id", "trophy_id"],
}

# Columns that refer to a parent table's id, by table.
REFERENCES = {
    "trophy_collection": {"game_id": "game"},
    "trophy": {"trophy_collection_id": "trophy_collection"},
    "user_game": {"user_id": "user_profile", "game_id": "game"},
    "user_trophy_collection": {"user_id": "user_profile", "trophy_collection_id": "trophy_collection"},
    "user_trophy": {"user_id": "user_profile", "trophy_id": "trophy"},
}


def _as_refused(rows: DataFrame, columns: list[str], table: str, check: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _without_parent(content: dict[str, DataFrame], table: str) -> DataFrame:
    """Rows of ``table`` with a reference that names no parent, each once.

    Only distinct references meet the parents. The missing ones, few as a rule,
    are staged, so that Spark knows their size and need not move the rows to find
    them. If they are many, the join splits a reference that many rows share.
    """
    rows = content[table]
    flags = []
    for column, parent in REFERENCES[table].items():
        known = content[parent].select(F.col("id").alias(column))
        missing = content[table].select(column).dropna().distinct().join(known, column, "left_anti")
        missing = stage(missing, "missing-parents")
        flags.append(f"_{column}_missing")
        rows = salted_join(rows, missing.withColumn(flags[-1], F.lit(True)), column, how="left", rows=content[table])
    return rows.where(_any([F.col(flag).isNotNull() for flag in flags]))


def _repeats(rows: DataFrame, key: list[str]) -> DataFrame:
    """All but one of the ``rows`` that share a key.

    Hashes of keys are counted first, so only rows whose hash comes up again are
    moved and compared by the key itself.
    """
    hashed = F.xxhash64(*key).alias("_hash")
    again = stage(rows.groupBy(hashed).agg(F.count("*").alias("_n")).where("_n > 1").select("_hash"), "repeated-keys")
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64(*rows.columns)))
    shared = rows.withColumn("_hash", hashed).join(again, "_hash", "left_semi")
    return shared.withColumn("_place", place).where("_place > 1").select(rows.columns)


def refused_rows(content: dict[str, DataFrame]) -> DataFrame:
    """The rows of the seven tables that their keys would refuse, as JSON, with table and check.

    ``content`` maps table names to written tables. Of rows that share a key, all
    but one are refused. A row that fails several checks appears for each.
    """
    found = []
    for table, key in KEYS.items():
        rows = content[table]
        no_key = _any([F.col(c).isNull() for c in key])
        found.append(_as_refused(rows.where(no_key), rows.columns, table, "null_key"))
        found.append(_as_refused(_repeats(rows.where(~no_key), key), rows.columns, table, "repeated_key"))
        if table in REFERENCES:
            found.append(_as_refused(_without_parent(content, table), rows.columns, table, "missing_parent"))
    return reduce(DataFrame.unionByName, found)


def count_refused(refused: DataFrame) -> DataFrame:
    """Refused rows by table and check; checks that found nothing count 0."""
    checks = [(t, c) for t in KEYS for c in ("null_key", "repeated_key")] + [(t, "missing_parent") for t in REFERENCES]
    listed = refused.sparkSession.createDataFrame(checks, "table_name string, check_name string")
    counts = refused.groupBy("table_name", "check_name").agg(F.count("*").alias("n"))
    return listed.join(counts, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("bad_rows")
    )


_CONTENT_SQL = {
    "user_profile": tables.USER_PROFILE_TABLE_SQL,
    "game": tables.GAME_TABLE_SQL,
    "trophy_collection": tables.TROPHY_COLLECTION_TABLE_SQL,
    "trophy": tables.TROPHY_TABLE_SQL,
    "user_game": tables.USER_GAME_TABLE_SQL,
    "user_trophy_collection": tables.USER_TROPHY_COLLECTION_TABLE_SQL,
    "user_trophy": tables.USER_TROPHY_TABLE_SQL,
}


def _checks_sql(table: str) -> str:
    key = KEYS[table]
    null = " OR ".join(f"{c} IS NULL" for c in key)
    checks = [
        f"SELECT '{table}' AS table_name, 'null_key' AS check_name, count(*) AS bad_rows FROM t_{table} WHERE {null}",
        f"SELECT '{table}', 'repeated_key', count(*) - count(DISTINCT ({', '.join(key)})) FROM t_{table} WHERE NOT ({null})",
    ]
    if table in REFERENCES:
        missing = " OR ".join(
            f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t_{p} p WHERE p.id = r.{c}))" for c, p in REFERENCES[table].items()
        )
        checks.append(f"SELECT '{table}', 'missing_parent', count(*) FROM t_{table} r WHERE {missing}")
    return "\nUNION ALL\n".join(checks)


VALIDATE_TARGETS_SQL = (
    "WITH " + ",\n".join(f"t_{name} AS ({sql})" for name, sql in _CONTENT_SQL.items()) + "\n"
    + "\nUNION ALL\n".join(_checks_sql(name) for name in KEYS)
)
