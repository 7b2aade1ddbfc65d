"""Source integrity checks: what the refresh jobs silently rely on or drop.

``validate_sources`` counts rule breaks per table; ``quarantine_orphans``
lists the dangling references behind dropped rows and can keep the affected
rows themselves in a quarantine table; ``repeated_profile_ids`` finds players
fetched under several names. References are checked id by id before any row is
looked up, so an id that very many rows hold costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.operators import crosswalks as xw
from gamekeep.operators.joins import salted_join
from gamekeep.operators.merge import sorted_distinct_text
from gamekeep.sources.tables import Sources


def _ids(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def _unknown_ids(facts: DataFrame, col: str, parent_ids: DataFrame) -> DataFrame:
    """The distinct non-null values of ``col`` that name no parent id.

    Only ids are compared with the parents, once each, however many rows hold them.
    """
    return _ids(facts, col, col).join(parent_ids.select(F.col("pid").alias(col)), col, "left_anti")


def validate_sources(src: Sources) -> DataFrame:
    """Per (table, check): number of rows breaking the rule; zero counts included.

    Checks: rows, exact_repeats, null_ref (a null join column), repeated_id
    (entity tables), dangling (a non-null reference without a parent).
    """
    profiles, titles, sets, links = src.user_profile, src.title, src.trophy_set, src.title_trophy_set
    trophies, plays, earns = src.trophy, src.user_played_title, src.user_earned_trophy

    user_ids = _ids(profiles, "id", "pid")
    title_ids = _ids(titles, "id", "pid")
    set_ids = _ids(sets, "id", "pid")
    trophy_ids = _ids(trophies, "id", "pid")

    specs = [
        ("raw_user_profile", profiles, ["id"], "id", []),
        ("raw_title", titles, ["id"], "id", []),
        ("raw_trophy_set", sets, ["id"], "id", []),
        ("raw_title_trophy_set", links, ["title_id", "trophy_set_id"], None,
         [("title_id", title_ids), ("trophy_set_id", set_ids)]),
        ("raw_trophy", trophies, ["id", "trophy_set_id"], "id", [("trophy_set_id", set_ids)]),
        ("raw_user_played_title", plays, ["user_id", "title_id"], None,
         [("user_id", user_ids), ("title_id", title_ids)]),
        ("raw_user_earned_trophy", earns, ["user_id", "trophy_id"], None,
         [("user_id", user_ids), ("trophy_id", trophy_ids)]),
    ]
    parts = []
    for name, df, ref_cols, id_col, parents in specs:
        # Rows and exact repeats from one grouping on all columns.
        grouped = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        null_any = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ref_cols])
        parts.append(
            _as_check_rows(
                name,
                grouped.agg(
                    F.sum("_n").alias("rows"),
                    (F.sum("_n") - F.count("*")).alias("exact_repeats"),
                    F.sum(F.when(null_any, F.col("_n")).otherwise(0)).alias("null_ref"),
                ),
            )
        )
        if id_col:
            parts.append(
                _as_check_rows(name, df.agg((F.count("*") - F.count_distinct(id_col)).alias("repeated_id")))
            )
        if parents:
            flagged = df.select(*[c for c, _ in parents])
            for i, (col, pids) in enumerate(parents):
                unknown = _unknown_ids(df, col, pids).withColumn(f"unknown_{i}", F.lit(True))
                flagged = salted_join(flagged, unknown, col, how="left", rows=df)
            any_unknown = F.coalesce(*[f"unknown_{i}" for i in range(len(parents))])
            parts.append(_as_check_rows(name, flagged.agg(F.count(any_unknown).alias("dangling"))))
    return reduce(DataFrame.unionByName, parts)


def _as_check_rows(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (table_name, check_name, bad_rows) rows."""
    cols = counts.columns
    stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(cols)}, {stack}) AS (check_name, bad_rows)"),
    ).select("table_name", "check_name", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"))


def orphan_rows(src: Sources) -> DataFrame:
    """Every source row dropped for a dangling reference, once per reason.

    Columns: source_table, reason, missing_id, row (the source row as JSON).
    A row with two problems appears under both reasons.
    """
    user_ids = _ids(src.user_profile, "id", "pid")
    title_ids = _ids(src.title, "id", "pid")
    set_ids = _ids(src.trophy_set, "id", "pid")
    trophy_ids = _ids(src.trophy, "id", "pid")
    linked_titles = xw.game_crosswalk(src).select(F.col("title_id").alias("pid")).distinct()

    checks = [
        ("raw_title_trophy_set", src.title_trophy_set, "title_id", "unknown_title", title_ids),
        ("raw_title_trophy_set", src.title_trophy_set, "trophy_set_id", "unknown_set", set_ids),
        ("raw_trophy", src.trophy, "trophy_set_id", "unknown_set", set_ids),
        ("raw_user_played_title", src.user_played_title, "user_id", "unknown_user", user_ids),
        ("raw_user_played_title", src.user_played_title, "title_id", "unlinked_title", linked_titles),
        ("raw_user_earned_trophy", src.user_earned_trophy, "user_id", "unknown_user", user_ids),
        ("raw_user_earned_trophy", src.user_earned_trophy, "trophy_id", "unknown_trophy", trophy_ids),
    ]
    parts = []
    for table, df, col, reason, parents in checks:
        missing = salted_join(df, _unknown_ids(df, col, parents), col)
        parts.append(
            missing.select(
                F.lit(table).alias("source_table"),
                F.lit(reason).alias("reason"),
                F.col(col).alias("missing_id"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_orphans(src: Sources, rows: DataFrame | None = None) -> DataFrame:
    """Per (source table, reason, missing id): how many source rows it affects."""
    r = rows if rows is not None else orphan_rows(src)
    return r.groupBy("source_table", "reason", "missing_id").agg(F.count("*").alias("n_rows"))


QUARANTINE_ORPHANS_SQL = """
WITH linked AS (
    SELECT DISTINCT l.title_id FROM raw_title_trophy_set l
    JOIN raw_title t ON t.id = l.title_id JOIN raw_trophy_set s ON s.id = l.trophy_set_id
),
bad AS (
    SELECT 'raw_title_trophy_set' AS source_table, 'unknown_title' AS reason, title_id AS missing_id
    FROM raw_title_trophy_set WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT id FROM raw_title WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'raw_title_trophy_set', 'unknown_set', trophy_set_id
    FROM raw_title_trophy_set WHERE trophy_set_id IS NOT NULL AND trophy_set_id NOT IN (SELECT id FROM raw_trophy_set WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'raw_trophy', 'unknown_set', trophy_set_id
    FROM raw_trophy WHERE trophy_set_id IS NOT NULL AND trophy_set_id NOT IN (SELECT id FROM raw_trophy_set WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'raw_user_played_title', 'unknown_user', user_id
    FROM raw_user_played_title WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM raw_user_profile WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'raw_user_played_title', 'unlinked_title', title_id
    FROM raw_user_played_title WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT title_id FROM linked)
    UNION ALL
    SELECT 'raw_user_earned_trophy', 'unknown_user', user_id
    FROM raw_user_earned_trophy WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM raw_user_profile WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'raw_user_earned_trophy', 'unknown_trophy', trophy_id
    FROM raw_user_earned_trophy WHERE trophy_id IS NOT NULL AND trophy_id NOT IN (SELECT id FROM raw_trophy WHERE id IS NOT NULL)
)
SELECT source_table, reason, missing_id, count(*) AS n_rows
FROM bad GROUP BY source_table, reason, missing_id
"""


def repeated_profile_ids(src: Sources) -> DataFrame:
    """Source player ids on two or more profile rows, with their versions and names."""
    p = src.user_profile
    return (
        p.groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            # A struct counts (name, avatar) pairs with nulls equal to each other.
            F.count_distinct(F.struct("name", "avatar_url")).alias("n_versions"),
            sorted_distinct_text("name").alias("names"),
        )
        .filter(F.col("n_rows") >= 2)
    )


REPEATED_PROFILE_IDS_SQL = """
WITH versions AS (
    SELECT id, count(*) AS n_versions
    FROM (SELECT DISTINCT id, name, avatar_url FROM raw_user_profile) GROUP BY id
)
SELECT p.id, count(*) AS n_rows, any_value(v.n_versions) AS n_versions,
       list_sort(list_distinct(list(p.name))) AS names
FROM raw_user_profile p JOIN versions v ON v.id = p.id
GROUP BY p.id HAVING count(*) >= 2
"""


VALIDATE_SOURCES_SQL = """
WITH
up AS (SELECT DISTINCT id FROM raw_user_profile WHERE id IS NOT NULL),
ti AS (SELECT DISTINCT id FROM raw_title WHERE id IS NOT NULL),
ts AS (SELECT DISTINCT id FROM raw_trophy_set WHERE id IS NOT NULL),
tr AS (SELECT DISTINCT id FROM raw_trophy WHERE id IS NOT NULL)
SELECT * FROM (
  SELECT 'raw_user_profile' AS table_name, 'rows' AS check_name, (SELECT count(*) FROM raw_user_profile) AS bad_rows
  UNION ALL SELECT 'raw_user_profile', 'exact_repeats', (SELECT count(*) FROM raw_user_profile) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_user_profile))
  UNION ALL SELECT 'raw_user_profile', 'null_ref', (SELECT count(*) FROM raw_user_profile WHERE id IS NULL)
  UNION ALL SELECT 'raw_user_profile', 'repeated_id', (SELECT count(*) - count(DISTINCT id) FROM raw_user_profile)
  UNION ALL SELECT 'raw_title', 'rows', (SELECT count(*) FROM raw_title)
  UNION ALL SELECT 'raw_title', 'exact_repeats', (SELECT count(*) FROM raw_title) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_title))
  UNION ALL SELECT 'raw_title', 'null_ref', (SELECT count(*) FROM raw_title WHERE id IS NULL)
  UNION ALL SELECT 'raw_title', 'repeated_id', (SELECT count(*) - count(DISTINCT id) FROM raw_title)
  UNION ALL SELECT 'raw_trophy_set', 'rows', (SELECT count(*) FROM raw_trophy_set)
  UNION ALL SELECT 'raw_trophy_set', 'exact_repeats', (SELECT count(*) FROM raw_trophy_set) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_trophy_set))
  UNION ALL SELECT 'raw_trophy_set', 'null_ref', (SELECT count(*) FROM raw_trophy_set WHERE id IS NULL)
  UNION ALL SELECT 'raw_trophy_set', 'repeated_id', (SELECT count(*) - count(DISTINCT id) FROM raw_trophy_set)
  UNION ALL SELECT 'raw_title_trophy_set', 'rows', (SELECT count(*) FROM raw_title_trophy_set)
  UNION ALL SELECT 'raw_title_trophy_set', 'exact_repeats', (SELECT count(*) FROM raw_title_trophy_set) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_title_trophy_set))
  UNION ALL SELECT 'raw_title_trophy_set', 'null_ref', (SELECT count(*) FROM raw_title_trophy_set WHERE title_id IS NULL OR trophy_set_id IS NULL)
  UNION ALL SELECT 'raw_title_trophy_set', 'dangling', (SELECT count(*) FROM raw_title_trophy_set
      WHERE (title_id IS NOT NULL AND title_id NOT IN (SELECT id FROM ti))
         OR (trophy_set_id IS NOT NULL AND trophy_set_id NOT IN (SELECT id FROM ts)))
  UNION ALL SELECT 'raw_trophy', 'rows', (SELECT count(*) FROM raw_trophy)
  UNION ALL SELECT 'raw_trophy', 'exact_repeats', (SELECT count(*) FROM raw_trophy) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_trophy))
  UNION ALL SELECT 'raw_trophy', 'null_ref', (SELECT count(*) FROM raw_trophy WHERE id IS NULL OR trophy_set_id IS NULL)
  UNION ALL SELECT 'raw_trophy', 'repeated_id', (SELECT count(*) - count(DISTINCT id) FROM raw_trophy)
  UNION ALL SELECT 'raw_trophy', 'dangling', (SELECT count(*) FROM raw_trophy
      WHERE trophy_set_id IS NOT NULL AND trophy_set_id NOT IN (SELECT id FROM ts))
  UNION ALL SELECT 'raw_user_played_title', 'rows', (SELECT count(*) FROM raw_user_played_title)
  UNION ALL SELECT 'raw_user_played_title', 'exact_repeats', (SELECT count(*) FROM raw_user_played_title) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_user_played_title))
  UNION ALL SELECT 'raw_user_played_title', 'null_ref', (SELECT count(*) FROM raw_user_played_title WHERE user_id IS NULL OR title_id IS NULL)
  UNION ALL SELECT 'raw_user_played_title', 'dangling', (SELECT count(*) FROM raw_user_played_title
      WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM up))
         OR (title_id IS NOT NULL AND title_id NOT IN (SELECT id FROM ti)))
  UNION ALL SELECT 'raw_user_earned_trophy', 'rows', (SELECT count(*) FROM raw_user_earned_trophy)
  UNION ALL SELECT 'raw_user_earned_trophy', 'exact_repeats', (SELECT count(*) FROM raw_user_earned_trophy) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_user_earned_trophy))
  UNION ALL SELECT 'raw_user_earned_trophy', 'null_ref', (SELECT count(*) FROM raw_user_earned_trophy WHERE user_id IS NULL OR trophy_id IS NULL)
  UNION ALL SELECT 'raw_user_earned_trophy', 'dangling', (SELECT count(*) FROM raw_user_earned_trophy
      WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM up))
         OR (trophy_id IS NOT NULL AND trophy_id NOT IN (SELECT id FROM tr)))
)
"""
