"""Activity reports with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.functions.sqltext import USER_TROPHY_CTE
from gamekeep.operators import crosswalks as xw
from gamekeep.operators.joins import salted_join
from gamekeep.plans.activity import Facts
from gamekeep.sources.tables import Sources


def _dimensions(f: Facts) -> DataFrame:
    """Source trophy ids with their key and its sorted platforms and grades (a null stands for none)."""
    pieces = F.transform(F.split("platform", ","), F.trim)
    pieces = F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != "")))
    platforms = F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit(None).cast("string")))
    sets = f.collections.select("trophy_collection_uuid", platforms.alias("platforms"))
    grades = f.trophies.groupBy("trophy_uuid", "trophy_collection_uuid").agg(
        F.array_sort(F.collect_set(F.struct("trophy_type")))["trophy_type"].alias("grades")
    )
    keys = f.trophies.select("trophy_id", "trophy_uuid").distinct()
    return keys.join(grades, "trophy_uuid").join(sets, "trophy_collection_uuid").drop("trophy_collection_uuid")


def earn_rollup(src: Sources, facts: Facts | None = None) -> DataFrame:
    """Earns and players by month, platform and grade, in every combination up to the grand total.

    by_month, by_platform and by_grade say which dimensions a row is split by;
    the columns of the others are null. An earn with several platforms or
    grades counts under each, but once in any row. A player's earns are first
    added up by month and kind of trophy; only these sums are spread over the
    rows they count in, and players are counted from one sum for each row.
    """
    f = facts or Facts(src)
    raw = src.user_earned_trophy.where("earned_at is not null").select("user_id", "trophy_id", "earned_at")
    credited = salted_join(raw, _dimensions(f), "trophy_id")
    earns = xw.of_known_users(src, credited.select("user_id", "trophy_uuid", "earned_at", "platforms", "grades")).distinct()
    month = F.trunc("earned_at", "month").alias("month")
    sums = earns.groupBy("user_id", month, "platforms", "grades").agg(F.count("*").alias("n_earns"))

    def choices(values):
        """Each value as a split, and the choice not to split."""
        split = F.transform(values, lambda v: F.struct(F.lit(True).alias("split"), v.alias("value")))
        none = F.struct(F.lit(False).alias("split"), F.get(values, F.lit(-1)).alias("value"))
        return F.array_append(split, none)

    rows = (
        sums.withColumn("m", F.explode(choices(F.array("month"))))
        .withColumn("p", F.explode(choices(F.col("platforms"))))
        .withColumn("g", F.explode(choices(F.col("grades"))))
    )
    players = rows.groupBy("m", "p", "g", "user_id").agg(F.sum("n_earns").alias("n_earns"))
    totals = players.groupBy("m", "p", "g").agg(F.sum("n_earns").alias("n_earns"), F.count("*").alias("n_players"))
    return totals.select(
        F.col("m.split").alias("by_month"),
        F.col("p.split").alias("by_platform"),
        F.col("g.split").alias("by_grade"),
        F.col("m.value").alias("month"),
        F.col("p.value").alias("platform"),
        F.col("g.value").alias("grade"),
        "n_earns",
        "n_players",
    )


EARN_ROLLUP_SQL = f"""
WITH {USER_TROPHY_CTE},
pieces AS (
    SELECT DISTINCT trophy_collection_uuid, trim(piece) AS platform
    FROM (SELECT trophy_collection_uuid, unnest(string_split(platform, ',')) AS piece FROM coll_xw)
    WHERE trim(piece) <> ''
),
kinds AS (
    SELECT DISTINCT x.trophy_uuid, p.platform, x.trophy_type AS grade
    FROM trophy_xw x LEFT JOIN pieces p ON p.trophy_collection_uuid = x.trophy_collection_uuid
),
earns AS (
    SELECT CAST(date_trunc('month', u.earned_at) AS DATE) AS month, k.platform, k.grade, u.user_id,
           (u.user_id, u.trophy_id, u.earned_at) AS earn
    FROM user_trophy u JOIN kinds k ON k.trophy_uuid = u.trophy_id WHERE u.earned_at IS NOT NULL
)
SELECT grouping(month) = 0 AS by_month, grouping(platform) = 0 AS by_platform, grouping(grade) = 0 AS by_grade,
       month, platform, grade, count(DISTINCT earn) AS n_earns, count(DISTINCT user_id) AS n_players
FROM earns GROUP BY CUBE (month, platform, grade)
HAVING count(*) > 0
"""
