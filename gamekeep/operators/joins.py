"""Lookups of activity rows in a dimension, even under hot keys.

Activity facts meet dimensions on ids that can be very uneven: one free
release is played by most players, one trophy holds a tenth of all earns.
``salted_join`` spreads such keys over a fixed number of salts. A dimension row
is repeated only if many facts need it, so a large dimension stays as it is.
Dimensions small enough for Spark's own broadcast limit are still broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16

# A key with this many of one in a hundred rows is dealt over salts; at most the first MOST_KEYS are.
_SAMPLED = 0.01
_FREQUENT = 20
MOST_KEYS = 200


def frequent_keys(rows: DataFrame, key: str, most: int = MOST_KEYS) -> list:
    """Up to ``most`` values of ``key`` that many rows share, judged by one row in a hundred."""
    sampled = rows.select(key).sample(_SAMPLED, seed=7).dropna().groupBy(key).agg(F.count("*").alias("_n"))
    top = sampled.where(F.col("_n") >= _FREQUENT).orderBy(F.desc("_n"), key).limit(most)
    return [row[0] for row in top.collect()]


def salted_join(
    facts: DataFrame, dim: DataFrame, key: str, salts: int = SALTS, how: str = "inner", rows: DataFrame | None = None
) -> DataFrame:
    """Inner or left join of ``facts`` to ``dim`` on ``key``, frequent keys dealt over ``salts`` parts.

    Which keys are frequent only decides where rows meet, never the result. It is
    read from ``rows``, by default the facts: give the source of facts that are costly
    to compute. A fact row's salt is a hash of the whole row, so recomputed tasks deal
    rows alike. Null keys never match. Batches of a stream are joined plainly.
    """
    rows = facts if rows is None else rows
    frequent = [] if rows.isStreaming else frequent_keys(rows, key)
    if not frequent:
        return facts.join(dim, key, how)
    dealt, first = F.col(key).isin(frequent), F.lit(0)
    salt = F.when(dealt, F.pmod(F.xxhash64(*facts.columns), F.lit(salts)).cast("int")).otherwise(first)
    copies = F.when(dealt, F.sequence(first, F.lit(salts - 1))).otherwise(F.array(first))
    return facts.withColumn("_salt", salt).join(dim.withColumn("_salt", F.explode(copies)), [key, "_salt"], how).drop("_salt")
