"""Look-ups by keys that very many rows may share.

One line, URL or group of copies can belong to a third of all rows. A plain
join would send all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16


def attach(rows: DataFrame, found: DataFrame, keys: list[str], spread: Column, how: str = "left") -> DataFrame:
    """``rows`` joined to ``found`` on ``keys``, the rows of each key dealt over ``PARTS`` tasks.

    ``spread`` is a hash that differs between rows of one key; being taken from
    the rows' values, it is the same when a lost task runs again. ``found`` is
    repeated for each part, so it should hold only keys worth looking up. Null
    keys match nothing and are dealt out like any other.
    """
    dealt = rows.withColumn("_part", F.pmod(spread, F.lit(PARTS)).cast("int"))
    repeated = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")


def row_hash(df: DataFrame) -> Column:
    """Hash of all columns that Spark can hash; maps and variants are left out."""
    names = [n for n, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(*[F.col(f"`{n}`") for n in names])
