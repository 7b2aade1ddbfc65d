"""Repeatable picks and value sets for merging rows into one entity.

Every pick here is decided by an ordering, never by row arrival, so two runs
over the same data (or the same data in another partitioning) agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pick_by_smallest(order_col: str, *value_cols: str) -> Column:
    """Aggregate: the values of the row with the smallest ``order_col``.

    Returns a struct holding ``order_col`` and ``value_cols``; null values are
    kept (a null image is not replaced by another row's). ``min`` over a
    struct is an ordinary hash aggregate with a partial step before the
    shuffle, so the pick costs one small struct per group and map task.
    Rows with equal ``order_col`` must carry equal values for the pick to be
    unique; extend the struct with further tie-breaking columns otherwise.
    """
    return F.min(F.struct(order_col, *value_cols))


def sorted_distinct_text(col: str) -> Column:
    """Aggregate: the distinct non-null values, sorted by code point.

    Meant for low-cardinality attributes (platforms); the array is bounded by
    the number of distinct values in the group.
    """
    return F.sort_array(F.collect_set(col))


def latest_non_null(col: str) -> Column:
    """Aggregate: the latest non-null value, null when all are null."""
    return F.max(col)
