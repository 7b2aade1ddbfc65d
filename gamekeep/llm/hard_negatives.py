"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Anchors meet all rows in tiles. A tile's scores are one exact integer matrix
product; of these every anchor keeps its best rows only, in short lists that
merge by ranking their union. The first pass finds the positives, the second
the negatives in the score window that each positive opens.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.llm.strassen import multiply
from gamekeep.sinks.refresh import stage

TILE_ROWS = 4096
_STRIP = 256


def _matrix(vectors: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Vectors as rows of floor(scale * x), padded with zeros to ``width`` columns."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _widest(*tables: pa.Table) -> int:
    return max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in tables)


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, equal ones in their order."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        held = scores[at]
        at = at[held >= np.partition(held, len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _in_tiles(rows: DataFrame, anchors: DataFrame, blocks: int, tiles: int, search: Callable, schema: str) -> DataFrame:
    """``search(anchors, rows)`` for every block of anchors and every tile of rows, as Arrow tables.

    Both sides are copied to their (block, tile) pairs, which are dealt out
    evenly whatever the labels are, and no task holds more than one pair.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int):
        table = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
        table = table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
        return table.repartition(parts, "block", "tile").groupBy("block", "tile")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left if right.num_rows else left.slice(0, 0), right.sort_by("vec_id"))

    # Anchors are rows themselves; new names for their columns tell the two sides apart.
    left = dealt(anchors.toDF(*anchors.columns), "block", blocks, "tile", tiles)
    right = dealt(rows, "tile", tiles, "block", blocks)
    return left.cogroup(right).applyInArrow(compare, schema)


def _strips(anchors: pa.Table, rows: pa.Table, scale: int):
    """(place of an anchor, its scores with all rows) for every anchor."""
    if not anchors.num_rows:
        return
    width = _widest(anchors, rows)
    left, right = _matrix(anchors["vector"], scale, width), _matrix(rows["vector"], scale, width).T
    for first in range(0, len(left), _STRIP):
        yield from enumerate(multiply(left[first : first + _STRIP], right), first)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Negatives for every anchor and positive, hardest first.

    ``vectors`` holds vec_id, label and embedding; ``anchor`` says which rows
    are anchors. Components become floor(scale * x), and a score is the inner
    product of two such vectors. An anchor's positives are the ``positives``
    highest-scoring other rows of its label. For each of them come the
    ``negatives`` highest-scoring rows of other labels whose score is between
    ``low`` and ``high`` percent of the positive's. Equal scores go to the
    smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null id or label, or with a vector that is
    null or holds null or non-finite components, take no part. Of rows that
    share an id the one with the smallest label and vector counts. Shorter
    vectors count as padded with zeros. Scores must fit 64 bits.
    """
    x_is_odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~x_is_odd
    row = F.struct("label", F.col("embedding").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = vectors.where(usable).groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = stage(rows, "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    tiles, blocks = (max(1, -(-n // TILE_ROWS)) for n in size)
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
        own, kind = left["vec_id"].to_numpy(), left["label"].to_numpy()
        places, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, row in _strips(left, right, scale):
            best = best_columns(row, (labels == kind[at]) & (ids != own[at]), positives)
            places.append(best)
            scores.append(row[best])
        sizes = [len(p) for p in places[1:]]
        at, places = np.repeat(np.arange(len(sizes)), np.array(sizes, np.int64)), np.concatenate(places)
        return pa.table(
            {
                "anchor_id": left["vec_id"].take(pa.array(at)),
                "positive_id": right["vec_id"].take(pa.array(places)),
                "positive_score": np.concatenate(scores),
            }
        )

    found = _in_tiles(
        rows, anchors, blocks, tiles, find_positives, f"anchor_id {id_type}, positive_id {id_type}, positive_score long"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    held = F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")
    windows = stage(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(held), "positives")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        labels, kind = right["label"].to_numpy(), left["label"].to_numpy()
        opened = left["positives"].to_pylist()
        anchor_at, place, negative, scores = [], [], [], []
        for at, row in _strips(left, right, scale):
            other = labels != kind[at]
            for positive in opened[at]:
                bound = positive["positive_score"]
                near = other & (100 * row >= low * bound) & (100 * row <= high * bound)
                best = best_columns(row, near, negatives)
                anchor_at += [at] * len(best)
                place += [positive["place"]] * len(best)
                negative.append(best)
                scores.append(row[best])
        none = [np.zeros(0, np.int64)]
        return pa.table(
            {
                "vec_id": left["vec_id"].take(pa.array(anchor_at, pa.int64())),
                "place": pa.array(place, pa.int32()),
                "negative_id": right["vec_id"].take(pa.array(np.concatenate(none + negative))),
                "negative_score": np.concatenate(none + scores),
            }
        )

    found = _in_tiles(
        rows,
        anchors.join(windows, "vec_id"),
        blocks,
        tiles,
        find_negatives,
        f"vec_id {id_type}, place int, negative_id {id_type}, negative_score long",
    )
    best = Window.partitionBy("vec_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    opened = windows.select("vec_id", F.explode("positives").alias("p")).select("vec_id", "p.*")
    return found.join(opened, ["vec_id", "place"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
