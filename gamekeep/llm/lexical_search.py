"""Rank documents for text queries, term at a time with a limited set of accumulators.

Documents are indexed in shards that hold only the terms the queries ask for.
Within a shard each query takes its terms from the rarest on. Every document
met gets an accumulator until the terms that are left could not lift a new
document to the k-th best score; then only the accumulators at hand go on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.llm.terms import query_blocks, terms
from gamekeep.sinks.refresh import stage

_SHARD_POSTINGS = 1 << 20
_SHARD_DOCS = 1 << 16
_QUERIES_AT_ONCE = 1000


class _Shard:
    """Documents gathered for one row of the index."""

    def __init__(self) -> None:
        self.ids: list[pa.Scalar] = []
        self.lengths: list[int] = []
        self.found: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.n_docs = self.n_terms = self.n_postings = 0

    def add(self, doc_id: pa.Scalar, length: int, found: Counter) -> None:
        self.n_docs += length > 0
        self.n_terms += length
        if found:
            self.ids.append(doc_id)
            self.lengths.append(length)
            self.found.append(np.fromiter(found.keys(), np.int64, len(found)))
            self.counts.append(np.fromiter(found.values(), np.int64, len(found)))
            self.n_postings += len(found)

    def row(self, id_type: pa.DataType) -> pa.RecordBatch:
        """The shard: documents in order of their ids, postings by term and document."""
        ids = pa.array([i.as_py() for i in self.ids], id_type)
        order = pc.sort_indices(ids).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        found, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.found, self.counts))
        docs = np.repeat(place, [len(x) for x in self.found]) if self.found else found
        by_term = np.lexsort((docs, found))
        used, sizes = np.unique(found, return_counts=True)
        lists = [ids.take(pa.array(order)), np.array(self.lengths, np.int64)[order], used, sizes]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.n_docs], pa.int64()),
                pa.array([self.n_terms], pa.int64()),
                *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists],
                pa.array([docs[by_term].astype("<u4").tobytes()], pa.binary()),
                pa.array([counts[by_term].astype("<u4").tobytes()], pa.binary()),
            ],
            ["n_docs", "n_terms", "doc_ids", "lengths", "terms", "sizes", "docs", "counts"],
        )


def _index(docs: DataFrame, numbers: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Shards with the postings of the terms in ``numbers``, written to the checkpoint folder."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            ids, bodies = batch.columns
            for key, body in zip(ids, bodies):
                words = terms(body.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                shard.add(key, len(words), found)
                if shard.n_postings >= _SHARD_POSTINGS or len(shard.ids) >= _SHARD_DOCS:
                    yield shard.row(ids.type)
                    shard = _Shard()
        if shard.n_docs:
            yield shard.row(ids.type)

    shards = docs.select(F.col(doc_id), F.col(text).cast("binary")).mapInArrow(
        post,
        f"n_docs long, n_terms long, doc_ids array<{id_type}>, lengths array<long>, "
        "terms array<long>, sizes array<long>, docs binary, counts binary",
    )
    return stage(shards, "search-index")


def best_documents(
    lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest-scoring documents of 0 to ``size`` - 1 and their scores, best first.

    ``lists`` holds (documents in ascending order, their points) for each term,
    from the rarest on. Equal scores go to the smaller number.
    """
    most = np.array([points.max() for _, points in lists] + [0], np.int64)
    left = np.cumsum(most[::-1])[::-1]  # what each term and all after it can add at most
    scores, kth, step = np.zeros(size, np.int64), 0, 0
    while step < len(lists) and left[step] >= kth:
        docs, points = lists[step]
        scores[docs] += points
        step += 1
        if size > k:
            kth = max(1, np.partition(scores, size - k)[size - k])
    alive = np.flatnonzero((scores > 0) & (scores + left[step] >= kth))
    totals = scores[alive]
    for docs, points in lists[step:]:
        place = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
        totals += np.where(docs[place] == alive, points[place], 0)
    best = np.argsort(-totals, kind="stable")[:k]
    best = best[totals[best] > 0]
    return alive[best], totals[best]


def _search(shards: DataFrame, queries: list[list[int]], sizes: dict[int, int], k: int, id_type: str) -> DataFrame:
    """(query, doc_id, score) of each shard's ``k`` best documents for every query."""
    total = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = total[0] or 0, total[1] or 0
    weight = np.zeros(max(sizes, default=0) + 1, np.int64)
    for term, size in sizes.items():
        weight[term] = int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * size + 1))))
    ordered = [sorted((t for t in q if t in sizes), key=lambda t: (sizes[t], t)) for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, lengths, used, counts = (batch.column(c)[at].values for c in range(4))
                lengths, used, counts = lengths.to_numpy(), used.to_numpy(), counts.to_numpy()
                docs, often = (np.frombuffer(batch.column(c)[at].as_py(), "<u4").astype(np.int64) for c in (4, 5))
                fill = 50 + 50 * lengths * n_docs // n_terms
                points = 10**9 * often // (1000 * often + 20 * fill[docs]) * np.repeat(weight[used], counts)
                cuts = np.cumsum(counts)[:-1]
                lists = dict(zip(used.tolist(), zip(np.split(docs, cuts), np.split(points, cuts))))
                for first in range(0, len(ordered), _QUERIES_AT_ONCE):
                    part = ordered[first : first + _QUERIES_AT_ONCE]
                    best = [best_documents([lists[t] for t in q if t in lists], len(ids), k) for q in part]
                    number = np.repeat(np.arange(first, first + len(part)), [len(found) for found, _ in best])
                    found, scores = (np.concatenate(x) for x in zip(*best))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number), ids.take(pa.array(found)), pa.array(scores)], ["query", "doc_id", "score"]
                    )

    return (
        shards.where(F.size("doc_ids") > 0)
        .select("doc_ids", "lengths", "terms", "sizes", "docs", "counts")
        .mapInArrow(search, f"query long, doc_id {id_type}, score long")
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item.

    Returns item_id, rank (from 1), doc_id and score; equal scores go to the
    smaller doc_id. A term that few documents hold weighs more, repeats of it
    add less and less, and long documents need more of them. All but the
    weights is integer arithmetic, so scores don't depend on how rows are dealt.

    Each document is read once for every 16 MB of items. No postings are
    shuffled: a shard is searched where it is read, and only its best ``k``
    documents for each item go on.

    Null and empty texts match nothing, as items and as documents. Rows that
    share an id are separate documents or items; null ids come last among ties.
    """
    spark, id_type = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    item_type = items.schema[item_id].dataType.simpleString()
    results = []
    for block in query_blocks(items, item_id, item_text):
        numbers: dict[bytes, int] = {}
        queries = [[numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(words)] for _, words in block]
        shards = _index(docs, numbers, doc_id, text)
        sizes = shards.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms")
        sizes = dict(sizes.agg(F.sum("t.sizes")).collect())
        found = _search(shards, queries, sizes, k, id_type)
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], f"query long, item_id {item_type}")
        results.append(found.join(ids, "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")
    return reduce(DataFrame.unionByName, results)
