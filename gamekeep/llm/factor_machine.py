"""Document quality as a factorisation machine sees it.

A document is a sparse vector of hashed words and of buckets that describe its
structure (length, word length, shares of capitals, digits, marks, repeated
words and so on). The machine adds a weight for each feature and, for each
pair of features, the product of their low-rank factors. The sum over all pairs
is half the squared sum less the sum of squares, so a score takes time in
proportion to the features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.llm.shingles import word_hashes

WORD_BITS = 15
STEPS = 16
_SHARES = ("capitals", "digits", "marks", "symbols", "blanks", "wide")
_STATS = (*_SHARES, "distinct_words", "commonest_word", "word_length", "words", "words_per_line")
FEATURES = (1 << WORD_BITS) + len(_STATS) * STEPS

_KINDS = np.full(256, len(_SHARES))
_KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 5
_KINDS[list(b"!\"'(),-./:;?")] = 2
_KINDS[list(b"#$%&*+<=>@[\\]^_`{|}~")] = 3
_KINDS[list(b" \t\n\v\f\r")] = 4


class Rows(NamedTuple):
    """Sparse rows: features and values one after another; row k starts at ``starts[k]``."""

    features: np.ndarray
    values: np.ndarray
    starts: np.ndarray


def document_features(utf8: bytes | memoryview) -> tuple[np.ndarray, np.ndarray]:
    """Features of one whole text and their values; an empty text has structure only."""
    words = (word_hashes(utf8) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    found, times = np.unique(words, return_counts=True)
    letters = np.bincount(np.frombuffer(utf8, np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, int(letters.sum()))
    kinds = np.bincount(_KINDS, weights=letters, minlength=len(_SHARES) + 1)[: len(_SHARES)]
    shares = [*np.sqrt(kinds / size), len(found) / n, np.sqrt(times.max(initial=0) / n)]
    sizes = [(size - kinds[4]) / n, 1.2 * np.log2(n), 1.5 * np.log2(n / (1 + letters[10]) + 1)]
    steps = np.minimum(np.array([STEPS * s for s in shares] + sizes), STEPS - 1).astype(np.int64)
    structure = (1 << WORD_BITS) + np.arange(len(_STATS)) * STEPS + steps
    values = np.concatenate([times / max(1.0, np.linalg.norm(times)), np.full(len(_STATS), len(_STATS) ** -0.5)])
    return np.concatenate([found, structure]), values


def _rows(features: list[np.ndarray], values: list[np.ndarray]) -> Rows:
    sizes = np.array([len(f) for f in features])
    return Rows(np.concatenate(features), np.concatenate(values), np.cumsum(sizes) - sizes)


class FactorMachine:
    """Weights and factors of all features, for labels 0 and 1."""

    def __init__(self, rank: int = 8, seed: int = 7):
        self.bias = 0.0
        # One column of weights, then the factors.
        self.table = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, 1 + rank))
        self.table[:, 0] = 0

    def _sums(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        parts = self.table[rows.features] * rows.values[:, None]
        return np.add.reduceat(parts, rows.starts), np.add.reduceat(parts[:, 1:] ** 2, rows.starts)

    def scores(self, rows: Rows) -> np.ndarray:
        """Probabilities of label 1."""
        sums, squares = self._sums(rows)
        raw = self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def fit(self, rows: Rows, labels: np.ndarray, rounds: int = 12, batch: int = 128, rate: float = 0.02) -> None:
        """Minimise the log loss with Adam over shuffled batches."""
        order = np.random.default_rng(1)
        ends = np.append(rows.starts[1:], len(rows.features))
        share = labels.mean()
        self.bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        mean, spread, step = np.zeros_like(self.table), np.zeros_like(self.table), 0
        for _ in range(rounds):
            shuffled = order.permutation(len(labels))
            for first in range(0, len(labels), batch):
                some = shuffled[first : first + batch]
                at = np.concatenate([np.arange(rows.starts[k], ends[k]) for k in some])
                sizes = ends[some] - rows.starts[some]
                part = Rows(rows.features[at], rows.values[at], np.cumsum(sizes) - sizes)
                error = np.repeat((self.scores(part) - labels[some]) / len(some), sizes)[:, None]
                value = part.values[:, None]
                sums = np.repeat(self._sums(part)[0], sizes, axis=0)
                slope = error * value * (sums - self.table[part.features] * value)
                slope[:, :1] = error * value
                used, where = np.unique(part.features, return_inverse=True)
                total = np.stack([np.bincount(where, c, len(used)) for c in slope.T], axis=1)
                total += 1e-5 * self.table[used]
                step += 1
                mean[used] = 0.9 * mean[used] + 0.1 * total
                spread[used] = 0.99 * spread[used] + 0.01 * total**2
                fair = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.table[used] -= rate * fair * mean[used] / (np.sqrt(spread[used]) + 1e-8)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 8000, doc_id: str = "doc_id"
) -> FactorMachine:
    """Fit a machine to labelled documents.

    At most ``sample_rows`` labels are used, those whose ids hash lowest, which
    bounds what the driver holds. Labels other than 0 and 1 are left out, as are
    ids that are null or labelled both ways. Without usable labels every document scores 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id"))
    known = known.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("id", "label")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [document_features(t.as_buffer() or b"") for t in batch.column("text").cast(pa.binary())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").cast(pa.int32()),
                        pa.array([f.astype(np.int32) for f, _ in rows], pa.list_(pa.int32())),
                        pa.array([v.astype(np.float32) for _, v in rows], pa.list_(pa.float32())),
                    ],
                    ["label", "features", "values"],
                )

    texts = docs.select(F.col(doc_id).alias("id"), "text").join(F.broadcast(known), "id").select("label", "text")
    found = texts.mapInArrow(extract, "label int, features array<int>, values array<float>").toPandas()
    machine = FactorMachine()
    if len(found):
        machine.fit(_rows(list(found["features"]), list(found["values"])), found["label"].to_numpy())
    return machine


def score(docs: DataFrame, machine: FactorMachine, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher for better) of every row; a null text counts as empty."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            texts = batch.column(1).cast(pa.binary())
            for first in range(0, len(texts), 64):
                found = [document_features(t.as_buffer() or b"") for t in texts[first : first + 64]]
                scores.append(machine.scores(_rows(*map(list, zip(*found)))))
            if scores:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"]
                )

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(judge, f"doc_id {id_type}, score double")
