import heapq
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamekeep.llm import hard_negatives
from gamekeep.llm.hard_negatives import mine_hard_negatives
from gamekeep.llm.strassen import multiply

SCHEMA = "vec_id long, label int, embedding array<float>, tile string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (16, 64, 40), (70, 33, 129), (0, 5, 3), (64, 64, 64), (200, 100, 300)])
def test_product_is_exact(shape):
    m, d, n = shape
    draw = np.random.default_rng(m)
    a, b = draw.integers(-(2**28), 2**28, (m, d)), draw.integers(-(2**28), 2**28, (d, n))
    assert (multiply(a, b) == a @ b).all()


def expected(rows, step):
    rows = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, _ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, label, v in rows:
        if anchor % step:
            continue
        scores = [(-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows]
        positives = heapq.nsmallest(5, [s for s in scores if s[2] == label and s[1] != anchor])
        for high, positive, _ in positives:
            near = [s for s in scores if s[2] != label and -30 * high <= -100 * s[0] <= -90 * high]
            for rank, (score, i, _) in enumerate(heapq.nsmallest(10, near), 1):
                out.append((anchor, positive, rank, i, -high, -score))
    return sorted(out)


def vectors():
    """Clustered vectors made up for the test, with copies that tie and unusable rows."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 12))
    rows = []
    for i in range(300):
        v = centres[i % 4] + draw.normal(size=12) * 0.6
        rows.append((i, int(draw.integers(4)), (v / np.linalg.norm(v)).astype(np.float32).tolist(), "t"))
    rows += [(300 + i, i % 3, rows[10][2], "t") for i in range(60)]
    odd = [None, [], [1.0, None], [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [0.5, 0.5]]
    rows += [(400 + i, 1, v, None) for i, v in enumerate(odd)]
    return rows + [(500, None, rows[0][2], "t"), (None, 1, rows[0][2], "t"), (510, 9, rows[0][2], "t")]


@pytest.mark.parametrize("tile_rows", [4096, 50])
def test_matches_all_scores(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows)
    rows = vectors()
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = vectors()[:40]
    found = mine_hard_negatives(spark.createDataFrame(rows + rows[::3], SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
