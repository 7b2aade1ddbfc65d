import random

import numpy as np
import pytest

from gamekeep.llm.factor_machine import FactorMachine, _rows, document_features, score, train


def texts(n, seed):
    """Prose and junk made up for the test; junk repeats words or wears symbols."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(2000)]
    rows = []
    for k in range(n):
        body = draw.choices(words, k=draw.randint(20, 120))
        if k % 4 == 0:
            body = body[:3] * 25 if k % 8 else [w + "%%%" for w in body]
        rows.append((k, " ".join(body), int(k % 4 > 0)))
    return rows


def test_sum_of_squares_equals_all_pairs():
    machine = FactorMachine()
    features, values = document_features(b"some words and some More words 12!")
    weight, factors = machine.table[features, 0], machine.table[features, 1:]
    raw = (weight * values).sum() + sum(
        factors[a] @ factors[b] * values[a] * values[b] for a in range(len(values)) for b in range(a)
    )
    assert machine.scores(_rows([features], [values]))[0] == pytest.approx(1 / (1 + np.exp(-raw)))


def test_held_out_accuracy(spark):
    rows = texts(1200, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = [(k, y) for k, _, y in rows if k % 5] + [(None, 1), (2, None), (3, 0), (7, 9), (10**9, 1)]
    machine = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r.score for r in score(docs, machine).collect()}
    right = [(found[k] >= 0.3) == bool(y) for k, _, y in rows if k % 5 == 0]
    assert np.mean(right) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "x " * 90000), (2, " ")], "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    found = score(docs, train(docs, no_labels)).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert score(docs.limit(0), FactorMachine()).count() == 0
