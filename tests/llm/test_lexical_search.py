import heapq
import math
import random
import re
from collections import Counter

import numpy as np

from gamekeep.llm import lexical_search
from gamekeep.llm.lexical_search import best_documents, rank_documents


def words(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def expected(docs, items, k=50):
    """Every document scored for every item."""
    docs = [(i, Counter(words(t))) for i, t, *_ in docs]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in words(text)}
        scores = []
        for i, c in docs:
            fill = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * fill)) for t, w in weight.items() if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(heapq.nsmallest(k, scores), 1)]
    return sorted(out)


def corpus():
    """Texts made up for the test; a third of them are copies, so many scores tie."""
    draw = random.Random(3)
    pool = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(draw.choices(pool, k=draw.choice([1, 8, 60, 300]))) for _ in range(240)]
    texts += [texts[7]] * 100 + [None, "", " ,;\n", "W1 É w1_w2", "é", "w1 " * 30000]
    draw.shuffle(texts)
    items = [" ".join(draw.choices(pool, k=k)) for k in (1, 3, 20, 40)] + [texts[0], None, "", "nowhere", "É w1-W2"]
    return list(enumerate(texts)), list(enumerate(items))


def test_ranks_match_scores_of_all_documents(spark, monkeypatch):
    docs, items = corpus()
    queries = spark.createDataFrame(items, "item_id int, text string")
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    found = rank_documents(table, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(docs, items)
    monkeypatch.setattr(lexical_search, "_SHARD_POSTINGS", 300)
    monkeypatch.setattr("gamekeep.llm.terms._BLOCK_BYTES", 100)
    assert sorted(map(tuple, rank_documents(table, queries, k=7).collect())) == expected(docs, items, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(none, items).collect() == []
    docs = spark.createDataFrame([("x", "a")], "doc_id string, text string")
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, "x")]


def test_no_new_accumulators_once_the_rest_is_too_small():
    rare = (np.array([3, 5, 8]), np.array([900, 800, 700]))
    common = (np.arange(10), np.full(10, 100))
    found, scores = best_documents([rare, common], 10, 2)
    assert found.tolist() == [3, 5] and scores.tolist() == [1000, 900]
    found, scores = best_documents([rare, common], 10, 5)
    assert found.tolist() == [3, 5, 8, 0, 1] and scores.tolist() == [1000, 900, 800, 100, 100]
