import random

import pytest

from gamekeep.llm.mixing import source_targets, with_copies


def expected(sizes, weights=(5, 2, 1), share=1.5, cap=2.0):
    """Hand out the total by weight again and again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        level = (left - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        above = [s for s in free if level * weight[s] > cap * sizes[s]]
        if not above:
            return {s: capped.get(s, level * weight[s]) for s in names}
        capped |= {s: cap * sizes[s] for s in above}


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {f"s{k}": draw.choice([0, 3, 50, 1000, 40000]) for k in range(draw.randint(1, 12))} | {None: 70, "É": 9}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(expected(sizes))


def test_copies_come_near_the_targets(spark):
    draw = random.Random(3)
    rows = [(k, "w " * draw.randint(0, 90), draw.choice(["hot"] * 5 + ["a", "b", None]), "x") for k in range(4000)]
    rows += [(None, None, "a", "x"), (1, "w w", "a", "x"), (1, "w w", "a", "x"), (4000, "w " * 50000, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, chance string")
    found = with_copies(docs).collect()
    assert len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, with_copies(docs.repartition(5)).collect()))
    for name in ("hot", "a", "b", None):
        own = [r for r in found if r.source == name]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert all(0 <= r.copies <= 2 for r in own)
    assert all(r.copies in (1, 2) for r in found if r.source == "one")


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, " ", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert [(r["size"], r.target, r.copies) for r in with_copies(docs).collect()] == [(0, 0.0, 0)] * 2
    assert with_copies(docs.limit(0)).count() == 0
