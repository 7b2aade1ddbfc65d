import random
import re

import pytest
from pyspark.sql import functions as F

from gamekeep.llm import minhash_links
from gamekeep.llm.components import components
from gamekeep.llm.minhash_links import drop_near_duplicates, link_near_duplicates


def runs_of_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Set size and smallest connected id of each row, from all pairs."""
    sets = [runs_of_words(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    ids = {}
    for k, (i, _) in enumerate(rows):
        ids.setdefault(find(k), []).append(i)
    return sorted(
        (str(i), len(sets[k]), str(min((x for x in ids[find(k)] if x is not None), default=None)))
        for k, (i, _) in enumerate(rows)
    )


def corpus():
    """Texts made up for the test: originals with copies that drift away from them."""
    draw = random.Random(11)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(25):
        text = [draw.choice(words) for _ in range(draw.choice([3, 9, 60, 200]))]
        for _ in range(draw.choice([1, 2, 12])):
            rows.append(" ".join(text))
            for _ in range(len(text) // 60):
                text[draw.randrange(len(text))] = draw.choice(words)
    rows += [None, "", " \n ", "One two", "one\ttwo", "É b", "é b", "x " * 30000, rows[0], rows[0]]
    draw.shuffle(rows)
    rows = list(enumerate(rows))
    return rows + [(None, rows[3][1]), (None, "only here, without an id"), (5, rows[5][1]), (6, "one id, two texts")]


def test_groups_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, node string")
    groups = link_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in groups) == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in groups)


@pytest.mark.parametrize("block", [1024, 50])
def test_copies_meet_in_tables_led_by_strangers(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_links, "BLOCK_SETS", block)
    # All sets share one table, so nearly all of them are unlike its leader.
    monkeypatch.setattr(minhash_links, "_tables", lambda sets: sets.select(F.lit(1).cast("long").alias("key"), "node"))
    rows = corpus()
    groups = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in groups) == expected(rows)


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, copy string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    sets = [runs_of_words(r.text) for r in left.collect()]
    groups = {c for i, n, c in expected(rows) if n and c != "None"}
    assert len([s for s in sets if s]) == len(groups) + 1
    assert len([s for s in sets if not s]) == 3
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(500, 499), (7, 7), (499, 500)]
    links += [(300, 310), (305, 310), (305, 320), (301, 320)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)} | {500: 499}
    assert found == wanted | {301: 300, 305: 300, 310: 300, 320: 300}
