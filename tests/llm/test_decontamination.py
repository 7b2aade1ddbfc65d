import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gamekeep.llm.decontamination import decontaminate
from gamekeep.llm.suffix_automaton import SuffixAutomaton

few_words = st.lists(st.sampled_from("abcd"), max_size=12)


def covered(sequences, words, window):
    """Places of ``words`` inside passages, and the sequences found, from all runs of words."""
    places, owners = set(), set()
    for number, sequence in enumerate(sequences):
        size = min(window, len(sequence))
        passages = {tuple(sequence[k : k + size]) for k in range(len(sequence) - size + 1)}
        for k in range(len(words) - size + 1):
            if size and tuple(words[k : k + size]) in passages:
                places.update(range(k, k + size))
                owners.add(number)
    return places, owners


@settings(max_examples=500, deadline=None)
@given(st.lists(few_words, max_size=4), few_words, st.integers(1, 5))
def test_automaton_finds_all_passages(sequences, words, window):
    automaton = SuffixAutomaton(sequences, window)
    spans, owners = automaton.find(words)
    places = {k for start, end in spans for k in range(start, end)}
    assert (places, owners) == covered(sequences, words, window)
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


def test_passages_are_cut_from_texts(spark):
    item = "One, two THREE four five six seven eight nine ten eleven twelve"
    items = [(7, item), (10, "Short\nitem"), (8, None), (9, " ."), (None, "no number"), (7, "same number")]
    lead = "a b c d e f g h i j k l m "
    rows = [
        (1, lead + "(one two three four five six seven eight nine ten) end.", "x"),
        (2, lead + "one two three four five six seven eight nine", "x"),
        (3, "É é 'two three four five six seven eight nine ten eleven twelve!'", "x"),
        (4, lead + "SHORT item, then short-item; no number, same number", "x"),
        (5, None, "x"),
        (6, "", None),
        (None, lead, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    found = decontaminate(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "n_hit", "items", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            (1, lead + "() end.", 24, 10, ["7"], True),
            (2, rows[1][1], 22, 0, [], True),
            (3, "É é '!'", 13, 11, ["7"], False),
            (4, lead + ", then ", 22, 8, ["10", "7"], True),
            (5, None, 0, 0, [], True),
            (6, "", 0, 0, [], True),
            (None, lead, 13, 0, [], True),
        ],
        key=str,
    )


def test_items_in_blocks_and_empty_tables(spark, monkeypatch):
    draw = random.Random(2)
    items = [(k, " ".join(draw.choices("abc", k=draw.choice([2, 4, 15])))) for k in range(12)]
    docs = [(k, " ".join(draw.choices("abcdef", k=k))) for k in range(200)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    queries = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, decontaminate(table, queries, 4).collect()))
    for doc, (_, text, n_words, n_hit, found, _) in zip(docs, whole):
        places, owners = covered([t.split() for _, t in items], doc[1].split(), 4)
        assert (n_words, n_hit, found) == (doc[0], len(places), sorted(str(o) for o in owners))
        assert text.split() == [w for k, w in enumerate(doc[1].split()) if k not in places]
    monkeypatch.setattr("gamekeep.llm.terms._BLOCK_BYTES", 30)
    assert sorted(map(tuple, decontaminate(table, queries, 4).collect())) == whole
    assert decontaminate(table.limit(0), queries).collect() == []
    assert [r.n_hit for r in decontaminate(table, queries.limit(0)).collect()] == [0] * 200
