import re
from collections import defaultdict

from gamekeep.llm.quality_ledger import RULES, ablation, passes, policy_mask, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None,
    "",
    " \n\t\n ",
    "a b c d e f g h a b c d e f g h",
    "a b c d e f g h i a b c d e f g h",
    "x " * 40,
    "la " * 30000,
    "a line\n\na line \na line\n\nA line\na line",
    "#*$ %& a|b <> " * 10,
    " ".join(f"w{k % 11}{k // 40}" for k in range(200)),
    " ".join(f"word{k}" for k in range(40)) + "\nÜber 漢字   \x1c",
    "verylongwordwithoutblanks " * 3 + " ".join("verylongwords" + "x" * k for k in range(30)),
]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    places = defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k : k + 8])].append(k)
    repeated = {k + i for at in places.values() if len(at) > 1 for k in at for i in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measurements_match_plain_counting(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(1, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    for r in rule_ledger(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
        assert bool(r.failed & 1) == (r.n_words < 20)
        assert bool(r.failed & 2) == (100 * r.n_repeat_words > 30 * r.n_words)
        assert r.lines == "x"
    assert rule_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation(spark):
    masks = [0, 1, 1, 3, 2, 4, 12, 8, 16]
    ledger = spark.createDataFrame([(m,) for m in masks], "failed long")
    assert ledger.where(passes("base")).count() == sum(m & policy_mask("base") == 0 for m in masks)
    found = {r.rule: (r.n_failed, r.n_only_this) for r in ablation(ledger, "strict").collect()}
    assert found == {r.name: (sum(m >> r.bit & 1 for m in masks), masks.count(1 << r.bit)) for r in RULES}
