import random

from gamekeep.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows, min_chars, min_docs):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [
            x
            for x in lines
            if len(key(x)) < min_chars
            or len(holders[key(x)]) < min_docs
            or i == max(h for h in holders[key(x)] if h is not None)
        ]
        out.append((str(i), "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out)


def test_lines_match_plain_counting(spark):
    draw = random.Random(8)
    pool = [f"shared line {k} " + "é" * (k % 7) for k in range(12)] + ["", " ", "short", "ÉÉÉÉÉÉÉÉÉÉÉÉ", "éééééééééééé"]
    rows = []
    for k in range(60):
        lines = [draw.choice(pool) for _ in range(draw.randint(0, 9))]
        lines = [draw.choice([x, x.upper(), f"\t{x} \r"]) for x in lines] + [f"own line of number {k}"]
        rows.append((k, "\n".join(draw.sample(lines, len(lines)))))
    rows += [(None, None), (None, pool[0]), (None, rows[2][1]), (70, ""), rows[5], (5, rows[6][1])]
    rows += [(71, "\n".join([pool[1], "x"] * 20000)), (72, "\n"), (73, "\n\n" + pool[2] + "\n")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, dropped string, n_lines int")
    found = drop_shared_lines(docs, min_chars=12).collect()
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found) == expected(rows, 12, 5)
    assert drop_shared_lines(docs.limit(0)).count() == 0
