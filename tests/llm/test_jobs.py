"""The ready-to-run jobs over a small folder of made-up tables, against plain Python."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gamekeep.llm import jobs
from gamekeep.llm.tokens import tokenizer_path
from gamekeep.session import scratch_path
from test_decontamination import covered
from test_lexical_search import expected as ranked
from test_lexical_search import words as terms


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    pool = [f"word{k}" for k in range(300)]
    shared = "This line of more than forty characters stands in many texts "
    texts = []
    for k in range(60):
        lines = [" ".join(draw.choices(pool, k=draw.choice([3, 12, 40]))) for _ in range(draw.choice([1, 4, 9]))]
        lines.insert(draw.randrange(len(lines) + 1), shared.upper() if k % 2 else shared)
        texts.append("\n".join(lines))
    # A credential made up for the test, copies, and texts with nothing in them.
    return texts + ["password = abcdefghijkl AKIA0123456789ABCD", texts[3], texts[3] + " end", None, "", "x " * 90]


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = scratch_path(spark, "jobs")
    docs = [(k, t, "en", f"s{k % 4}" if k % 5 else None) for k, t in enumerate(texts)]
    items = [(3, " ".join(blank_words(texts[0])[-14:])), (20, "AKIA0123456789ABCD"), (5, None)]
    urls = {
        "https://Sub.Example.org/es/a?x": ("sub.example.org", "/es/a", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/x#y": ("a.com", "/fr/x", "com/fr/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.net/de/": ("a.net", "/de/", None, None),
        "a.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    for name, rows, columns in (
        ("documents", docs, "doc_id long, text string, lang string, source string"),
        ("benchmark", items, "item_id long, text string"),
        ("pages", list(enumerate(urls)), "page_id long, url string"),
    ):
        spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path, list(urls.values()), items


def test_pages(spark, folder):
    path, wanted, _ = folder
    for row in jobs.judge_pages(spark, path).collect():
        host, place, rule, verdict = wanted[row.page_id]
        assert (row.host, row.path, row.rule) == (host, place, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_token_ids(spark, folder, texts):
    path, _, _ = folder

    def ids(name, end):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        tokenizer.encode_special_tokens = True
        return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in texts]

    start = 0
    for row, wanted in zip(jobs.write_token_ids(spark, path).orderBy("doc_id").collect(), ids("byte_bpe_50k.json", 0)):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(wanted), zlib.crc32(wanted.tobytes()))
        start += len(wanted)
    wanted, seen, windows = ids("word_bpe_49k.json", 2), defaultdict(int), defaultdict(list)
    for row in jobs.pack_corpus(spark, path).orderBy("doc_id", "start").collect():
        part = wanted[row.doc_id][row.start : row.start + row.length]
        assert (row.start, row.doc_tokens) == (seen[row.doc_id], len(wanted[row.doc_id]))
        assert row.ids_crc32 == zlib.crc32(part.tobytes())
        seen[row.doc_id] += row.length
        windows[row.sequence_id].append((row.offset, row.length))
    assert seen == {k: len(w) for k, w in enumerate(wanted)}
    for places in windows.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096


def test_quality_and_mixing(spark, folder, texts):
    path, _, _ = folder
    for row in jobs.judge_quality(spark, path).collect():
        found, lines = blank_words(texts[row.doc_id]), (texts[row.doc_id] or "").split("\n")
        held = defaultdict(list)
        for k in range(len(found) - 7):
            held[tuple(found[k : k + 8])].append(k)
        repeated = {k + j for places in held.values() if len(places) > 1 for k in places for j in range(8)}
        worded = [line for line in lines if blank_words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[row.doc_id] or ""))
        assert row.n_dup_lines == len(worded) - len(set(worded))
        assert row.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert not (row.base_failed and row.kept)
    rows = jobs.mix_sources(spark, path).collect()
    assert all(r["size"] == len(blank_words(texts[r.doc_id])) for r in rows)
    assert all(r.taken % max(r["size"], 1) == 0 and r.taken <= 2 * r["size"] for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_shared_lines(spark, folder, texts):
    path, _, _ = folder
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[lower(line.strip(" \t\n\v\f\r"))].add(k)
    for row in jobs.drop_common_lines(spark, path).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        keys = [lower(line.strip(" \t\n\v\f\r")) for line in lines]
        common = [len(k) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != row.doc_id for k in keys]
        kept = "\n".join(line for line, c in zip(lines, common) if not c)
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines), sum(common), sha(kept))


def test_secrets(spark, folder):
    path, _, _ = folder
    rows = {r.doc_id: r for r in jobs.find_secrets(spark, path).collect()}
    assert (rows[60].n_assign, rows[60].n_access, rows[60].n_hex) == (1, 1, 0)
    assert rows[60].base_sha256 == sha("assign:0:23,access:24:42") and rows[60].spans.startswith("assign:0:23,access")
    assert rows[63].base_sha256 == rows[64].base_sha256 == sha("")


def test_benchmark_jobs(spark, folder, texts):
    path, _, items = folder
    assert sorted(map(tuple, jobs.rank_for_benchmark(spark, path).collect())) == ranked(list(enumerate(texts)), items)
    passages = [terms(text) for _, text in items]
    for row in jobs.find_contamination(spark, path).collect():
        found = terms(texts[row.doc_id])
        places, owners = covered(passages, found, 10)
        listed = sorted(str(items[k][0]) for k in owners)
        assert (row.n_words, row.n_hit, row.n_items) == (len(found), len(places), len(listed))
        assert row.items_sha256 == sha(",".join(listed)) and row.contaminated == bool(places)
