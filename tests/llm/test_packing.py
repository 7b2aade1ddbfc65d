import os
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from gamekeep.llm.packing import LevelPacker, pack_documents, pack_ids
from gamekeep.llm.tokens import encoder, tokenizer_path


def check_windows(pieces, size):
    """Offsets have no gaps; every window is full or a power of two."""
    pieces = sorted(pieces, key=lambda p: (p[0], p[1]))
    for _, window in groupby(pieces, key=lambda p: p[0]):
        at = 0
        for _, offset, length in window:
            assert offset == at
            at += length
        assert at == size or (at < size and at & (at - 1) == 0)


def test_every_id_is_packed_once():
    draw = np.random.default_rng(3)
    for size in (8, 100):
        docs = [(k, draw.integers(0, 99, n).astype("<u4").tobytes()) for k, n in enumerate(draw.integers(0, 250, 900))]
        pieces = list(pack_ids(docs, size))
        back = {k: b"" for k, _ in docs}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert p.start * 4 == len(back[p.doc_id])
            back[p.doc_id] += p.ids
        assert back == dict(docs)
        check_windows([(p.window, p.offset, len(p.ids) // 4) for p in pieces], size)


def test_level_leaves_smallest_sum_of_squares():
    draw = np.random.default_rng(5)
    packer = LevelPacker(20)
    for length in draw.integers(1, 20, 400):
        def after(level):
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + length] += level + length < 20
            return (counts**2).sum()

        levels = [h for h in range(21 - length) if h == 0 or packer.counts[h]]
        assert after(packer.level_for(int(length))) == min(map(after, levels))
        packer.place(int(length), 0)


def test_documents_with_odd_rows(spark):
    long_text = "Überlang's wort " * 9000
    texts = [None, "", "a b", "a b", long_text, "<|endoftext|> x", "x" * 5000]
    rows = [(k % 6 if k else None, t, "other") for k, t in enumerate(texts)]
    path = tokenizer_path("word_bpe_49k.json")
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start string"), path).collect()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    total = sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert sum(r.length for r in found) == total
    check_windows([(r.sequence_id, r.offset, r.length) for r in found], 4096)
    whole = b"".join(r.ids for r in sorted(found, key=lambda r: r.start) if r.doc_id == 4)
    assert whole == np.array(plain.encode(long_text, add_special_tokens=False).ids + [2], "<u4").tobytes()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, path).count() == 0


def test_pieces_encode_like_whole_texts():
    texts = [
        "It's  a  test\n\n  of\tblanks  x \x1c! !\x1fy ",
        " 's 't́ é ́a ΣΑΣ Σ. 12 345,6 --- ¼½ 漢字 かな　カナ",
        "\r\n\r\n a \x85 b <|endoftext|>  <|startoftext|>",
        "   ",
    ]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        for t in texts:
            assert encoder(path).encode(t) == np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
