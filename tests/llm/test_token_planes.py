import io

import numpy as np
import pytest
from tokenizers import Tokenizer

from gamekeep.llm import token_planes
from gamekeep.llm.token_planes import PlaneReader, PlaneWriter, read_token_files, write_token_files
from gamekeep.llm.tokens import tokenizer_path
from gamekeep.session import scratch_path


def test_file_round_trip(monkeypatch):
    monkeypatch.setattr(token_planes, "BLOCK_IDS", 64)
    draw = np.random.default_rng(1)
    docs = [(k, draw.integers(0, 2**32, n, np.uint32).tobytes()) for k, n in enumerate([0, 1, 63, 64, 65, 500, 0])]
    out = io.BytesIO()
    writer = PlaneWriter(out)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    reader = PlaneReader(out, len(out.getvalue()))
    assert [(d, ids) for d, _, ids in reader.documents()] == docs
    assert reader.block(1) == b"".join(ids for _, ids in docs)[256:512]
    with pytest.raises(ValueError):
        PlaneReader(out, len(out.getvalue()) - 3)


def test_documents_come_back_in_order(spark):
    texts = ["two words", None, "", "Ünï code\n" * 4000, "two words", "<|endoftext|>"]
    rows = [(9 - k if k < 5 else None, t, 0) for k, t in enumerate(texts)] + [(9, "same id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path, folder = tokenizer_path("byte_bpe_50k.json"), scratch_path(spark, "token-files")
    found = read_token_files(write_token_files(docs, path, folder), folder).collect()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    wanted = [(i, np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for i, t, _ in rows]
    found.sort(key=lambda r: r.start)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(i), x) for i, x in wanted)
    assert [r.doc_id for r in found] == [None, 5, 6, 7, 8, 9, 9]
    assert [r.start for r in found] == [0, *np.cumsum([len(r.ids) // 4 for r in found])[:-1]]


def test_empty_table(spark):
    folder = scratch_path(spark, "token-files")
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), folder)
    assert read_token_files(files, folder).count() == 0
