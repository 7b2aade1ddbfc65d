"""Take passages of benchmark items out of training documents.

The items' words form one suffix automaton. Every document streams through it
and is always matched with the longest passage that ends at the current word,
so a text is read once however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamekeep.llm.columns import pack, with_columns
from gamekeep.llm.suffix_automaton import SuffixAutomaton
from gamekeep.llm.terms import query_blocks, terms
from gamekeep.sinks.refresh import stage

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLACES = ["first", "last", "start", "end"]


def _joined(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, overlapping and touching ones as one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _located(spans: list[list[int]], text: str) -> list[dict[str, int]]:
    """Spans of words with their places in the text, counted in code points."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [dict(zip(_PLACES, (a, b, words[a][0], words[b - 1][1]))) for a, b in spans]


def _scan(found: DataFrame, block: list[tuple[str, list[bytes]]], window: int, text: str) -> DataFrame:
    """``found`` with the passages of one block of items added to ``hits`` and ``items``."""
    ids, sequences = [i for i, _ in block], [words for _, words in block]
    held: list[SuffixAutomaton] = []
    hit_type = pa.list_(pa.struct([(name, pa.int32()) for name in _PLACES]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            held.append(SuffixAutomaton(sequences, window))
        for batch in batches:
            docs, _, hits, items = batch.columns
            bodies = docs.field(text).cast(pa.binary())
            sizes, hits, items = [], hits.to_pylist(), items.to_pylist()
            for at, body in enumerate(bodies):
                words = terms(body.as_py())
                sizes.append(len(words))
                spans, owners = held[0].find(words)
                if spans:
                    spans = _joined(spans + [[h["first"], h["last"]] for h in hits[at]])
                    hits[at] = _located(spans, body.as_py().decode())
                    items[at] += [ids[n] for n in owners]
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array(sizes, pa.int64()), pa.array(hits, hit_type), pa.array(items, pa.list_(pa.string()))],
                ["doc", "n_words", "hits", "items"],
            )

    return found.mapInArrow(scan, found.schema)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    most_hit: float = 0.5,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` without the passages that they share with ``items``.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item; case of A-Z, punctuation and blanks don't matter. Its words
    are cut from the text, with the marks between them. Of a document with more
    than ``most_hit`` of its words in passages little of use remains: ``kept``
    is false for it.

    Adds n_words, n_hit (words inside passages), items (ids of the items found,
    as sorted distinct text) and kept; columns of these names are replaced. A
    null text stays null and has no words. An item without words is never
    found, one without an id is cut out but not listed. Documents are read once
    for every 16 MB of items, and nothing is shuffled.
    """
    doc = pack(docs).alias("doc")
    hits = "array<struct<first int, last int, start int, end int>>"
    schema = StructType.fromDDL(f"n_words long, hits {hits}, items array<string>")
    none = [F.lit(0).cast("long").alias("n_words")]
    none += [F.array().cast(schema[name].dataType).alias(name) for name in ("hits", "items")]
    found = docs.select(doc, *none)
    listed = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("words"))
    n_blocks = 0
    for block in query_blocks(listed, "id", "words"):
        found = _scan(stage(found, "scanned") if n_blocks else found, block, window, text)
        n_blocks += 1
    if not n_blocks:
        found = _scan(found, [], window, text)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    body = F.col("doc")[text]
    before = F.concat(F.array(F.lit(0)), F.col("hits.end"))
    after = F.concat(F.col("hits.start"), F.array(F.char_length(body)))
    pieces = F.transform(
        F.arrays_zip(before.alias("a"), after.alias("b")), lambda s: F.substring(body, s["a"] + 1, s["b"] - s["a"])
    )
    return with_columns(
        found,
        "doc",
        **{
            text: F.when(F.size("hits") > 0, F.array_join(pieces, "")).otherwise(body),
            "n_words": F.col("n_words"),
            "n_hit": n_hit,
            "items": F.array_sort(F.array_distinct(F.array_compact("items"))),
            "kept": n_hit <= most_hit * F.col("n_words"),
        },
    )
