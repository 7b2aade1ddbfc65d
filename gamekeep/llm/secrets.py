"""Find credentials in texts by their form and by how badly they tokenize.

Words of a language take few tokens for their length; random strings take
many. A long run of letters, digits and marks whose characters per token lie
below a limit is therefore reported, unless it is a digest, a UUID or an
identifier made of ordinary words.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are cut before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal; UUIDs.
_DIGEST = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})"
)
# Words of one case or capitalised, joined by marks or capitals, with a number after each at most.
_IDENTIFIER = re.compile(r"[+/_=-]*+(?:(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+)[0-9]{0,4}+[+/_=-]*+)++")
_PART = re.compile(r"[A-Za-z0-9+]+")
_WORD = re.compile(r"[A-Z]?[a-z]{1,100}|[A-Z]{1,100}")

KINDS = ("assign", "access", "hex", "random")


class Span(NamedTuple):
    """Code points ``start`` up to ``end`` of a text; ``kind`` numbers KINDS."""

    start: int
    kind: int
    end: int


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_identifier(run: str, encoding: tiktoken.Encoding, chars_per_token: float) -> bool:
    """Whether a run has the form of an identifier and its words tokenize as ordinary ones do."""
    if not _IDENTIFIER.fullmatch(run):
        return False
    words = _WORD.findall(run)
    return sum(map(len, words)) >= chars_per_token * sum(len(encoding.encode_ordinary(w)) for w in words)


def _is_random(run: str, encoding: tiktoken.Encoding, chars_per_token: float) -> bool:
    if len(run) < 20 or _DIGEST.fullmatch(run) or _is_identifier(run, encoding, chars_per_token):
        return False
    return len(run) < chars_per_token * len(encoding.encode_ordinary(run))


def _random_parts(run: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int]]:
    """The whole run if it is random, else what is random between its words and numbers.

    A key may hold marks itself, so neighbouring parts are tested together, then each alone.
    """
    if _is_random(run, encoding, chars_per_token):
        return [(0, len(run))]
    stretches: list[list[tuple[int, int]]] = [[]]
    for m in _PART.finditer(run):
        if len(m[0]) < 4 or m[0].isdigit() or _is_identifier(m[0], encoding, chars_per_token):
            stretches.append([])
        else:
            stretches[-1].append(m.span())
    found = []
    for parts in filter(None, stretches):
        whole = (parts[0][0], parts[-1][1])
        if _is_random(run[slice(*whole)], encoding, chars_per_token):
            found.append(whole)
        elif len(parts) > 1:
            found += [p for p in parts if _is_random(run[slice(*p)], encoding, chars_per_token)]
    return found


def find_secrets(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[Span]:
    """All spans of one text, by start and kind."""
    spans = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known, passed, reach = sorted(spans), 0, 0
    for m in _RUN.finditer(text):
        # What no span above covers is tested by itself, so a key beside a digest is found.
        free = []
        while passed < len(known) and known[passed].start < m.end():
            free.append((max(m.start(), reach), known[passed].start))
            reach, passed = max(reach, known[passed].end), passed + 1
        free.append((max(m.start(), reach), m.end()))
        for first, last in free:
            if last - first >= 20:
                parts = _random_parts(text[first:last], encoding, chars_per_token)
                spans += [Span(first + start, 3, first + end) for start, end in parts]
    return sorted(spans)


def scan_secrets(
    docs: DataFrame, ranks: str, chars_per_token: float = 2.2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: doc_id and spans, an array of (start, end, kind).

    ``ranks`` is the path of a tiktoken vocabulary file. Positions are code
    points, the end exclusive; spans come by start, then by kind as in KINDS:

    - assign: a name such as ``password`` with a value of 12 characters or more,
    - access: ``AKIA`` keys of 18 characters or more,
    - hex: 16 or more hexadecimal digits,
    - random: 20 or more characters with few characters per token that overlap
      none of the above and are neither a known form of digest nor an identifier;
      also where marks join them to ordinary words.

    A null or empty text has no spans. Repeated rows are scanned one by one.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    found_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks)
        for batch in batches:
            found = [
                [
                    {"start": s.start, "end": s.end, "kind": KINDS[s.kind]}
                    for s in find_secrets(body.as_py() or "", encoding, chars_per_token)
                ]
                for body in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, found_type)], ["doc_id", "spans"])

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<start: long, end: long, kind: string>>"
    )
