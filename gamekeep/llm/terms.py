"""Terms of whole texts, and query sets read in blocks of bounded size.

A term is a longest run of ASCII letters, digits and characters beyond ASCII;
A-Z count as a-z and nothing else is folded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEPT = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_TABLE = bytes(b if b in _KEPT else 32 for b in range(256)).lower()
_BLOCK_BYTES = 16 << 20


def terms(utf8: bytes | None) -> list[bytes]:
    """All terms in order; none for null."""
    return utf8.translate(_TABLE).split() if utf8 else []


def query_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[Any, list[bytes]]]]:
    """(id, terms) of every item in lists that hold at most 16 MB of text, or one item.

    Every task works with one such list at a time, so its memory is bounded
    whatever the number of items. The driver holds one block, too.
    """
    block, held = [], 0
    for key, body in items.select(F.col(item_id), F.col(text).cast("binary")).toLocalIterator():
        size = len(body or b"")
        if block and held + size > _BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((key, terms(body)))
        held += size
    if block:
        yield block
