"""Pack documents into training windows with the sum-of-squares rule.

Windows are grouped by fill level in an array that counts the partly filled
windows at each level. A piece goes where the sum of the squared counts ends
smallest: levels that many windows share are used up, rare ones are not added
to, and the levels stay mixed enough to fit what comes next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.llm.tokens import encoder

ID_BYTES = 4
_OPEN_WINDOWS = 1024
_BATCH_BYTES = 8 << 20


class Piece(NamedTuple):
    """Consecutive ids of one document and the place they take in a window."""

    doc_id: Any
    start: int
    ids: bytes
    doc_tokens: int
    window: int
    offset: int


class LevelPacker:
    """Places lengths below ``size`` into windows; ``counts[h]`` windows are filled up to ``h``."""

    def __init__(self, size: int):
        self.size = size
        self.clear()

    def clear(self) -> None:
        self.counts = np.zeros(self.size + 1, np.int64)
        self.windows: dict[int, list[int]] = {}

    def level_for(self, length: int) -> int:
        """The level to place a piece at; 0 stands for a new window.

        Moving a window from h to h + length adds 2 * (counts[h + length] -
        counts[h]) + 2 to the sum of squares; a new window and one that becomes
        full change one count only. Ties go to the fullest window.
        """
        before, after = self.counts[: self.size + 1 - length], self.counts[length:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = 1 - 2 * before[-1]
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, length: int, new_window: int) -> tuple[int, int]:
        """The window and offset for a piece; ``new_window`` is used if none is to be filled up."""
        level = self.level_for(length)
        window = new_window
        if level:
            self.counts[level] -= 1
            window = self.windows[level].pop()
        if level + length < self.size:
            self.counts[level + length] += 1
            self.windows.setdefault(level + length, []).append(window)
        return window, level


def _powers(length: int) -> list[int]:
    """``length`` as a sum of falling powers of two."""
    return [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]


def _cut_anew(pieces: list[Piece], size: int, window: int) -> Iterator[Piece]:
    """Lay pieces end to end over full windows, the rest over windows of power-of-two sizes."""
    total = sum(len(p.ids) for p in pieces) // ID_BYTES
    rooms = iter([size] * (total // size) + _powers(total % size))
    room, offset = next(rooms, 0), 0
    for piece in pieces:
        done, length = 0, len(piece.ids) // ID_BYTES
        while done < length:
            part = min(length - done, room - offset)
            ids = piece.ids[done * ID_BYTES : (done + part) * ID_BYTES]
            yield Piece(piece.doc_id, piece.start + done, ids, piece.doc_tokens, window, offset)
            done, offset = done + part, offset + part
            if offset == room:
                window, room, offset = window + 1, next(rooms, 0), 0


def pack_ids(docs: Iterable[tuple[Any, bytes]], size: int) -> Iterator[Piece]:
    """Pieces that hold every id of ``docs`` (id, its token ids) exactly once.

    A document first fills whole windows of its own; the sum-of-squares rule
    places what remains. The pieces of a partly filled window are held until
    it is full. At the end, and whenever ``_OPEN_WINDOWS`` are open, the held
    pieces are cut anew so that they fill one another's windows. The last ids
    go to windows whose sizes are powers of two, which need no padding.
    """
    packer, held, next_window = LevelPacker(size), {}, 0
    for doc_id, ids in docs:
        total, start = len(ids) // ID_BYTES, 0
        while total - start >= size:
            yield Piece(doc_id, start, ids[start * ID_BYTES : (start + size) * ID_BYTES], total, next_window, 0)
            start, next_window = start + size, next_window + 1
        if start == total:
            continue
        window, offset = packer.place(total - start, next_window)
        next_window += window == next_window
        held.setdefault(window, []).append(Piece(doc_id, start, ids[start * ID_BYTES :], total, window, offset))
        if offset + total - start == size:
            yield from held.pop(window)
        if len(held) >= _OPEN_WINDOWS:
            left = [p for pieces in held.values() for p in pieces]
            yield from _cut_anew(left, size, next_window)
            next_window += len(held)
            held.clear()
            packer.clear()
    yield from _cut_anew([p for pieces in held.values() for p in pieces], size, next_window)


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of all documents, packed into windows of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizers file; every document ends with
    ``end_id``, so a null or empty text is that id alone. Returns one row for
    each piece: doc_id, start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens (ids of the document),
    sequence_id and offset (its place there, without gaps).

    Each partition is packed on its own, in the order of its rows: nothing is
    shuffled, and a task that is run again packs alike. All windows are full
    but for a few at the end of each partition, whose sizes are powers of two.
    Rows that share an id are packed as separate documents.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer).encode, TaskContext.get().partitionId() << 33
        kinds: list[pa.DataType] = []

        def encoded() -> Iterator[tuple[Any, bytes]]:
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type]
                for key, body in zip(batch.column(0), batch.column(1)):
                    yield key.as_py(), encode(body.as_py() or "") + end

        def as_batch(pieces: list[Piece]) -> pa.RecordBatch:
            keys, starts, ids, totals, windows, offsets = zip(*pieces)
            longs = [
                pa.array(x, pa.int64())
                for x in (starts, [len(x) // ID_BYTES for x in ids], totals, [first + w for w in windows], offsets)
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kinds[0]), *longs, pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        pieces, held_bytes = [], 0
        for piece in pack_ids(encoded(), size):
            pieces.append(piece)
            held_bytes += len(piece.ids) + 200
            if held_bytes >= _BATCH_BYTES:
                yield as_batch(pieces)
                pieces, held_bytes = [], 0
        if pieces:
            yield as_batch(pieces)

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        pack_partition,
        f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
