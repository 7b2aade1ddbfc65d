"""Token files that store ids as compressed byte planes.

A file holds blocks of a fixed number of ids. Within a block the first bytes
of all ids stand together, then the second bytes, and so on; the high planes
are nearly constant and compress to almost nothing. Each plane is a zstandard
frame of its own. An index at the end tells where each block lies and which
documents the file holds, so a reader can fetch any range of ids.

Layout: ``MAGIC``; planes of all blocks; index (zstandard JSON lines); length
of the index as 8 bytes; ``MAGIC``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.llm.tokens import encoder

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
ID_BYTES = 4
LEVEL = 3


class PlaneWriter:
    """Appends documents' ids to a binary stream, block by block."""

    def __init__(self, out: BinaryIO):
        self.out, self.pending = out, bytearray()
        self.blocks: list[list[int]] = []
        self.docs: list[tuple[Any, int]] = []
        self.at = len(MAGIC)
        out.write(MAGIC)

    def add(self, doc_id: Any, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // ID_BYTES))
        self.pending += ids
        full = len(self.pending) - len(self.pending) % (BLOCK_IDS * ID_BYTES)
        for start in range(0, full, BLOCK_IDS * ID_BYTES):
            self._block(self.pending[start : start + BLOCK_IDS * ID_BYTES])
        del self.pending[:full]

    def _block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES).T
        frames = [zstandard.ZstdCompressor(level=LEVEL).compress(p.tobytes()) for p in planes]
        self.blocks.append([self.at, len(ids) // ID_BYTES, *map(len, frames)])
        for frame in frames:
            self.out.write(frame)
            self.at += len(frame)

    def close(self) -> None:
        if self.pending:
            self._block(self.pending)
        index = zstandard.ZstdCompressor(level=LEVEL).compress(
            json.dumps({"blocks": self.blocks, "docs": self.docs}).encode()
        )
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


class PlaneReader:
    """Reads ids back from a seekable binary stream."""

    def __init__(self, source: BinaryIO, size: int):
        self.source = source
        tail = len(MAGIC) + 8
        source.seek(size - tail)
        end = source.read(tail)
        if end[8:] != MAGIC:
            raise ValueError("not a token plane file, or an incomplete one")
        length = int.from_bytes(end[:8], "little")
        source.seek(size - tail - length)
        index = json.loads(zstandard.ZstdDecompressor().decompress(source.read(length)))
        self.blocks: list[list[int]] = index["blocks"]
        self.docs: list[list[Any]] = index["docs"]

    def block(self, number: int) -> bytes:
        """The ids of one block, little-endian unsigned 32-bit."""
        at, _, *sizes = self.blocks[number]
        self.source.seek(at)
        planes = [
            np.frombuffer(zstandard.ZstdDecompressor().decompress(self.source.read(n)), np.uint8) for n in sizes
        ]
        return np.stack(planes, axis=1).tobytes()

    def documents(self) -> Iterator[tuple[Any, int, bytes]]:
        """Each document's id, first position in the file and ids, in file order."""
        rest, number, start = bytearray(), 0, 0
        for doc_id, n in self.docs:
            while len(rest) < n * ID_BYTES:
                rest += self.block(number)
                number += 1
            yield doc_id, start, bytes(rest[: n * ID_BYTES])
            del rest[: n * ID_BYTES]
            start += n


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder; local paths may lack the scheme or its slashes."""
    local = re.sub("^file:/*(?=/)", "", folder)
    return fs.FileSystem.from_uri(local if ":" in local else f"file://{local}")


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all documents in ascending order of their ids; return the files.

    ``folder`` is a new folder on storage that all executors share, as a path
    or URI. Documents are dealt out by ranges of their id, rows without one
    first, and rows of equal id by a hash of their text. Each task encodes and
    writes one range: to a name of its own, then renamed, so a lost or repeated
    task leaves no half-written file behind. A null text is an empty one;
    every document ends with ``end_id``.

    Returns one row for each file: file, name, n_docs, n_tokens, start (tokens
    in all files before it). This list is kept in ``folder``/index.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = stream = None
        task = TaskContext.get()
        number, attempt = task.partitionId(), task.taskAttemptId()
        store, root = _filesystem(folder)
        name = f"ids-{number:06d}.planes"
        for batch in batches:
            if writer is None and batch.num_rows:
                encode = encoder(tokenizer).encode
                store.create_dir(root, recursive=True)
                stream = store.open_output_stream(f"{root}/{name}.{attempt}")
                writer = PlaneWriter(stream)
            for key, body in zip(batch.column(0), batch.column(1)):
                writer.add(key.as_py(), encode(body.as_py() or "") + end)
        if writer is not None:
            writer.close()
            stream.close()
            store.move(f"{root}/{name}.{attempt}", f"{root}/{name}")
            n_tokens = sum(n for _, n in writer.docs)
            yield pa.RecordBatch.from_pylist(
                [{"file": number, "name": name, "n_docs": len(writer.docs), "n_tokens": n_tokens}]
            )

    files = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write_range, "file long, name string, n_docs long, n_tokens long")
    )
    files.write.parquet(f"{folder}/index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.sparkSession.read.parquet(f"{folder}/index")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Documents of token files: doc_id, start (tokens before it in all files), ids (binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path, found, held = f"{root}/{row['name']}", [], 0
                with store.open_input_file(path) as source:
                    for doc_id, start, ids in PlaneReader(source, source.size()).documents():
                        found.append((doc_id, row["start"] + start, ids))
                        held += len(ids) + 100
                        if held > 8 << 20:
                            yield _as_batch(found)
                            found, held = [], 0
                if found:
                    yield _as_batch(found)

    def _as_batch(found: list[tuple[Any, int, bytes]]) -> pa.RecordBatch:
        keys, starts, ids = zip(*found)
        kind = pa.string() if id_type == "string" else pa.int64()
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, kind), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "start", "ids"],
        )

    one_each = files.select("name", "start").repartition(max(1, files.count()))
    return one_each.mapInArrow(read, f"doc_id {id_type}, start long, ids binary")
