"""Near-duplicate documents by MinHash with tensored tables.

Candidates come from tables whose keys join one hash from a left collection
with one from a right collection: 10 and 10 small hashes make 100 tables,
while only 40 minimum hashes are computed for each document. Texts of at
least 0.75 similarity share a table with a probability of 0.9995.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.llm.columns import pack
from gamekeep.llm.components import components, smallest_linked
from gamekeep.llm.shared_keys import attach
from gamekeep.llm.shingles import mix, shingle_set
from gamekeep.sinks.refresh import stage

SIDE = 10
MINIMA = 4 * SIDE
# Of 40 minimum hashes, documents of 0.75 similarity share 30 on average, and fewer than 16
# with a probability below one in 100,000.
LEAST_SHARED = 16
SIMILAR, OF = 75, 100
# Sets and shingles that one side of a block holds, about.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 18
# Sets with more look-alikes than this in a table are compared as clusters, not pair by pair.
MOST_PAIRS = 8

_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SEEDS[:MINIMA, None], _SEEDS[MINIMA:, None] | np.uint64(1)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set."""
    parts = [
        ((shingles[k : k + 4096] ^ _FLIPS) * _FACTORS).min(axis=1) for k in range(0, len(shingles), 4096)
    ]
    return np.min(parts, axis=0)


def _collections(minima: np.ndarray) -> np.ndarray:
    """Two minima make one hash: SIDE of the left collection, then SIDE of the right."""
    place = np.arange(2 * SIDE, dtype=np.uint64)
    return mix(mix(minima[::2] + place) + minima[1::2]).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, hashes, minima = [], [], [], []
        for text in batch.column("text").cast(pa.binary()):
            shingles = shingle_set(text.as_buffer() or b"")
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), hashes.append(None), minima.append(None)
                continue
            found = _minima(shingles)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            hashes.append(_collections(found))
            minima.append((found >> np.uint64(48)).astype(np.uint16).view(np.int16))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(hashes, pa.list_(pa.int64())),
                pa.array(minima, pa.list_(pa.int16())),
            ],
            ["id", "text_hash", "n_shingles", "node", "hashes", "minima"],
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    last, left = None, np.zeros(0, np.uint64)
    for batch in batches:
        texts_a, texts_b = (batch.column(c).cast(pa.binary()) for c in ("text_a", "text_b"))
        linked = []
        for a, text_a, text_b in zip(batch.column("a").to_pylist(), texts_a, texts_b):
            if a != last:
                last, left = a, shingle_set(text_a.as_buffer())
            right = shingle_set(text_b.as_buffer())
            both = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(OF * both >= SIMILAR * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shared_minima(a: str, b: str) -> Column:
    equal = [
        (F.get(F.col(f"{a}.minima"), F.lit(k)) == F.get(F.col(f"{b}.minima"), F.lit(k))).cast("int")
        for k in range(MINIMA)
    ]
    return sum(equal[1:], equal[0])


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that full comparison confirms."""
    with_b = pairs.select("a", "b").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    with_a = with_b.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return with_a.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a binary, b binary")


def _tables(sets: DataFrame) -> DataFrame:
    """(key, node) for each table a set can meet another in.

    A set meets others only where both of its small hashes occur in another
    set; leaving out the rest first loses no pair and most of the rows.
    """
    small = sets.select("node", F.posexplode("hashes").alias("place", "hash"))
    shared = small.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    sides = (
        small.join(shared, "hash", "left_semi")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(F.col("place") < SIDE, F.col("hash"))).alias("left"),
            F.collect_list(F.when(F.col("place") >= SIDE, F.col("hash"))).alias("right"),
        )
    )
    half = sides.select("node", "right", F.explode("left").alias("l"))
    return half.select("node", "l", F.explode("right").alias("r")).select(F.xxhash64("l", "r").alias("key"), "node")


def link_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of each row of ``docs``.

    A document's set holds its distinct runs of five words (separated by
    blanks, A-Z lower-cased), or all its words as one run if there are fewer.
    Documents are linked when the intersection of their sets is at least 75% of
    the union. Returns doc_id, text_hash, n_shingles, component_id (the
    smallest id reached through links), kept (whether that is the row's own id)
    and first (true for the first row of each group by id, then text hash).

    A null or blank text has an empty set and no links. Rows without an id take
    part and come last; groups of such rows only have a null component_id.

    Equal sets are merged first. Each set is then compared with the leader of a
    table that it shares most with, which joins most copies without forming
    their pairs. Where a table is still apart, the minima of all sets outside
    its largest group are compared with those of the whole table, whatever its
    leader is like. Look-alikes are then compared in full: pair by pair where
    they are few, else block by block within clusters of them.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    sketches = rows.mapInArrow(
        _sketch,
        f"id {id_type}, text_hash long, n_shingles long, node binary, hashes array<long>, minima array<short>",
    )
    sketches = stage(sketches, "sketches")

    # One row for each distinct set that can meet another, and the text of one of its documents.
    sets = sketches.where("node is not null").groupBy("node")
    sets = sets.agg(F.min(F.struct("id", "text_hash", "n_shingles", "minima", "hashes")).alias("s"))
    sets = sets.select("node", "s.*")
    tables = stage(_tables(sets), "tables")
    sets = stage(sets.drop("hashes").join(tables.select("node").distinct(), "node"), "sets")
    owner = sets.select("node", F.col("id").alias("set_id"), F.col("text_hash").alias("set_hash"))
    same_row = F.col("id").eqNullSafe(F.col("set_id")) & (F.col("text_hash") == F.col("set_hash"))
    texts = stage(rows.join(owner, same_row).select("node", "text"), "texts")
    traits = sets.select("node", F.struct("n_shingles", "minima").alias("traits"))

    led = stage(_led(tables, traits), "led")
    best = F.max(F.struct("shared", "leader"))["leader"]
    nearest = led.groupBy(F.col("node").alias("b")).agg(best.alias("a"))
    links = stage(_linked(nearest, texts), "linked")
    joined = components(links)
    alike = stage(_alike(tables, sets, joined), "alike")
    links = links.unionByName(_linked(alike.where("not crowded").select("a", "b").distinct(), texts))
    clusters = components(alike.where("crowded"))
    links = links.unionByName(_linked_in_blocks(sets, texts, clusters, joined))
    return _groups(sketches, components(links))


def _led(tables: DataFrame, traits: DataFrame) -> DataFrame:
    """Sets with the leaders (smallest sets) of their tables, where they look similar."""
    leaders = tables.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    led = tables.join(leaders.where("leader < last"), "key").where("leader < node")
    led = led.select("leader", "node").distinct()
    led = led.join(traits.select("node", F.col("traits").alias("y")), "node")
    led = led.join(traits.select(F.col("node").alias("leader"), F.col("traits").alias("x")), "leader")
    led = led.select("leader", "node", _shared_minima("x", "y").alias("shared"))
    return led.where(F.col("shared") >= LEAST_SHARED)


def _alike(tables: DataFrame, sets: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a table, look similar and are not joined yet.

    Where ``crowded``, the pairs only connect what looks similar, so that their
    number grows with the sets and not with their pairs.
    """
    placed = tables.withColumnRenamed("key", "cluster").join(joined, "node", "left")
    placed = placed.select("cluster", "node", F.coalesce("root", "node").alias("root"), F.lit(0).alias("n_shingles"))
    apart = placed.groupBy("cluster").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rows = stage(_blocks(stage(placed.join(apart.select("cluster"), "cluster"), "apart")), "blocks")
    # Most tables are small, so many are handed over at once.
    bunches = rows.count() // BLOCK_SETS + 1
    rows = rows.select("node", "left", F.xxhash64("root").alias("root"), F.xxhash64("cluster", "x", "y").alias("block"))
    rows = rows.join(sets.select("node", "n_shingles", "minima"), "node")
    rows = rows.withColumn("bunch", F.pmod(F.xxhash64("block"), F.lit(bunches)))
    return rows.groupBy("bunch").applyInArrow(_meet, "a binary, b binary, crowded boolean")


def _meet(bunch: pa.Table) -> pa.Table:
    """Compare the minima of every left set with those of every right one of its block."""
    block, is_left, root, size = (bunch[c].to_numpy() for c in ("block", "left", "root", "n_shingles"))
    minima = np.concatenate([c.flatten().to_numpy() for c in bunch["minima"].chunks]).reshape(-1, MINIMA)
    order = np.argsort(block, kind="stable")
    few, many = [np.zeros((2, 0), int)], [np.zeros((2, 0), int)]
    for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        left, right = rows[is_left[rows]], rows[~is_left[rows]]
        for first in range(0, len(left), 64):
            some = left[first : first + 64]
            shared = np.count_nonzero(minima[some][:, None] == minima[right][None], axis=2)
            low, high = np.minimum.outer(size[some], size[right]), np.maximum.outer(size[some], size[right])
            alike = (shared >= LEAST_SHARED) & (OF * low >= SIMILAR * high) & (root[some][:, None] != root[right])
            crowded = alike.sum(axis=1) > MOST_PAIRS
            for found, chosen in ((few, ~crowded), (many, crowded)):
                i, j = np.nonzero(alike & chosen[:, None])
                found.append(np.stack([some[i], right[j]]))
    heads = smallest_linked(len(block), *np.concatenate(many, axis=1))
    tails = np.flatnonzero(heads != np.arange(len(heads)))
    a, b = np.concatenate([*few, np.stack([heads[tails], tails])], axis=1)
    nodes = bunch["node"].to_pylist()
    pairs = [sorted((nodes[i], nodes[j])) for i, j in zip(a, b)]
    return pa.table(
        {
            "a": pa.array([p[0] for p in pairs], pa.binary()),
            "b": pa.array([p[1] for p in pairs], pa.binary()),
            "crowded": pa.array(np.arange(len(a)) >= len(a) - len(tails)),
        }
    )


def _blocks(placed: DataFrame) -> DataFrame:
    """Blocks (cluster, x, y) in which all sets that are still apart within a cluster meet.

    Each block takes, as its left side, a part of the sets that lie outside the
    cluster's largest group, and a part of all its sets as its right side. Both
    are of bounded size.
    """
    groups = placed.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    groups = groups.groupBy("cluster").agg(
        F.max(F.struct("n", "size", "root")).alias("main"),
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum("size").alias("size"),
    )

    def parts(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_SETS, size / BLOCK_SHINGLES)).cast("int")

    groups = groups.where("groups > 1").select(
        "cluster",
        F.col("main.root").alias("main"),
        parts(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("xs"),
        parts(F.col("n"), F.col("size")).alias("ys"),
    )
    apart = placed.join(groups, "cluster")
    x, y = (F.pmod(F.xxhash64("node"), c).cast("int") for c in ("xs", "ys"))
    all_x, all_y = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("xs", "ys"))
    left = apart.where("root <> main").select("cluster", "node", "root", x.alias("x"), all_y.alias("y"), F.lit(True).alias("left"))
    right = apart.select("cluster", "node", "root", all_x.alias("x"), y.alias("y"), F.lit(False).alias("left"))
    return left.unionByName(right)


def _linked_in_blocks(sets: DataFrame, texts: DataFrame, clusters: DataFrame, joined: DataFrame) -> DataFrame:
    """Links (a, b) that join what is still apart within clusters of candidates.

    Each block returns one link for each set it joins to others.
    """
    heads = clusters.select("root").distinct().select(F.col("root").alias("node"), "root")
    placed = clusters.unionByName(heads).withColumnRenamed("root", "cluster").join(sets.select("node", "n_shingles"), "node")
    placed = placed.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rows = _blocks(stage(placed, "placed")).drop("root")
    return rows.join(texts, "node").groupBy("cluster", "x", "y").applyInArrow(_link_block, "a binary, b binary")


def _link_block(block: pa.Table) -> pa.Table:
    """Compare every left set with every right one by the shingles both sides hold."""
    is_left = block["left"].to_numpy()
    nodes = block["node"].to_pylist()
    sets = [shingle_set(t.as_buffer()) for t in block["text"].cast(pa.binary())]
    sides = [np.flatnonzero(is_left), np.flatnonzero(~is_left)]
    if not all(map(len, sides)):
        return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
    held = [np.concatenate([sets[k] for k in side]) for side in sides]
    owners = [np.repeat(np.arange(len(side)), [len(sets[k]) for k in side]) for side in sides]
    common = np.intersect1d(*held)
    both = np.zeros([len(side) for side in sides], np.float32)
    for first in range(0, len(common), 4096):
        some, holds = common[first : first + 4096], []
        for side, shingles, owner in zip(sides, held, owners):
            place = np.minimum(np.searchsorted(some, shingles), len(some) - 1)
            found = some[place] == shingles
            holds.append(np.zeros((len(side), len(some)), np.float32))
            holds[-1][owner[found], place[found]] = 1
        both += holds[0] @ holds[1].T
    sizes = [np.array([len(sets[k]) for k in side]) for side in sides]
    linked = OF * both.astype(np.int64) >= SIMILAR * (sizes[0][:, None] + sizes[1][None, :] - both.astype(np.int64))
    a, b = np.nonzero(linked)
    roots = smallest_linked(len(sets), sides[0][a], sides[1][b])
    pairs = [(nodes[k], nodes[r]) for k, r in enumerate(roots) if nodes[k] != nodes[r]]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()), "b": pa.array([p[1] for p in pairs], pa.binary())})


def _groups(sketches: DataFrame, joined: DataFrame) -> DataFrame:
    """Attach the first row of each component to all its rows.

    Only sets in components of several rows are looked up; any other row is its own first.
    """
    rows = sketches.select("id", "text_hash", "n_shingles", "node")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    sets = rows.where("node is not null").groupBy("node").agg(F.min(order).alias("head"), F.count("*").alias("n"))
    sets = sets.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = sets.groupBy("root").agg(F.min("head").alias("head"), F.sum("n").alias("n")).where("n > 1").drop("n")
    heads = attach(sets.select("node", "root"), firsts, ["root"], F.xxhash64("node"), "inner").drop("root")
    rows = attach(rows, heads, ["node"], F.xxhash64("id", "text_hash"))
    rows = rows.withColumn("head", F.coalesce("head", order))
    alone = F.col("node").isNull()
    component = F.when(alone, F.col("id")).otherwise(F.col("head.id"))
    return rows.select(
        F.col("id").alias("doc_id"),
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
        (alone | (order == F.col("head"))).alias("first"),
        alone.alias("alone"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each near-duplicate group: the one with the smallest id.

    Rows equal in id and text belong to one group, so one of them stays.
    Documents without words are linked with nothing and all stay.
    """
    groups = link_near_duplicates(docs, doc_id, text).where("first")
    stay = groups.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "alone").distinct()
    rows = docs.select(pack(docs).alias("doc"), F.col(doc_id).alias("own_id"), F.xxhash64(text).alias("own_hash"))
    rows = rows.join(stay, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash")))
    copy = F.row_number().over(Window.partitionBy("own_id", "own_hash").orderBy("own_hash"))
    return rows.withColumn("copy", copy).where("alone or copy = 1").select("doc.*")
