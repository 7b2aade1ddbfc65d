"""Exact near-duplicate search over embeddings with cover trees.

Vectors are scaled to length one, so a cosine of at least c means a distance
of at most sqrt(2 - 2c). A cover tree halves its nodes' radius at each level
below. Two trees are walked together: a pair of nodes is dropped when their
covering radii show that no vectors below can be close enough, and linked as a
whole when they show that all must be.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.llm.components import components, smallest_linked
from gamekeep.llm.shared_keys import attach
from gamekeep.sinks.refresh import stage

TILE_ROWS = 4096
MOST_CELLS = 1024
_AT_ONCE = 512
_SLACK = 1e-6  # distances near 0 are known to this precision


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the number of a centre within ``radius``; centres lie further apart."""
    owner = np.full(len(points), -1)
    left, centres = np.arange(len(points)), 0
    while len(left):
        some = left[:_AT_ONCE]
        near = _distances(points[some], points[some]) <= radius
        free, chosen = np.ones(len(some), bool), []
        for k in range(len(some)):
            if free[k]:
                chosen.append(k)
                free &= ~near[k]
        chosen = some[chosen]
        for k in range(0, len(left), _AT_ONCE):
            block = left[k : k + _AT_ONCE]
            gap = _distances(points[block], points[chosen])
            best = gap.argmin(axis=1)
            close = (gap[np.arange(len(block)), best] <= radius) | np.isin(block, chosen)
            owner[block[close]] = centres + best[close]
        centres += len(chosen)
        left = left[owner[left] < 0]
    return owner


def _equal(points: np.ndarray) -> np.ndarray:
    """For each point the number of its group of equal points, in order of appearance."""
    if (points == points[0]).all():
        return np.zeros(len(points), int)
    _, first, group = np.unique(points, axis=0, return_index=True, return_inverse=True)
    return np.argsort(np.argsort(first))[group.ravel()]


class CoverTree:
    """Nodes over unit vectors; every node covers a run of ``points``, its centre first.

    ``order`` gives the points' places before the tree was built; nodes
    ``below[k, 0]`` up to ``below[k, 1]`` are the children of node k.
    """

    FIELDS = ("order", "points", "begin", "end", "radius", "below")

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        begins, ends, radii, children = [0], [len(points)], [], []
        number = 0
        while number < len(begins):
            begin, end = begins[number], ends[number]
            run = self.order[begin:end]
            gaps = _distances(points[run[:1]], points[run])[0]
            radius = float(gaps.max()) if len(run) > 1 else 0.0
            if radius >= _SLACK:
                owner = _net(points[run], radius / 2)
            else:
                # Too close for distances to tell apart: only equal vectors share a leaf.
                owner = _equal(points[run])
                radius = _SLACK if owner.any() else 0.0
            radii.append(radius)
            first = len(begins)
            if radius:
                by_owner = np.argsort(owner, kind="stable")
                self.order[begin:end] = run[by_owner]
                cuts = np.flatnonzero(np.diff(owner[by_owner])) + 1
                begins += [begin, *(begin + cuts)]
                ends += [*(begin + cuts), end]
            children.append((first, len(begins)))
            number += 1
        self.begin, self.end = np.array(begins), np.array(ends)
        self.radius, self.below = np.array(radii), np.array(children)
        self.points = points[self.order]

    def arrays(self) -> dict[str, np.ndarray]:
        return {name: getattr(self, name) for name in self.FIELDS}

    @classmethod
    def of(cls, arrays) -> CoverTree:
        """The tree that ``arrays`` describes."""
        tree = cls.__new__(cls)
        for name in cls.FIELDS:
            setattr(tree, name, arrays[name])
        return tree


class LinkCounter:
    """Links between the vectors of two trees, as counts and as components."""

    def __init__(self, a: CoverTree, b: CoverTree, cosine: float):
        self.a, self.b, self.cosine = a, b, cosine
        self.reach = float(np.sqrt(2 - 2 * cosine))
        # Steps of the counts along the runs, and runs that are connected as a whole.
        self.steps = [np.zeros(len(t.points) + 1, np.int64) for t in (a, b)]
        self.whole = [np.zeros(len(t.begin), bool) for t in (a, b)]
        self.pairs: list[np.ndarray] = []
        self._walk()

    def _walk(self) -> None:
        a, b = self.a, self.b
        todo = [(np.array([0]), np.array([0]))]
        while todo:
            left, right = todo.pop()
            if len(left) > _AT_ONCE:
                todo.append((left[_AT_ONCE:], right))
                left = left[:_AT_ONCE]
            cosines = a.points[a.begin[left]] @ b.points[b.begin[right]].T
            gap = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            spread = a.radius[left][:, None] + b.radius[right][None, :]
            linked = np.where(spread > 0, gap + spread <= self.reach - _SLACK, cosines >= self.cosine)
            self._link(left, right, *np.nonzero(linked))
            for i, j in zip(*np.nonzero((spread > 0) & ~linked & (gap - spread <= self.reach + _SLACK))):
                todo.append((self._below(a, left[i]), self._below(b, right[j])))

    @staticmethod
    def _below(tree: CoverTree, node: int) -> np.ndarray:
        first, last = tree.below[node]
        return np.arange(first, last) if last > first else np.array([node])

    def _link(self, left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
        if not len(i):
            return
        nodes = left[i], right[j]
        for own, tree, other, k in ((0, self.a, self.b, 1), (1, self.b, self.a, 0)):
            size = other.end[nodes[k]] - other.begin[nodes[k]]
            np.add.at(self.steps[own], tree.begin[nodes[own]], size)
            np.add.at(self.steps[own], tree.end[nodes[own]], -size)
            self.whole[own][nodes[own]] = True
        self.pairs.append(np.stack([self.a.begin[nodes[0]], self.b.begin[nodes[1]]]))

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """For each vector of either tree, in tree order, its links into the other."""
        return tuple(np.cumsum(s)[:-1] for s in self.steps)

    def roots(self) -> np.ndarray:
        """For the vectors of both trees together, the smallest place in their component."""
        shift = len(self.a.points)
        links = [np.stack([p[0], p[1] + shift]) for p in self.pairs]
        for own, tree in ((0, self.a), (1, self.b)):
            for node in np.flatnonzero(self.whole[own] & (tree.end - tree.begin > 1)):
                run = np.arange(tree.begin[node], tree.end[node]) + own * shift
                links.append(np.stack([np.full(len(run) - 1, run[0]), run[1:]]))
        a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), int)
        return smallest_linked(shift + len(self.b.points), a, b)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaling first by the largest part avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for k, v in enumerate(column):
        v = v.values.to_numpy(zero_copy_only=False) if isinstance(v, pa.Scalar) else v
        out[k, : len(v)] = v
    return out


def _pivots(vectors: DataFrame, width: int, wanted: int) -> np.ndarray:
    """The top of the tree: at most ``wanted`` vectors of a sample, far from one another."""
    some = vectors.orderBy(F.xxhash64("row"), "row").limit(4 * wanted).select("vector").toArrow()
    points = _unit(_matrix(some["vector"].combine_chunks(), width)) if len(some) else np.zeros((0, width))
    radius, chosen = 2.0, np.arange(min(1, len(points)))
    while len(chosen) < min(wanted, len(points)) and radius > 1e-3:
        radius /= 2
        chosen = np.unique(_net(points, radius), return_index=True)[1]
    return points[chosen[:wanted]]


def link_embeddings(
    table: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Exact links between all vectors whose cosine is at least ``cosine``.

    Returns one row for each row of ``table``: vec_id, n_links (other rows
    linked directly), component_id (smallest vec_id reachable through links)
    and kept (whether that is its own). Vectors that are null, empty or zero or
    hold a null or non-finite component link with nothing; shorter vectors are
    compared as if filled up with zeros. Rows that repeat an id are vectors of
    their own.

    The top of the tree is a bounded set of pivots. Each vector joins its
    nearest pivot's cell, cells are split into tiles of about ``TILE_ROWS``
    vectors, however many a cell holds, and each tile builds the tree below.
    Pairs of cells that covering radii rule out are never compared; all others
    meet tile by tile. Tasks return counts and components, never pairs.
    """
    id_type = table.schema[vec_id].dataType.simpleString()
    doubles = F.col(embedding).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0
    )
    rows = table.select(F.col(vec_id).alias("vec_id"), doubles.alias("vector"))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    vectors = rows.where("vector is not null").select("row", "vector")
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    cells = _pivots(vectors, width or 1, min(MOST_CELLS, -(-total // TILE_ROWS) or 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gaps = _distances(_unit(_matrix(batch.column("vector"), width)), cells)
                best = gaps.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("vector"), pa.array(best), pa.array(gaps.min(axis=1))],
                    ["row", "vector", "cell", "gap"],
                )

    placed = stage(vectors.mapInArrow(assign, "row long, vector array<double>, cell long, gap double"), "cells")
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap").alias("radius")).toPandas()
    tiles = {int(c): -(-int(n) // TILE_ROWS) for c, n in zip(sizes["cell"], sizes["n"])}
    split = F.create_map(*[F.lit(x) for item in tiles.items() for x in item]) if tiles else F.lit(None)
    tile = F.pmod(F.xxhash64("row"), F.element_at(split, F.col("cell"))) if tiles else F.lit(0)

    def pack_tile(key: tuple, group: pa.Table) -> pa.Table:
        out = io.BytesIO()
        tree = CoverTree(_unit(np.concatenate([_matrix(c, width) for c in group["vector"].chunks])))
        np.savez(out, rows=group["row"].to_numpy()[tree.order], **tree.arrays())
        return pa.table({"cell": [key[0].as_py()], "tile": [key[1].as_py()], "data": [out.getvalue()]})

    packed = placed.withColumn("tile", tile.cast("long")).groupBy("cell", "tile")
    packed = stage(packed.applyInArrow(pack_tile, "cell long, tile long, data binary"), "tiles")

    number, radius = sizes["cell"].to_numpy(), sizes["radius"].to_numpy()
    reach = radius[:, None] + radius[None, :] + np.sqrt(2 - 2 * cosine) + _SLACK
    x, y = np.nonzero(np.triu(_distances(cells[number], cells[number]) <= reach)) if tiles else ([], [])
    last = np.array([tiles[int(c)] - 1 for c in number], np.int64)
    near = pd.DataFrame(
        {"cell": number[x], "other": number[y], "last": last[x], "other_last": last[y]}, dtype="int64"
    )
    pairs = table.sparkSession.createDataFrame(near, "cell long, other long, last long, other_last long")
    pairs = pairs.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    pairs = pairs.withColumn("other_tile", F.explode(F.sequence(F.lit(0).cast("long"), "other_last")))
    other = packed.select(
        F.col("cell").alias("other"), F.col("tile").alias("other_tile"), F.col("data").alias("other_data")
    )
    # Each pair of cells is listed once, in either order; only a cell's own tiles would meet twice.
    once = (F.col("cell") != F.col("other")) | (F.col("tile") <= F.col("other_tile"))
    # Tiles are attached to pairs of tiles, so a dense cell is as many keys as it has tiles.
    pairs = pairs.where(once).join(other, ["other", "other_tile"]).join(packed, ["cell", "tile"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                names = [batch.column(c)[k].as_py() for c in ("cell", "tile", "other", "other_tile")]
                if names[:2] != last:
                    last, known = names[:2], _load(batch.column("data")[k])
                same = names[:2] == names[2:]
                yield _links(*known, *(known if same else _load(batch.column("other_data")[k])), same, cosine)

    found = pairs.select("cell", "tile", "data", "other", "other_tile", "other_data").mapInArrow(
        compare, "row long, links long, joined long"
    )
    found = stage(found, "embedding-links")
    joined = components(found.select(F.col("row").alias("a"), F.col("joined").alias("b")))
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    return _result(rows.select("vec_id", "row"), counts, joined, id_type)


def _load(data: pa.Scalar) -> tuple[np.ndarray, CoverTree]:
    """Row numbers in tree order, and the tree."""
    held = np.load(io.BytesIO(data.as_py()))
    return held["rows"], CoverTree.of(held)


def _links(rows_a, a, rows_b, b, same: bool, cosine: float) -> pa.RecordBatch:
    """For each linked row its number of links and a row of its component."""
    found = LinkCounter(a, b, cosine)
    counts_a, counts_b = found.counts()
    rows = np.concatenate([rows_a, rows_b])
    joined = rows[found.roots()]
    # Within one tile both sides hold the same vectors, each of which also meets itself.
    counts = np.concatenate([counts_a - 1, np.zeros_like(counts_b)] if same else [counts_a, counts_b])
    linked = (counts > 0) | (joined != rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(x[linked]) for x in (rows, counts, joined)], ["row", "links", "joined"]
    )


def _result(rows: DataFrame, counts: DataFrame, joined: DataFrame, id_type: str) -> DataFrame:
    rows = rows.join(counts, "row", "left").join(joined.withColumnRenamed("node", "row"), "row", "left")
    rows = rows.withColumn("root", F.coalesce("root", "row"))
    smallest = rows.groupBy("root").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("n"))
    rows = attach(rows, smallest.where("n > 1").drop("n"), ["root"], F.xxhash64("row"))
    rows = rows.withColumn("component_id", F.coalesce("smallest", "vec_id"))
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("component_id").cast(id_type).alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
