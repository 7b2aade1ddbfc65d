import numpy as np
import pytest

from gamekeep.llm import embedding_links
from gamekeep.llm.embedding_links import CoverTree, LinkCounter, link_embeddings


def brute(vectors, cosine):
    """Number of links and smallest connected place of each vector, from all pairs."""
    unit = np.zeros_like(vectors)
    good = np.isfinite(vectors).all(axis=1) & (np.nan_to_num(vectors) != 0).any(axis=1)
    unit[good] = vectors[good] / np.linalg.norm(vectors[good], axis=1, keepdims=True)
    linked = (unit @ unit.T >= cosine) & good[:, None] & good[None]
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in vectors:
        root = np.array([min(root[k], root[linked[k]].min(initial=len(root))) for k in range(len(root))])
    return linked.sum(axis=1), root


def clouds(draw, n, width):
    """Vectors made up for the test: loners, tight groups, a loose group and exact copies."""
    centres = draw.normal(size=(n // 10, width))
    near = centres[draw.integers(0, 3, n // 3)] + draw.normal(0, 0.05, (n // 3, width))
    loose = centres[5] + draw.normal(0, 0.35, (n // 3, width))
    return np.concatenate([centres, near, loose, near[: n // 10]])


def test_trees_find_all_links():
    draw = np.random.default_rng(2)
    for width in (3, 16):
        points = clouds(draw, 400, width)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        a, b = CoverTree(points[::2]), CoverTree(points[1::2])
        first, second = LinkCounter(a, b, 0.9).counts()
        linked = a.points @ b.points.T >= 0.9
        assert (first == linked.sum(axis=1)).all() and (second == linked.sum(axis=0)).all()


@pytest.mark.parametrize("tile", [4096, 60])
def test_table_matches_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_links, "TILE_ROWS", tile)
    vectors = clouds(np.random.default_rng(4), 300, 8)
    vectors[:3] = [[0] * 8, [np.nan] * 8, [np.inf] + [1] * 7]
    rows = [(k, v.tolist(), "x", 1.5) for k, v in enumerate(vectors)]
    rows += [(len(rows), None, "x", 1.5), (len(rows) + 1, [], "x", 1.5), (len(rows) + 2, [1.0, None], "x", 1.5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string, gap double")
    found = {r.vec_id: r for r in link_embeddings(table).collect()}
    links, roots = brute(vectors, 0.9)
    for k in range(len(vectors)):
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (links[k], roots[k], k == roots[k])
    assert all(found[k].n_links == 0 and found[k].kept for k in range(len(vectors), len(rows)))


def test_links_between_cells_of_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE_ROWS", 20)
    # As few cells as this hold several tiles each, and all of them are close to one another.
    monkeypatch.setattr(embedding_links, "MOST_CELLS", 6)
    draw = np.random.default_rng(8)
    vectors = np.array([1.0, 0, 0, 0]) + draw.normal(0, 0.3, (600, 4))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in link_embeddings(table).collect()}
    assert [found[k] for k in range(len(vectors))] == brute(vectors, 0.9)[0].tolist()


def test_repeated_ids_and_empty_table(spark):
    rows = [(7, [1.0, 0.0]), (7, [1.0, 0.0]), (None, [1.0, 0.01]), (9, [1.0]), (None, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in link_embeddings(table).collect())
    assert found == [(0, 0, 0), (0, 3, 7), (7, 3, 7), (7, 3, 7), (9, 3, 7)]
    assert link_embeddings(table.limit(0)).count() == 0


def test_vectors_a_hair_apart_are_told_apart():
    """Cosines on both sides of the limit, from vectors much closer than distances can resolve."""
    draw = np.random.default_rng(6)
    cosines = 0.9 + np.array([-4, -3, -2, -1, 1, 2, 3, 4]) * 1e-7
    points = np.stack([cosines, np.sqrt(1 - cosines**2), 0 * cosines], axis=1)
    points = np.concatenate([points, points[2:5], [[1.0, 0, 0]]])
    for _ in range(20):
        points = points[draw.permutation(len(points))]
        tree, one = CoverTree(points), CoverTree(np.array([[1.0, 0, 0]]))
        found = LinkCounter(tree, one, 0.9).counts()[0]
        assert (found == (tree.points[:, 0] >= 0.9)).all()
