import numpy as np

from gamekeep.operators import crosswalks as xw
from gamekeep.plans import activity, graph
from table_checks import data_folder


def test_title_families_match_union_find(spark, src_cache, folder):
    src = src_cache(folder)
    titles = [r[0] for r in src.title.select("id").collect()]
    parent = {t: t for t in titles}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_hub = {}
    for r in xw.game_crosswalk(src).select("title_id", "trophy_set_id").collect():
        by_hub.setdefault(("s", r[1]), []).append(r[0])
    for r in xw.title_slugs(src).collect():
        if r["slug"]:
            by_hub.setdefault(("g", r["slug"]), []).append(r["title_id"])
    for members in by_hub.values():
        for m in members[1:]:
            union(members[0], m)
    comp = {}
    for t in titles:
        comp.setdefault(find(t), []).append(t)
    want = {t: (min(c), len(c)) for c in comp.values() for t in c}
    got = {r[0]: (r[1], r[2]) for r in graph.title_family_components(src).collect()}
    assert got == want


def test_coplay_rank_matches_dense_fixed_point(spark, src_cache):
    import os
    from table_checks import data_folder

    src = src_cache(data_folder("sf0.01"))
    facts = activity.Facts(src)
    nodes = sorted(r[0] for r in facts.user_game.where("game_id is not null").select("game_id").distinct().collect())
    idx = {g: i for i, g in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c, _ in activity.game_coplay_pairs(src, 10, facts).collect():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = p[out == 0].sum()
        flow = (p[out > 0] / out[out > 0]) @ w[out > 0]
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(nxt - p).sum() < 1e-15:
            break
        p = nxt
    got = {r[0]: r[1] for r in graph.game_coplay_rank(src, facts=facts).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for g, i in idx.items():
        assert abs(got[g] - p[i]) <= 1e-4 * p[i]


def _one_edit(a, b):
    if a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def test_fuzzy_slug_pairs_match_brute_force(spark, src_cache, folder):
    src = src_cache(folder)
    counts = {}
    for r in xw.title_slugs(src).collect():
        if r["slug"] is not None and len(r["slug"]) >= 4:
            counts[r["slug"]] = counts.get(r["slug"], 0) + 1
    slugs = sorted(counts)
    want = {
        (a, b, counts[a], counts[b])
        for i, a in enumerate(slugs)
        for b in slugs[i + 1:]
        if _one_edit(a, b)
    }
    got = {tuple(r) for r in graph.fuzzy_slug_pairs(src).collect()}
    assert got == want


def test_coplay_pairs_same_when_every_player_is_split_into_chunks(spark, src_cache, folder):
    src = src_cache(folder)
    facts = activity.Facts(src)
    plain = sorted(map(repr, activity.game_coplay_pairs(src, 2, facts, chunks=1).collect()))
    chunked = sorted(map(repr, activity.game_coplay_pairs(src, 2, facts, chunks=3).collect()))
    assert plain == chunked


def test_coplay_pairs_are_the_same_for_games_cut_into_parts(spark, src_cache):
    src = src_cache(data_folder("sf0.001"))
    want = sorted(map(repr, activity.game_coplay_pairs(src, 2).collect()))
    assert want
    assert sorted(map(repr, activity.game_coplay_pairs(src, 2, heavy_at=2).collect())) == want
