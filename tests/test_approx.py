import math

from pyspark.sql import functions as F

from gamekeep.plans import activity, approx, tables


def test_players_estimate_within_bounds(spark, src_cache, folder):
    src = src_cache(folder)
    est = {r[0]: r[1] for r in approx.approx_players_per_game(src).collect()}
    exact = {r[0]: r[1] for r in activity.game_popularity_rank(src).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        if n <= 100:
            assert est[g] == n
        assert abs(est[g] - n) <= 0.05 * n


def test_rarity_estimate_within_bounds(spark, src_cache, folder):
    src = src_cache(folder)
    est = {r[0]: r[2] for r in approx.approx_trophy_rarity(src).collect()}
    exact = {r[0]: r[4] for r in activity.trophy_rarity(src).collect()}
    assert set(est) == set(exact)
    for t, v in exact.items():
        if v is None:
            assert est[t] is None
        elif v == 0:
            assert est[t] == 0
        else:
            assert abs(est[t] - v) <= 0.05 * v


def _check_quantile(values, got, q):
    values = sorted(values)
    n = len(values)
    assert got in values
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    assert any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_time_to_platinum_quantiles(spark, src_cache, folder):
    src = src_cache(folder)
    durations = {}
    for r in activity.time_to_platinum(src).collect():
        durations.setdefault(r["trophy_collection_id"], []).append(r["duration_seconds"])
    got = approx.approx_time_to_platinum_quantiles(src).collect()
    assert len(got) == len(durations)
    for r in got:
        vals = durations[r["trophy_collection_id"]]
        assert r["n_players"] == len(vals)
        _check_quantile(vals, r["p50_seconds"], 0.5)
        _check_quantile(vals, r["p90_seconds"], 0.9)


def test_fetch_lag_quantiles(spark, src_cache, folder):
    src = src_cache(folder)
    rows = src.user_earned_trophy.where(F.col("earned_at").isNotNull()).collect()
    lags = {}
    for r in rows:
        lag = math.floor((r["fetched_at"] - r["earned_at"]).total_seconds())
        lags.setdefault(r["fetched_at"].date(), []).append(lag)
    got = approx.approx_fetch_lag_quantiles(src).collect()
    assert len(got) == len(lags)
    for r in got:
        vals = lags[r["fetch_day"]]
        assert r["n_rows"] == len(vals)
        _check_quantile(vals, r["p50_lag_seconds"], 0.5)
        _check_quantile(vals, r["p99_lag_seconds"], 0.99)


def test_sample_is_repeatable_and_real(spark, src_cache, folder):
    src = src_cache(folder)
    ug = {(r[0], r[1]) for r in tables.user_game_table(src).select("game_id", "user_id").collect()}
    per_game = {}
    for g, u in ug:
        per_game[g] = per_game.get(g, 0) + 1
    a = approx.sample_players_per_game(src, seed=7, k=3).collect()
    b = approx.sample_players_per_game(src, seed=7, k=3).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    got = {}
    for g, u in a:
        assert (g, u) in ug
        got[g] = got.get(g, 0) + 1
    assert got == {g: min(3, n) for g, n in per_game.items()}
    c = approx.sample_players_per_game(src, seed=8, k=3).collect()
    assert sorted(map(repr, a)) != sorted(map(repr, c)) or all(n <= 3 for n in per_game.values())
