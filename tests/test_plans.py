import contextlib
import io

import pytest

from gamekeep.plans import activity, approx, catalog, graph, quality, tables

from table_checks import data_folder

JOBS = [
    tables.game_table,
    tables.user_game_table,
    tables.user_trophy_table,
    tables.trophy_table,
    tables.user_trophy_collection_table,
    catalog.game_catalog_stats,
    catalog.spelling_variant_report,
    quality.validate_sources,
    quality.quarantine_orphans,
    activity.trophy_rarity,
    activity.collection_completion,
    activity.first_earners,
    activity.game_coplay_pairs,
    activity.earning_sessions,
    activity.earned_without_play,
    approx.approx_players_per_game,
    approx.sample_players_per_game,
    graph.fuzzy_slug_pairs,
]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cartesian_product_or_python(spark, src_cache, job):
    plan = _plan(job(src_cache(data_folder("sf0.01"))))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, src_cache):
    plan = _plan(tables.user_game_table(src_cache(data_folder("sf0.01"))))
    assert "ReadSchema: struct<user_id:string,title_id:string,last_played_at:timestamp_ntz>" in plan
    assert "fetched_at" not in plan


def test_sample_top_k_runs_before_the_shuffle(spark, src_cache):
    plan = _plan(approx.sample_players_per_game(src_cache(data_folder("sf0.01"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan
