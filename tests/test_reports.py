import pytest

from gamekeep import runs
from gamekeep.operators import crosswalks
from gamekeep.plans import activity as A
from gamekeep.plans import catalog as C
from gamekeep.plans import journeys as J
from gamekeep.plans import platinums as P
from gamekeep.plans import quality as Q
from gamekeep.plans import reviews
from gamekeep.plans import rollups as R

from table_checks import assert_same_rows, duck

CASES = [
    (runs.rarity_at_earn_time, J.RARITY_AT_EARN_TIME_SQL),
    (runs.platinum_survival, J.PLATINUM_SURVIVAL_SQL),
    (runs.earn_rollup, R.EARN_ROLLUP_SQL),
    (runs.player_year_review, reviews.PLAYER_YEAR_REVIEW_SQL),
    (runs.game_representative, C.GAME_REPRESENTATIVE_SQL),
    (runs.game_platform_sets, C.GAME_PLATFORM_SETS_SQL),
    (runs.empty_slug_titles, C.EMPTY_SLUG_TITLES_SQL),
    (runs.shared_set_report, C.SHARED_SET_REPORT_SQL),
    (runs.spelling_variant_report, C.SPELLING_VARIANT_REPORT_SQL),
    (runs.game_catalog_stats, C.GAME_CATALOG_STATS_SQL),
    (runs.platform_game_counts, C.PLATFORM_GAME_COUNTS_SQL),
    (runs.validate_sources, Q.VALIDATE_SOURCES_SQL),
    (runs.quarantine_orphans, Q.QUARANTINE_ORPHANS_SQL),
    (runs.repeated_profile_ids, Q.REPEATED_PROFILE_IDS_SQL),
    (runs.latest_play_per_user_title, A.LATEST_PLAY_PER_USER_TITLE_SQL),
    (runs.distinct_earned_rows, A.DISTINCT_EARNED_ROWS_SQL),
    (runs.trophy_rarity, A.TROPHY_RARITY_SQL),
    (runs.collection_completion, A.COLLECTION_COMPLETION_SQL),
    (runs.user_trophy_summary, A.USER_TROPHY_SUMMARY_SQL),
    (runs.top_trophy_hunters, A.TOP_TROPHY_HUNTERS_SQL),
    (runs.game_popularity_rank, A.GAME_POPULARITY_RANK_SQL),
    (runs.daily_earn_counts, A.DAILY_EARN_COUNTS_SQL),
    (runs.monthly_active_players, A.MONTHLY_ACTIVE_PLAYERS_SQL),
    (runs.first_earners, A.FIRST_EARNERS_SQL),
    (runs.time_to_platinum, A.TIME_TO_PLATINUM_SQL),
    (runs.recent_games_per_user, A.RECENT_GAMES_PER_USER_SQL),
    (runs.game_coplay_pairs, A.GAME_COPLAY_PAIRS_SQL),
    (runs.earning_streaks, A.EARNING_STREAKS_SQL),
    (runs.earned_without_play, A.EARNED_WITHOUT_PLAY_SQL),
    (runs.rarest_trophies_per_user, A.RAREST_TROPHIES_PER_USER_SQL),
    (runs.earning_sessions, A.EARNING_SESSIONS_SQL),
    (runs.cumulative_trophies_by_month, A.CUMULATIVE_TROPHIES_BY_MONTH_SQL),
    (runs.owned_collections_without_earns, A.OWNED_COLLECTIONS_WITHOUT_EARNS_SQL),
    (runs.game_grade_mix, A.GAME_GRADE_MIX_SQL),
    (runs.player_retention_cohorts, A.PLAYER_RETENTION_COHORTS_SQL),
    (runs.impossible_platinums, P.IMPOSSIBLE_PLATINUMS_SQL),
    (runs.platinum_roadmap, P.PLATINUM_ROADMAP_SQL),
    (runs.session_platform_mix, A.SESSION_PLATFORM_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_key_views_match_crosswalk_definitions(spark, src_cache, folder):
    src = src_cache(folder)
    slugs = {r["title_id"]: r["slug"] for r in crosswalks.title_slugs(src).collect()}
    keys = crosswalks.game_keys_by_title(src).collect()
    assert len(keys) == len(slugs)
    by_slug = {}
    for r in keys:
        assert r["slug"] == slugs[r["title_id"]]
        by_slug.setdefault(r["slug"], set()).add(r["game_key"])
    assert all(len(v) == 1 for v in by_slug.values())
    users = crosswalks.user_keys(src)
    assert users.count() == src.user_profile.select("id").distinct().count()
    assert crosswalks.user_crosswalk(src).count() == src.user_profile.count()
