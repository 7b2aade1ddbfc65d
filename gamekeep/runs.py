"""Ready-to-run jobs over a folder of source Parquet files.

Each function takes a ``SparkSession`` and the folder holding the seven raw
tables (``raw_title.parquet`` and so on) and returns the job's result as a
DataFrame. Refresh jobs also write their target tables, as Parquet folders
under the session's checkpoint folder, and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekeep.functions.time import ntz_lit
from gamekeep.operators import crosswalks as xw
from gamekeep.plans import (
    activity,
    approx,
    catalog,
    graph,
    increments,
    journeys,
    models,
    platinums,
    quality,
    refresh,
    reviews,
    rollups,
    tables,
    targets,
)
from gamekeep.session import scratch_path
from gamekeep.sinks.refresh import ParquetTarget, replace_table
from gamekeep.sources.tables import Sources


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources.from_parquet(spark, folder)


def _refresh_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    target = ParquetTarget(scratch_path(spark, "tables"))
    refresh.refresh_tables(spark, _src(spark, folder), target, (table,), snapshot=False)
    return target.read(spark, table)


# Keys and crosswalks -------------------------------------------------------


def title_slugs(spark: SparkSession, folder: str) -> DataFrame:
    return xw.title_slugs(_src(spark, folder))


def user_keys(spark: SparkSession, folder: str) -> DataFrame:
    return xw.user_keys(_src(spark, folder))


def game_keys_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return xw.game_keys_by_title(_src(spark, folder))


def user_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return xw.user_crosswalk(_src(spark, folder))


def game_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return xw.game_crosswalk(_src(spark, folder))


def collection_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return xw.collection_crosswalk(_src(spark, folder))


def trophy_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return xw.trophy_crosswalk(_src(spark, folder))


# Application tables ----------------------------------------------------------


def refresh_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_one(spark, folder, "user_profile")


def refresh_game(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_one(spark, folder, "game")


def refresh_trophy_collection(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_one(spark, folder, "trophy_collection")


def refresh_trophy(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_one(spark, folder, "trophy")


def refresh_user_game(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_one(spark, folder, "user_game")


def refresh_user_trophy_collection(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_one(spark, folder, "user_trophy_collection")


def refresh_user_trophy_collection_all_titles(spark: SparkSession, folder: str) -> DataFrame:
    target = ParquetTarget(scratch_path(spark, "tables"))
    df = tables.user_trophy_collection_table(_src(spark, folder), all_titles=True)
    replace_table(df, target, "user_trophy_collection")
    return target.read(spark, "user_trophy_collection")


def refresh_user_trophy(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_one(spark, folder, "user_trophy")


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    target = ParquetTarget(scratch_path(spark, "tables"))
    return refresh.refresh_all(spark, _src(spark, folder), target, snapshot=True)


def validate_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables, write the rows their keys would refuse to ``refused_rows``, and count them."""
    target = ParquetTarget(scratch_path(spark, "tables"))
    refresh.refresh_all(spark, _src(spark, folder), target, snapshot=True)
    content = {name: target.read(spark, name) for name in targets.KEYS}
    replace_table(targets.refused_rows(content), target, "refused_rows")
    return targets.count_refused(target.read(spark, "refused_rows"))


def run_named_job(spark: SparkSession, folder: str, job_name: str = "all") -> DataFrame:
    target = ParquetTarget(scratch_path(spark, "tables"))
    return refresh.run_named_job(
        spark, job_name, lambda: _src(spark, folder), target, snapshot=job_name == "all"
    )


# Catalogue and data-quality reports -------------------------------------------


def game_representative(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.game_representative(_src(spark, folder))


def game_platform_sets(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.game_platform_sets(_src(spark, folder))


def empty_slug_titles(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.empty_slug_titles(_src(spark, folder))


def shared_set_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.shared_set_report(_src(spark, folder))


def spelling_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.spelling_variant_report(_src(spark, folder))


def game_catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.game_catalog_stats(_src(spark, folder))


def platform_game_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.platform_game_counts(_src(spark, folder))


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    target = ParquetTarget(scratch_path(spark, "reports"))
    replace_table(quality.validate_sources(_src(spark, folder)), target, "source_checks")
    return target.read(spark, "source_checks")


def quarantine_orphans(spark: SparkSession, folder: str) -> DataFrame:
    target = ParquetTarget(scratch_path(spark, "reports"))
    replace_table(quality.orphan_rows(_src(spark, folder)), target, "quarantine")
    return quality.quarantine_orphans(None, target.read(spark, "quarantine"))


def repeated_profile_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_profile_ids(_src(spark, folder))


# Player activity -----------------------------------------------------------------


def latest_play_per_user_title(spark: SparkSession, folder: str) -> DataFrame:
    return activity.latest_play_per_user_title(_src(spark, folder))


def distinct_earned_rows(spark: SparkSession, folder: str) -> DataFrame:
    return activity.distinct_earned_rows(_src(spark, folder))


def trophy_rarity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.trophy_rarity(_src(spark, folder))


def collection_completion(spark: SparkSession, folder: str) -> DataFrame:
    return activity.collection_completion(_src(spark, folder))


def user_trophy_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_trophy_summary(_src(spark, folder))


def top_trophy_hunters(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_trophy_hunters(_src(spark, folder))


def game_popularity_rank(spark: SparkSession, folder: str) -> DataFrame:
    return activity.game_popularity_rank(_src(spark, folder))


def daily_earn_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_earn_counts(_src(spark, folder))


def monthly_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return activity.monthly_active_players(_src(spark, folder))


def first_earners(spark: SparkSession, folder: str) -> DataFrame:
    return activity.first_earners(_src(spark, folder))


def time_to_platinum(spark: SparkSession, folder: str) -> DataFrame:
    return activity.time_to_platinum(_src(spark, folder))


def recent_games_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return activity.recent_games_per_user(_src(spark, folder))


def game_coplay_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return activity.game_coplay_pairs(_src(spark, folder))


def earning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return activity.earning_streaks(_src(spark, folder))


def earned_without_play(spark: SparkSession, folder: str) -> DataFrame:
    return activity.earned_without_play(_src(spark, folder))


def rarest_trophies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rarest_trophies_per_user(_src(spark, folder))


def earning_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.earning_sessions(_src(spark, folder))


def cumulative_trophies_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return activity.cumulative_trophies_by_month(_src(spark, folder))


# Incremental maintenance ---------------------------------------------------------


def _cutoff(src: Sources, cutoff: datetime | None) -> datetime:
    """The given cutoff, or the approximate median fetch time of the earns."""
    if cutoff is not None:
        return cutoff
    return src.user_earned_trophy.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]


def merge_user_trophy_increment(
    spark: SparkSession, folder: str, cutoff: datetime | None = None
) -> DataFrame:
    src = _src(spark, folder)
    cut = _cutoff(src, cutoff)
    earns = src.user_earned_trophy
    target = ParquetTarget(scratch_path(spark, "tables"))
    target.write(tables.user_trophy_table(src, earns=earns.where(F.col("fetched_at") < ntz_lit(cut))), "user_trophy")
    increments.merge_user_trophy(spark, src, earns.where(F.col("fetched_at") >= ntz_lit(cut)), target, cut)
    return target.read(spark, "user_trophy")


def credit_late_releases(spark: SparkSession, folder: str, late_from: str = "P") -> DataFrame:
    """Rows that the releases with ids from ``late_from`` on add to a table built without them."""
    src = _src(spark, folder)
    late = F.col("id") >= late_from
    target = ParquetTarget(scratch_path(spark, "tables"))
    target.write(tables.user_trophy_table(src.replace(title=src.title.where(~late))), "user_trophy")
    return increments.credit_late_releases(spark, src, src.title.where(late), target)


def merge_user_game_increment(
    spark: SparkSession, folder: str, cutoff: datetime | None = None
) -> DataFrame:
    src = _src(spark, folder)
    cut = _cutoff(src, cutoff)
    plays = src.user_played_title
    target = ParquetTarget(scratch_path(spark, "tables"))
    target.write(tables.user_game_table(src, plays=plays.where(F.col("fetched_at") < ntz_lit(cut))), "user_game")
    increments.merge_user_game(spark, src, plays.where(F.col("fetched_at") >= ntz_lit(cut)), target, cut)
    return target.read(spark, "user_game")


def user_game_changes(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    src = _src(spark, folder)
    return increments.user_game_changes(src, _cutoff(src, cutoff))


# Approximate and sampled views -----------------------------------------------------


def approx_players_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_players_per_game(_src(spark, folder))


def approx_trophy_rarity(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_trophy_rarity(_src(spark, folder))


def approx_time_to_platinum_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_time_to_platinum_quantiles(_src(spark, folder))


def approx_fetch_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_fetch_lag_quantiles(_src(spark, folder))


def sample_players_per_game(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return approx.sample_players_per_game(_src(spark, folder), seed=seed)


# Graph jobs ----------------------------------------------------------------------------


def title_family_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.title_family_components(_src(spark, folder))


def game_coplay_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.game_coplay_rank(_src(spark, folder))


def fuzzy_slug_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.fuzzy_slug_pairs(_src(spark, folder))


# Models ---------------------------------------------------------------------------------


def recommend_games(spark: SparkSession, folder: str) -> DataFrame:
    return models.recommend_games(_src(spark, folder))


def predict_platinum(spark: SparkSession, folder: str) -> DataFrame:
    return models.predict_platinum(_src(spark, folder))


def player_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.player_segments(_src(spark, folder))


def title_match_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.title_match_model(_src(spark, folder))


def game_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return models.game_merge_candidates(_src(spark, folder))


def owned_collections_without_earns(spark: SparkSession, folder: str) -> DataFrame:
    return activity.owned_collections_without_earns(_src(spark, folder))


def game_grade_mix(spark: SparkSession, folder: str) -> DataFrame:
    return activity.game_grade_mix(_src(spark, folder))


def player_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.player_retention_cohorts(_src(spark, folder))


def impossible_platinums(spark: SparkSession, folder: str) -> DataFrame:
    return platinums.impossible_platinums(_src(spark, folder))


def platinum_roadmap(spark: SparkSession, folder: str) -> DataFrame:
    return platinums.platinum_roadmap(_src(spark, folder))


def session_platform_mix(spark: SparkSession, folder: str) -> DataFrame:
    return activity.session_platform_mix(_src(spark, folder))


# How players move through trophies and games ---------------------------------------


def rarity_at_earn_time(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.rarity_at_earn_time(_src(spark, folder))


def platinum_survival(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.platinum_survival(_src(spark, folder))


def next_game_sequences(spark: SparkSession, folder: str, min_players: int = 10) -> DataFrame:
    return journeys.next_game_sequences(_src(spark, folder), min_players)


def earn_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.earn_rollup(_src(spark, folder))


def player_year_review(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    return reviews.player_year_review(_src(spark, folder), year)
