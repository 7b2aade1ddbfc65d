import pytest

from gamekeep.plans import refresh
from gamekeep.plans.erasure import TABLE_PLAYERS, _count_of, erase_players
from gamekeep.session import scratch_path
from gamekeep.sinks.refresh import ParquetTarget
from gamekeep.sources import Sources
from table_checks import data_folder, rows_of_spark


class StoppingTarget(ParquetTarget):
    """Fails when the player-game table is written."""

    def write(self, df, table):
        if table == "user_game":
            raise OSError("stopped")
        return super().write(df, table)


def test_rerun_completes_a_stopped_erasure(spark):
    src = Sources.from_parquet(spark, data_folder("sf0.001"))
    sources, target = (ParquetTarget(scratch_path(spark, n)) for n in ("sources", "tables"))
    for name, rows in src.as_dict().items():
        sources.write(rows, name)
    refresh.refresh_tables(spark, src, target, TABLE_PLAYERS)
    before = {n: target.read(spark, n).count() for n in TABLE_PLAYERS}
    # Two of three players go, among them one who has no profile.
    gone = src.user_earned_trophy.selectExpr("user_id AS id").where("crc32(id) % 3 > 0")
    gone = gone.unionByName(spark.createDataFrame([("nobody",), (None,)], "id string")).checkpoint()

    with pytest.raises(OSError):
        erase_players(spark, gone, sources, StoppingTarget(target.root))
    second = {r[0]: r[1:] for r in erase_players(spark, gone, sources, target).collect()}
    assert second["raw_user_earned_trophy"][0] == 0 and second["user_profile"][0] == 0
    assert second["user_trophy"][0] > 0 and sum(second["user_trophy"]) == before["user_trophy"]
    assert all(r["rows_removed"] == 0 for r in erase_players(spark, gone, sources, target).collect())

    left = Sources.from_frames({n: sources.read(spark, n) for n in src.as_dict()})
    wanted = src.user_earned_trophy.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    assert left.user_earned_trophy.count() == wanted.count() > 0
    for table in TABLE_PLAYERS:
        assert rows_of_spark(target.read(spark, table)) == rows_of_spark(refresh.build_table(left, table)), table


def test_rows_are_counted_by_player_before_they_meet_the_erased(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "user_id string")
    erased = spark.createDataFrame([("a",), ("c",)], "user_id string")
    assert _count_of(rows, erased, "user_id") == 2
    assert _count_of(rows.where("user_id = 'b'"), erased, "user_id") == 0
