import os

import pytest
from pyspark.sql import functions as F

from gamekeep.plans import refresh, tables
from gamekeep.session import checkpoint_root, scratch_path
from gamekeep.sinks.refresh import ParquetTarget, replace_table
from gamekeep.sources.tables import Sources
from table_checks import data_folder


def local_folder(path):
    return path.removeprefix("file:")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_all_writes_every_table_and_reruns_identically(spark, src_cache, folder):
    src = src_cache(folder)
    target = ParquetTarget(scratch_path(spark, "tables"))
    counts = {r[0]: r[1] for r in refresh.refresh_all(spark, src, target).collect()}
    assert list(counts) == list(refresh.REFRESH_ORDER)
    first = {}
    for name in refresh.REFRESH_ORDER:
        written = target.read(spark, name)
        assert written.count() == counts[name]
        assert _same(written, refresh.build_table(src, name))
        first[name] = written.collect()
    # A second run over the same sources leaves identical targets.
    again = {r[0]: r[1] for r in refresh.refresh_all(spark, src, target).collect()}
    assert again == counts
    for name in refresh.REFRESH_ORDER:
        assert sorted(map(repr, target.read(spark, name).collect())) == sorted(map(repr, first[name]))


class CountedReads(refresh.Staging):
    """Notes which copies a run makes."""

    labels = []

    def stage(self, df, label):
        self.labels.append(label)
        return super().stage(df, label)


def test_only_shared_data_is_staged_and_removed_at_the_end(spark, src_cache, monkeypatch):
    src = src_cache(data_folder("sf0.001"))
    held = set(os.listdir(local_folder(checkpoint_root(spark))))
    monkeypatch.setattr(refresh, "Staging", CountedReads)
    target = ParquetTarget(scratch_path(spark, "tables"))
    counts = dict(map(tuple, refresh.refresh_all(spark, src, target, snapshot=True).collect()))
    assert CountedReads.labels == [
        "snapshot-user_profile",
        "snapshot-user_played_title",
        "snapshot-trophy_set",
        "xw-links",
        "xw-collections",
        "xw-trophies",
    ]
    left = set(os.listdir(local_folder(checkpoint_root(spark)))) - held
    assert left == {os.path.basename(target.root)}
    assert counts["user_game"] == tables.user_game_table(src).count()


@pytest.mark.parametrize("stopped_at", ["writing", "recording"])
def test_a_stop_while_a_table_is_written_keeps_the_old_and_a_rerun_completes(
    spark, src_cache, monkeypatch, stopped_at
):
    src = src_cache(data_folder("sf0.001"))
    target = ParquetTarget(scratch_path(spark, "tables"))
    earlier = src.replace(title=src.title.limit(50), user_played_title=src.user_played_title.limit(80))
    refresh.refresh_all(spark, earlier, target)
    old = {name: target.read(spark, name).collect() for name in refresh.REFRESH_ORDER}

    @F.udf("string")
    def broken(value):
        raise OSError("the executor is lost")

    write, record = ParquetTarget.write, ParquetTarget._recorded
    with monkeypatch.context() as patched:
        if stopped_at == "writing":
            # Some tasks of this table fail while others have already written their files.
            def fail(self, df, table):
                if table == "trophy_collection":
                    part = F.when(F.spark_partition_id() == 3, broken("id")).otherwise(F.col("id"))
                    df = df.repartition(4).withColumn("id", part)
                return write(self, df, table)

            patched.setattr(ParquetTarget, "write", fail)
        else:

            def fail(self, table):
                if table == "trophy_collection":
                    raise OSError("the session is lost")
                return record(self, table)

            patched.setattr(ParquetTarget, "_recorded", fail)
        with pytest.raises(Exception, match="is lost"):
            refresh.refresh_all(spark, src, target)
    done = refresh.REFRESH_ORDER.index("trophy_collection")
    for number, name in enumerate(refresh.REFRESH_ORDER):
        now = target.read(spark, name)
        if number < done:
            assert _same(now, refresh.build_table(src, name))
        else:
            assert sorted(map(repr, now.collect())) == sorted(map(repr, old[name]))
    refresh.refresh_all(spark, src, target)
    for name in refresh.REFRESH_ORDER:
        assert _same(target.read(spark, name), refresh.build_table(src, name))
    assert len(target.outdated(spark, "game")) == 2


def test_named_job_checks_name_before_reading(spark, folder):
    opened = []

    def load():
        opened.append(True)
        return Sources.from_parquet(spark, folder)

    target = ParquetTarget(scratch_path(spark, "tables"))
    for bad in ("All", "games", "", "user_trophy "):
        with pytest.raises(ValueError):
            refresh.run_named_job(spark, bad, load, target)
    assert not opened
    out = refresh.run_named_job(spark, "game", load, target).collect()
    assert [r[0] for r in out] == ["game"]
    assert opened


def test_other_files_below_the_root_are_left_alone(spark, src_cache, folder):
    src = src_cache(folder)
    root = scratch_path(spark, "tables")
    # A table written by someone else under the target root.
    spark.range(3).write.parquet(f"{root}/game")
    target = ParquetTarget(root)
    assert replace_table(tables.game_table(src), target, "game") == target.read(spark, "game").count()
    assert spark.read.parquet(f"{root}/game/part-*").count() == 3
