from datetime import datetime

from gamekeep.session import STATE_STORE, scratch_path
from gamekeep.streaming import jobs


def test_streams_keep_their_state_on_disk_and_the_session_its_settings(spark):
    landing, sink, checkpoint = (scratch_path(spark, name) for name in ("landing", "sink", "ckpt"))
    day = datetime(2026, 1, 1)
    rows = [("1", "T1", day, day), ("1", "T1", day, day), ("2", "T1", None, day)]  # made up for this test
    columns = "user_id string, trophy_id string, earned_at timestamp_ntz, fetched_at timestamp_ntz"
    spark.createDataFrame(rows, columns).write.parquet(landing)
    before = spark.conf.getAll
    earns = jobs.read_stream(spark, landing, "raw_user_earned_trophy")
    jobs.start_dedup_earned(earns, sink, checkpoint).awaitTermination()
    assert spark.conf.getAll == before
    assert before.get(STATE_STORE, "RocksDB") in spark.read.text(f"{checkpoint}/offsets/0").where("value LIKE '{%'").first()[0]
    assert jobs.read_dedup_earned(spark, sink).count() == 2
