from pyspark.sql import functions as F

from gamekeep.llm.shared_keys import attach, row_hash


def test_rows_of_one_key_are_dealt_over_tasks_and_all_stay(spark):
    rows = spark.range(3000).selectExpr("id", "IF(id < 2000, 'hot', IF(id < 2900, NULL, 'rare')) AS k", "map('a', id) AS m")
    found = spark.createDataFrame([("hot", 1), ("none", 2)], "k string, v int")
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in off}
    for name, value in off.items():
        spark.conf.set(name, value)
    try:
        joined = attach(rows, found, ["k"], row_hash(rows))
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
        counts = {(r["k"], r["v"]): r["count"] for r in joined.groupBy("k", "v").count().collect()}
        inner = attach(rows, found, ["k"], row_hash(rows), "inner").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert counts == {("hot", 1): 2000, (None, None): 900, ("rare", None): 100}
    assert inner == 2000
    assert max(r["count"] for r in tasks) < 1500
