from gamekeep.operators.joins import frequent_keys, salted_join
from gamekeep.plans import tables

from table_checks import data_folder


def _rows(df):
    return sorted(map(repr, df.collect()))


def _without_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")


def _with_broadcast(spark):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_hot_keys_join_as_in_a_plain_join(spark):
    # One key holds most fact rows; rows repeat, and a null and an unknown key are mixed in.
    facts = spark.createDataFrame(
        [("hot", i % 90) for i in range(300)] + [(f"k{i % 7}", i) for i in range(50)] + [(None, 1), ("zz", 2), ("k1", None)],
        "k string, v int",
    )
    dim = spark.createDataFrame([("hot", "H"), ("hot", "H2"), (None, "N")] + [(f"k{i}", f"D{i}") for i in range(7)], "k string, d string")
    want = _rows(facts.join(dim, "k"))
    for salts in (1, 5, 16):
        assert _rows(salted_join(facts, dim, "k", salts)) == want
    assert salted_join(facts.limit(0), dim, "k").count() == 0
    assert salted_join(facts, dim.limit(0), "k").count() == 0


def test_a_hot_key_is_dealt_over_many_tasks(spark):
    facts = spark.range(4000).selectExpr("'hot' AS k", "id AS v")
    dim = spark.createDataFrame([("hot", 1)], "k string, d int")
    _without_broadcast(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        per_task = salted_join(facts, dim, "k").rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        _with_broadcast(spark)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(per_task) == 4000
    assert max(per_task) < 2400


def test_tables_agree_when_dimensions_are_too_big_to_broadcast(spark, src_cache):
    src = src_cache(data_folder("sf0.001"))
    want_ug, want_ut = _rows(tables.user_game_table(src)), _rows(tables.user_trophy_table(src))
    _without_broadcast(spark)
    try:
        assert _rows(tables.user_game_table(src)) == want_ug
        assert _rows(tables.user_trophy_table(src)) == want_ut
    finally:
        _with_broadcast(spark)


def test_only_frequent_keys_repeat_dimension_rows(spark):
    facts = spark.range(6000).selectExpr("if(id < 3000, 'hot', concat('k', id)) AS k", "id AS v")
    assert frequent_keys(facts, "k") == ["hot"]
    dim = spark.range(3000).selectExpr("concat('k', id) AS k", "id AS d")
    rare = salted_join(facts.where("v >= 3000"), dim, "k")
    assert "Generate" not in rare._jdf.queryExecution().optimizedPlan().toString()
