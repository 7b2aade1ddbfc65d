from gamekeep import runs
from gamekeep.plans import targets
from table_checks import assert_same_rows, duck


def test_counts_match_sql_over_the_sources(spark, folder):
    assert_same_rows(runs.validate_targets(spark, folder), duck(folder), targets.VALIDATE_TARGETS_SQL)


def test_each_kind_of_refused_row_is_found(spark):
    content = {
        "user_profile": spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u1", "b"), (None, "c")], "id string, name string"),
        "game": spark.createDataFrame([("g1",), ("g2",)], "id string"),
        "trophy_collection": spark.createDataFrame([("c1", "g1"), ("c2", "gone"), ("c3", None)], "id string, game_id string"),
        "trophy": spark.createDataFrame([("t1", "c1"), (None, "gone")], "id string, trophy_collection_id string"),
        "user_game": spark.createDataFrame(
            [("u1", "g1"), ("u1", "g1"), ("gone", "gone"), (None, "gone"), ("u1", None)], "user_id string, game_id string"
        ),
        "user_trophy_collection": spark.createDataFrame([], "user_id string, trophy_collection_id string"),
        "user_trophy": spark.createDataFrame([("u2", f"t{i % 2}") for i in range(50)], "user_id string, trophy_id string"),
    }
    refused = targets.refused_rows(content)
    counts = {(r[0], r[1]): r[2] for r in targets.count_refused(refused).collect()}
    assert len(counts) == 19
    assert {k: n for k, n in counts.items() if n} == {
        ("user_profile", "null_key"): 1,
        ("user_profile", "repeated_key"): 2,
        ("trophy_collection", "missing_parent"): 1,
        ("trophy", "null_key"): 1,
        ("trophy", "missing_parent"): 1,
        ("user_game", "null_key"): 2,
        ("user_game", "repeated_key"): 1,
        ("user_game", "missing_parent"): 2,
        ("user_trophy", "repeated_key"): 48,
        ("user_trophy", "missing_parent"): 50,
    }
    rows = refused.where("table_name = 'user_game' AND check_name = 'missing_parent'").collect()
    assert sorted(r["row"] for r in rows) == ['{"user_id":"gone","game_id":"gone"}', '{"user_id":null,"game_id":"gone"}']


def test_only_keys_in_doubt_meet_whole_rows(spark, monkeypatch):
    staged = []

    def stage(rows, label):
        staged.append((label, sorted(r[0] for r in rows.collect())))
        return rows

    monkeypatch.setattr(targets, "stage", stage)
    content = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in {*key, *targets.REFERENCES.get(name, {})})) for name, key in targets.KEYS.items()}
    content["user_profile"] = spark.createDataFrame([("u1",), ("u2",)], "id string")
    content["game"] = spark.createDataFrame([("g1",)], "id string")
    content["user_game"] = spark.createDataFrame([("u1", "g1"), ("u2", "g1"), ("u2", "gone")], "user_id string, game_id string")
    assert targets.refused_rows(content).count() == 1
    assert [found for label, found in staged if label == "missing-parents" and found] == [["gone"]]
    assert not any(found for label, found in staged if label == "repeated-keys")
