from datetime import datetime

from pyspark.sql import functions as F

from gamekeep.functions.keys import key_text
from gamekeep.plans.activity import Facts, session_platform_mix
from gamekeep.sinks.refresh import stage
from table_checks import data_folder


def test_earns_with_keys_as_bytes_are_the_same_rows(folder, src_cache):
    facts = Facts(src_cache(folder))
    columns = ("trophy_collection_id", "game_id", "is_platinum")
    texts = facts.earns(*columns)
    data = facts.earns(*columns, as_bytes=True)
    keys = ("user_id", "trophy_id", "trophy_collection_id", "game_id")
    assert {data.schema[c].dataType.simpleString() for c in keys} == {"binary"}
    assert data.where(F.length("user_id") != 16).isEmpty()
    read = data.withColumns({c: key_text(F.col(c)) for c in keys})
    assert texts.exceptAll(read).isEmpty()
    assert read.exceptAll(texts).isEmpty()


def test_sessions_find_platforms_without_their_collections(src_cache, spark):
    mix = session_platform_mix(src_cache(data_folder("sf0.001")))
    assert "trophy_collection_id" not in mix._jdf.queryExecution().optimizedPlan().toString()
