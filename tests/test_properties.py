import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gamekeep.functions.keys import slug
from gamekeep.operators import crosswalks as xw
from gamekeep.plans import tables
from gamekeep.sources.tables import Sources

from table_checks import data_folder

WS = " \t\n\x0b\x0c\r"
ALNUM = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")


def model_slug(x):
    kept = "".join(
        c for c in unicodedata.normalize("NFD", x)
        if not unicodedata.category(c).startswith("M") and (c in ALNUM or c in WS)
    )
    return "_".join(kept.strip(WS).split()).lower() if kept.strip(WS) else ""


names = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0x2FFF) | st.sampled_from(list(WS + "-_™é")),
    max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(names, min_size=1, max_size=200))
def test_slug_matches_model_on_random_names(spark, batch):
    # One frame per example: the property is checked on a whole batch at once.
    df = spark.createDataFrame([(i, n) for i, n in enumerate(batch)], "i int, name string")
    got = {r["i"]: r["s"] for r in df.select("i", slug(F.col("name")).alias("s")).collect()}
    for i, n in enumerate(batch):
        assert got[i] == model_slug(n), repr(n)


def test_every_child_key_has_its_parent(spark, src_cache):
    src = src_cache(data_folder("sf0.01"))
    games = tables.game_table(src).select(F.col("id").alias("game_id"))
    colls = tables.trophy_collection_table(src)
    trophies = tables.trophy_table(src)
    users = tables.user_profile_table(src).select(F.col("id").alias("user_id"))

    def orphans(child, col, parent, pcol):
        p = parent.select(F.col(pcol).alias("_p"))
        return child.join(p, child[col].eqNullSafe(p["_p"]), "left_anti").count()

    assert orphans(colls, "game_id", games, "game_id") == 0
    assert orphans(trophies, "trophy_collection_id", colls, "id") == 0
    assert orphans(tables.user_game_table(src), "game_id", games, "game_id") == 0
    assert orphans(tables.user_game_table(src), "user_id", users, "user_id") == 0
    assert orphans(tables.user_trophy_table(src), "trophy_id", trophies, "id") == 0
    assert orphans(tables.user_trophy_collection_table(src), "trophy_collection_id", colls, "id") == 0


def test_adding_rows_never_changes_a_key(spark, src_cache):
    full = src_cache(data_folder("sf0.01"))
    half = Sources.from_frames(
        {**full.as_dict(), "raw_title": full.title.where(F.xxhash64("id") % 2 == 0)}
    )
    a = {r[0]: r[2] for r in xw.game_keys_by_title(half).collect()}
    b = {r[0]: r[2] for r in xw.game_keys_by_title(full).collect()}
    assert all(b[t] == k for t, k in a.items())
    ca = {(r["trophy_set_id"], r["game_uuid"]): r["trophy_collection_uuid"] for r in xw.collection_crosswalk(half).collect()}
    cb = {(r["trophy_set_id"], r["game_uuid"]): r["trophy_collection_uuid"] for r in xw.collection_crosswalk(full).collect()}
    assert all(cb[k] == v for k, v in ca.items())
