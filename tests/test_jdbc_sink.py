from gamekeep.plans import refresh, tables
from gamekeep.sinks.refresh import JdbcTarget, replace_table

from table_checks import data_folder

# An in-memory database inside the test's own JVM; nothing listens on a port.
URL = "jdbc:derby:memory:gamekeep_test;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_jdbc_refresh_replaces_rows_and_reruns_identically(spark, src_cache):
    src = src_cache(data_folder("sf0.001"))
    target = JdbcTarget(URL, schema="APP", properties=PROPS)
    want = tables.game_table(src)
    n1 = replace_table(want, target, "GAME")
    n2 = replace_table(want, target, "GAME")
    got = target.read(spark, "GAME")
    assert n1 == n2 == got.count() == want.count()
    assert _rows(got.toDF(*want.columns)) == _rows(want)


def test_jdbc_named_job(spark, src_cache):
    src = src_cache(data_folder("sf0.001"))
    target = JdbcTarget(URL, schema="APP", properties=PROPS)
    out = refresh.run_named_job(spark, "user_profile", lambda: src, target).collect()
    assert out[0][0] == "user_profile"
    assert target.read(spark, "user_profile").count() == src.user_profile.count()
