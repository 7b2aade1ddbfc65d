from types import SimpleNamespace

from gamekeep.sources.tables import SOURCE_NAMES, Sources


def test_jdbc_sources_pass_their_options(spark, src_cache):
    """A stand-in session records how each table would be read."""
    from table_checks import data_folder

    frames = src_cache(data_folder("sf0.001")).as_dict()
    asked = {}

    def jdbc(url, table, **options):
        asked[table] = (url, options)
        return frames[table.split(".")[1]]

    halves = ["user_id < '5'", "user_id >= '5' or user_id is null"]
    session = SimpleNamespace(read=SimpleNamespace(jdbc=jdbc))
    source = Sources.from_jdbc(
        session,
        "jdbc:postgresql://db/raw",
        schema="raw",
        properties={"user": "reader"},
        partitions={"raw_user_earned_trophy": {"predicates": halves}},
    )
    assert source.as_dict().keys() == set(SOURCE_NAMES)
    assert set(asked) == {f"raw.{n}" for n in SOURCE_NAMES}
    assert asked["raw.raw_title"] == ("jdbc:postgresql://db/raw", {"properties": {"user": "reader"}})
    assert asked["raw.raw_user_earned_trophy"][1]["predicates"] == halves
