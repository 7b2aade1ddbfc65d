from gamekeep.plans import tables
from gamekeep.plans.redirects import key_redirects
from gamekeep.sources import Sources


def _catalogue(spark, names, folder):
    """The sources of ``folder`` with a catalogue of four releases, made up for this test."""
    links = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("d", "s1"), ("d", "gone")]
    trophies = [("t1", "s1", 0), ("t2", "s1", 1), ("t3", "s1", 1), ("t4", "s2", None)]
    src = Sources.from_parquet(spark, folder)

    def rows(values, columns, like):
        have = spark.createDataFrame(values, columns)
        return src.__getattribute__(like).limit(0).unionByName(have, allowMissingColumns=True)

    return src.replace(
        title=rows(list(zip("abcd", names)), "id string, name string", "title"),
        trophy_set=rows([("s1",), ("s2",)], "id string", "trophy_set"),
        title_trophy_set=rows(links, "title_id string, trophy_set_id string", "title_trophy_set"),
        trophy=rows(trophies, "id string, trophy_set_id string, rank int", "trophy"),
    )


def test_split_game_leads_to_both_successors(spark, folder):
    before = _catalogue(spark, ["Star", "Star", "Moon", None], folder)
    now = _catalogue(spark, ["Star One", "Star Two", "Moon", None], folder)
    found = {tuple(r) for r in key_redirects(before, now).collect()}
    per_table = {t: {(o, n) for x, o, n in found if x == t} for t in ("game", "trophy_collection", "trophy")}
    assert {t: len(rows) for t, rows in per_table.items()} == {"game": 2, "trophy_collection": 3, "trophy": 5}
    jobs = {"game": tables.game_table, "trophy_collection": tables.trophy_collection_table, "trophy": tables.trophy_table}
    for table, job in jobs.items():
        old, new = ({r["id"] for r in job(s).select("id").collect()} for s in (before, now))
        assert {o for o, _ in per_table[table]} == old - new
        assert {n for _, n in per_table[table]} <= new


def test_unchanged_catalogue_has_no_redirects(spark, folder):
    src = _catalogue(spark, ["Star", "Star", "Moon", None], folder)
    assert key_redirects(src, src).isEmpty()
    merged = _catalogue(spark, ["Star", "Moon", "Moon", None], folder)
    # One release left the game, but the game itself is still there.
    assert key_redirects(src, merged).where("table_name = 'game'").isEmpty()
