import datetime as dt

import pytest

from gamekeep.plans import tables as T
from gamekeep.sources.tables import SOURCE_SCHEMAS, Sources

from table_checks import assert_same_rows, duck

CASES = [
    ("user_profile", lambda s: T.user_profile_table(s), T.USER_PROFILE_TABLE_SQL),
    ("game", lambda s: T.game_table(s), T.GAME_TABLE_SQL),
    ("trophy_collection", lambda s: T.trophy_collection_table(s), T.TROPHY_COLLECTION_TABLE_SQL),
    ("trophy", lambda s: T.trophy_table(s), T.TROPHY_TABLE_SQL),
    ("user_game", lambda s: T.user_game_table(s), T.USER_GAME_TABLE_SQL),
    ("user_trophy_collection", lambda s: T.user_trophy_collection_table(s), T.USER_TROPHY_COLLECTION_TABLE_SQL),
    (
        "user_trophy_collection_all",
        lambda s: T.user_trophy_collection_table(s, all_titles=True),
        T.USER_TROPHY_COLLECTION_ALL_TITLES_SQL,
    ),
    ("user_trophy", lambda s: T.user_trophy_table(s), T.USER_TROPHY_TABLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_table_matches_sql(spark, src_cache, folder, name, job, sql):
    assert_same_rows(job(src_cache(folder)), duck(folder), sql)


def d(s):
    return dt.datetime.fromisoformat(s) if s else None


# Small hand-made catalogue: merged spellings, a shared set, missing parents,
# null names and ranks, repeated earns.
GOLDEN = {
    "raw_user_profile": [("U1", "Ada", "a1"), ("U2", "Bo", None), ("U3", "Cy", "a3")],
    "raw_title": [
        ("T1", "Café Racer™", "i1"),
        ("T2", "CAFE racer", "i2"),
        ("T3", "Star-Pilot 2", "i3"),
        ("T4", "Star Pilot 2", "i4"),
        ("T5", "星の旅", None),
        ("T6", "海の歌", "i6"),
        ("T7", None, "i7"),
        ("T8", "No Sets", "i8"),
    ],
    "raw_trophy_set": [
        ("S1", "Racer", "PS5", "c1"),
        ("S2", "Racer Classic", "PS4", "c2"),
        ("S3", "Pilot", "PSVITA,PS4", "c3"),
        ("S4", "Voyage", None, "c4"),
        ("S5", "Unnamed", "PS3", "c5"),
        ("S6", "Song", None, "c6"),
    ],
    "raw_title_trophy_set": [
        ("T1", "S1"), ("T2", "S1"), ("T2", "S2"), ("T3", "S3"), ("T4", "S3"),
        ("T5", "S4"), ("T6", "S6"), ("T7", "S5"), ("T1", "S9"), ("T9", "S1"),
    ],
    "raw_trophy": [
        ("R1", "S1", 0, "Champion", "Win all", False, "platinum", "r1", "default"),
        ("R2", "S1", 1, "Shortcut", "Find it", True, "bronze", "r2", "default"),
        ("R3", "S3", 0, "Lift-off", "Take off", False, "gold", "r3", "default"),
        ("R4", "S2", None, "Lap", "One lap", False, "bronze", "r4", "default"),
        ("R5", "S2", None, "Night lap", None, False, "silver", "r5", "001"),
        ("R6", "S9", 0, "Lost", "No set", False, "bronze", "r6", "default"),
    ],
    "raw_user_played_title": [
        ("U1", "T1", d("2024-01-01"), d("2025-07-01")),
        ("U1", "T2", d("2024-02-01"), d("2025-07-01")),
        ("U2", "T2", d("2024-03-01"), d("2025-07-01")),
        ("U2", "T3", None, d("2025-07-01")),
        ("U2", "T8", d("2024-04-01"), d("2025-07-01")),
        ("U9", "T1", d("2024-05-01"), d("2025-07-01")),
    ],
    "raw_user_earned_trophy": [
        ("U1", "R1", d("2024-01-02"), d("2025-07-01")),
        ("U1", "R1", d("2024-01-02"), d("2025-07-02")),
        ("U1", "R1", d("2024-01-03"), d("2025-07-01")),
        ("U2", "R3", d("2024-03-02"), d("2025-07-01")),
        ("U2", "R2", None, d("2025-07-01")),
        ("U2", "R6", d("2024-03-03"), d("2025-07-01")),
        ("U9", "R1", d("2024-05-02"), d("2025-07-01")),
    ],
}


@pytest.fixture(scope="module")
def golden(spark):
    return Sources.from_frames(
        {k: spark.createDataFrame(v, SOURCE_SCHEMAS[k]) for k, v in GOLDEN.items()}
    )


def test_golden_game_rows(golden):
    rows = {r["title"]: r for r in T.game_table(golden).collect()}
    assert len(rows) == 5
    assert rows["Café Racer™"]["platforms"] == "PS4,PS5"
    assert rows["Café Racer™"]["image_url"] == "i1"
    assert rows["Café Racer™"]["id"] == "7dcf0585-13db-3575-8410-cbf62476dea9"
    assert rows["Star-Pilot 2"]["platforms"] == "PSVITA,PS4"
    assert rows["星の旅"]["platforms"] == ""
    assert rows["星の旅"]["image_url"] is None
    assert rows["星の旅"]["id"] == "d41d8cd9-8f00-3204-a980-0998ecf8427e"
    assert rows[None]["id"] is None and rows[None]["platforms"] == "PS3"


def test_golden_dimension_counts(golden):
    assert T.user_profile_table(golden).count() == 3
    assert T.trophy_collection_table(golden).count() == 7
    trophies = T.trophy_table(golden).collect()
    assert len(trophies) == 6
    by_title = {}
    for r in trophies:
        by_title.setdefault(r["title"], []).append(r["id"])
    assert len(set(by_title["Lift-off"])) == 2
    assert by_title["Lap"] == by_title["Night lap"]
    assert "Lost" not in by_title


def test_golden_facts(golden):
    ug = T.user_game_table(golden).collect()
    assert len(ug) == 3
    assert sorted(str(r["last_played_at"]) for r in ug) == [
        "2024-02-01 00:00:00", "2024-03-01 00:00:00", "None"
    ]
    assert T.user_trophy_collection_table(golden).count() == 4
    assert T.user_trophy_collection_table(golden, all_titles=True).count() == 5
    ut = T.user_trophy_table(golden).collect()
    assert len(ut) == 5
    assert sum(r["earned_at"] is None for r in ut) == 1


def test_results_do_not_depend_on_partitioning(spark, golden):
    shuffled = Sources.from_frames(
        {k: v.repartition(7) for k, v in golden.as_dict().items()}
    )
    for job in (T.game_table, T.user_game_table, T.user_trophy_table, T.trophy_table):
        a = sorted(map(repr, job(golden).collect()))
        b = sorted(map(repr, job(shuffled).collect()))
        assert a == b
