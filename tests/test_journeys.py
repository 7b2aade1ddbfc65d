import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gamekeep.plans import journeys
from gamekeep.plans.activity import Facts
from table_checks import data_folder


class Starts:
    """Earns made up for the test, in place of the ones that a source gives."""

    def __init__(self, rows):
        self.rows = rows

    def earns(self, *attributes):
        return self.rows


def followers(starts, length):
    """How many players follow each ordered choice of games, from all choices."""
    count = Counter()
    for games in starts.values():
        for choice in itertools.permutations(games, length):
            count[choice] += all(games[a] < games[b] for a, b in itertools.pairwise(choice))
    return count


@pytest.mark.parametrize("source", ["made up", "sf0.001"])
def test_sequences_match_all_orders(spark, src_cache, source):
    src = src_cache(data_folder("sf0.001"))
    if source == "made up":
        day = dt.datetime(2024, 1, 1)
        orders = ["abcd", "abdc", "acbd", "ab", "ba", "a", "dcba", "abcd"]
        rows = [(f"p{n}", g, day + dt.timedelta(k)) for n, o in enumerate(orders) for k, g in enumerate(o)]
        # Two games begun at the same moment follow no order; unknown times and games don't count.
        rows += [("p8", "a", day), ("p8", "b", day), ("p8", "c", day + dt.timedelta(1))]
        rows += [("p9", "a", None), ("p9", None, day), ("p0", "a", day + dt.timedelta(9))]
        facts, least = Starts(spark.createDataFrame(rows, "user_id string, game_id string, earned_at timestamp_ntz")), 2
    else:
        facts, least = Facts(src), 3
    starts = defaultdict(dict)
    known = facts.earns("game_id").where("earned_at is not null and game_id is not null")
    for row in known.groupBy("user_id", "game_id").agg(F.min("earned_at").alias("at")).collect():
        starts[row.user_id][row.game_id] = row.at
    want, before = {}, followers(starts, 1)
    for length in itertools.count(2):
        count = followers(starts, length)
        kept = {c: n for c, n in count.items() if n >= least}
        if not kept:
            break
        want.update({",".join(c): (length, n, round(n / before[c[:-1]], 9)) for c, n in kept.items()})
        before = count
    found = journeys.next_game_sequences(src, least, facts).collect()
    assert {r.games: (r.n_games, r.n_players, round(r.follow_share, 9)) for r in found} == want
    assert len(found) == len(want) > 0


def test_popular_collections_count_alike_when_cut_into_months(spark, src_cache):
    src = src_cache(data_folder("sf0.001"))
    whole, cut = Facts(src), Facts(src)
    whole.popular_collections = []
    cut.popular_collections = [r[0] for r in cut.collections.select("trophy_collection_uuid").limit(20).collect()]
    want = sorted(map(repr, journeys.rarity_at_earn_time(src, whole).collect()))
    assert sorted(map(repr, journeys.rarity_at_earn_time(src, cut).collect())) == want
