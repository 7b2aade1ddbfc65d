"""Graph jobs over the catalogue and the co-play network.

- ``title_family_components``: connected components of releases linked by a
  shared trophy set or an equal slug. The graph is kept bipartite (release
  to set, release to slug) so a set or slug shared by many releases costs one
  edge per release, never one edge per pair of releases. Components are found
  by iterative minimum-label propagation, one pair of aggregations per round,
  with the lineage cut by ``checkpoint()`` every few rounds.
- ``game_coplay_rank``: weighted PageRank over the co-play pairs, by power
  iteration with joins and aggregations per round.
- ``fuzzy_slug_pairs``: slugs one edit apart, found by joining each slug's
  one-deletion variants; only pairs at distance one ever meet in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.operators import crosswalks as xw
from gamekeep.plans import activity
from gamekeep.sources.tables import Sources

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Materialise one round of an iterated frame.

    Every few rounds the frame is written with a reliable ``checkpoint()``,
    which cuts the lineage; in between it is cached, so a lost block is
    recomputed from at most a few rounds back.
    """
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    df = df.cache()
    df.count()
    return df


def title_family_components(src: Sources) -> DataFrame:
    """Per release: the smallest title id of its connected family, and the family size."""
    titles = src.title.select(F.col("id").alias("title_id")).distinct()
    set_edges = (
        xw.game_crosswalk(src)
        .select("title_id", F.concat(F.lit("s:"), F.col("trophy_set_id")).alias("hub"))
        .distinct()
    )
    slug_edges = (
        xw.title_slugs(src)
        .where(F.col("slug").isNotNull() & (F.col("slug") != ""))
        .select("title_id", F.concat(F.lit("g:"), F.col("slug")).alias("hub"))
    )
    edges = set_edges.unionByName(slug_edges).distinct().checkpoint(eager=True)

    labels = titles.select("title_id", F.col("title_id").alias("label")).checkpoint(eager=True)
    round_no = 0
    while True:
        round_no += 1
        hub_label = edges.join(labels, "title_id").groupBy("hub").agg(F.min("label").alias("hl"))
        via_hub = edges.join(hub_label, "hub").groupBy("title_id").agg(F.min("hl").alias("nl"))
        new = labels.join(via_hub, "title_id", "left").select(
            "title_id", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        new = _cut(new, round_no)
        changed = new.join(labels.withColumnRenamed("label", "old"), "title_id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("family_size"))
    return labels.join(sizes, "label").select(
        "title_id", F.col("label").alias("family_id"), "family_size"
    )


def game_coplay_rank(
    src: Sources,
    min_common: int = 10,
    damping: float = 0.85,
    rel_error: float = 1e-5,
    facts: activity.Facts | None = None,
) -> DataFrame:
    """Weighted PageRank of every game in the co-play graph (scores sum to 1).

    Each round, a node passes ``damping`` of its score to its neighbours in
    proportion to edge weight; nodes without edges spread theirs evenly; every
    node also gets ``(1 - damping) / N``. Rounds stop once the total change
    guarantees every score is within ``rel_error`` (relative) of the fixed
    point: the remaining error is at most ``damping / (1 - damping)`` times
    the last change, and no score is below ``(1 - damping) / N``. One
    aggregate per round yields both the change and the mass of the nodes
    without edges for the next round.
    """
    f = facts or activity.Facts(src)
    nodes = f.played.select("game_id").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    tol = rel_error * (1.0 - damping) / n * (1.0 - damping) / damping
    pairs = activity.game_coplay_pairs(src, min_common, f).select("game_a", "game_b", "n_common")
    directed = pairs.select(
        F.col("game_a").alias("src"), F.col("game_b").alias("dst"), F.col("n_common").alias("w")
    ).unionByName(
        pairs.select(F.col("game_b").alias("src"), F.col("game_a").alias("dst"), F.col("n_common").alias("w"))
    )
    out_w = directed.groupBy("src").agg(F.sum("w").alias("wsum"))
    edges = (
        directed.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("wsum")).alias("p"))
        .checkpoint(eager=True)
    )
    has_out = out_w.select(F.col("src").alias("game_id"), F.lit(True).alias("has_out"))
    scores = (
        nodes.join(has_out, "game_id", "left")
        .select("game_id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score"))
        .checkpoint(eager=True)
    )
    dangling = scores.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    previous = None
    round_no = 0
    while True:
        round_no += 1
        base = (1.0 - damping) / n + damping * dangling / n
        passed = (
            edges.join(scores.select(F.col("game_id").alias("src"), "score"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        )
        new = scores.join(passed.withColumnRenamed("dst", "game_id"), "game_id", "left").select(
            "game_id",
            "has_out",
            (F.lit(base) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
            F.col("score").alias("old"),
        )
        if round_no % CHECKPOINT_EVERY == 0:
            new = new.checkpoint(eager=True)
        else:
            new = new.cache()
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(0.0)).alias("dangling"),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        scores = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return scores.select("game_id", "score")


def fuzzy_slug_pairs(src: Sources, min_length: int = 4) -> DataFrame:
    """Distinct slugs (at least ``min_length`` characters) exactly one edit apart.

    Every slug emits itself and its one-character deletions. Two slugs of equal
    length differ by one substitution at position i exactly when deleting
    position i from both gives the same text; a slug one character longer than
    another contains it after one deletion. Joining on those variants pairs
    only slugs at distance one.
    """
    counts = (
        xw.title_slugs(src)
        .where(F.col("slug").isNotNull() & (F.length("slug") >= min_length))
        .groupBy("slug")
        .agg(F.count("*").alias("n_titles"))
    )
    slugs = counts.select("slug")
    positions = slugs.select(
        "slug", F.explode(F.sequence(F.lit(1), F.length("slug"))).alias("pos")
    )
    deletions = positions.select(
        "slug",
        "pos",
        F.concat(
            F.expr("substring(slug, 1, pos - 1)"), F.expr("substring(slug, pos + 1)")
        ).alias("variant"),
    )
    d1 = deletions.select(F.col("slug").alias("s1"), "pos", "variant")
    d2 = deletions.select(F.col("slug").alias("s2"), "pos", "variant")
    substitutions = d1.join(d2, ["variant", "pos"]).where(F.col("s1") < F.col("s2")).select("s1", "s2")
    originals = slugs.select(F.col("slug").alias("s1"), F.col("slug").alias("variant"))
    insertions = originals.join(
        deletions.select(F.col("slug").alias("s2"), "variant"), "variant"
    ).select(
        F.least("s1", "s2").alias("s1"), F.greatest("s1", "s2").alias("s2")
    )
    pairs = substitutions.unionByName(insertions).distinct()
    ca = counts.select(F.col("slug").alias("slug_a"), F.col("n_titles").alias("n_titles_a"))
    cb = counts.select(F.col("slug").alias("slug_b"), F.col("n_titles").alias("n_titles_b"))
    return (
        pairs.select(F.col("s1").alias("slug_a"), F.col("s2").alias("slug_b"))
        .join(ca, "slug_a")
        .join(cb, "slug_b")
        .select("slug_a", "slug_b", "n_titles_a", "n_titles_b")
    )
