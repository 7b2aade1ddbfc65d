"""Mix sources to target sizes by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekeep.llm.columns import pack, with_columns, word_count
from gamekeep.sinks.refresh import stage

DRAWS = 32


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """Target size of each source: rows (source, source_size) with target added.

    Sources in code point order, null last, weigh ``weights`` in turn. They
    share ``share`` times the size of all by weight; no target exceeds ``cap``
    times its source's size, and what that leaves is shared again by weight.

    Going through the sources from the one that meets its cap first, the level
    (size for each unit of weight) at which the rest would end is known from
    running sums. The first source that stays below its cap fixes the level of
    all that follow. This takes one row for each source, whatever their size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")
    ranked = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(cap)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, whole = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left_size = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(
        F.sum("most").over(earlier), F.lit(0.0)
    )
    left_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    ranked = ranked.withColumn("level", left_size / left_weight)
    below = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    ranked = ranked.withColumn("level", F.max(below).over(whole))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", target.alias("target"))


def _draw(row_hash: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the row and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(row_hash, seed), 11) / F.lit(float(1 << 53))


def with_copies(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    cap: float = 2.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``docs`` with size (words), source_size, target (its source's) and copies.

    A source's repetition rate is its target over its size. Each document is
    taken floor(rate) times, and once more with the fraction as probability,
    drawn from a hash of its id and text: reruns agree. ``DRAWS`` seeds are
    tried for each source and the one that comes nearest its target is used,
    which needs no more than one sum for each seed. Rows without a source form
    a source of their own; a source without words has target 0 and no copies;
    rows equal in id and text are taken together.
    """
    rows = docs.select(
        pack(docs).alias("doc"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(doc_id, text).alias("row_hash"),
    )
    sizes = stage(rows.select("source", "size", "row_hash"), "mix-sizes")
    targets = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, cap
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.floor(rate).alias("always"),
        (rate - F.floor(rate)).alias("chance"),
    )
    targets = stage(targets, "mix-targets")
    drawn = [
        F.sum(F.when(_draw(F.col("row_hash"), F.lit(k)) < F.col("chance"), F.col("size")).otherwise(0)).alias(
            f"drawn_{k}"
        )
        for k in range(DRAWS)
    ]
    seeds = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of", "source_size", "target", "always", "chance")
        .agg(*drawn)
    )
    off = [
        F.struct(
            F.abs(F.col(f"drawn_{k}") - F.col("chance") * F.col("source_size")).alias("off"),
            F.lit(k).alias("seed"),
        )
        for k in range(DRAWS)
    ]
    seeds = seeds.select("of", "source_size", "target", "always", "chance", F.least(*off)["seed"].alias("seed"))
    seeds = stage(seeds, "mix-seeds")
    rows = rows.join(seeds, F.col("source").eqNullSafe(F.col("of")))
    extra = F.when(_draw(F.col("row_hash"), F.col("seed")) < F.col("chance"), 1).otherwise(0)
    return with_columns(
        rows,
        "doc",
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("always") + extra).cast("int"),
    )
