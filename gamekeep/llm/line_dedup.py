"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.llm.columns import BLANKS, ascii_lower, let, pack, with_columns
from gamekeep.llm.shared_keys import attach


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line whose key is long enough: document, position, 128-bit key hash."""
    lines = docs.select("id", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    lines = lines.select("id", "text_hash", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
    lines = lines.withColumn("key", ascii_lower(F.col("key")))
    return lines.select(
        "id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    A line's key is the line without blanks at its ends, A-Z lower-cased. Keys
    of at least ``min_chars`` characters found in ``min_docs`` documents lose
    all their lines except in the document with the largest id. The other
    lines stay in order. Adds n_lines (before dropping) and n_dropped.

    A null text is one empty line. Rows that share an id count as one document,
    and so do all rows without an id, which come before any id. Only hashes of
    lines are shuffled to be counted; positions to drop then go back to the
    documents, which are joined by id and text hash, so that rows with one id
    and different texts stay apart.
    """
    rows = docs.select(
        pack(docs).alias("doc"),
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    lines = _long_lines(rows, min_chars)
    shared = (
        lines.select("h1", "h2", "id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    drops = (
        attach(lines, shared, ["h1", "h2"], F.xxhash64("id", "text_hash", "pos"), "inner")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
        .agg(F.collect_set("pos").alias("dropped"))
    )
    same_row = F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash"))
    # The text travels within its document only, not a second time beside it.
    rows = rows.drop("text").join(drops, same_row, "left")
    rows = rows.withColumn("text", F.coalesce(F.col("doc")[text], F.lit("")))
    remaining = let(
        F.split("text", "\n"),
        lambda x: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("dropped")), lambda i: F.get(x, i)
            ),
            "\n",
        ),
    )
    n_lines = F.char_length("text") - F.char_length(F.translate("text", "\n", "")) + 1
    return with_columns(
        rows,
        "doc",
        **{
            text: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(remaining),
            "n_lines": n_lines.cast("long"),
            "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
        },
    )
