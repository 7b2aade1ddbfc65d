"""Quality rules as a ledger: every rule is evaluated once, verdicts come later.

``rule_ledger`` measures each document and stores one bit for each rule it
fails. A policy is a named set of rules; changing it, or asking what a rule
is worth, needs the ledger only, never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekeep.llm.columns import BLANK_PATTERN, BLANKS, let, pack, with_columns, word_count

WINDOW = 8
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A rule fails a document when ``fails`` holds for its measurements."""

    name: str
    bit: int
    fails: str


# Bits are permanent: a retired rule keeps its bit, a changed rule gets a new one.
RULES = (
    Rule("few_words", 0, "n_words < 20"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", 2, "n_words > 0 and 10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", 3, "n_lines > 0 and 10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", 4, "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)"),
)

# Policy versions, by the rules they apply.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "odd_word_length"),
    # Also rejects forms and verse, which repeat lines on purpose.
    "strict": ("few_words", "repeated_passages", "many_symbols", "odd_word_length", "repeated_lines"),
}


def policy_mask(version: str) -> int:
    """The rules of a policy version as a bit mask."""
    bits = {r.name: r.bit for r in RULES}
    return sum(1 << bits[name] for name in POLICIES[version])


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice.

    ``hashes`` holds the hash of the window that starts at each word. Most
    texts repeat nothing, which one hash set tells; only the others sort.
    """

    def covered(by_hash: Column) -> Column:
        repeated = F.filter(
            by_hash,
            lambda w, k: (w["h"] == F.get(by_hash, k - 1)["h"]) | (w["h"] == F.get(by_hash, k + 1)["h"]),
        )
        starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda s, at: F.struct(
                (at + WINDOW).alias("end"),
                (s["words"] + at + WINDOW - F.greatest(s["end"], at)).alias("words"),
            ),
            lambda s: s["words"],
        )

    positioned = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        let(positioned, covered)
    )


def _repeat_words(text: Column, n_words: Column) -> Column:
    words = F.split(F.btrim(text, F.lit(BLANKS)), BLANK_PATTERN)
    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        word_hashes,
        lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))
        ),
    )
    return F.when(n_words > WINDOW, let(windows, _repeated_words)).otherwise(F.lit(0)).cast("long")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with measurements and ``failed``, the bit mask of the rules each document fails.

    Added, replacing columns of the same name: n_words, word_chars (characters
    within words), n_symbols, n_lines (lines that hold a word), n_dup_lines
    (those equal to an earlier one), n_repeat_words (words within 8-word
    windows that occur at least twice, the first included) and failed. A null
    text counts as empty. Rows are judged one by one, so repeated rows get
    equal verdicts, and an empty table gives an empty ledger.
    """
    rows = docs.select(pack(docs).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("n_words", word_count(F.col("text")))
    body = F.col("text")
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    line_counts = let(
        lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))
    )
    rows = rows.select(
        "doc",
        "n_words",
        F.char_length(F.translate(body, BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        line_counts.alias("lines"),
        _repeat_words(body, F.col("n_words")).alias("n_repeat_words"),
    )
    measured = with_columns(
        rows,
        "doc",
        n_words=F.col("n_words"),
        word_chars=F.col("word_chars"),
        n_symbols=F.col("n_symbols"),
        n_lines=F.col("lines.all").cast("long"),
        n_dup_lines=(F.col("lines.all") - F.col("lines.distinct")).cast("long"),
        n_repeat_words=F.col("n_repeat_words"),
    )
    failed = sum((F.when(F.expr(r.fails), 1 << r.bit).otherwise(0) for r in RULES), F.lit(0))
    return measured.withColumn("failed", failed.cast("long"))


def passes(version: str, failed: Column | None = None) -> Column:
    """Whether a document passes every rule of a policy version."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by bit mask, so the rest works on one row for
    each combination of failures that occurs.
    """
    mask = policy_mask(version)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(
        F.count("*").alias("n")
    )
    rules = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
            for r in RULES
            if mask >> r.bit & 1
        ]
    )
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (
        counts.select("failed", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
        )
    )
