"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds
``documents.parquet``, ``pages.parquet``, ``embeddings.parquet``,
``labels.parquet`` and ``benchmark.parquet``, works on its whole table and
returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekeep.llm import (
    decontamination,
    embedding_links,
    factor_machine,
    hard_negatives,
    lexical_search,
    line_dedup,
    minhash_links,
    mixing,
    packing,
    quality_ledger,
    secrets,
    token_planes,
    url_rules,
)
from gamekeep.llm.tokens import tokenizer_path
from gamekeep.session import scratch_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences."""
    pieces = packing.pack_documents(_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return embedding_links.link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = minhash_links.link_near_duplicates(_documents(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    out = scratch_path(spark, "token-files")
    files = token_planes.write_token_files(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), out)
    docs = token_planes.read_token_files(files, out)
    return docs.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = mixing.with_copies(_documents(spark, folder))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdicts of the quality rules for every document."""
    ledger = quality_ledger.rule_ledger(_documents(spark, folder))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.passes("base")).alias("base_failed"),
        quality_ledger.passes("v1").alias("kept"),
        "failed",
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    machine = factor_machine.train(docs, labels.where(~held_out))
    scored = factor_machine.score(docs, machine)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secrets.scan_secrets(_documents(spark, folder), tokenizer_path("byte_bpe_50k.tiktoken"))
    base = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the lines that many share."""
    docs = line_dedup.drop_shared_lines(_documents(spark, folder))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for every benchmark item."""
    return lexical_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with a seventh of the labels made wrong.

    Wrong labels show how mining copes with noise: they put true neighbours
    among the negatives.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is taken from benchmark items, and from which."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    docs = decontamination.decontaminate(_documents(spark, folder).select("doc_id", "text"), items)
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
