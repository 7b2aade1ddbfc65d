"""From raw documents to packed training sequences.

Stages, in order: quality rules reject documents, lines that many documents
share are dropped, one document of each near-duplicate group stays, sources are
mixed to their target sizes by repeating documents, and the result is packed
into sequences. Every stage works on all that the one before it kept, and reads
it from the Parquet files written there, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekeep.llm import line_dedup, minhash_links, mixing, packing, quality_ledger
from gamekeep.llm.columns import pack, with_columns
from gamekeep.llm.tokens import tokenizer_path
from gamekeep.session import scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the current quality policy, unchanged."""
    ledger = quality_ledger.rule_ledger(docs.select(pack(docs).alias("doc"), "text"))
    return ledger.where(quality_ledger.passes("v1")).select("doc.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines that many share; n_chars follows the text."""
    others = docs.drop("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs.select("doc_id", "text", pack(others).alias("others")))
    kept = kept.select(F.struct("doc_id", "text", "others.*").alias("doc"))
    return with_columns(kept, "doc", n_chars=F.char_length("doc.text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return minhash_links.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    copies = mixing.with_copies(docs.select(pack(docs).alias("doc"), "doc_id", "text", "source"))
    return copies.select("doc", F.explode(F.sequence(F.lit(0), "copies")).alias("copy")).where("copy > 0").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their ids and places in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        written = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
