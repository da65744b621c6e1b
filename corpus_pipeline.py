"""From raw documents to training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
stored before the next stage reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import packing, quality, simhash, suffixes
from strata.llm.queries import table, tokenizer
from strata.sources.store import materialize


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from ``labels``."""
    measures = materialize(quality.measured(docs))
    return quality.clean_documents(docs, quality.learn_cutoffs(measures, table(spark, source_dir, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id (NULL first).

    Of different texts under that id, the one with the least hash stays, and a
    row delivered again goes.
    """
    identity = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(identity.alias("identity"), F.struct(*map(quoted, docs.columns)).alias("row"))
    prints = materialize(docs.select(identity.alias("doc_id"), simhash.fingerprint(F.col("text")).alias("fingerprint")))
    kept = (simhash.near_duplicates(prints).where(F.col("doc_id") == F.col("component_id"))
            .select(F.col("doc_id").alias("kept")))
    return (rows.join(kept, F.col("identity") == F.col("kept"), "left_semi").dropDuplicates(["identity"]).select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without the passages that occur in earlier documents; a text may end up empty."""
    rows = docs.select("doc_id", "text", F.struct(*map(quoted, docs.columns)).alias("row"))
    cut = suffixes.cut_repeats(rows).select("row", suffixes.kept_text(F.col("text"), F.col("repeats")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
