"""Ready-made runs of the text operators over stored tables.

Each function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe,
    hard_negatives,
    html_text,
    lattice,
    packing,
    quality,
    simhash,
    spotsigs,
    suffixes,
    token_counts,
    token_files,
    url_filter,
    vectors,
    whitening,
)
from strata.session import checkpoint_dir
from strata.sources.store import materialize


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page (NULL where the page has no HTML)."""
    pages = table(spark, source_dir, "pages")
    return pages.select("page_id", html_text.visible_text(F.col("html")).alias("text"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the
    quality rules keep it.  The cutoffs come from the ``labels`` table."""
    measures = materialize(quality.measured(table(spark, source_dir, "documents")))
    cutoffs = quality.learn_cutoffs(measures, table(spark, source_dir, "labels"))
    failed = quality.base_failed(F.col("counts"))
    return measures.join(cutoffs, "stratum", "left").select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", failed.alias("base_failed"),
        (~failed & quality.passes(F.col("levels"), F.col("cutoffs"))).alias("kept"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text they decode to."""
    path = tokenizer("word_bpe_49k.json")
    encoded = table(spark, source_dir, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    docs = table(spark, source_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, source_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint of 4-word shingles and the smallest id among its near copies."""
    prints = materialize(table(spark, source_dir, "documents").select(
        "doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")))
    return simhash.near_duplicates(prints).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_spot_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well fingerprints recognize an edited text and tell the next document apart.

    The edited text ends with the start of the next document instead of its own
    last quarter.
    """
    docs = table(spark, source_dir, "documents")
    common = spotsigs.common_words(docs)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = spotsigs.signatures(F.col("text"), common)
    pairs = spotsigs.with_next(docs, "doc_id", ["text", "own"], derived={"own": own})
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "own",
                         spotsigs.signatures(edited, common).alias("edited"), F.col("next.own").alias("following"))
    return pairs.select("doc_id", "n_chars", "edited_sha256", spotsigs.fingerprint(F.col("own")).alias("fingerprint"),
                        spotsigs.fingerprint(F.col("edited")).alias("edited_fingerprint"),
                        spotsigs.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                        spotsigs.likeness(F.col("own"), F.col("following")).alias("near_next"))


#: Blocked and allowed parts of the web; the longest rule that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is blocked, by ``URL_RULES`` or else by a model trained on them."""
    return url_filter.judge(table(spark, source_dir, "pages"), URL_RULES)


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability under the lattice model and under a plain word model.

    A fifth of the documents, chosen by their id's checksum, is held out from training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return lattice.score_documents(table(spark, source_dir, "documents"), held_out, tokenizer("byte_bpe_50k.json"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages from earlier ones, and a digest of the rest."""
    docs = table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = suffixes.cut_repeats(docs)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("repeats").cast("long").alias("n_spans"),
                      F.sha2(suffixes.kept_bytes(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, fitted on all of them.

    Entries are first rounded down to multiples of 1/64 and shifted, so sums over them are exact.
    """
    rows = table(spark, source_dir, "embeddings").where(vectors.is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = materialize(rows.select("vec_id", whole.alias("vector")))
    model = whitening.fit(rows, "vector", 32)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    out = rows.select("vec_id", model.apply(F.col("vector")).alias("out"))
    return (out.select("vec_id", "out.deviation", F.posexplode("out.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in the token files of the whole collection, and their checksum."""
    docs = table(spark, source_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/strata-tokens/{uuid.uuid4().hex}"
    index = token_files.write_tokens(docs, tokenizer("byte_bpe_50k.json"), folder)
    stored = token_files.read_tokens(index, docs.schema["doc_id"].dataType)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth embedding.

    The label of every seventh row is made wrong on purpose, so that some near rows have another one.
    """
    rows = table(spark, source_dir, "embeddings").where(vectors.is_finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda c: F.floor(256 * c.cast("double")))
    return hard_negatives.hard_negatives(
        rows.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector")), F.col("id") % 100 == 0)
