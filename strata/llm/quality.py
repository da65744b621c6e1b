"""Quality rules whose cutoffs come with a guarantee on clean documents.

Every rule is a percentage that is high in junk (symbols, capitals,
exclamation marks, repeated words, repeated lines).  Half of the labelled
documents, the fitting half, proposes a cutoff per language and rule.  The
other half, the holdout, has the last word: a cutoff is used only if an exact
binomial test shows that it rejects at most the allowed share of good
documents.  The allowed share is divided among the rules, and the error
probability among all languages and rules (Bonferroni), so the guarantee holds
for each language as a whole.  A language with too few labels to prove
anything gets no cutoffs and keeps its documents.

NULL and empty texts have no words and fail the base rules; a NULL language is
a stratum of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.store import materialize

WHITE = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = bytes(range(ord("A"), ord("Z") + 1))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaims")
#: Each rule is 100 times the first count over the second, at most 100.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "exclaims": ("n_exclaims", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}
NEVER = 101


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    if len(words) <= width:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    n = len(ids) - width + 1
    code = ids[:n]
    for i in range(1, width):
        if len(index) ** (i + 1) >= 2**62:  # keep the combined code within 64 bits
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(index) + ids[i:n + i]
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for i in range(width):
        covered[i:n + i] |= twice
    return int(covered.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text; words end at ASCII white space."""
    words = text.split()
    bare = text.translate(None, WHITE)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (len(words), len(bare.translate(None, CONTINUATION)), len(bare) - len(bare.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            len(bare) - len(bare.translate(None, UPPER)), bare.count(b"!"))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _text_counts(text: pa.Array) -> pa.Array:
    rows = [count_text(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in text]
    values = np.array(rows, np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(len(COUNTS))], list(COUNTS))


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column; all zero for NULL."""
    return _text_counts(text)


def base_failed(counts: Column) -> Column:
    """Too short, or more than half of its words lie in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def rule_levels(counts: Column) -> Column:
    """Array of the rules' percentages, in the order of ``RULES``."""
    return F.array(*[F.coalesce(F.least(F.floor(F.try_divide(100 * counts[a], counts[b])), F.lit(100)),
                                F.lit(0)).cast("int") for a, b in RULES.values()])


def tail_probability(rejected: int, n: int, share: float) -> float:
    """P(X <= rejected) for X ~ Binomial(n, share), summed exactly."""
    if rejected >= n:
        return 1.0
    log = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share)
           + (n - k) * math.log1p(-share) for k in range(rejected + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in log))


def choose_cutoff(counts: pd.DataFrame, share: float, error: float) -> tuple[int, int, int]:
    """``(cutoff, good, good rejected)`` for one language and rule.

    ``counts`` has ``level``, ``good``, ``holdout`` and ``n``.  The fitting half
    proposes the cutoff that best separates junk, a rejected good document
    weighing ten junk ones.  On the holdout, cutoffs are tested from the most
    lenient down to the proposed one, and the last to pass before the first
    failure is chosen: tests in a fixed order need no further correction.
    """
    table = np.zeros((2, 2, NEVER + 1), np.int64)
    np.add.at(table, (counts["holdout"].astype(int), counts["good"].astype(int), counts["level"]), counts["n"])
    above = table[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]  # documents at or above each level
    bad, good = above[0, 0] / max(1, above[0, 0, 0]), above[0, 1] / max(1, above[0, 1, 0])
    gain = bad - 10 * good
    gain[0] = -1
    proposed = int(NEVER - np.argmax(gain[::-1]))
    n, chosen = int(above[1, 1, 0]), NEVER
    if gain[proposed] > 0:
        for cutoff in range(NEVER - 1, proposed - 1, -1):
            if tail_probability(int(above[1, 1, cutoff]), n, share) > error:
                break
            chosen = cutoff
    return chosen, n, int(above[1, 1, chosen])


def calibrate(levels: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
              error: float = 0.05) -> DataFrame:
    """``(stratum, cutoffs)``: for each language the cutoff of every rule.

    ``levels`` has ``doc_id``, ``stratum`` and ``levels`` of the documents that
    pass the base rules; ``labels`` has ``doc_id`` and ``quality`` (1 is good).
    A document labelled more than once is good if any label says so.  Only
    counts by level leave the tasks: 101 levels at most for each language and
    rule.
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"))
    counted = (levels.join(marked, "doc_id")
               .select("stratum", "good", (F.xxhash64("doc_id") % 2 == 0).alias("holdout"),
                       F.posexplode("levels").alias("rule", "level"))
               .groupBy("stratum", "rule", "level", "good", "holdout").agg(F.count("*").alias("n")))
    counted = materialize(counted)
    share = max_false_rejection / len(RULES)
    corrected = error / (len(RULES) * max(1, counted.select("stratum").distinct().count()))

    def chosen(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(group["stratum"].iloc[0], group["rule"].iloc[0],
                              *choose_cutoff(group, share, corrected))],
                            columns=["stratum", "rule", "cutoff", "n_good", "n_rejected"])

    rules = (counted.groupBy("stratum", "rule")
             .applyInPandas(chosen, "stratum string, rule int, cutoff int, n_good long, n_rejected long"))
    return rules.groupBy("stratum").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rule", "cutoff"))), lambda x: x["cutoff"]).alias("cutoffs"))


def stratum(lang: Column) -> Column:
    return F.coalesce(lang, F.lit(""))


def passes(levels: Column, cutoffs: Column) -> Column:
    """True unless a rule's level reaches its cutoff; without cutoffs, always true."""
    return F.coalesce(F.forall(F.zip_with(levels, cutoffs, lambda level, cutoff: level < cutoff), lambda ok: ok),
                      F.lit(True))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum``, ``counts`` and ``levels`` of every document."""
    counted = docs.select("doc_id", stratum(F.col("lang")).alias("stratum"), text_counts(F.col("text")).alias("counts"))
    return counted.withColumn("levels", rule_levels(F.col("counts")))


def learn_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """The cutoffs of :func:`calibrate`, stored: a row per language, so that joins broadcast it."""
    return materialize(calibrate(measures.where(~base_failed(F.col("counts"))), labels))


def clean_documents(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The documents that pass the base rules and their language's cutoffs, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = docs.select(row.alias("doc"), stratum(F.col("lang")).alias("stratum"),
                         text_counts(F.col("text")).alias("counts")).join(cutoffs, "stratum", "left")
    return judged.where(~base_failed(F.col("counts")) & passes(rule_levels(F.col("counts")), F.col("cutoffs"))
                        ).select("doc.*")
