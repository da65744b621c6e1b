"""Probability of texts under a subword lattice language model.

A word may be spelled from the pieces of an existing vocabulary in many ways.
The model sums over all of them: a forward recursion in log space adds up every
path through the lattice of pieces.  The pieces' scores are learned from the
distinct training words.  Whole words seen in training are further arcs, with
their frequency in the text's language, else in all languages, less a discount
that pays for new words, so the probabilities of all texts sum to one.  Every
language has counts of its own.

Word counts grow with the corpus and are never sent whole to a task: the most
frequent words, a bounded number, are looked up where the text is read, and the
rest meet their counts in a join.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from strata.llm.bpe import LETTERS, read_spec
from strata.sources.store import materialize

START = LETTERS[ord(" ")]  # begins the pieces that begin a word
DISCOUNT = 0.75
#: Words are counted over groups of about this many bytes of text.
GROUP_BYTES = 16_000_000


def letters(word: bytes) -> str:
    return START + word.decode("latin-1").translate(LETTERS)


def piece_scores(pieces: list[str], counts: np.ndarray, words: int) -> tuple[dict, float]:
    """A tree of letters with each piece's log probability at its end, and that of a word's end.

    Pieces that begin a word and pieces (or an end) that follow are two distributions.
    """
    first = np.array([p[0] == START for p in pieces])
    usable = np.array([START not in p[1:] for p in pieces])
    weight = np.where(usable, counts + 0.05, 0.0)
    after = weight[~first].sum() + words + 0.05
    logs = np.log(np.where(usable, weight, 1.0)) - np.where(first, math.log(weight[first].sum()), math.log(after))
    tree: dict = {}
    for piece, log, ok in zip(pieces, logs.tolist(), usable.tolist()):
        if ok:
            node = tree
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = log
    return tree, math.log((words + 0.05) / after)


def log_sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    top = max(terms)
    return top + math.log(sum([math.exp(x - top) for x in terms]))


def spelling(word: bytes, tree: dict, end: float) -> float:
    """log10 of the summed probability of all ways to spell ``word``."""
    text = letters(word)
    paths: list[list[float]] = [[0.0], *([] for _ in text)]
    for i in range(len(text)):
        if not paths[i]:
            continue
        here, node = log_sum(paths[i]), tree
        for j in range(i, len(text)):
            node = node.get(text[j])
            if node is None:
                break
            if "" in node:
                paths[j + 1].append(here + node[""])
        paths[i] = []
    return (log_sum(paths[-1]) + end) / math.log(10)


def _count_words(docs: DataFrame) -> DataFrame:
    """``(word, total, counts)``: counts over training documents, in all and by language;
    words found in other documents only have none.  The empty word is a text's end."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            rows = [(w, lang, n) for lang, words in counts.items() for w, n in words.items()]
            counts.clear()
            word, lang, n = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(word, pa.binary()), pa.array(lang, pa.string()), pa.array(n, pa.int64())], ["word", "lang", "n"])

        for batch in batches:
            for text, lang, held_out in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").lower().split()
                words.append(b"")
                own = counts.setdefault(lang, Counter())
                if held_out:
                    for word in words:
                        own.setdefault(word, 0)
                else:
                    own.update(words)
                size += len(text or b"")
                if size > GROUP_BYTES:
                    yield flush()
                    size = 0
        yield flush()

    found = (docs.select(F.col("text").cast("binary"), "lang", "held_out")
             .mapInArrow(counted, "word binary, lang string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n")))
    seen = F.collect_list(F.when(F.col("n") > 0, F.struct("lang", "n")))  # without NULL
    return found.groupBy("word").agg(F.sum("n").alias("total"), F.map_from_entries(seen).alias("counts"))


def _learn_pieces(words: DataFrame, spec: str) -> tuple[list[str], np.ndarray, int]:
    """The vocabulary, and how often the tokenizer uses each piece in the distinct training words."""
    vocab = json.loads(spec)["model"]["vocab"]
    size = max(vocab.values()) + 1

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer.from_str(spec).model.tokenize
        counts, words = np.zeros(size, np.int64), 0
        for batch in batches:
            for word in batch.column(0).to_pylist():
                if word:
                    words += 1
                    for token in tokenize(letters(word)):
                        counts[token.id] += 1
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(ids, -1)), pa.array(np.append(counts[ids], words))],
                                         ["id", "n"])

    found = dict(words.where("total > 0").select("word").mapInArrow(used, "id long, n long")
                 .groupBy("id").agg(F.sum("n")).collect())  # at most one row for each piece
    names = [p for p in vocab if p]
    return names, np.array([found.get(vocab[p], 0) for p in names]), found.get(-1, 0)


def _with_spelling(words: DataFrame, spec: str) -> DataFrame:
    """Adds ``spelled``, the lattice's log10 probability of each word."""
    table = words.sparkSession.sparkContext.broadcast(_learn_pieces(words, spec))
    schema = T.StructType([*words.schema.fields, T.StructField("spelled", T.DoubleType())])

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, end = piece_scores(*table.value)
        for batch in batches:
            scores = [spelling(w, tree, end) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "spelled"])

    return words.mapInArrow(spelled, schema)


def _scores(words: DataFrame) -> tuple[DataFrame, dict[str, float], int]:
    """``(word, known, base, spelled, general, scores)``, what an unseen word's score is less
    by in each language, and the number of training tokens.

    ``scores`` has the languages in which a word was seen; in others it scores as in
    ``general``, less what that language takes off.
    """
    n, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
    sizes = (words.select(F.explode("counts").alias("lang", "n")).groupBy("lang")
             .agg(F.sum("n"), F.count("*")).collect())  # a row for each language
    new = DISCOUNT * distinct / n if n else 1.0
    other = {lang: DISCOUNT * kinds / size for lang, size, kinds in sizes}

    def less(count: Column, total: Column | int) -> Column:
        return F.greatest(count - DISCOUNT, F.lit(0.0)) / total

    def by_language(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair]) if values else F.create_map(
            F.lit(""), F.lit(1.0))

    general = F.when(F.col("total") > 0, F.log10(less(F.col("total"), max(1, n)) + new * F.pow(F.lit(10.0), "spelled"))
                     ).otherwise(F.col("spelled") + math.log10(new))  # may be too small for a plain number
    size, share = by_language({lang: size for lang, size, _ in sizes}), by_language(other)
    scores = F.transform_values("counts", lambda lang, count: F.log10(
        less(count, size[lang]) + share[lang] * F.pow(F.lit(10.0), "general")))
    base = F.log10((F.col("total") + 0.5) / (n + 0.5 * (distinct + 1)))
    scored = words.withColumn("general", general).select(
        "word", (F.col("total") > 0).alias("known"), base.alias("base"), "spelled", "general", scores.alias("scores"))
    return scored, {lang: math.log10(x) for lang, x in other.items()}, n


def _look_up(docs: DataFrame, frequent: list[tuple], other: dict[str, float]) -> DataFrame:
    """Sums over each document's frequent words, and its other words.  ``place`` is unique."""
    table = docs.sparkSession.sparkContext.broadcast({bytes(w): (int(k), *rest) for w, k, *rest in frequent})

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, place = table.value.get, TaskContext.get().partitionId() << 40
        for batch in batches:
            out, rest, ends = [], [], [0]
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words = (text or b"").lower().split()
                words.append(b"")
                known, base, score, spelled, off = 0, 0.0, 0.0, 0.0, other.get(lang, 0.0)
                for word, n in Counter(words).items():
                    hit = find(word)
                    if hit is None:
                        rest += [word] * n
                    else:
                        known += n * hit[0]
                        base += n * hit[1]
                        spelled += n * hit[2]
                        own = hit[4].get(lang)
                        score += n * (hit[3] + off if own is None else own)
                ends.append(len(rest))
                out.append((place, len(words), known, base, score, spelled))
                place += 1
            kinds = [pa.int64()] * 3 + [pa.float64()] * 3
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), batch.column("lang"), *columns,
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rest, pa.binary()))],
                ["doc_id", "held_out", "lang", "place", "n_tokens", "n_known", "base_score", "score", "spelled_score", "rest"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        looked_up, f"doc_id {key}, held_out boolean, lang string, place long, n_tokens long, n_known long, "
                   "base_score double, score double, spelled_score double, rest array<binary>")


def score_documents(docs: DataFrame, held_out: Column, vocabulary: str, frequent: int = 50_000) -> DataFrame:
    """log10 probability of every document, learned from those not ``held_out``.

    Texts are lower-cased (A-Z) words and an end token, also for NULL and empty
    ones.  ``base_score`` is that of a plain word model and ``spelled_score`` that of
    the lattice of pieces without whole words; ``n_known`` counts the tokens seen in
    training, ``train_tokens`` all tokens there.  A NULL language counts as an empty
    one.  ``vocabulary`` is a byte-level BPE file; ``frequent`` words are kept in
    every task.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = materialize(_count_words(docs))
    scored, other, train_tokens = _scores(materialize(_with_spelling(words, read_spec(vocabulary))))
    top = words.where("total > 0").orderBy(F.desc("total"), "word").limit(frequent).select("word")
    kept = materialize(scored.join(F.broadcast(top), "word", "left_semi")).collect()
    found = materialize(_look_up(docs, kept, other))
    off = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in (other or {"": 0.0}).items() for x in pair]),
                                      F.col("lang")), F.lit(0.0))
    own = F.coalesce(F.try_element_at("scores", F.col("lang")), F.col("general") + off)
    rare = (found.select("place", "lang", F.explode("rest").alias("word")).join(scored, "word")
            .groupBy("place").agg(F.sum(F.col("known").cast("long")).alias("known"), F.sum("base").alias("base"),
                                  F.sum(own).alias("own"), F.sum("spelled").alias("spelled")))
    zero = F.lit(0)
    return found.join(rare, "place", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("own", zero)).alias("score"),
        (F.col("spelled_score") + F.coalesce("spelled", zero)).alias("spelled_score"))
