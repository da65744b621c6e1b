"""Token counts of texts without storing or shuffling their tokens.

A text's token count is the sum of its pre-tokens' counts.  The counts come
from two tiers: a table of the frequent pre-tokens, which is the tokenizer's own
vocabulary (50,000 entries, so always small enough to send to every task), and
a store in each worker for the rest, which are encoded when first met.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from strata.llm.bpe import LETTERS, read_spec

#: How byte-level BPE cuts text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A worker forgets its rare pre-tokens when it holds this many.
MOST_RARE = 300_000


@lru_cache(maxsize=2)
def _library(spec: str) -> tuple[Tokenizer, regex.Pattern]:
    tokenizer = Tokenizer.from_str(spec)
    added = sorted((x.content for x in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return tokenizer, regex.compile("|".join(map(regex.escape, added)) or r"(?!)")


def encoded_lengths(spec: str, pieces: list[str]) -> dict[str, int]:
    """Token count of each pre-token, merged by the tokenizer's own model."""
    tokenize = _library(spec)[0].model.tokenize
    return {p: len(tokenize(p.encode().decode("latin-1").translate(LETTERS))) for p in pieces}


def frequent_lengths(spec: str) -> dict[str, int]:
    """Token count of each vocabulary entry that is a whole pre-token."""
    to_byte = {c: b for b, c in LETTERS.items()}
    entries = []
    for token in Tokenizer.from_str(spec).get_vocab(with_added_tokens=False):
        try:
            entries.append(bytes(to_byte[c] for c in token).decode())
        except UnicodeDecodeError:
            pass  # a part of a character is never a pre-token
    return encoded_lengths(spec, [x for x in entries if PATTERN.fullmatch(x)])


class _Rare(dict):
    """Counts of the pre-tokens that a worker has met, by tokenizer."""


_RARE: dict[int, _Rare] = {}


def count(text: str, spec: str, frequent: dict[str, int]) -> int:
    rare = _RARE.setdefault(hash(spec), _Rare())
    special = _library(spec)[1]
    n = 0
    if special.search(text):  # a special token's text counts as that one token
        n = len(special.findall(text))
        parts = special.split(text)
    else:
        parts = [text]
    for part in parts:
        pieces = PATTERN.findall(part)
        new = [p for p in set(pieces) if p not in frequent and p not in rare]
        if new:
            if len(rare) > MOST_RARE:
                rare.clear()
                new = [p for p in set(pieces) if p not in frequent]
            rare.update(encoded_lengths(spec, new))
        n += sum([frequent.get(p) or rare[p] for p in pieces])
    return n


def token_count(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Tokens of a text column under a byte-level BPE file; 0 for NULL."""
    spec = read_spec(tokenizer)
    table = spark.sparkContext.broadcast((spec, frequent_lengths(spec)))

    @F.arrow_udf(T.LongType())
    def counts(text: pa.Array) -> pa.Array:
        spec, frequent = table.value
        return pa.array([count(x.as_py() or "", spec, frequent) for x in text], pa.int64())

    return counts(text)
