"""Fingerprints from spot signatures: short chains of content words after common words.

Common words occur all over running text but hardly in menus and boilerplate,
so the chains that follow them mark a text's own content.  A fingerprint is the
set of a text's chains; two texts are as alike as their sets overlap (Jaccard).
Sets whose sizes differ too much can't be alike, and needn't be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import materialize

#: Ends of lines and of sentences in many scripts.
STOPS = r"[\n.!?…。！？｡।؟۔։።]"
#: Letters of scripts written without spaces; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Without a common word or stop, a new chain starts after this many words.
LONGEST_STRETCH = 4
#: Rows are dealt into this many ranges at most.
MOST_RANGES = 2000


def _spaced(text: Column) -> Column:
    """Lower-case text in which every word stands apart; NULL counts as empty."""
    text = F.lower(F.coalesce(text, F.lit("")))
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(F.regexp_replace(text, f"({UNSPACED})", " $1 "))


def common_words(docs: DataFrame, most: int = 20, least: int = 100) -> list[str]:
    """The ``most`` frequent words of each ``lang`` over all texts; each occurs ``least`` times or more."""
    words = docs.select("lang", F.explode(F.split(_spaced(F.col("text")), r"[^\p{L}]+")).alias("word"))
    counts = words.where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    frequent = counts.withColumn("rank", rank).where(F.col("rank") <= most)
    return sorted({row.word for row in frequent.select("word").collect()})


def one_of(words: list[str]) -> str:
    """A pattern for any of ``words`` that looks at each letter once."""
    rest: dict[str, list[str]] = {}
    for word in words:
        rest.setdefault(word[:1], []).append(word[1:])
    branches = "|".join(letter + one_of(tails) for letter, tails in rest.items() if letter)
    return f"(?:{branches})" + "?" * ("" in rest) if branches else ""


def signatures(text: Column, common: list[str], chain: int = 2) -> Column:
    """Sorted distinct hashes of a text's chains, as ``array<int>``.

    A chain is the content words, ``chain`` at most, between a word of ``common``
    and the next one.  Starts of lines and sentences count as common words, and
    long stretches without any are divided, so chains come from all parts of a
    text in any language.  A text without chains has one hash, of itself; NULL
    counts as empty.
    """
    starts = STOPS + (rf"|(?<!\p{{L}}){one_of(common)}(?!\p{{L}})" if common else "")
    more = r"(?:[^\p{L}]+\p{L}+)"
    part = rf"(\p{{L}}+{more}{{0,{chain - 1}}}){more}{{0,{max(0, LONGEST_STRETCH - chain)}}}"
    text = _spaced(text)
    chains = F.flatten(F.transform(F.split(text, starts), lambda x: F.regexp_extract_all(x, F.lit(part), F.lit(1))))
    hashes = F.array_sort(F.array_distinct(F.transform(chains, lambda x: F.hash(x))))
    return F.coalesce(F.nullif(hashes, F.array().cast("array<int>")), F.array(F.hash(text)))


def fingerprint(signatures: Column) -> Column:
    """The set as text: eight hexadecimal digits for each signature, in order."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; zero, without comparing them,
    if their sizes alone keep it below ``least``."""
    sizes = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(sizes < least, 0.0).otherwise(common / (F.size(a) + F.size(b) - common))


def range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search; -1 for NULL."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.when(value.isNull(), -1).otherwise(0)
    listed = F.array(*map(F.lit, bounds)).cast("array<long>")
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(listed, at + step - 1) <= value, at + step).otherwise(at))
    return F.when(value.isNull(), -1).otherwise(found)


def with_next(docs: DataFrame, order: str, columns: list[str], range_rows: int = 4000,
              derived: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` from the row that follows by the
    integer column ``order``; the first row follows the last.

    ``derived`` columns, which may be among ``columns``, are made from a row once it is
    where its neighbours are, so that they aren't shuffled.

    Rows are dealt into ranges of ``order`` with about equally many rows, each
    ``range_rows`` or more, and each range also gets the first row of the next one.
    Rows with equal values are in the order of ``columns``; NULL comes first.
    """
    count = min(MOST_RANGES, docs.count() // range_rows)
    shares = [k / count for k in range(1, count)]
    bounds = docs.agg(F.percentile_approx(order, shares, 10 * count)).first()[0] if shares else []
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       range_of(F.col(order), sorted(set(bounds or []))).alias("range"))
    every = Window.orderBy("range")  # a row for each range
    firsts = rows.groupBy("range").agg(F.min(f"row.{order}").alias("first"))
    last = firsts.agg(F.max("range")).first()[0]
    firsts = materialize(firsts.select("first", F.coalesce(F.lag("range").over(every), F.lit(last)).alias("before")))
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                     F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))
    placed = (rows.join(firsts, rows["row"][order].eqNullSafe(firsts["first"]), "left")
              .select("row", F.explode(F.filter(places, lambda x: x["range"].isNotNull())).alias("place")))
    if derived:
        kept = [F.col(f"`{c}`") for c in docs.columns]
        placed = (placed.repartition("place.range").select("place", "row.*").withColumns(derived)
                  .select("place", F.struct(*kept, *derived).alias("row")))
    values = [F.col(f"row.{c}") for c in columns]
    inside = Window.partitionBy("place.range").orderBy("place.guest", f"row.{order}", *values)
    following = F.lead(F.struct(*[v.alias(c) for v, c in zip(values, columns)])).over(inside)
    return placed.withColumn("next", following).where("not place.guest").select("row.*", "next")
