"""Removing long passages that occur earlier in a collection of texts.

A byte goes if it lies in a run of ``WINDOW`` bytes that also starts earlier, in
a document with a smaller id or further up in the same one.  No machine sees all
suffixes of all texts.  Instead:

1. Every window is filed under the least hash of the grams inside it.  Equal
   windows have equal least hashes, and neighbouring windows mostly share
   theirs, so a file entry is a short stretch of text.
2. Stretches whose hash occurs nowhere else are unique.  Of stretches with the
   same text, all but the earliest are repeats.
3. What remains are stretches that agree in part, such as the edges of a shared
   passage.  Their text is gathered by hash, and a suffix array of it brings
   equal windows together.  Where a passage is so common that its stretches
   would crowd one task, their windows part ways by their own text, and each
   part has its own suffix array.

The suffix array is sorted in two stages: only suffixes smaller than their
successor are compared; the others follow from them in one scan over the
buckets of first letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from strata.llm.grouped import whole_groups
from strata.sources.store import materialize

WINDOW, GRAM = 100, 32
#: A stretch holds at most this many windows.
LONGEST = 256
#: Entries are looked through for repeats in groups of about this many before they are sent.
GROUP_ENTRIES = 200_000
#: Stretches that share a hash with more than this many others are filed again by single windows.
CROWD = 5_000
#: Single windows are made in groups of about this many.
GROUP_WINDOWS = 200_000
#: A span holds the document's tie-breaker from this bit on, and below it the first window from bit 9 on.
_TIE_BIT = 40
_TIES, _STARTS = 1 << 63 - _TIE_BIT, 1 << _TIE_BIT - 9


def differs(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of every run of ``GRAM`` bytes, built by doubling."""
    code, factor, size = text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        code = code[:-size] * np.uint64(factor) + code[size:]
        factor = factor * factor % 2**64
        size *= 2
    code ^= code >> np.uint64(32)
    code *= np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(29))


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """``(hash, first window, windows, looped)`` of a text's stretches.

    ``looped`` ones hold their least gram twice, so a window may repeat inside.
    """
    if len(text) < WINDOW:
        return (np.array([], np.uint64), *(np.array([], np.int64),) * 3)
    grams, width = gram_hashes(np.frombuffer(text, np.uint8)), WINDOW - GRAM + 1
    least = sliding(grams, width, np.minimum)
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    size = np.diff(np.append(start, len(least)))
    pad = np.zeros(width - 1, np.uint64)
    chosen = grams[grams == sliding(np.concatenate([pad, least, pad]), width, np.maximum)]
    twice = chosen[1:][chosen[1:] == chosen[:-1]]
    looped = np.isin(least[start], twice) if len(twice) else np.zeros(len(start), bool)
    if size.max() > LONGEST:
        parts = -(-size // LONGEST)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        size = np.minimum(np.repeat(size, parts) - step * LONGEST, LONGEST)
        start, looped = np.repeat(start, parts) + step * LONGEST, np.repeat(looped, parts)
    return least[start], start, size, looped.astype(np.int64)


def _file_entries(docs: DataFrame) -> DataFrame:
    """``(key, same, doc, span, repeat)`` for every stretch.

    ``span`` packs the document's tie-breaker, the first window, the number of
    windows less one, and whether it is looped, so that spans sort by position.
    ``same`` hashes the stretch's text.  Repeats found here need no partner any
    more, so they get a key of their own and don't crowd a common passage's task.
    A row that comes again has the same entries, which don't repeat each other.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            key, same, doc, span = (np.concatenate(x) for x in zip(*group)) if group else (np.array([], np.int64),) * 4
            key, same = key.view(np.int64).copy(), same.view(np.int64)
            order = np.lexsort((span, doc, same, key))
            order = order[differs(*(c[order] for c in (key, same, doc, span)))]
            key, same, doc, span = (c[order] for c in (key, same, doc, span))
            repeat = ~differs(key, same)
            key[repeat] ^= span[repeat] * 0x9E3779B1 + doc[repeat]
            group.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (key, same, doc, span, repeat)],
                                              ["key", "same", "doc", "span", "repeat"])

        for batch in batches:
            for doc, tie, text in zip(*(c.to_pylist() for c in batch.columns)):
                key, start, count, looped = stretches(text or b"")
                same = np.array([xxh64_intdigest(text[a:b]) for a, b in
                                 zip(start.tolist(), (start + count + WINDOW - 1).tolist())], np.uint64)
                group.append((key, same, np.full(len(key), doc),
                              tie << _TIE_BIT | start << 9 | (count - 1) << 1 | looped))
                size += len(key)
                if size > GROUP_ENTRIES:
                    yield flush()
                    size = 0
        yield flush()

    return docs.select("doc", "tie", F.col("text").cast("binary")).mapInArrow(
        entries, "key long, same long, doc long, span long, repeat boolean")


def _shared(entries: DataFrame, crowd: int) -> DataFrame:
    """``(key, doc, span, repeat, crowded)`` of stretches that are repeats or may hold some.

    ``crowded`` ones have more than ``crowd`` such stretches under their key.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            columns = [c.to_numpy() for c in group.columns]
            once = differs(*columns[:4])
            key, same, doc, span, repeat = (c[once] for c in columns)
            new_key, new_text = differs(key), differs(key, same)
            starts = np.flatnonzero(new_key)
            texts = np.repeat(np.add.reduceat(new_text.astype(np.int64), starts), np.diff(np.append(starts, len(key))))
            repeat = repeat | ~new_text
            kept = repeat | (texts > 1) | (span & 1 == 1)
            open_ones = np.add.reduceat((kept & ~repeat).astype(np.int64), starts)
            crowded = np.repeat(open_ones > crowd, np.diff(np.append(starts, len(key))))
            yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (key, doc, span, repeat, crowded)],
                                             ["key", "doc", "span", "repeat", "crowded"])

    return (entries.repartition("key").sortWithinPartitions("key", "same", "doc", "span")
            .mapInArrow(compared, "key long, doc long, span long, repeat boolean, crowded boolean"))


def suffix_order(text: np.ndarray, used: np.ndarray, depth: int) -> np.ndarray:
    """Positions in ``used``, sorted by the ``depth`` bytes that start there.

    ``used`` is ascending, and each of its positions is followed by others up to
    one whose suffix is smaller than its successor.  ``text`` goes on for
    ``depth`` bytes after the last one.
    """
    step = np.flatnonzero(text[1:] != text[:-1])  # where a run of equal bytes ends
    turn = step[np.minimum(np.searchsorted(step, used), len(step) - 1)]
    after = turn + 1
    rising = text[used] < text[after]
    direct = used[rising]
    windows = np.lib.stride_tricks.sliding_window_view(text, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(windows).view(f"S{depth}").ravel(), kind="stable")]
    rank = np.zeros(len(text), np.int64)
    falling, behind = used[~rising], after[~rising]
    first = np.argsort(text[falling], kind="stable")
    falling, behind = falling[first], behind[first]
    low = np.searchsorted(text[falling], np.arange(257))
    high = np.searchsorted(text[direct], np.arange(257))
    out, done = [], 0
    for letter in np.flatnonzero(np.diff(low) + np.diff(high)).tolist():
        part, rest = falling[low[letter]:low[letter + 1]], behind[low[letter]:low[letter + 1]]
        bucket = np.concatenate([part[np.lexsort((rank[rest], rest - part))], direct[high[letter]:high[letter + 1]]])
        rank[bucket] = done + np.arange(len(bucket))
        done += len(bucket)
        out.append(bucket)
    return np.concatenate(out)


def repeated_windows(texts: list[bytes], counts: np.ndarray) -> np.ndarray:
    """For each window of each text in turn, whether an earlier one equals it.

    Text ``i`` has ``counts[i]`` windows.
    """
    # a rising pair of bytes after each text ends every chain of falling suffixes
    data = np.frombuffer(b"\x00\x01".join(texts) + b"\x00\x01" + bytes(WINDOW + 2), np.uint8)
    begin = np.cumsum([0, *(len(x) + 2 for x in texts[:-1])])
    ends = begin + counts
    step = np.flatnonzero(data[1:] != data[:-1])
    rises = step[data[step] < data[step + 1]]
    until = rises[np.searchsorted(rises, ends - 1)] + 1  # through the next rising suffix
    size = until - begin
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    used = np.repeat(begin, size) + offset
    window = np.full(len(data), -1)
    valid = offset < np.repeat(counts, size)
    window[used[valid]] = np.arange(int(counts.sum()))
    order = suffix_order(data, used, WINDOW)
    order = order[window[order] >= 0]
    views = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[order])
    equal = (views[1:] == views[:-1]).all(axis=1)  # the common prefix reaches over the window
    group = np.flatnonzero(np.concatenate([[True], ~equal]))
    number = window[order]
    first = np.repeat(np.minimum.reduceat(number, group), np.diff(np.append(group, len(order))))
    out = np.zeros(int(counts.sum()), bool)
    out[number] = number != first
    return out


def single_windows(key: np.ndarray, doc: np.ndarray, span: np.ndarray, parts: list[bytes]) -> pa.RecordBatch:
    """``(key, doc, span, part)`` of each window of the given stretches, filed by its text.

    Those that repeat an earlier one given here have an empty ``part`` and a key of their own.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    size = np.array([len(x) for x in parts])
    count = size - WINDOW + 1
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(size) - size, count) + offset
    grams = gram_hashes(data)
    code = np.repeat(key, count).view(np.uint64)
    for shift in (*range(0, WINDOW - GRAM, GRAM), WINDOW - GRAM):  # all bytes of the window
        code = (code ^ grams[at + shift]) * np.uint64(0x9E3779B97F4A7C15)
    key, doc, span = code.view(np.int64), np.repeat(doc, count), np.repeat(span >> 9, count) + offset << 9
    order = np.lexsort((span, doc, key))
    order = order[differs(*(c[order] for c in (key, doc, span)))]
    key, doc, span = key[order], doc[order], span[order]
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at[order]]
    again = np.concatenate([[False], (windows[1:] == windows[:-1]).all(axis=1)]) & ~differs(key)
    key[again] ^= span[again] * 0x9E3779B1 + doc[again]
    ends = np.concatenate([[0], np.cumsum(np.where(again, 0, WINDOW))]).astype(np.int32)
    part = pa.Array.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(ends), pa.py_buffer(windows[~again].tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(span), part], ["key", "doc", "span", "part"])


def _partly_repeated(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``(doc, tie, start, end)`` of repeats inside stretches that agree in part."""
    wanted = (shared.where("not repeat").groupBy("doc", F.shiftright("span", _TIE_BIT).alias("tie"))
              .agg(F.collect_list(F.struct("key", "span", "crowded")).alias("parts")))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(key: np.ndarray, doc: np.ndarray, span: np.ndarray, parts: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(span), pa.array(parts, pa.binary())],
                                              ["key", "doc", "span", "part"])

        def flush(make, group: list[tuple]) -> Iterator[pa.RecordBatch]:
            if group:
                *columns, parts = zip(*group)
                yield make(*map(np.concatenate, columns), [x for part in parts for x in part])
                group.clear()

        for batch in batches:
            plain, crowds, windows = [], [], 0
            for doc, text, wanted in zip(*batch.columns):
                text, columns = text.as_py(), wanted.values
                key, span = columns.field("key").to_numpy(), columns.field("span").to_numpy()
                crowded = columns.field("crowded").to_numpy(zero_copy_only=False)
                for group, chosen in ((plain, ~crowded), (crowds, crowded)):
                    if chosen.any():
                        own = span[chosen]
                        start, count = own >> 9 & _STARTS - 1, (own >> 1 & LONGEST - 1) + 1
                        group.append((key[chosen], np.full(len(own), doc.as_py()), own, [
                            text[a:b] for a, b in zip(start.tolist(), (start + count + WINDOW - 1).tolist())]))
                        if group is crowds:
                            windows += int(count.sum())
                if windows > GROUP_WINDOWS:
                    yield from flush(single_windows, crowds)
                    windows = 0
            yield from flush(whole, plain)
            yield from flush(single_windows, crowds)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            doc, span = group.column("doc").to_numpy(), group.column("span").to_numpy()
            order = np.lexsort((span, doc))  # windows are numbered from the earliest
            order = order[differs(doc[order], span[order])]
            doc, span = doc[order], span[order]
            counts = (span >> 1 & LONGEST - 1) + 1
            parts = group.column("part").take(pa.array(order)).to_pylist()
            fresh = np.array([len(x) > 0 for x in parts])  # the others are known to be repeats
            again = np.ones(int(counts.sum()), bool)
            if fresh.any():
                again[np.repeat(fresh, counts)] = repeated_windows([x for x in parts if x], counts[fresh])
            entry = np.repeat(np.arange(len(doc)), counts)
            start = np.repeat(span >> 9 & _STARTS - 1, counts) + np.arange(len(again)) - np.repeat(
                np.cumsum(counts) - counts, counts)
            entry, start = entry[again], start[again]
            new = np.concatenate([[True], (np.diff(entry) != 0) | (np.diff(start) != 1)])[:len(entry)]
            last = np.concatenate([new[1:], [True]])[:len(entry)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc[entry[new]], span[entry[new]] >> _TIE_BIT, start[new], start[last] + WINDOW)],
                ["doc", "tie", "start", "end"])

    return (docs.join(wanted, ["doc", "tie"]).select("doc", F.col("text").cast("binary"), "parts")
            .mapInArrow(texts, "key long, doc long, span long, part binary")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(compared, "doc long, tie long, start long, end long"))


RUNS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


@F.arrow_udf(RUNS)
def merged(runs: pa.Array) -> pa.Array:
    """Joins runs that overlap or touch; each list is ascending."""
    offsets = runs.offsets.to_numpy()
    values = runs.values.slice(offsets[0], offsets[-1] - offsets[0])
    row = np.repeat(np.arange(len(runs)), np.diff(offsets)) << 40  # keeps rows apart
    start, end = values.field("start").to_numpy() + row, np.maximum.accumulate(values.field("end").to_numpy() + row)
    new = np.concatenate([[True], start[1:] > end[:-1]])[:len(start)]
    last = np.concatenate([new[1:], [True]])[:len(start)]
    ends = np.concatenate([[0], np.cumsum(new)])[offsets - offsets[0]]
    pairs = pa.StructArray.from_arrays([pa.array(start[new] - row[new]), pa.array(end[last] - row[last])], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)


@F.arrow_udf(T.BinaryType())
def _kept_bytes(text: pa.Array, runs: pa.Array) -> pa.Array:
    return pa.array((_without(x.as_py(), r.as_py()) for x, r in zip(text, runs)), pa.binary())


@F.arrow_udf(T.StringType())
def _kept_text(text: pa.Array, runs: pa.Array) -> pa.Array:
    def whole(text: bytes | None, runs: list[dict]) -> str | None:
        for run in runs:  # a character stays unless all its bytes go
            while run["start"] < run["end"] and text[run["start"]] & 0xC0 == 0x80:
                run["start"] += 1
            while run["start"] < run["end"] < len(text) and text[run["end"]] & 0xC0 == 0x80:
                run["end"] -= 1
        text = _without(text, runs)
        return None if text is None else text.decode("utf-8", "replace")

    return pa.array((whole(x.as_py(), r.as_py()) for x, r in zip(text, runs)), pa.string())


def _without(text: bytes | None, runs: list[dict]) -> bytes | None:
    if not runs:
        return text
    cuts = [0, *(x for run in runs for x in (run["start"], run["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def kept_bytes(text: Column, repeats: Column) -> Column:
    """The bytes of ``text`` outside ``repeats``, joined; NULL for NULL."""
    return _kept_bytes(text.cast("binary"), repeats)


def kept_text(text: Column, repeats: Column) -> Column:
    """``text`` without the characters that lie wholly in ``repeats``; NULL for NULL."""
    return _kept_text(text.cast("binary"), repeats)


def cut_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The rows of ``docs`` with a column ``repeats``: the removed runs of bytes,
    as an ascending array of structs ``start`` and ``end``; empty if there are none.

    Documents are in the order of ``doc_id`` (NULL first); rows that share an id
    count as documents of their own, in a fixed order, and equal ones as one.
    More than ``crowd`` stretches around a common passage are spread over tasks;
    the result is the same.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # any number of texts may lack an id, so the least ids tell them apart too
    without_id = F.lit(-2**63) + F.shiftrightunsigned(F.xxhash64("text"), 32)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), without_id).alias("doc"),
                        F.pmod(F.xxhash64("text"), F.lit(_TIES)).alias("tie"), "text", row.alias("row"))
    texts = keyed.select("doc", "tie", "text")
    shared = materialize(_shared(_file_entries(texts), crowd))
    start = F.shiftright("span", 9).bitwiseAND(_STARTS - 1)
    whole = shared.where("repeat").select(
        "doc", F.shiftright("span", _TIE_BIT).alias("tie"), start.alias("start"),
        (start + F.shiftright("span", 1).bitwiseAND(LONGEST - 1) + WINDOW).alias("end"))
    runs = (whole.unionByName(_partly_repeated(texts, shared)).groupBy("doc", "tie")
            .agg(merged(F.array_sort(F.collect_list(F.struct("start", "end")))).alias("repeats")))
    none = F.array().cast(RUNS)
    return keyed.drop("text").join(runs, ["doc", "tie"], "left").select("row.*", F.coalesce("repeats", none).alias("repeats"))


