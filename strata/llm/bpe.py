"""Byte-pair encoding with a pair occurrence index, and decoding.

Pre-tokens that a task has not met before are encoded together: an index maps each
mergeable pair to all its positions, and the pairs are merged in ascending
rank, wherever they occur, while their neighbours' entries are updated.  A
word's tokens are kept for its next occurrence, in a store of bounded size.

The tokenizer is a JSON file of a BPE model with an end-of-word suffix, whose
pre-tokenizer keeps the matches of one pattern.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from strata.llm.parts import groups, spread

#: Letters beyond these scripts may be newer than the tokenizer's own tables, so it splits such texts itself.
FAR = regex.compile(r"[^\x00-\u052f\u1e00-\u1fff\u2010-\u206e\u20a0-\u20bf]")
#: A task forgets its words, or pre-tokens, when it holds this many.
MOST_WORDS, MOST_PIECES = 500_000, 200_000
#: A pair with so many positions is merged at all of them by array operations.
MANY = 40


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    itself where it is printable, otherwise the next free letter from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(free)) for b in range(256)]


LETTERS = dict(enumerate(byte_letters()))


class PairIndexEncoder:
    """Token ids of texts; ids are kept and joined as little-endian 32-bit bytes."""

    #: Texts are encoded in groups of about this many bytes: many new words share one index.
    group_bytes = 8_000_000

    def __init__(self, text: str):
        spec = json.loads(text)
        model, steps = spec["model"], {x["type"] for x in spec["normalizer"]["normalizers"]}
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if steps != {"NFC", "Replace", "Lowercase"} or split["type"] != "Split" or not split["invert"]:
            raise ValueError("the tokenizer must lower-case NFC text and keep a pattern's matches")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.splitter = Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.suffix = suffix
        self.tokens = dict(vocab) | {x["content"]: x["id"] for x in spec["added_tokens"]}
        library = Tokenizer.from_str(text)
        self.normalizer, self.model = library.normalizer, library.model
        self.special = {x["content"]: np.uint32(x["id"]).tobytes() for x in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.inner = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.last = np.array([vocab[c + suffix] for c in byte_letters()], np.int64)
        self.merges, self.rank = [], {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges.append((vocab[a], vocab[b], vocab[a + b]))
            self.rank[vocab[a] << 32 | vocab[b]] = rank
        made = {merged: rank for rank, (_, _, merged) in enumerate(self.merges)}
        # no merge makes a pair that should have gone first
        self.ordered = len(made) == len(self.merges) and all(
            max(made.get(a, -1), made.get(b, -1)) < rank for rank, (a, b, _) in enumerate(self.merges))
        self.pairs = np.array(sorted(self.rank), np.int64)
        self.ranks = np.array([self.rank[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[bytes, bytes] = {}
        self.known_pieces: dict[str, bytes] = dict(self.special)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each pre-token, by ascending rank over all of them at once."""
        texts = [p.encode() for p in pieces]
        ends = np.cumsum([len(x) for x in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        start = self.inner[data]
        start[ends - 1] = self.last[data[ends - 1]]
        following = np.arange(1, len(start) + 1)
        following[ends - 1] = -1
        previous = np.arange(-1, len(start) - 1)
        previous[np.concatenate([[0], ends[:-1]])] = -1
        # read and written one by one, and through the views all at once
        ids, after, before = (array("q", x.tobytes()) for x in (start, following, previous))
        views = [np.frombuffer(x, np.int64) for x in (ids, after, before)]
        places: dict[int, array] = {}
        active: list[int] = []
        self._file(np.flatnonzero(following >= 0), views, places, active)
        rank, merges = self.rank.get, self.merges
        while active:
            r = heapq.heappop(active)
            left, right, merged = merges[r]
            found = places.pop(r)
            if self.ordered and left != right and len(found) >= MANY:
                self._file(self._merge(found, merges[r], *views), views, places, active)
                continue
            found = sorted(found)
            for k, i in enumerate(found):
                if ids[i] != left:
                    continue  # a neighbouring merge has used this token
                j = after[i]
                if j < 0 or ids[j] != right:
                    continue
                ids[i], ids[j] = merged, -1
                after[i] = n = after[j]
                lower = False
                if n >= 0:
                    before[n] = i
                    q = rank(merged << 32 | ids[n])
                    if q is not None:
                        lower = q < r
                        if q in places:
                            places[q].append(i)
                        else:
                            places[q] = array("q", (i,))
                            heapq.heappush(active, q)
                p = before[i]
                if p >= 0:
                    q = rank(ids[p] << 32 | merged)
                    if q is not None:
                        lower = lower or q < r
                        if q in places:
                            places[q].append(p)
                        else:
                            places[q] = array("q", (p,))
                            heapq.heappush(active, q)
                if lower:  # the new pair goes first; the rest of this one waits
                    places[r] = array("q", found[k + 1:])
                    heapq.heappush(active, r)
                    break
        merged_ids = views[0]
        kept = merged_ids >= 0
        cuts = [0, *(np.cumsum(kept)[ends - 1] * 4).tolist()]
        out = merged_ids[kept].astype("<u4").tobytes()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _merge(found: array, merge: tuple[int, int, int], ids: np.ndarray, after: np.ndarray,
               before: np.ndarray) -> np.ndarray:
        """Merge one pair of two different tokens at all its positions, and return where new pairs begin."""
        left, right, merged = merge
        at = np.unique(np.frombuffer(found, np.int64))
        at = at[(ids[at] == left) & (after[at] >= 0)]
        at = at[ids[after[at]] == right]
        used = after[at]
        ids[at], ids[used] = merged, -1
        after[at] = following = after[used]
        before[following[following >= 0]] = at[following >= 0]
        previous = before[at]
        return np.unique(np.concatenate([at[following >= 0], previous[previous >= 0]]))

    def _file(self, at: np.ndarray, views: list[np.ndarray], places: dict[int, array], active: list[int]) -> None:
        """Add the pairs that begin ``at`` these positions to the index, by the pairs' ranks."""
        ids, after, _ = views
        pairs = ids[at] << 32 | ids[after[at]]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[found] == pairs
        at, ranks = at[known], self.ranks[found[known]]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        data = at.tobytes()
        for r, a, b in zip(ranks[cuts].tolist(), (8 * cuts).tolist(), [*(8 * cuts[1:]).tolist(), len(data)]):
            if r not in places:
                places[r] = array("q")
                heapq.heappush(active, r)
            places[r].frombytes(data[a:b])

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens and special tokens of a text, in order."""
        if "<" not in text:
            return self._plain_pieces(text)
        out: list[str] = []
        for part in self.split.split(text):
            out += [part] if part in self.special else self._plain_pieces(part)
        return out

    def _plain_pieces(self, text: str) -> list[str]:
        if not text.isascii():
            if FAR.search(text):
                return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
            # lower() writes a sigma at a word's end differently; the tokenizer doesn't
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return [text] if text.isalpha() else self.pattern.findall(text)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of texts in turn: their ids, and how many each text has (none for NULL).

        No token spans white space, so the distinct words of a group are looked up.
        """
        for _, group in groups(texts.cast(pa.binary()).fill_null(b""), self.group_bytes):
            split = pc.ascii_split_whitespace(group.cast(pa.string()))
            words = split.flatten().cast(pa.binary()).dictionary_encode()
            found = self.words(words.dictionary.to_pylist())
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids, begin = spread(np.frombuffer(b"".join(found), "<u4"), sizes, words.indices.to_numpy())
            ends = np.asarray(split.offsets)
            yield ids, np.diff(begin[ends - ends[0]])

    def words(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words."""
        if len(self.known) > MOST_WORDS:
            self.known = {}
        if len(self.known_pieces) > MOST_PIECES:
            self.known_pieces = dict(self.special)
        new = [w for w in words if w not in self.known]
        whole = {w: w.lower().decode() for w in new if w.isalpha()}  # in ASCII, such a word is one pre-token
        parts = {w: self.pieces(w.decode("utf-8", "replace")) for w in new if w not in whole}
        unseen = list({*whole.values(), *chain.from_iterable(parts.values())}.difference(self.known_pieces))
        if unseen:
            self.known_pieces.update(zip(unseen, self.encode_pieces(unseen)))
        find = self.known_pieces.__getitem__
        self.known.update(zip(whole, map(find, whole.values())))
        self.known.update((w, b"".join(map(find, pieces))) for w, pieces in parts.items())
        return list(map(self.known.__getitem__, words))

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether the token ends a sentence."""
        ends = np.zeros(max(self.tokens.values()) + 1, bool)
        ends[[i for token, i in self.tokens.items() if regex.search(r"[.!?][^\p{L}\p{N}]*$",
                                                                     token.removesuffix(self.suffix))]] = True
        return ends


class _Words(dict):
    """Ids of words, encoded when first looked up."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word):
        ids = self[word] = self.encode(word)
        return ids


class LibraryEncoder(PairIndexEncoder):
    """The same ids, with new pre-tokens merged one by one by the tokenizers library."""

    #: Words gain nothing from larger groups here, and smaller ones need less memory.
    group_bytes = 2_000_000

    def __init__(self, spec: str):
        super().__init__(spec)
        self.known, self.known_pieces = _Words(self._encode_word), _Words(self._encode_piece)
        self.known_pieces.update(self.special)

    def words(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        return list(map(self.known.__getitem__, words))

    def forget(self) -> None:
        """Free the words kept so far, and Arrow's unused buffers."""
        pa.default_memory_pool().release_unused()
        self.known.clear()
        self.known_pieces.clear()
        self.known_pieces.update(self.special)

    def _encode_word(self, word: bytes) -> bytes:
        if len(self.known_pieces) > MOST_PIECES:
            self.known_pieces.clear()
            self.known_pieces.update(self.special)
        pieces = self.pieces(word.decode("utf-8", "replace"))
        return self.known_pieces[pieces[0]] if len(pieces) == 1 else b"".join(map(self.known_pieces.__getitem__, pieces))

    def _encode_piece(self, piece: str) -> bytes:
        word = piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(LETTERS)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()


@lru_cache(maxsize=2)
def encoder(kind: type[PairIndexEncoder], spec: str) -> PairIndexEncoder:
    """One encoder per Python worker and tokenizer, so that tasks share its words."""
    return kind(spec)


def read_spec(path: str) -> str:
    """The tokenizer file's text; it travels to the tasks inside the function that uses it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column as ``array<int>``; a NULL text has none.

    Special tokens written out in a text become their ids; none are added.
    """
    spec = read_spec(tokenizer)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(text: pa.Array) -> pa.Array:
        ids, counts = zip((np.array([], np.uint32), np.zeros(1, np.int64)), *encoder(PairIndexEncoder, spec).encode(text))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                        pa.array(np.concatenate(ids).view(np.int32)))

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of token ids: the vocabulary's entries, joined by spaces where
    the tokenizer names no decoder.  Special tokens stay in the text."""
    spec = json.loads(read_spec(tokenizer))
    if spec["decoder"] is not None:
        raise ValueError("tokenizers with a decoder are not supported")
    by_id = {i: token for token, i in spec["model"]["vocab"].items()} | {
        x["id"]: x["content"] for x in spec["added_tokens"]}
    names = [by_id.get(i) for i in range(max(by_id) + 1)]

    @F.arrow_udf(T.StringType())
    def text(ids: pa.Array) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pa.array(names).take(ids.values)), " ")

    return text(ids)
