"""Token ids of many texts at once under a byte-level BPE vocabulary.

Byte-level BPE never merges over the edges of white space.  So the texts of a
batch are cut there, each distinct part is encoded once, and the texts' ids are
gathered from the parts' ids by array operations.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from strata.llm.bpe import LETTERS
from strata.llm.parts import byte_ends, spread

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space beyond ASCII.
FAR_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Longer parts are left to the tokenizers library, whose time doesn't grow with their square.
LONG_PART = 500
BREAK = b"\n"


def part_bounds(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where joined texts can be cut so that each part is tokenized on its own.

    A run of white space stands apart, but for its last character: a space
    belongs to the word that follows, and anything else is a part by itself.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inner = ends[(ends > 0) & (ends < len(data))]
    before = np.concatenate([[False], space[:-1]])
    before[inner] = False
    following = np.concatenate([space[1:], [True]])
    following[inner - 1] = True  # a run at a text's end is whole
    last = np.flatnonzero(space & ~following)
    cut = np.zeros(len(data) + 1, bool)
    for at in (np.flatnonzero(space & ~before), last, last[data[last] != 32] + 1, ends):
        cut[at] = True
    return np.flatnonzero(cut)


class ByteLevelEncoder:
    """Encodes as the tokenizer file's library does; special tokens written out in a text become their ids."""

    def __init__(self, spec: str):
        model, added = json.loads(spec)["model"], json.loads(spec)["added_tokens"]
        special = {x["content"]: x["id"] for x in added}
        ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if ids != sorted(ids):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        to_byte = {letter: byte for byte, letter in LETTERS.items()}
        ranks = {bytes(map(to_byte.get, token)): i for token, i in model["vocab"].items() if token not in special}
        self.library = Tokenizer.from_str(spec)
        self.fast = Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.break_id = ranks[BREAK]
        self.special = list(special)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array, text after text, and each text's number of ids; NULL has none."""
        texts = pc.fill_null(texts, "")
        alone = pc.match_substring_regex(texts, FAR_SPACE)
        for token in self.special:
            alone = pc.or_(alone, pc.match_substring(texts, token))
        if not pc.any(alone).as_py():
            return self._encode_parts(texts.cast(pa.binary()))
        alone = alone.to_numpy(zero_copy_only=False)
        ids, counts = self._encode_parts(texts.filter(pa.array(~alone)).cast(pa.binary()))
        lists = np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else []
        own = iter(self.library.encode_batch(texts.filter(pa.array(alone)).to_pylist(), add_special_tokens=False))
        rest = iter(lists)
        lists = [np.array(next(own).ids, np.uint32) if x else next(rest) for x in alone]
        return np.concatenate(lists), np.array([len(x) for x in lists])

    def _encode_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ends = byte_ends(texts) if len(texts) else np.zeros(1, np.int64)
        if ends[0] == ends[-1]:
            return np.array([], np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        bounds = part_bounds(data, ends)
        parts = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        pool, sizes = self._encode_distinct(parts.dictionary)
        ids, begin = spread(pool, sizes, parts.indices.to_numpy())
        return ids, np.diff(begin[np.searchsorted(bounds, ends)])

    def _encode_distinct(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in turn, and how many each has."""
        ends = byte_ends(parts)
        final = np.frombuffer(parts.buffers()[2], np.uint8)[ends[1:] - 1]
        odd = (final == 32) | ((final >= 9) & (final <= 13)) | (np.diff(ends) > LONG_PART)
        words = parts.filter(pa.array(~odd)).to_pylist()
        ids = np.array(self.fast.encode_ordinary(BREAK.join(words).decode("utf-8", "replace")), np.uint32)
        breaks = np.flatnonzero(ids == self.break_id)  # no word holds one
        sizes = np.zeros(len(parts), np.int64)
        if words:
            sizes[~odd] = np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1
        ids = np.delete(ids, breaks)
        if odd.any():
            own = [self.library.encode(x.decode("utf-8", "replace"), add_special_tokens=False).ids
                   for x in parts.filter(pa.array(odd)).to_pylist()]
            sizes[odd] = [len(x) for x in own]
            pool = np.empty(sizes.sum(), np.uint32)
            is_odd = np.repeat(odd, sizes)
            pool[~is_odd], pool[is_odd] = ids, [i for x in own for i in x]
            return pool, sizes
        return ids, sizes
