"""The ready-made runs over stored tables against plain Python, column by column."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from strata.llm import queries


def _texts() -> list[str | None]:
    """Made-up texts: odd ones, copies, near copies and shared passages."""
    rnd = random.Random(8)
    names = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("n", "ra", "Sé", "lo.", "#1")]

    def words(n: int) -> list[str]:
        return [rnd.choice(names) for _ in range(n)]

    passage, long = " ".join(words(60)), words(400)
    near = [*long[:200], "changed", *long[201:]]
    texts = [None, "", " \t\n", "a", "One line\none line\nOne line\n\n!", "x <|endoftext|> y z　", " ".join(long),
             " ".join(long), " ".join(near), "日本語 🙂 ΑΣ ΣΑΣ", "the same three words " * 40]
    return texts + [" ".join([*words(rnd.randrange(5, 90)), passage, *words(rnd.randrange(30))]) for _ in range(15)]


TEXTS = dict(zip([5, 3, 12, 20, 21, 22, 30, 31, 32, 40, 41, *range(60, 90, 2)], _texts()))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    out = tmp_path_factory.mktemp("tables")
    ids = list(TEXTS)
    pq.write_table(pa.table({
        "doc_id": pa.array(ids, pa.int64()), "text": pa.array(TEXTS.values(), pa.string()),
        "lang": pa.array([None if i % 4 == 0 else "en" for i in ids], pa.string()), "source": ["made up"] * len(ids),
        "n_chars": pa.array([len(t or "") for t in TEXTS.values()], pa.int32())}), out / "documents.parquet")
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "quality": pa.array([1] * len(ids), pa.int32()),
                             "toxic": pa.array([0] * len(ids), pa.int32())}), out / "labels.parquet")
    return str(out)


def _rows(spark, query, folder: str) -> dict[int, object]:
    rows = query(spark, folder).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == len(found) and set(found) == set(TEXTS)
    return found


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _small(text: str | None) -> str:
    """A-Z in lower case, and nothing else."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_quality_columns(spark, folder):
    for i, row in _rows(spark, queries.document_quality, folder).items():
        words = _words(TEXTS[i])
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)})
        lines = [x for x in (TEXTS[i] or "").split("\n") if _words(x)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w),
                                   len(lines) - len(set(lines)), repeated, failed), i
        assert row.kept in ((False,) if failed else (True, False))


def test_token_columns(spark, folder):
    words, pieces = _library("word_bpe_49k.json"), _library("byte_bpe_50k.json")
    tokens = _rows(spark, queries.document_tokens, folder)
    counts = _rows(spark, queries.document_token_counts, folder)
    stored = _rows(spark, queries.stored_tokens, folder)
    start = 0
    for i in sorted(TEXTS):
        text = TEXTS[i] or ""
        ids = words.encode(text, add_special_tokens=False).ids
        assert tuple(tokens[i])[1:] == (len(ids), _sha(" ".join(map(str, ids))),
                                        _sha(words.decode(ids, skip_special_tokens=False))), i
        ids = pieces.encode(text, add_special_tokens=False).ids
        assert tuple(counts[i])[1:] == (len(text.encode()), len(ids), len(ids) > 512), i
        assert tuple(stored[i])[1:] == (start, len(ids) + 1, _crc([*ids, 0])), i
        start += len(ids) + 1


def test_packed_columns(spark, folder):
    library = _library("word_bpe_49k.json")
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}
    filled, reached = Counter(), Counter()
    rows = queries.packed_sequences(spark, folder).collect()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        own = ids[row.doc_id]
        assert (row.start, row.doc_tokens) == (reached[row.doc_id], len(own))
        reached[row.doc_id] += row.length
        assert row.ids_crc32 == _crc(own[row.start:row.start + row.length])
    assert reached == {i: len(x) for i, x in ids.items()} and max(filled.values()) <= 2048


def test_likelihood_columns(spark, folder):
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
    tokens = {i: [*_words(_small(t)), ""] for i, t in TEXTS.items()}
    seen = Counter(w for i, words in tokens.items() if not held_out[i] for w in words)
    n = sum(seen.values())
    for i, row in _rows(spark, queries.document_likelihood, folder).items():
        words = tokens[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[i], len(words), sum(w in seen for w in words), n), i
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + .5) / (n + .5 * (len(seen) + 1))) for w in words))
        assert row.score < 0


def test_near_copy_columns(spark, folder):
    codes = {}
    for i, text in TEXTS.items():
        words = _words(_small(text))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in codes}
    for _ in codes:
        least = {i: min(least[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 4) for i in codes}
    rows = _rows(spark, queries.document_near_copies, folder)
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {
        i: (f"{codes[i]:016x}", least[i]) for i in codes}
    assert least[31] == 30 and least[12] == least[5] == 3


def test_spot_signature_columns(spark, folder):
    rows = _rows(spark, queries.document_spot_signatures, folder)
    order = sorted(TEXTS)

    def likeness(a: str, b: str) -> float:
        a, b = ({x[k:k + 8] for k in range(0, len(x), 8)} for x in (a, b))
        return len(a & b) / len(a | b)

    for i, following in zip(order, [*order[1:], order[0]]):
        row, text = rows[i], TEXTS[i] or ""
        cut = len(text) // 4
        assert (row.n_chars, row.edited_sha256) == (
            len(text), _sha(text[:len(text) - cut] + (TEXTS[following] or "")[:cut])), i
        assert row.near_edited == pytest.approx(likeness(row.fingerprint, row.edited_fingerprint))
        assert row.near_next == pytest.approx(likeness(row.fingerprint, rows[following].fingerprint))
    assert rows[30].fingerprint == rows[31].fingerprint and rows[30].near_next == 1


def test_repeat_columns(spark, folder):
    seen, rows = set(), _rows(spark, queries.document_repeats, folder)
    for i in sorted(TEXTS):
        text = (TEXTS[i] or "").encode()
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(text[k:k + 100])
        assert tuple(rows[i])[1:] == (len(text), sum(gone), len(re.findall(b"\1+", gone)),
                                      _sha(bytes(x for x, g in zip(text, gone) if not g))), i


def test_url_verdicts(spark, tmp_path):
    """A rule decides where one fits; the model gives each other address a verdict."""
    hosts = {"ads.example.net": "net/", "www.example.org": "org/fr/", "shop.example.com": "example.com/de/"}
    urls = [None, "no scheme"] + [f"https://{host}/{'fr' if host.endswith('org') else 'de/x'}/{k}?a={k}"
                                  for host in hosts for k in range(40)] + ["http://EXAMPLE.net/en/1", "http://example.com/de/1"]
    pq.write_table(pa.table({"page_id": pa.array(range(len(urls)), pa.int64()), "url": pa.array(urls, pa.string()),
                             "html": pa.array([None] * len(urls), pa.string())}), tmp_path / "pages.parquet")
    rows = {r.page_id: r for r in queries.page_url_verdicts(spark, str(tmp_path)).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host = url.split("/")[2].lower() if "://" in (url or "") else ""
        rule = {"example.net": "example.net/en/", "example.com": "example.com/de/"}.get(host, hosts.get(host))
        assert (rows[i].host, rows[i].rule) == (host, rule), url
        assert rows[i].verdict in ({queries.URL_RULES[rule]} if rule else {"allow", "block"})
