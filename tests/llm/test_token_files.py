"""Token files give back what the tokenizers library encodes, in the order of the documents' ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.bpe import read_spec
from strata.llm.byte_level import ByteLevelEncoder
from strata.llm.parts import groups
from strata.llm.token_files import TokenFile, read_tokens, write_tokens

#: Made-up pieces of text that are easily cut at the wrong place.
ODD = [" ", "  ", "\n", "\t ", "a", "B", "'s", " 'll", "9", "é", "日本", " ", "　", "<|endoftext|>", "🙂", "\r\n", ".",
       "\x1c", "\x00", "word "]


@pytest.fixture(scope="module")
def encoders():
    import os

    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return ByteLevelEncoder(spec), Tokenizer.from_str(spec)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(ODD), max_size=12).map("".join) | st.none(), min_size=1, max_size=6))
def test_ids_equal_the_librarys(encoders, texts):
    own, library = encoders
    ids, counts = own.encode(pa.array(texts, pa.string()))
    expected = [library.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert counts.tolist() == [len(x) for x in expected]
    assert ids.tolist() == sum(expected, [])


def test_groups_hold_every_text_once():
    texts = pa.array([b"x" * n for n in (5, 0, 30, 1, 1, 1, 9)])
    found = list(groups(texts.slice(1), 10))
    assert [start for start, _ in found] == [0, 1, 2, 5]
    assert pa.concat_arrays([part for _, part in found]).equals(texts.slice(1))


def test_files_hold_every_document_in_order(spark, docs, byte_file, scratch, encoders):
    texts = {r.doc_id: r.text for r in docs.collect()}
    docs = docs.repartition(3)
    repeated = docs.unionByName(docs.where("doc_id = 4")).unionByName(docs.selectExpr("NULL doc_id", "text", "lang", "counts"))
    index = write_tokens(repeated, byte_file, scratch, end_token=7)
    found = read_tokens(index).orderBy("start").collect()
    expected = {i: [*encoders[1].encode(text or "", add_special_tokens=False).ids, 7] for i, text in texts.items()}
    assert [r.doc_id for r in found] == [None] * len(texts) + sorted([*texts, 4])
    start = 0
    for row in found:
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.doc_id is None or ids == expected[row.doc_id]
        start += len(ids)
    parts = index.orderBy("first_doc").collect()
    assert sum(p.tokens for p in parts) == start
    first = next(p for p in parts if p.docs)
    file = TokenFile(first.path, first.id_bits)
    assert first.id_bits == 16 and file.offsets[-1] == first.tokens  # any window can be read by itself
    assert file.tokens(0, 3).tolist() == np.concatenate([np.frombuffer(r.tokens, "<u4") for r in found])[:3].tolist()


def test_an_empty_table_has_an_empty_index(spark, docs, byte_file, scratch):
    assert read_tokens(write_tokens(docs.limit(0), byte_file, scratch)).collect() == []
