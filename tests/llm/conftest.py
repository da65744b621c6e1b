from __future__ import annotations

import os

import pytest

# the tasks' Python workers import the library too
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

#: Made-up texts, some of them odd: NULL, empty, white space only, special tokens, letters of many scripts.
TEXTS = [None, "", " \t\n", "a", "The cat and the dog. The cat and the dog.", "x<|endoftext|>Y <|startoftext|>",
         "ΑΣ ΣΑΣ İstanbul ﬁ é", "日本語 🙂 1234", "don't I'LL 's''s", "one two three four five " * 400, "#$% | <>" * 30,
         "one two three four five " * 400]


@pytest.fixture()
def docs(spark):
    rows = [(i, text, None if i % 3 == 0 else "en", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, counts string")


@pytest.fixture()
def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def byte_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
