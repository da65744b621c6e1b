"""Text operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import json
import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (bpe, html_text, lattice, packing, quality, simhash, spotsigs, suffixes, token_counts,
                        url_filter)


def test_page_layout():
    html = ("<title>no</title><p>One <b>two<p hidden>no<p style='display: none'>no<ul><li>a<li>b<ol start=3><li>x"
            "</ol></ul><table><tr><th>Name<th>N<tr><td>Alpha<td>1</table><script>no</script>end")
    assert html_text.render(html) == "One two\n\n- a\n- b\n  3. x\n\nName   N\nAlpha  1\n\nend"
    assert html_text.render(None) is None and html_text.render("") == ""
    assert html_text.render("<div>" * 5000 + "deep") == "deep"


def test_page_parts_that_are_easily_lost():
    assert html_text.render("<p>A <svg/>Hello</p>") == "A Hello"
    assert html_text.render("<p>A<svg><path/><text>no</text><g/></svg>B") == "AB"
    assert html_text.render("<div style='visibility:hidden'>no<br><b style='visibility: visible'>yes</b>no</div>") == "yes"
    assert html_text.render("<div style='display:none'>no<b style='visibility: visible'>no</b></div>") == ""
    for page in ("<div>" * 100_000 + "deep", "<b>" * 100_000 + "</i>" * 100_000 + "deep"):
        began = time.process_time()
        assert html_text.render(page) == "deep"
        assert time.process_time() - began < 20


def test_cells_that_span_others_keep_the_columns():
    html = ("<table><tr><th rowspan=2>Name<th colspan=2>Points at home<th>Sum<tr><td>1<td>2<td>3"
            "<tr><td>Alpha<td>44<td>5<td>49</table>")
    assert html_text.render(html) == "Name   Points at home  Sum\n       1   2           3\nAlpha  44  5           49"


@pytest.mark.parametrize("body", ["<body><p>seen", "<p>seen", "seen", "<b>seen</b>", "</head><body>seen"])
def test_head_ends_where_the_body_begins(body):
    head = "<html><head>\n<meta charset=utf-8><title>no</title> <style>no</style><noscript><p>no</noscript>\n"
    assert html_text.render(head + body) == "seen"


def test_quality_counts_and_bound():
    text = "a b c x\na b c y\na b c x\n\n# Z!"
    counts = dict(zip(quality.COUNTS, quality.count_text(text.encode())))
    assert counts == {"n_words": 14, "word_chars": 15, "n_symbols": 1, "n_lines": 4, "n_dup_lines": 1,
                      "n_repeat_words": 11, "n_upper": 1, "n_exclaims": 1}
    exact = sum(math.comb(50, k) * 0.1**k * 0.9**(50 - k) for k in range(4))
    assert quality.tail_probability(3, 50, 0.1) == pytest.approx(exact)


def test_quality_keeps_good_documents(spark):
    good, junk = "plain words of some length here " * 3, "so# many% signs$ here& now* "
    body = " ".join(f"w{k}" for k in range(60))
    rows = [(i, (junk * 20 if i % 4 == 0 else good) + body, "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    measures = quality.measured(docs).withColumn("counts", F.col("counts").withField("n_repeat_words", F.lit(0)))
    cutoffs = quality.learn_cutoffs(measures, labels)
    judged = measures.join(cutoffs, "stratum").groupBy((F.col("doc_id") % 4 == 0).alias("junk")).agg(
        F.avg(quality.passes(F.col("levels"), F.col("cutoffs")).cast("int")).alias("kept"))
    assert {r.junk: r.kept for r in judged.collect()} == {True: 0.0, False: 1.0}
    none = quality.learn_cutoffs(measures.limit(20), labels)  # too few labels to prove anything
    assert none.where(F.exists("cutoffs", lambda c: c < quality.NEVER)).count() == 0


def test_tokens_equal_the_library(docs, word_file, byte_file, spark):
    words, pieces = Tokenizer.from_file(word_file), Tokenizer.from_file(byte_file)
    rows = docs.select("text", bpe.encode(F.col("text"), word_file).alias("ids"),
                       token_counts.token_count(spark, F.col("text"), byte_file).alias("n"))
    for row in rows.withColumn("back", bpe.decode(F.col("ids"), word_file)).collect():
        ids = words.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == words.decode(ids, skip_special_tokens=False)
        assert row.n == len(pieces.encode(row.text or "", add_special_tokens=False).ids)


def test_spellings_sum_over_all_segmentations():
    pieces = [lattice.START, lattice.START + "a", "a", "b", "ab", "aab"]
    tree, end = lattice.piece_scores(pieces, np.arange(6), 3)
    log = {p: lattice.log_sum([_walk(tree, p)]) for p in pieces}

    def total(rest):
        return 1.0 if not rest else sum(math.exp(log[p]) * total(rest[len(p):]) for p in pieces if rest.startswith(p))

    assert lattice.spelling(b"aabab", tree, end) == pytest.approx(
        math.log10(total(lattice.START + "aabab") * math.exp(end)))


def _walk(tree, piece):
    for letter in piece:
        tree = tree[letter]
    return tree[""]


def test_likelihood_counts(docs, byte_file):
    rows = lattice.score_documents(docs, F.col("doc_id") == 3, byte_file, frequent=2).orderBy("doc_id").collect()
    texts = [(r.text or "").encode().lower().split() + [b""] for r in docs.orderBy("doc_id").collect()]
    seen = Counter(w for i, words in enumerate(texts) if i != 3 for w in words)
    n, v = sum(seen.values()), len(seen)
    for row, words in zip(rows, texts, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + .5) / (n + .5 * (v + 1))) for w in words))
        assert row.score < 0 and row.spelled_score < 0


def test_likelihoods_of_all_words_sum_to_one(spark, tmp_path):
    """Over an alphabet of two letters and words of up to nine, longer ones have hardly any share."""
    vocab = [lattice.START, "a", "b", "ab", lattice.START + "a"]
    spec = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
            "pre_tokenizer": None, "post_processor": None, "decoder": None,
            "model": {"type": "BPE", "vocab": {p: i for i, p in enumerate(vocab)},
                      "merges": [["a", "b"], [lattice.START, "a"]]}}
    file = tmp_path / "tiny.json"
    file.write_text(json.dumps(spec))
    words = ["".join(w) for n in range(10) for w in itertools.product("ab", repeat=n)]
    seen = [("a ab b a", "x"), ("ab", "x"), ("b b", "y"), ("", "y"), ("a", None)] * 3
    rows = [(i, text, lang) for i, (text, lang) in enumerate(seen)]
    rows += [(1000 + i, word, lang) for lang in ("x", "y", "z") for i, word in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = lattice.score_documents(docs, F.col("doc_id") >= 1000, str(file), frequent=2).where("held_out")
    scored = docs.where("doc_id >= 1000").join(found, "doc_id").collect()
    for lang in "xyz":  # no text in the last one was seen
        score = {r.text: r.score for r in scored if r.lang == lang}
        total = sum(10 ** (score[w] - score[""]) for w in words if w) + 10 ** score[""]  # each text ends with an empty word
        assert total == pytest.approx(1, abs=3e-3)


@pytest.mark.parametrize("shard_rows", [50_000, 40])
def test_near_duplicates_link_every_close_pair(spark, shard_rows):
    rnd = random.Random(2)
    codes = []
    for _ in range(5):
        center = rnd.getrandbits(63)
        codes += [center ^ sum({1 << rnd.randrange(63) for _ in range(rnd.randrange(8))}) for _ in range(60)]
    want = list(range(len(codes)))
    for i in want[:]:
        todo = [i] if want[i] == i else []
        while todo:
            a = todo.pop()
            for b in range(i + 1, len(codes)):
                if want[b] > i and (codes[a] ^ codes[b]).bit_count() <= 4:
                    want[b] = i
                    todo.append(b)
    rows = spark.createDataFrame(list(enumerate(codes)), "doc_id long, fingerprint long")
    got = simhash.near_duplicates(rows, 4, shard_rows).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == want


def test_stages_keep_columns_of_any_name(spark):
    names = ["kept", "identity", "repeats", "row", "component_id", "fingerprint", "counts", "stratum"]
    text = " ".join(f"w{k}" for k in range(80))
    docs = spark.createDataFrame([(1, text, "en", "s", len(text), *names), (2, text + " x", "en", "s", len(text), *names)],
                                 "doc_id long, text string, lang string, source string, n_chars int, "
                                 + ", ".join(f"{c} string" for c in names))
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and all(tuple(r)[5:] == tuple(names) for r in out.collect())


def test_one_document_stays_of_each_group(spark):
    a, b, c, d, e = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcde")
    rows = [(None, a), (None, a), (None, b), (3, d), (3, d), (3, a), (4, e), (5, e), (5, c), (6, c), (3, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (3, d), (4, e), (5, c)])


def test_packing_places_each_token_once(docs, word_file):
    library = Tokenizer.from_file(word_file)
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    rows = packing.pack(docs, word_file, length=64).collect()
    found = {i: [] for i in ids}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(found[row.doc_id])
        found[row.doc_id] += np.frombuffer(row.tokens, "<u4").tolist()
    assert found == ids
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 64


def test_packing_may_cut_after_every_sentence():
    rnd = random.Random(6)
    for _ in range(20):
        ids = np.array([rnd.random() < 0.2 for _ in range(400)], int)  # 1 ends a sentence
        ends = np.array([150, 400])
        cuts, penalty = packing.candidates(ids, ends, np.array([False, True]))
        assert set(np.flatnonzero(ids) + 1) <= set(cuts.tolist())
        fees = dict(zip(cuts.tolist(), penalty.tolist()))

        def price(start, end):
            size = end - start
            return fees[end] + (0 if size & (size - 1) == 0 else 64 - size)

        least = {0: 0}
        for end in fees:
            least[end] = min(least[start] + price(start, end) for start in least if end - start <= 64)
        found = packing.best_cuts(cuts, penalty, 64)
        assert sum(price(a, b) for a, b in zip([0, *found], found)) == least[400]


def test_spot_signatures(spark):
    rows = [(1, "The quick fox and the lazy dog"), (2, "the quick fox, and the LAZY dog"), (3, None), (4, "123"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", spotsigs.signatures(F.col("text"), ["and", "the"]).alias("s")).collect()}
    assert got[3] == got[5] != got[4] and len(got[1]) == 2
    following = spotsigs.with_next(docs, "doc_id", ["text"], 2).select("doc_id", "next.text").collect()
    assert dict(map(tuple, following)) == {1: rows[1][1], 2: None, 3: "123", 4: "", 5: rows[0][1]}


def test_next_rows_of_widely_spread_ids(spark):
    ids = [-2**63, -5, *range(40), 2**62, 2**63 - 1]
    docs = spark.createDataFrame([(i, str(i), "a", "b") for i in ids], "doc_id long, text string, bucket string, place string")
    for rows in (1, 7, 4000):
        found = spotsigs.with_next(docs.repartition(4), "doc_id", ["text"], rows).collect()
        assert {r.doc_id: r.next.text for r in found} == dict(zip(ids, map(str, [*ids[1:], ids[0]])))
        assert {(r.bucket, r.place) for r in found} == {("a", "b")}


def test_spot_signatures_see_edits_in_any_language(spark):
    # made-up one-line texts that begin alike and differ later
    pairs = [("ru", "Старый дом и сад стоят у реки и мост", "Старый дом и лес растет у моря и скала"),
             ("zh", "今天天气很好我们去公园散步", "今天天气很好他想在家里读书"),
             ("el", "Παλιό σπίτι κοντά ποτάμι μεγάλο δάσος", "Παλιό σπίτι κοντά ποτάμι μικρή πόλη")]
    docs = spark.createDataFrame(pairs, "lang string, text string, other string")
    common = spotsigs.common_words(docs, least=2)
    assert "и" in common and "дом" not in common
    for words in (common, []):
        a, b = (spotsigs.signatures(F.col(c), words) for c in ("text", "other"))
        assert all(0 < row[0] < 1 for row in docs.select(spotsigs.likeness(a, b)).collect())


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 3, 0])
def test_repeats_match_brute_force(spark, crowd):
    rnd = random.Random(4)
    passage = "".join(rnd.choice("abcdé ") for _ in range(300))
    texts = [None, "", "a" * 350, "ab" * 200]
    for _ in range(30):
        a = rnd.randrange(150)
        texts.append("".join(rnd.choice("xyz") for _ in range(40)) + passage[a:a + rnd.randrange(80, 150)] + "a" * rnd.randrange(150))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = suffixes.cut_repeats(docs, crowd).withColumn("kept", suffixes.kept_bytes(F.col("text"), F.col("repeats")))
    seen = set()
    for row in cut.orderBy("doc_id").collect():
        text = (row.text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(text[i:i + 100])
        assert bytes(row.kept or b"") == bytes(x for x, g in zip(text, gone) if not g), row.doc_id


def test_rows_delivered_twice_keep_their_text(spark):
    rnd = random.Random(5)
    passage, *rest = ("".join(rnd.choice("abcdef ") for _ in range(200)) for _ in range(5))
    texts = [(None, rest[0]), (None, rest[1]), (7, passage + rest[2]), (8, rest[3] + passage)]
    for parts in (1, 8):  # copies in one task and in several
        docs = spark.createDataFrame(texts * 2, "doc_id long, text string").repartition(parts)
        for crowd in (suffixes.CROWD, 0):
            kept = suffixes.cut_repeats(docs, crowd).select("doc_id", suffixes.kept_text(F.col("text"), F.col("repeats")))
            assert Counter(map(tuple, kept.collect())) == Counter([*texts[:3], (8, rest[3])] * 2)


def test_url_rules_and_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x=1", "https://b.net/de", "http://c.net", "http://xnet/en/", "ftp://q.org/a#b"]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls * 3)), "page_id long, url string"), rules)
    rows = {r.page_id: tuple(r)[1:4] for r in got.collect()}
    assert [rows[i] for i in range(7)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("b.net", "/de", "net/"),
        ("c.net", "", None), ("xnet", "/en/", None), ("q.org", "/a", None)]


def test_empty_tables(spark, word_file, byte_file):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert packing.pack(docs, word_file).count() == 0
    assert suffixes.cut_repeats(docs).count() == 0
    assert spotsigs.with_next(docs, "doc_id", ["text"]).count() == 0
    assert lattice.score_documents(docs, F.lit(False), byte_file).count() == 0
    prints = docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    assert simhash.near_duplicates(prints).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.clean_documents(docs, quality.learn_cutoffs(quality.measured(docs), labels)).count() == 0
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), {"net/": "block"}).count() == 0
