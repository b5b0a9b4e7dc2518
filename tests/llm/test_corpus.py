"""Corpus operators against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskspark.llm import decontamination, language, licenses, ngram_model, quality, repeats
from riskspark.llm import similarity, tokenization, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words in groups of near copies, with odd rows between them."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n ", "one", "One", "ß" * 300, "tiny text", "x " * 400]
    for size in (8, 40, 200):
        for _ in range(4):
            words = rng.choices(vocabulary, k=size)
            texts.append(" ".join(words))
            for edits in (0, 1, 2, size // 12):
                copy = list(words)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, and columns whose names clash with those of results."""
    rows = [(i, text, "clash", 1.0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double").repartition(3).cache()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_similar_groups(spark, docs):
    sets = []
    for text in TEXTS:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.SimilarityJoin(spark).groups(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert similarity.SimilarityJoin(spark).groups(docs.limit(0)).count() == 0


def unrepeated(texts: list[str | None]) -> dict[int, bytes]:
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        expected[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return expected


def test_repeats(docs):
    found = repeats.remove_repeats(docs)
    assert found.columns == [*docs.columns, "repeats"]
    assert {r.doc_id: bytes(r.kept_bytes) for r in found.select("doc_id", F.col("repeats.kept").alias("kept_bytes")).collect()} == unrepeated(TEXTS)


def test_common_line_fills_no_bucket(spark, monkeypatch):
    """A line in all documents, with other text around it, is not compared in one place."""
    rng = random.Random(13)
    line = "".join(rng.choices("abcdefgh ", k=80))
    texts = ["".join(rng.choices("abcdefgh ", k=100)) + line + "".join(rng.choices("abcdefgh ", k=100)) for _ in range(400)]
    texts += [text[60:240] for text in texts[:50]] + TEXTS
    compare = repeats._compare

    def bounded(key, table):
        assert table.num_rows - table.column("context").null_count < 300
        return compare(key, table)

    monkeypatch.setattr(repeats, "_compare", bounded)
    monkeypatch.setattr(repeats, "BUCKET_CONTEXTS", 100)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = repeats.remove_repeats(docs).select("doc_id", F.col("repeats.kept").alias("own")).collect()
    assert {r.doc_id: bytes(r.own) for r in found} == unrepeated(texts)


def test_repeated_rows_are_one_document(spark):
    """Rows with the same id and text keep it, in one partition or in several."""
    rng = random.Random(11)
    text, other = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    rows = [(1, text), (1, text), (None, other), (None, other), (2, text + "more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        found = repeats.remove_repeats(docs.repartition(parts)).select("doc_id", F.col("repeats.kept").alias("own"))
        kept = sorted((r.doc_id or 0, bytes(r.own).decode()) for r in found.collect())
        assert kept == [(0, other), (0, other), (1, text), (1, text), (2, "more")]


def test_probabilities(docs):
    tokens = [[*WORD.findall(lower(text)), None] for text in TEXTS]
    counts = Counter(t for i, own in enumerate(tokens) if i % 3 for t in own)
    n, v = sum(counts.values()), len(counts)
    for row in ngram_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert row.score < 0


def test_large_counts_keep_their_size():
    counts = np.array([0, 7, 64, 5_000_000, 5_000_000_000, 1 << 60])
    assert ngram_model._unpack(ngram_model._pack(counts), len(counts)).tolist() == counts.tolist()
    assert ngram_model.restore(ngram_model.quantise(counts)) == pytest.approx(counts, rel=0.03)


def test_shards_find_every_count():
    """However many shards there are, each key is found under its own name and no other."""
    rng = np.random.default_rng(4)
    pairs = np.unique(rng.integers(0, 1 << 53, 5000).astype(np.uint64) | np.uint64(1 << 30))
    for shards in (1, 3, 50):
        order, cuts, names = ngram_model._deal(1, pairs, shards)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = names[order[a:b]]
            assert (own[1:] > own[:-1]).all()
            trie = ngram_model.TrieShard(own[::2], np.arange(len(own[::2])) + 1, ngram_model._width(1, shards))
            assert trie.count(own)[::2].tolist() == list(range(1, len(own[::2]) + 1))
            assert not trie.count(own)[1::2].any()


def test_token_round_trip(docs):
    ranks = tokenization.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for row in tokenization.round_trip(docs, ranks).collect():
        assert bytes(row.decoded) == (TEXTS[row.doc_id] or "").encode()
    text = "some words  and\n\nlines, it's 12 " * 50
    encoding = tokenization._encoding(ranks)
    pieces = tokenization.split_safely(text, 40)
    assert len(pieces) > 10 and "".join(pieces) == text
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_licenses(spark):
    mit = licenses.TEMPLATES[0][1]
    texts = [None, "", f"(c) me. {mit.capitalize()}, and more", "Under the MIT License. under the mit license",
             "the gnu general public license, version 3", "cc by", "cc by-nc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.select("id", licenses.scan_licenses(F.col("text")).alias("f")).orderBy("id").collect()
    assert [r.f.labels for r in found] == ["", "", "mit", "mit", "gpl-3", "", "cc-by-nc"]
    assert (found[3].f.n_base, found[3].f.first_word, found[3].f.last_word) == (2, 0, 4)


def test_license_names_and_repeated_notices():
    """Restricted licences keep their own label, and every copy of a notice gets a span."""
    bsd = dict(licenses.TEMPLATES)["bsd"]
    n = len(bsd.split())
    by = "Licensed under a Creative Commons Attribution"
    texts = [f"{by} 4.0", f"{by}-NonCommercial 4.0", f"{by}-ShareAlike", f"{by}-NoDerivatives", f"{by}-NonCommercial-NoDerivs",
             f"{bsd}. one {bsd} two, {bsd}"]
    found = licenses.LicenseScanner().scan(pa.array(texts)).to_pylist()
    assert [r["labels"] for r in found] == ["cc-by", "cc-by-nc", "cc-by-sa", "cc-by-nd", "cc-by-nc-nd", "bsd"]
    assert [(s["first"], s["last"]) for s in found[-1]["spans"]] == [(k * (n + 1), k * (n + 1) + n - 1) for k in range(3)]
    assert all(r["n_base"] == 0 and r["base_labels"] == "" for r in found)


def test_license_phrases_against_plain_search():
    rng = random.Random(9)
    words = sorted({w for phrase in licenses.PHRASES for w in phrase.split()}) + ["other"]
    texts = []
    for _ in range(300):
        parts = [rng.choice([*licenses.PHRASES, *words]) for _ in range(rng.randrange(12))]
        texts.append(" ".join(parts))
    for text, row in zip(texts, licenses.LicenseScanner().scan(pa.array(texts)).to_pylist(), strict=True):
        own = text.split()
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own))
                  if own[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_leaks_that_share_one_seed(spark):
    texts = ["so one two three it is", "one two XX four five six", "one two", "three two one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three"), (2, "one two three four five six")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1): 1.0, (0, 2): 0.5, (1, 2): 0.75}


def test_leaks_found_after_edits(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    item, other = words[:40], words[40:400]
    edited = [w for i, w in enumerate(item) if i % 13] + ["new"]
    texts = [" ".join(other), " ".join(other[:50] + edited + other[50:]), " ".join(item), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 7), (2, 7)}


def test_leaks_found_beside_many_copies(spark):
    """A whole copy of an item elsewhere hides none of the many shortened ones."""
    rng = random.Random(5)
    item = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    texts = [" ".join(item), *(f"{i} {' '.join(item[:30])}" for i in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.score, r.last_word) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {0: (1.0, 39)} | {i: (0.75, 30) for i in range(1, 151)}


def test_quality_counts_and_bound(spark, docs):
    for row in quality.text_counts(docs).collect():
        words, places = WORD.findall(TEXTS[row.doc_id] or ""), {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
    exact = sum(math.comb(900, i) * 0.01**i * 0.99 ** (900 - i) for i in range(4))
    k, n = F.lit(3).cast("long"), F.lit(900).cast("long")
    assert spark.range(1).select(quality.binomial_tail(k, n, 0.01)).first()[0] == pytest.approx(exact)


def test_cutoffs_keep_their_guarantee(spark):
    """Made-up labels: symbols mark bad texts only, long words as many good ones, few texts are long."""
    def row(i, good):
        length = 4 if i % 40 == 0 else 3
        return length, good, False, 0.0 if good else 0.1, 0.0, 0.0, 11.0 if i % 50 == 0 or not good else 5.0

    rows = [row(i, True) for i in range(3000)] + [row(i, False) for i in range(200)]
    names = "symbol_share double, repeat_share double, duplicate_lines_share double, word_length double"
    labelled = spark.createDataFrame(rows, f"stratum int, good boolean, base_failed boolean, {names}")
    found = {tuple(r) for r in quality.learn_cutoffs(labelled).collect()}
    assert found == {(3, "symbol_share", 0.002), (4, "symbol_share", 0.002)}
    assert quality.learn_cutoffs(labelled.limit(0)).count() == 0
    assert quality.learn_cutoffs(labelled.where("stratum = 4")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    body = "é" * 600
    pages = [(1, "u1", body), (2, "u2", body), (3, None, "short"), (4, "u4", "short"), (5, "u5", None)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    records = warc.read_archive(spark, f"{tmp_path}/a")
    kinds = records.select(warc.page_of("WARC-Record-ID"), warc.header_field("WARC-Type"), warc.page_of("WARC-Refers-To"))
    assert sorted(map(tuple, kinds.collect())) == [
        (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None)]
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3
    for row in warc.original_records(records).collect():
        head, _, content = bytes(row.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)$", head)[1]) == len(content) - 4


def test_language_and_toxicity_models(spark):
    rng = random.Random(1)
    kinds = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["кот", "дом", "лес"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=9)) + (". vile grub" if i % 3 == 0 else ""), k, int(i % 3 == 0))
            for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language.train_languages(docs)
    found = docs.select("lang", language.identify(F.col("text"), model).alias("f")).where("lang != f.lang")
    assert found.count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r.f.lang for r in odd.select(language.identify(F.col("text"), model).alias("f")).collect()} == {"und"}
    scorer = toxicity.train_toxicity(docs, docs)
    scored = docs.select("toxic", toxicity.score_toxicity(F.col("text"), scorer).alias("f"))
    assert scored.where((F.col("f.score") >= 0.3) != (F.col("toxic") == 1)).count() == 0
    assert toxicity.train_toxicity(docs, docs.limit(0)).bias < 0
