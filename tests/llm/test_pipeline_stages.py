"""Stages of the corpus pipeline on made-up rows: nulls, empty texts, repeated rows, clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _maybe string, _id int, _hit int, id int, row int"


@pytest.fixture(scope="module")
def made_up():
    """A copy and a near copy, a text that quotes a long passage, a leak, and odd rows."""
    rng = random.Random(17)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    first, other, leak = words[:200], words[200:400], words[400:600]
    texts = [first, first, [*first[:100], "new", *first[101:]], [*other, *first[20:80]], [*leak, *words[600:640]]]
    rows = [(i, " ".join(own)) for i, own in enumerate(texts)]
    rows += [(4, rows[4][1]), (7, None), (8, ""), (9, "12 34 !"), (None, " ".join(words[700:800]))]
    return rows, " ".join(words[600:640]), " ".join(first[20:80])


def table(spark, rows):
    full = [(i, text, "aa", "web", len(text or ""), "x", 1, 1, 1, 1) for i, text in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(2)


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.select("doc_id").collect())


def numbers(*found):
    return [(i is None, i or 0) for i in found]


def test_stages(spark, made_up, tmp_path):
    rows, item, passage = made_up
    docs = table(spark, rows)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    known = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert known.columns == docs.columns
    assert ids(known) == numbers(0, 1, 2, 3, 4, 4, None)

    single = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert ids(single) == numbers(0, 3, 4, 4, 7, 8, 9, None)

    cut = corpus_pipeline.unrepeated_text(spark, docs, str(tmp_path))
    assert cut.columns == docs.columns
    left = {r.doc_id: r for r in cut.collect()}
    assert left[0].text == rows[0][1] and left[1].text == "" and left[4].text == rows[4][1]
    assert passage not in left[3].text and left[3].n_chars == len(left[3].text) and left[3].text.startswith(rows[3][1][:900])

    clean = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert ids(clean) == numbers(0, 1, 2, 3, 7, 8, 9, None)

    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.tokenized(spark, docs, str(tmp_path)).collect()}
    assert tokens[7] == tokens[8] == 0 < tokens[9]
