"""Chunked token counts against whole-text encoding, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from riskspark.llm import token_counts

PARTS = ["hello", " ", "  ", "\n", "<|endoftext|>", "'re", "'", "don't", "日本語", "é", "12345", "!!", "...", "<|",
         "endoftext", "\t", "a" * 50, "\U0001f600", " the"]


@pytest.fixture(scope="module")
def content():
    return token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_chunks_are_spliced_at_true_boundaries(content):
    tokenizer = token_counts.load_tokenizer(content)
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 150)))
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        chunk, overlap = rng.choice([40, 64, 200]), rng.choice([1, 8, 30])
        assert token_counts.count_tokens(tokenizer, text, chunk, overlap) == whole, (text, chunk, overlap)


def test_counts_of_a_table(spark, content):
    tokenizer = token_counts.load_tokenizer(content)
    rng = random.Random(6)
    odd = [*PARTS, "\x1c", "\x85", "\u00a0", "\u3000", "\r\n", "\v", "\u200b", "\x00", "x", "."]
    texts = ["".join(rng.choices(odd, k=rng.randint(1, 40))) for _ in range(5000)]
    texts += [None, "", " ", "<|endoftext|>", "plain words", "a" * 150_000, "many words, " * 30_000, "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", token_counts.token_count(F.col("text"), content).alias("n")).collect()
    assert dict(found) == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert docs.limit(0).select(token_counts.token_count(F.col("text"), content)).count() == 0
