"""Toxicity of texts by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make a document toxic. Each
sentence gets a logistic score from the words and word beginnings in it, and a document
is toxic if any of its sentences is: its score is the noisy-or of theirs. Training fits
the sentence weights through this combination, so the model also tells which sentences
offend.

Training uses a bounded number of labelled documents. Spark finds the words that are
telling of a label; only these, as sparse sentence features, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.shared import cut
from riskspark.llm.textblocks import TextBlock, Words, find_words, range_hashes, text_blocks

#: About as many labelled documents are used for training.
MAX_DOCUMENTS = 20_000
#: Words and word beginnings the model may weigh.
MAX_FEATURES = 4_000
#: Lengths in bytes of word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Documents that must show a feature.
MIN_DOCUMENTS = 4

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?\n"]] = True


def _sentences(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The sentence number of each word within the block, and the first word of each sentence."""
    stops = np.append(0, np.cumsum(_STOPS[block.data]))
    opens = np.ones(len(words.starts), dtype=bool)
    opens[1:] = (stops[words.starts[1:]] != stops[words.ends[:-1]]) | (words.doc[1:] != words.doc[:-1])
    return np.cumsum(opens) - 1, np.flatnonzero(opens)


def _features(block: TextBlock, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of word numbers and feature hashes: whole words, then their beginnings."""
    yield np.arange(len(words.starts)), range_hashes(block.data, words.starts, words.ends)
    for length in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > length)
        starts = words.starts[longer]
        yield longer, range_hashes(block.data, starts, starts + length) ^ np.uint64(length)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a task each feature occurs."""
    found: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for block in text_blocks(batch.column("text")):
            block = block.lowered()
            words = find_words(block, _LETTERS)
            pairs = [(words.doc[of], hashes) for of, hashes in _features(block, words)]
            doc, hashes = (np.concatenate(x) for x in zip(*pairs, strict=True))
            order = np.lexsort((hashes, doc))
            doc, hashes = doc[order], hashes[order]
            first = np.ones(len(doc), dtype=bool)
            first[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
            label = toxic[block.first + doc]
            for value in found:
                found[value].append(hashes[first & (label == value)])
    for value, parts in found.items():
        if parts:
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            n = pa.array(counts), pa.array(np.zeros(len(counts), dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(n if value else n[::-1])], ["f", "a", "b"])


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the score of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def match(self, block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Words that show a feature of the model, and the feature's number."""
        own, numbers = [], []
        for of, hashes in _features(block, words):
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            hit = np.flatnonzero(self.features[at] == hashes)
            own.append(of[hit])
            numbers.append(at[hit])
        return np.concatenate(own), np.concatenate(numbers)

    def predict(self, texts: pa.Array) -> pa.Array:
        scores, rows = [], []
        for block in text_blocks(texts):
            block = block.lowered()
            words = find_words(block, _LETTERS)
            sentence, heads = _sentences(block, words)
            score = np.full(len(heads), self.bias)
            if len(self.features):
                own, numbers = self.match(block, words)
                pairs = np.unique(sentence[own] * len(self.features) + numbers)
                at, which = np.divmod(pairs, len(self.features))
                score += np.bincount(at, weights=self.weights[which], minlength=len(heads))
            clean = -np.logaddexp(0, score)
            scores.append(-np.expm1(np.bincount(words.doc[heads], weights=clean, minlength=block.size)))
            own_rows: list[list[dict]] = [[] for _ in range(block.size)]
            tails = np.append(heads[1:], len(words.starts)) - 1
            for i in np.flatnonzero(score > 0).tolist():
                doc = int(words.doc[heads[i]])
                first, last = words.starts[heads[i]], words.ends[tails[i]]
                own_rows[doc].append({
                    "first_byte": int(first - block.offsets[doc]),
                    "end_byte": int(last - block.offsets[doc]),
                    "score": float(-np.expm1(clean[i])),
                })
            rows += own_rows
        score = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(score), pa.array(rows, _OFFENDING)], ["score", "offending"])


_OFFENDING = pa.list_(pa.struct({"first_byte": pa.int64(), "end_byte": pa.int64(), "score": pa.float64()}))
RESULT = "struct<score:double,offending:array<struct<first_byte:long,end_byte:long,score:double>>>"


def _select(labelled: DataFrame, toxic: int, other: int) -> np.ndarray:
    """The features most telling of toxic documents, by log-likelihood ratio."""
    counts = labelled.mapInArrow(_presence, "f long, a long, b long").groupBy("f")
    counts = counts.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where(F.col("a") >= MIN_DOCUMENTS)
    share = toxic / max(toxic + other, 1)
    a, n = F.col("a"), F.col("a") + F.col("b")
    counts = counts.where(a > 2 * share * n)
    gain = a * F.log(a / (n * share)) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (n * (1 - share)))).otherwise(0)
    best = counts.where(gain > 8).orderBy(gain.desc(), "f").limit(MAX_FEATURES).select("f").toPandas()
    return np.sort(best["f"].to_numpy(dtype=np.int64).view(np.uint64))


def _fit(bags: np.ndarray, labels: np.ndarray, empty: np.ndarray, rows: tuple, n_features: int) -> tuple[np.ndarray, float]:
    """Weights that make the noisy-or of each bag's sentences fit its label.

    ``bags``: the document of each sentence with features; ``empty``: how many sentences
    of each document have none; ``rows``: sentence and feature numbers.
    """
    sentence, feature = rows
    weights, bias = np.full(n_features, 1.0), -6.0
    step = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for t in range(1, 401):
        score = bias + np.bincount(sentence, weights=weights[feature], minlength=len(bags))
        chance, base = 1 / (1 + np.exp(-score)), 1 / (1 + np.exp(-bias))
        clean = np.bincount(bags, weights=-np.logaddexp(0, score), minlength=len(labels)) - empty * np.logaddexp(0, bias)
        any_toxic = np.maximum(-np.expm1(clean), 1e-9)
        pull = np.where(labels, -np.exp(clean) / any_toxic, 1.0)
        slope = pull[bags] * chance
        grad = np.append(np.bincount(feature, weights=slope[sentence], minlength=n_features), slope.sum() + (pull * empty).sum() * base)
        grad = grad / len(labels) + np.append(1e-5 * weights, 0)
        step = 0.9 * step[0] + 0.1 * grad, 0.99 * step[1] + 0.01 * grad**2
        move = 0.1 * (step[0] / (1 - 0.9**t)) / (np.sqrt(step[1] / (1 - 0.99**t)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, matched by ``doc_id``.

    About ``max_documents`` labels are used, chosen by the hash of their document's id. They
    are few enough to broadcast, so no text is shuffled. Rows without text, label or id do
    not count. Without examples of both labels every sentence scores the same low value.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    total = labels.count()
    if total > max_documents:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < max_documents)
    texts = docs.where("text is not null").select("doc_id", "text")
    labelled = cut(texts.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    sizes = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    features = _select(labelled, sizes.get(1, 0), sizes.get(0, 0))
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -12.0)
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                block = block.lowered()
                words = find_words(block, _LETTERS)
                sentence, heads = _sentences(block, words)
                own, numbers = model.match(block, words)
                n = len(model.features)
                pairs = np.unique(sentence[own] * n + numbers)
                of_doc = words.doc[heads[pairs // n]]
                cuts = np.searchsorted(of_doc, np.arange(block.size + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("toxic").slice(block.first, block.size).cast(pa.int64()),
                        pa.array(np.bincount(words.doc[heads], minlength=block.size)),
                        pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(pairs)),
                    ],
                    ["toxic", "sentences", "pairs"],
                )

    bags = labelled.mapInArrow(sparse, "toxic long, sentences long, pairs array<long>").toPandas()
    lengths = bags["pairs"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(bags)), lengths)
    local, feature = np.divmod(np.concatenate(bags["pairs"].to_list()).astype(np.int64), len(features))
    # Sentence numbers are unique within a document only.
    keys, sentence = np.unique(doc * (int(local.max(initial=0)) + 1) + local, return_inverse=True)
    of = keys // (int(local.max(initial=0)) + 1)
    empty = bags["sentences"].to_numpy() - np.bincount(of, minlength=len(bags))
    labels = bags["toxic"].to_numpy() == 1
    weights, bias = _fit(of, labels, empty, (sentence, feature), len(features))
    return ToxicityModel(features, weights, bias)


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of the text's ``score`` from 0 to 1 and its ``offending`` sentences.

    Null and empty texts have no sentence and score 0. Offending sentences score over a
    half by themselves; they are given as byte ranges of the text.
    """
    return F.arrow_udf(model.predict, RESULT)(text)
