"""Language identification of whole texts, down to spans of mixed-language text.

The script of a word, read from the ranges of its UTF-8 lead bytes, narrows the
languages it can belong to. Each remaining language scores the word by the letter
trigrams learned for it, and a Viterbi pass over the words of a text, with a penalty
for each switch of language, labels spans. The language with most letters wins.

Training counts trigrams over all labelled rows. A model holds one vector of fixed
length per language, so its size depends on the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.textblocks import TextBlock, find_words, text_blocks

#: Trigrams are hashed to this many buckets.
BUCKETS = 1 << 16
#: Cost of a change of language between two words, in nats.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.02
#: Score of a word for a language that is no candidate, per letter.
_RULED_OUT = -50.0

UNKNOWN = "und"

#: Letters are ASCII letters and the bytes of all non-ASCII characters.
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: First lead byte of the UTF-8 range of each script; the last range runs to the end.
SCRIPTS = {
    "latin": 0x00,
    "greek": 0xCD,
    "cyrillic": 0xD0,
    "hebrew": 0xD6,
    "arabic": 0xD8,
    "indic": 0xE0,
    "other": 0xE1,
    "kana": 0xE3,
    "han": 0xE4,
    "hangul": 0xEA,
    "supplementary": 0xEE,
}
_SCRIPT_OF = np.searchsorted(list(SCRIPTS.values()), np.arange(256), side="right").astype(np.uint8) - 1
_SCRIPT_OF[0x80:0xC0] = 0  # continuation bytes say nothing of the script
_SCRIPT_OF[0xE1:0xE3] = 0  # extended Latin and general punctuation


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, object]:
    """Trigram buckets of all letters, each word's first letter and size among them, and scripts."""
    block = block.lowered()
    words = find_words(block, _LETTERS)
    letters = _LETTERS[block.data]
    sizes = words.ends - words.starts
    padded = np.zeros(len(block.data) + 2, dtype=np.uint32)
    padded[1:-1] = np.where(letters, block.data, 0)
    at = np.flatnonzero(letters)
    before, after = padded[at], padded[at + 2]
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(sizes) else sizes
    before[first] = 0
    after[first + sizes - 1] = 0
    code = (before << 16 | padded[at + 1] << 8 | after) * np.uint32(2654435761)
    scripts = np.maximum.reduceat(_SCRIPT_OF[block.data[at]], first) if len(first) else np.zeros(0, np.uint8)
    return code >> np.uint32(16), first, sizes, scripts, words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language within a task."""
    trigrams: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for block in text_blocks(batch.column("text")):
            codes, first, sizes, scripts, words = _features(block)
            own = langs[block.first : block.first + block.size]
            names, number = np.unique(own.astype(str), return_inverse=True)
            of_word = number[words.doc]
            of_letter = np.repeat(of_word, sizes)
            for i, name in enumerate(names):
                counts = trigrams.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), dtype=np.int64))
                counts[:BUCKETS] += np.bincount(codes[of_letter == i], minlength=BUCKETS)
                mine = of_word == i
                counts[BUCKETS:] += np.bincount(
                    scripts[mine], weights=sizes[mine], minlength=len(SCRIPTS)
                ).astype(np.int64)
    for name, counts in trigrams.items():
        yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [counts.tobytes()]})


def _add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(c.as_py(), dtype=np.int64) for b in batches for c in b.column("counts"))
    yield pa.RecordBatch.from_pydict({"lang": [key[0].as_py()], "counts": [total.tobytes()]})


@dataclass
class LanguageModel:
    """Trigram log probabilities (language x bucket) and candidates (language x script)."""

    languages: list[str]
    trigrams: np.ndarray
    candidates: np.ndarray
    switch_penalty: float = SWITCH_PENALTY

    def _word_scores(self, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        scores = np.empty((len(first), len(self.languages)), dtype=np.float32)
        for i in range(len(self.languages)):
            known = np.add.reduceat(self.trigrams[i][codes], first)
            scores[:, i] = np.where(self.candidates[i][scripts], known, _RULED_OUT * sizes)
        return scores

    def _spans(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best language of each word. All texts of a block advance together."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begin, descending = bounds[:-1][order], -lengths[order]
        back = np.empty(scores.shape, dtype=np.uint8 if scores.shape[1] < 256 else np.uint16)
        best = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
        steps = int(lengths.max(initial=0))
        active = np.searchsorted(descending, -np.arange(steps), side="left")
        stay = np.arange(scores.shape[1], dtype=back.dtype)
        for t, n in enumerate(active.tolist()):
            at, now = begin[:n] + t, best[:n]
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top][:, None] - self.switch_penalty
            keeps = now >= switched
            back[at] = np.where(keeps, stay, top[:, None])
            best[:n] = np.where(keeps, now, switched) + scores[at]
        state = best.argmax(axis=1)
        labels = np.empty(len(scores), dtype=np.int64)
        for t in range(steps - 1, -1, -1):
            n = active[t]
            at = begin[:n] + t
            labels[at] = state[:n]
            state[:n] = back[at, state[:n]]
        return labels

    def predict(self, texts: pa.Array) -> pa.Array:
        langs, shares, rows = [], [], []
        for block in text_blocks(texts):
            codes, first, sizes, scripts, words = _features(block)
            if not len(first) or not self.languages:
                langs += [UNKNOWN] * block.size
                shares.append(np.zeros(block.size))
                rows += [[]] * block.size
                continue
            labels = self._spans(self._word_scores(codes, first, sizes, scripts), words.bounds)
            n = len(self.languages)
            letters = np.bincount(words.doc * n + labels, weights=sizes, minlength=block.size * n)
            letters = letters.reshape(block.size, n)
            total, top = letters.sum(axis=1), letters.argmax(axis=1)
            langs += [self.languages[i] if t else UNKNOWN for i, t in zip(top, total, strict=True)]
            shares.append(letters.max(axis=1) / np.maximum(total, 1))
            rows += self._span_rows(labels, words, block.size)
        share = np.concatenate(shares) if shares else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(share), pa.array(rows, _SPANS)], ["lang", "score", "spans"]
        )

    def _span_rows(self, labels: np.ndarray, words: object, n_docs: int) -> list[list[dict]]:
        opens = np.ones(len(labels), dtype=bool)
        opens[1:] = (labels[1:] != labels[:-1]) | (words.doc[1:] != words.doc[:-1])
        heads = np.flatnonzero(opens)
        tails = np.append(heads[1:], len(labels)) - 1
        rows: list[list[dict]] = [[] for _ in range(n_docs)]
        counts = np.diff(words.bounds)
        shift = words.bounds[:-1]
        assert counts.sum() == len(labels)
        for head, tail, doc, label in zip(
            heads.tolist(), tails.tolist(), words.doc[heads].tolist(), labels[heads].tolist(), strict=True
        ):
            begin = int(shift[doc])
            rows[doc].append({"lang": self.languages[label], "first": head - begin, "last": tail - begin})
        return rows


_SPANS = pa.list_(pa.struct({"lang": pa.string(), "first": pa.int64(), "last": pa.int64()}))


def train_languages(docs: DataFrame, switch_penalty: float = SWITCH_PENALTY) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows that have both."""
    labelled = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    schema = "lang string, counts binary"
    partial = labelled.mapInArrow(_count, schema)
    rows = partial.groupBy("lang").applyInArrow(_add, schema).orderBy("lang").collect()
    if not rows:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros((0, len(SCRIPTS)), dtype=bool))
    counts = np.array([np.frombuffer(row.counts, dtype=np.int64) for row in rows], dtype=np.float64)
    trigrams, scripts = counts[:, :BUCKETS], counts[:, BUCKETS:]
    # Buckets never seen in a language borrow from all languages together.
    pooled = (trigrams.sum(axis=0) + 0.5) / (trigrams.sum() + 0.5 * BUCKETS)
    chance = (trigrams + 200 * pooled) / (trigrams.sum(axis=1, keepdims=True) + 200)
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        [row.lang for row in rows], np.log(chance).astype(np.float32), share >= SCRIPT_SHARE, switch_penalty
    )


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of the text's main ``lang``, its share of the letters as ``score``, and ``spans``.

    Spans hold a language and its first and last word, counting runs of letters from 0.
    Texts that are null or have no letter are ``und`` with score 0. A text in a script no
    learned language uses gets the first learned language by name.
    """
    found = F.arrow_udf(
        model.predict, "struct<lang:string,score:double,spans:array<struct<lang:string,first:long,last:long>>>"
    )(text)
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().alias("spans"))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(none.cast(
        "struct<lang:string,score:double,spans:array<struct<lang:string,first:long,last:long>>>"
    ))
