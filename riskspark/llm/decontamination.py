"""Finds documents that hold passages of a benchmark, copied or edited.

Word n-grams of the benchmark items are seeds. Where a document shares a seed with an item,
it is aligned with it there by the Smith-Waterman algorithm over words, which tolerates
replaced, missing and added words. The score is the alignment's share of the best possible
one. Seeds at about the same offset lead to one alignment.

Every n-gram is a seed, however common, so whether a document is found depends on no other
document. Common turns of phrase cost little: a place is only aligned if enough of the
item's words stand there for the score to be reached.

The benchmark goes to every task, in parts of bounded size, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskspark.llm.textblocks import find_words, range_hashes, run_hashes, text_blocks

SEED_WORDS = 3
#: Words by which the offsets of seeds of one passage may differ.
DRIFT = 32
MIN_SCORE = 0.5
MISMATCH = GAP = 0.5
#: Words of the benchmark that are looked for in one pass over the documents.
PART_WORDS = 1 << 20
#: Shared seeds held at once.
_HITS = 1 << 20

_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its share of a full match, and its last word."""
    reach = GAP * np.arange(len(passage) + 1)
    row, best, last = np.zeros(len(passage) + 1), 0.0, -1
    for word in item:
        new = np.zeros(len(passage) + 1)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -MISMATCH), row[1:] - GAP)
        np.maximum(new, 0, out=new)
        # A run of gaps in the passage costs in proportion to its length.
        row = np.maximum.accumulate(new + reach) - reach
        top = int(row.argmax())
        if row[top] > best:
            best, last = float(row[top]), top - 1
    return best / max(len(item), 1), last


def _hashes(text: str) -> np.ndarray:
    for block in text_blocks(pa.array([text])):
        block = block.lowered()
        words = find_words(block, _INSIDE)
        return range_hashes(block.data, words.starts, words.ends)
    return np.zeros(0, dtype=np.uint64)


@dataclass
class _Part:
    """Some items: their words as numbers, and their n-grams in order of the hash."""

    ids: pa.Array
    vocabulary: np.ndarray
    words: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray


def _part(ids: list, hashes: list[np.ndarray], id_type: pa.DataType) -> _Part:
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    grams = [run_hashes(own, SEED_WORDS) for own in hashes]
    item = np.repeat(np.arange(len(ids)), [len(own) for own in grams])
    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(own)) for own in grams)])
    grams = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(grams, kind="stable")
    words = [np.searchsorted(vocabulary, own) for own in hashes]
    return _Part(pa.array(ids, id_type), vocabulary, words, grams[order], item[order], at[order])


def _parts(items: DataFrame) -> Iterator[_Part]:
    """All items in parts of about ``PART_WORDS`` words; at least one part."""
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    ids, hashes, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item_id)
        hashes.append(_hashes(row.text))
        size += len(hashes[-1])
        if size >= PART_WORDS:
            yield _part(ids, hashes, id_type)
            ids, hashes, size = [], [], 0
    yield _part(ids, hashes, id_type)


def _join(rows: np.ndarray) -> np.ndarray:
    """Join rows of one pair and slot: the lowest and the highest offset."""
    rows = rows[:, np.lexsort(rows[1::-1])]
    new = np.ones(rows.shape[1], dtype=bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    heads = np.flatnonzero(new)
    if not len(heads):
        return rows
    return np.stack([*rows[:2, heads], np.minimum.reduceat(rows[2], heads), np.maximum.reduceat(rows[3], heads)])


def _places(part: _Part, grams: np.ndarray, doc: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Document, item, and lowest and highest offset of the seeds of the item that are close."""
    first = np.searchsorted(part.grams, grams)
    counts = np.searchsorted(part.grams, grams, side="right") - first
    counts[doc[: len(grams)] != doc[SEED_WORDS - 1 :]] = 0
    shared = np.flatnonzero(counts)
    first, counts = first[shared], counts[shared]
    ends = np.cumsum(counts)
    found, i = [np.zeros((4, 0), dtype=np.int64)], 0
    while i < len(shared):
        done = ends[i] - counts[i]
        j = max(i + 1, int(np.searchsorted(ends, done + _HITS, side="right")))
        n = counts[i:j]
        entry = np.arange(ends[j - 1] - done) + np.repeat(first[i:j] - (ends[i:j] - n - done), n)
        at, item, item_at = np.repeat(shared[i:j], n), part.item[entry], part.at[entry]
        offset = at - bounds[doc[at]] - item_at
        pair = doc[at] * len(part.ids) + item
        # Every offset falls into two overlapping slots, so close offsets share one of them.
        for slot in (2 * (offset // (2 * DRIFT)), 2 * ((offset + DRIFT) // (2 * DRIFT)) + 1):
            found.append(_join(np.stack([pair, slot, offset, offset])))
        i = j
    pair, _, begin, end = _join(np.concatenate(found, axis=1))
    pair, begin, end = np.unique(np.stack([pair, begin, end]), axis=1)
    return np.stack([*np.divmod(pair, max(len(part.ids), 1)), begin, end])


def _search(part: _Part, min_score: float) -> Callable:
    """The best alignment of each text with each item of a part that it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(len(part.vocabulary) + 1, dtype=bool)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                block = block.lowered()
                words = find_words(block, _INSIDE)
                hashes = range_hashes(block.data, words.starts, words.ends)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for doc, item, low, high in _places(part, run_hashes(hashes, SEED_WORDS), words.doc, words.bounds).T.tolist():
                    wanted, start = part.words[item], words.bounds[doc]
                    begin = max(0, low - DRIFT)
                    passage = hashes[start + begin : min(start + high + len(wanted) + 2 * DRIFT, words.bounds[doc + 1])]
                    number = np.searchsorted(part.vocabulary, passage)
                    known = number < len(part.vocabulary)
                    known[known] = part.vocabulary[number[known]] == passage[known]
                    number[~known] = len(part.vocabulary)
                    present[number] = True
                    reachable = np.count_nonzero(present[wanted]) / len(wanted)
                    present[number] = False
                    if reachable >= min_score:
                        score, last = align(number, wanted)
                        if score >= min_score:
                            best[doc, item] = max(best.get((doc, item), (0.0, -1)), (score, begin + last))
                docs, items = (pa.array([key[k] for key in best], pa.int64()) for k in (0, 1))
                scores, lasts = (pa.array([x[k] for x in best.values()], kind) for k, kind in ((0, pa.float64()), (1, pa.int64())))
                ids = batch.column(0).slice(block.first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(docs), part.ids.take(items), scores, lasts], ["doc_id", "item_id", "score", "last_word"]
                )

    return run


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document and benchmark item found in it, with ``score`` and ``last_word``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Rows with
    a null id or text take no part, nor do items shorter than a seed. Where ids repeat, the
    best score of any of their rows counts. Words are runs of letters and digits.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    kinds = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, score double, last_word long"
    found = reduce(DataFrame.union, (docs.mapInArrow(_search(part, min_score), kinds) for part in _parts(items)))
    found = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("found"))
    return found.select("doc_id", "item_id", "found.score", "found.last_word")
