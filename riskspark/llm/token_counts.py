"""Token counts of whole texts by a byte-level BPE tokenizer file.

Short texts have the tokens of their words, and each distinct word is encoded once. A huge text is encoded in overlapping chunks, each on
its own, and neighbouring chunks are spliced where both begin the same piece of the
tokenizer's split:

* What a chunk holds from its start to a piece boundary is right for the whole text if the
  boundary lies far enough from the chunk's end, since the split pattern looks only a few
  characters ahead and a special string has a known greatest length.
* The pattern never looks back. Once the next chunk also has a boundary there, all its
  later pieces are those of the whole text, however its first pieces began.

If two chunks share no such boundary, the first is encoded again with a longer end until
they do; a text that is one endless word thus ends up in one chunk.

Null and empty texts have no tokens. Special strings inside a text count as the tokenizer
file says, by default as one token each.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of one chunk of a huge text, and of the part it shares with the next.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
#: Characters of short texts encoded in one call, and words whose token counts a task remembers.
GROUP_CHARS = 1 << 19
KNOWN_WORDS = 1 << 18
#: White space after another character always starts a piece of the split, so a text has the
#: tokens of its words, each with the white space before it. The split pattern does not
#: count U+001C to U+001F as white space.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: How far the split pattern looks ahead: the longest contraction, such as ``'re``.
_LOOKAHEAD = 3


def read_tokenizer(path: str) -> str:
    """The content of a local tokenizer file; it travels to the tasks with the function."""
    return Path(path).read_text(encoding="utf-8")


@functools.lru_cache(maxsize=1)
def load_tokenizer(content: str) -> Tokenizer:
    # one task has one core, so the library's own threads would only compete with other tasks
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@dataclass
class Chunk:
    """An encoded part of a text: where its pieces begin, and how many tokens stand before each."""

    begin: int
    end: int
    places: np.ndarray
    before: np.ndarray
    n_tokens: int

    def tokens_before(self, place: int) -> int:
        return int(self.before[np.searchsorted(self.places, place)])


def encode_chunk(tokenizer: Tokenizer, text: str, begin: int, end: int) -> Chunk:
    """Encode ``text[begin:end]`` and note the boundaries between the pieces of its split."""
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    piece = np.array(encoding.word_ids, dtype=np.int64)
    first = np.flatnonzero(np.diff(piece, prepend=-1))
    starts = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)[first, 0]
    return Chunk(begin, end, begin + starts, first, len(piece))


def count_tokens(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of a text, encoded chunk by chunk."""
    special = (len(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    margin = max(special, default=0) + _LOOKAHEAD
    left = encode_chunk(tokenizer, text, 0, min(chunk, len(text)))
    total, counted = 0, 0  # tokens before the place ``counted`` are in the total
    while left.end < len(text):
        begin = max(left.end - overlap, left.begin + 1)
        right = encode_chunk(tokenizer, text, begin, min(begin + chunk, len(text)))
        longer = overlap
        while left.end < right.end:
            shared = np.intersect1d(left.places, right.places, assume_unique=True)
            shared = shared[(shared > counted) & (shared <= left.end - margin)]
            if len(shared):
                splice = int(shared[0])
                total += left.tokens_before(splice) - (left.tokens_before(counted) if counted else 0)
                left, counted = right, splice
                break
            longer *= 2
            left = encode_chunk(tokenizer, text, left.begin, min(left.end + longer, len(text)))
    return total + left.n_tokens - (left.tokens_before(counted) if counted else 0)


def _groups(texts: list[str]) -> Iterator[list[int]]:
    """Consecutive rows of short texts, about ``GROUP_CHARS`` characters each."""
    rows, size = [], 0
    for row, text in enumerate(texts):
        if len(text) > CHUNK_CHARS:
            continue
        rows.append(row)
        size += len(text)
        if size >= GROUP_CHARS:
            yield rows
            rows, size = [], 0
    yield rows


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of a text, as ``long``; ``tokenizer`` is a tokenizer file's content."""
    known: dict[str, int] = {}

    def run(column: pa.Array) -> pa.Array:
        encoder = load_tokenizer(tokenizer)
        texts = [value or "" for value in column.to_pylist()]
        counts = np.zeros(len(texts), dtype=np.int64)
        for rows in _groups(texts):
            words = [_WORD.findall(texts[row]) for row in rows]
            new = list({word for found in words for word in found if word not in known})
            known.update(zip(new, map(len, encoder.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            counts[rows] = [sum(map(known.__getitem__, found)) for found in words]
            if len(known) > KNOWN_WORDS:
                known.clear()
        for row, text in enumerate(texts):
            if len(text) > CHUNK_CHARS:
                counts[row] = count_tokens(encoder, text)
        return pa.array(counts)

    return F.arrow_udf(run, "long")(text)
