"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a local rank file (one ``base64 rank`` line per token). Its bytes
travel to the executors with the function, so executors need no copy of the file; a
rank file has a fixed size of about a megabyte. Long texts are cut where no match of
the split pattern can cross, so that one very long text never forms one huge call.

Null and empty texts have no ids and decode to no bytes. Strings of special tokens
are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a text is split before merges apply; the pattern belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Characters encoded in one call, up to the next safe boundary.
PIECE_CHARS = 1 << 16
#: A blank after an ASCII letter always starts a new match of the split pattern.
_SAFE = re.compile(r"(?<=[A-Za-z])(?=[ \n])")


def read_ranks(path: str) -> bytes:
    """The content of a local rank file."""
    return Path(path).read_bytes()


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def split_safely(text: str, limit: int = PIECE_CHARS) -> list[str]:
    """Cut a text into pieces that encode to the ids of the whole text."""
    pieces, start = [], 0
    while len(text) - start > limit:
        cut = _SAFE.search(text, start + limit)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def encode(text: Column, ranks: bytes) -> Column:
    """The token ids of a text, as ``array<int>``."""

    def run(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        lengths, ids = np.zeros(len(texts) + 1, dtype=np.int32), []
        for i, text in enumerate(texts):
            for piece in split_safely(text.as_py() or ""):
                got = encoding.encode_to_numpy(piece, disallowed_special=())
                ids.append(got)
                lengths[i + 1] += len(got)
        flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(flat))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for, as ``binary``; they need not be valid UTF-8."""

    def run(lists: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array(
            [encoding.decode_bytes(row.values.to_numpy()) if row.is_valid else b"" for row in lists],
            pa.binary(),
        )

    return F.arrow_udf(run, "binary")(ids)


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Every document's id with its token ``ids`` and the bytes ``decoded`` from them."""
    encoded = docs.select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), ranks).alias("decoded"))
