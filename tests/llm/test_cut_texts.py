"""Cutting ranges of bytes out of texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskspark.llm import repeats


@pytest.mark.parametrize(
    ("ranges", "kept", "text"),
    [
        ([], "aé€😀z", "aé€😀z"),
        ([(0, 1)], "é€😀z", "é€😀z"),
        ([(2, 4)], b"a\xc3\x82\xac\xf0\x9f\x98\x80z", "a😀z"),
        ([(4, 5), (7, 8)], b"a\xc3\xa9\xe2\xac\xf0\x98\x80z", "aéz"),
        ([(0, 11)], "", ""),
    ],
)
def test_cut_out(spark, ranges, kept, text):
    """Whole characters go if asked for, even where the bytes that are left would form another one."""
    row = spark.createDataFrame([("aé€😀z", ranges)], f"text string, ranges {repeats._RANGES}")
    cut = row.select(
        repeats.cut_out(F.col("text"), F.col("ranges")).alias("kept"),
        repeats.cut_out(F.col("text"), F.col("ranges"), characters=True).cast("string").alias("text"),
    ).first()
    assert bytes(cut.kept) == (kept.encode() if isinstance(kept, str) else kept)
    assert cut.text == text


def test_whole_texts_stay_out_of_python_when_passages_are_cut(spark):
    """Only hashes and ranges go to Python workers while the result is read."""
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, passage), (2, "b " + passage), (3, None)], "doc_id long, text string")
    found = repeats.remove_repeats(docs)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    udfs = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert udfs and all("(spans#" in line or "(xxhash64(" in line for line in udfs)
    assert {r.doc_id: bytes(r.repeats.kept).decode() for r in found.collect()} == {1: passage, 2: "b ", 3: ""}
