"""Quality rules whose cutoffs carry a guarantee on labelled documents.

Each document gets counts of its whole text. Fixed base rules reject texts that are very
short or mostly repeated. Further rules reject a text when a measure, such as the share
of symbols, exceeds a cutoff. Cutoffs are learned per stratum of text length from
labelled holdouts: a cutoff is allowed only if an exact binomial bound shows that it
rejects at most a given share of good documents. The error probability is divided among
measures and strata, so that the guarantee holds for all of them together. The cutoffs of
one measure need no such division: they are tried from the loosest to the strictest, and
the first that fails ends the search. Strata with too few labels to prove any cutoff are
merged with the largest one.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, and the controls from tab to carriage return, separate words.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: All rules together may reject this share of the good documents of a stratum.
MAX_FALSE_REJECTION = 0.01
#: Chance that any of the guarantees fails.
ERROR = 0.05
#: Cutoffs tried for each measure; a text above the cutoff is rejected.
CUTOFFS = {
    "symbol_share": [0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.5],
    "repeat_share": [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3],
    "duplicate_lines_share": [0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2],
    "word_length": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0],
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(text: Column) -> list[Column]:
    """Columns for :func:`text_counts` that need only the text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, BLANKS)) > 0)
    return [
        F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "").alias("words"),
        F.length(_without(text, BLANKS)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Null texts have no words. Most texts repeat no window; only for the others are the
    windows sorted to find which words the repeated ones cover.
    """
    size = WINDOW_WORDS
    counted = docs.select("doc_id", *measure(F.col("text")))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    counted = counted.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        hashes.alias("hashes"),
    )
    starts = F.when(F.col("n_words") >= size, F.sequence(F.lit(1), F.col("n_words").cast("int") - size + 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, size)))
    counted = counted.select("*", windows.alias("windows")).drop("hashes")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn(
        "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
    ).drop("windows")

    def same(at: Column, window: Column) -> Column:
        return F.coalesce(F.get("placed", at)["h"] == window, F.lit(False))

    repeated = F.filter("placed", lambda w, i: same(i - 1, w["h"]) | same(i + 1, w["h"]))
    counted = counted.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["i"]))).drop("placed")
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("last")),
        lambda sofar, at: F.struct(
            (sofar["n"] + F.least(F.lit(size), at - sofar["last"])).alias("n"), at.alias("last")
        ),
        lambda sofar: sofar["n"],
    )
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")


def with_measures(counts: DataFrame) -> DataFrame:
    """Add the stratum, the base verdict and the measures that cutoffs apply to."""
    words = F.greatest("n_words", F.lit(1))
    short = F.col("n_words") < MIN_WORDS
    return counts.select(
        "*",
        (short | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
        F.length(F.col("n_words").cast("string")).alias("stratum"),
        (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_share"),
        (F.col("n_repeat_words") / words).alias("repeat_share"),
        (F.col("n_dup_lines") / words).alias("duplicate_lines_share"),
        (F.col("word_chars") / words).alias("word_length"),
    )


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The chance of at most ``k`` successes in ``n`` trials of the given rate.

    Terms are summed as logarithms. Above the mean the chance is about a half or more and
    of no use as a bound, so 1 is returned without summing.
    """
    odds = F.lit(rate / (1 - rate))
    first = n * F.log(F.lit(1 - rate))

    def add(sofar: Column, i: Column) -> Column:
        term = sofar["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(sofar["total"], term), F.least(sofar["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda s: F.exp(s["total"]))
    return F.when(k > n * rate, F.lit(1.0)).otherwise(total)


def learn_cutoffs(
    labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR
) -> DataFrame:
    """The strictest allowed cutoff per ``stratum`` and measure.

    ``labelled`` has the columns of :func:`with_measures` and ``good``. Only documents
    that pass the base rules count. A cutoff must also reject a larger share of bad
    documents than of good ones. The guarantee holds for each stratum after merging.
    Strata without any label have no cutoffs.

    Without a false rejection, ``log(error / measures / strata) / log(1 - rate)`` good labels
    prove a cutoff, where ``rate`` is the allowed share divided by the number of measures:
    about 2,200 with the default limits and three strata.
    """
    rate = max_false_rejection / len(CUTOFFS)
    error = error / len(CUTOFFS)
    passing = labelled.where(~F.col("base_failed"))
    merged = _merged_strata(passing, rate, error)
    pairs = [
        F.struct(F.lit(name).alias("measure"), F.lit(cutoff).alias("cutoff"), (F.col(name) > cutoff).alias("over"))
        for name, cutoffs in CUTOFFS.items()
        for cutoff in cutoffs
    ]
    tried = passing.join(F.broadcast(merged), "stratum").select("merged", "good", F.explode(F.array(*pairs)).alias("t"))
    over, good = F.col("t.over").cast("long"), F.col("good")
    tried = tried.groupBy("merged", "t.measure", "t.cutoff").agg(
        F.sum(F.when(good, 1).otherwise(0)).alias("n"),
        F.sum(F.when(good, over).otherwise(0)).alias("k"),
        F.sum(F.when(good, 0).otherwise(1)).alias("n_bad"),
        F.sum(F.when(good, 0).otherwise(over)).alias("k_bad"),
    )
    # A stricter cutoff rejects no fewer documents, so those proven are the first ones tried.
    strata = merged.agg(F.countDistinct("merged").alias("strata"))
    proven = binomial_tail(F.col("k"), F.col("n"), rate) <= F.lit(error) / F.col("strata")
    useful = F.col("k_bad") * F.col("n") > F.col("k") * F.col("n_bad")
    best = tried.join(F.broadcast(strata)).where(proven & useful).groupBy("merged", "measure").agg(
        F.min("cutoff").alias("cutoff")
    )
    return best.join(F.broadcast(merged), "merged").select("stratum", "measure", "cutoff")


def _merged_strata(passing: DataFrame, rate: float, error: float) -> DataFrame:
    """Each ``stratum`` and the one it is ``merged`` into: itself, if it has labels enough.

    Only the numbers of good labels decide, never the measures that cutoffs apply to.
    """
    sizes = passing.groupBy("stratum").agg(F.sum(F.col("good").cast("long")).alias("labels"))
    whole = sizes.agg(F.max_by("stratum", F.struct("labels", "stratum")).alias("largest"), F.count("*").alias("strata"))
    enough = F.col("labels") * math.log(1 - rate) <= F.log(F.lit(error) / F.col("strata"))
    return sizes.join(F.broadcast(whole)).select(
        "stratum", F.when(enough, F.col("stratum")).otherwise(F.col("largest")).alias("merged")
    )


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false for texts that fail a base rule or exceed a cutoff of their stratum.

    There is at most one row of cutoffs per length class, about ten in all.
    """
    by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs")
    )
    over = [F.coalesce(F.col(name) > F.col("cutoffs")[name], F.lit(False)) for name in CUTOFFS]
    failed = F.col("base_failed")
    for rule in over:
        failed = failed | rule
    return measured.join(F.broadcast(by_stratum), "stratum", "left").withColumn("kept", ~failed)
