"""Audit of how far the sources of a language differ in their use of words.

Terms are runs of letters and of any characters beyond ASCII; only A-Z are lower-cased. A
language keeps the terms that enough of its documents hold. Every source of a language, and
the language as a whole, gives each kept term a smoothed share in parts of a billion, and two
shares ``p`` and ``q`` diverge by ``(p - q)**2 / (p + q)``, rounded down. All arithmetic is on
integers, so results do not depend on how the work was split.

Tasks count terms per source before anything is shuffled, so a source that holds a third of
all documents sends no more rows than any other. Most sources lack most terms: the
divergence of two sources is summed over the terms that they hold, and the terms that one or
both lack are added by how often each count occurs.

Null texts, languages and sources read as empty ones. A group of documents without terms
still takes part, with a count of 0 for every kept term. Rows that repeat count each time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.shared import cut

#: Shares are in parts of this number.
SCALE = 1_000_000_000
#: Added to every count, so that no share is zero.
SMOOTHING = 2
#: A task sends its counts on when it holds this many.
HELD_TERMS = 1 << 19
#: Up to this many sources, their totals go to every task instead of a join by source.
BROADCAST_SOURCES = 100_000
#: Bytes of a text whose words are listed at once.
PIECE_BYTES = 1 << 20

#: Letters in lower case, bytes of other characters as they are, and blanks for all else.
_TERM_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
    for byte in range(256)
)
_COUNTS = pa.schema([
    ("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n_docs", pa.int64()), ("n", pa.int64())
])


def text_terms(text: bytes) -> Counter:
    """How often each term stands in a UTF-8 text."""
    blanked = text.translate(_TERM_BYTES)
    terms, begin = Counter(), 0
    while len(blanked) - begin > PIECE_BYTES:
        end = blanked.find(b" ", begin + PIECE_BYTES)
        if end < 0:
            break
        terms.update(blanked[begin:end].split())
        begin = end
    terms.update(blanked[begin:].split())
    return terms


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n_docs, n) in found.items():
            names = pa.array(list(n), pa.binary()).cast(pa.string())
            columns = [pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.repeat(pa.scalar(source, pa.string()), len(n)),
                       names, pa.array(list(map(n_docs.get, n)), pa.int64()), pa.array(list(n.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=_COUNTS)
        found.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            terms = text_terms(text.as_py())
            n_docs, n = found[lang, source]
            n_docs.update(terms.keys())
            n.update(terms)
            held += len(terms)
            if held >= 2 * HELD_TERMS:  # terms that documents share were counted more than once
                held = sum(len(n) for _, n in found.values())
                if held >= HELD_TERMS:
                    yield from flush()
                    held = 0
    yield from flush()


def count_terms(docs: DataFrame) -> DataFrame:
    """Documents with and occurrences of each term, by language and source."""
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = named.mapInArrow(_count, "lang string, source string, term string, n_docs long, n long")
    # tasks have added up their own counts; later steps need the rows of a term together
    return (counted.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n")))


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term; counts of any length stay exact as decimals."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = F.greatest(total + SMOOTHING * n_terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """What sets each source of a language apart: from every other source, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``. The result has a row for each ``item`` of a
    source's two parts, ranked by ``value``: part ``pair`` lists all other sources of the
    language with their divergence over all kept terms, part ``term`` the ``top_terms`` terms
    that the source uses more than its language does. Kept terms stand in at least
    ``min_docs`` documents of the language.
    """
    of_term = Window.partitionBy("lang", "term")
    counts = count_terms(docs).withColumn("in_docs", F.sum("n_docs").over(of_term))
    counts = cut(counts.where(F.col("in_docs") >= min_docs).select(
        "lang", "term", "source", "n", F.sum("n").over(of_term).alias("lang_n")))
    langs = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    names = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = cut(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("n_terms"))))
    few = groups.count() <= BROADCAST_SOURCES
    shares = counts.join(F.broadcast(groups) if few else groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent",
        _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q"))

    above = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         _apart(F.col("p"), F.col("q")).alias("value"))
    pairs = _pair_divergence(groups, shares)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    above = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(above)


def _pair_divergence(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language over all its kept terms.

    It starts as if both lacked every term, then corrects for the terms that either holds and
    once more for those that both hold.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = groups.join(other, "lang").where("source != item")
    neither = pairs.select("lang", "source", "item",
                           (F.col("n_terms") * _apart(F.col("absent"), F.col("other_absent"))).alias("value"))

    # a source's terms of equal count have equal shares
    steps = shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("terms"))
    gain = _apart(F.col("p"), F.col("other_absent")) - _apart(F.col("absent"), F.col("other_absent"))
    either = (steps.join(other, "lang").where("source != item").groupBy("lang", "source", "item")
              .agg(F.sum(F.col("terms") * gain).alias("value")))

    held = shares.select("lang", "term", "source", "absent", "p").repartition("lang", "term")
    others = held.select("lang", "term", F.col("source").alias("item"), F.col("absent").alias("other_absent"),
                         F.col("p").alias("other_p"))
    excess = (_apart(F.col("p"), F.col("other_p")) - _apart(F.col("p"), F.col("other_absent"))
              - _apart(F.col("absent"), F.col("other_p")) + _apart(F.col("absent"), F.col("other_absent")))
    both = (held.join(others, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item")
            .agg(F.sum(excess).alias("value")))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    corrections = either.union(both).select("lang", F.explode(ways).alias("way"), "value")
    corrections = corrections.select("lang", "way.source", "way.item", "value")
    return (neither.union(corrections).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
