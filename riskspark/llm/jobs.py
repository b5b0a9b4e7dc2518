"""Corpus preparation over the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables, applies one operator and
returns its result with one row per document, page or finding.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import (
    decontamination,
    language,
    licenses,
    ngram_model,
    quality,
    repeats,
    similarity,
    source_audit,
    token_counts,
    tokenization,
    toxicity,
    warc,
)
from riskspark.llm.shared import cut

#: The rank file used for token ids, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The tokenizer file used for token counts, in the same folder.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def default_ranks() -> bytes:
    return tokenization.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    trip = tokenization.round_trip(_table(spark, data_dir, "documents"), default_ranks())
    return trip.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", licenses.scan_licenses(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from four of five folds of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.train_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by five-word shingles at a Jaccard similarity of 0.75."""
    return similarity.SimilarityJoin(spark).groups(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page with each payload stored once, and list the records read back.

    The archive is a new folder beside the session's checkpoints, which all executors share.
    """
    folder = f"{spark.sparkContext.getCheckpointDir()}/archive-{uuid.uuid4().hex}"
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        warc.page_of("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.page_of("WARC-Refers-To").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    measured = cut(quality.with_measures(quality.text_counts(docs)))
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    ruled = quality.apply_rules(measured, quality.learn_cutoffs(measured.join(good, "doc_id")))
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three of four folds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_toxicity(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return found.select(
        "doc_id",
        "held_out",
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
        F.size("found.offending").alias("n_offending"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited, one row per item found."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, items)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, counted over six of seven folds of the corpus."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = ngram_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeats.remove_repeats(docs)
    removed = F.col("repeats.removed")
    return found.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"]).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source of a language differs from the others, and the terms that set it apart."""
    return source_audit.audit_sources(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a training sequence."""
    tokenizer = token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    counted = _table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
