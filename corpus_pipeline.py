"""Prepares a corpus for training: from raw documents to token ids.

Each stage works on all documents the one before it kept, and is written before the next
begins, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import decontamination, language, repeats, similarity, tokenization
from riskspark.llm.jobs import RANK_FILE
from riskspark.llm.shared import without

#: A document stays if one language covers at least this share of its letters.
MIN_LANGUAGE_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in one known language. The labels of the documents train the model.

    Documents that are null, have no letters or mix languages without a main one go.
    """
    model = language.train_languages(docs)
    found = F.array(language.identify(F.col("text"), model))  # an array, so that each text is read once
    return docs.where(F.exists(found, lambda f: (f["lang"] != language.UNKNOWN) & (f["score"] >= MIN_LANGUAGE_SHARE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.

    Null and empty texts are similar to none and stay, as do rows without an id. Rows that
    share an id stay or go together.
    """
    groups = similarity.SimilarityJoin(spark).groups(docs)
    return without(docs, groups.where("component_id != doc_id"))


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without long passages that stand earlier in the corpus.

    A character of which only some bytes repeat goes as a whole. A text that repeats
    altogether becomes empty, and so does a null text.
    """
    found = repeats.remove_repeats(docs)
    changed = F.size("repeats.removed") > 0
    kept = repeats.cut_out(F.col("text"), F.col("repeats.removed"), characters=True)
    text = F.when(changed, kept.cast("string")).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, copied or edited. Null and empty texts hold none."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontamination.find_leaks(docs, items))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    ranks = tokenization.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = docs.select("doc_id", "lang", "source", tokenization.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select("*", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("unrepeated_text", unrepeated_text),
    ("uncontaminated", uncontaminated),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Results of the stages go to a new folder beside the session's checkpoints.
    """
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
