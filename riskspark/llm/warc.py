"""A content-addressed web archive in which every payload is stored once.

An archive folder holds two tables. ``payloads`` has each distinct payload under its
SHA-256 digest. ``headers`` has the exact WARC header block and HTTP header of every
record, with the digest of its payload. Joining the two gives back the full records.

Of records with equal payloads of at least ``min_revisit`` bytes, the one with the
largest id is a ``response`` and the others are ``revisit`` records that refer to it.
Records that repeat this id are responses too. Null payloads are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
CAPTURED_AT = "1970-01-01T00:00:00Z"
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_RECORD_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(captured_at: str) -> Column:
    """The WARC header block and the HTTP header that starts the record's content."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisit = F.col("refers_to").isNotNull()
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)


def write_archive(
    pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT_BYTES, captured_at: str = CAPTURED_AT
) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every row in a new folder."""
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", body.alias("payload"))
    payloads = pages.select(F.sha2("payload", 256).alias("digest"), "payload")
    payloads.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{folder}/payloads"
    )
    records = pages.select(
        "page_id",
        "url",
        F.sha2("payload", 256).alias("digest"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("size"),
    )
    large = records.where(F.col("size") >= min_revisit)
    first = large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    records = records.join(first.where("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    records = records.withColumn("refers_to", refers_to)
    records.select("digest", _header(captured_at).alias("header")).write.option("compression", "zstd").parquet(
        f"{folder}/headers"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's ``header`` text and full ``payload``, revisits included.

    Fails if a stored payload does not have the digest it is filed under.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    )
    return headers.join(payloads.select("digest", sound.alias("payload")), "digest").select("header", "payload")


def original_records(records: DataFrame) -> DataFrame:
    """The WARC records of an archive as bytes, as they stand in a ``.warc`` file."""
    revisit = F.col("header").contains("\r\nWARC-Type: revisit\r\n")
    content = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    return records.select(
        F.concat(F.encode("header", "utf-8"), content, F.lit("\r\n\r\n").cast("binary")).alias("record")
    )


def header_field(name: str) -> Column:
    """The value of a WARC header field, null if the record has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def page_of(name: str) -> Column:
    """The page id named by a header field that holds a record id."""
    return F.regexp_extract(header_field(name), rf"^<{_RECORD_ID}(-?\d+)>$", 1).try_cast("long")
