"""A content-addressed web archive: each payload is stored once, record headers apart from it.

An archive is a folder with two tables.  ``payloads`` holds every distinct
payload under its SHA-256 digest.  ``headers`` holds the exact WARC header block of
each record and the digest of its payload.  :func:`records` joins them to the
original records and checks each payload against its digest.  The records of a
popular payload are dealt to several parts, each of which joins a copy of its
own, so they are not all rebuilt by one task.

Of records with equal payloads of at least :data:`REVISIT_BYTES` bytes, the one
with the largest key is the response and the others are revisits of it;
smaller payloads are always responses.  Null payloads count as empty.  Rows
without a key can only be revisits, unless no row with that payload has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
# Records of one payload that are rebuilt together.
PART_RECORDS = 100
_ID = "urn:page:"


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", date: str | None = None) -> None:
    """Archive every row of ``pages`` in the new folder ``folder``.

    ``date`` names the column with the time at which a page was fetched; rows without one get the time of archiving.
    """
    payload = F.encode(F.coalesce(F.col(body).cast("string"), F.lit("")), "UTF-8")
    fetched = F.coalesce(F.col(date).cast("timestamp") if date else F.lit(None).cast("timestamp"), F.current_timestamp())
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), fetched.alias("date"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    parts = F.ceil(F.count("*") / PART_RECORDS).cast("int").alias("parts")
    rows.groupBy("digest").agg(F.first("payload").alias("payload"), parts).write.parquet(f"{folder}/payloads")

    facts = rows.select("key", "url", "date", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes"))
    newest = F.max(F.when(F.col("bytes") >= REVISIT_BYTES, F.col("key"))).alias("newest")
    facts = facts.join(facts.groupBy("digest").agg(newest, parts), "digest")
    revisit = F.col("newest").isNotNull() & ~F.col("key").eqNullSafe(F.col("newest"))
    part = (F.monotonically_increasing_id() % F.col("parts")).cast("int").alias("part")
    facts.select("key", "digest", part, _header(revisit).alias("header")).write.parquet(f"{folder}/headers")


def _header(revisit: Column) -> Column:
    """The header block of a record; line breaks within the address are percent-encoded."""
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("date", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_ID}"), F.col("newest").cast("string"), F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    stored = spark.read.parquet(f"{folder}/payloads")
    good = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn("payload", F.when(good, F.col("payload")).otherwise(F.raise_error("archive: a payload does not match its digest").cast("binary")))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: key, header, and the full payload, also of revisits."""
    copies = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    payloads = _checked(spark, folder).select("digest", "payload", copies)
    return spark.read.parquet(f"{folder}/headers").join(payloads, ["digest", "part"]).select("key", "header", "payload")


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """Key, payload_bytes, payload_digest (SHA-1), record_type and refers_to of each rebuilt record."""
    refers = F.regexp_extract("header", rf"\r\nWARC-Refers-To: <{_ID}([^>]*)>", 1)
    return records(spark, folder).select(
        "key",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.regexp_extract("header", r"^WARC/1\.1\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers != "", refers).alias("refers_to"),
    )
