"""A content-addressed WARC archive of web pages.

The archive is two Parquet datasets: ``payloads`` holds each distinct payload
once under its SHA-256 digest, and ``records`` holds the exact header block of
every WARC record with the digest of its payload.  Original records come back
by joining the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.session import run_dir

_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"
#: The standard's name for a revisit record whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: five hex digits make four base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), _HEX32, _BASE32)


def _uuid(text: Column) -> Column:
    return F.regexp_replace(F.md5(text), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def write_archive(pages: DataFrame, captured_at: str, least_bytes: int = 0) -> str:
    """Write one WARC record per row of ``pages`` (page_id, url, html); returns the archive's folder.

    The payload is the html in UTF-8, empty for null.  Of records with equal
    payloads of at least ``least_bytes`` the one with the largest page_id is a
    ``response`` and the others are ``revisit`` records that refer to it;
    smaller payloads are always responses.  Rows that repeat the largest id
    are all responses.  A null page_id is below all others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("length", F.octet_length("payload"))
    narrow = rows.select("page_id", "url", "digest", "length", base32_sha1(F.col("payload")).alias("sha1"))
    owners = narrow.groupBy("digest").agg(F.max("page_id").alias("owner"))
    folder = run_dir(pages.sparkSession, "web_archive")

    # Only the digest is a join key, so payloads are shuffled once for the join and the removal of copies.
    largest = F.col("owner").isNull() | (F.col("page_id") >= F.col("owner"))
    kept = rows.join(owners, "digest").filter(largest)
    kept.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")

    revisit = (F.col("length") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    headers = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), _uuid(number), F.lit(">"))),
        field("WARC-Date", F.lit(captured_at)),
        field("WARC-Target-URI", one_line),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, field("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(""),
        F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), _uuid(F.col("owner").cast("string")), F.lit(">")))).otherwise(""),
        F.when(revisit, field("X-Refers-To-Page", F.col("owner").cast("string"))).otherwise(""),
        field("X-Page", number),
        field("Content-Length", F.when(revisit, "0").otherwise(F.col("length").cast("string"))),
        F.lit(_END),
    )
    records = narrow.join(owners, "digest").select("page_id", "digest", headers.alias("headers"))
    records.write.parquet(f"{folder}/records")
    return folder


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive with their payloads, parsed from the stored headers.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``headers``, ``payload``,
    ``payload_bytes`` and ``payload_digest``.  The last two are computed from the stored
    payload.  A payload that is missing or does not match its address or its record's
    digest raises an error.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    sound = F.assert_true(F.sha2("payload", 256) == F.col("digest"), "a stored payload differs from its digest")
    stored = stored.select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(sound.isNull(), base32_sha1(F.col("payload"))).alias("payload_digest"),
    )
    header = lambda name: F.nullif(F.regexp_extract("headers", rf"\n{name}: ([^\r]*)\r", 1), F.lit(""))
    records = spark.read.parquet(f"{folder}/records").join(stored, "digest", "left")
    same = F.assert_true(
        F.coalesce(header("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("payload_digest")), F.lit(False)),
        "a record's payload is missing or differs from its digest",
    )
    return records.select(
        header("X-Page").cast("long").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"),
        header("X-Refers-To-Page").cast("long").alias("refers_to"),
        "headers", "payload", "payload_bytes",
        F.when(same.isNull(), F.col("payload_digest")).alias("payload_digest"),
    )


def record_bytes(records: DataFrame) -> DataFrame:
    """Each record as it stands in a WARC file: headers, block and two line ends (column ``record``)."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat(F.col("headers").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"))
