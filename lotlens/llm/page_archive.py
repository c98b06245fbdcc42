"""Content-addressed archive of web pages as WARC records.

Payload bytes are stored once under their SHA-256; the exact header of every
record is stored apart and names its payload. Joining the two gives back the
records byte for byte. Later copies of a large payload become revisit records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import stored

# Copies of smaller payloads are not worth a revisit record.
REVISIT_BYTES = 1000
END = "\r\n\r\n"


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    ``date`` is the capture time put into the headers. A NULL html is an empty
    payload, a NULL url leaves out the target line. Among records with equal
    payloads of at least ``revisit_bytes``, the largest page_id is the
    response (repeated rows of it all are); NULL counts as the smallest.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha256"),
                        F.coalesce("page_id", F.lit(-(2 ** 63))).alias("order"))
    # One row per payload that several rows share; written, so that the join
    # below can split a payload that a large part of all pages has.
    shared = stored(rows.groupBy("sha256").agg(
        F.count("*").alias("n"), F.max("order").alias("keeper")).filter("n > 1").drop("n"), "archive-shared")
    rows = rows.join(shared, "sha256", "left")

    revisit = (F.length("payload") >= revisit_bytes) & (F.col("order") < F.col("keeper"))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    url = F.regexp_replace("url", r"[\r\n]+", " ")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name, F.lit(">\r\nWARC-Date: " + date),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1("payload"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("keeper").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.when(revisit, 0).otherwise(F.length("payload")).cast("string"), F.lit(END))
    rows.select(header.cast("binary").alias("header"), "sha256").write.parquet(f"{path}/records")

    alone = rows.filter("keeper IS NULL").select("sha256", "payload")
    once = rows.filter("order = keeper").select("sha256", "payload").dropDuplicates(["sha256"])
    alone.unionByName(once).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records below ``path``: page_id, record_type, refers_to, header, payload, record.

    ``payload`` is the full page, for revisits too; ``record`` is the record
    as it stands in a WARC file. A payload that does not have the digest it is
    stored under raises an error.
    """
    digest = F.sha2("payload", 256)
    payloads = spark.read.schema("sha256 string, payload binary").parquet(f"{path}/payloads").select(
        "sha256", F.when(digest == F.col("sha256"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "sha256"))).alias("payload"))
    records = spark.read.schema("header binary, sha256 string").parquet(f"{path}/records")
    text = F.col("header").cast("string")

    def page(field: str):
        return F.regexp_extract(text, rf"\r\n{field}: <urn:page:(-?\d+)>", 1).try_cast("long")

    kind = F.regexp_extract(text, r"\r\nWARC-Type: (\w+)", 1)
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.join(payloads, "sha256").select(
        page("WARC-Record-ID").alias("page_id"), kind.alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), "header", "payload").withColumn(
        "record", F.concat("header", body, F.lit(END.encode())))


def export_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` column as gzip-compressed WARC files."""
    text = F.col("record").cast("string")
    records.select(text.substr(F.lit(1), F.length(text) - len(END))).write.option("lineSep", END).option(
        "compression", "gzip").text(path)
