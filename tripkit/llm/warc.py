"""Write pages as WARC archives and read archives back.

Archives are plain text files that Spark's own writer and reader handle, so they live in
any store and large files are read in parallel blocks.  Reading cuts a file at every
record magic, also at those inside payloads.  Which cuts are real is found by following
declared record lengths from the start of each file: positions that no chain of records
reaches are payload, and their pieces are put together again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import stored

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
LEAST_REVISIT_BYTES = 100


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Payloads are UTF-8; null is empty.  Of equal payloads of 100 bytes or more, the one with
    the smallest page id is a ``response`` and the others are ``revisit`` records without a
    payload that name it.  Rows that repeat that very id are responses as well.  Line breaks
    in a URL are escaped; a missing page id or URL leaves its field empty.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    long_enough = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    repeated = long_enough.groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first_id")).where("n > 1 and first_id is not null").select("digest", "first_id")
    rows = rows.join(stored(repeated, "repeated-payloads"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page(F.col("page_id"))),
        F.when(revisit, field("WARC-Refers-To", page(F.col("first_id")))).otherwise(""),
        field("WARC-Target-URI", url),
        field("WARC-Date", F.lit(date)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Payload-Length", F.octet_length("html").cast("string")),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n"),
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def _reached(successor: np.ndarray) -> np.ndarray:
    """Which records a chain from the first one reaches.  ``successor`` has the number of
    the next record, or the count of records for none; jumps double in length each round."""
    n = len(successor)
    reached = np.zeros(n + 1, dtype=bool)
    reached[0] = n > 0
    jump = np.append(successor, n)
    for _ in range(max(1, n).bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def irregular_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """Of one file's pieces, those that aren't a whole record: to which record they belong
    (null: none) and in which order.  ``size`` is a piece's bytes after its magic and
    ``declared`` the record's length by its own header, null if it has none."""
    pieces = pieces.sort_values(["block", "at"])
    at, size = pieces["at"].to_numpy(), pieces["size"].to_numpy()
    ends = np.cumsum(size + len(MAGIC)) - len(MAGIC)
    starts = ends[:-1]
    declared = starts + len(MAGIC) + pieces["declared"].fillna(-1e15).to_numpy(dtype=np.int64)[1:]
    n = len(starts)
    following = np.append(starts, ends[-1:])
    successor = np.searchsorted(following, declared)
    ends_well = (successor <= n) & (following[np.minimum(successor, n)] == declared)
    chain = _reached(np.where(ends_well, successor, n))
    owner = np.maximum.accumulate(np.where(chain, np.arange(n), -1)) if n else np.zeros(0, dtype=np.int64)
    belongs = (owner >= 0) & ends_well[owner] if n else np.zeros(0, dtype=bool)
    whole = chain & ends_well & (successor == np.arange(n) + 1)
    odd = np.flatnonzero(~whole)
    owners = pd.Series(at[1:][owner[odd]], dtype="Int64").where(belongs[odd]) if n else pd.Series([], dtype="Int64")
    first = pd.DataFrame({"at": at[:1], "owner": pd.Series([pd.NA], dtype="Int64")})
    return pd.concat([first, pd.DataFrame({"at": at[1:][odd], "owner": owners.array})], ignore_index=True)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives at ``path``: its header fields and payload.

    A record that declares no length below 10^15 bytes, or whose end doesn't meet the next record or the end of the file is damaged; it and
    what follows it in that file are left out.  An archive is expected to have at most a few
    GB, as is usual: the lengths (not contents) of one file's pieces are chained in one task.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length:\s*([0-9]+)", 1)
    # Stored with their numbers: read again, the files may be cut into other blocks.  This is a
    # second copy of the archives, so it is packed tightly.
    pieces = stored(
        text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")),
        "archive-pieces",
        compression="zstd",
    )
    sizes = pieces.select(
        "file", "block", "at",
        F.octet_length("value").cast("long").alias("size"),
        (F.octet_length(head) + 2 * len(END) + F.when(F.length(length) < 16, length.try_cast("long"))).alias("declared"),
    )
    odd = stored(sizes.groupBy("file").applyInPandas(irregular_pieces, "at long, owner long"), "irregular-pieces")
    whole = pieces.join(odd, "at", "left_anti").select("value")
    parts = pieces.join(odd.where("owner is not null"), "at").groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    joined = parts.select(F.array_join(F.col("parts.value"), MAGIC).alias("value"))
    return _parsed(whole.union(joined))


def _parsed(records: DataFrame) -> DataFrame:
    head = F.substring_index("value", END, 1)
    field = lambda name: F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    page = lambda name: F.nullif(F.regexp_extract(field(name), "<urn:page:(-?[0-9]+)>", 1), F.lit("")).try_cast("long")
    block = F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(END) + 1, F.octet_length("value") - F.octet_length("head") - 2 * len(END))
    rows = records.select(head.alias("head"), "value").withColumn("block", block)
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END)
    return rows.select(
        page("WARC-Record-ID").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "").alias("declared_digest"),
        field("WARC-Payload-Length").try_cast("long").alias("declared_bytes"),
        F.substring("block", http + 1, F.octet_length("block")).alias("payload"),
    )


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each record.

    Responses are measured on the payload read back; revisits have none and keep what
    their header says of the payload they stand for."""
    response = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        "page_id",
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
