"""Ride-message sources and decoding.

A ride topic is read either from Kafka (``read_kafka_topic``) or from a
folder of Parquet log segments with the same four columns
(``read_topic_log``), one micro-batch per segment file.  Decoding turns the
JSON value into typed columns with an event time and sets aside every message
that cannot be used, with its offset and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from tripkit import schemas
from tripkit.functions.columns import parse_event_time
from tripkit.session import use_utc

# The typed parse fills each field (NULL where its JSON type is wrong) and
# flags the record when anything did not fit.  Only flagged records, a small
# share, are parsed a second time as a string map to tell a wrong-typed field
# (still a JSON object) from text that is not a JSON object at all.
_CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = StructType([*schemas.RIDE_EVENT.fields, StructField(_CORRUPT, StringType())])
_STRICT = {"allowSingleQuotes": "false"}
_OBJECT_SCHEMA = MapType(StringType(), StringType())


def read_topic_log(
    spark: SparkSession, path: str, glob: str | None = None, files_per_batch: int | None = None, recursive: bool = False
) -> DataFrame:
    """Stream a folder of Parquet log segments (msg_offset, topic_partition, produced_at, value).

    One micro-batch takes all new segments, whatever their order.  Where segments are in
    order of arrival, ``files_per_batch`` takes so many at a time, oldest first.  The
    checkpoint remembers which were processed, so a restart resumes after them.
    ``recursive`` also takes segments from sub-folders.

    The messages of a batch are dealt to all cores, since reading a segment, often by one
    task, is quick, and decoding its messages is not.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schemas.MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path).repartition(max(1, spark.sparkContext.defaultParallelism), "msg_offset")


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Stream a Kafka topic from its earliest (or latest) offset, in the topic-log layout.

    Needs the Kafka connector on the classpath.
    """
    use_utc(spark)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .load())
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("produced_at"),
        F.col("value").cast("string").alias("value"),
    )


def _decoded(messages: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("value"), _DECODE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, **_STRICT})
    # Generated rather than projected, or a filter on decoded fields would parse the value again for each of them.
    return messages.select("*", F.explode(F.array(parsed)).alias("_m"))


def is_json_object(value: Column, typed: Column) -> Column:
    """The value parses as one JSON object (names may be missing or extra; NaN is accepted).

    ``typed`` is the typed parse of the same value; the second parse runs only
    for records it flagged.
    """
    return typed.isNotNull() & F.when(typed[_CORRUPT].isNull(), F.lit(True)).otherwise(
        F.from_json(value, _OBJECT_SCHEMA, _STRICT).isNotNull()
    )


def finite(number: Column) -> Column:
    """The number, or NULL for NaN and infinities, which are no amounts or distances."""
    return F.when(F.abs(number) < float("inf"), number)


def decode_messages(messages: DataFrame) -> DataFrame:
    """All messages with decoded fields, ``decodable``, ``event_time``, ``valid`` and ``reason``.

    Valid: the value is a JSON object whose ``lpep_pickup_datetime`` is text of
    the exact form ``yyyy-MM-dd HH:mm:ss`` (read as UTC).  Field names match
    exactly, extra fields are ignored, and a field of the wrong JSON type is
    NULL (a number sent as text, a fractional location id).
    """
    d = _decoded(messages)
    m = F.col("_m")
    decodable = is_json_object(F.col("value"), m)
    event_time = parse_event_time(m["lpep_pickup_datetime"])
    reason = (
        F.when(F.col("value").isNull(), F.lit("empty message"))
        .when(~decodable, F.lit("not a JSON object"))
        .when(m["lpep_pickup_datetime"].isNull(), F.lit("missing pickup time"))
        .when(event_time.isNull(), F.lit("pickup time not yyyy-MM-dd HH:mm:ss"))
    )
    return d.select(
        "msg_offset",
        "topic_partition",
        "produced_at",
        decodable.alias("decodable"),
        event_time.alias("event_time"),
        parse_event_time(m["lpep_dropoff_datetime"]).alias("lpep_dropoff_datetime"),
        m["PULocationID"].alias("PULocationID"),
        m["DOLocationID"].alias("DOLocationID"),
        finite(m["passenger_count"]).alias("passenger_count"),
        finite(m["trip_distance"]).alias("trip_distance"),
        finite(m["tip_amount"]).alias("tip_amount"),
        finite(m["total_amount"]).alias("total_amount"),
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


EVENT_COLUMNS = [
    "msg_offset", "event_time", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "tip_amount", "total_amount",
]


def valid_events(decoded: DataFrame) -> DataFrame:
    """Messages usable as ride events, one row per message (replays included)."""
    return decoded.where(F.col("valid")).select(*EVENT_COLUMNS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages set aside, with offset, partition and reason."""
    return decoded.where(~F.col("valid")).select("msg_offset", "topic_partition", "produced_at", "reason")
