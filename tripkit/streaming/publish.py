"""Publish trip rows as flat 8-field JSON ride messages.

One unkeyed message per trip row: times as ``yyyy-MM-dd HH:mm:ss`` text
(fractions dropped), location ids as integers, passenger count 0.0 when
missing or NaN, other numbers as JSON numbers or null.  Messages go to a
folder (one JSON object per line) or to a Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.functions.columns import fill_nan_null, format_seconds, round_to_int


def ride_messages(green: DataFrame) -> DataFrame:
    """One ``value`` column of JSON text per green trip row, repeats kept."""
    body = F.struct(
        format_seconds("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        format_seconds("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        round_to_int("PULocationID").alias("PULocationID"),
        round_to_int("DOLocationID").alias("DOLocationID"),
        fill_nan_null(F.col("passenger_count").cast("double")).alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )
    return green.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write messages as text files, one JSON object per line, replacing the folder."""
    messages.write.mode("overwrite").text(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages, unkeyed, to a Kafka topic (needs the Kafka connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Published messages read back and decoded into their 8 fields (times as text)."""
    text = spark.read.text(path)
    m = F.from_json(F.col("value"), schemas.RIDE_EVENT)
    return text.select(m.alias("m")).select("m.*")
