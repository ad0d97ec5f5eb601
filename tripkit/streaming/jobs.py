"""Runnable stream jobs over a ride topic.

Each ``*_stream`` function takes a streaming DataFrame of topic messages
(from ``read_topic_log`` or ``read_kafka_topic``) plus the folders for its
sink and checkpoint, processes everything available and returns the sink.
The ``(spark, data_dir)`` jobs replay the ``ride_messages`` log of a data
folder through them and return the sink's table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tripkit import fs
from tripkit.operators.ranking import top_k
from tripkit.session import new_run_dir
from tripkit.sources.tables import read_messages, read_trips
from tripkit.streaming import publish, source, windows
from tripkit.streaming.sinks import (
    DistinctRowsSink,
    KeyedTableSink,
    ReplaceTableSink,
    SplitFilesSink,
    run_available,
)

MESSAGE_LOG = "ride_messages.parquet"


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


TUMBLING_SCHEMA = _schema(("window_start", TimestampType()), ("PULocationID", IntegerType()), ("num_trips", LongType()))
TIP_SCHEMA = _schema(("window_start", TimestampType()), ("total_tip", DoubleType()))
SPAN_SCHEMA = _schema(
    ("window_start", TimestampType()), ("window_end", TimestampType()),
    ("PULocationID", IntegerType()), ("num_trips", LongType()),
)
LATE_SCHEMA = _schema(
    ("window_start", TimestampType()), ("PULocationID", IntegerType()),
    ("valid_messages", LongType()), ("counted_messages", LongType()), ("dropped_late", LongType()),
)
RIDE_SCHEMA = _schema(
    ("lpep_pickup_datetime", TimestampType()), ("lpep_dropoff_datetime", TimestampType()),
    ("PULocationID", IntegerType()), ("DOLocationID", IntegerType()), ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()), ("tip_amount", DoubleType()), ("total_amount", DoubleType()),
)
COUNTER_SCHEMA = _schema(("total_messages", LongType()), ("over_threshold", LongType()))


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ride_messages`` log of a data folder as a stream, read from its first offset.

    The log may be one file or a folder of part files; these are in no order, so one
    micro-batch takes all of them."""
    log = f"{data_dir}/{MESSAGE_LOG}"
    if fs.is_folder(spark, log):
        return source.read_topic_log(spark, log)
    return source.read_topic_log(spark, data_dir, glob=MESSAGE_LOG)


# ---- library stream jobs ------------------------------------------------------------

def decode_stream(spark: SparkSession, messages: DataFrame, out_dir: str) -> tuple[str, str]:
    """Decode a topic into typed events and a folder of set-aside messages; returns both paths.

    One stream reads and parses each message once and writes both folders
    from the same micro-batch.
    """
    events, rejects = f"{out_dir}/events", f"{out_dir}/rejected"
    sink = SplitFilesSink({events: source.valid_events, rejects: source.rejected_messages})
    run_available(source.decode_messages(messages), sink, f"{out_dir}/_checkpoint", mode="append")
    return events, rejects


def windowed_stream(
    spark: SparkSession,
    messages: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: list[str],
    schema: StructType,
    out_dir: str,
    checkpoint: str | None = None,
    settings: dict[str, str] | None = None,
) -> KeyedTableSink:
    """Run a watermarked window aggregate in append mode into a keyed table (upsert by ``keys``)."""
    events = source.valid_events(source.decode_messages(messages))
    sink = KeyedTableSink(spark, f"{out_dir}/table", keys, schema)
    run_available(aggregate(events), sink, checkpoint or f"{out_dir}/_checkpoint", mode="append", settings=settings)
    return sink


# Merge a location's sessions within each input partition before the shuffle,
# so a location holding a large share of messages reaches its task pre-merged.
SESSION_SETTINGS = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def tumbling_counts_stream(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str | None = None) -> KeyedTableSink:
    return windowed_stream(spark, messages, windows.tumbling_counts, ["window_start", "PULocationID"], TUMBLING_SCHEMA, out_dir, checkpoint)


def tip_hourly_stream(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str | None = None) -> KeyedTableSink:
    return windowed_stream(spark, messages, windows.tumbling_tip_sum, ["window_start"], TIP_SCHEMA, out_dir, checkpoint)


def session_streaks_stream(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str | None = None) -> KeyedTableSink:
    return windowed_stream(spark, messages, windows.session_counts, ["window_start", "PULocationID"], SPAN_SCHEMA, out_dir,
                           checkpoint, settings=SESSION_SETTINGS)


def sliding_counts_stream(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str | None = None) -> KeyedTableSink:
    return windowed_stream(spark, messages, windows.sliding_counts, ["window_start", "PULocationID"], SPAN_SCHEMA, out_dir, checkpoint)


def complete_counts_stream(spark: SparkSession, messages: DataFrame, out_dir: str) -> ReplaceTableSink:
    """5-minute counts without a watermark in complete mode: every valid message counts, however late."""
    events = source.valid_events(source.decode_messages(messages))
    sink = ReplaceTableSink(spark, f"{out_dir}/table", TUMBLING_SCHEMA)
    run_available(windows.tumbling_counts(events, delay=None), sink, f"{out_dir}/_checkpoint", mode="complete")
    return sink


class ThresholdCounter:
    """Running totals of decodable messages and of long trips, kept per micro-batch.

    Each batch is decoded once; its undecodable messages and its two counts are
    written to that batch's partition (a replayed batch overwrites its own
    counts), and the running totals are the sums over all batches so far.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.counts = f"{out_dir}/counts"
        self.undecodable = f"{out_dir}/undecodable"
        self.sink = SplitFilesSink({
            self.undecodable: lambda d: d.where(~F.col("decodable")).select(
                "msg_offset", "topic_partition", "produced_at", "reason"),
            self.counts: windows.threshold_counts,
        })

    def totals(self) -> DataFrame:
        if not fs.exists(self.spark, self.counts):
            return self.spark.createDataFrame([(0, 0)], COUNTER_SCHEMA)
        per_batch = self.spark.read.parquet(self.counts)
        return per_batch.agg(
            F.coalesce(F.sum("total_messages"), F.lit(0)).cast("long").alias("total_messages"),
            F.coalesce(F.sum("over_threshold"), F.lit(0)).cast("long").alias("over_threshold"),
        )


def threshold_counter_stream(spark: SparkSession, messages: DataFrame, out_dir: str) -> ThresholdCounter:
    """Running totals of decodable messages and of long trips; undecodable ones are set aside."""
    counter = ThresholdCounter(spark, out_dir)
    run_available(source.decode_messages(messages), counter.sink, f"{out_dir}/_checkpoint", mode="append")
    return counter


def late_drop_report(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Run the 5-minute counts and report, per closed window and location, messages dropped as late.

    A window closes once the watermark passes its end, and messages that arrive later are not
    counted.  A second stream counts all valid messages of the same topic, batch by batch and
    without window state, so windows whose every message was late are reported too.  The
    topic must not grow between the two runs.
    """
    events = source.valid_events(source.decode_messages(messages))
    counted = KeyedTableSink(spark, f"{out_dir}/table", ["window_start", "PULocationID"], TUMBLING_SCHEMA)
    query = run_available(windows.tumbling_counts(events), counted, f"{out_dir}/_checkpoint", mode="append")
    arrived = f"{out_dir}/arrived"
    sink = SplitFilesSink({arrived: lambda rows: windows.tumbling_counts(rows, delay=None)})
    run_available(events, sink, f"{out_dir}/_checkpoint-arrived", mode="append")

    watermark = query.lastProgress.eventTime.get("watermark") if query.lastProgress else None
    keys = ["window_start", "PULocationID"]
    if watermark is None or not fs.exists(spark, arrived):
        return spark.createDataFrame([], LATE_SCHEMA)
    closed = F.col("window_start") + F.expr("INTERVAL 5 MINUTES") <= F.lit(watermark).cast("timestamp")
    valid = spark.read.schema(TUMBLING_SCHEMA).parquet(arrived).where(closed)
    valid = valid.groupBy(*keys).agg(F.sum("num_trips").alias("valid_messages"))
    both = valid.join(counted.read(), keys, "left").withColumn("counted", F.coalesce("num_trips", F.lit(0)).cast("long"))
    return both.select(
        *keys, "valid_messages", F.col("counted").alias("counted_messages"), (F.col("valid_messages") - F.col("counted")).alias("dropped_late")
    )


def ride_table_stream(spark: SparkSession, messages: DataFrame, out_dir: str) -> DistinctRowsSink:
    """Store every ride of a topic once, by pickup date; invalid messages are set aside.

    A ride is known by its eight decoded fields, so replayed messages add nothing, however
    late they come.  Running again with the same folder goes on after the last batch.
    """
    rides = DistinctRowsSink(spark, f"{out_dir}/rides", "lpep_pickup_datetime", RIDE_SCHEMA)
    rejected = SplitFilesSink({f"{out_dir}/rejected": source.rejected_messages})

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist()
        try:
            rejected(decoded, batch_id)
            rides(source.valid_events(decoded).withColumnRenamed("event_time", "lpep_pickup_datetime"), batch_id)
        finally:
            decoded.unpersist()

    run_available(source.decode_messages(messages), land, f"{out_dir}/_checkpoint", mode="append")
    return rides


# ---- jobs over a data folder ------------------------------------------------------------

def decode_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride events decoded from the topic log, one row per message; bad ones set aside."""
    out = new_run_dir(spark, "ride-events")
    events, _ = decode_stream(spark, message_log(spark, data_dir), out)
    return spark.read.parquet(events).select(*source.EVENT_COLUMNS)


def ride_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride of the topic log once, however often its message was replayed."""
    return ride_table_stream(spark, message_log(spark, data_dir), new_run_dir(spark, "ride-table")).read()


def distance_threshold_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of decodable ride messages and of those over five miles."""
    return threshold_counter_stream(spark, message_log(spark, data_dir), new_run_dir(spark, "distance-counter")).totals()


def pickup_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup location per 5-minute window, watermarked, upserted by key."""
    return tumbling_counts_stream(spark, message_log(spark, data_dir), new_run_dir(spark, "pickup-windows")).read()


def pickup_tumbling_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup location per 5-minute window in complete mode, however late."""
    return complete_counts_stream(spark, message_log(spark, data_dir), new_run_dir(spark, "pickup-windows-complete")).read()


def tip_tumbling_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tips per one-hour window, watermarked, upserted by window start."""
    return tip_hourly_stream(spark, message_log(spark, data_dir), new_run_dir(spark, "tip-hours")).read()


def pickup_session_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of pickups per location closed by a 5-minute gap, with trip counts."""
    return session_streaks_stream(spark, message_log(spark, data_dir), new_run_dir(spark, "pickup-sessions")).read()


def sliding_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup location in one-hour windows sliding every 15 minutes."""
    return sliding_counts_stream(spark, message_log(spark, data_dir), new_run_dir(spark, "pickup-sliding")).read()


def busiest_pickup_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-minute window and location with the most trips in the pickup window table."""
    return top_k(pickup_tumbling_counts(spark, data_dir), "num_trips", 1, ["window_start", "PULocationID"])


def longest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup session with the most trips in the session table."""
    return top_k(pickup_session_streaks(spark, data_dir), "num_trips", 1, ["window_start", "PULocationID"])


def best_tip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour with the largest total tips in the hourly tip table."""
    return top_k(tip_tumbling_hourly(spark, data_dir), "total_tip", 1, ["window_start"])


def publish_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips published as JSON ride messages to a folder, then read back and decoded."""
    path = new_run_dir(spark, "ride-topic")
    publish.publish_to_folder(publish.ride_messages(read_trips(spark, data_dir, "green")), path)
    return publish.read_published(spark, path)


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day of the ride log: valid messages and how late they arrived."""
    return windows.lateness_profile(source.decode_messages(read_messages(spark, data_dir)))
