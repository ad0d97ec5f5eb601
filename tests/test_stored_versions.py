"""Stored tables, emptied months and message logs kept as a folder of part files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.plans import jobs
from tripkit.session import new_run_dir
from tripkit.sources import files, writers
from tripkit.sources.tables import read_messages
from tripkit.streaming import jobs as stream_jobs


def test_results_stay_readable_when_their_table_is_stored_again(spark, sf0001):
    first = jobs.monthly_zone_revenue(spark, sf0001)
    expected = first.count()
    jobs.top_revenue_zone(spark, sf0001).collect()
    assert len(first.collect()) == expected > 0


def test_month_written_again_without_rows_is_empty(spark):
    path, rows = new_run_dir(spark, "months"), spark.range(5).toDF("n")
    writers.write_month(rows, path, "2020-01")
    writers.write_month(rows, path, "2020-02")
    writers.write_month(rows.limit(0), path, "2020-01")
    assert {r.month: r["count"] for r in spark.read.parquet(path).groupBy(F.col("month").cast("string").alias("month")).count().collect()} == {"2020-02": 5}


def test_message_log_as_unordered_part_files(spark, sf0001):
    folder = new_run_dir(spark, "messages")
    log = read_messages(spark, sf0001)
    log.repartition(6, F.xxhash64("msg_offset")).write.parquet(f"{folder}/ride_messages.parquet")
    for job in (stream_jobs.distance_threshold_counter, stream_jobs.pickup_tumbling_counts_complete, stream_jobs.pickup_tumbling_counts):
        assert sorted(map(tuple, job(spark, folder).collect())) == sorted(map(tuple, job(spark, sf0001).collect()))


def test_tolerant_load_takes_empty_files_and_reports_damaged_ones(spark, tmp_path):
    good = pa.table({"dispatching_base_num": [f"base-{i * 7919}" for i in range(3000)], "pickup_datetime": pa.nulls(3000, pa.timestamp("us"))})
    for name, rows in (("good", good), ("empty", good.slice(0, 0)), ("bad", good)):
        pq.write_table(rows, tmp_path / f"fhv_tripdata_{name}.parquet")
    damaged = tmp_path / "fhv_tripdata_bad.parquet"
    content = bytearray(damaged.read_bytes())
    content[4:2000] = bytes(1996)  # damage made for this test; the footer stays readable
    damaged.write_bytes(bytes(content))
    loaded, report = files.load_tolerant(spark, files.list_files(spark, str(tmp_path), "*.parquet"), schemas.FHV)
    found = {r.file_name: (r.status, r.rows) for r in report.collect()}
    assert found == {"fhv_tripdata_good.parquet": ("loaded", 3000), "fhv_tripdata_empty.parquet": ("loaded", 0), "fhv_tripdata_bad.parquet": ("failed", None)}
    assert loaded.count() == 3000
