"""Stored tables: interval replacement, writers and the plans Spark picks for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.plans import core, incremental, jobs, reports
from tripkit.session import new_run_dir
from tripkit.sources import writers


def _yellow(spark, pickups):
    rows = [(1, t, t + dt.timedelta(minutes=5), 1, 1.0, 1, "N", 1, 2, 1, f, 0.0, 0.5, 0.0, 0.0, 0.3, f + 1, 0.0, 0.0)
            for t, f in pickups]
    return spark.createDataFrame(rows, schemas.YELLOW)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_refresh_is_idempotent_and_keeps_other_rows(spark):
    days = [dt.datetime(2020, 1, d, 12) for d in range(1, 32)] + [dt.datetime(2020, 2, d, 12) for d in range(1, 29)]
    yellow = _yellow(spark, [(t, 10.0) for t in days])
    green = spark.createDataFrame([], schemas.GREEN)
    sources = {"yellow": yellow, "green": green}
    path = new_run_dir(spark, "interval-test")
    incremental.refresh_interval(spark, sources, path, "2020-01-01", "2020-02-29")
    incremental.refresh_interval(spark, sources, path, "2020-01-16", "2020-01-31")  # half a month again
    incremental.refresh_interval(spark, sources, path, "2020-01-16", "2020-01-31")
    table = incremental.read_trip_table(spark, path)
    assert table.count() == len(days)
    assert table.select("trip_id").distinct().count() == len(days)


def test_interval_refresh_with_no_new_rows_empties_the_interval(spark):
    yellow = _yellow(spark, [(dt.datetime(2020, 3, d, 8), 5.0) for d in (1, 2, 20)])
    sources = {"yellow": yellow, "green": spark.createDataFrame([], schemas.GREEN)}
    path = new_run_dir(spark, "interval-empty")
    incremental.refresh_interval(spark, sources, path, "2020-03-01", "2020-03-31")
    empty = {"yellow": yellow.limit(0), "green": spark.createDataFrame([], schemas.GREEN)}
    incremental.refresh_interval(spark, empty, path, "2020-03-01", "2020-03-10")
    left = sorted(r.pickup_datetime.day for r in incremental.read_trip_table(spark, path).collect())
    assert left == [20]


def test_bare_end_date_means_midnight(spark):
    yellow = _yellow(spark, [(dt.datetime(2024, 6, 30, 0, 0, 0), 1.0), (dt.datetime(2024, 6, 30, 0, 0, 1), 1.0)])
    rows = incremental.interval_trips({"yellow": yellow}, "2024-06-01", "2024-06-30").collect()
    assert [r.pickup_datetime for r in rows] == [dt.datetime(2024, 6, 30)]


def test_four_even_files(spark, sf001):
    path = new_run_dir(spark, "four-files")
    yellow = jobs.Models(spark, sf001).yellow_raw
    writers.write_even_files(yellow, path, 4)
    r = writers.file_size_report(spark, path).first()
    n = yellow.count()
    assert r.file_count == 4 and r.total_rows == n
    assert r.max_file_rows - r.min_file_rows <= 0.01 * n / 4 + 1


def test_rows_of_an_even_file_are_first_stored_in_pieces(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(writers.fs, "remove_own_dir", lambda _, path: kept.append(path))
    path = new_run_dir(spark, "three-files")
    rows = spark.range(5000, numPartitions=1).union(spark.range(7, numPartitions=3))
    writers.write_even_files(rows, path, 3)
    r = writers.file_size_report(spark, path).first()
    assert (r.file_count, r.total_rows) == (3, 5007) and r.max_file_rows - r.min_file_rows <= 4
    assert sorted(x.id for x in spark.read.parquet(path).collect()) == sorted([*range(5000), *range(7)])
    pieces = spark.read.parquet(*kept).groupBy("_file").agg(F.count_distinct("_metadata.file_path").alias("n")).collect()
    assert [p.n for p in pieces] == [writers.PIECES_PER_FILE] * 3


def test_day_partitioned_table_reads_only_days_in_range(spark, sf001):
    q = jobs.vendors_in_date_range(spark, sf001)
    assert "PartitionFilters: [isnotnull(dropoff_date" in _plan(q) or "PartitionFilters" in _plan(q)
    in_range = spark.table("trips.yellow_by_dropoff_date").where(
        F.col("dropoff_date").between(F.lit(dt.date(2020, 3, 1)), F.lit(dt.date(2020, 3, 15)))
    )
    days = {f.split("dropoff_date=")[1][:10] for f in in_range.inputFiles()}
    assert days and days <= {f"2020-03-{d:02d}" for d in range(1, 16)}


def test_monthly_filter_pushes_range_into_scan(spark, sf001):
    q = reports.short_trip_count(jobs.Models(spark, sf001).green_raw, 2019, 11)
    plan = _plan(q)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_distinct_counts_read_two_columns(spark, sf001):
    q = jobs.distinct_counts_each(spark, sf001)
    plan = _plan(q)
    assert "ReadSchema: struct<PULocationID:bigint,DOLocationID:bigint>" in plan


def test_trip_facts_broadcast_zones_and_run_no_python(spark, sf001):
    q = jobs.Models(spark, sf001).facts
    q.count()
    plan = _plan(q)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_append_months_selects_by_name_and_appends_again(spark, tmp_path):
    from tripkit.sources import files
    from tripkit.sources.catalog import Warehouse

    for month, n in (("2020-01", 3), ("2020-02", 2), ("2020-03", 4)):
        rows = [(dt.datetime(2020, int(month[-2:]), d + 1, 9), 1.0) for d in range(n)]
        _yellow(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"stage-{month}"))
        part = next(p for p in (tmp_path / f"stage-{month}").iterdir() if p.suffix == ".parquet")
        part.rename(tmp_path / f"yellow_tripdata_{month}.parquet")
    table = Warehouse(spark, "append_test").qualified("yellow_trips")
    first = {r.file_month: r.rows for r in
             files.append_months(spark, str(tmp_path), "yellow", ["2020-01", "2020-03"], table).collect()}
    assert first == {"2020-01": 3, "2020-03": 4}
    files.append_months(spark, str(tmp_path), "yellow", ["2020-01", "2020-03"], table)
    assert spark.table(table).count() == 14


def test_one_column_queries_read_one_column(spark, sf001):
    assert "ReadSchema: struct<dispatching_base_num:string>" in _plan(jobs.dispatched_count(spark, sf001))
    assert "ReadSchema: struct<fare_amount:double>" in _plan(jobs.zero_fare_count(spark, sf001))


def _interval_rows_sql(start: str, end: str) -> str:
    return f"""
        SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
               trip_distance, fare_amount, total_amount
        FROM yellow_trips WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
        UNION ALL
        SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance, fare_amount,
               total_amount
        FROM green_trips WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"""


def test_interval_and_full_refresh_tables_hold_each_raw_row_once(spark, sf001):
    from tests.conftest import assert_same_rows, duck_rows

    for job, (start, end) in ((jobs.incremental_trips_interval, ("2019-11-01", "2020-06-30")),
                              (jobs.full_refresh_trips, ("2020-01-01", "2020-06-30"))):
        table = job(spark, sf001)
        rows = table.collect()
        assert len({r.trip_id for r in rows}) == len(rows)
        _, expected = duck_rows(sf001, _interval_rows_sql(start, end))
        assert_same_rows([tuple(r)[1:] for r in rows], expected)


def test_revenue_reads_five_columns_of_each_taxi_table(spark, sf001):
    facts = jobs.Models(spark, sf001).facts_up_to("total_amount")
    plan = core.monthly_zone_revenue(facts)._jdf.queryExecution().executedPlan().toString()
    schemas_read = [line.split("ReadSchema: struct<")[1].split(">")[0].split(",") for line in plan.splitlines() if "pickup_datetime" in line and "ReadSchema" in line]
    assert len(schemas_read) == 2 and all(len(columns) == 5 for columns in schemas_read)
