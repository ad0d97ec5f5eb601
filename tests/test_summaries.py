"""Stored summaries against exact figures, overlapping trips, and tables clustered by two columns."""

from __future__ import annotations

import bisect
import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripkit.fs import names_in
from tripkit.plans import core, jobs, overlaps, summaries
from tripkit.session import new_run_dir
from tripkit.sources import writers
from tripkit.sources.tables import read_vehicle_trips, read_trips

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


def _starts(day: dt.date) -> list[tuple[str, dt.date]]:
    first = day.replace(day=1)
    return [("month", first), ("quarter", first.replace(month=(first.month - 1) // 3 * 3 + 1)), ("year", first.replace(month=1))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_fares_of_every_period_stay_near_their_rank(spark, folder):
    data = os.path.join(data_root(), folder)
    fares = defaultdict(list)
    for r in core.paid_trips(jobs.Models(spark, data).facts_up_to("payment_type")).select("service_type", "pickup_datetime", "fare_amount").collect():
        for period in _starts(r.pickup_datetime.date()):
            fares[r.service_type, *period].append(float(r.fare_amount))
    rows = jobs.fare_percentiles_by_period(spark, data).collect()
    assert {(r.service_type, r.period, r.period_start): r.trips for r in rows} == {k: len(v) for k, v in fares.items()}
    for r in rows:
        known = sorted(fares[r.service_type, r.period, r.period_start])
        for name, share in core.FARE_FRACTIONS.items():
            low, high = bisect.bisect_left(known, r[name]) + 1, bisect.bisect_right(known, r[name])
            assert low <= high, "the value is a fare of the period"
            off = max(low - share * len(known), share * len(known) - high, 0)
            assert off <= 0.01 * len(known) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_vehicles_of_every_period(spark, folder):
    data = os.path.join(data_root(), folder)
    active = defaultdict(set)
    for r in read_vehicle_trips(spark, data).where("VendorID is not null").collect():
        for period in _starts(r.pickup_datetime.date()):
            active[period].add((r.VendorID, r.vehicle_id))
    rows = jobs.active_vehicles_by_period(spark, data).collect()
    assert {(r.period, r.period_start) for r in rows} == set(active) and len(rows) == len(active)
    for r in rows:
        now = active[r.period, r.period_start]
        before = active.get((r.period, dict(_starts(r.period_start - dt.timedelta(days=1)))[r.period]), set())
        assert abs(r.active_vehicles - len(now)) <= 0.05 * len(now)
        assert abs(r.returning_vehicles - len(now & before)) <= 0.05 * len(now | before)


def test_a_corrected_month_leaves_other_summaries_alone(spark):
    trip = lambda day, vehicle: (1, vehicle, dt.datetime.fromisoformat(day))
    frame = lambda rows: spark.createDataFrame(rows, "VendorID long, vehicle_id long, pickup_datetime timestamp_ntz")
    store = summaries.MonthlySummaries(spark, new_run_dir(spark, "vehicles"), summaries.summarize_vehicles, summaries.VEHICLE_SUMMARY)
    store.refresh(frame([trip("2020-01-05", 1), trip("2020-01-31T23:59:59", 2), trip("2020-02-01", 2), trip("2020-04-01", 3)]))
    kept = f"{store.path}/{summaries.MONTH}=2020-01"
    files = names_in(spark, kept)
    # Trips of January are given, too, but only February and April are taken in; April has none left.
    store.refresh(frame([trip("2020-01-01", 9), trip("2020-02-10", 1), trip("2020-02-29", 2), trip("2020-02-29", 7)]), ["2020-02", "2020-04"])
    assert names_in(spark, kept) == files
    got = {(r.period, str(r.period_start)): (r.active_vehicles, r.returning_vehicles) for r in summaries.active_vehicles_by_period(store.read()).collect()}
    assert got == {("month", "2020-01-01"): (2, 0), ("month", "2020-02-01"): (3, 2), ("quarter", "2020-01-01"): (3, 0), ("year", "2020-01-01"): (3, 0)}


def _trips(spark, spans):
    at = dt.datetime.fromisoformat
    rows = [(i, at(a), at(b), *route) for i, (a, b, *route) in enumerate(spans)]
    return spark.createDataFrame(rows, "id long, begun timestamp_ntz, ended timestamp_ntz, PULocationID long, DOLocationID long")


def test_trips_under_way_over_midnight(spark):
    trips = _trips(spark, [
        ("2020-01-01T10:00", "2020-01-01T11:00", 1, 1), ("2020-01-01T11:00", "2020-01-01T12:00", 1, 1),
        ("2020-01-01T23:00", "2020-01-02T00:00", 1, 1), ("2020-01-01T23:30", "2020-01-02T00:30", 1, 1),
        ("2020-01-02T00:10", "2020-01-02T00:20", 1, 1), ("2020-01-03T08:00", "2020-01-03T08:00", 1, 1),
        ("2020-01-04T08:00", "2020-01-05T08:00:01", 1, 1), ("2020-01-06T00:00", "2020-01-07T00:00", 1, 1),
    ])
    got = overlaps.peak_trips_under_way({"Any": (trips.union(trips), "begun", "ended")}).orderBy("day").collect()
    assert [(str(r.day), r.peak_trips, str(r.peak_time)) for r in got] == [
        ("2020-01-01", 2, "2020-01-01 23:30:00"), ("2020-01-02", 2, "2020-01-02 00:10:00"), ("2020-01-06", 1, "2020-01-06 00:00:00"),
    ]


def test_runs_of_trips_go_on_over_several_midnights(spark):
    day = "2020-01-01T"
    near = [(f"{day}10:00", 1, 1), (f"{day}10:04", 1, 1), (f"{day}10:08", 1, 1), (f"{day}10:13", 1, 1), (f"{day}10:02", 1, 2)]
    # A run of five across midnight, and one that begins just too late to join it.
    night = [("2020-01-01T12:00", 2, 1), *((f"2020-01-0{d}", 2, 1) for d in ("1T23:56", "1T23:58", "2T00:01", "2T00:06", "2T00:11", "2T00:16:01"))]
    trips = _trips(spark, [(at, at, *route) for at, *route in near + night])
    got = overlaps.poolable_trips_by_route(trips.union(trips), "begun", "5 minutes").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == {(1, 1): (4, 2, 0.5), (1, 2): (1, 0, 0.0), (2, 1): (7, 2, 2 / 7)}


def _plan_for_many_trips(spark, monkeypatch, model):
    monkeypatch.setattr(overlaps, "_ROWS_PER_TASK", 10)
    begun = F.timestamp_seconds(F.col("id") * 100).cast("timestamp_ntz")
    trips = spark.range(1000).select("id", begun.alias("begun"), (begun + F.expr("INTERVAL 1 HOUR")).alias("ended"), *[F.lit(1).alias(c) for c in overlaps.ROUTE])
    return model(trips)._jdf.queryExecution().executedPlan().toString()


def test_runs_of_many_trips_are_dealt_to_many_tasks_once(spark, monkeypatch):
    plan = _plan_for_many_trips(spark, monkeypatch, lambda trips: overlaps.poolable_trips_by_route(trips, "begun"))
    assert plan.count("100), REPARTITION_BY_NUM") == plan.count("Range (") == 1


def test_changes_of_many_trips_are_dealt_to_many_tasks(spark, monkeypatch):
    plan = _plan_for_many_trips(spark, monkeypatch, lambda trips: overlaps.peak_trips_under_way({"Any": (trips, "begun", "ended")}))
    assert plan.count("100), REPARTITION_BY_NUM") == 1


@pytest.mark.parametrize("folder", ["sf0.001", *FOLDERS])
def test_either_zone_is_found_in_few_blocks(spark, folder):
    data = os.path.join(data_root(), folder)
    stored, raw = jobs.zone_clustered_trips(spark, data), read_trips(spark, data, "yellow")
    text = lambda df: Counter(map(str, df.select(*raw.columns).collect()))
    assert text(stored) == text(raw)
    blocks = stored.groupBy("block").agg(*[f(c) for c in ("PULocationID", "DOLocationID") for f in (F.min, F.max)], F.count("*")).collect()
    assert len(blocks) >= 64 and max(b[5] for b in blocks) <= 0.05 * raw.count()
    for i, column in enumerate(("PULocationID", "DOLocationID")):
        ids = [r[0] for r in raw.select(column).distinct().collect()]
        hits = sum(b[1 + 2 * i] <= v <= b[2 + 2 * i] for b in blocks for v in ids)
        assert hits <= len(ids) * len(blocks) / 4


def test_a_frequent_value_fills_several_blocks(spark):
    rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 100 > 1, F.col("id") % 50).alias("a"), (F.col("id") % 9).alias("b"))
    blocks = writers.in_grid_blocks(rows, ["a", "b"], 8)
    assert blocks.count() == 8000 and blocks.where("a is null").count() == rows.where("a is null").count() > 0
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 8000 / 64 * 2
