"""Month files taken in late, again, or after a stop, and the demand forecast on trips with a known pattern."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.fs import names_in
from tripkit.plans import forecast
from tripkit.plans.catchup import MonthlyPlatform
from tripkit.session import new_run_dir


def _send(spark, folder, service, month, fares, pickup_month=None):
    """Write a month file with one trip per fare, replacing an earlier one of that name."""
    pickup = dt.datetime.fromisoformat(f"{pickup_month or month}-05 10:00:00")
    schema = schemas.RAW[service]
    given = {schemas.PICKUP[service]: pickup, schemas.DROPOFF[service]: pickup, "PULocationID": 1, "DOLocationID": 2}
    rows = [tuple({**given, "fare_amount": fare, "total_amount": fare}.get(f.name) for f in schema) for fare in fares]
    if service == "green":  # its codes are doubles
        rows = [tuple(float(v) if isinstance(v, int) else v for v in row) for row in rows]
    out = new_run_dir(spark, "sent")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    part = next(n for n in names_in(spark, out) if n.startswith("part-"))
    folder.mkdir(exist_ok=True)
    with open(f"{out}/{part}", "rb") as sent:
        (folder / f"{service}_tripdata_{month}.parquet").write_bytes(sent.read())


def _report(rows):
    return {(r.taxi_type, r.month.strftime("%Y-%m")): (r.action, r.total_trips, r.bad_fares, r.total_revenue) for r in rows.collect()}


def test_only_new_and_changed_files_are_taken_in(spark, tmp_path):
    landing, root = tmp_path / "landing", new_run_dir(spark, "platform")
    platform = MonthlyPlatform(spark, root)
    _send(spark, landing, "yellow", "2020-01", [5.0, -1.0])
    _send(spark, landing, "yellow", "2020-02", [7.0])
    _send(spark, landing, "green", "2020-01", [3.0])
    assert {r[0] for r in _report(platform.catch_up(str(landing))).values()} == {"added"}
    kept = names_in(spark, f"{root}/trips/taxi_type=yellow/file_month=2020-01")

    _send(spark, landing, "yellow", "2020-02", [7.0, 7.0, 0.0])
    _send(spark, landing, "green", "2020-03", [4.0, None])
    expected = {
        ("yellow", "2020-01"): ("kept", 2, 1, 4.0), ("yellow", "2020-02"): ("replaced", 3, 1, 14.0),
        ("green", "2020-01"): ("kept", 1, 0, 3.0), ("green", "2020-03"): ("added", 2, 0, 4.0),
    }
    for _ in range(2):  # the second run finds nothing new and leaves the report as it is
        assert _report(platform.catch_up(str(landing))) == expected
    assert names_in(spark, f"{root}/trips/taxi_type=yellow/file_month=2020-01") == kept
    failures = {r.column_name: r.failures for r in platform.last_checks().collect()}
    assert failures["fare_amount"] >= 1 and failures["pickup_datetime"] == 0
    assert platform.trips().select("trip_id").distinct().count() == 8


def test_a_resent_file_takes_its_stray_trips_along_and_may_be_empty(spark, tmp_path):
    landing, platform = tmp_path / "landing", MonthlyPlatform(spark, new_run_dir(spark, "platform"))
    _send(spark, landing, "yellow", "2020-02", [1.0])
    _send(spark, landing, "yellow", "2020-03", [2.0], pickup_month="2020-02")
    assert _report(platform.catch_up(str(landing))) == {("yellow", "2020-02"): ("added", 2, 0, 3.0)}
    _send(spark, landing, "yellow", "2020-03", [])
    assert _report(platform.catch_up(str(landing))) == {("yellow", "2020-02"): ("kept", 1, 0, 1.0)}
    assert platform.raw("yellow").count() == 1


@pytest.mark.parametrize("step", ["_replace_months", "_check", "_renew_report", "_remember"])
@pytest.mark.parametrize("done", [False, True])
def test_a_run_that_stopped_anywhere_can_be_repeated(spark, tmp_path, monkeypatch, step, done):
    landing, root = tmp_path / "landing", new_run_dir(spark, "platform")
    _send(spark, landing, "yellow", "2020-02", [1.0])
    MonthlyPlatform(spark, root).catch_up(str(landing))
    _send(spark, landing, "yellow", "2020-02", [1.0, 1.0])
    _send(spark, landing, "green", "2020-03", [2.0])
    whole = getattr(MonthlyPlatform, step)

    def stopping(self, *args):
        if done:
            whole(self, *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(MonthlyPlatform, step, stopping)
        with pytest.raises(KeyboardInterrupt):
            MonthlyPlatform(spark, root).catch_up(str(landing))
    again = _report(MonthlyPlatform(spark, root).catch_up(str(landing)))
    assert again == {("yellow", "2020-02"): ("replaced", 2, 0, 2.0), ("green", "2020-03"): ("added", 1, 0, 2.0)}


def _steady(spark, days, end):
    """A trip at 8:30 on every day before ``end`` in zone 1, two at 17:30 in zone 2 and one in an unknown zone."""
    day = F.lit(end).cast("timestamp_ntz") - F.make_dt_interval(F.col("id") + 1)
    at = lambda hour: day + F.make_dt_interval(F.lit(0), F.lit(hour), F.lit(30))
    trips = F.array(*(F.struct(F.lit(z).alias("LocationID"), at(h).alias("pickup")) for z, h in ((1, 8), (2, 17), (2, 17), (9, 3))))
    return spark.range(days).select(F.inline(trips))


@pytest.mark.parametrize("days", [70, 1400])
def test_a_steady_demand_is_expected_to_go_on(spark, days):
    zones = spark.createDataFrame([(1,), (2,), (3,)], "LocationID int")
    past = _steady(spark, days, dt.datetime(2021, 2, 1))
    rows = forecast.zone_demand_forecast([past, _steady(spark, 28, dt.datetime(2021, 3, 1))], zones, dt.date(2021, 2, 1)).collect()
    assert len(rows) == 3 * 28 * 24
    expected, happened = Counter(), Counter()
    for r in rows:
        expected[r.LocationID] += r.expected_trips
        happened[r.LocationID] += r.trips
    assert happened == {1: 28, 2: 56, 3: 0}
    # The trips in the unknown zone must not be shared out to the others.
    assert expected[1] == pytest.approx(28, rel=0.03) and expected[2] == pytest.approx(56, rel=0.03) and expected[3] == 0


def test_the_month_itself_does_not_shape_its_forecast(spark):
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    past, later = _steady(spark, 100, dt.datetime(2020, 12, 1)), _steady(spark, 31, dt.datetime(2021, 1, 1))
    runs = [forecast.zone_demand_forecast(tables, zones, dt.date(2020, 12, 1)) for tables in ([past], [past, later, later])]
    plain, more = ({(r.LocationID, r.hour_start): r.expected_trips for r in run.collect()} for run in runs)
    assert len(plain) == 2 * 744 and plain == pytest.approx(more)
    empty = forecast.zone_demand_forecast([past.limit(0)], zones, dt.date(2020, 12, 1))
    assert empty.where("expected_trips = 0 and trips = 0").count() == 2 * 744
