"""Runnable batch jobs over a data folder of raw tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables
(``yellow_trips``, ``green_trips``, ``fhv_trips``, ``taxi_zones``) as Parquet,
runs one model, report or check end to end, and returns its result as a
DataFrame.  Jobs that store a table write it under the session's shared work
folder and return the stored table as read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripkit import schemas
from tripkit.functions.columns import calendar_month_bounds
from tripkit.plans import checks, core, forecast, incremental, overlaps, reports, staging, summaries, vehicles
from tripkit.session import app_dir, new_run_dir, use_utc
from tripkit.sources import writers
from tripkit.sources.catalog import Warehouse
from tripkit.sources.tables import read_trips, read_vehicle_trips, read_zones

# Parameters of the published reports.
REPORT_YEAR, REPORT_MONTH = 2019, 11
REVENUE_DAY = dt.date(2019, 11, 18)
PICKUP_DAY = dt.date(2019, 11, 15)
NAMED_PICKUP_ZONE = 74
VENDOR_RANGE = (dt.date(2020, 3, 1), dt.date(2020, 3, 15))
WRITE_MONTHS = ["2019-01", "2019-02", "2019-03", "2019-02"]
FIRST_INTERVAL = ("2019-11-01", "2020-02-15")
SECOND_INTERVAL = ("2020-01-01", "2020-06-30")
EARLIER_INTERVAL = ("2019-01-01", "2019-12-31")
FORECAST_MONTH = dt.date(2020, 12, 1)


class Models:
    """The star-schema models of one data folder, built lazily as DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def green_raw(self) -> DataFrame:
        return read_trips(self.spark, self.data_dir, "green")

    @cached_property
    def yellow_raw(self) -> DataFrame:
        return read_trips(self.spark, self.data_dir, "yellow")

    @cached_property
    def fhv_raw(self) -> DataFrame:
        return read_trips(self.spark, self.data_dir, "fhv")

    @cached_property
    def zones_raw(self) -> DataFrame:
        return read_zones(self.spark, self.data_dir)

    @cached_property
    def stg_green(self) -> DataFrame:
        return staging.stage_green(self.green_raw)

    @cached_property
    def stg_yellow(self) -> DataFrame:
        return staging.stage_yellow(self.yellow_raw)

    @cached_property
    def stg_fhv(self) -> DataFrame:
        return staging.stage_fhv(self.fhv_raw)

    @cached_property
    def dim_zones(self) -> DataFrame:
        return core.zone_dimension(self.zones_raw)

    @cached_property
    def facts(self) -> DataFrame:
        return core.trip_facts(self.stg_green, self.stg_yellow, self.dim_zones)

    def staged_up_to(self, last: str) -> tuple[DataFrame, DataFrame]:
        """Green and yellow staging with the leading raw columns up to ``last`` only."""
        green = staging.leading_columns(self.green_raw, "lpep", last)
        yellow = staging.leading_columns(self.yellow_raw, "tpep", last)
        return staging.stage_green(green), staging.stage_yellow(yellow)

    def facts_up_to(self, last: str) -> DataFrame:
        """The same trip facts, read with the leading raw columns up to ``last`` only."""
        return core.trip_facts(*self.staged_up_to(last), self.dim_zones)

    @cached_property
    def fhv_facts(self) -> DataFrame:
        return core.fhv_trip_facts(self.stg_fhv, self.dim_zones)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, "trips")


# ---- staging and core models -------------------------------------------------------

def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging, published as the view ``stg_green_tripdata``."""
    return _warehouse(spark).view(Models(spark, data_dir).stg_green, "stg_green_tripdata")


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow staging, published as the view ``stg_yellow_tripdata``."""
    return _warehouse(spark).view(Models(spark, data_dir).stg_yellow, "stg_yellow_tripdata")


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire staging, published as the view ``stg_fhv_tripdata``."""
    return _warehouse(spark).view(Models(spark, data_dir).stg_fhv, "stg_fhv_tripdata")


def staging_test_run_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging with the test-run switch on: at most 100 staged rows."""
    return staging.limit_for_test_run(Models(spark, data_dir).stg_green, enabled=True)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, stored as ``dim_zones``."""
    return _warehouse(spark).table(Models(spark, data_dir).dim_zones, "dim_zones")


def _by_pickup(facts: DataFrame) -> DataFrame:
    """Rows of each written file ordered by pickup time (a sort within tasks, no shuffle),
    so later time-range filters on the stored facts skip row groups."""
    return facts.sortWithinPartitions("pickup_datetime")


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trip facts, stored as ``fct_trips`` (replacing the previous one)."""
    return _warehouse(spark).table(_by_pickup(Models(spark, data_dir).facts), "fct_trips")


def fhv_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trip facts, stored as ``fct_fhv_trips``."""
    return _warehouse(spark).table(_by_pickup(Models(spark, data_dir).fhv_facts), "fct_fhv_trips")


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone and service, stored as ``fct_monthly_zone_revenue``."""
    result = core.monthly_zone_revenue(Models(spark, data_dir).facts_up_to("total_amount"))
    return _warehouse(spark).table(result, "fct_monthly_zone_revenue")


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly revenue with year-on-year growth, stored as ``fct_taxi_trips_quarterly_revenue``."""
    result = core.quarterly_revenue_growth(Models(spark, data_dir).facts_up_to("total_amount"))
    return _warehouse(spark).table(result, "fct_taxi_trips_quarterly_revenue").orderBy("service_type", "year", "quarter")


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly fare percentiles, stored as ``fct_taxi_trips_monthly_fare_p95``."""
    result = core.monthly_fare_percentiles(Models(spark, data_dir).facts_up_to("payment_type"))
    return _warehouse(spark).table(result, "fct_taxi_trips_monthly_fare_p95")


def trip_fare_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paid trip against the fare percentiles of its service and month, stored as ``trip_fare_standing``."""
    result = core.trip_fare_standing(Models(spark, data_dir).facts_up_to("payment_type"))
    return _warehouse(spark).table(result, "trip_fare_standing")


def approx_monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based monthly fare percentiles."""
    return core.approx_monthly_fare_percentiles(Models(spark, data_dir).facts_up_to("payment_type"))


def route_travel_time_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p90 of for-hire travel time per route and month, stored as ``fct_fhv_monthly_zone_traveltime_p90``."""
    result = core.route_travel_time_p90(Models(spark, data_dir).fhv_facts)
    return _warehouse(spark).table(result, "fct_fhv_monthly_zone_traveltime_p90")


def approx_route_travel_time_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based p90 of for-hire travel time per route and month."""
    return core.approx_route_travel_time_p90(Models(spark, data_dir).fhv_facts)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model in dependency order, run the staging tests, store the results.

    Staging models are views; the rest are stored tables, replaced on rerun.
    Trip facts are stored once and the three aggregates read the stored copy
    instead of recomputing dedup and joins.  Test failures are reported in the
    ``staging_tests`` table and never stop the build.  Returns one row per
    model with its materialization and row count.
    """
    m = Models(spark, data_dir)
    wh = _warehouse(spark)
    built: list[tuple[str, str, DataFrame]] = []

    def view(df: DataFrame, name: str) -> DataFrame:
        out = wh.view(df, name)
        built.append((name, "view", out))
        return out

    def table(df: DataFrame, name: str) -> DataFrame:
        out = wh.table(df, name)
        built.append((name, "table", out))
        return out

    # Staging is read by the tests and by the facts: each staged table is written once, and
    # its view reads the files.
    staged = [wh.table(df, f"staged_{name}") for name, df in (("green", m.stg_green), ("yellow", m.stg_yellow), ("fhv", m.stg_fhv))]
    stg_green = view(staged[0], "stg_green_tripdata")
    stg_yellow = view(staged[1], "stg_yellow_tripdata")
    stg_fhv = view(staged[2], "stg_fhv_tripdata")
    wh.table(
        checks.staging_tripid_checks(
            {"stg_green_tripdata": stg_green, "stg_yellow_tripdata": stg_yellow, "stg_fhv_tripdata": stg_fhv}
        ),
        "staging_tests",
    )
    dim = table(m.dim_zones, "dim_zones")
    facts = table(_by_pickup(core.trip_facts(stg_green, stg_yellow, dim)), "fct_trips")
    fhv_facts = table(_by_pickup(core.fhv_trip_facts(stg_fhv, dim)), "fct_fhv_trips")
    table(core.monthly_zone_revenue(facts), "fct_monthly_zone_revenue")
    table(core.quarterly_revenue_growth(facts), "fct_taxi_trips_quarterly_revenue")
    table(core.monthly_fare_percentiles(facts), "fct_taxi_trips_monthly_fare_p95")
    table(core.route_travel_time_p90(fhv_facts), "fct_fhv_monthly_zone_traveltime_p90")

    rows = [(name, kind, df.count()) for name, kind, df in built]
    return spark.createDataFrame(rows, "model string, materialization string, row_count bigint")


# ---- checks ------------------------------------------------------------------------

def staging_tripid_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn-only not_null and unique tests on each staging model's trip id."""
    m = Models(spark, data_dir)
    return checks.staging_tripid_checks(
        {"stg_green_tripdata": m.stg_green, "stg_yellow_tripdata": m.stg_yellow, "stg_fhv_tripdata": m.stg_fhv}
    )


def payment_type_accepted_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact rows whose payment code is outside 1-6."""
    return checks.payment_type_accepted_check(Models(spark, data_dir).facts_up_to("payment_type"))


def raw_trip_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intended trip key of each raw table against its data: NULL parts and repeats."""
    m = Models(spark, data_dir)
    return checks.raw_trip_key_check({"green_trips": m.green_raw, "yellow_trips": m.yellow_raw, "fhv_trips": m.fhv_raw})


def trip_loss_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per service and month that have no key, repeat one, lack a usable zone, or become facts."""
    m = Models(spark, data_dir)
    green, yellow = m.staged_up_to("DOLocationID")
    services = {
        "Green": (m.green_raw, "lpep_pickup_datetime", "VendorID", green),
        "Yellow": (m.yellow_raw, "tpep_pickup_datetime", "VendorID", yellow),
        "Fhv": (m.fhv_raw, "pickup_datetime", "dispatching_base_num", m.stg_fhv),
    }
    return checks.trip_loss_by_stage(services, core.usable_zones(m.dim_zones))


# ---- vehicles ----------------------------------------------------------------------

def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and idle time of every shift of every vehicle."""
    return vehicles.vehicle_shifts(read_vehicle_trips(spark, data_dir))


def dropoff_zone_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per dropoff zone and month after which the vehicle is soon hired again there."""
    return vehicles.dropoff_zone_dwell(read_vehicle_trips(spark, data_dir))


# ---- reports -----------------------------------------------------------------------

def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips of at most one mile picked up in 2019-11."""
    return reports.short_trip_count(Models(spark, data_dir).green_raw, REPORT_YEAR, REPORT_MONTH)


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2019-11 pickup date whose longest green trip under 100 miles is the longest."""
    return reports.longest_trip_day(Models(spark, data_dir).green_raw, REPORT_YEAR, REPORT_MONTH)


def zone_revenue_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green revenue and trips per pickup zone on 2019-11-18, largest first."""
    m = Models(spark, data_dir)
    return reports.zone_revenue_on_day(m.green_raw, m.zones_raw, REVENUE_DAY)


def max_tip_by_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest green tip and trip count per dropoff zone from the zone named like id 74, 2019-11."""
    m = Models(spark, data_dir)
    return reports.max_tip_by_dropoff(m.green_raw, m.zones_raw, NAMED_PICKUP_ZONE, REPORT_YEAR, REPORT_MONTH)


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trip records with a fare of exactly zero."""
    return reports.zero_fare_count(Models(spark, data_dir).yellow_raw)


def trips_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips picked up on 2019-11-15."""
    return reports.trips_on_day(Models(spark, data_dir).yellow_raw, PICKUP_DAY)


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest yellow trip in hours."""
    return reports.longest_trip_hours(Models(spark, data_dir).yellow_raw)


def least_used_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten zones with the fewest yellow pickups, zero included."""
    m = Models(spark, data_dir)
    return reports.least_used_zones(m.yellow_raw, m.zones_raw)


def top_revenue_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best green zone of 2020 by name, over the stored monthly zone revenue table."""
    m = Models(spark, data_dir)
    monthly = _warehouse(spark).table(core.monthly_zone_revenue(m.facts_up_to("total_amount")), "fct_monthly_zone_revenue")
    return reports.top_revenue_zone(monthly, m.dim_zones, "Green", 2020)


def service_month_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trip fact rows picked up in 2019-10."""
    return reports.service_month_count(Models(spark, data_dir).facts_up_to("DOLocationID"), "Green", 2019, 10)


def dispatched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw for-hire records that carry a dispatching base."""
    return reports.dispatched_count(Models(spark, data_dir).fhv_raw)


def distinct_counts_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct yellow pickup and dropoff zone ids, counted independently."""
    return reports.distinct_counts_each(Models(spark, data_dir).yellow_raw)


def raw_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty-row counts per raw trip table: what cleaning has to decide about."""
    m = Models(spark, data_dir)
    return checks.raw_trip_anomalies(
        {"green_trips": m.green_raw, "yellow_trips": m.yellow_raw, "fhv_trips": m.fhv_raw}, m.zones_raw
    )


def zone_pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service, pickup zone and hour of day."""
    return reports.zone_pickup_hours(Models(spark, data_dir).facts_up_to("DOLocationID"))


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a share of fares per service, month and payment type."""
    return reports.tip_share_by_payment(Models(spark, data_dir).facts_up_to("tip_amount"))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs per service and month."""
    return reports.borough_flow_matrix(Models(spark, data_dir).facts_up_to("total_amount"))


def fhv_monthly_base_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per month and normalized base number, with how many raw spellings it has."""
    return reports.fhv_monthly_base_trips(Models(spark, data_dir).fhv_raw)


def monthly_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per service and pickup month with month-over-month change."""
    m = Models(spark, data_dir)
    return reports.monthly_trip_volume({"green": m.green_raw, "yellow": m.yellow_raw, "fhv": m.fhv_raw})


# ---- writers -----------------------------------------------------------------------

def partitioned_clustered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips stored as ``yellow_by_dropoff_date``: partitioned by dropoff date, vendors clustered."""
    rows = writers.partitioned_clustered(Models(spark, data_dir).yellow_raw, "tpep_dropoff_datetime", ["VendorID"])
    return _warehouse(spark).table(rows, "yellow_by_dropoff_date", partition_by=["dropoff_date"])


def vendors_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendors dropped off in a date range, answered from the day-partitioned table.

    The table's partitions are known to the catalog, so the date range prunes
    them before any folder is listed: only the days in range are read.
    """
    by_day = partitioned_clustered_trips(spark, data_dir)
    return reports.vendors_in_range(by_day, *VENDOR_RANGE)


def repartitioned_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips rewritten as four even files; file count, rows and sizes."""
    path = new_run_dir(spark, "yellow-four-files")
    writers.write_even_files(Models(spark, data_dir).yellow_raw, path, 4)
    return writers.file_size_report(spark, path)


def write_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips written one month per run (a month repeated replaces itself); rows per month."""
    path = new_run_dir(spark, "yellow-by-run-month")
    yellow = Models(spark, data_dir).yellow_raw
    for month in WRITE_MONTHS:
        year, mon = (int(x) for x in month.split("-"))
        start, end = calendar_month_bounds(year, mon)
        rows = yellow.where(
            (F.col("tpep_pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("tpep_pickup_datetime") < F.lit(end).cast("timestamp_ntz"))
        )
        writers.write_month(rows, path, month)
    back = spark.read.schema(StructType([*yellow.schema.fields, StructField("month", StringType())])).parquet(path)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).orderBy("month")


# ---- interval-maintained trip table --------------------------------------------------

def _sources(m: Models) -> dict[str, DataFrame]:
    return {"yellow": m.yellow_raw, "green": m.green_raw}


def _interval_table(spark: SparkSession, m: Models) -> str:
    """Two interval refreshes; after each, the table's checks are run and their report stored."""
    path = new_run_dir(spark, "trips-by-interval")
    for interval in (FIRST_INTERVAL, SECOND_INTERVAL):
        incremental.refresh_interval(spark, _sources(m), path, *interval)
        report = checks.interval_table_checks(incremental.read_trip_table(spark, path))
        _warehouse(spark).table(report, "trips_checks")
    return path


def incremental_trips_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table after two overlapping interval refreshes."""
    m = Models(spark, data_dir)
    return incremental.read_trip_table(spark, _interval_table(spark, m))


def full_refresh_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table rebuilt from nothing for one interval, after an earlier run."""
    m = Models(spark, data_dir)
    path = new_run_dir(spark, "trips-full-refresh")
    incremental.refresh_interval(spark, _sources(m), path, *EARLIER_INTERVAL)
    incremental.full_refresh(_sources(m), path, *SECOND_INTERVAL)
    return incremental.read_trip_table(spark, path)


def interval_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column checks of the trip table after the interval refreshes."""
    m = Models(spark, data_dir)
    return checks.interval_table_checks(incremental.read_trip_table(spark, _interval_table(spark, m)))


def monthly_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report per taxi type over the interval-maintained table, stored whole."""
    m = Models(spark, data_dir)
    trips = incremental.read_trip_table(spark, _interval_table(spark, m))
    stored = _warehouse(spark).table(incremental.monthly_service_report(trips), "trips_report")
    return stored.orderBy("taxi_type", "month")


# ---- stored summaries, overlapping trips and clustering -----------------------------

def fare_percentiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare percentiles per service for months, quarters and years, from stored monthly sketches."""
    store = summaries.MonthlySummaries(spark, new_run_dir(spark, "fare-summaries"), summaries.summarize_fares, summaries.FARE_SUMMARY)
    store.refresh(Models(spark, data_dir).facts_up_to("payment_type"))
    return summaries.fare_percentiles_by_period(store.read())


def active_vehicles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles on the road per month, quarter and year, and those that were there the period before."""
    store = summaries.MonthlySummaries(spark, new_run_dir(spark, "vehicle-summaries"), summaries.summarize_vehicles, summaries.VEHICLE_SUMMARY)
    store.refresh(read_vehicle_trips(spark, data_dir))
    return summaries.active_vehicles_by_period(store.read())


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one moment per service and day: the fleet that day needed."""
    names = {"Yellow": "yellow", "Green": "green", "Fhv": "fhv"}
    return overlaps.peak_trips_under_way(
        {name: (read_trips(spark, data_dir, s), schemas.PICKUP[s], schemas.DROPOFF[s]) for name, s in names.items()}
    )


def poolable_trips_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per route that could have shared a car with another one."""
    return overlaps.poolable_trips_by_route(read_trips(spark, data_dir, "yellow"), schemas.PICKUP["yellow"])


def zone_clustered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips stored so that a search for a pickup or a dropoff zone skips most of the table."""
    path = f"{app_dir(spark)}/zone_clustered_trips"
    return writers.write_grid(read_trips(spark, data_dir, "yellow"), path, ["PULocationID", "DOLocationID"])


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi pickups expected per zone and hour of a month from all trips before it, and those that took place."""
    pickups = [
        read_trips(spark, data_dir, s).select(F.col("PULocationID").cast("int").alias("LocationID"), F.col(schemas.PICKUP[s]).alias("pickup"))
        for s in ("yellow", "green")
    ]
    return forecast.zone_demand_forecast(pickups, read_zones(spark, data_dir), FORECAST_MONTH)
