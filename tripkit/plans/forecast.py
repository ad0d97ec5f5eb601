"""Hourly demand of every zone in a coming month, forecast from all trips before it.

Three things are learned from one pass over the trips: how many trips a week has now, which
share of them each zone has, and how a zone's trips spread over the hours of a week.  The
first changes fast, so old trips soon stop counting; the other two last, so they may draw on
more of the past.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.columns import calendar_month_bounds, duration_seconds

#: Days after which a trip counts half: for the number of trips, and for zones and hours.
LEVEL_HALF_LIFE = 28.0
PATTERN_HALF_LIFE = 120.0
#: Trips' worth of the whole city's week that are mixed into a zone's own, so that zones with few trips borrow its hours.
BORROWED_TRIPS = 500.0
HOURS_PER_WEEK = 168


def _slot(time: Column) -> Column:
    """Hour of the week, 0 to 167."""
    return F.weekday(time) * 24 + F.hour(time)


def weekly_rates(trips: DataFrame, zones: DataFrame, start: dt.datetime) -> DataFrame:
    """``LocationID, slot, expected_trips``: trips that each zone can expect in each hour of a week from ``start`` on.

    ``trips`` has ``LocationID`` and ``pickup``; trips from ``start`` on and in zones that ``zones``
    lacks don't count.  Zones without trips, and all zones if there are none at all, expect 0.
    """
    age = duration_seconds(F.col("pickup"), F.lit(start).cast("timestamp_ntz")) / 86400
    past = trips.where(F.col("pickup") < F.lit(start).cast("timestamp_ntz")).withColumn("age", age)
    counts = past.groupBy("LocationID", _slot(F.col("pickup")).alias("slot")).agg(
        F.sum(F.pow(F.lit(0.5), F.col("age") / LEVEL_HALF_LIFE)).alias("recent"),
        F.sum(F.pow(F.lit(0.5), F.col("age") / PATTERN_HALF_LIFE)).alias("lasting"),
        F.max("age").alias("age"),
    )
    slots = zones.select("LocationID", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot"))
    week = slots.join(counts, ["LocationID", "slot"], "left").fillna(0.0, ["recent", "lasting", "age"])

    # From here on there are 168 rows per zone, however many trips there were.
    city = Window.partitionBy()
    in_zone = F.sum("lasting").over(Window.partitionBy("LocationID"))
    in_slot = F.sum("lasting").over(Window.partitionBy("slot"))
    in_city = F.sum("lasting").over(city)
    # A steady trip a day adds up to half-life / ln 2 over an endless past, and to less over a short one.
    days = LEVEL_HALF_LIFE / math.log(2) * (1 - F.pow(F.lit(0.5), F.max("age").over(city) / LEVEL_HALF_LIFE))
    trips_per_week = 7 * F.try_divide(F.sum("recent").over(city), days)
    of_zone = (F.col("lasting") + BORROWED_TRIPS * F.try_divide(in_slot, in_city)) / (in_zone + BORROWED_TRIPS)
    expected = trips_per_week * F.try_divide(in_zone, in_city) * of_zone
    return week.select("LocationID", "slot", F.coalesce(expected, F.lit(0.0)).alias("expected_trips"))


def zone_demand_forecast(pickups: list[DataFrame], zones: DataFrame, month: dt.date) -> DataFrame:
    """Expected and actual pickups per zone of ``zones`` and hour of ``month``, also where there were none.

    ``pickups`` are tables with ``LocationID`` and ``pickup``.  Only trips before the month shape
    ``expected_trips``; those within it are counted as ``trips``.
    """
    start, end = calendar_month_bounds(month.year, month.month)
    first, after = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    trips = reduce(DataFrame.unionByName, pickups)
    zones = zones.select("LocationID").where("LocationID is not null").distinct()
    happened = trips.where((F.col("pickup") >= first) & (F.col("pickup") < after)).groupBy(
        "LocationID", F.date_trunc("hour", "pickup").cast("timestamp_ntz").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))
    hours = F.sequence(first, after - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    grid = zones.select("LocationID", F.explode(hours).alias("hour_start")).withColumn("slot", _slot(F.col("hour_start")))
    return (
        grid.join(weekly_rates(trips, zones, start), ["LocationID", "slot"])
        .join(happened, ["LocationID", "hour_start"], "left")
        .select("LocationID", "hour_start", "expected_trips", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"))
    )
