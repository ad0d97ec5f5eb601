"""Models of what each vehicle does between its trips: shifts, and rehires near a dropoff.

A vehicle is a (vendor, vehicle id) pair.  Its trips are ordered within one day at a time,
and what earlier or later days add comes from one summary row per vehicle and day.  So a
device that reports a large share of all trips is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.columns import duration_seconds

VEHICLE = ["VendorID", "vehicle_id"]
VEHICLE_DAY = [*VEHICLE, "day"]


def recorded_trips(trips: DataFrame) -> DataFrame:
    """Trips with a vendor, exact repeats once, with the day of their pickup."""
    return trips.where(F.col("VendorID").isNotNull()).distinct().withColumn("day", F.to_date("pickup_datetime"))


def vehicle_shifts(trips: DataFrame, gap: str = "4 hours") -> DataFrame:
    """One row per shift: a vehicle's trips with no pause longer than ``gap`` between them.

    A trip that ends before its pickup ends at its pickup.  Idle time is the time within a
    shift in which no trip is under way.
    """
    rows = recorded_trips(trips).withColumn("ended", F.greatest("pickup_datetime", "dropoff_datetime"))
    earlier_days = Window.partitionBy(*VEHICLE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*VEHICLE_DAY).agg(F.max("ended").alias("day_ended"))
    days = days.select(*VEHICLE_DAY, F.max("day_ended").over(earlier_days).alias("busy_before_day"))

    by_pickup = Window.partitionBy(*VEHICLE_DAY).orderBy("pickup_datetime")
    before = by_pickup.rowsBetween(Window.unboundedPreceding, -1)
    busy_until = F.greatest(F.max("ended").over(before), "busy_before_day")
    timed = rows.join(days, VEHICLE_DAY).withColumn("busy_until", busy_until)
    begins = F.col("busy_until").isNull() | (F.col("pickup_datetime") > F.col("busy_until") + F.expr(f"INTERVAL {gap}"))
    timed = timed.withColumn("begins", begins)
    idle = F.when(F.col("begins"), F.lit(0)).otherwise(F.greatest(F.lit(0), duration_seconds("busy_until", "pickup_datetime")))
    so_far = by_pickup.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = timed.withColumn("idle", idle).withColumn(
        "begun", F.max(F.when(F.col("begins"), F.col("pickup_datetime"))).over(so_far)
    )

    # Parts of shifts: those without a beginning on their day go on from the day before.
    parts = placed.groupBy(*VEHICLE_DAY, "begun").agg(
        F.max("ended").alias("ended"), F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("idle").alias("idle")
    )
    in_order = Window.partitionBy(*VEHICLE).orderBy("day", F.col("begun").asc_nulls_first())
    shift_start = F.max("begun").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return parts.withColumn("shift_start", shift_start).groupBy(*VEHICLE, "shift_start").agg(
        F.max("ended").alias("shift_end"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.sum("idle").cast("long").alias("idle_seconds"),
    )


def dropoff_zone_dwell(trips: DataFrame, within: str = "15 minutes") -> DataFrame:
    """Per dropoff zone and month, trips whose vehicle picks up next in that zone ``within`` some minutes.

    The next pickup is the vehicle's earliest one later than the trip's own; several trips
    may start at that moment, and one of them in the zone is enough.
    """
    rows = recorded_trips(trips)
    # A set of zones is bounded by the number of zones, however many trips start at once.
    starts = rows.groupBy(*VEHICLE_DAY, "pickup_datetime").agg(F.collect_set("PULocationID").alias("zones"))
    start = F.struct("pickup_datetime", "zones")
    first_starts = starts.groupBy(*VEHICLE_DAY).agg(F.min(start).alias("first"))
    by_day = Window.partitionBy(*VEHICLE).orderBy("day")
    days = first_starts.select(*VEHICLE_DAY, F.lead("first").over(by_day).alias("next_day_first"))
    in_day = Window.partitionBy(*VEHICLE_DAY).orderBy("pickup_datetime")
    following = starts.withColumn("in_day", F.lead(start).over(in_day)).join(days, VEHICLE_DAY).select(
        *VEHICLE, "pickup_datetime", F.coalesce("in_day", "next_day_first").alias("next")
    )

    pickup, dropoff = F.col("next.pickup_datetime"), F.col("dropoff_datetime")
    rehired = pickup.between(dropoff, dropoff + F.expr(f"INTERVAL {within}")) & F.array_contains("next.zones", F.col("DOLocationID"))
    return rows.join(following, [*VEHICLE, "pickup_datetime"]).groupBy(
        "DOLocationID", F.trunc("dropoff_datetime", "month").alias("month")
    ).agg(
        F.count("*").alias("trips"),
        F.count_if(rehired).alias("rehired_trips"),
        (F.count_if(rehired) / F.count("*")).alias("rehired_share"),
    )
