"""Trips that take place at the same time: the fleet a day needs, and rides that could be shared.

Both models first reduce trips to counts per moment, then order the moments of one day at a
time.  What crosses midnight is passed on as a row or two per day, so a service or route with
a large share of all trips is spread over as many tasks as it has days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.dedup import row_fingerprint

ROUTE = ["PULocationID", "DOLocationID"]
# A task that orders or counts so many rows needs a few hundred megabytes, however large the tables.
_ROWS_PER_TASK = 1_000_000


def _tasks(trips: DataFrame) -> int:
    return max(trips.sparkSession.sparkContext.defaultParallelism, trips.count() // _ROWS_PER_TASK)


def _under_way(trips: DataFrame, pickup: str, dropoff: str, longest: str) -> DataFrame:
    """How the number of trips under way changes: ``at, change``, every day beginning at none."""
    start, end = F.col(pickup), F.col(dropoff)
    timed = trips.where((end > start) & (end <= start + F.expr(f"INTERVAL {longest}")))
    once = timed.select(start.alias("start"), end.alias("end"), row_fingerprint(trips).alias("row")).distinct()
    once = once.select("start", "end").repartition(_tasks(trips), "start", "end")
    last_moment = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    days = once.select("start", "end", F.explode(F.sequence(F.to_date("start"), F.to_date(last_moment))).alias("day"))
    begins = F.struct(F.greatest("start", F.col("day").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = days.select("day", F.inline(F.array(begins, ends))).where(F.to_date("at") == F.col("day"))
    return changes.groupBy("at").agg(F.sum("change").alias("change"))


def _daily_peaks(changes: DataFrame) -> DataFrame:
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("day", F.to_date("at")).withColumn("trips", F.sum("change").over(so_far))
    return running.groupBy("day").agg(F.min(F.struct((-F.col("trips")).alias("fewer"), "at")).alias("peak"))


def peak_trips_under_way(services: dict[str, tuple[DataFrame, str, str]], longest: str = "24 hours") -> DataFrame:
    """Per service and day, the most trips under way at one moment, and the first such moment.

    ``services`` maps a name to raw trips and their pickup and dropoff columns.  A trip is under
    way from its pickup until just before its dropoff.  Exact repeats count once; trips without
    duration or longer than ``longest`` are left out as faulty.
    """
    # Each service is counted by itself, so that the many rows per moment need not carry its name.
    peaks = [_daily_peaks(_under_way(*service, longest)).select(F.lit(name).alias("service"), "*") for name, service in services.items()]
    peak = reduce(DataFrame.union, peaks)
    return peak.select("service", "day", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_time"))


def _pairs(n: Column) -> Column:
    return F.call_function("div", n, F.lit(2))


def _in_runs(rows: DataFrame, block: list[str], within: str) -> DataFrame:
    """Adds to rows with ``at, until, trips`` where runs begin in each block, and the pairs they gain.

    ``begins`` marks the first row of a run, ``so_far`` counts the trips of the block up to a row,
    ``earlier`` those of the runs before its own, and ``pairs`` is what the row adds to its run's
    pairs.  So runs are summed up without grouping by them.
    """
    in_order = Window.partitionBy(*block).orderBy("at")
    up_to_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.coalesce(F.col("at") > F.lag("until").over(in_order) + F.expr(f"INTERVAL {within}"), F.lit(True))
    rows = rows.withColumns({"begins": apart, "so_far": F.sum("trips").over(up_to_now)})
    before = F.col("so_far") - F.col("trips")
    rows = rows.withColumn("earlier", F.max(F.when(F.col("begins"), before)).over(up_to_now))
    return rows.withColumn("pairs", _pairs(F.col("so_far") - F.col("earlier")) - _pairs(before - F.col("earlier")))


def poolable_trips_by_route(trips: DataFrame, pickup: str, within: str = "5 minutes") -> DataFrame:
    """Per route, the most pairs of trips that begin ``within`` some minutes of each other.

    Trips of a route that follow each other closely form a run.  Neighbours in a run can always
    share a car and trips of different runs never can, so a run of n trips gives n // 2 pairs.
    Exact repeats of a row count once.
    """
    once = trips.select(*ROUTE, F.col(pickup).alias("at"), row_fingerprint(trips).alias("row")).distinct()
    moments = once.groupBy(*ROUTE, "at").agg(F.count("*").alias("trips"))
    moments = moments.withColumns({"day": F.to_date("at"), "until": F.col("at")})
    moments = moments.repartition(_tasks(trips), *ROUTE, "day")
    in_first = F.col("earlier") == 0
    days = _in_runs(moments, [*ROUTE, "day"], within).groupBy(*ROUTE, "day").agg(
        F.min("at").alias("at"), F.max("at").alias("until"), F.sum("trips").alias("trips"), F.sum("pairs").alias("pairs"),
        F.max(F.when(in_first, F.col("at"))).alias("first_until"), F.max(F.when(in_first, F.col("so_far"))).alias("first_trips"),
        F.max(F.when(F.col("begins"), F.col("at"))).alias("last_at"), F.max("earlier").alias("before_last"),
    )

    # Only the first and the last run of a day can go on across midnight.  What lies between them
    # is complete and goes along with the first.
    first, last = F.col("first_trips"), F.col("trips") - F.col("before_last")
    run = lambda at, until, n, inner_trips, inner_pairs: F.struct(
        F.col(at).alias("at"), F.col(until).alias("until"), n.alias("trips"), inner_trips.alias("inner_trips"), inner_pairs.alias("inner_pairs")
    )
    none = F.lit(0).cast("long")
    outer = F.when(F.col("before_last") == 0, F.array(run("at", "until", first, none, none))).otherwise(F.array(
        run("at", "first_until", first, F.col("before_last") - first, F.col("pairs") - _pairs(first) - _pairs(last)),
        run("last_at", "until", last, none, none),
    ))
    total = _in_runs(days.select(*ROUTE, F.inline(outer)), ROUTE, within).groupBy(*ROUTE).agg(
        F.sum(F.col("trips") + F.col("inner_trips")).alias("trips"), F.sum(F.col("pairs") + F.col("inner_pairs")).alias("shared_pairs")
    )
    return total.withColumn("saved_share", F.col("shared_pairs") / F.col("trips"))
