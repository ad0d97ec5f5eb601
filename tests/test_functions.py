"""Column functions and operators on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tripkit.functions import columns as C
from tripkit.operators.dedup import keep_one_per_key
from tripkit.operators.percentiles import approx_percentiles, exact_percentiles
from tripkit.operators.quality import not_null, positive, run_checks, unique


def test_payment_description_and_default(spark):
    df = spark.createDataFrame([(1.0,), (6.0,), (7.0,), (None,), (0.0,), (2.4,)], "payment_type double")
    code = C.round_to_int("payment_type")
    rows = df.select(C.payment_description(code).alias("d"), F.coalesce(code, F.lit(0)).alias("p")).collect()
    assert [r.d for r in rows] == ["Credit card", "Voided trip", "EMPTY", "EMPTY", "EMPTY", "Cash"]
    assert [r.p for r in rows] == [1, 6, 7, 0, 0, 2]


def test_round_to_int_halves_away_from_zero_and_out_of_range(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (-2.5,), (3e10,), (float("nan"),), (None,)], "x double")
    assert [r.i for r in df.select(C.round_to_int("x").alias("i")).collect()] == [2, 3, -3, None, None, None]


def test_money_rounds_half_up(spark):
    df = spark.createDataFrame([(2.675,), (-0.0,), (1.005,)], "x double")
    assert [r.m for r in df.select(C.as_money("x").alias("m")).collect()] == [
        Decimal("2.68"), Decimal("0.00"), Decimal("1.01")
    ]


def test_growth_pct_exact_rounding_and_nulls(spark):
    df = spark.createDataFrame(
        [("1123449.60", "1000000.00"), ("100.00", None), ("100.00", "0.00"), ("100.00", "-5.00"),
         ("0.00", "3.00"), ("1.00", "3.00"), ("2.00", "3.00")],
        "c string, p string",
    ).select(F.col("c").cast("decimal(28,2)").alias("c"), F.col("p").cast("decimal(28,2)").alias("p"))
    got = [r.g for r in df.select(C.growth_pct("c", "p").alias("g")).collect()]
    assert got == [Decimal("12.34"), None, None, None, Decimal("-100.00"), Decimal("-66.67"), Decimal("-33.33")]


def test_durations_truncate_and_floor(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 0, 0, 0, 900000), dt.datetime(2020, 1, 1, 0, 0, 2, 100000))], "s timestamp_ntz, e timestamp_ntz"
    )
    r = df.select(C.duration_seconds("s", "e").alias("sec"), C.duration_hours("s", "e").alias("h")).first()
    assert r.sec == 1
    assert abs(r.h - 2 / 3600) < 1e-12


def test_parse_event_time_exact_form_only(spark):
    df = spark.createDataFrame(
        [("2020-10-01 00:09:34",), ("2020-10-01 00:09:34.5",), ("2020-13-01 00:00:00",), ("12",), (None,)], "t string"
    )
    got = [r.e for r in df.select(C.parse_event_time("t").alias("e")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None, None]


def test_month_start_is_timestamp_without_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 15, 10, 30),)], "t timestamp_ntz")
    out = df.select(C.month_start("t").alias("m"))
    assert out.schema["m"].dataType.simpleString() == "timestamp_ntz"
    assert out.first().m == dt.datetime(2020, 3, 1)


def test_dedup_survivor_independent_of_order_and_partitioning(spark):
    rows = [(1, dt.datetime(2020, 1, 1), 10.0, "a"), (1, dt.datetime(2020, 1, 1), 5.0, "b"),
            (1, dt.datetime(2020, 1, 1), None, "c"), (2, dt.datetime(2020, 1, 1), 1.0, "d"),
            (None, dt.datetime(2020, 1, 1), 3.0, "e")]
    schema = "v int, t timestamp_ntz, fare double, tag string"
    results = set()
    for order in (rows, list(reversed(rows))):
        for parts in (1, 3):
            df = spark.createDataFrame(order, schema).repartition(parts)
            out = keep_one_per_key(df, ["v", "t"]).orderBy(F.col("v").asc_nulls_first()).collect()
            results.add(tuple(tuple(r) for r in out))
    assert len(results) == 1
    (only,) = results
    assert len(only) == 3
    assert {r[3] for r in only} == {"c", "d", "e"}  # NULL fare sorts first


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 40.0), ("a", None)], "k string, v double")
    r = exact_percentiles(df, ["k"], "v", {"p97": 0.97, "p95": 0.95, "p90": 0.90}).first()
    assert abs(r.p97 - 39.1) < 1e-9 and abs(r.p95 - 38.5) < 1e-9 and abs(r.p90 - 37.0) < 1e-9


def test_approx_percentiles_are_values_within_rank_bound(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    r = approx_percentiles(df, ["k"], "v", {"p90": 0.9}).first()
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == r.p90]
    assert ranks and min(abs(rank - 0.9 * n) for rank in ranks) <= 0.01 * n + 1


def test_checks_count_planted_failures(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 0.0), ("a", -1.0), (None, None), (None, 2.0)], "k string, fare double"
    )
    report = run_checks(df, "m", [not_null("k"), unique("k"), positive("fare", severity="error")]).collect()
    got = {(r.check_name, r.column_name): (r.failures, r.status) for r in report}
    assert got[("not_null", "k")] == (2, "warn")
    assert got[("unique", "k")] == (1, "warn")
    assert got[("positive", "fare")] == (2, "fail")


def test_calendar_month_bounds_wrap_year():
    assert C.calendar_month_bounds(2019, 12) == (dt.datetime(2019, 12, 1), dt.datetime(2020, 1, 1))


def test_percentile_on_rows_matches_group_percentile(spark):
    from tripkit.operators.percentiles import percentile_on_rows

    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 40.0), ("b", 5.0), (None, 1.0)],
                               "k string, v double")
    rows = {(r.k, r.v): r.p90 for r in percentile_on_rows(df, ["k"], "v", {"p90": 0.9}).collect()}
    assert len(rows) == 6
    assert abs(rows[("a", 10.0)] - 37.0) < 1e-9 and rows[("b", 5.0)] == 5.0 and rows[(None, 1.0)] == 1.0


def test_seed_csv_and_column_scan(spark, tmp_path):
    from tripkit import schemas
    from tripkit.sources.tables import read_seed_csv, scan_parquet

    # Made-up seed rows in the zone lookup layout.
    seed = tmp_path / "zones.csv"
    seed.write_text('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n265,"N/A",,"N/A"\n')
    zones = read_seed_csv(spark, str(seed), schemas.ZONES)
    assert [tuple(r) for r in zones.collect()] == [(1, "EWR", "Newark Airport", "EWR"), (265, "N/A", None, "N/A")]
    zones.write.parquet(str(tmp_path / "z"))
    assert scan_parquet(spark, str(tmp_path / "z"), ["Zone"]).columns == ["Zone"]
