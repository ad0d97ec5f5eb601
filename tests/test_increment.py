"""Stored models after deliveries, against a full build, and CSV types of odd values."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.fs import names_in
from tripkit.operators import merge
from tripkit.plans import core
from tripkit.plans.increment import StarSchema
from tripkit.session import new_run_dir
from tripkit.sources.tables import read_trips, read_zones
from tripkit.sources.untyped import read_untyped_csv


def _rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_models_equal_a_full_build_and_untouched_months_keep_their_files(spark, sf0001):
    raw = {service: read_trips(spark, sf0001, service) for service in ("green", "yellow", "fhv")}
    part = lambda keep: {s: rows.where(keep(F.col(schemas.PICKUP[s]))) for s, rows in raw.items()}
    day = lambda text: F.lit(text).cast("timestamp_ntz")
    root = new_run_dir(spark, "star")
    star = StarSchema(spark, root, read_zones(spark, sf0001))
    star.deliver(part(lambda t: t < day("2020-06-01")))
    untouched = f"{root}/models/fct_trips/pickup_month=2019-07"
    files = names_in(spark, untouched)
    late = part(lambda t: t >= day("2020-05-01"))
    for _ in range(2):
        star.deliver(late)
        assert names_in(spark, untouched) == files
        facts = core.trip_facts(star.staged("green"), star.staged("yellow"), star.zones)
        expected = {
            "fct_trips": facts,
            "fct_monthly_zone_revenue": core.monthly_zone_revenue(facts),
            "fct_taxi_trips_quarterly_revenue": core.quarterly_revenue_growth(facts),
            "fct_taxi_trips_monthly_fare_p95": core.monthly_fare_percentiles(facts),
            "fct_fhv_trips": core.fhv_trip_facts(star.staged("fhv"), star.zones),
        }
        for name, rows in expected.items():
            assert _rows(star.model(name)) == _rows(rows), name


def test_replaced_months_are_written_once_and_may_be_left_empty(spark, monkeypatch):
    monkeypatch.setattr(merge, "new_run_dir", lambda *_: pytest.fail("rows are staged"))
    path = new_run_dir(spark, "months")
    rows = lambda *pairs: spark.createDataFrame(pairs, "n long, month string")
    table = lambda: sorted(tuple(r) for r in merge.read_table(spark, path, rows((0, "")).schema).collect())
    months = lambda *names: [{"month": m} for m in names]
    merge.replace_partitions(spark, rows((1, "2020-01"), (2, "2020-02"), (3, "2020-03")), path, ["month"], months("2020-01", "2020-02", "2020-03"))
    merge.replace_partitions(spark, rows((4, "2020-02"), (4, "2020-02")), path, ["month"], months("2020-02", "2020-03"))
    assert table() == [(1, "2020-01"), (4, "2020-02"), (4, "2020-02")]
    merge.replace_partitions(spark, rows((5, "2020-02")).where("n > 5"), path, ["month"], months("2020-02"))
    assert table() == [(1, "2020-01")]


def test_one_odd_value_decides_a_column(spark, tmp_path):
    whole = [str(i) for i in range(500)]
    columns = {
        "whole": whole + ["-7", "+8"],
        "late_text": whole + ["N/A", ""],
        "late_number": whole + ["1e3", ".5"],
        "huge": whole + ["9" * 25, ""],
        "time": ["2020-01-01 00:00:00"] * 501 + ["2020-02-29 23:59:59"],
        "no_time": ["2020-01-01 00:00:00"] * 501 + ["2020-02-30 00:00:00"],
        "empty": [""] * 502,
        "spaced text": [' a ""b"", '] * 502,
    }
    lines = [",".join(columns)] + [",".join(f'"{v}"' if " a " in v else v for v in row) for row in zip(*columns.values())]
    (tmp_path / "export.csv").write_text("\n".join(lines) + "\n")
    rows, report = read_untyped_csv(spark, str(tmp_path))
    assert [(r.column_name, r.inferred_type, r.filled) for r in report.orderBy("position").collect()] == [
        ("whole", "integer", 502), ("late_text", "string", 501), ("late_number", "double", 502), ("huge", "integer", 501),
        ("time", "timestamp", 502), ("no_time", "string", 502), ("empty", "string", 0), ("spaced text", "string", 502),
    ]
    assert dict(rows.dtypes)["whole"] == "bigint" and rows.where("huge = repeat('9', 25)").count() == 1
    assert rows.where(F.col("spaced text") == ' a "b", ').count() == 502
