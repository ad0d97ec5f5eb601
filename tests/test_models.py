"""Models and reports on small hand-built tables with the quirks real trip files have."""

from __future__ import annotations

import datetime as dt

from tripkit import schemas
from tripkit.plans import core, reports, staging

T0 = dt.datetime(2020, 1, 5, 10, 0, 0)


def _green(spark, rows):
    """Green raw rows from (vendor, pickup, pu, do, payment, fare, total) tuples; other columns fixed."""
    full = []
    for vendor, pickup, pu, do, pay, fare, total in rows:
        full.append((vendor, pickup, pickup + dt.timedelta(minutes=10), "N", 1.0, pu, do, 1.0, 2.5, fare, 0.5, 0.5,
                     1.0, 0.0, None, 0.3, total, pay, 1.0, 0.0))
    return spark.createDataFrame(full, schemas.GREEN)


def _zones(spark):
    # Made-up zone lookup: one Unknown borough, one N/A, two ids sharing a name.
    return spark.createDataFrame(
        [(1, "Harbor", "Dock", "Boro Zone"), (2, "Harbor", "Dock", "Yellow Zone"), (3, "Unknown", "NV", "N/A"),
         (4, "N/A", None, "N/A"), (5, "Eastmoor", "Park", "Boro Zone")],
        schemas.ZONES,
    )


def test_staging_keeps_one_row_per_key_and_drops_null_vendor(spark):
    raw = _green(spark, [(2.0, T0, 1.0, 5.0, 1.0, 10.0, 12.0), (2.0, T0, 1.0, 5.0, 2.0, 9.0, 11.0),
                         (None, T0, 1.0, 5.0, 1.0, 1.0, 1.0), (1.6, T0, 5.0, 1.0, None, 3.0, 4.0)])
    out = staging.stage_green(raw).orderBy("vendorid").collect()
    assert [r.vendorid for r in out] == [2]  # 1.6 rounds to 2 and joins the same key
    assert out[0].tripid is not None and len(out[0].tripid) == 32


def test_staging_payment_null_becomes_zero_and_empty(spark):
    raw = _green(spark, [(1.0, T0, 1.0, 5.0, None, 3.0, 4.0)])
    r = staging.stage_green(raw).first()
    assert (r.payment_type, r.payment_type_description) == (0, "EMPTY")


def test_zone_dimension_rewrites_boro_only(spark):
    dim = core.zone_dimension(_zones(spark)).orderBy("locationid").collect()
    assert [r.service_zone for r in dim] == ["Green Zone", "Yellow Zone", "N/A", "N/A", "Green Zone"]
    assert len(dim) == 5


def test_trip_facts_zone_rules(spark):
    raw = _green(spark, [
        (1.0, T0, 1.0, 5.0, 1.0, 10.0, 12.0),                              # both usable
        (1.0, T0 + dt.timedelta(hours=1), 3.0, 5.0, 1.0, 10.0, 12.0),      # Unknown pickup
        (1.0, T0 + dt.timedelta(hours=2), 4.0, 5.0, 1.0, 10.0, 12.0),      # N/A pickup stays
        (1.0, T0 + dt.timedelta(hours=3), 99.0, 5.0, 1.0, 10.0, 12.0),     # unmatched
        (1.0, T0 + dt.timedelta(hours=4), None, 5.0, 1.0, 10.0, 12.0),     # NULL id
    ])
    yellow = spark.createDataFrame([], schemas.YELLOW)
    facts = core.trip_facts(staging.stage_green(raw), staging.stage_yellow(yellow), core.zone_dimension(_zones(spark)))
    got = sorted(r.pickup_locationid for r in facts.collect())
    assert got == [1, 4]


def test_green_and_yellow_may_share_tripid(spark):
    green = _green(spark, [(1.0, T0, 1.0, 5.0, 1.0, 10.0, 12.0)])
    yellow = spark.createDataFrame(
        [(1, T0, T0 + dt.timedelta(minutes=5), 1, 1.0, 1, "N", 1, 5, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8, 0.0, 0.0)],
        schemas.YELLOW,
    )
    facts = core.trip_facts(staging.stage_green(green), staging.stage_yellow(yellow), core.zone_dimension(_zones(spark)))
    rows = facts.collect()
    assert len(rows) == 2 and len({r.tripid for r in rows}) == 1
    assert {r.service_type for r in rows} == {"Green", "Yellow"}


def test_shared_zone_names_apart_by_id_merged_by_name(spark):
    raw = _green(spark, [(1.0, T0, 1.0, 5.0, 1.0, 10.0, 12.0), (1.0, T0 + dt.timedelta(minutes=1), 2.0, 5.0, 1.0, 10.0, 8.0)])
    zones = _zones(spark)
    by_id = reports.zone_revenue_on_day(raw, zones, T0.date()).collect()
    assert sorted((r.locationid, r.zone) for r in by_id) == [(1, "Dock"), (2, "Dock")]
    facts = core.trip_facts(staging.stage_green(raw), staging.stage_yellow(spark.createDataFrame([], schemas.YELLOW)),
                            core.zone_dimension(zones))
    monthly = core.monthly_zone_revenue(facts)
    best = reports.top_revenue_zone(monthly, core.zone_dimension(zones), "Green", 2020).first()
    assert best.zone == "Dock" and float(best.revenue) == 20.0


def test_least_used_zones_include_zero(spark):
    yellow = spark.createDataFrame(
        [(1, T0, T0, 1, 1.0, 1, "N", pu, 5, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8, 0.0, 0.0) for pu in (1, 1, 2, 5, 300)],
        schemas.YELLOW,
    )
    out = reports.least_used_zones(yellow, _zones(spark), k=3).collect()
    assert [(r.locationid, r.pickup_count) for r in out] == [(3, 0), (4, 0), (2, 1)]


def test_quarterly_growth_first_year_has_no_prior(spark):
    raw = _green(spark, [(1.0, dt.datetime(2019, 2, 1), 1.0, 5.0, 1.0, 10.0, 100.0),
                         (1.0, dt.datetime(2020, 2, 1), 1.0, 5.0, 1.0, 10.0, 150.0),
                         (1.0, dt.datetime(2021, 2, 1), 1.0, 5.0, 1.0, 10.0, 999.0)])
    facts = core.trip_facts(staging.stage_green(raw), staging.stage_yellow(spark.createDataFrame([], schemas.YELLOW)),
                            core.zone_dimension(_zones(spark)))
    rows = core.quarterly_revenue_growth(facts).collect()
    assert [(r.year, r.year_quarter) for r in rows] == [(2019, "2019/Q1"), (2020, "2020/Q1")]
    assert rows[0].yoy_growth_pct is None
    assert float(rows[1].yoy_growth_pct) == 50.0


def test_route_p90_keeps_negative_durations(spark):
    fhv = spark.createDataFrame(
        [("B1", T0, T0 - dt.timedelta(seconds=30), 1.0, 5.0, None, None),
         ("B1", T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2), 1.0, 5.0, None, None),
         ("B1", T0 + dt.timedelta(minutes=2), None, 1.0, 5.0, None, None)],
        schemas.FHV,
    )
    facts = core.fhv_trip_facts(staging.stage_fhv(fhv), core.zone_dimension(_zones(spark)))
    r = core.route_travel_time_p90(facts).first()
    assert abs(r.p90_trip_duration - (-30 + 0.9 * 90)) < 1e-9


def test_growth_needs_the_year_right_before(spark):
    raw = _green(spark, [(1.0, dt.datetime(2018, 2, 1), 1.0, 5.0, 1.0, 10.0, 100.0),
                         (1.0, dt.datetime(2020, 2, 1), 1.0, 5.0, 1.0, 10.0, 150.0)])
    facts = core.trip_facts(staging.stage_green(raw), staging.stage_yellow(spark.createDataFrame([], schemas.YELLOW)),
                            core.zone_dimension(_zones(spark)))
    rows = core.quarterly_revenue_growth(facts, years=(2018, 2019, 2020)).collect()
    assert [(r.year, r.prev_year_revenue, r.yoy_growth_pct) for r in rows] == [(2018, None, None), (2020, None, None)]


def test_zone_seed_csv_is_preferred_when_present(spark, tmp_path):
    from tripkit.sources.tables import read_zones

    # Made-up seed with one zone, in the lookup's CSV layout.
    (tmp_path / "taxi_zone_lookup.csv").write_text(
        '"LocationID","Borough","Zone","service_zone"\n7,"Harbor","Dock","Boro Zone"\n'
    )
    dim = core.zone_dimension(read_zones(spark, str(tmp_path))).collect()
    assert [tuple(r) for r in dim] == [(7, "Harbor", "Dock", "Green Zone")]
