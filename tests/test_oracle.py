"""Every job with DuckDB SQL returns exactly what that SQL states, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

import os

from tests.conftest import assert_same_rows, data_root, duck_rows
from tripkit.plans import jobs
from tripkit.plans.oracle import ORACLE_SQL

ORDERED = {"quarterly_revenue_growth", "zone_revenue_on_day", "max_tip_by_dropoff", "least_used_zones",
           "write_monthly_partitions", "monthly_service_report", "interval_table_checks",
           "monthly_trip_volume", "fhv_monthly_base_trips", "borough_flow_matrix", "tip_share_by_payment",
           "zone_pickup_hours"}


def _folders():
    root = data_root()
    found = ["sf0.01"] + [d for d in ("odd",) if os.path.isdir(os.path.join(root, d))]
    return found


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    result = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(data_dir, ORACLE_SQL[name])
    assert result.columns == cols
    actual = [tuple(r) for r in result.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)


def test_star_schema_build_counts_match_models(spark, sf001):
    built = {r.model: (r.materialization, r.row_count) for r in jobs.star_schema_build(spark, sf001).collect()}
    models = {
        "stg_green_tripdata": "stage_green_trips", "stg_yellow_tripdata": "stage_yellow_trips",
        "stg_fhv_tripdata": "stage_fhv_trips", "dim_zones": "zone_dimension", "fct_trips": "trip_facts",
        "fct_fhv_trips": "fhv_trip_facts", "fct_monthly_zone_revenue": "monthly_zone_revenue",
        "fct_taxi_trips_quarterly_revenue": "quarterly_revenue_growth",
        "fct_taxi_trips_monthly_fare_p95": "monthly_fare_percentiles",
        "fct_fhv_monthly_zone_traveltime_p90": "route_travel_time_p90",
    }
    assert set(built) == set(models)
    for model, query in models.items():
        _, expected = duck_rows(sf001, ORACLE_SQL[query])
        kind = "view" if model.startswith("stg_") else "table"
        assert built[model] == (kind, len(expected)), model


def _assert_rank_bound(approx_rows, values_by_group, fractions):
    for key, row in approx_rows.items():
        values = sorted(values_by_group[key])
        n = len(values)
        for name, p in fractions.items():
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, (key, name, v)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (key, name, v)


def test_approx_fare_percentiles_within_rank_bound(spark, sf001):
    from tripkit.plans.oracle import TRIP_FACTS_SQL

    _, rows = duck_rows(sf001, f"""
        SELECT service_type, CAST(year(pickup_datetime) AS INTEGER), CAST(month(pickup_datetime) AS INTEGER),
               list(CAST(fare_amount AS DOUBLE))
        FROM ({TRIP_FACTS_SQL})
        WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
        GROUP BY ALL""")
    values = {(r[0], r[1], r[2]): r[3] for r in rows}
    approx = {(r.service_type, r.year, r.month): r.asDict()
              for r in jobs.approx_monthly_fare_percentiles(spark, sf001).collect()}
    assert set(approx) == set(values)
    _assert_rank_bound(approx, values, {"p97": 0.97, "p95": 0.95, "p90": 0.90})


def test_approx_route_p90_within_rank_bound(spark, sf001):
    from tripkit.plans.oracle import FHV_TRIP_FACTS_SQL

    _, rows = duck_rows(sf001, f"""
        SELECT year, month, pickup_locationid, dropoff_locationid,
               list(CAST(date_sub('second', pickup_datetime, dropoff_datetime) AS DOUBLE))
        FROM ({FHV_TRIP_FACTS_SQL})
        WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
        GROUP BY ALL""")
    values = {tuple(r[:4]): r[4] for r in rows}
    approx = {(r.year, r.month, r.pickup_locationid, r.dropoff_locationid): r.asDict()
              for r in jobs.approx_route_travel_time_p90(spark, sf001).collect()}
    assert set(approx) == set(values)
    _assert_rank_bound(approx, values, {"p90_trip_duration": 0.9})
