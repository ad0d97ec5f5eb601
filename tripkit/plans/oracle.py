"""DuckDB statements that state the exact result of the batch jobs.

They read views named like the raw tables (``yellow_trips``, ``green_trips``,
``fhv_trips``, ``taxi_zones``) and serve as independent checks of the Spark
jobs in the tests.  Staging keeps, per trip key, the raw row whose remaining
columns are smallest with NULLs first, the leading ones before the others; the jobs choose the same
survivor, so everything built on staging can be compared exactly.
"""

from __future__ import annotations

from tripkit import schemas
from tripkit.plans.staging import LEADING


def _order_rest(schema, keys: set[str]) -> str:
    first = [c for c in LEADING if c in schema.fieldNames()]
    rest = first + [c for c in schema.fieldNames() if c not in keys and c not in first]
    return ", ".join(f'"{c}" ASC NULLS FIRST' for c in rest)


def _money(c: str) -> str:
    return f'TRY_CAST("{c}" AS DECIMAL(18,2))'


def _int(c: str) -> str:
    return f'TRY_CAST(ROUND("{c}") AS INTEGER)'


def _payment_desc(c: str) -> str:
    return (
        f"CASE {c} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
        f"WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"
    )


def _stage_taxi_sql(table: str, prefix: str, schema, green: bool) -> str:
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    order = _order_rest(schema, {pickup})
    trip_type = _int("trip_type") if green else "1"
    ehail = _money("ehail_fee") if green else "CAST(0 AS DECIMAL(18,2))"
    return f"""
    SELECT
      md5(concat_ws('|', coalesce(CAST(k_vendor AS VARCHAR), '\\N'), coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S.%f'), '\\N'))) AS tripid,
      k_vendor AS vendorid, {_int("RatecodeID")} AS ratecodeid, {_int("PULocationID")} AS pickup_locationid,
      {_int("DOLocationID")} AS dropoff_locationid, {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
      store_and_fwd_flag, {_int("passenger_count")} AS passenger_count, {_money("trip_distance")} AS trip_distance,
      CAST({trip_type} AS INTEGER) AS trip_type, {_money("congestion_surcharge")} AS congestion_surcharge,
      {_money("fare_amount")} AS fare_amount, {_money("extra")} AS extra, {_money("mta_tax")} AS mta_tax,
      {_money("tip_amount")} AS tip_amount, {_money("tolls_amount")} AS tolls_amount, {ehail} AS ehail_fee,
      {_money("improvement_surcharge")} AS improvement_surcharge, {_money("total_amount")} AS total_amount,
      coalesce({_int("payment_type")}, 0) AS payment_type, {_payment_desc(_int("payment_type"))} AS payment_type_description
    FROM (
      SELECT *, row_number() OVER (PARTITION BY k_vendor, {pickup} ORDER BY {order}) AS rn
      FROM (SELECT *, {_int("VendorID")} AS k_vendor FROM {table} WHERE VendorID IS NOT NULL)
    ) WHERE rn = 1"""


STAGE_GREEN_SQL = _stage_taxi_sql("green_trips", "lpep", schemas.GREEN, True)
STAGE_YELLOW_SQL = _stage_taxi_sql("yellow_trips", "tpep", schemas.YELLOW, False)
STAGE_FHV_SQL = f"""
    SELECT
      md5(concat_ws('|', coalesce(dispatching_base_num, '\\N'), coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '\\N'))) AS tripid,
      dispatching_base_num, {_int("PUlocationID")} AS pickup_locationid, {_int("DOlocationID")} AS dropoff_locationid,
      pickup_datetime, dropOff_datetime AS dropoff_datetime, {_int("SR_Flag")} AS sr_flag,
      Affiliated_base_number AS affiliated_base_number
    FROM (
      SELECT *, row_number() OVER (PARTITION BY dispatching_base_num, pickup_datetime
                                   ORDER BY {_order_rest(schemas.FHV, {"dispatching_base_num", "pickup_datetime"})}) AS rn
      FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
    ) WHERE rn = 1"""

ZONE_DIMENSION_SQL = """
    SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone,
           replace(service_zone, 'Boro', 'Green') AS service_zone
    FROM taxi_zones"""

_USABLE = f"(SELECT * FROM ({ZONE_DIMENSION_SQL}) WHERE borough <> 'Unknown')"

TRIP_FACTS_SQL = f"""
    WITH trips AS (
      SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
      UNION ALL
      SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL})
    )
    SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
           pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_locationid,
           dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
           t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type, t.fare_amount, t.extra,
           t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
           t.payment_type, t.payment_type_description, t.congestion_surcharge
    FROM trips t
    JOIN {_USABLE} pz ON t.pickup_locationid = pz.locationid
    JOIN {_USABLE} dz ON t.dropoff_locationid = dz.locationid"""

FHV_TRIP_FACTS_SQL = f"""
    SELECT t.tripid, t.dispatching_base_num, t.pickup_locationid, pz.borough AS pickup_borough,
           pz.zone AS pickup_zone, t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
           t.pickup_datetime, t.dropoff_datetime, t.sr_flag, t.affiliated_base_number,
           CAST(year(t.pickup_datetime) AS INTEGER) AS year, CAST(month(t.pickup_datetime) AS INTEGER) AS month
    FROM ({STAGE_FHV_SQL}) t
    JOIN {_USABLE} pz ON t.pickup_locationid = pz.locationid
    JOIN {_USABLE} dz ON t.dropoff_locationid = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
    SELECT pickup_locationid AS revenue_zone, service_type,
           CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           CAST(count(*) AS BIGINT) AS total_trips, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
    FROM ({TRIP_FACTS_SQL}) GROUP BY ALL"""

QUARTERLY_REVENUE_GROWTH_SQL = f"""
    WITH q AS (
      SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
             CAST(quarter(pickup_datetime) AS INTEGER) AS quarter,
             CAST(sum(total_amount) AS DECIMAL(28,2)) AS quarterly_revenue
      FROM ({TRIP_FACTS_SQL}) WHERE year(pickup_datetime) IN (2019, 2020) GROUP BY ALL
    ), j AS (
      SELECT c.*, p.quarterly_revenue AS prev_year_revenue,
             CAST((c.quarterly_revenue - p.quarterly_revenue) * 100 AS HUGEINT) AS d,
             CAST(p.quarterly_revenue * 100 AS HUGEINT) AS pc
      FROM q c LEFT JOIN q p
        ON c.service_type = p.service_type AND c.quarter = p.quarter AND c.year = p.year + 1
    )
    SELECT service_type, year, quarter, concat(year, '/Q', quarter) AS year_quarter, quarterly_revenue,
           prev_year_revenue,
           CASE WHEN prev_year_revenue > 0 THEN
             CAST(sign(d) * ((abs(d) * 20000 + pc) // (2 * pc)) AS DECIMAL(38,0)) / 100
           END::DECIMAL(18,2) AS yoy_growth_pct
    FROM j ORDER BY service_type, year, quarter"""

MONTHLY_FARE_PERCENTILES_SQL = f"""
    SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
           CAST(month(pickup_datetime) AS INTEGER) AS month,
           quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97,
           quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95,
           quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90
    FROM ({TRIP_FACTS_SQL})
    WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
    GROUP BY ALL"""

ROUTE_TRAVEL_TIME_P90_SQL = f"""
    SELECT year, month, pickup_locationid, pickup_zone, dropoff_locationid, dropoff_zone,
           quantile_cont(CAST(date_sub('second', pickup_datetime, dropoff_datetime) AS DOUBLE), 0.9) AS p90_trip_duration
    FROM ({FHV_TRIP_FACTS_SQL})
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    GROUP BY ALL"""

SERVICE_MONTH_COUNT_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS trip_count FROM ({TRIP_FACTS_SQL})
    WHERE service_type = 'Green' AND pickup_datetime >= TIMESTAMP '2019-10-01' AND pickup_datetime < TIMESTAMP '2019-11-01'"""

DISPATCHED_COUNT_SQL = "SELECT CAST(count(dispatching_base_num) AS BIGINT) AS record_count FROM fhv_trips"

DISTINCT_COUNTS_EACH_SQL = """
    SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pu,
           CAST(count(DISTINCT DOLocationID) AS BIGINT) AS distinct_do FROM yellow_trips"""


def _tripid_checks(model: str, sql: str) -> str:
    return f"""
    SELECT '{model}' AS model, 'not_null' AS check_name, 'tripid' AS column_name,
           CAST(count(*) FILTER (WHERE tripid IS NULL) AS BIGINT) AS failures FROM ({sql})
    UNION ALL
    SELECT '{model}', 'unique', 'tripid', CAST(count(*) AS BIGINT)
    FROM (SELECT tripid FROM ({sql}) WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)"""


STAGING_TRIPID_CHECKS_SQL = f"""
    SELECT model, check_name, column_name, failures, 'warn' AS severity,
           CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
    FROM ({_tripid_checks("stg_green_tripdata", STAGE_GREEN_SQL)}
          UNION ALL {_tripid_checks("stg_yellow_tripdata", STAGE_YELLOW_SQL)}
          UNION ALL {_tripid_checks("stg_fhv_tripdata", STAGE_FHV_SQL)})"""

PAYMENT_TYPE_ACCEPTED_CHECK_SQL = f"""
    SELECT 'fct_trips' AS model, 'accepted_values' AS check_name, 'payment_type' AS column_name,
           CAST(count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT) AS failures,
           'warn' AS severity,
           CASE WHEN count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) = 0
                THEN 'pass' ELSE 'warn' END AS status
    FROM ({TRIP_FACTS_SQL})"""


def _key_check(table: str, a: str, b: str) -> str:
    return f"""
    SELECT '{table}' AS model, 'not_null' AS check_name, '{a},{b}' AS column_name,
           CAST(count(*) FILTER (WHERE {a} IS NULL OR {b} IS NULL) AS BIGINT) AS failures FROM {table}
    UNION ALL
    SELECT '{table}', 'unique', '{a},{b}', CAST(count(*) AS BIGINT)
    FROM (SELECT {a}, {b} FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL HAVING count(*) > 1)"""


RAW_TRIP_KEY_CHECK_SQL = f"""
    SELECT model, check_name, column_name, failures, 'warn' AS severity,
           CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
    FROM ({_key_check("green_trips", "VendorID", "lpep_pickup_datetime")}
          UNION ALL {_key_check("yellow_trips", "VendorID", "tpep_pickup_datetime")}
          UNION ALL {_key_check("fhv_trips", "dispatching_base_num", "pickup_datetime")})"""

SHORT_TRIP_COUNT_SQL = """
    SELECT CAST(count(*) AS BIGINT) AS trip_count FROM green_trips
    WHERE trip_distance <= 1.0 AND lpep_pickup_datetime >= TIMESTAMP '2019-11-01'
      AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'"""

LONGEST_TRIP_DAY_SQL = """
    SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
    FROM green_trips
    WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'
      AND trip_distance < 100.0
    GROUP BY 1 HAVING max(trip_distance) IS NOT NULL
    ORDER BY max_trip_distance DESC, pickup_date LIMIT 1"""

ZONE_REVENUE_ON_DAY_SQL = """
    SELECT CAST(z.LocationID AS INTEGER) AS locationid, z.Zone AS zone,
           sum(g.total_amount) AS total_amount_sum, CAST(count(*) AS BIGINT) AS trip_count
    FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
    WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-11-18' AND g.lpep_pickup_datetime < TIMESTAMP '2019-11-19'
    GROUP BY 1, 2 ORDER BY total_amount_sum DESC NULLS LAST, locationid"""

MAX_TIP_BY_DROPOFF_SQL = """
    SELECT CAST(dz.LocationID AS INTEGER) AS dropoff_locationid, dz.Zone AS dropoff_zone,
           max(g.tip_amount) AS max_tip, CAST(count(*) AS BIGINT) AS trip_count
    FROM green_trips g JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
    WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2019-12-01'
      AND g.PULocationID IN (SELECT LocationID FROM taxi_zones
                             WHERE Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74))
    GROUP BY 1, 2 ORDER BY max_tip DESC NULLS LAST, dropoff_locationid"""

ZERO_FARE_COUNT_SQL = "SELECT CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fare_count FROM yellow_trips"

TRIPS_ON_DAY_SQL = """
    SELECT CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2019-11-15' AND tpep_pickup_datetime < TIMESTAMP '2019-11-16'"""

LONGEST_TRIP_HOURS_SQL = """
    SELECT max((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 3600.0)
           AS max_duration_hours FROM yellow_trips"""

LEAST_USED_ZONES_SQL = """
    SELECT CAST(z.LocationID AS INTEGER) AS locationid, z.Zone AS zone,
           CAST(coalesce(c.n, 0) AS BIGINT) AS pickup_count
    FROM taxi_zones z LEFT JOIN (SELECT PULocationID, count(*) AS n FROM yellow_trips GROUP BY 1) c
      ON c.PULocationID = z.LocationID
    ORDER BY pickup_count, locationid LIMIT 10"""

TOP_REVENUE_ZONE_SQL = f"""
    SELECT z.zone, CAST(sum(m.total_revenue) AS DECIMAL(28,2)) AS revenue
    FROM ({MONTHLY_ZONE_REVENUE_SQL}) m JOIN ({ZONE_DIMENSION_SQL}) z ON m.revenue_zone = z.locationid
    WHERE m.service_type = 'Green' AND m.year = 2020
    GROUP BY z.zone ORDER BY revenue DESC NULLS LAST, z.zone NULLS LAST LIMIT 1"""

VENDORS_IN_DATE_RANGE_SQL = """
    SELECT DISTINCT VendorID FROM yellow_trips
    WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'"""

PARTITIONED_CLUSTERED_TRIPS_SQL = "SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips"

WRITE_MONTHLY_PARTITIONS_SQL = """
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows
    FROM yellow_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2019-04-01'
    GROUP BY 1 ORDER BY 1"""

_INTERVAL_TABLE = """
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount, total_amount
    FROM yellow_trips WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2019-11-01' AND TIMESTAMP '2020-06-30'
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
    FROM green_trips WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2019-11-01' AND TIMESTAMP '2020-06-30'"""

MONTHLY_SERVICE_REPORT_SQL = f"""
    SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month,
           CAST(count(*) AS BIGINT) AS total_trips, avg(trip_distance) AS avg_distance,
           avg(fare_amount) AS avg_fare, sum(total_amount) AS total_revenue
    FROM ({_INTERVAL_TABLE}) GROUP BY ALL ORDER BY taxi_type, month"""

INTERVAL_TABLE_CHECKS_SQL = f"""
    WITH t AS ({_INTERVAL_TABLE}), f AS (
      SELECT 1 AS o, 'not_null' AS check_name, 'pickup_datetime' AS column_name,
             count(*) FILTER (WHERE pickup_datetime IS NULL) AS failures FROM t
      UNION ALL SELECT 2, 'not_null', 'dropoff_datetime', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM t
      UNION ALL SELECT 3, 'positive', 'fare_amount', count(*) FILTER (WHERE fare_amount <= 0) FROM t
    )
    SELECT 'staging.trips' AS model, check_name, column_name, CAST(failures AS BIGINT) AS failures,
           'error' AS severity, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
    FROM f ORDER BY o"""

def _anomalies(table: str, service: str, key: str, pu: str, taxi: bool) -> str:
    pickup = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime", "fhv": "pickup_datetime"}[service]
    dropoff = {"green": "lpep_dropoff_datetime", "yellow": "tpep_dropoff_datetime", "fhv": "dropOff_datetime"}[service]
    fare = "count(*) FILTER (WHERE fare_amount <= 0)" if taxi else "NULL"
    dist = "count(*) FILTER (WHERE trip_distance = 0)" if taxi else "NULL"
    return f"""
    SELECT '{table}' AS model, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS missing_key,
           CAST(count(*) FILTER (WHERE {dropoff} < {pickup}) AS BIGINT) AS dropoff_before_pickup,
           CAST(count(*) FILTER (WHERE {dropoff} > {pickup} + INTERVAL 24 HOUR) AS BIGINT) AS over_a_day,
           CAST(count(*) FILTER (WHERE {pickup} < TIMESTAMP '2019-01-01' OR {pickup} >= TIMESTAMP '2021-01-01') AS BIGINT)
             AS pickup_outside_span,
           CAST({fare} AS BIGINT) AS nonpositive_fare, CAST({dist} AS BIGINT) AS zero_distance,
           CAST(count(*) FILTER (WHERE {pu} IS NOT NULL AND {pu} NOT IN (SELECT LocationID FROM taxi_zones)) AS BIGINT)
             AS pickup_zone_missing,
           CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows
    FROM {table}"""


RAW_TRIP_ANOMALIES_SQL = " UNION ALL ".join([
    _anomalies("green_trips", "green", "VendorID", "PULocationID", True),
    _anomalies("yellow_trips", "yellow", "VendorID", "PULocationID", True),
    _anomalies("fhv_trips", "fhv", "dispatching_base_num", "PUlocationID", False),
])

MONTHLY_TRIP_VOLUME_SQL = """
    WITH c AS (
      SELECT 'green' AS service, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year,
             CAST(month(lpep_pickup_datetime) AS INTEGER) AS month, count(*) AS trips
      FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'yellow', CAST(year(tpep_pickup_datetime) AS INTEGER), CAST(month(tpep_pickup_datetime) AS INTEGER), count(*)
      FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'fhv', CAST(year(pickup_datetime) AS INTEGER), CAST(month(pickup_datetime) AS INTEGER), count(*)
      FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
    ), l AS (
      SELECT *, lag(trips) OVER (PARTITION BY service ORDER BY year, month) AS prev FROM c
    )
    SELECT service, year, month, CAST(trips AS BIGINT) AS trips, CAST(prev AS BIGINT) AS previous_month_trips,
           round((trips - prev) / prev * 100, 2) AS change_pct
    FROM l ORDER BY service, year, month"""

FHV_MONTHLY_BASE_TRIPS_SQL = """
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           upper(trim(dispatching_base_num)) AS base, CAST(count(*) AS BIGINT) AS trips,
           CAST(count(DISTINCT dispatching_base_num) AS BIGINT) AS spellings
    FROM fhv_trips WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL ORDER BY year, month, base"""

BOROUGH_FLOW_MATRIX_SQL = f"""
    SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           pickup_borough, dropoff_borough, CAST(count(*) AS BIGINT) AS trips,
           CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
    FROM ({TRIP_FACTS_SQL}) GROUP BY ALL
    ORDER BY service_type, year, month, pickup_borough, dropoff_borough"""

TIP_SHARE_BY_PAYMENT_SQL = f"""
    SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           payment_type_description, CAST(count(*) AS BIGINT) AS trips,
           CAST(sum(tip_amount) AS DECIMAL(28,2)) AS total_tips, CAST(sum(fare_amount) AS DECIMAL(28,2)) AS total_fares,
           CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_share
    FROM ({TRIP_FACTS_SQL}) WHERE fare_amount > 0 GROUP BY ALL
    ORDER BY service_type, year, month, payment_type_description"""

ZONE_PICKUP_HOURS_SQL = f"""
    SELECT service_type, pickup_locationid, pickup_zone, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(count(*) AS BIGINT) AS trips
    FROM ({TRIP_FACTS_SQL}) GROUP BY ALL
    ORDER BY service_type, pickup_locationid, pickup_hour"""

TRIP_FARE_STANDING_SQL = f"""
    WITH paid AS (
      SELECT *, year(pickup_datetime) AS y, month(pickup_datetime) AS m FROM ({TRIP_FACTS_SQL})
      WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
    ), fares AS (
      SELECT service_type, y, m,
             round(quantile_cont(CAST(fare_amount AS DOUBLE), 0.97), 6) AS p97,
             round(quantile_cont(CAST(fare_amount AS DOUBLE), 0.95), 6) AS p95,
             round(quantile_cont(CAST(fare_amount AS DOUBLE), 0.90), 6) AS p90
      FROM paid GROUP BY ALL
    )
    SELECT service_type, vendorid, pickup_datetime, pickup_zone, dropoff_zone, fare_amount, p97, p95, p90,
           CAST(fare_amount AS DOUBLE) > p95 AS above_p95
    FROM paid JOIN fares USING (service_type, y, m)"""


def _loss_sql(service: str, table: str, pickup: str, key: str, staged: str, facts: str) -> str:
    return f"""
    SELECT '{service}' AS service, year, month, raw_trips, missing_key,
           raw_trips - missing_key - coalesce(s.n, 0) AS repeated_key,
           coalesce(s.n, 0) - coalesce(f.n, 0) AS unusable_zone, coalesce(f.n, 0) AS fact_trips
    FROM (SELECT CAST(year({pickup}) AS INTEGER) AS year, CAST(month({pickup}) AS INTEGER) AS month,
                 count(*) AS raw_trips, count(*) - count({key}) AS missing_key FROM {table} GROUP BY ALL)
    LEFT JOIN (SELECT year(pickup_datetime) AS year, month(pickup_datetime) AS month, count(*) AS n
               FROM ({staged}) GROUP BY ALL) s USING (year, month)
    LEFT JOIN (SELECT year(pickup_datetime) AS year, month(pickup_datetime) AS month, count(*) AS n
               FROM ({facts}) GROUP BY ALL) f USING (year, month)"""


TRIP_LOSS_BY_STAGE_SQL = " UNION ALL ".join([
    _loss_sql("Green", "green_trips", "lpep_pickup_datetime", "VendorID", STAGE_GREEN_SQL,
              f"SELECT * FROM ({TRIP_FACTS_SQL}) WHERE service_type = 'Green'"),
    _loss_sql("Yellow", "yellow_trips", "tpep_pickup_datetime", "VendorID", STAGE_YELLOW_SQL,
              f"SELECT * FROM ({TRIP_FACTS_SQL}) WHERE service_type = 'Yellow'"),
    _loss_sql("Fhv", "fhv_trips", "pickup_datetime", "dispatching_base_num", STAGE_FHV_SQL, FHV_TRIP_FACTS_SQL),
])

VEHICLE_SHIFTS_SQL = """
    WITH trips AS (
      SELECT row_number() OVER (ORDER BY pickup_datetime) AS n, greatest(pickup_datetime, dropoff_datetime) AS ended, *
      FROM (SELECT DISTINCT * FROM vehicle_trips WHERE VendorID IS NOT NULL)
    ), timed AS (
      SELECT *, max(ended) OVER (PARTITION BY VendorID, vehicle_id ORDER BY n
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM trips
    ), marked AS (
      SELECT *, busy_until IS NULL OR pickup_datetime > busy_until + INTERVAL 4 HOURS AS begins FROM timed
    ), numbered AS (
      SELECT *, count(*) FILTER (begins) OVER (PARTITION BY VendorID, vehicle_id ORDER BY n ROWS UNBOUNDED PRECEDING) AS shift
      FROM marked
    )
    SELECT VendorID, vehicle_id, min(pickup_datetime) AS shift_start, max(ended) AS shift_end, count(*) AS trips,
           sum(total_amount) AS revenue,
           CAST(sum(CASE WHEN begins THEN 0 ELSE greatest(0, date_sub('second', busy_until, pickup_datetime)) END) AS BIGINT) AS idle_seconds
    FROM numbered GROUP BY VendorID, vehicle_id, shift"""

DROPOFF_ZONE_DWELL_SQL = """
    WITH trips AS (SELECT DISTINCT * FROM vehicle_trips WHERE VendorID IS NOT NULL),
    following AS (
      SELECT *, lead(pickup_datetime) OVER (PARTITION BY VendorID, vehicle_id ORDER BY pickup_datetime) AS next_pickup
      FROM (SELECT DISTINCT VendorID, vehicle_id, pickup_datetime FROM trips)
    ), judged AS (
      SELECT t.*, next_pickup BETWEEN dropoff_datetime AND dropoff_datetime + INTERVAL 15 MINUTES
             AND EXISTS (SELECT 1 FROM trips s WHERE s.VendorID = t.VendorID AND s.vehicle_id = t.vehicle_id
                         AND s.pickup_datetime = f.next_pickup AND s.PULocationID = t.DOLocationID) AS rehired
      FROM trips t JOIN following f USING (VendorID, vehicle_id, pickup_datetime)
    )
    SELECT DOLocationID, CAST(date_trunc('month', dropoff_datetime) AS DATE) AS month, count(*) AS trips,
           count(*) FILTER (rehired) AS rehired_trips, count(*) FILTER (rehired) / count(*) AS rehired_share
    FROM judged GROUP BY ALL"""

# Counts the trips under way at every moment at which one begins, and at midnight.
PEAK_TRIPS_SQL = """
WITH trips AS (
    SELECT 'Yellow' AS service, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM (SELECT DISTINCT * FROM yellow_trips)
    UNION ALL SELECT 'Green', lpep_pickup_datetime, lpep_dropoff_datetime FROM (SELECT DISTINCT * FROM green_trips)
    UNION ALL SELECT 'Fhv', pickup_datetime, dropOff_datetime FROM (SELECT DISTINCT * FROM fhv_trips)
), timed AS (SELECT * FROM trips WHERE d > p AND d <= p + INTERVAL 24 HOURS),
moments AS (
    SELECT service, p AS moment FROM timed
    UNION SELECT service, date_trunc('day', d) FROM timed WHERE date_trunc('day', d) > p AND date_trunc('day', d) < d
), counted AS (
    SELECT m.service, m.moment, count(*) AS n FROM moments m JOIN timed t ON t.service = m.service AND t.p <= m.moment AND t.d > m.moment GROUP BY ALL
)
SELECT service, CAST(moment AS DATE) AS day, n AS peak_trips, moment AS peak_time FROM counted
QUALIFY row_number() OVER (PARTITION BY service, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""

# Runs of trips that follow each other within 5 minutes, over the whole of each route.
POOLABLE_TRIPS_SQL = """
WITH marked AS (
    SELECT *, CASE WHEN tpep_pickup_datetime <= lag(tpep_pickup_datetime) OVER w + INTERVAL 5 MINUTES THEN 0 ELSE 1 END AS begins
    FROM (SELECT DISTINCT * FROM yellow_trips) WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
), runs AS (
    SELECT PULocationID, DOLocationID, sum(begins) OVER (
        PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime, begins DESC ROWS UNBOUNDED PRECEDING) AS run FROM marked
), sized AS (SELECT PULocationID, DOLocationID, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs,
       sum(n // 2) / sum(n) AS saved_share
FROM sized GROUP BY ALL
"""

ORACLE_SQL = {
    "zone_dimension": ZONE_DIMENSION_SQL,
    "stage_green_trips": STAGE_GREEN_SQL,
    "stage_yellow_trips": STAGE_YELLOW_SQL,
    "stage_fhv_trips": STAGE_FHV_SQL,
    "trip_facts": TRIP_FACTS_SQL,
    "fhv_trip_facts": FHV_TRIP_FACTS_SQL,
    "monthly_zone_revenue": MONTHLY_ZONE_REVENUE_SQL,
    "quarterly_revenue_growth": QUARTERLY_REVENUE_GROWTH_SQL,
    "monthly_fare_percentiles": MONTHLY_FARE_PERCENTILES_SQL,
    "route_travel_time_p90": ROUTE_TRAVEL_TIME_P90_SQL,
    "service_month_count": SERVICE_MONTH_COUNT_SQL,
    "dispatched_count": DISPATCHED_COUNT_SQL,
    "distinct_counts_each": DISTINCT_COUNTS_EACH_SQL,
    "staging_tripid_checks": STAGING_TRIPID_CHECKS_SQL,
    "payment_type_accepted_check": PAYMENT_TYPE_ACCEPTED_CHECK_SQL,
    "raw_trip_key_check": RAW_TRIP_KEY_CHECK_SQL,
    "short_trip_count": SHORT_TRIP_COUNT_SQL,
    "longest_trip_day": LONGEST_TRIP_DAY_SQL,
    "zone_revenue_on_day": ZONE_REVENUE_ON_DAY_SQL,
    "max_tip_by_dropoff": MAX_TIP_BY_DROPOFF_SQL,
    "zero_fare_count": ZERO_FARE_COUNT_SQL,
    "trips_on_day": TRIPS_ON_DAY_SQL,
    "longest_trip_hours": LONGEST_TRIP_HOURS_SQL,
    "least_used_zones": LEAST_USED_ZONES_SQL,
    "top_revenue_zone": TOP_REVENUE_ZONE_SQL,
    "vendors_in_date_range": VENDORS_IN_DATE_RANGE_SQL,
    "partitioned_clustered_trips": PARTITIONED_CLUSTERED_TRIPS_SQL,
    "write_monthly_partitions": WRITE_MONTHLY_PARTITIONS_SQL,
    "monthly_service_report": MONTHLY_SERVICE_REPORT_SQL,
    "interval_table_checks": INTERVAL_TABLE_CHECKS_SQL,
    "raw_trip_anomalies": RAW_TRIP_ANOMALIES_SQL,
    "monthly_trip_volume": MONTHLY_TRIP_VOLUME_SQL,
    "fhv_monthly_base_trips": FHV_MONTHLY_BASE_TRIPS_SQL,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX_SQL,
    "tip_share_by_payment": TIP_SHARE_BY_PAYMENT_SQL,
    "zone_pickup_hours": ZONE_PICKUP_HOURS_SQL,
    "trip_fare_standing": TRIP_FARE_STANDING_SQL,
    "trip_loss_by_stage": TRIP_LOSS_BY_STAGE_SQL,
    "vehicle_shifts": VEHICLE_SHIFTS_SQL,
    "peak_trips_under_way": PEAK_TRIPS_SQL,
    "poolable_trips_by_route": POOLABLE_TRIPS_SQL,
    "dropoff_zone_dwell": DROPOFF_ZONE_DWELL_SQL,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLE_SQL)
