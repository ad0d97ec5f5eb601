"""Declared schemas of the raw inputs, in file order."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_D, _L, _S, _TS = DoubleType(), LongType(), StringType(), TimestampNTZType()

# Yellow trips as published: integer codes as 64-bit integers.
YELLOW = _schema(
    ("VendorID", _L), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L), ("trip_distance", _D), ("RatecodeID", _L), ("store_and_fwd_flag", _S),
    ("PULocationID", _L), ("DOLocationID", _L), ("payment_type", _L), ("fare_amount", _D),
    ("extra", _D), ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D),
    ("improvement_surcharge", _D), ("total_amount", _D), ("congestion_surcharge", _D), ("airport_fee", _D),
)

# Green trips after type repair: every integer code stored as double.
GREEN = _schema(
    ("VendorID", _D), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("RatecodeID", _D), ("PULocationID", _D), ("DOLocationID", _D),
    ("passenger_count", _D), ("trip_distance", _D), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _D), ("trip_type", _D), ("congestion_surcharge", _D),
)

# For-hire vehicle trips after type repair.
FHV = _schema(
    ("dispatching_base_num", _S), ("pickup_datetime", _TS), ("dropOff_datetime", _TS),
    ("PUlocationID", _D), ("DOlocationID", _D), ("SR_Flag", _D), ("Affiliated_base_number", _S),
)

# Trips with the vehicle that drove them.
VEHICLE_TRIPS = _schema(
    ("vehicle_id", _L), ("VendorID", _L), ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
    ("PULocationID", _L), ("DOLocationID", _L), ("trip_distance", _D), ("fare_amount", _D), ("total_amount", _D),
)

# The zone lookup seed.
ZONES = _schema(("LocationID", IntegerType()), ("Borough", _S), ("Zone", _S), ("service_zone", _S))

# A ride topic's messages as a stream source delivers them.
MESSAGES = _schema(
    ("msg_offset", _L), ("topic_partition", IntegerType()), ("produced_at", TimestampType()), ("value", _S),
)

# Fields of one ride message.  Times are text; they are parsed after decoding.
RIDE_EVENT = _schema(
    ("lpep_pickup_datetime", _S), ("lpep_dropoff_datetime", _S),
    ("PULocationID", IntegerType()), ("DOLocationID", IntegerType()),
    ("passenger_count", _D), ("trip_distance", _D), ("tip_amount", _D), ("total_amount", _D),
)

RAW = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}

# Pickup and dropoff column names per service.
PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime", "fhv": "dropOff_datetime"}
