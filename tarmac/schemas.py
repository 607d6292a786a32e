"""Declared schemas of the flight and feed datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 columns of a flight record, in file order, with their types.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"), ("month", "int"), ("day", "int"), ("day_of_week", "int"),
    ("airline", "string"), ("flight_number", "int"), ("tail_number", "string"),
    ("origin_airport", "string"), ("destination_airport", "string"),
    ("scheduled_departure", "int"), ("departure_time", "int"), ("departure_delay", "int"),
    ("taxi_out", "int"), ("wheels_off", "int"), ("scheduled_time", "int"),
    ("elapsed_time", "int"), ("air_time", "int"), ("distance", "int"), ("wheels_on", "int"),
    ("taxi_in", "int"), ("scheduled_arrival", "int"), ("arrival_time", "int"),
    ("arrival_delay", "int"), ("diverted", "int"), ("cancelled", "int"),
    ("cancellation_reason", "string"), ("air_system_delay", "int"), ("security_delay", "int"),
    ("airline_delay", "int"), ("late_aircraft_delay", "int"), ("weather_delay", "int"),
]

FLIGHT_COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]

_TYPES = {"int": T.IntegerType(), "string": T.StringType()}
FLIGHTS_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in FLIGHT_COLUMNS])

AIRLINE_COLUMNS = [("iata_code", "string"), ("airline", "string")]

# Raw message as a topic source delivers it.
FEED_DDL = ("topic string, partition int, offset bigint, timestamp timestamp, "
            "frame string, value binary")
FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("frame", T.StringType()), T.StructField("value", T.BinaryType()),
])
