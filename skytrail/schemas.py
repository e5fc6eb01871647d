"""Declared schemas of the inputs.

The flight feed and the player export are bound by position, so their column
order here is part of the format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of the on-time flight feed, in feed order.
FLIGHT_FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("CRSDepTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("CRSArrTime", T.IntegerType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.IntegerType()),
    ("CRSElapsedTime", T.IntegerType()),
    ("AirTime", T.IntegerType()),
    ("ArrDelay", T.IntegerType()),
    ("DepDelay", T.IntegerType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.IntegerType()),
    ("TaxiIn", T.IntegerType()),
    ("TaxiOut", T.IntegerType()),
    ("Cancelled", T.IntegerType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.IntegerType()),
    ("CarrierDelay", T.IntegerType()),
    ("WeatherDelay", T.IntegerType()),
    ("NASDelay", T.IntegerType()),
    ("SecurityDelay", T.IntegerType()),
    ("LateAircraftDelay", T.IntegerType()),
]

# A stored flight record: the feed columns plus the time the record reached the feed.
FLIGHT_RECORD_COLUMNS = FLIGHT_FEED_COLUMNS + [("ReportedAt", T.TimestampType())]

# Columns that identify one flight across repeated and corrected reports.
FLIGHT_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest"]

# The five delay-cause columns, in feed order.
DELAY_CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

CARRIER_COLUMNS = [("Code", T.StringType()), ("Description", T.StringType())]

AIRPORT_COLUMNS = [
    ("iata", T.StringType()),
    ("airport", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
]

COUNTRY_COLUMNS = [("name", T.StringType()), ("code", T.StringType())]

# The 19 gazetteer columns, in file order.
PLACE_COLUMNS = [
    ("geonameid", T.LongType()),
    ("name", T.StringType()),
    ("asciiname", T.StringType()),
    ("alternatenames", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("feature_class", T.StringType()),
    ("feature_code", T.StringType()),
    ("country_code", T.StringType()),
    ("cc2", T.StringType()),
    ("admin1_code", T.StringType()),
    ("admin2_code", T.StringType()),
    ("admin3_code", T.StringType()),
    ("admin4_code", T.StringType()),
    ("population", T.LongType()),
    ("elevation", T.IntegerType()),
    ("dem", T.IntegerType()),
    ("timezone", T.StringType()),
    ("modification_date", T.DateType()),
]

# The 16 columns of the player export, in export order.
PLAYER_COLUMNS = [
    ("cid", T.StringType()),
    ("cname", T.StringType()),
    ("email", T.StringType()),
    ("gender_str", T.StringType()),
    ("age", T.DoubleType()),
    ("address", T.StringType()),
    ("country", T.StringType()),
    ("register_date", T.LongType()),
    ("friend_count", T.DoubleType()),
    ("lifetime", T.DoubleType()),
    ("game1", T.DoubleType()),
    ("game2", T.DoubleType()),
    ("game3", T.DoubleType()),
    ("game4", T.DoubleType()),
    ("revenue", T.DoubleType()),
    ("paid_customer_str", T.StringType()),
]

AIRCRAFT_LEG_COLUMNS = (
    [("leg_id", T.LongType()), ("aircraft_id", T.LongType())]
    + [(name, T.IntegerType()) for name in ("Year", "Month", "DayofMonth")]
    + [("UniqueCarrier", T.StringType()), ("FlightNum", T.IntegerType())]
    + [("Origin", T.StringType()), ("Dest", T.StringType())]
    + [(name, T.IntegerType()) for name in ("CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay", "LateAircraftDelay", "Cancelled")]
)

LINK_LINE_COLUMNS = [("line_no", T.LongType()), ("line", T.StringType())]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType with the given (name, type) columns."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


def names_of(columns: list[tuple[str, T.DataType]]) -> list[str]:
    return [name for name, _ in columns]
