"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table. Column pruning and filters reach the scan lazily."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared types (a no-op when they match)."""
    current = dict(df.dtypes)
    out = []
    for name, dtype in columns:
        col = F.col(name)
        if current.get(name) != dtype.simpleString():
            col = col.cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


def flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """All flight records: the 29 feed columns plus ReportedAt."""
    return conform(read_table(spark, folder, "flights"), schemas.FLIGHT_RECORD_COLUMNS)


def flight_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The 29 feed columns of every flight record, in feed order."""
    return conform(read_table(spark, folder, "flights"), schemas.FLIGHT_FEED_COLUMNS)


def carriers(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "carriers"), schemas.CARRIER_COLUMNS)


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "airports"), schemas.AIRPORT_COLUMNS)


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "countries"), schemas.COUNTRY_COLUMNS)


def places(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "places"), schemas.PLACE_COLUMNS)


def players(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "players"), schemas.PLAYER_COLUMNS)


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "link_lines"), schemas.LINK_LINE_COLUMNS)


def aircraft_legs(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "aircraft_legs"), schemas.AIRCRAFT_LEG_COLUMNS)
