"""Readers for the raw text forms of the inputs.

Every reader parses all fields as text first and converts them with ``try_cast``,
so a malformed number becomes NULL instead of failing the job or nulling the whole
record. Conversions stay inside the JVM and in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail import schemas


def _all_text(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name, _ in columns])


def _typed(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    out = []
    for name, dtype in columns:
        col = F.col(name)
        if not isinstance(dtype, T.StringType):
            col = col.try_cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


def read_flights_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The on-time feed as CSV: 29 columns bound by position, ``NA`` and empty fields NULL."""
    raw = spark.read.csv(
        path,
        schema=_all_text(schemas.FLIGHT_FEED_COLUMNS),
        header=header,
        nullValue="NA",
        enforceSchema=True,
        mode="PERMISSIVE",
    )
    return _typed(raw, schemas.FLIGHT_FEED_COLUMNS)


def read_lookup_csv(
    spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]], header: bool = True
) -> DataFrame:
    """A small lookup (carriers, airports, countries) as CSV; quoted fields keep their commas.

    With a header, the header names the columns, so they are bound by name (extra
    columns are ignored); without one, they are bound by position.
    """
    if header:
        raw = spark.read.csv(path, header=True, quote='"', escape='"', inferSchema=False)
        return _typed(raw, columns)
    raw = spark.read.csv(path, schema=_all_text(columns), header=False, quote='"', escape='"')
    return _typed(raw, columns)


def read_carriers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_lookup_csv(spark, path, schemas.CARRIER_COLUMNS)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_lookup_csv(spark, path, schemas.AIRPORT_COLUMNS)


def read_countries_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Country lookup of name, then code. ``NA`` (Namibia) is a value, never NULL."""
    return read_lookup_csv(spark, path, schemas.COUNTRY_COLUMNS, header=header)


def read_places_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The gazetteer as tab-separated text with 19 positional fields.

    There is no quote handling (a leading quote is part of the value); an empty
    field is NULL and the text ``NA`` stays a value.
    """
    raw = spark.read.csv(
        path,
        schema=_all_text(schemas.PLACE_COLUMNS),
        sep="\t",
        quote="",
        header=False,
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return _typed(raw, schemas.PLACE_COLUMNS)


def read_players_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headerless player export: 16 columns bound by position."""
    raw = spark.read.csv(
        path, schema=_all_text(schemas.PLAYER_COLUMNS), header=False, quote='"', escape='"'
    )
    return _typed(raw, schemas.PLAYER_COLUMNS)


def read_link_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """A follower dump as lines of text: ``line_no`` (unique, increasing within a file) and ``line``."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", null_value: str | None = None) -> None:
    """Write a DataFrame as text in the formats above (used for exports and round trips)."""
    writer = (
        df.write.mode("overwrite").option("header", header).option("sep", sep)
        # Keep values whole: the CSV writer trims white space at both ends unless told not to.
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
