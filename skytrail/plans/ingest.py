"""Validated ingest: load the flight feed into a date-partitioned table and set invalid records aside.

A record is valid when its date parts form a real calendar date, carrier, origin
and destination are present, and CRSDepTime is an hhmm time from 0 to 2400. Each
invalid record goes to the quarantine once per occurrence, with the first check
it fails. Valid records are written once per distinct record (all 30 columns
equal), with ``flight_date``, partitioned by year and month.

Both outputs are written with overwrite semantics through Spark's commit
protocol, so running the job again over the same input, or after it stopped part
way, leaves the same table: nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail import schemas
from skytrail.functions.dates import calendar_date, is_clock_time

# Reasons, in the order the checks are applied.
REASONS = ("invalid_date", "missing_carrier", "missing_origin", "missing_dest", "invalid_crs_dep_time")

PARTITION_COLUMNS = ["Year", "Month"]


def rejection_reason() -> Column:
    """The first failed check of a flight record, or NULL when it is valid."""
    return (
        F.when(calendar_date().isNull(), F.lit(REASONS[0]))
        .when(F.col("UniqueCarrier").isNull(), F.lit(REASONS[1]))
        .when(F.col("Origin").isNull(), F.lit(REASONS[2]))
        .when(F.col("Dest").isNull(), F.lit(REASONS[3]))
        .when(~F.coalesce(is_clock_time("CRSDepTime", allow_2400=True), F.lit(False)), F.lit(REASONS[4]))
    )


def ingest_flights(records: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid distinct records to ``table_path`` and invalid ones, with a reason, to ``quarantine_path``."""
    checked = records.withColumn("reason", rejection_reason())
    (
        checked.where(F.col("reason").isNotNull())
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    valid = (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates()
        .withColumn("flight_date", calendar_date())
    )
    valid.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested flight table with its 31 columns in record order."""
    names = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS) + ["flight_date"]
    return spark.read.parquet(table_path).select(
        *[F.col(c).cast(t) for c, t in schemas.FLIGHT_RECORD_COLUMNS], F.col("flight_date")
    ).toDF(*names)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path)


VALID_DISTINCT_FLIGHTS_SQL = """
WITH c AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE AS flight_date
  FROM flights
)
SELECT DISTINCT * FROM c
WHERE flight_date IS NOT NULL AND UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
  AND CRSDepTime BETWEEN 0 AND 2400 AND CRSDepTime % 100 < 60
"""
