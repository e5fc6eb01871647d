"""Every report of each flight with the time until which it was the current one.

The history is a stored table by flight month that takes batches of reports in any order. All reports of a
flight lie in one month, so a merge works out the spans of the months that a batch touches anew, and a late
report with an earlier time shortens the span of the report before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail import schemas
from skytrail.plans import upsert

_NAMES = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)
_HISTORY = schemas.struct_of([*schemas.FLIGHT_RECORD_COLUMNS, ("valid_to", T.TimestampType())])


def report_spans(records: DataFrame) -> DataFrame:
    """Distinct flight records with ``valid_to``, the next later report time of the same flight.

    ``valid_to`` is null for a flight's latest reports. Records that share a report time but differ are all
    kept, with the same ``valid_to``. Records with a null in the flight's key are left out.
    """
    # Repeats of a record belong to one flight, so they are dropped where its reports are put in order.
    of_flights = records.select(*_NAMES).dropna(subset=schemas.FLIGHT_KEY).repartition(*schemas.FLIGHT_KEY)
    # Latest first, so that the frame of later reports only grows while a flight is read.
    later = (
        Window.partitionBy(*schemas.FLIGHT_KEY)
        .orderBy(F.unix_micros("ReportedAt").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return of_flights.distinct().withColumn("valid_to", F.min("ReportedAt").over(later))


def add_reports(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: str) -> None:
    """Add a batch of flight records to the history at ``table_path``, once."""
    upsert.merge_batch(spark, table_path, batch, batch_id, _HISTORY, report_spans)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """All reports with their 30 columns and ``valid_to``."""
    return upsert.read_merged(spark, table_path, _HISTORY)


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The reports that were current at a moment: one state of the feed as it was known then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("ReportedAt") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_to")


FLIGHT_REPORT_HISTORY_SQL = """
WITH reports AS (
  SELECT DISTINCT * FROM flights
  WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND UniqueCarrier IS NOT NULL
    AND FlightNum IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
)
SELECT *, min(ReportedAt) OVER (
  PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest ORDER BY ReportedAt
  RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING
) AS valid_to
FROM reports
"""
