"""A daily punctuality table per origin airport that follows corrections.

Two stored tables work together. One holds the current values of each flight, by month. The other holds the
daily figures, a folder per day. A batch first updates its flights; the days that it touches are then summed
anew from the flights, which takes back what an earlier report had added. Other days are neither read nor
written. A batch counts as done only after both steps, so that a stopped job repeats what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail import schemas
from skytrail.functions.dates import calendar_date
from skytrail.plans import upsert
from skytrail.workspace import path_exists

LATE_MINUTES = 15
_VALUES = ["ReportedAt", "Cancelled", "ArrDelay"]
_CURRENT = schemas.struct_of([(n, t) for n, t in schemas.FLIGHT_RECORD_COLUMNS if n in {*schemas.FLIGHT_KEY, *_VALUES}])
_COUNTS = ["flights", "cancelled", "arrived", "on_time", "arr_delay_minutes"]
_DAILY = schemas.struct_of([("Origin", T.StringType()), ("flight_date", T.DateType()), *((c, T.LongType()) for c in _COUNTS)])


def current_values(records: DataFrame) -> DataFrame:
    """Per flight, the values of its latest report; among several the larger Cancelled, then ArrDelay.

    Records with a null in the flight's key or an impossible date are left out.
    """
    known = records.dropna(subset=schemas.FLIGHT_KEY).where(calendar_date().isNotNull())
    best = known.groupBy(*schemas.FLIGHT_KEY).agg(F.max(F.struct(*_VALUES)).alias("best"))
    return best.select("*", "best.*").select(*_CURRENT.names)


def daily_punctuality(current: DataFrame) -> DataFrame:
    """Flights, cancellations, arrivals, arrivals on time and minutes of delay per airport and day."""
    return current.groupBy("Origin", calendar_date().alias("flight_date")).agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count("ArrDelay").alias("arrived"),
        F.count_if(F.col("ArrDelay") < LATE_MINUTES).alias("on_time"),
        F.coalesce(F.sum("ArrDelay"), F.lit(0)).cast("long").alias("arr_delay_minutes"),
    )


def apply_reports(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: str) -> None:
    """Bring the tables under ``table_path`` up to date with one batch of flight records, once."""
    done = f"{table_path}/applied/{batch_id}"
    if path_exists(spark, done):
        return
    flights = f"{table_path}/flights"
    upsert.merge_batch(spark, flights, batch.select(*_CURRENT.names), batch_id, _CURRENT, current_values)
    days = batch.select("Year", "Month", "DayofMonth").where(calendar_date().isNotNull()).distinct()
    current = upsert.in_months(upsert.read_merged(spark, flights, _CURRENT), upsert.months_of(days))
    (
        daily_punctuality(current.join(days, ["Year", "Month", "DayofMonth"], "left_semi"))
        .repartition("flight_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("flight_date")
        .parquet(f"{table_path}/days")
    )
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite").parquet(done)


def read_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily figures: one row per airport and day with at least one flight."""
    days = f"{table_path}/days"
    if not path_exists(spark, days):
        return spark.createDataFrame([], _DAILY)
    return spark.read.schema(_DAILY).parquet(days).select(*_DAILY.names)


DAILY_PUNCTUALITY_SQL = """
WITH current AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE AS flight_date
  FROM flights
  WHERE UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest
    ORDER BY ReportedAt DESC, Cancelled DESC, ArrDelay DESC NULLS LAST
  ) = 1
)
SELECT Origin, flight_date, count(*) AS flights, count_if(Cancelled = 1) AS cancelled, count(ArrDelay) AS arrived,
       count(*) FILTER (ArrDelay < 15) AS on_time, coalesce(sum(ArrDelay), 0)::BIGINT AS arr_delay_minutes
FROM current WHERE flight_date IS NOT NULL GROUP BY ALL
"""
