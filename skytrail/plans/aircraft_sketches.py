"""About how many different aircraft flew in any range of days, from a stored table of daily sketches.

A sketch takes a few kilobytes whatever the number of flights, and sketches of several days can be merged
without counting an aircraft twice. Every batch of records adds its own daily sketches. Repeated and late
records change nothing but the days they belong to, so batches can come in any order.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.functions.dates import calendar_date

#: 2 ** 14 registers: a standard error of about 0.8 %, in at most 16 KB a day.
SKETCH_BITS = 14


def add_aircraft(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: str) -> None:
    """Add the aircraft of a batch of flight records; a batch that comes again replaces itself.

    Cancelled flights, and records without a tail number or a real date, are left out.
    """
    flown = batch.where((F.col("Cancelled") == 0) & F.col("TailNum").isNotNull())
    daily = (
        flown.select(calendar_date().alias("flight_date"), "TailNum").where("flight_date IS NOT NULL")
        .groupBy("flight_date")
        .agg(F.hll_sketch_agg("TailNum", F.lit(SKETCH_BITS)).alias("aircraft"))
    )
    daily.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def _sketches(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema("flight_date date, aircraft binary").parquet(table_path)


def aircraft_between(spark: SparkSession, table_path: str, first: datetime.date, last: datetime.date) -> int:
    """About how many different aircraft flew from the first to the last day, both included."""
    days = _sketches(spark, table_path).where(F.col("flight_date").between(first, last))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("aircraft"))).first()[0] or 0


def active_aircraft(spark: SparkSession, table_path: str, days: int = 28) -> DataFrame:
    """For every day with a flight, about how many different aircraft flew in the ``days`` up to it."""
    sketches = _sketches(spark, table_path)
    daily = sketches.groupBy("flight_date").agg(F.hll_union_agg("aircraft").alias("aircraft"))
    until = F.explode(F.sequence("flight_date", F.date_add("flight_date", days - 1))).alias("until")
    return (
        daily.select(until, "aircraft")
        .join(sketches.select(F.col("flight_date").alias("until")).distinct(), "until", "left_semi")
        .groupBy(F.col("until").alias("flight_date"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("approx_aircraft"))
    )
