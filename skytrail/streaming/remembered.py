"""Streams whose result depends on what earlier micro-batches held.

Each micro-batch gets the memory that the one before has left, and writes its results and a new memory into
folders named by its number. A batch that is replayed after a restart reads the same memory and replaces its own
folders, so nothing is lost or counted twice. The memory holds only what later records can still change.

* ``duty_step`` groups an aircraft's legs into duty periods that end when it stands for four hours.
* ``correction_step`` matches later reports of a flight with its first one, up to 60 days after the flight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrail import schemas
from skytrail.functions.dates import calendar_date, clock_time_of_minute
from skytrail.operators.aircraft import with_leg_minutes
from skytrail.workspace import child_names, path_exists, remove_own_folder

#: From a micro-batch and the memory before it to its results and the memory after it.
Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]

REST_MINUTES = 4 * 60
PERIOD = "aircraft_id long, start long, end long, legs long"
CORRECTION_DAYS = 60
_KEY_SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.FLIGHT_RECORD_COLUMNS if n in schemas.FLIGHT_KEY)
REPORTED = f"{_KEY_SCHEMA}, first_reported timestamp, last_reported timestamp"


def run_remembering(feed: DataFrame, step: Step, memory_schema: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Run a stream through ``step`` until all records that have arrived are worked in.

    Results lie under ``sink/results``, the memory after the last batch under ``sink/memory``.
    """
    spark, made = feed.sparkSession, []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        memory = read_memory(spark, sink, memory_schema, before=batch_id)
        results, after = step(batch, memory)
        results.write.mode("overwrite").parquet(f"{sink}/results/batch_id={batch_id}")
        after.write.mode("overwrite").parquet(f"{sink}/memory/{batch_id}")
        # A replay needs the memory before its batch; older ones are of no use any more.
        made.append(f"{sink}/memory/{batch_id}")
        for old in made[:-2]:
            remove_own_folder(spark, old)
        del made[:-2]

    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()


def read_memory(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """The memory after the last batch, or after the last one before a given batch."""
    numbers = [int(n) for n in child_names(spark, f"{sink}/memory") if before is None or int(n) < before]
    if not numbers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink}/memory/{max(numbers)}")


def read_results(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The results of all batches so far."""
    if not path_exists(spark, f"{sink}/results"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink}/results").drop("batch_id")


# ---------------------------------------------------------------------------
# Duty periods
# ---------------------------------------------------------------------------

def joined_periods(periods: DataFrame) -> DataFrame:
    """Join periods of an aircraft that start less than four hours after the latest end before them."""
    in_order = Window.partitionBy("aircraft_id").orderBy("start", "end")
    latest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") >= latest + REST_MINUTES, F.lit(True))
    return (
        periods.withColumn("begins", begins.cast("int"))
        .withColumn("number", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("aircraft_id", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("legs").alias("legs"))
        .drop("number")
    )


def duty_step(legs: DataFrame, open_periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closed periods, and those that a leg may still join.

    Legs arrive in order of scheduled departure, so a period is closed once the latest departure lies four
    hours or more after its end. A leg that comes later than that begins a period of its own. Cancelled legs,
    and those without an aircraft, a real date or valid times, are left out.
    """
    flown = with_leg_minutes(legs.where("Cancelled = 0 AND aircraft_id IS NOT NULL")).select(
        "aircraft_id", F.col("departure").cast("long").alias("start"), F.col("arrival").cast("long").alias("end"), F.lit(1).cast("long").alias("legs")
    )
    now = flown.agg(F.max("start")).first()[0]
    if now is None:
        return flown, open_periods
    periods = joined_periods(flown.unionByName(open_periods))
    closed = F.col("end") + REST_MINUTES <= now
    return periods.where(closed), periods.where(~closed)


def duty_periods(spark: SparkSession, sink: str) -> DataFrame:
    """All duty periods so far, each aircraft's last one included, with clock times of start and end."""
    periods = read_results(spark, sink, PERIOD).unionByName(read_memory(spark, sink, PERIOD))
    start, end = clock_time_of_minute(F.col("start")), clock_time_of_minute(F.col("end"))
    return periods.select("aircraft_id", start.alias("period_start"), end.alias("period_end"), "legs")


DUTY_PERIODS_SQL = """
WITH t AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d') AS day
  FROM aircraft_legs
  WHERE Cancelled = 0 AND aircraft_id IS NOT NULL AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
    AND CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60
), l AS (
  SELECT aircraft_id, day + to_minutes(CRSDepTime // 100 * 60 + CRSDepTime % 100) AS dep,
         day + to_minutes(CRSArrTime // 100 * 60 + CRSArrTime % 100 + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END) AS arr
  FROM t WHERE day IS NOT NULL
), b AS (
  SELECT *, coalesce(dep >= INTERVAL 4 HOUR + max(arr) OVER (PARTITION BY aircraft_id ORDER BY dep, arr
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM l
), p AS (
  SELECT *, count_if(begins) OVER (PARTITION BY aircraft_id ORDER BY dep, arr ROWS UNBOUNDED PRECEDING) AS number FROM b
)
SELECT aircraft_id, min(dep) AS period_start, max(arr) AS period_end, count(*) AS legs FROM p GROUP BY aircraft_id, number
"""


# ---------------------------------------------------------------------------
# Times from the first report to its corrections
# ---------------------------------------------------------------------------

CORRECTION = f"{_KEY_SCHEMA}, first_reported timestamp, corrected_at timestamp, hours double"


def correction_step(records: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Later reports of each flight with its first one, and the flights that may still be corrected.

    Records arrive in order of ReportedAt. Those with a null in the flight's key, an impossible date, or a
    report 60 days or more after the date began in UTC are left out; this bounds the memory too.
    """
    key = schemas.FLIGHT_KEY
    ends = (F.unix_date(calendar_date()) + CORRECTION_DAYS).cast("long") * 86_400
    reports = records.dropna(subset=[*key, "ReportedAt"]).where(F.unix_micros("ReportedAt") < ends * 1_000_000)
    reports = reports.select(*key, "ReportedAt").distinct()
    now = reports.agg(F.max(F.unix_seconds("ReportedAt"))).first()[0]
    # What is known counts as a report too, so that one pass finds the first of all.
    first = F.min(F.coalesce("first_reported", "ReportedAt")).over(Window.partitionBy(*key))
    last = F.max("last_reported").over(Window.partitionBy(*key))
    together = reports.unionByName(known, allowMissingColumns=True).select("*", first.alias("first"), last.alias("last"))
    new = together.where((F.col("ReportedAt") > F.col("first")) & (F.col("last").isNull() | (F.col("ReportedAt") > F.col("last"))))
    hours = (F.unix_micros("ReportedAt") - F.unix_micros("first")) / 3.6e9
    found = new.select(*key, F.col("first").alias("first_reported"), F.col("ReportedAt").alias("corrected_at"), hours.alias("hours"))
    latest = F.max(F.greatest("last_reported", "ReportedAt")).alias("last_reported")
    memory = together.groupBy(*key).agg(F.min("first").alias("first_reported"), latest)
    return found, memory.where(ends > F.lit(now)) if now is not None else memory


CORRECTION_TIMES_SQL = """
WITH r AS (
  SELECT DISTINCT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, ReportedAt FROM flights
  WHERE UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND ReportedAt < try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d') + INTERVAL 60 DAY
), f AS (
  SELECT *, min(ReportedAt) OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest) AS first FROM r
)
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, first AS first_reported, ReportedAt AS corrected_at,
       (epoch_us(ReportedAt) - epoch_us(first)) / 3.6e9 AS hours
FROM f WHERE ReportedAt > first
"""
