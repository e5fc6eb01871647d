"""Structured Streaming jobs over the flight feed.

The feed lands as Parquet files in a folder; the file source reads them in
arrival order (``maxFilesPerTrigger`` bounds a micro-batch). Each job keeps its
state in a checkpoint folder, so a restart resumes where it stopped:

* ``hourly_departures`` -- departures and mean departure delay per origin and
  scheduled hour. Event time is the scheduled departure; the watermark allows
  records to arrive up to ``lateness`` (60 days) after it, after which the
  window's state is dropped.
* ``carrier_cancellations`` -- running count of cancellations per carrier and
  reason code (state: one row per pair, bounded by the lookup sizes).
* ``run_first_reports`` -- the first report of each flight, passed on once into
  an append-only table that also serves as the job's memory of flights seen.

Aggregates run in update mode; every micro-batch writes its changed rows to its
own folder of a change log (``batch_id=N``), overwriting it when a batch is
replayed after a restart, so the log never holds a batch twice. The current
result is the latest change per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail import schemas
from skytrail.functions.dates import clock_time_of_utc, scheduled_departure
from skytrail.workspace import path_exists

DEFAULT_LATENESS = "60 days"


def flight_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the flight records (30 columns) from Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------

def hourly_departures(feed: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Scheduled departures and mean DepDelay per (Origin, hour of scheduled departure).

    Records with an impossible date, a CRSDepTime that is not a clock time or no
    origin are ignored.
    """
    timed = feed.select("Origin", "DepDelay", scheduled_departure().alias("departure")).where(
        F.col("departure").isNotNull() & F.col("Origin").isNotNull()
    )
    return (
        timed.withWatermark("departure", lateness)
        .groupBy("Origin", F.window("departure", "1 hour"))
        .agg(F.count(F.lit(1)).alias("departures"), F.avg("DepDelay").alias("mean_dep_delay"))
        .select("Origin", clock_time_of_utc(F.col("window.start")).alias("window_start"), "departures", "mean_dep_delay")
    )


HOURLY_DEPARTURES_SQL = """
WITH t AS (
  SELECT Origin, DepDelay,
         try_strptime(printf('%04d-%02d-%02d %02d:%02d', Year, Month, DayofMonth, CRSDepTime // 100,
                             CRSDepTime % 100), '%Y-%m-%d %H:%M') AS departure
  FROM flights
  WHERE Origin IS NOT NULL AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
)
SELECT Origin, date_trunc('hour', departure) AS window_start, count(*) AS departures,
       avg(DepDelay) AS mean_dep_delay
FROM t WHERE departure IS NOT NULL GROUP BY Origin, date_trunc('hour', departure)
"""


def carrier_cancellations(feed: DataFrame) -> DataFrame:
    """Running count of cancelled records per (UniqueCarrier, CancellationCode)."""
    return (
        feed.where(
            (F.col("Cancelled") == 1) & F.col("UniqueCarrier").isNotNull() & F.col("CancellationCode").isNotNull()
        )
        .groupBy("UniqueCarrier", "CancellationCode")
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )


CARRIER_CANCELLATIONS_SQL = """
SELECT UniqueCarrier, CancellationCode, count(*) AS cancellations FROM flights
WHERE Cancelled = 1 AND UniqueCarrier IS NOT NULL AND CancellationCode IS NOT NULL
GROUP BY UniqueCarrier, CancellationCode
"""


def run_update_stream(result: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Run an aggregating stream in update mode into a change log under ``sink``.

    Each micro-batch overwrites ``sink/batch_id=N``; a batch replayed after a
    restart therefore replaces its own rows instead of adding to them.
    """

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_changes(spark: SparkSession, sink: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current value per key in a change log: the row of the highest batch."""
    log = spark.read.parquet(sink)
    values = [c for c in columns if c not in keys]
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in values])


# ---------------------------------------------------------------------------
# First report of each flight
# ---------------------------------------------------------------------------

_RECORD_NAMES = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)
_SINK_PARTITIONS = ["Year", "Month", "batch_id"]
#: Files in which a micro-batch stores the first reports of one flight month, at most.
FILES_PER_MONTH = 8


def earliest_per_flight(records: DataFrame) -> DataFrame:
    """Per flight key, the record with the smallest ReportedAt (ties broken by the other columns).

    ``min`` over a struct led by ReportedAt combines map-side before the shuffle.
    """
    values = [c for c in _RECORD_NAMES if c not in schemas.FLIGHT_KEY and c != "ReportedAt"]
    best = F.min(F.struct(F.col("ReportedAt"), *[F.col(c) for c in values])).alias("best")
    return (
        records.dropna(subset=schemas.FLIGHT_KEY)
        .groupBy(*schemas.FLIGHT_KEY)
        .agg(best)
        .select(*[F.col(c) if c in schemas.FLIGHT_KEY else F.col(f"best.{c}").alias(c) for c in _RECORD_NAMES])
    )


def _month_number(year, month):
    return year * 12 + month


def _read_sink(spark: SparkSession, sink: str) -> DataFrame:
    # The declared schema also reads a folder in which a stopped write has left no file yet.
    return spark.read.schema(schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS).add("batch_id", "long")).parquet(sink)


def first_reports_batch(spark: SparkSession, batch: DataFrame, batch_id: int, sink: str) -> None:
    """Append the flights of one micro-batch that no earlier batch has passed on.

    The sink itself is the state: it is partitioned by flight month and batch, so
    the check against earlier output reads only the months this batch's flights
    fall in (a batch's flights span at most the lateness window). A replayed batch
    overwrites its own partitions and compares only with earlier batches, so it
    writes the same rows again instead of adding them.
    """
    month = _month_number(F.col("Year"), F.col("Month"))
    span = batch.dropna(subset=schemas.FLIGHT_KEY).agg(F.min(month).alias("lo"), F.max(month).alias("hi")).first()
    if span is None or span["lo"] is None:
        return
    new = earliest_per_flight(batch)
    if path_exists(spark, sink):
        seen = (
            _read_sink(spark, sink)
            .where(month.between(span["lo"], span["hi"]) & (F.col("batch_id") < F.lit(batch_id)))
            .select(*schemas.FLIGHT_KEY)
        )
        new = new.join(seen, schemas.FLIGHT_KEY, "left_anti")
    # Otherwise every task would leave a small file in every month.
    part = F.pmod(F.xxhash64(*schemas.FLIGHT_KEY), F.lit(FILES_PER_MONTH))
    (
        new.repartition("Year", "Month", part)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_SINK_PARTITIONS)
        .parquet(sink)
    )


def run_first_reports(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Pass on the first report of each flight from a stream of flight records into ``sink``.

    Within a micro-batch the record with the smallest ReportedAt wins; across
    batches the first batch to hold the flight wins, which is the earliest report
    because the feed arrives in report order. Flights with a NULL key field are
    dropped.
    """
    spark = feed.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first_reports_batch(spark, batch, batch_id, sink)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_first_reports(spark: SparkSession, sink: str) -> DataFrame:
    """The first reports passed on so far, 30 columns in record order."""
    return _read_sink(spark, sink).select(*schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS))



