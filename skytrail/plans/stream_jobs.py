"""Streaming jobs over the tables of a data folder.

The records land as files in the order in which they came, a year at a time, and a stream works in each year
before the next one lands. Landed files, checkpoints and results have fixed folders per data folder under the
shared checkpoint root: a stopped job resumes, and a later call only works in what is new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skytrail import schemas
from skytrail.plans.table_jobs import MergeBatch, feed_id, merge_feed, merge_yearly
from skytrail.sources import tables
from skytrail.streaming import flight_streams as fs
from skytrail.streaming import remembered
from skytrail.workspace import job_folder, path_exists


#: Starts a stream over landed files; gets the stream and the job's folder.
Start = Callable[[DataFrame, str], StreamingQuery]


def _landing(schema: T.StructType, start: Start) -> MergeBatch:
    """Lands a batch as files, once, and lets the stream work in all that has landed."""

    def land(spark: SparkSession, folder: str, batch: DataFrame, batch_id: str) -> None:
        path = f"{folder}/{batch_id}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            batch.write.mode("overwrite").parquet(path)
        start(spark.readStream.schema(schema).parquet(f"{folder}/*"), folder.removesuffix("/table")).awaitTermination()

    return land


def _stream_flights(spark: SparkSession, data_dir: str, job: str, start: Start) -> str:
    """Run a stream over the flight feed in order of ReportedAt; returns the job's folder for the feed."""
    landing = _landing(schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS), start)
    return merge_feed(spark, data_dir, job, landing).removesuffix("/table")


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean departure delay per origin and scheduled hour, from the feed as a stream."""

    def start(feed: DataFrame, base: str) -> StreamingQuery:
        return fs.run_update_stream(fs.hourly_departures(feed), f"{base}/changes", f"{base}/checkpoint")

    base = _stream_flights(spark, data_dir, "stream_hourly_departures", start)
    return fs.latest_changes(
        spark, f"{base}/changes", ["Origin", "window_start"],
        ["Origin", "window_start", "departures", "mean_dep_delay"],
    )


def stream_carrier_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cancellations per carrier and reason code, from the feed as a stream."""

    def start(feed: DataFrame, base: str) -> StreamingQuery:
        return fs.run_update_stream(fs.carrier_cancellations(feed), f"{base}/changes", f"{base}/checkpoint")

    base = _stream_flights(spark, data_dir, "stream_carrier_cancellations", start)
    return fs.latest_changes(
        spark, f"{base}/changes", ["UniqueCarrier", "CancellationCode"],
        ["UniqueCarrier", "CancellationCode", "cancellations"],
    )


def stream_flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first report of each flight, passed on once, from the feed as a stream."""

    def start(feed: DataFrame, base: str) -> StreamingQuery:
        return fs.run_first_reports(feed, f"{base}/first_reports", f"{base}/checkpoint")

    return fs.read_first_reports(spark, _stream_flights(spark, data_dir, "stream_flight_dedup", start) + "/first_reports")


def stream_correction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its first report each later report of a flight came, from the feed as a stream."""

    def start(feed: DataFrame, base: str) -> StreamingQuery:
        return remembered.run_remembering(feed, remembered.correction_step, remembered.REPORTED, f"{base}/corrections", f"{base}/checkpoint")

    base = _stream_flights(spark, data_dir, "stream_correction_times", start)
    return remembered.read_results(spark, f"{base}/corrections", remembered.CORRECTION)


def stream_duty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duty periods of every aircraft, from its legs as a stream in order of scheduled departure."""

    def start(feed: DataFrame, base: str) -> StreamingQuery:
        return remembered.run_remembering(feed, remembered.duty_step, remembered.PERIOD, f"{base}/periods", f"{base}/checkpoint")

    landing = _landing(schemas.struct_of(schemas.AIRCRAFT_LEG_COLUMNS), start)
    base = job_folder(spark, "stream_duty_periods", feed_id(data_dir))
    folder = merge_yearly(spark, tables.aircraft_legs(spark, data_dir), F.col("Year"), base, landing)
    return remembered.duty_periods(spark, f"{folder.removesuffix('/table')}/periods")
