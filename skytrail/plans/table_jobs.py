"""Jobs that maintain flight tables under the shared checkpoint root."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.plans import aircraft_sketches, history, ingest, punctuality, upsert
from skytrail.sources import tables
from skytrail.workspace import child_names, job_folder

#: Function of (session, table folder, batch, batch id) that merges a batch once.
MergeBatch = Callable[[SparkSession, str, DataFrame, str], None]


def feed_id(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def flights_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the folder's flight feed; the output folder is fixed per input, so reruns overwrite it."""
    base = job_folder(spark, "flights_ingest", feed_id(data_dir))
    ingest.ingest_flights(tables.flight_records(spark, data_dir), f"{base}/table", f"{base}/quarantine")
    return ingest.read_ingested(spark, f"{base}/table")


def hash_sum(records: DataFrame) -> Column:
    """A sum over all records that changes with any value of theirs, in whatever order they come."""
    # Hashes skip nulls, so the places of nulls are hashed too. The sum has room for any number of rows.
    row_hash = F.xxhash64(*records.columns, F.array(*[F.col(c).isNull() for c in records.columns]))
    return F.sum(row_hash.cast("decimal(38,0)"))


def merge_yearly(
    spark: SparkSession, records: DataFrame, year: Column, base: str, merge: MergeBatch, time: str | None = None
) -> str:
    """Merge records into a table under ``base``, a year per batch in order; returns the table's folder.

    Records without a year come first. A batch is named by its year and by the number and hashes of its
    records. Batches merged by an earlier call are left out, so a feed that has grown costs only its new
    batches, and a stopped job goes on with the first unfinished one. If records of a merged batch have
    changed, what it has left in the table is no longer right, and a new table takes its place.

    ``time`` names the timestamp column that ``year`` comes from. A batch then skips the parts of the stored
    records that lie outside its first and last time, so a feed kept in order of time isn't read again per year.
    """
    year = F.coalesce(year, F.lit(0))
    span = [F.min(F.unix_micros(time)).alias("first"), F.max(F.unix_micros(time)).alias("last")] if time else []
    batches = (
        records.groupBy(year.alias("year"))
        .agg(F.count("*").alias("n"), hash_sum(records).alias("hashes"), *span)
        .orderBy("year")
        .collect()
    )
    names = {b.year: f"{b.year}-{b.n}-{b.hashes}" for b in batches}
    generation = max([int(n) for n in child_names(spark, base)], default=0)
    if not set(child_names(spark, f"{base}/{generation}/started")) <= set(names.values()):
        generation += 1
    folder = f"{base}/{generation}"
    for b in batches:
        name, batch = names[b.year], records.where(year == b.year)
        # The batch of year 0 also holds the records without a time, which no span covers.
        if time and b.year != 0:
            batch = batch.where(F.col(time).between(F.timestamp_micros(F.lit(b.first)), F.timestamp_micros(F.lit(b.last))))
        spark.createDataFrame([(name,)], "batch_id string").write.mode("overwrite").parquet(f"{folder}/started/{name}")
        merge(spark, f"{folder}/table", batch, name)
    return f"{folder}/table"


def merge_feed(spark: SparkSession, data_dir: str, job: str, merge: MergeBatch) -> str:
    """Merge the folder's flight feed into the job's table, a year of report times per batch."""
    base = job_folder(spark, job, feed_id(data_dir))
    return merge_yearly(spark, tables.flight_records(spark, data_dir), F.year("ReportedAt"), base, merge, "ReportedAt")


def flights_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per flight, from the feed's reports and corrections."""
    return upsert.read_flight_table(spark, merge_feed(spark, data_dir, "flights_upsert", upsert.merge_flight_batch))


def flight_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of each flight with the time until which it was the current one."""
    return history.read_history(spark, merge_feed(spark, data_dir, "flight_history", history.add_reports))


def daily_punctuality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and delays per origin airport and day, corrections included."""
    return punctuality.read_daily(spark, merge_feed(spark, data_dir, "daily_punctuality", punctuality.apply_reports))


def active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, about how many different aircraft flew in the 28 days up to it."""
    return aircraft_sketches.active_aircraft(spark, merge_feed(spark, data_dir, "aircraft_sketches", aircraft_sketches.add_aircraft))
