"""Tables by flight month that take batches of reports in any order.

``merge_batch`` combines a batch with what the table holds of its months, by a function that gives the
same result for any order and any repetition of the batches. Merging with ``latest_per_flight`` keeps one
current record per flight (date, carrier, flight number and route): a late batch with older reports never
replaces newer ones. ``plans.history`` keeps all reports with their spans by the same means.

The table is Parquet partitioned by Year and Month. A merge reads and rewrites only the
months the batch touches: it combines them with the batch, writes the merged months to a
new staging folder, replaces those months in the table, and then writes a marker for the
batch. A stop at any point loses nothing: as long as a batch has no marker, its staged
months are combined into every later merge, so they come back even if the table's own
files were being replaced, and newer reports from other batches still win.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrail import schemas
from skytrail.operators.flights import latest_report_per_flight
from skytrail.workspace import child_names, path_exists, remove_own_folder

PARTITION_COLUMNS = ["Year", "Month"]
_RECORD = schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS)
_RECORD_NAMES = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)


def latest_per_flight(records: DataFrame) -> DataFrame:
    """Per flight key, the record with the latest ReportedAt (see ``latest_report_per_flight``)."""
    return latest_report_per_flight(records)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The declared schema also reads a folder in which a stopped write has left no file yet.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_merged(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """What the table at ``table_path`` holds now; no rows if nothing was merged yet."""
    data = f"{table_path}/data"
    return _read(spark, data, schema) if path_exists(spark, data) else spark.createDataFrame([], schema)


def read_flight_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current flight table, 30 columns in record order."""
    return read_merged(spark, table_path, _RECORD)


def _unfinished(spark: SparkSession, table_path: str) -> list[str]:
    """Complete staging folders of batches that have no marker."""
    finished = set(child_names(spark, f"{table_path}/_merged"))
    folders = [
        f"{table_path}/_staging/{batch}/{run}"
        for batch in child_names(spark, f"{table_path}/_staging")
        if batch not in finished
        for run in child_names(spark, f"{table_path}/_staging/{batch}")
    ]
    return [f for f in folders if path_exists(spark, f"{f}/_SUCCESS")]


def _write_months(records: DataFrame, path: str, replace: str) -> None:
    """``static`` writes a whole folder and marks it complete, ``dynamic`` only replaces its months."""
    # What replaces months comes from a staging folder, whose files hold a month each already.
    (
        (records.hint("rebalance", *PARTITION_COLUMNS) if replace == "static" else records)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def months_of(records: DataFrame) -> list[int]:
    """The calendar months (Year * 12 + Month) of some records: a few values."""
    months = records.select((F.col("Year") * 12 + F.col("Month")).alias("month")).where("month is not null")
    return [r.month for r in months.distinct().collect()]


def in_months(records: DataFrame, months: list[int]) -> DataFrame:
    """Records of some months (Year * 12 + Month); on a stored table only those folders are read."""
    return records.where((F.col("Year") * 12 + F.col("Month")).isin(months))


def merge_batch(
    spark: SparkSession, table_path: str, batch: DataFrame, batch_id: str,
    schema: T.StructType, merged: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge one batch into the table at ``table_path``, once.

    ``merged`` turns rows of the table and of batches, repeats included, into the rows that the table
    should hold for them. Its result must only depend on other rows of the same month.
    """
    done = f"{table_path}/_merged/{batch_id}"
    if path_exists(spark, done):
        return
    incoming = batch
    for folder in _unfinished(spark, table_path):
        incoming = incoming.unionByName(_read(spark, folder, schema), allowMissingColumns=True)
    current = read_merged(spark, table_path, schema)
    if path_exists(spark, f"{table_path}/data"):  # a new table has no months to look for
        current = in_months(current, months_of(incoming))
    staging = f"{table_path}/_staging/{batch_id}/{uuid.uuid4().hex}"
    _write_months(merged(current.unionByName(incoming, allowMissingColumns=True)), staging, "static")
    _write_months(_read(spark, staging, schema), f"{table_path}/data", "dynamic")
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite").parquet(done)
    remove_own_folder(spark, staging)


def merge_flight_batch(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of flight records into the table of current records at ``table_path``."""
    merge_batch(spark, table_path, batch.select(*_RECORD_NAMES), batch_id, _RECORD, latest_per_flight)


def _tie_break(direction: str) -> str:
    # The struct comparison used above: ReportedAt, then the other columns in record
    # order, NULL lowest.
    nulls = "NULLS LAST" if direction == "DESC" else "NULLS FIRST"
    rest = [c for c in _RECORD_NAMES if c not in schemas.FLIGHT_KEY and c != "ReportedAt"]
    return ", ".join([f"ReportedAt {direction}"] + [f"{c} {direction} {nulls}" for c in rest])


LATEST_REPORT_PER_FLIGHT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest
                               ORDER BY {order}) AS rn
  FROM flights
  WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND UniqueCarrier IS NOT NULL
    AND FlightNum IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
) WHERE rn = 1
""".format(order=_tie_break("DESC"))

EARLIEST_REPORT_PER_FLIGHT_SQL = LATEST_REPORT_PER_FLIGHT_SQL.replace(_tie_break("DESC"), _tie_break("ASC"))
