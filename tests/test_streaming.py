"""Streaming jobs: several arrival files, late records, restarts and exact final results."""

import datetime
import functools
import os
from pathlib import Path

from pyspark.sql import functions as F

from skytrail import schemas
from skytrail.plans import stream_jobs
from skytrail.streaming import flight_streams as fs
from skytrail.streaming import remembered
from test_aircraft import leg, legs_df

RECORD = schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS)
NAMES = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)


def rec(day, hhmm, reported, **kw):
    base = {"Year": 2021, "Month": 3, "DayofMonth": day, "UniqueCarrier": "AA", "FlightNum": 1, "Origin": "X",
            "Dest": "Y", "CRSDepTime": hhmm, "DepDelay": 10, "Cancelled": 0, "Diverted": 0, "ReportedAt": reported}
    base.update(kw)
    return tuple(base.get(n) for n in NAMES)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(os.path.join(folder, name))


def landed_batches(spark, folder):
    t = datetime.datetime(2021, 3, 1)
    land(spark, folder, "a", [rec(1, 900, t), rec(1, 930, t, FlightNum=2, DepDelay=20), rec(1, 2500, t, FlightNum=3)])
    # Arrives 40 days after its flight, after later flights; also a resent copy and a correction.
    land(spark, folder, "b", [rec(20, 900, t + datetime.timedelta(days=19), Month=4, Cancelled=1, CancellationCode="B")])
    land(spark, folder, "c", [rec(1, 915, t + datetime.timedelta(days=40), FlightNum=4, DepDelay=None),
                             rec(1, 900, t + datetime.timedelta(days=41), ArrDelay=99),
                             rec(1, 900, t + datetime.timedelta(days=41), Cancelled=1, CancellationCode="B", FlightNum=9)])


def test_hourly_departures_accepts_late_records_and_restarts(spark, scratch):
    landed_batches(spark, scratch + "/feed")
    feed = fs.flight_feed_stream(spark, scratch + "/feed/*", max_files_per_trigger=1)
    q = fs.run_update_stream(fs.hourly_departures(feed), scratch + "/changes", scratch + "/ck")
    q.awaitTermination()
    # A restart with nothing new changes nothing.
    fs.run_update_stream(fs.hourly_departures(feed), scratch + "/changes", scratch + "/ck").awaitTermination()
    got = fs.latest_changes(spark, scratch + "/changes", ["Origin", "window_start"],
                            ["Origin", "window_start", "departures", "mean_dep_delay"])
    rows = {(r.window_start, r.departures, r.mean_dep_delay) for r in got.collect()}
    assert rows == {
        (datetime.datetime(2021, 3, 1, 9, 0), 5, 12.5),
        (datetime.datetime(2021, 4, 20, 9, 0), 1, 10.0),
    }


def test_first_reports_pass_each_flight_once(spark, scratch):
    landed_batches(spark, scratch + "/feed")
    feed = fs.flight_feed_stream(spark, scratch + "/feed/*", max_files_per_trigger=1)
    fs.run_first_reports(feed, scratch + "/out", scratch + "/ck").awaitTermination()
    fs.run_first_reports(feed, scratch + "/out", scratch + "/ck").awaitTermination()
    got = fs.read_first_reports(spark, scratch + "/out")
    keys = [(r.FlightNum, r.Month) for r in got.collect()]
    assert sorted(keys) == [(1, 3), (1, 4), (2, 3), (3, 3), (4, 3), (9, 3)]
    assert got.where((F.col("FlightNum") == 1) & (F.col("Month") == 3)).first().ArrDelay is None


def test_carrier_cancellations(spark, scratch):
    landed_batches(spark, scratch + "/feed")
    feed = fs.flight_feed_stream(spark, scratch + "/feed/*", max_files_per_trigger=1)
    fs.run_update_stream(fs.carrier_cancellations(feed), scratch + "/changes", scratch + "/ck").awaitTermination()
    got = fs.latest_changes(spark, scratch + "/changes", ["UniqueCarrier", "CancellationCode"],
                            ["UniqueCarrier", "CancellationCode", "cancellations"])
    assert [tuple(r) for r in got.collect()] == [("AA", "B", 2)]


def test_resume_after_new_files_arrive(spark, scratch):
    t = datetime.datetime(2021, 3, 1)
    feed_dir = scratch + "/feed"
    land(spark, feed_dir, "a", [rec(1, 900, t), rec(1, 930, t, FlightNum=2, DepDelay=20)])
    feed = fs.flight_feed_stream(spark, feed_dir + "/*", max_files_per_trigger=1)
    fs.run_update_stream(fs.hourly_departures(feed), scratch + "/hourly", scratch + "/ck_h").awaitTermination()
    fs.run_first_reports(feed, scratch + "/first", scratch + "/ck_f").awaitTermination()
    # Later arrivals: a resent copy of flight 1, a correction of flight 2 and a new flight.
    land(spark, feed_dir, "b", [rec(1, 900, t + datetime.timedelta(days=1)),
                               rec(1, 930, t + datetime.timedelta(days=2), FlightNum=2, DepDelay=30),
                               rec(2, 1000, t + datetime.timedelta(days=2), FlightNum=3, DepDelay=0)])
    fs.run_update_stream(fs.hourly_departures(feed), scratch + "/hourly", scratch + "/ck_h").awaitTermination()
    fs.run_first_reports(feed, scratch + "/first", scratch + "/ck_f").awaitTermination()
    hourly = fs.latest_changes(spark, scratch + "/hourly", ["Origin", "window_start"],
                               ["Origin", "window_start", "departures", "mean_dep_delay"])
    assert {(r.window_start, r.departures, r.mean_dep_delay) for r in hourly.collect()} == {
        (datetime.datetime(2021, 3, 1, 9, 0), 4, 17.5),
        (datetime.datetime(2021, 3, 2, 10, 0), 1, 0.0),
    }
    first = fs.read_first_reports(spark, scratch + "/first")
    assert sorted((r.FlightNum, r.DepDelay) for r in first.collect()) == [(1, 10), (2, 20), (3, 0)]


def stream_batches(spark, folder, schema, batches, step, memory, sink):
    """Land each batch before the stream starts anew, as after a restart."""
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{folder}/{n}")
        feed = spark.readStream.schema(schema).parquet(f"{folder}/*")
        remembered.run_remembering(feed, step, memory, sink, f"{sink}_ck").awaitTermination()


def test_duty_periods_go_on_over_batches(spark, scratch):
    legs = [leg("A", "B", 800, 1000), leg("B", "C", 1100, 1300), leg("C", "D", 1700, 1800), leg("D", "E", 2130, 100),
            leg(None, "F", 459, 500, DayofMonth=2), leg("F", "G", 900, 1000, DayofMonth=2), leg("A", "B", 1200, 1300, Cancelled=1, DayofMonth=2)]
    rows = legs_df(spark, legs).collect()
    schema = schemas.struct_of(schemas.AIRCRAFT_LEG_COLUMNS)
    stream_batches(spark, f"{scratch}/in", schema, [rows[:1], rows[1:4], rows[4:5], rows[5:]], remembered.duty_step, remembered.PERIOD, f"{scratch}/out")
    got = sorted(((r.period_start, r.period_end, r.legs) for r in remembered.duty_periods(spark, f"{scratch}/out").collect()))
    may = functools.partial(datetime.datetime, 2021, 5)
    assert got == [(may(1, 8), may(1, 13), 2), (may(1, 17), may(2, 5), 3), (may(2, 9), may(2, 10), 1)]
    assert len(os.listdir(f"{scratch}/out/memory")) >= 1


def test_corrections_are_timed_from_the_first_report(spark, scratch):
    t = functools.partial(datetime.datetime, 2021, 3, 1)
    days = datetime.timedelta(days=1)
    batches = [
        [rec(1, 900, t(10)), rec(1, 900, t(10)), rec(1, 900, t(11, 30)), rec(1, 900, t(10), FlightNum=2), rec(30, 900, t(10), Month=2)],
        [rec(1, 900, t(14)), rec(1, 900, t(14)), rec(1, 900, t(15), Origin=None)],
        [rec(1, 900, t(0) + 59 * days, FlightNum=2), rec(1, 900, t(0) + 60 * days, FlightNum=2)],
    ]
    stream_batches(spark, f"{scratch}/in", RECORD, batches, remembered.correction_step, remembered.REPORTED, f"{scratch}/out")
    rows = remembered.read_results(spark, f"{scratch}/out", remembered.CORRECTION).collect()
    assert sorted((r.FlightNum, r.first_reported, r.hours) for r in rows) == [(1, t(10), 1.5), (1, t(10), 4.0), (2, t(10), 59 * 24 - 10.0)]


def test_stream_jobs_only_work_in_what_is_new(spark, scratch):
    def hours_of(rows):
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/flights.parquet")
        return sorted((r.window_start, r.departures) for r in stream_jobs.stream_hourly_departures(spark, scratch).collect())

    first = rec(1, 900, datetime.datetime(2021, 3, 1))
    nine = datetime.datetime(2021, 3, 1, 9)
    assert hours_of([first]) == hours_of([first]) == [(nine, 1)]
    later = rec(1, 930, datetime.datetime(2022, 1, 1))
    assert hours_of([first, later]) == [(nine, 2)]
    assert hours_of([first, first]) == [(nine, 2)]


def test_departure_hours_are_clock_times_in_any_session(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        feed = spark.createDataFrame([rec(1, 905, datetime.datetime(2021, 3, 1))], RECORD)
        shown = fs.hourly_departures(feed).select(F.date_format("window_start", "yyyy-MM-dd HH:mm")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shown == "2021-03-01 09:00"


def test_first_reports_leave_few_files_in_a_month(spark, scratch):
    key = "2021 as Year, cast(id % 2 + 1 as int) as Month, 3 as DayofMonth, 'AA' as UniqueCarrier, cast(id as int) as FlightNum, 'JFK' as Origin, 'LAX' as Dest"
    keys = spark.range(0, 2000, 1, 40).selectExpr(*key.split(", "))
    empty = spark.createDataFrame([], schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS))
    batch = empty.unionByName(keys, allowMissingColumns=True)
    # Without adaptive execution a shuffle has as many tasks as the setting says.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        fs.first_reports_batch(spark, batch, 0, scratch + "/out")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert fs.read_first_reports(spark, scratch + "/out").count() == 2000
    assert len(list(Path(scratch).glob("out/*/Month=1/*/*.parquet"))) <= fs.FILES_PER_MONTH
