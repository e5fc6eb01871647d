"""Validated ingest and flight upserts: reasons, reruns, batch order and replays."""

import datetime
import glob
import os
import shutil

import pytest

from skytrail import schemas
from skytrail.plans import history, ingest, punctuality, table_jobs, upsert

RECORD = schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS)
NAMES = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)


def rec(**kw):
    base = {"Year": 2021, "Month": 3, "DayofMonth": 4, "UniqueCarrier": "AA", "FlightNum": 1, "Origin": "X", "Dest": "Y",
            "CRSDepTime": 930, "Cancelled": 0, "Diverted": 0, "ReportedAt": datetime.datetime(2021, 3, 4, 12, 0)}
    base.update(kw)
    return tuple(base.get(n) for n in NAMES)


def test_ingest_reasons_and_rerun(spark, scratch):
    rows = [rec(), rec(), rec(FlightNum=2, CRSDepTime=2400), rec(DayofMonth=31, Month=2), rec(UniqueCarrier=None),
            rec(Origin=None), rec(Dest=None), rec(CRSDepTime=2500), rec(CRSDepTime=961), rec(CRSDepTime=None),
            rec(Year=None, UniqueCarrier=None)]
    df = spark.createDataFrame(rows, RECORD)
    for _ in range(2):
        ingest.ingest_flights(df, scratch + "/t", scratch + "/q")
    table = ingest.read_ingested(spark, scratch + "/t")
    assert table.count() == 2 and table.columns[-1] == "flight_date"
    reasons = sorted(r.reason for r in ingest.read_quarantine(spark, scratch + "/q").collect())
    assert reasons == sorted(["invalid_date", "missing_carrier", "missing_origin", "missing_dest",
                              "invalid_crs_dep_time", "invalid_crs_dep_time", "invalid_crs_dep_time", "invalid_date"])


def test_upsert_is_order_independent_and_idempotent(spark, scratch):
    t0 = datetime.datetime(2021, 3, 4, 12, 0)
    first = [rec(ArrDelay=1, ReportedAt=t0), rec(FlightNum=2, ArrDelay=5, ReportedAt=t0), rec(Origin=None)]
    later = [rec(ArrDelay=9, ReportedAt=t0 + datetime.timedelta(days=3)), rec(FlightNum=3, Month=4, ReportedAt=t0)]
    a, b = spark.createDataFrame(first, RECORD), spark.createDataFrame(later, RECORD)
    upsert.merge_flight_batch(spark, scratch + "/in_order", a, "a")
    upsert.merge_flight_batch(spark, scratch + "/in_order", b, "b")
    upsert.merge_flight_batch(spark, scratch + "/in_order", b, "b")
    upsert.merge_flight_batch(spark, scratch + "/reverse", b, "b")
    upsert.merge_flight_batch(spark, scratch + "/reverse", a, "a")
    upsert.merge_flight_batch(spark, scratch + "/reverse", a, "a-again")
    x = upsert.read_flight_table(spark, scratch + "/in_order")
    y = upsert.read_flight_table(spark, scratch + "/reverse")
    got = {(r.FlightNum, r.Month): r.ArrDelay for r in x.collect()}
    assert got == {(1, 3): 9, (2, 3): 5, (3, 4): None}
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def flights_of(spark, target):
    return sorted(r.FlightNum for r in upsert.read_flight_table(spark, target).collect())


def stop_after(monkeypatch, writes):
    """Make a merge fail after some of its writes, as a lost session would."""
    write, done = upsert._write_months, []

    def failing(records, path, replace):
        if len(done) == writes:
            raise InterruptedError
        done.append(path)
        write(records, path, replace)

    monkeypatch.setattr(upsert, "_write_months", failing)


def test_stopped_upsert_resumed_after_another_batch(spark, scratch, monkeypatch):
    batches = {n: spark.createDataFrame([rec(FlightNum=n)], RECORD) for n in (5, 7, 9)}
    upsert.merge_flight_batch(spark, scratch, batches[5], "b0")
    with monkeypatch.context() as stopped:
        stop_after(stopped, writes=1)
        with pytest.raises(InterruptedError):
            upsert.merge_flight_batch(spark, scratch, batches[7], "b1")
    assert flights_of(spark, scratch) == [5]
    upsert.merge_flight_batch(spark, scratch, batches[9], "b2")
    upsert.merge_flight_batch(spark, scratch, batches[7], "b1")
    assert flights_of(spark, scratch) == [5, 7, 9]


def test_upsert_after_a_stop_in_the_first_write(spark, scratch):
    os.makedirs(f"{scratch}/t/data/_temporary")
    upsert.merge_flight_batch(spark, f"{scratch}/t", spark.createDataFrame([rec(FlightNum=5)], RECORD), "b0")
    assert flights_of(spark, f"{scratch}/t") == [5]


def test_upsert_brings_back_months_lost_while_replaced(spark, scratch, monkeypatch):
    upsert.merge_flight_batch(spark, scratch, spark.createDataFrame([rec(FlightNum=5)], RECORD), "b0")
    with monkeypatch.context() as stopped:
        stop_after(stopped, writes=1)
        with pytest.raises(InterruptedError):
            upsert.merge_flight_batch(spark, scratch, spark.createDataFrame([rec(FlightNum=7)], RECORD), "b1")
    # The stop came when the month's old files were gone and the new ones not yet there.
    shutil.rmtree(f"{scratch}/data/Year=2021/Month=3")
    upsert.merge_flight_batch(spark, scratch, spark.createDataFrame([rec(FlightNum=9, Month=4)], RECORD), "b2")
    assert flights_of(spark, scratch) == [5, 7, 9]


def test_merge_reads_only_the_months_of_a_batch(spark, scratch):
    rows = [rec(Month=m) for m in (1, 2, 3)]
    upsert.merge_flight_batch(spark, scratch, spark.createDataFrame(rows, RECORD), "b0")
    plan = upsert.in_months(upsert.read_flight_table(spark, scratch), [2021 * 12 + 2])
    assert [r.Month for r in plan.collect()] == [2]
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "Month" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_first_batch_of_a_table_is_not_searched_for_months(spark, scratch, monkeypatch):
    searched, months_of = [], upsert.months_of
    monkeypatch.setattr(upsert, "months_of", lambda records: searched.append(1) or months_of(records))
    for n, searches in ((5, 0), (7, 1)):
        upsert.merge_flight_batch(spark, scratch, spark.createDataFrame([rec(FlightNum=n)], RECORD), f"b{n}")
        assert len(searched) == searches
    assert flights_of(spark, scratch) == [5, 7]


def test_records_without_a_report_time_are_merged(spark, scratch):
    times = [None, datetime.datetime(2024, 1, 1), datetime.datetime(2024, 3, 1)]
    rows = [rec(FlightNum=n, ReportedAt=t) for n, t in enumerate(times)]
    spark.createDataFrame(rows, RECORD).write.parquet(f"{scratch}/flights.parquet")
    merged = table_jobs.flights_upsert_corrections(spark, scratch).collect()
    assert {r.ReportedAt for r in merged} == set(times)


def hours(n):
    return datetime.datetime(2021, 3, 4, 12, 0) + datetime.timedelta(hours=n)


REPORTS = [
    [rec(ArrDelay=1, ReportedAt=hours(0)), rec(ArrDelay=1, ReportedAt=hours(0)), rec(ArrDelay=30, ReportedAt=hours(9)), rec(Origin=None)],
    [rec(ArrDelay=8, ReportedAt=hours(5)), rec(ArrDelay=9, ReportedAt=hours(5)), rec(FlightNum=2, Cancelled=1, DayofMonth=5)],
    [rec(FlightNum=3, ArrDelay=-4, Month=4), rec(FlightNum=4, Month=2, DayofMonth=30), rec(FlightNum=2, DayofMonth=5, ArrDelay=20, ReportedAt=hours(1))],
]
SPANS = [(1, 1, hours(0), hours(5)), (1, 8, hours(5), hours(9)), (1, 9, hours(5), hours(9)), (1, 30, hours(9), None),
         (2, None, hours(0), hours(1)), (2, 20, hours(1), None), (3, -4, hours(0), None), (4, None, hours(0), None)]
DAYS = [("X", datetime.date(2021, 3, 4), 1, 0, 1, 0, 30), ("X", datetime.date(2021, 3, 5), 1, 0, 1, 0, 20),
        ("X", datetime.date(2021, 4, 4), 1, 0, 1, 1, -4)]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]])
def test_history_and_daily_table_take_batches_in_any_order(spark, scratch, order):
    for step, n in enumerate(order):
        batch = spark.createDataFrame(REPORTS[n], RECORD)
        history.add_reports(spark, f"{scratch}/history", batch, f"b{step}")
        punctuality.apply_reports(spark, f"{scratch}/daily", batch, f"b{step}")
    rows = history.read_history(spark, f"{scratch}/history")
    assert sorted(((r.FlightNum, r.ArrDelay, r.ReportedAt, r.valid_to) for r in rows.collect()), key=str) == sorted(SPANS, key=str)
    assert sorted(map(tuple, punctuality.read_daily(spark, f"{scratch}/daily").collect())) == DAYS
    known_then = history.as_of(rows, "2021-03-04 18:00:00").where("FlightNum = 1").collect()
    assert sorted(r.ArrDelay for r in known_then) == [8, 9]


def test_batch_rewrites_only_its_days(spark, scratch):
    for n in (0, 1):
        punctuality.apply_reports(spark, scratch, spark.createDataFrame(REPORTS[n], RECORD), f"b{n}")
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch}/days/*/*.parquet")}
    punctuality.apply_reports(spark, scratch, spark.createDataFrame(REPORTS[2], RECORD), "b2")
    kept = {p for p in glob.glob(f"{scratch}/days/*/*.parquet") if files.get(p) == os.stat(p).st_mtime_ns}
    assert {p.split("flight_date=")[1][:10] for p in kept} == {"2021-03-04"}


def test_daily_table_resumes_after_a_stop_between_its_steps(spark, scratch, monkeypatch):
    batch = spark.createDataFrame(REPORTS[0], RECORD)
    with monkeypatch.context() as stopped:
        stopped.setattr(punctuality, "daily_punctuality", lambda current: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            punctuality.apply_reports(spark, scratch, batch, "b0")
    for _ in range(2):
        punctuality.apply_reports(spark, scratch, batch, "b0")
    assert [tuple(r) for r in punctuality.read_daily(spark, scratch).collect()] == DAYS[:1]


def test_stopped_history_resumes(spark, scratch, monkeypatch):
    batches = [spark.createDataFrame(rows, RECORD) for rows in REPORTS]
    history.add_reports(spark, scratch, batches[0], "b0")
    with monkeypatch.context() as stopped:
        stop_after(stopped, writes=1)
        with pytest.raises(InterruptedError):
            history.add_reports(spark, scratch, batches[1], "b1")
    history.add_reports(spark, scratch, batches[2], "b2")
    history.add_reports(spark, scratch, batches[1], "b1")
    got = ((r.FlightNum, r.ArrDelay, r.ReportedAt, r.valid_to) for r in history.read_history(spark, scratch).collect())
    assert sorted(got, key=str) == sorted(SPANS, key=str)


def test_feed_jobs_follow_a_feed_that_grows_or_changes(spark, scratch):
    def run(rows):
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/flights.parquet")
        return sorted((r.FlightNum, r.Distance) for r in table_jobs.flights_upsert_corrections(spark, scratch).collect())

    first = [rec(Distance=500), rec(FlightNum=2, Distance=70)]
    later = rec(FlightNum=3, Distance=9, ReportedAt=datetime.datetime(2022, 1, 5))
    assert run(first) == [(1, 500), (2, 70)]
    assert run([*first, later]) == [(1, 500), (2, 70), (3, 9)]
    assert run([rec(Distance=400), first[1], later]) == [(1, 400), (2, 70), (3, 9)]
    assert run([first[1], later]) == [(2, 70), (3, 9)]


def test_merged_batches_are_not_read_again(spark, scratch):
    spark.createDataFrame([rec()], RECORD).write.parquet(f"{scratch}/flights.parquet")
    folder = table_jobs.merge_feed(spark, scratch, "reread", upsert.merge_flight_batch)
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/data/*/*/*.parquet")}
    later = [rec(FlightNum=2, Month=5, ReportedAt=datetime.datetime(2022, 1, 5))]
    spark.createDataFrame(later, RECORD).write.mode("append").parquet(f"{scratch}/flights.parquet")
    assert table_jobs.merge_feed(spark, scratch, "reread", upsert.merge_flight_batch) == folder
    assert all(os.stat(p).st_mtime_ns == t for p, t in files.items()) and len(files) == 1
    assert flights_of(spark, folder) == [1, 2]
