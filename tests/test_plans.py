"""Physical plans: pushed filters, single scans, bounded top-k and no Python evaluation."""

import contextlib
import datetime
import io
import re

import pytest

from skytrail import schemas
from skytrail.plans import table_jobs


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_yearly_batches_only_scan_their_time_span(spark, scratch):
    last, first = datetime.datetime(2021, 12, 31, 23, 59, 59, 999999), datetime.datetime(2022, 1, 1)
    names = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)
    rows = [tuple({"FlightNum": n, "ReportedAt": t}.get(c) for c in names) for n, t in enumerate([None, last, first, first, None])]
    spark.createDataFrame(rows, schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS)).write.parquet(f"{scratch}/flights.parquet")
    batches = []
    table_jobs.merge_feed(spark, scratch, "spans", lambda session, table, batch, name: batches.append(batch))
    assert [sorted(r.FlightNum for r in b.collect()) for b in batches] == [[0, 4], [1], [2, 3]]
    assert ["GreaterThanOrEqual(ReportedAt," in plan_text(b) for b in batches] == [False, True, True]
