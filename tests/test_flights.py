"""Flight operators on hand-made rows (with odd rows) and against DuckDB on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from skytrail import schemas
from skytrail.operators import flights as ops
from skytrail.sources import tables

FEED = schemas.struct_of(schemas.FLIGHT_RECORD_COLUMNS)


def flights_df(spark, rows):
    """Flight records from dicts; unspecified columns are NULL, Cancelled and Diverted 0."""
    names = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)
    full = []
    for r in rows:
        r = {"Cancelled": 0, "Diverted": 0, **r}
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, FEED)


def test_tail_number_counts_count_the_column(spark):
    df = flights_df(spark, [{"TailNum": "X"}, {"TailNum": "X"}, {"TailNum": None}, {"TailNum": "x "}])
    got = [tuple(r) for r in ops.flights_per_aircraft(df).collect()]
    assert got == [("X", 2), ("x ", 1), (None, 0)]


def test_idle_carriers_and_null_aware(spark):
    carriers = spark.createDataFrame([("P", "Pee"), ("Q", "Queue"), ("R", "Queue")], "Code string, Description string")
    df = flights_df(spark, [{"UniqueCarrier": "P"}, {"UniqueCarrier": None}, {"UniqueCarrier": "Z"}])
    assert [r[0] for r in ops.idle_carriers(df, carriers).collect()] == ["Queue", "Queue"]
    assert ops.idle_carriers(df, carriers, null_aware=True).count() == 0
    no_null = df.where(F.col("UniqueCarrier").isNotNull())
    assert ops.idle_carriers(no_null, carriers, null_aware=True).count() == 2


def test_taxi_time_pools_observations(spark):
    df = flights_df(spark, [
        {"Origin": "A", "Dest": "B", "TaxiIn": 2, "TaxiOut": 9},
        {"Origin": "A", "Dest": "B", "TaxiIn": 4, "TaxiOut": None},
        {"Origin": "C", "Dest": "A", "TaxiIn": None, "TaxiOut": 12},
    ])
    got = {r.airport: r.taxi for r in ops.airport_taxi_time(df).collect()}
    assert got == {"A": 6.0, "B": 9.0, "C": None}


def test_median_is_an_observed_value(spark):
    df = flights_df(spark, [{"Distance": d} for d in (1, 2, 3, 10)] + [{"Distance": None}])
    assert ops.median_distance(df).first()[0] == 2.0
    assert ops.median_distance(df.where("Distance > 100")).collect()[0][0] is None


def test_discrete_percentile_both_tails(spark):
    df = flights_df(spark, [{"CarrierDelay": v} for v in range(1, 11)] + [{"CarrierDelay": None}])
    assert ops.discrete_percentile(df).first()[0] == 10.0
    assert ops.discrete_percentile(df, descending=True).first()[0] == 1.0
    assert ops.carrier_delay_percentile(df).first()[0] == 10.0
    assert ops.discrete_percentile(df.limit(0)).collect()[0][0] is None


def test_discrete_percentile_matches_brute_force(spark):
    import random

    rng = random.Random(5)
    values = [rng.randint(-20, 60) for _ in range(500)]
    df = flights_df(spark, [{"CarrierDelay": v} for v in values])
    for p in (0.01, 0.25, 0.5, 0.9, 0.95, 1.0):
        s = sorted(values)
        expect = next(v for i, v in enumerate(s, 1) if i / len(s) >= p)
        assert ops.discrete_percentile(df, p=p).first()[0] == expect


def test_cancellation_rate(spark):
    airports = spark.createDataFrame([("P", "Port P", "Pcity"), ("Q", "Port Q", None)], "iata string, airport string, city string")
    df = flights_df(spark, [{"Origin": "P", "Cancelled": c} for c in (1, 0, 0, 0)]
                    + [{"Origin": "Q", "Cancelled": 0}] * 2 + [{"Origin": None, "Cancelled": 1}])
    assert [tuple(r) for r in ops.airport_cancellation_rate(df, airports).collect()] == [("Port P", "Pcity", 0.25)]
    keep = [tuple(r) for r in ops.airport_cancellation_rate(df, airports, keep_uncancelled=True).collect()]
    assert keep == [("Port P", "Pcity", 0.25), ("Port Q", None, None)]


def test_delay_trend_example(spark):
    pts = [(-1, 99), (0, 0), (0, 2), (1, 3), (2, 5), (3, None)]
    df = flights_df(spark, [{"DepDelay": x, "WeatherDelay": y} for x, y in pts])
    r = ops.delay_trend(df).first()
    assert r.intercept == pytest.approx(1.0) and r.slope == pytest.approx(2.0)
    one = flights_df(spark, [{"DepDelay": 4, "WeatherDelay": 7}])
    assert tuple(ops.delay_trend(one).first()) == (7.0, 0.0)
    assert tuple(ops.delay_trend(one.limit(0)).first()) == (0.0, 0.0)


def test_elastic_net_closed_form_matches_mllib(spark):
    import random

    rng = random.Random(3)
    rows = []
    for x in range(0, 40):
        for _ in range(3):
            rows.append({"DepDelay": x, "WeatherDelay": max(0, int(x * 0.5 + rng.gauss(0, 3)))})
    df = flights_df(spark, rows)
    closed = ops.delay_elastic_net(df).first()
    fitted = ops.delay_elastic_net(df, solver="mllib", max_iter=100).first()
    assert closed.slope == pytest.approx(fitted.slope, rel=1e-4)
    assert closed.intercept == pytest.approx(fitted.intercept, rel=1e-4)


def test_moving_average_frames_differ_on_missing_days(spark):
    df = flights_df(spark, [
        {"Year": 2021, "Month": 1, "DayofMonth": 1, "DepDelay": 2},
        {"Year": 2021, "Month": 1, "DayofMonth": 1, "DepDelay": 4},
        {"Year": 2021, "Month": 1, "DayofMonth": 6, "DepDelay": 12},
        {"Year": 2021, "Month": 1, "DayofMonth": 12, "DepDelay": 30},
        {"Year": 2021, "Month": 2, "DayofMonth": 30, "DepDelay": 99},
        {"Year": None, "Month": 1, "DayofMonth": 3, "DepDelay": 99},
    ])
    rng = [tuple(r) for r in ops.moving_average_delay(df).collect()]
    rows = [tuple(r) for r in ops.moving_average_delay(df, frame="rows").collect()]
    assert rng == [("2021-01-01", 6.0), ("2021-01-06", 6.0), ("2021-01-12", 30.0)]
    assert rows == [("2021-01-01", 12.0), ("2021-01-06", 12.0), ("2021-01-12", 12.0)]


def test_quality_report_counts_nulls_not_empty_strings(spark):
    df = flights_df(spark, [{"TailNum": ""}, {"TailNum": None}, {"TailNum": "N1"}])
    got = {r.column_name: (r.null_count, r.row_count) for r in ops.flights_quality_report(df).collect()}
    assert len(got) == 30 and got["TailNum"] == (1, 3) and got["Cancelled"] == (0, 3) and got["Year"] == (3, 3)


def test_exact_dedup_treats_nulls_as_equal(spark):
    df = flights_df(spark, [{"TailNum": None, "ArrDelay": 1}] * 3 + [{"TailNum": None, "ArrDelay": 2}])
    assert ops.flights_exact_dedup(df).count() == 2


def test_approximate_aggregates_stay_in_bounds(spark, sf_dir, duck):
    f = tables.flight_feed(spark, sf_dir)
    exact = dict(duck.execute(ops.DISTINCT_AIRCRAFT_PER_CARRIER_SQL).fetchall())
    approx = {r[0]: r[1] for r in ops.approx_distinct_aircraft(f).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.1 * v
    values = {}
    for c, d in duck.execute("SELECT UniqueCarrier, ArrDelay FROM flights WHERE UniqueCarrier IS NOT NULL AND ArrDelay IS NOT NULL").fetchall():
        values.setdefault(c, []).append(d)
    for r in ops.approx_delay_quantiles_by_carrier(f).collect():
        s = sorted(values[r.UniqueCarrier])
        n = len(s)
        assert r.flights_with_delay == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = next(i for i in range(1, n + 1) if i >= p * n)
            ranks = [i for i in range(1, n + 1) if s[i - 1] == got]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= max(1, n / 100)


def test_carrier_monthly_on_time_change(spark):
    rows = ([{"Year": 2021, "Month": 1, "UniqueCarrier": "AA", "ArrDelay": d} for d in (0, 20, 14, None)]
            + [{"Year": 2021, "Month": 3, "UniqueCarrier": "AA", "ArrDelay": d} for d in (0, 1)]
            + [{"Year": 2021, "Month": 3, "UniqueCarrier": None, "ArrDelay": 0}])
    got = [tuple(r) for r in ops.carrier_monthly_on_time(flights_df(spark, rows)).orderBy("Month").collect()]
    assert got[0][:4] == ("AA", 2021, 1, 3) and got[0][4] == pytest.approx(2 / 3) and got[0][5] is None
    assert got[1][:5] == ("AA", 2021, 3, 2, 1.0) and got[1][5] == pytest.approx(1 / 3)


def test_discrete_percentile_across_many_buckets(spark):
    import random

    rng = random.Random(9)
    values = [rng.randint(-50_000, 50_000) for _ in range(3000)] + [7] * 40
    df = flights_df(spark, [{"CarrierDelay": v} for v in values])
    for p in (0.001, 0.3, 0.5, 0.77, 0.999, 1.0):
        s = sorted(values)
        asc = next(v for i, v in enumerate(s, 1) if i / len(s) >= p)
        desc = next(v for i, v in enumerate(sorted(values, reverse=True), 1) if i / len(s) >= p)
        assert ops.discrete_percentile(df, p=p).first()[0] == asc
        assert ops.discrete_percentile(df, p=p, descending=True).first()[0] == desc


def test_route_carriers_group_by_code_and_sort_last(spark):
    carriers = spark.createDataFrame([("C1", "Same"), ("C2", "Same"), ("C3", "Alpha")], "Code string, Description string")
    rows = ([{"Origin": "A", "Dest": "B", "UniqueCarrier": "C1"}] * 2 + [{"Origin": "A", "Dest": "B", "UniqueCarrier": "C2"}] * 2
            + [{"Origin": "A", "Dest": "B", "UniqueCarrier": "C3", "Cancelled": 1}]
            + [{"Origin": "A", "Dest": "B", "UniqueCarrier": "ZZ"}, {"Origin": "A", "Dest": "B", "UniqueCarrier": None},
               {"Origin": "B", "Dest": "A", "UniqueCarrier": "C3"}])
    got = [tuple(r) for r in ops.route_carriers(flights_df(spark, rows), carriers, "A", "B").collect()]
    assert got == [("Same", 2), ("Same", 2), ("Alpha", 1)]


def test_discrete_percentile_is_not_one_rank_too_high(spark):
    df = flights_df(spark, [{"CarrierDelay": v} for v in range(1, 101)])
    for p, expected in ((0.07, 7), (0.55, 55), (0.95, 95)):
        assert ops.discrete_percentile(df, p=p).first()[0] == expected


def test_elastic_net_of_a_constant_feature_is_the_mean(spark):
    df = flights_df(spark, [{"WeatherDelay": 5, "DepDelay": d} for d in (10, 10, 20, 20)])
    row = ops.delay_elastic_net(df).first()
    assert row.slope == 0.0 and row.intercept == 15.0
