"""Nearest towns, aircraft on the ground, subtotals, triangles, sketches and model comparisons on small rows."""

import datetime
import itertools
import math
import random

import pytest

from skytrail import schemas
from skytrail.operators import aircraft, flights, late_arrivals, places, players
from skytrail.operators.geo_join import within_distance
from skytrail.plans import aircraft_sketches, flight_jobs, place_jobs, subscriber_jobs, table_jobs
from test_aircraft import leg, legs_df


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def place_rows(spark, positions, feature_class="P"):
    names = schemas.names_of(schemas.PLACE_COLUMNS)
    rows = [{"geonameid": i, "name": f"t{i}", "latitude": lat, "longitude": lon, "feature_class": feature_class} for i, (lat, lon) in positions]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.struct_of(schemas.PLACE_COLUMNS))


def airport_rows(spark, positions):
    names = schemas.names_of(schemas.AIRPORT_COLUMNS)
    rows = [{"iata": str(i), "lat": lat, "long": lon} for i, (lat, lon) in enumerate(positions)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.struct_of(schemas.AIRPORT_COLUMNS))


def test_nearest_town_over_the_globe(spark):
    rng = random.Random(3)
    towns = [(89.9, 10.0), (-89.99, 0.0), (0.5, 179.99), (-0.5, -179.99), (10.0, 20.0), (10.0, 20.0)]
    towns += [(rng.uniform(40, 60), rng.uniform(-10, 30)) for _ in range(40)]
    airports = [(89.9, -170.0), (90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.1, -180.0), (-60.0, 100.0), (10.0, 20.0), (None, 5.0)]
    airports += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    got = places.nearest_town_to_airport(airport_rows(spark, airports), place_rows(spark, enumerate(towns))).collect()
    assert len(got) == len(airports)
    for r in got:
        here = airports[int(r.iata)]
        if here[0] is None:
            assert r.geonameid is None and r.distance_m is None
            continue
        distances = [metres(here, t) for t in towns]
        assert r.distance_m == pytest.approx(min(distances), abs=1e-3)
        assert distances[r.geonameid] == pytest.approx(min(distances), abs=1e-3) and r.town == f"t{r.geonameid}"
    assert next(r.geonameid for r in got if r.iata == "6") == 4


def test_nearest_town_agrees_with_its_statement(spark, sf_dir, duck):
    got = {r.iata: tuple(r)[1:] for r in place_jobs.nearest_town_to_airport(spark, sf_dir).collect()}
    expected = {iata: tuple(rest) for iata, *rest in duck.execute(places.NEAREST_TOWN_TO_AIRPORT_SQL).fetchall()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    assert all(v[2] == pytest.approx(expected[k][2]) for k, v in got.items())


def test_no_town_at_all(spark):
    got = places.nearest_town_to_airport(airport_rows(spark, [(1.0, 2.0)]), place_rows(spark, [(1, (1.0, 2.0))], "S"))
    assert [tuple(r) for r in got.collect()] == [("0", None, None, None)]


def test_nearest_town_search_has_no_cross_join(spark):
    near = within_distance(airport_rows(spark, [(1.0, 2.0)]), place_rows(spark, [(1, (1.0, 2.0))]), 1e6)
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner, " in plan and "Cross" not in plan


def test_peak_on_the_ground(spark):
    rows = []
    for craft, (arrives, leaves) in enumerate([(800, 900), (830, 930), (900, 1000)], 1):
        rows += [leg("B", "A", 600, arrives, aircraft_id=craft), leg("A", "B", leaves, 1100, aircraft_id=craft)]
    rows += [leg("B", "C", 2300, 100, aircraft_id=9), leg("C", "B", 700, 800, aircraft_id=9, DayofMonth=8)]  # stands for days
    rows += [leg("B", "D", 600, 700, aircraft_id=8), leg("D", "B", 700, 800, aircraft_id=8)]  # not for a minute
    got = {r.airport: (r.peak, r.peak_at) for r in aircraft.peak_aircraft_on_ground(legs_df(spark, rows)).collect()}
    assert got["A"] == (2, datetime.datetime(2021, 5, 1, 8, 30)) and got["C"] == (1, datetime.datetime(2021, 5, 2, 1, 0))
    assert "D" not in got


def test_subtotals_tell_sums_from_missing_values(spark):
    rows = [("A", "X", 2021, 1, 1), ("A", "X", 2021, 1, 0), (None, "X", 2021, 2, 1), ("A", None, None, None, 0)]
    df = spark.createDataFrame(rows, "UniqueCarrier string, Origin string, Year int, Month int, Cancelled int")
    got = [r.asDict() for r in flights.cancellation_subtotals(df).collect()]
    for ways in itertools.product([False, True], repeat=3):
        of_way = [r for r in got if (r["all_carriers"], r["all_airports"], r["all_months"]) == ways]
        assert sum(r["flights"] for r in of_way) == 4 and sum(r["cancelled"] for r in of_way) == 2
    no_carrier = [r for r in got if r["UniqueCarrier"] is None and not r["all_carriers"] and r["all_airports"] and r["all_months"]]
    assert [(r["flights"], r["rate"]) for r in no_carrier] == [(1, 1.0)]
    assert flights.cancellation_subtotals(df.limit(0)).collect() == []


def test_sketches_answer_any_range_of_days(spark, sf_dir, duck):
    flown = "TailNum IS NOT NULL AND Cancelled = 0"
    day = "try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE"
    exact = dict(duck.execute(f"""
        WITH f AS (SELECT DISTINCT {day} AS d, TailNum FROM flights WHERE {flown})
        SELECT a.d, count(DISTINCT b.TailNum) FROM (SELECT DISTINCT d FROM f WHERE d IS NOT NULL) a
        JOIN f b ON b.d BETWEEN a.d - 27 AND a.d GROUP BY a.d""").fetchall())
    got = {r.flight_date: r.approx_aircraft for r in table_jobs.active_aircraft(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())
    table = table_jobs.merge_feed(spark, sf_dir, "aircraft_sketches", aircraft_sketches.add_aircraft)
    first, last = datetime.date(2021, 3, 1), datetime.date(2022, 2, 28)
    in_year = duck.execute(f"SELECT count(DISTINCT TailNum) FROM flights WHERE {flown} AND {day} BETWEEN ? AND ?", [first, last]).fetchone()[0]
    assert aircraft_sketches.aircraft_between(spark, table, first, last) == pytest.approx(in_year, rel=0.05)


def test_penalty_is_chosen_on_training_rows(spark, sf_dir):
    rows = subscriber_jobs.subscriber_model_selection(spark, sf_dir).collect()
    assert [r.penalty for r in rows] == players.PENALTIES and sum(r.chosen for r in rows) == 1
    chosen = max(rows, key=lambda r: (r.cv_auc, r.penalty))
    assert chosen.chosen and chosen.cv_auc > 0.7 and chosen.test_auc > 0.6


def test_penalty_choice_without_both_labels(spark):
    rows = spark.createDataFrame([([float(i)], 1.0) for i in range(9)], "scaled_features array<double>, paid_customer double")
    got = players.select_penalty(rows, rows).collect()
    assert [(r.cv_auc, r.test_auc, r.chosen) for r in got] == [(None, None, False)] * 3 + [(None, None, True)]


def test_late_arrivals_are_told_on_the_latest_month(spark, sf_dir, duck):
    got = flight_jobs.late_arrival_prediction(spark, sf_dir).first()
    known = " AND ".join(f"{c} IS NOT NULL" for c in ["Year", "Month", "ArrDelay", *late_arrivals.KNOWN_AT_TAKE_OFF])
    counts = duck.execute(f"""
        WITH f AS (SELECT *, (Year, Month) = (SELECT max((Year, Month)) FROM flights WHERE {known}) AS test FROM flights WHERE {known})
        SELECT count(*) FILTER (NOT test), count(*) FILTER (test), count(*) FILTER (test AND ArrDelay >= 15) FROM f""").fetchone()
    assert tuple(got)[:3] == counts
    assert got.auc > 0.9 and got.accuracy > 0.8


def test_late_arrivals_without_both_labels(spark):
    names = ["Year", "Month", "ArrDelay", *late_arrivals.KNOWN_AT_TAKE_OFF]
    df = spark.createDataFrame([(2021, m, 20, 1, 1, 1, 1) for m in (1, 1, 2)], ", ".join(f"{n} int" for n in names))
    assert tuple(late_arrivals.late_arrival_prediction(df).first()) == (2, 1, 1, None, None)
    assert tuple(late_arrivals.late_arrival_prediction(df.limit(0)).first()) == (0, 0, 0, None, None)


def test_players_are_scored_without_another_fit(spark, sf_dir, monkeypatch):
    first = subscriber_jobs.subscriber_scores(spark, sf_dir).collect()
    monkeypatch.setattr(players, "train_subscriber_model", lambda *a, **k: 1 / 0)
    assert sorted(subscriber_jobs.subscriber_scores(spark, sf_dir).collect()) == sorted(first) and first
