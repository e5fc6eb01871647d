"""Place operators: words, lookups, radius search and the grid distance join."""

import math
import random

import pytest

from skytrail import schemas
from skytrail.functions.geo import EARTH_RADIUS_M
from skytrail.operators import places as ops
from skytrail.operators.geo_join import within_distance
from skytrail.plans import place_jobs

PLACES = schemas.struct_of(schemas.PLACE_COLUMNS)


def places_df(spark, rows):
    names = schemas.names_of(schemas.PLACE_COLUMNS)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PLACES)


def test_words_keep_empty_words_and_case(spark):
    df = places_df(spark, [{"name": "a  b "}, {"name": "A a"}, {"name": "   "}, {"name": None}, {"name": ""},
                           {"name": "Hotel\tx"}])
    got = {r.word: r["count"] for r in ops.name_word_counts(df).collect()}
    assert got == {"a": 2, "A": 1, "b": 1, "": 2, "Hotel\tx": 1}


def test_top_country_unnamed_code_and_ties(spark):
    df = places_df(spark, [{"country_code": c} for c in ("ZZ", "ZZ", "NA", "NA", None, None, None)])
    countries = spark.createDataFrame([("Namibia", "NA")], "name string, code string")
    assert [r[0] for r in ops.top_country(df, countries).collect()] == ["Namibia"]
    df2 = places_df(spark, [{"country_code": c} for c in ("ZZ", "ZZ", "NA")])
    assert [r[0] for r in ops.top_country(df2, countries).collect()] == [""]
    assert ops.top_country(df2.limit(0), countries).count() == 0


def test_elevation_keeps_no_data_value(spark):
    df = places_df(spark, [{"country_code": "C1", "dem": -9999}, {"country_code": "C1", "dem": 1}, {"country_code": "c1", "dem": 5}])
    assert sorted(r[0] for r in ops.country_elevations(df, "C1").collect()) == [-9999, 1]
    assert ops.mean_elevation(df, "C1").first()[0] == pytest.approx(-4999.0)
    assert ops.mean_elevation(df, "XX").collect()[0][0] is None


def test_hotel_radius_is_inclusive_haversine(spark):
    df = places_df(spark, [
        {"geonameid": 1, "name": "HOTEL x", "latitude": 0.0, "longitude": 0.089},
        {"geonameid": 2, "name": "Hotels", "latitude": 0.0, "longitude": 0.091},
        {"geonameid": 3, "name": "Motel", "latitude": 0.0, "longitude": 0.0},
        {"geonameid": 4, "name": "hotel null", "latitude": None, "longitude": 0.0},
    ])
    assert ops.count_places_nearby(df, 0.0, 0.0).first()[0] == 1
    near = ops.nearby_places(df, 0.0, 0.0).collect()
    assert [r.geonameid for r in near] == [1] and near[0].distance_m == pytest.approx(9896.4, abs=1.0)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, x)))


def test_distance_join_matches_brute_force_near_poles_and_date_line(spark):
    rng = random.Random(11)
    centres = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)]
    centres += [(100, 89.95, 10.0), (101, -89.99, -170.0), (102, 10.0, 179.99), (103, 10.0, -179.99)]
    points = []
    for j in range(3000):
        c = rng.choice(centres)
        points.append((j, max(-90.0, min(90.0, c[1] + rng.uniform(-0.2, 0.2))), ((c[2] + rng.uniform(-0.3, 0.3) + 180) % 360) - 180))
    points.append((9999, None, 1.0))
    cdf = spark.createDataFrame(centres, "cid long, lat double, long double")
    pdf = spark.createDataFrame(points, "pid long, latitude double, longitude double")
    got = {(r.cid, r.pid) for r in within_distance(cdf, pdf, 10_000.0).collect()}
    expect = {(c[0], p[0]) for c in centres for p in points if p[1] is not None and _haversine((c[1], c[2]), (p[1], p[2])) <= 10_000.0}
    assert got == expect and len(expect) > 50


def test_hotels_near_airports_lists_every_airport(spark):
    airports = spark.createDataFrame([("AAA", 0.0, 0.0), ("BBB", 50.0, 50.0)], "iata string, lat double, long double")
    df = places_df(spark, [
        {"geonameid": 1, "name": "Grand Hotel", "latitude": 0.0, "longitude": 0.05},
        {"geonameid": 2, "name": "hotel", "latitude": 0.0, "longitude": -0.05},
        {"geonameid": 3, "name": "Inn", "latitude": 0.0, "longitude": 0.0},
    ])
    assert {tuple(r) for r in ops.hotels_near_airports(airports, df).collect()} == {("AAA", 2), ("BBB", 0)}


def test_top_words_per_country(spark):
    rows = [{"country_code": "A", "name": f"w{i % 12} common"} for i in range(60)] + [{"country_code": None, "name": "x"}]
    got = ops.top_words_by_country(places_df(spark, rows)).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 11))
    assert got[0].word == "common" and got[0]["count"] == 60
    assert [r.word for r in got[1:]] == sorted(f"w{i}" for i in range(12))[:9]


def test_places_by_feature_class_skips_unknowns(spark):
    df = places_df(spark, [{"country_code": "C1", "feature_class": "P", "population": 0, "dem": -9999},
                           {"country_code": "C1", "feature_class": "P", "population": 100, "dem": 5},
                           {"country_code": "C1", "feature_class": "H", "population": 0, "dem": -9999},
                           {"country_code": None, "feature_class": "P", "population": 7, "dem": 1}])
    got = {(r.country_code, r.feature_class): (r.places, r.mean_population, r.max_dem)
           for r in ops.places_by_feature_class(df).collect()}
    assert got == {("C1", "P"): (2, 100.0, 5), ("C1", "H"): (1, None, None)}


def test_airports_find_their_city_by_any_name(spark):
    airport = "iata string, city string, lat double, long double"
    airports = spark.createDataFrame(
        [("AAA", " köln ", 50.9, 7.1), ("BBB", "SPRINGFIELD", 40.0, -90.0), ("CCC", "Nowhere", 0.0, 0.0), ("DDD", " ", 0.0, 0.0),
         ("EEE", None, 0.0, 0.0), ("FFF", "Springfield", None, 0.0)], airport)
    columns = "geonameid long, name string, asciiname string, alternatenames string, latitude double, longitude double, feature_class string"
    rows = [(1, "Cologne ", None, "Colonia, Köln,,", 50.9, 7.0, "P"), (2, "Springfield", "Springfield", None, 42.0, -72.0, "P"),
            (4, "Springfield", "", None, 39.8, -89.6, "P"), (3, "Old Town", "springfield", None, 39.8, -89.6, "P"),
            (5, "Springfield", None, None, 40.0, -90.0, "S"), (6, "Nowhere", None, None, None, 0.0, "P")]
    got = {r.iata: (r.city, r.geonameid, r.place) for r in ops.airport_city_places(airports, spark.createDataFrame(rows, columns)).collect()}
    assert got == {"AAA": (" köln ", 1, "Cologne "), "BBB": ("SPRINGFIELD", 3, "Old Town"), "CCC": ("Nowhere", None, None),
                   "DDD": (" ", None, None), "EEE": (None, None, None), "FFF": ("Springfield", None, None)}


def test_airport_cities_agree_with_their_statement(spark, sf_dir, duck):
    got = {r.iata: tuple(r)[1:] for r in place_jobs.airport_city_places(spark, sf_dir).collect()}
    expected = {iata: tuple(rest) for iata, *rest in duck.execute(ops.AIRPORT_CITY_PLACES_SQL).fetchall()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in expected.items()}
    assert any(v[1] for v in got.values()) and all(v[3] == pytest.approx(expected[k][3]) for k, v in got.items())
