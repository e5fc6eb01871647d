"""Properties: text rules against plain Python on generated strings, and invariants of results."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrail.functions.geo import haversine_m
from skytrail.functions.text import name_words
from skytrail.operators import flights as fo
from skytrail.operators import places as po
from skytrail.operators import players as pl
from skytrail.sources import tables

NAME_CHARS = st.text(alphabet=[" ", "a", "B", "\t", " ", "&", "é", "."], max_size=12)
LINE_CHARS = st.text(alphabet=[" ", "\t", ",", "-", ">", ".", "x", "0", "1", "7", "9"], max_size=30)


def python_words(name):
    if name == "":
        return [""]
    trimmed = name.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def python_link(line):
    runs = re.findall("[0-9]+", line)
    if len(runs) != 2 or any(int(r) >= 2**63 for r in runs):
        return None
    return int(runs[0]), int(runs[1])


@settings(max_examples=5, deadline=None)
@given(st.lists(NAME_CHARS, min_size=1, max_size=60))
def test_name_words_follow_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [list(r.w) for r in df.select(name_words("name").alias("w")).collect()]
    assert got == [python_words(n) for n in names]


def test_haversine_matches_python(spark):
    import random

    rng = random.Random(2)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    for (a, b, c, d), g in zip(pts, got):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        assert g == pytest.approx(2 * 6371000 * math.asin(math.sqrt(min(1.0, x))), rel=1e-12, abs=1e-6)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    flights = tables.flight_feed(spark, sf_dir)
    places = tables.places(spark, sf_dir)
    shuffled_f = flights.repartition(13, "TailNum")
    shuffled_p = places.repartition(7)
    for a, b in [
        (fo.route_traffic(flights), fo.route_traffic(shuffled_f)),
        (fo.discrete_percentile(flights), fo.discrete_percentile(shuffled_f)),
        (fo.moving_average_delay(flights), fo.moving_average_delay(shuffled_f)),
        (po.name_word_counts(places), po.name_word_counts(shuffled_p)),
    ]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scaled_features_have_zero_mean_and_unit_deviation(spark, sf_dir):
    enc = pl.encode_players(tables.players(spark, sf_dir))
    scaled = pl.scale_features(pl.assemble_features(pl.index_category(enc)))
    cols = [F.col("scaled_features")[i].alias(f"x{i}") for i in range(9)]
    stats = scaled.select(*cols).agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(9)],
                                     *[F.stddev_samp(f"x{i}").alias(f"s{i}") for i in range(9)]).first()
    for i in range(9):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0) or stats[f"s{i}"] == 0.0
