"""Player features, the split, the classifier's laws and its quality on the sf0.01 players."""

import math

import pytest
from pyspark.sql import functions as F

from skytrail import schemas
from skytrail.operators import players as ops
from skytrail.sources import tables

PLAYERS = schemas.struct_of(schemas.PLAYER_COLUMNS)


def players_df(spark, rows):
    names = schemas.names_of(schemas.PLAYER_COLUMNS)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PLAYERS)


def test_encoding_is_exact_match(spark):
    rows = [{"cid": "1", "gender_str": g, "paid_customer_str": p, "country": "X"}
            for g, p in [("male", "yes"), ("Male", "Yes"), (None, None), ("female", "no")]]
    got = [(r.gender, r.paid_customer) for r in ops.encode_players(players_df(spark, rows)).collect()]
    assert got == [(1.0, 1.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_country_index_by_frequency_then_name(spark):
    rows = [{"cid": str(i), "country": c} for i, c in enumerate(["z", "z", "c", "b", None])]
    got = {r.country: r.country_index for r in ops.index_category(ops.encode_players(players_df(spark, rows))).collect()}
    assert got == {"z": 0.0, "b": 1.0, "c": 2.0}


def test_scaling_uses_sample_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([([1.0, 5.0], 0.0), ([2.0, 5.0], 1.0), ([3.0, 5.0], 0.0)],
                               "features array<double>, paid_customer double")
    got = sorted(tuple(r.scaled_features) for r in ops.scale_features(df).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_split_is_deterministic_disjoint_and_complete(spark):
    df = spark.range(20000).select(F.array(F.col("id").cast("double")).alias("scaled_features"),
                                   (F.col("id") % 2).cast("double").alias("paid_customer"))
    a = ops.split_train_test(df)
    b = ops.split_train_test(df.repartition(7))
    ja = {tuple(r.scaled_features): r.split for r in a.collect()}
    jb = {tuple(r.scaled_features): r.split for r in b.collect()}
    assert ja == jb and len(ja) == 20000
    share = sum(1 for v in ja.values() if v == "train") / len(ja)
    assert abs(share - 0.9) < 0.02


def test_evaluation_example(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.4), (0.0, 0.0, 0.3), (0.0, 0.0, 0.2), (0.0, 0.0, 0.1)],
                               "paid_customer double, prediction double, probability double")
    r = ops.evaluate_classifier(df).first()
    assert (r.test_rows, r.auc_hard, r.accuracy) == (4, 0.5, 0.75) and r.auc == pytest.approx(1.0)
    one_label = ops.evaluate_classifier(df.where("paid_customer = 0")).first()
    assert one_label.auc is None and one_label.auc_hard is None


def test_pipeline_quality_and_prediction_laws(spark, sf_dir):
    players = tables.players(spark, sf_dir)
    model = ops.train_subscriber_model(players)
    q = model.quality.first()
    assert q.auc > 0.7
    lr = model.pipeline.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    enc = ops.encode_players(players).where("country IS NOT NULL")
    scaled = ops.scale_features(ops.assemble_features(ops.index_category(enc)))
    for r in ops.predict_subscribers(lr, scaled.limit(50)).collect():
        raw = b + sum(x * y for x, y in zip(w, r.scaled_features))
        assert r.raw_score == pytest.approx(raw)
        assert r.probability == pytest.approx(1 / (1 + math.exp(-raw)))
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    scores = model.score(ops.players_dedup_latest(players))
    assert scores.count() == scores.select("cid").distinct().count() > 0


def test_latest_player_record(spark):
    rows = [{"cid": "a", "lifetime": 1.0, "cname": "old"}, {"cid": "a", "lifetime": 5.0, "cname": "new"},
            {"cid": "b", "lifetime": None, "cname": "only"}, {"cid": "b", "lifetime": None, "cname": "only"}]
    got = {r.cid: r.cname for r in ops.players_dedup_latest(players_df(spark, rows)).collect()}
    assert got == {"a": "new", "b": "only"}


def test_fitting_features_on_training_rows_only(spark, sf_dir):
    players = tables.players(spark, sf_dir)
    model = ops.train_subscriber_model(players, fit_on="train")
    q = model.quality.first()
    assert q.auc > 0.7 and model.train_rows > 8 * model.test_rows
    with pytest.raises(ValueError):
        ops.train_subscriber_model(players, fit_on="test")


def test_split_of_the_whole_chain_does_not_follow_partitions(spark, sf_dir):
    players = spark.read.parquet(f"{sf_dir}/players.parquet")
    results = [ops.train_subscriber_model(p) for p in (players, players.repartition(7))]
    assert results[0].test_rows == results[1].test_rows
    assert abs(results[0].quality.first().auc - results[1].quality.first().auc) < 1e-6


def test_strict_indexing_fails_on_a_missing_country(spark):
    rows = spark.createDataFrame([("x",), (None,)], "country string")
    assert ops.index_category(rows).count() == 1
    with pytest.raises(Exception):
        ops.index_category(rows, strict=True).collect()
