"""Player and subscriber-prediction jobs over a data folder (table ``players``)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.operators import players as ops
from skytrail.plans.table_jobs import feed_id, hash_sum
from skytrail.sources import tables
from skytrail.workspace import job_folder, path_exists


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player export with its 16 typed columns."""
    return tables.players(spark, data_dir)


def encode_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.encode_players(tables.players(spark, data_dir))


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.index_category(ops.encode_players(tables.players(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.assemble_features(index_category(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scale_features(assemble_features(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scale_features(ops.split_train_test(assemble_features(spark, data_dir)), "split")


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = split_train_test(spark, data_dir)
    return (
        split.where(F.col("split") == "train").drop("split"),
        split.where(F.col("split") == "test").drop("split"),
    )


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return ops.model_summary(ops.fit_classifier(train))


def predict_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    return ops.predict_subscribers(ops.fit_classifier(train), test)


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.evaluate_classifier(predict_subscribers(spark, data_dir))


def subscriber_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.subscriber_prediction(tables.players(spark, data_dir))


def subscriber_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's penalty chosen by cross-validation on the training players, checked on the test players."""
    return ops.select_penalty(*_train_test(spark, data_dir))


def players_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.players_dedup_latest(tables.players(spark, data_dir))


def paid_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.paid_rate_by_country(tables.players(spark, data_dir))


def saved_subscriber_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The subscriber model of these players: trained and saved by the first call, only loaded by later ones."""
    players = tables.players(spark, data_dir)
    path = job_folder(spark, "subscriber_model", f"{feed_id(data_dir)}{players.agg(hash_sum(players)).first()[0]}")
    if not path_exists(spark, f"{path}/saved"):
        ops.train_subscriber_model(players).pipeline.write().overwrite().save(f"{path}/model")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/saved")
    return PipelineModel.load(f"{path}/model")


def subscriber_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each current player record with the saved subscriber model."""
    return ops.score_players(saved_subscriber_model(spark, data_dir), ops.players_dedup_latest(tables.players(spark, data_dir)))


def subscriber_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.subscriber_input_check(tables.players(spark, data_dir))
