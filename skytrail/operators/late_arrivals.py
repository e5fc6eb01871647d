"""Will a flight arrive late? Learned from earlier months, tested on the latest."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from skytrail.operators.players import feature_scaler, probability_auc, subscriber_classifier

#: What is known when a flight takes off.
KNOWN_AT_TAKE_OFF = ["DepDelay", "TaxiOut", "CRSElapsedTime", "Distance"]
LATE_MINUTES = 15


def late_arrival_prediction(flights: DataFrame, late_minutes: int = LATE_MINUTES, max_iter: int = 50) -> DataFrame:
    """How well a classifier tells flights that arrive ``late_minutes`` or more late, as one row.

    Records with a null in the date's month, the inputs or ArrDelay are left out; repeats count. Test rows are
    those of the latest month, all earlier ones train the scaler and the classifier. Returns ``train_rows``,
    ``test_rows``, ``late_rows`` (late test rows), ``accuracy`` at probability 0.5 and ``auc``; both are null if
    training or test rows lack either label.
    """
    month = F.col("Year") * 12 + F.col("Month")
    late = (F.col("ArrDelay") >= late_minutes).cast("double")
    rows = flights.dropna(subset=["Year", "Month", "ArrDelay", *KNOWN_AT_TAKE_OFF])
    rows = rows.select(month.alias("month"), late.alias("late"), *KNOWN_AT_TAKE_OFF)
    latest = rows.agg(F.max("month")).first()[0]
    train, test = rows.where(F.col("month") < F.lit(latest)), rows.where(F.col("month") == F.lit(latest))
    counts = rows.agg(
        F.count_if(F.col("month") < F.lit(latest)).alias("train"),
        F.count_if((F.col("month") < F.lit(latest)) & (F.col("late") == 1)).alias("train_late"),
        F.count_if(F.col("month") == F.lit(latest)).alias("test"),
        F.count_if((F.col("month") == F.lit(latest)) & (F.col("late") == 1)).alias("test_late"),
    ).first()
    accuracy = auc = None
    if 0 < counts.train_late < counts.train and 0 < counts.test_late < counts.test:
        stages = [
            VectorAssembler(inputCols=KNOWN_AT_TAKE_OFF, outputCol="at_take_off"),
            feature_scaler("at_take_off", "at_take_off_scaled"),
            subscriber_classifier(max_iter, reg_param=0.0, features_col="at_take_off_scaled", label_col="late"),
        ]
        told = Pipeline(stages=stages).fit(train).transform(test).select("late", "prediction", "probability")
        told = told.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accuracy = told.agg(F.avg((F.col("late") == F.col("prediction")).cast("double"))).first()[0]
            auc = float(probability_auc("late").evaluate(told))
        finally:
            told.unpersist()
    return flights.sparkSession.createDataFrame(
        [(counts.train, counts.test, counts.test_late, accuracy, auc)],
        "train_rows bigint, test_rows bigint, late_rows bigint, accuracy double, auc double",
    )
