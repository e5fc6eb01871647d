"""Player features and the paying-subscriber classifier, on ``pyspark.ml``.

The job encodes gender and the paid flag as 0/1, numbers countries by frequency,
assembles nine features in a fixed order, standardises them, splits 90/10, fits
an elastic-net logistic regression on the training rows and measures it on the
test rows. The country indexer and the scaler are fitted on all rows before the
split, so train and test rows share one numbering and one scale. Fitted stages are
kept in one ``PipelineModel`` so that new players can be scored without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The nine model inputs, in the order the features vector holds them.
FEATURES = ["gender", "age", "country_index", "friend_count", "lifetime", "game1", "game2", "game3", "game4"]

ENCODED_COLUMNS = [
    "gender", "age", "country", "friend_count", "lifetime", "game1", "game2", "game3", "game4", "paid_customer",
]
LABEL = "paid_customer"


# ---------------------------------------------------------------------------
# Feature preparation
# ---------------------------------------------------------------------------

def encode_players(players: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten model columns. Exactly ``male`` and ``yes`` become 1.0; anything else, NULL included, 0.0.

    ``keep`` carries extra columns (such as the player id) in front.
    """
    return players.select(
        *keep,
        F.when(F.col("gender_str") == "male", 1.0).otherwise(0.0).alias("gender"),
        "age", "country", "friend_count", "lifetime", "game1", "game2", "game3", "game4",
        F.when(F.col("paid_customer_str") == "yes", 1.0).otherwise(0.0).alias("paid_customer"),
    )


ENCODE_PLAYERS_SQL = """
SELECT CASE WHEN gender_str = 'male' THEN 1.0 ELSE 0.0 END AS gender, age, country, friend_count,
       lifetime, game1, game2, game3, game4,
       CASE WHEN paid_customer_str = 'yes' THEN 1.0 ELSE 0.0 END AS paid_customer
FROM players
"""


def country_indexer(handle_invalid: str = "skip") -> StringIndexer:
    """Countries numbered by frequency, most frequent 0, ties alphabetically."""
    return StringIndexer(
        inputCol="country", outputCol="country_index",
        stringOrderType="frequencyDesc", handleInvalid=handle_invalid,
    )


def fit_country_index(encoded: DataFrame) -> StringIndexerModel:
    """Fit the country numbering on the rows with a country (only label counts reach the driver)."""
    return country_indexer().fit(encoded.where(F.col("country").isNotNull()))


def index_category(encoded: DataFrame, strict: bool = False) -> DataFrame:
    """Append ``country_index`` (0.0 for the most frequent country).

    Rows without a country are dropped; with ``strict`` the job fails on them.
    """
    if strict:
        return country_indexer("error").fit(encoded).transform(encoded)
    with_country = encoded.where(F.col("country").isNotNull())
    return fit_country_index(with_country).transform(with_country)


INDEX_CATEGORY_SQL = """
WITH e AS (""" + ENCODE_PLAYERS_SQL + """), l AS (
  SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS idx
  FROM e WHERE country IS NOT NULL GROUP BY country
)
SELECT e.*, CAST(l.idx AS DOUBLE) AS country_index FROM e JOIN l ON l.country = e.country
"""


def feature_assembler(strict: bool = False) -> VectorAssembler:
    """The nine inputs as one vector; a row with a NULL input is skipped, or fails the job if ``strict``."""
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error" if strict else "skip")


def assemble_features(indexed: DataFrame, strict: bool = False) -> DataFrame:
    """``features`` as an array of the nine inputs in fixed order, with the label."""
    return feature_assembler(strict).transform(indexed).select(
        vector_to_array("features").alias("features"), LABEL
    )


ASSEMBLE_FEATURES_SQL = """
WITH i AS (""" + INDEX_CATEGORY_SQL + """)
SELECT [gender, age, country_index, friend_count, lifetime, game1, game2, game3, game4] AS features, paid_customer
FROM i WHERE gender IS NOT NULL AND age IS NOT NULL AND country_index IS NOT NULL AND friend_count IS NOT NULL
  AND lifetime IS NOT NULL AND game1 IS NOT NULL AND game2 IS NOT NULL AND game3 IS NOT NULL AND game4 IS NOT NULL
"""


def feature_scaler(input_col: str = "features", output_col: str = "scaled") -> StandardScaler:
    """Centre to mean 0 and scale to unit sample standard deviation (a constant feature becomes 0)."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)


def scale_features(assembled: DataFrame, *keep: str) -> DataFrame:
    """Standardise an array column ``features`` fitted on all rows; returns ``scaled_features``.

    The label and the columns named in ``keep`` pass through.
    """
    vec = assembled.select(array_to_vector("features").alias("features"), LABEL, *keep)
    model = feature_scaler().fit(vec)
    return model.transform(vec).select(vector_to_array("scaled").alias("scaled_features"), LABEL, *keep)


def split_train_test(df: DataFrame, weights: tuple[float, float] = (0.9, 0.1), seed: int = 10,
                     key_cols: list[str] | None = None) -> DataFrame:
    """Mark each row ``train`` or ``test`` at random with the given weights and seed.

    The draw is a seeded 64-bit hash of the row's key columns (all columns by
    default), scaled to [0, 1). Unlike ``randomSplit`` it does not depend on how the
    data is partitioned or ordered and needs one pass. Split rows before scaling them:
    the last bits of scaled values follow the order in which Spark sums the column.
    """
    cols = key_cols or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    share = weights[0] / (weights[0] + weights[1])
    return df.withColumn("split", F.when(u < F.lit(share), F.lit("train")).otherwise(F.lit("test")))


# ---------------------------------------------------------------------------
# Model
# ---------------------------------------------------------------------------

def subscriber_classifier(max_iter: int = 5, reg_param: float = 0.3, elastic_net: float = 0.8,
                          threshold: float = 0.5, features_col: str = "scaled", label_col: str = LABEL) -> LogisticRegression:
    """Binary logistic regression with an elastic-net penalty."""
    return LogisticRegression(
        featuresCol=features_col, labelCol=label_col, maxIter=max_iter, regParam=reg_param,
        elasticNetParam=elastic_net, threshold=threshold, family="binomial",
    )


def fit_classifier(train: DataFrame, **settings) -> LogisticRegressionModel:
    """Fit on rows holding ``scaled_features`` (array) and the label."""
    vec = train.select(array_to_vector("scaled_features").alias("scaled"), LABEL)
    return subscriber_classifier(**settings).fit(vec)


def model_summary(model: LogisticRegressionModel) -> DataFrame:
    """One row describing a fitted classifier: intercept, the nine weights by feature, and the settings."""
    spark = _session()
    return spark.createDataFrame(
        [(float(model.intercept), [float(x) for x in model.coefficients.toArray()], FEATURES,
          model.getRegParam(), model.getElasticNetParam(), model.getMaxIter(), model.getThreshold())],
        "intercept double, coefficients array<double>, features array<string>, reg_param double, "
        "elastic_net double, max_iter int, threshold double",
    )


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def predict_subscribers(model: LogisticRegressionModel, test: DataFrame) -> DataFrame:
    """Raw score b + w·x, probability of paying and the 0/1 prediction at the model's threshold."""
    vec = test.withColumn("scaled", array_to_vector("scaled_features"))
    out = model.transform(vec)
    return out.select(
        "scaled_features", LABEL,
        vector_to_array("rawPrediction")[1].alias("raw_score"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Test rows, AUC of the hard predictions, accuracy and AUC of the probabilities; one row.

    The hard-prediction AUC equals (TPR + TNR) / 2 and comes from one aggregate.
    The probability AUC uses ``BinaryClassificationEvaluator`` with every distinct
    score as a threshold (``numBins=0``), a distributed sort, so tied scores count
    one half. Both AUCs are NULL when the rows lack either label.
    """
    spark = predictions.sparkSession
    label, pred = F.col(LABEL), F.col("prediction")
    c = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == 1.0).alias("pos"),
        F.count_if(label != 1.0).alias("neg"),
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((label != 1.0) & (pred != 1.0)).alias("tn"),
        F.count_if(label == pred).alias("hits"),
    ).first()
    n, pos, neg = c["n"], c["pos"], c["neg"]
    auc_hard = auc = None
    if pos and neg:
        auc_hard = 0.5 * (c["tp"] / pos + c["tn"] / neg)
        auc = probability_auc().evaluate(predictions)
    accuracy = (c["hits"] / n) if n else None
    return spark.createDataFrame(
        [(n, auc_hard, accuracy, None if auc is None else float(auc))],
        "test_rows bigint, auc_hard double, accuracy double, auc double",
    )


# The classifier's own penalty and lighter ones.
PENALTIES = [0.0, 0.01, 0.1, 0.3]


def probability_auc(label_col: str = LABEL) -> BinaryClassificationEvaluator:
    """Area under ROC of the probabilities, with every distinct score as a threshold: ties count one half."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label_col, metricName="areaUnderROC", numBins=0)


def _has_both_labels(rows: DataFrame) -> bool:
    return rows.select(LABEL).distinct().count() == 2


def select_penalty(train: DataFrame, test: DataFrame, penalties: list[float] = PENALTIES, folds: int = 3, seed: int = 10) -> DataFrame:
    """Compare penalties of the subscriber classifier by cross-validation on the training rows.

    Both tables hold ``scaled_features`` and the label. Folds follow a seeded hash of the row. ``cv_auc`` is the
    mean area under ROC over the folds, ``test_auc`` that on the test rows after a fit on all training rows.
    ``chosen`` marks the largest cv_auc, among equals the larger penalty; test rows play no part in it. An area
    is null where the rows it needs lack either label.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "scaled_features", LABEL), F.lit(folds)).cast("int")
    train = train.select(array_to_vector("scaled_features").alias("scaled"), LABEL, fold.alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    test = test.select(array_to_vector("scaled_features").alias("scaled"), LABEL)
    evaluator, classifier = probability_auc(), subscriber_classifier()
    settings = ParamGridBuilder().addGrid(classifier.regParam, penalties).build()
    try:
        in_folds = train.groupBy("fold").agg(F.count_distinct(LABEL).alias("labels")).where("labels = 2").count()
        cv_auc = [None] * len(penalties)
        if in_folds == folds:
            search = CrossValidator(
                estimator=classifier, estimatorParamMaps=settings, evaluator=evaluator, numFolds=folds, foldCol="fold", parallelism=4
            )
            cv_auc = [float(a) for a in search.fit(train).avgMetrics]
        test_auc = [None] * len(penalties)
        if _has_both_labels(train) and _has_both_labels(test):
            test_auc = [float(evaluator.evaluate(classifier.fit(train, s).transform(test))) for s in settings]
    finally:
        train.unpersist()
    chosen = max(range(len(penalties)), key=lambda i: (-1.0 if cv_auc[i] is None else cv_auc[i], penalties[i]))
    rows = [(p, cv, on_test, i == chosen) for i, (p, cv, on_test) in enumerate(zip(penalties, cv_auc, test_auc))]
    return train.sparkSession.createDataFrame(rows, "penalty double, cv_auc double, test_auc double, chosen boolean")


# ---------------------------------------------------------------------------
# The whole job
# ---------------------------------------------------------------------------

@dataclass
class SubscriberModel:
    """Fitted stages: country indexer, assembler, scaler and classifier, as one PipelineModel."""

    pipeline: PipelineModel
    train_rows: int
    test_rows: int
    quality: DataFrame

    def score(self, players: DataFrame, key: str = "cid") -> DataFrame:
        """Scores of players, see ``score_players``."""
        return score_players(self.pipeline, players, key)


def score_players(pipeline: PipelineModel, players: DataFrame, key: str = "cid") -> DataFrame:
    """Probability of paying and 0/1 prediction per player, with fitted stages only.

    Players with no country, a NULL model input or a country the indexer never
    saw are left out.
    """
    encoded = encode_players(players, keep=(key,)).where(F.col("country").isNotNull())
    return pipeline.transform(encoded).select(
        key,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def train_subscriber_model(players: DataFrame, weights: tuple[float, float] = (0.9, 0.1), seed: int = 10,
                           fit_on: str = "all", **settings) -> SubscriberModel:
    """Encode, index, assemble and scale, split, fit on train, evaluate on test.

    The encoded rows are split, so the split stays the same however the players are
    partitioned. ``fit_on="all"`` (default) fits the country indexer and the scaler on
    every row; ``fit_on="train"`` fits both on the training rows only, so nothing about the test rows leaks into
    the features; test rows with a country unseen in training are then skipped.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    encoded = encode_players(players).where(F.col("country").isNotNull())
    marked = split_train_test(encoded, weights, seed)
    fit_rows = marked.where(F.col("split") == "train") if fit_on == "train" else marked
    indexer = fit_country_index(fit_rows)
    assembler = feature_assembler()
    scaler = feature_scaler().fit(assembler.transform(indexer.transform(fit_rows)))
    scaled = scaler.transform(assembler.transform(indexer.transform(marked))).select(
        vector_to_array("scaled").alias("scaled_features"), LABEL, "split"
    )
    split = scaled.persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        train = split.where(F.col("split") == "train").drop("split")
        test = split.where(F.col("split") == "test").drop("split")
        classifier = fit_classifier(train, **settings)
        quality = evaluate_classifier(predict_subscribers(classifier, test))
        counts = split.groupBy().agg(
            F.count_if(F.col("split") == "train").alias("train"),
            F.count_if(F.col("split") == "test").alias("test"),
        ).first()
    finally:
        split.unpersist()
    classifier.setFeaturesCol("scaled")
    pipeline = PipelineModel(stages=[indexer, assembler, scaler, classifier])
    return SubscriberModel(pipeline, int(counts["train"] or 0), int(counts["test"] or 0), quality)


def subscriber_prediction(players: DataFrame, **settings) -> DataFrame:
    """The whole job as one row: train and test rows, auc_hard, accuracy and auc."""
    model = train_subscriber_model(players, **settings)
    q = model.quality.first()
    return players.sparkSession.createDataFrame(
        [(model.train_rows, q["test_rows"], q["auc_hard"], q["accuracy"], q["auc"])],
        "train_rows bigint, test_rows bigint, auc_hard double, accuracy double, auc double",
    )


# ---------------------------------------------------------------------------
# Player tables
# ---------------------------------------------------------------------------

def players_dedup_latest(players: DataFrame) -> DataFrame:
    """One record per player id: the one with the largest lifetime (NULL lowest).

    A ``max`` over a struct led by the lifetime is a partial aggregate, so a player
    exported many times collapses map-side; among equal lifetimes the struct order
    picks one record deterministically.
    """
    cols = [c for c in players.columns]
    rank_key = F.coalesce(F.col("lifetime"), F.lit(float("-inf")))
    best = F.max(F.struct(rank_key.alias("__k"), *[F.col(c) for c in cols if c != "cid"])).alias("best")
    return players.groupBy("cid").agg(best).select("cid", *[F.col(f"best.{c}").alias(c) for c in cols if c != "cid"]).select(*cols)


def paid_rate_by_country(players: DataFrame) -> DataFrame:
    """Players, paying players (exactly ``yes``) and their share, per country."""
    return (
        players.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.count_if(F.col("paid_customer_str") == "yes").alias("paying"),
        )
        .withColumn("paid_rate", (F.col("paying") / F.col("players")).cast("double"))
    )


PAID_RATE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS players, count(*) FILTER (WHERE paid_customer_str = 'yes') AS paying,
       CAST(count(*) FILTER (WHERE paid_customer_str = 'yes') AS DOUBLE) / count(*) AS paid_rate
FROM players WHERE country IS NOT NULL GROUP BY country
"""


# The record kept per cid above: largest lifetime (NULL lowest), then the other
# columns in export order, NULL lowest.
LATEST_PLAYER_RECORD_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY coalesce(lifetime, '-inf'::DOUBLE) DESC, {rest}) AS rn
  FROM players
) WHERE rn = 1
""".format(rest=", ".join(
    f"{c} DESC NULLS LAST" for c in ["cname", "email", "gender_str", "age", "address", "country", "register_date",
                                     "friend_count", "lifetime", "game1", "game2", "game3", "game4", "revenue",
                                     "paid_customer_str"]))


#: What the subscriber model needs a value in; gender and the paid flag are encoded as 0 when null.
REQUIRED_COLUMNS = ["country", "age", "friend_count", "lifetime", "game1", "game2", "game3", "game4"]


def subscriber_input_check(players: DataFrame) -> DataFrame:
    """Player records on which strict indexing and assembling would fail, with the missing columns."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]))
    return players.select("cid", missing.alias("missing")).where(F.size("missing") > 0)


SUBSCRIBER_INPUT_CHECK_SQL = """
SELECT * FROM (SELECT cid, list_filter([{flags}], lambda x: x IS NOT NULL) AS missing FROM players) WHERE len(missing) > 0
""".format(flags=", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED_COLUMNS))
