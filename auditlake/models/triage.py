"""Score events for triage, using analyst verdicts or each principal's own history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import utc_timestamp
from auditlake.models.features import traits
from auditlake.operators.events import first_deliveries
from auditlake.sources.tables import read_table
from auditlake.workspace import scratch_folder, stored

# Event ids are random, so splitting on the last digit holds out a quarter of the verdicts.
_HOLDOUT_PATTERN = r"[0-3]\z"
# Distributed sums vary in their low-order bits between runs; round scores well above that noise.
_SCORE_DIGITS = 5
# Number of events a principal needs before its own history outweighs the global prior.
_PRIOR_EVENTS = 20.0


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each event."""
    return (
        labels.filter(F.col("suspicious").isNotNull())
        .groupBy("event_id")
        .agg(
            F.max_by("suspicious", F.struct("labelled_at", "label_id")).alias("verdict")
        )
    )


def with_features(df: DataFrame) -> DataFrame:
    """Hash the ``traits`` columns into a new fixed-size ``features`` vector column."""
    hasher = FeatureHasher(
        inputCols=list(traits()), outputCol="features", numFeatures=1 << 14
    )
    return hasher.transform(df)


def fit_classifier(train_df: DataFrame, model_dir: str) -> LogisticRegressionModel:
    """Fit a logistic regression of ``verdict`` on ``features`` and save it to a new directory.

    Returns the reloaded model. A freshly fitted one would serialize its training summary, and with
    it the whole session, into every task.
    """
    regression = LogisticRegression(regParam=0.005, standardization=False, maxIter=40)
    regression.fit(train_df.withColumn("label", F.col("verdict").cast("double"))).save(
        model_dir
    )
    return LogisticRegressionModel.load(model_dir)


def suspicion_scores(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each event's ``score``: the probability that an analyst would label it suspicious.

    ``split`` indicates whether its verdict was used for training (``train``), was held out for
    evaluation (``test``) or is missing (``unlabelled``).
    """
    split = (
        F.when(F.col("verdict").isNull(), "unlabelled")
        .when(F.col("event_id").rlike(_HOLDOUT_PATTERN), "test")
        .otherwise("train")
    )
    event_features = first_deliveries(
        events, *(feature.alias(name) for name, feature in traits().items())
    )
    df = stored(
        event_features.join(latest_verdicts(labels), "event_id", "left").withColumn(
            "split", split
        )
    )
    df = with_features(df)
    train_df = df.filter(F.col("split") == "train")

    score = F.lit(0.5)
    if train_df.select("verdict").distinct().count() == 2:
        model = fit_classifier(
            train_df, scratch_folder(events.sparkSession, "classifier")
        )
        df = model.transform(df)
        score = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
    return df.select("event_id", "split", "verdict", score.alias("score"))


def anomaly_scores(events: DataFrame, learn_before: str) -> DataFrame:
    """Score events at or after ``learn_before`` against a baseline of the earlier events.

    The ``score`` is the negative log-likelihood of the event's features. A feature value's
    probability is its frequency in the principal's own history, smoothed towards its global
    frequency, so a principal without history falls back to the global prior.
    """
    is_past = F.col("is_past")
    principal = F.col("principal")
    feature_hashes = F.array(
        *(F.xxhash64(F.lit(name), feature) for name, feature in traits().items())
    )
    event_features = stored(
        first_deliveries(
            events,
            principal,
            (F.col("event_time") < utc_timestamp(learn_before)).alias("is_past"),
            feature_hashes.alias("traits"),
        ).withColumn("habit", F.unhex(F.md5(F.to_json(F.struct(principal, "traits")))))
    )
    past_events = event_features.filter(is_past)
    principal_counts = stored(
        past_events.select(principal, F.explode("traits").alias("trait"))
        .groupBy(principal, "trait")
        .count()
    )
    global_counts = stored(
        principal_counts.groupBy("trait").agg(F.sum("count").alias("n_all"))
    )
    principal_totals = stored(
        past_events.groupBy(principal).agg(F.count("*").alias("n_past"))
    )

    # Activity is repetitive, so score each distinct (principal, features) combination once.
    prior = (F.col("n_all") + 0.5) / (past_events.count() + 1)
    likelihood = (F.col("count") + _PRIOR_EVENTS * prior) / (
        F.col("n_past") + _PRIOR_EVENTS
    )
    neg_log_likelihood = (-F.log(likelihood)).cast(f"decimal(8, {_SCORE_DIGITS})")
    scores = stored(
        event_features.filter(~is_past)
        .select("habit", principal, "traits")
        .distinct()
        .join(principal_totals, "principal", "left")
        .select("habit", principal, "n_past", F.explode("traits").alias("trait"))
        .join(principal_counts, ["principal", "trait"], "left")
        .join(global_counts, "trait", "left")
        .fillna(0, ["count", "n_all", "n_past"])
        .groupBy("habit")
        .agg(
            (F.max("n_past") > 0).alias("has_history"),
            F.sum(neg_log_likelihood).alias("score"),
        )
    )
    scored_events = event_features.filter(~is_past).join(scores, "habit")
    return scored_events.select(
        "event_id", principal, "has_history", F.col("score").cast("double")
    )


def classify_suspicious_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on analyst verdicts and score every event."""
    events = read_table(spark, data_dir, "audit_events")
    return suspicion_scores(events, read_table(spark, data_dir, "triage_labels"))


def score_unusual_activity(
    spark: SparkSession, data_dir: str, learn_before: str = "2024-03-15"
) -> DataFrame:
    """Learn an unsupervised baseline for each principal and score later events against it."""
    return anomaly_scores(read_table(spark, data_dir, "audit_events"), learn_before)
