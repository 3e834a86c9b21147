"""Predict whether a card-paying passenger will tip, using logistic regression on trip features.

Cash tips aren't recorded, so only card payments are used for training and evaluation. The model is
stored as a table of features, such as `is_weekend={1}`, and their log-odds weights.
"""

import math
import posixpath
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat_ws, count, expr

from meterline.functions.money import is_finite
from meterline.models.features import (
    HOLDOUT_START_DATE,
    group_key,
    log_scale_band,
    split_by_pickup,
    with_location_and_time_features,
)
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.small import broadcast_if_small
from meterline.sources.sinks import replace_table
from meterline.sources.tables import create_inline_table, read_table
from meterline.sources.workspace import materialize, resolve_output_dir

CARD_PAYMENT = 1

# Each column group is one-hot encoded, with one weight per distinct value.
FEATURE_GROUPS = (
    ["vendorid"],
    ["pickup_borough"],
    ["vendorid", "pickup_borough"],
    ["pickup_hour"],
    ["is_weekend"],
    ["passenger_count"],
    ["fare_band"],
)
INTERCEPT_KEY = "every trip"

# Prior standard deviation of the log-odds weights. This regularizes the weights of rare features.
PRIOR_STDDEV = 0.3


def label_card_trips(clean_trips: DataFrame) -> DataFrame:
    """Filter to card payments with a recorded tip amount and add a 0/1 `tipped` label."""
    card_trips = clean_trips.filter(
        (col("payment_type") == CARD_PAYMENT) & is_finite("tip_amount")
    )
    return card_trips.withColumn("tipped", expr("int(tip_amount > 0)"))


def fit_tip_model(labelled: DataFrame, zones: DataFrame, path: str) -> None:
    """Fit and save a model on trips aggregated by feature values, equivalent to a per-trip fit."""
    columns = sorted({column for group in FEATURE_GROUPS for column in group})
    grouped = _build_features(labelled, zones).groupBy(*columns)
    tip_rates = grouped.agg(count("*").alias("trips"), avg("tipped").alias("share"))
    weights = _fit_weights(materialize(tip_rates, "tip-shares"))
    weights_df = create_inline_table(
        labelled.sparkSession, weights, "key long, trait string, weight double"
    )
    replace_table(weights_df.coalesce(1), path)


def predict_tips(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add `tip_probability`, which is null only if the training set was empty."""
    model = trips.sparkSession.read.parquet(path)
    intercept = model.filter(col("trait") == INTERCEPT_KEY).select("weight").scalar()
    weights = broadcast_if_small(model.select("key", "weight"))
    scored = _build_features(trips, zones).withColumn("log_odds", intercept)
    for columns in FEATURE_GROUPS:
        scored = (
            scored.join(weights, col("key") == _feature_key(columns), "left")
            .withColumn("log_odds", expr("log_odds + coalesce(weight, 0)"))
            .drop("key", "weight")
        )
    return scored.select(
        *trips.columns, expr("1 / (1 + exp(-log_odds)) AS tip_probability")
    )


def tip_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit and save a tip model on card trips before `held_out_from`, then score the holdout set."""
    labelled = label_card_trips(read_clean_trips(spark, data_dir))
    train_df, holdout_df = split_by_pickup(labelled, held_out_from)
    zones = read_table(spark, data_dir, "zones")
    path = posixpath.join(resolve_output_dir(spark, output_dir), "tip_model")
    fit_tip_model(train_df, zones, path)
    return predict_tips(holdout_df, zones, path).select(
        "trip_id", "tipped", "tip_probability"
    )


def _fit_weights(tip_rates: DataFrame) -> list[tuple[int | None, str, float]]:
    summary = tip_rates.agg(count("*"), F.sum("trips"), F.min("share"), F.max("share"))
    group_count, trip_count, min_rate, max_rate = summary.first()
    if not trip_count:
        return []
    if max_rate == 0 or min_rate == 1:
        # With only one label class, the solver's intercept would diverge to infinity.
        return [(None, INTERCEPT_KEY, math.inf if max_rate else -math.inf)]

    terms = array(
        *[
            concat_ws(" ", _feature_key(group), _feature_name(group))
            for group in FEATURE_GROUPS
        ]
    )
    terms_df = tip_rates.select(terms.alias("traits"), "trips", "share")
    max_vocab_size = group_count * len(FEATURE_GROUPS)
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=max_vocab_size
    )
    vectorizer_model = vectorizer.fit(terms_df)
    train_df = vectorizer_model.transform(terms_df).selectExpr(
        "features",
        "stack(2, 1D, trips * share, 0D, trips * (1 - share)) AS (label, weight)",
    )
    l2_penalty = 1 / (PRIOR_STDDEV**2 * trip_count)
    regression = LogisticRegression(
        weightCol="weight", regParam=l2_penalty, standardization=False
    )
    model = regression.fit(train_df)
    weights = [(None, INTERCEPT_KEY, model.intercept)]
    for term, weight in zip(
        vectorizer_model.vocabulary, model.coefficients.tolist(), strict=True
    ):
        key, feature_name = term.split(" ", 1)
        weights.append((int(key), feature_name, weight))
    return weights


def _build_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    fare_band = log_scale_band(col("fare_amount") + 1, per_doubling=1)
    return with_location_and_time_features(trips, zones).withColumn(
        "fare_band", fare_band
    )


def _feature_key(columns: list[str]) -> Column:
    return group_key(", ".join(columns), columns)


def _feature_name(columns: list[str]) -> Column:
    column_list = ", ".join(columns)
    return expr(f"'{column_list}=' || string(struct({column_list}))")
