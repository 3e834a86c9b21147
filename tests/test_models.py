"""Tests comparing models with exact fits and with simple baselines on holdout data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, month

from meterline.models import anomalies, quotes, tips
from meterline.models.forecast import demand_forecast
from meterline.models.rhythms import zone_profile_clusters
from meterline.models.tariff import fare_tariff_fit
from meterline.operators.cleaning import deduplicate_trips, read_clean_trips
from meterline.sources.tables import read_table, table_path
from tests.support import query_with_views, assert_same_rows, make_trip

HOLDOUT_START = datetime(2024, 3, 11)
CARD_TRIPS_SQL = """
SELECT *, (tip_amount > 0)::INTEGER AS tipped
FROM kept_once WHERE payment_type = 1 AND isfinite(tip_amount)
"""


def test_tariffs_match_least_squares_fit(spark, data_dir):
    trips = query_with_views(data_dir, "FROM kept WHERE ratecodeid = 1")
    trips_by_borough = trips.groupby(trips.pickup_borough.fillna(""))
    fitted = {
        row.pickup_borough or "": row
        for row in fare_tariff_fit(spark, data_dir).collect()
    }
    assert fitted.keys() == {
        borough for borough, rows in trips_by_borough if len(rows) >= 30
    }
    for borough, row in fitted.items():
        rows = trips_by_borough.get_group(borough)
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows.trip_distance, rows.trip_duration_minutes]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, rows.fare_amount)
        assert row[1:] == pytest.approx(
            (len(rows), *coefficients, np.sqrt(rss / len(rows))), rel=1e-8
        )


def test_tariff_is_null_for_constant_or_collinear_features(spark, make_data):
    def make_priced_trip(zone, miles, minutes):
        fare = 3 + 2 * miles + 0.5 * minutes
        return make_trip(
            seconds=60 * minutes,
            trip_distance=miles,
            fare_amount=fare,
            pulocationid=zone,
        )

    trips = [make_priced_trip(1, 0.1 * n + 1, n % 7 + 1) for n in range(40)]
    trips += [make_priced_trip(4, 1.1, n + 1) for n in range(40)]
    trips += [make_priced_trip(6, 0.3 * n + 0.7, n + 1) for n in range(40)]
    fitted = {
        row[0]: row[2:]
        for row in fare_tariff_fit(spark, make_data(trips=trips)).collect()
    }
    assert fitted["Harbour"] == pytest.approx((3, 2, 0.5, 0), abs=1e-6)
    assert fitted["Évenholm"] == fitted["Upland"] == (None,) * 4


def add_baseline(
    result, trips: pd.DataFrame, target: str, keys: list[str]
) -> pd.DataFrame:
    """Join predictions to a baseline: the training-set mean of `target`, grouped by `keys`."""
    is_training = trips.tpep_pickup_datetime < HOLDOUT_START
    train_labels = trips[target].where(is_training)
    group_means = train_labels.groupby(
        [trips[key] for key in keys], dropna=False
    ).transform("mean")
    holdout = trips.assign(baseline=group_means.fillna(train_labels.mean()))[
        ~is_training
    ]
    predictions = result.toPandas()
    joined = predictions.merge(holdout, on=["trip_id", target], validate="one_to_one")
    assert len(joined) == len(predictions) == len(holdout)
    return joined


def test_fare_predictions_are_no_worse_than_route_baseline(spark, data_dir):
    result = quotes.upfront_fare_prediction(spark, data_dir)
    trips = query_with_views(data_dir, "FROM kept_once")
    rows = add_baseline(result, trips, "fare_amount", ["pulocationid", "dolocationid"])
    assert rows.predicted_fare.between(0, np.inf, inclusive="neither").all()
    error, baseline_error = (
        sum(abs(rows[c] - rows.fare_amount)) for c in ("predicted_fare", "baseline")
    )
    assert error <= baseline_error


def test_duration_predictions_are_no_worse_than_hour_and_distance_baseline(
    spark, data_dir
):
    result = quotes.duration_prediction(spark, data_dir)
    trips = query_with_views(
        data_dir, "SELECT *, floor(trip_distance) AS miles FROM kept_once"
    )
    rows = add_baseline(
        result, trips, "trip_duration_minutes", ["pickup_hour", "miles"]
    )
    assert rows.predicted_minutes.between(0, np.inf, inclusive="neither").all()
    actual = rows.trip_duration_minutes
    assert sum(abs(rows.predicted_minutes - actual)) <= sum(abs(rows.baseline - actual))


def test_tip_probabilities_are_no_worse_than_vendor_and_borough_baseline(
    spark, data_dir
):
    result = tips.tip_prediction(spark, data_dir)
    rows = add_baseline(
        result,
        query_with_views(data_dir, CARD_TRIPS_SQL),
        "tipped",
        ["vendorid", "pickup_borough"],
    )
    assert dict(result.dtypes)["tipped"] == "int"
    assert rows.tip_probability.between(0, 1).all()
    error, baseline_error = (
        sum((rows[c] - rows.tipped) ** 2) for c in ("tip_probability", "baseline")
    )
    assert error <= 1.02 * baseline_error


def test_tip_model_fits_one_weight_per_feature_at_high_cardinality(
    spark, make_data, output_dir
):
    def make_trips(first_id: int, **overrides) -> list[dict]:
        return [
            make_trip(first_id + n, vendorid=n, tip_amount=n % 2, **overrides)
            for n in range(2500)
        ]

    data_dir = make_data(trips=make_trips(0) + make_trips(10_000, start=HOLDOUT_START))
    rows = tips.tip_prediction(spark, data_dir, output_dir).collect()
    assert spark.read.parquet(f"{output_dir}/tip_model").count() == 2 * 2500 + 6
    assert all((row.tip_probability > 0.5) == row.tipped for row in rows)


PREDICTORS = [
    (quotes.upfront_fare_prediction, quotes.predict_fares, "fare_model", []),
    (
        quotes.duration_prediction,
        quotes.predict_durations,
        "duration_model",
        ["trip_distance"],
    ),
    (
        tips.tip_prediction,
        tips.predict_tips,
        "tip_model",
        ["vendorid", "passenger_count", "fare_amount"],
    ),
]


@pytest.mark.parametrize(("job", "predict", "model", "further_inputs"), PREDICTORS)
def test_saved_model_scores_trips_using_only_allowed_columns(
    spark, tiny_dir, output_dir, job, predict, model, further_inputs
):
    result = job(spark, tiny_dir, output_dir)
    output_columns = ["trip_id", result.columns[-1]]
    holdout = read_clean_trips(spark, tiny_dir).join(
        result.select("trip_id"), "trip_id"
    )
    input_columns = [
        "trip_id",
        "pulocationid",
        "dolocationid",
        "tpep_pickup_datetime",
        *further_inputs,
    ]
    requests = deduplicate_trips(holdout.select(input_columns))
    scored = predict(
        requests, read_table(spark, tiny_dir, "zones"), f"{output_dir}/{model}"
    )
    assert_same_rows(scored.select(output_columns), result.select(output_columns))


@pytest.mark.parametrize("job", [predictor[0] for predictor in PREDICTORS])
def test_predictions_require_one_training_trip_and_have_no_holdout_leakage(
    spark, make_data, job
):
    holdout_trip = make_trip(
        2, HOLDOUT_START, 3000, fare_amount=77.0, tip_amount=5.0, pulocationid=None
    )
    assert job(spark, make_data(trips=[holdout_trip])).first()[-1] is None
    train_label = 0 if job is tips.tip_prediction else 10
    assert job(spark, make_data(trips=[make_trip(1), holdout_trip])).first()[
        -1
    ] == pytest.approx(train_label)


def poisson_deviance(actual: pd.Series, predicted: pd.Series) -> float:
    return (
        2
        * (actual * np.log(actual.clip(lower=1) / predicted) - actual + predicted).sum()
    )


def assert_forecast_within_baseline_deviance(spark, data_dir: str) -> None:
    start = datetime(2024, 3, 25)
    trips = query_with_views(data_dir, "FROM kept WHERE pickup_zone_id IS NOT NULL")
    history = trips[
        trips.tpep_pickup_datetime.between(start - timedelta(84), start, "left")
    ]
    forecast = demand_forecast(spark, data_dir).toArrow().to_pandas()
    hours = pd.date_range(start, periods=168, freq="h")
    grid = pd.MultiIndex.from_product(
        [query_with_views(data_dir, "FROM zones").locationid, hours]
    )
    trips_by_zone_hour = trips.groupby(
        ["pickup_zone_id", trips.tpep_pickup_datetime.dt.floor("h")]
    )
    counts = trips_by_zone_hour.size().to_dict()
    assert sorted(forecast.iloc[:, :3].itertuples(index=False)) == sorted(
        (*zone_hour, counts.get(zone_hour, 0)) for zone_hour in grid
    )

    zone_counts = forecast.locationid.map(history.pickup_zone_id.value_counts()).fillna(
        0
    )
    hour_counts = forecast.hour_start.dt.hour.map(
        history.pickup_hour.value_counts()
    ).fillna(0)
    baseline = (zone_counts + 1) * (hour_counts + 1) / (84 * (len(history) + 24))
    assert forecast.predicted_trips.between(0, np.inf, inclusive="neither").all()
    actual = forecast.actual_trips
    predicted = forecast.predicted_trips
    assert poisson_deviance(actual, predicted) <= 1.02 * poisson_deviance(
        actual, baseline
    )


def read_input_records(data_dir: str) -> dict[str, list[dict]]:
    return {
        n: pq.read_table(table_path(data_dir, n)).to_pylist()
        for n in ("trips", "zones")
    }


def test_forecast_is_no_worse_than_zone_and_hour_baseline(spark, data_dir):
    assert_forecast_within_baseline_deviance(spark, data_dir)


def test_forecast_is_robust_to_single_day_demand_spike(spark, sample_dir, make_data):
    tables = read_input_records(sample_dir)
    for record in tables["trips"][::3]:
        if pickup := record["tpep_pickup_datetime"]:
            spike_pickup = pickup.replace(year=2024, month=2, day=14)
            record.update(
                make_trip(
                    record["trip_id"], spike_pickup, pulocationid=record["pulocationid"]
                )
            )
    assert_forecast_within_baseline_deviance(spark, make_data(**tables))


def test_forecast_has_no_leakage_from_forecast_week(spark, tiny_dir, make_data):
    tables = read_input_records(tiny_dir)
    start = datetime(2024, 3, 25)
    tables["trips"] = [
        t for t in tables["trips"] if (t["tpep_pickup_datetime"] or start) < start
    ]
    without_holdout = demand_forecast(spark, make_data(**tables))
    with_holdout = demand_forecast(spark, tiny_dir)
    assert_same_rows(
        without_holdout.drop("actual_trips"), with_holdout.drop("actual_trips")
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    trips = query_with_views(data_dir, "FROM kept WHERE pulocationid IS NOT NULL")
    counts = pd.crosstab(trips.pulocationid, trips.is_weekend * 24 + trips.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 20]
    result = (
        zone_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("pulocationid")
        .sort_index()
    )
    assert result.trip_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters = profiles.groupby(result.cluster_id)
    assert len(clusters) == min(4, len(profiles))
    for cluster_id, members in clusters:
        distances = np.sqrt(((profiles - members.mean()) ** 2).sum(axis=1))
        assert cluster_id == members.index.min()
        assert np.allclose(
            result.centre_distance[members.index], distances[members.index]
        )
        assert (result.centre_distance <= distances + 1e-9).all()


@pytest.mark.parametrize(("rhythms", "clusters"), [(1, 1), (3, 3), (5, 4)])
def test_cluster_count_is_capped_by_distinct_profile_count(
    spark, make_data, rhythms, clusters
):
    trips = [
        make_trip(z, datetime(2024, 1, 8, z % rhythms), pulocationid=z)
        for z in range(12)
    ] * 20
    rows = zone_profile_clusters(spark, make_data(trips=trips)).collect()
    assert len({row.cluster_id for row in rows}) == clusters


def test_every_clean_trip_has_one_finite_anomaly_score(spark, data_dir):
    scores = anomalies.trip_anomaly_scores(spark, data_dir).toPandas()
    assert sorted(scores.trip_id) == sorted(
        query_with_views(data_dir, "FROM kept_once").trip_id
    )
    assert scores.anomaly_score.between(0, np.inf, inclusive="left").all()


def test_detects_injected_anomalies_with_few_false_positives(
    spark, sample_dir, output_dir
):
    trips = deduplicate_trips(read_clean_trips(spark, sample_dir))
    zones = read_table(spark, sample_dir, "zones")
    in_march = month("file_month") == 3
    anomalies.fit_baselines(trips.where(~in_march), zones, output_dir)

    def score_scaled_trips(column: str, factor: float) -> pd.DataFrame:
        # The anomalies are synthetic, created by scaling one column of real records.
        scaled_trips = trips.where(in_march).withColumn(column, col(column) * factor)
        return anomalies.score_trips(scaled_trips, zones, output_dir).toPandas()

    assert score_scaled_trips("fare_amount", 1).is_anomaly.mean() < 0.03
    overcharged = score_scaled_trips("fare_amount", 2)
    assert (overcharged.is_anomaly & (overcharged.finding == "fare_high")).mean() > 0.9
    assert score_scaled_trips("trip_distance", 10).is_anomaly.mean() > 0.9
    assert score_scaled_trips("trip_duration_minutes", 8).is_anomaly.mean() > 0.9
