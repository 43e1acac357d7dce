"""Test the models on held-out data and on synthetic fares with known patterns."""

import itertools
from datetime import timedelta

import numpy as np
import pytest

from farelake.models import advice, fares, segments
from farelake.operators.ranking import daily_price_stats
from farelake.operators.staging import flatten_offers, stage_searches
from farelake.queries import predicting
from farelake.schemas import ROUTE_KEY, SEARCH_KEY, SERIES_KEY
from tests.support import (
    RUN_DATE,
    offer,
    make_raw_df,
    connect_duckdb,
    run_reference_sql,
    stored,
    values,
)

HORIZONS = (1, 7, 14, 30)
SHAPE_COLUMNS = ["shape_30", "shape_14", "shape_7", "shape_1"]


def split(data_dir, query_name, price_col, days):
    """Return a query's train and test rows with log prices, holding out the last `days` days."""
    connection = connect_duckdb(data_dir)
    [(latest_run_date,)] = connection.sql(
        "SELECT max(run_date) FROM flight_searches"
    ).fetchall()
    pdf = run_reference_sql(connection, query_name).to_pandas()
    pdf["log_price"] = np.log(pdf[price_col].astype(float))
    is_train = pdf.run_date <= latest_run_date - timedelta(days=days)
    return pdf[is_train], pdf[~is_train]


def compute_model_and_baseline_mae(train_pdf, scored_pdf, prediction_col):
    """Return the log-price MAE of the model and of a per-route training mean baseline."""
    route_means = train_pdf.groupby(ROUTE_KEY).log_price.mean().rename("baseline")
    baseline = scored_pdf.join(route_means, on=ROUTE_KEY).baseline.fillna(
        train_pdf.log_price.mean()
    )
    predictions = np.log(scored_pdf[prediction_col]), baseline
    return [
        (prediction - scored_pdf.log_price).abs().mean() for prediction in predictions
    ]


def make_search(route, day_offset, days_ahead, *offers):
    run_date = RUN_DATE + timedelta(days=day_offset)
    return stored(list(offers), route, run_date, run_date + timedelta(days=days_ahead))


def make_observations_df(spark, searches):
    return daily_price_stats(stage_searches(make_raw_df(spark, *searches)))


def test_fair_fare_model_beats_route_mean_on_holdout(spark, data_dir):
    train_pdf, test_pdf = split(data_dir, "stg_flights", "price_usd", days=7)
    predictions_pdf = predicting.fair_fare_model(spark, data_dir).toArrow().to_pandas()
    scored_pdf = test_pdf.merge(predictions_pdf, validate="one_to_one")
    assert len(scored_pdf) == len(test_pdf) == len(predictions_pdf)
    model_mae, baseline_mae = compute_model_and_baseline_mae(
        train_pdf, scored_pdf, "predicted_usd"
    )
    assert (
        np.isfinite(np.log(scored_pdf.predicted_usd)).all()
        and model_mae <= 0.85 * baseline_mae
    )


def test_fair_fare_model_learns_pattern_without_leaking_holdout_prices(spark, folder):
    def make_two_cabin_search(route, day, economy_price):
        first_class_offer = offer("AA2", 3 * economy_price, travel_class="First")
        return make_search(
            route,
            day,
            7,
            offer("AA1", economy_price, travel_class="Economy"),
            first_class_offer,
        )

    base_fares = {"A-B": 100, "B-C": 400}
    history = [
        make_two_cabin_search(route, day, usd)
        for route, usd in base_fares.items()
        for day in (0, 7)
    ]
    holdout = [
        make_two_cabin_search("A-B", 14, 1),
        make_search("NEW-X", 15, 3, {"price": 9}),
    ]
    offers_df = flatten_offers(
        stage_searches(make_raw_df(spark, *history, *holdout), "travel_class")
    )
    scored_df, metrics = fares.predict_fair_fares(
        offers_df, RUN_DATE + timedelta(days=7), folder / "model"
    )
    economy_usd, first_class_usd, unseen_usd = (
        usd for _, usd in values(scored_df, "price_usd", "predicted_usd")
    )
    assert (economy_usd, first_class_usd) == pytest.approx(
        (100, 300), rel=0.01
    ) and 100 < unseen_usd < 1200
    assert metrics.rows == 3 and (folder / "model").exists()


def test_forecast_covers_every_route_horizon_and_day_and_beats_route_mean(
    spark, data_dir
):
    train_pdf, test_pdf = split(data_dir, "daily_price_stats", "min_price_usd", days=7)
    forecast_pdf = predicting.fare_forecast(spark, data_dir).toArrow().to_pandas()
    assert len(forecast_pdf) == len(train_pdf.groupby(ROUTE_KEY)) * len(HORIZONS) * 7
    assert np.isfinite(np.log(forecast_pdf.forecast_usd)).all()

    days_ahead = [
        (row.departure_date - row.run_date).days for row in test_pdf.itertuples()
    ]
    scored_pdf = test_pdf.assign(days_ahead=days_ahead).merge(
        forecast_pdf, validate="one_to_one"
    )
    assert len(scored_pdf) == forecast_pdf.actual_usd.count()
    assert (scored_pdf.actual_usd == scored_pdf.min_price_usd).all()
    model_mae, baseline_mae = compute_model_and_baseline_mae(
        train_pdf, scored_pdf, "forecast_usd"
    )
    assert model_mae < baseline_mae


def test_forecast_learns_booking_curve_per_route(spark, folder):
    curves = {("A-X", 1): 200, ("A-X", 30): 100, ("B-X", 1): 100, ("B-X", 30): 200}
    searches = [
        make_search(route, day, days, offer("AA1", price))
        for ((route, days), price), day in itertools.product(curves.items(), range(42))
    ]
    cutoff = RUN_DATE + timedelta(days=41)
    forecast_df, _ = fares.forecast_fares(
        make_observations_df(spark, searches), (1, 30), cutoff, folder, days=1
    )
    predictions = [
        usd for *_, usd in values(forecast_df, "origin", "days_ahead", "forecast_usd")
    ]
    assert predictions == pytest.approx(list(curves.values()), rel=0.05)


def test_advice_ranks_price_drops_above_non_drops_on_holdout(spark, data_dir):
    _, test_pdf = split(data_dir, "daily_price_stats", "min_price_usd", days=14)
    next_log_price = (
        test_pdf.sort_values("run_date").groupby(SERIES_KEY).log_price.shift(-1)
    )
    advice_pdf = predicting.buy_or_wait(spark, data_dir).toArrow().to_pandas()
    scored_pdf = test_pdf.assign(following=next_log_price).merge(
        advice_pdf, on=SEARCH_KEY, validate="one_to_one"
    )
    assert len(scored_pdf) == len(test_pdf) == len(advice_pdf)
    assert scored_pdf.fall_probability.between(0, 1).all()
    assert ((scored_pdf.advice == "wait") == (scored_pdf.fall_probability > 0.5)).all()
    assert (scored_pdf.fell.isna() == scored_pdf.following.isna()).all()

    labelled_pdf = scored_pdf.dropna(subset="fell")
    is_drop = labelled_pdf.fell.astype(bool)
    assert (is_drop == (labelled_pdf.following < labelled_pdf.log_price)).all()
    pos_scores, neg_scores = (
        labelled_pdf.fall_probability[mask].to_numpy() for mask in (is_drop, ~is_drop)
    )
    assert np.greater.outer(pos_scores, neg_scores).mean() >= 0.62


def test_advice_does_not_leak_future_observations(spark, folder):
    cutoff, as_of_date = (RUN_DATE + timedelta(days=day) for day in (20, 25))

    def predict_probabilities(model_name, future_multiplier):
        searches = [
            make_search(
                "A-B",
                day,
                days,
                offer("AA1", price * (future_multiplier if day > 25 else 1)),
            )
            for day, days in itertools.product(range(35), HORIZONS)
            for price in [100 + (day * 37 + days * 11) % 60]
        ]
        advice_df, _ = advice.buy_or_wait(
            make_observations_df(spark, searches), cutoff, folder / model_name
        )
        as_of_df = advice_df.where(advice_df.run_date <= as_of_date)
        return [row[-1] for row in values(as_of_df, *SEARCH_KEY, "fall_probability")]

    probabilities = predict_probabilities("plain", 1)
    assert len(set(probabilities)) > 1 and predict_probabilities(
        "dearer", 9
    ) == pytest.approx(probabilities)


def test_advice_handles_history_without_price_drops(spark, folder):
    searches = [
        make_search("A-B", day, 30 - day, offer("AA1", 100)) for day in (0, 16, 23)
    ]
    cutoff = RUN_DATE + timedelta(days=16)
    advice_df, auc = advice.buy_or_wait(
        make_observations_df(spark, searches), cutoff, folder / "model"
    )
    assert values(advice_df, "fell", "advice") == [(None, "buy")] and auc is None


def test_clusters_are_compact_and_routes_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    routes_pdf = predicting.route_segments(spark, data_dir).toArrow().to_pandas()
    features = routes_pdf[SHAPE_COLUMNS].to_numpy()
    centroids = routes_pdf.groupby("segment")[SHAPE_COLUMNS].mean()
    assert np.allclose(features.mean(axis=1), 1) and list(centroids.index) == [
        0,
        1,
        2,
        3,
    ]
    sq_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(routes_pdf)), routes_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_clusters_depend_on_curve_shape_not_price_level(spark):
    curves = {
        "A-X": [4, 3, 2, 1],
        "B-X": [400, 300, 200, 100],
        "C-X": [7] * 4,
        "D-X": [1, 2, 3],
    }
    searches = [
        make_search(route, 0, days, offer("AA1", price))
        for route, prices in curves.items()
        for days, price in zip(HORIZONS, prices)
    ]
    clustered_df = segments.cluster_routes(
        segments.normalized_booking_curves(make_observations_df(spark, searches))
    )
    cheap, expensive, flat = values(clustered_df, "origin", "segment", *SHAPE_COLUMNS)
    assert (
        cheap[2:] == pytest.approx((0.4, 0.8, 1.2, 1.6))
        and cheap[1] == expensive[1] != flat[1]
    )
