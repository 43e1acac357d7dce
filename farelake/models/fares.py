"""Fair fare predictions for offers and fare forecasts for routes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log, weekday, when

from farelake.functions.times import MINUTES_PER_DAY, days_ahead
from farelake.models.price_model import Accuracy, train_and_predict
from farelake.operators.planning import WatchList, build_search_grid
from farelake.schemas import ROUTE_KEY, SEARCH_KEY
from farelake.sources.folders import Folder
from farelake.sources.scratch import materialize

_TIMING_FEATURES = ["days_ahead", "weekday"]
_PLAUSIBLE_FLYING_MINUTES = (15, 2 * MINUTES_PER_DAY)


def _add_timing_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"days_ahead": days_ahead(), "weekday": weekday("departure_date")}
    )


def _estimate_journey_length() -> Column:
    """Estimate the log of total flying minutes, or null if the estimate is implausible.

    Staging keeps only the first leg's duration, so all legs are assumed to be equally long.
    """
    minutes = col("duration_minutes").cast("double") * (col("stops") + 1)
    return when(minutes.between(*_PLAUSIBLE_FLYING_MINUTES), log(minutes))


def predict_fair_fares(
    offers: DataFrame, cutoff: date, model_folder: Folder
) -> tuple[DataFrame, Accuracy]:
    """Train on offers up to and including `cutoff` and compute `predicted_usd` for later offers.

    A price well below the prediction indicates a bargain. `offers` must include `travel_class`.
    """
    feature_cols = [*_TIMING_FEATURES, "airline", "travel_class", "stops"]
    required_cols = ["search_id", *ROUTE_KEY, "run_date", "price_usd", *feature_cols]
    df = materialize(
        _add_timing_features(offers).select(
            *required_cols, _estimate_journey_length().alias("length")
        )
    )
    is_train = col("run_date") <= cutoff
    predictions, accuracy = train_and_predict(
        df.filter(is_train),
        df.filter(~is_train),
        "price_usd",
        feature_cols,
        model_folder,
    )
    return (
        predictions.select("search_id", "airline", "price_usd", "predicted_usd"),
        accuracy,
    )


def forecast_fares(
    observations: DataFrame,
    horizons: Sequence[int],
    cutoff: date,
    model_folder: Folder,
    days: int = 7,
) -> tuple[DataFrame, Accuracy]:
    """Forecast each known route's lowest fare at every horizon for the days after `cutoff`.

    Observations after `cutoff` are used only as `actual_usd`, to evaluate the forecast.
    """
    fares = materialize(
        observations.select(*SEARCH_KEY, col("min_price_usd").alias("actual_usd"))
    )
    train_df = fares.filter(col("run_date") <= cutoff)
    forecast_dates = [cutoff + timedelta(days=day + 1) for day in range(days)]
    search_grid = build_search_grid(
        WatchList(train_df, tuple(horizons)), forecast_dates
    ).select(*SEARCH_KEY)
    test_df = search_grid.join(
        fares.filter(col("run_date") > cutoff), SEARCH_KEY, "left"
    )
    # Only routes seen in training are forecast, so the `length` fallback is not needed.
    train_df, test_df = (
        _add_timing_features(df).withColumn("length", lit(None).cast("double"))
        for df in (train_df, test_df)
    )
    predictions, accuracy = train_and_predict(
        train_df, test_df, "actual_usd", _TIMING_FEATURES, model_folder
    )
    forecast = col("predicted_usd").alias("forecast_usd")
    return (
        predictions.select(
            *ROUTE_KEY, "days_ahead", "run_date", "actual_usd", forecast
        ),
        accuracy,
    )
