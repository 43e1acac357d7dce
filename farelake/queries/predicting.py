"""Queries that train a model on earlier run dates and evaluate it on later ones."""

import logging

from pyspark.sql import DataFrame, SparkSession

from farelake.models import advice, fares, segments
from farelake.queries.inputs import InputTables
from farelake.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)


def fair_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair fare for each offer in the last week, using a model trained on earlier weeks."""
    inputs = InputTables(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    predictions, metrics = fares.predict_fair_fares(
        inputs.offers("travel_class"), inputs.days_ago(7), model_dir
    )
    log.info("Fair fare model in %s: %s", model_dir.path, metrics)
    return predictions


def fare_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's lowest fares for the last week and return them with the actuals."""
    inputs = InputTables(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    forecast, metrics = fares.forecast_fares(
        inputs.observations(), inputs.horizons, inputs.days_ago(7), model_dir
    )
    log.info("Forecast model in %s: %s", model_dir.path, metrics)
    return forecast


def buy_or_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a buy-or-wait recommendation for each observation in the last two weeks."""
    inputs = InputTables(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    recommendations, roc_auc = advice.buy_or_wait(
        inputs.observations(), inputs.days_ago(14), model_dir
    )
    log.info(
        "Buy-or-wait model in %s: area under the ROC curve %s", model_dir.path, roc_auc
    )
    return recommendations


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes by their normalized booking curves."""
    return segments.cluster_routes(
        segments.normalized_booking_curves(InputTables(spark, data_dir).observations())
    )
