"""A log-price model with an intercept (`level`) per route and horizon, plus shared feature effects.

The shared effects come from a regression on hashed features, so their size is independent of feature
cardinality. The intercepts grow with the network, so they are kept as tables and joined for scoring.

Input rows require `days_ahead` and `length`, the nullable log of the journey's flying time. For
routes not seen in training, the intercept is estimated from `length`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    lit,
    log,
    var_pop,
    when,
)

from farelake.schemas import ROUTE_KEY
from farelake.sources.folders import Folder
from farelake.sources.scratch import materialize

_HASHED_FEATURES = 512
_RIDGE_PENALTY = 1e-4
# Shrinks the slope of intercept on length towards zero when route lengths have little variance.
_LENGTH_RIDGE_PENALTY = 0.01
# Pseudo-count used to shrink each horizon's intercept towards its route's intercept.
_PRIOR_ROWS = 3
_HORIZON_KEYS = [*ROUTE_KEY, "days_ahead"]


@dataclass(frozen=True)
class Accuracy:
    """Mean absolute error in log price for the model and the per-route geometric mean baseline."""

    rows: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class PriceModel:
    """Shared feature effects, with route and horizon intercepts fitted on the residuals."""

    effects: PipelineModel
    routes: DataFrame
    horizons: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, price_col: str, feature_cols: Sequence[str]
    ) -> PriceModel:
        """Fit on categorical `feature_cols`. `df` must be non-empty and is scanned repeatedly."""
        df = df.withColumn("log_price", log(price_col))
        route_means = df.groupBy(*ROUTE_KEY).agg(avg("log_price").alias("route_mean"))
        centred = df.join(materialize(route_means), ROUTE_KEY).withColumn(
            "label", col("log_price") - col("route_mean")
        )
        hasher = FeatureHasher(
            inputCols=feature_cols,
            categoricalCols=feature_cols,
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        regression = LinearRegression(
            predictionCol="effect",
            solver="normal",
            regParam=_RIDGE_PENALTY,
            standardization=False,
        )
        effects = Pipeline(stages=[hasher, regression]).fit(centred)
        # Fit intercepts on the residuals to control for each route's mix of classes or airlines.
        residuals = effects.transform(df).withColumn(
            "level", col("log_price") - col("effect")
        )
        routes = residuals.groupBy(*ROUTE_KEY).agg(
            avg("level").alias("level"),
            avg("log_price").alias("route_mean"),
            avg("length").alias("route_length"),
            count("*").alias("weight"),
        )
        horizons = residuals.groupBy(*_HORIZON_KEYS).agg(
            F.sum("level").alias("horizon_total"), count("*").alias("horizon_rows")
        )
        return cls(effects, routes, horizons)

    def save(self, folder: Folder) -> None:
        self.effects.save((folder / "effects").path)
        self.routes.write.parquet((folder / "routes").path)
        self.horizons.write.parquet((folder / "horizons").path)

    @classmethod
    def load(cls, folder: Folder) -> PriceModel:
        effects = PipelineModel.load((folder / "effects").path)
        read_parquet = folder.spark.read.parquet
        return cls(
            effects,
            read_parquet((folder / "routes").path),
            read_parquet((folder / "horizons").path),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_usd` and `baseline_usd`.

        The baseline is the route's geometric mean price, or the global one for unseen routes.
        """

        def weighted_mean(column: str) -> Column:
            weight = when(col(column).isNotNull(), col("weight"))
            return F.sum(col(column) * weight) / F.sum(weight)

        slope_expr = covar_pop("level", "route_length") / (
            var_pop("route_length") + _LENGTH_RIDGE_PENALTY
        )
        global_stats = self.routes.agg(
            slope_expr, *map(weighted_mean, ["level", "route_length", "route_mean"])
        )
        slope, global_intercept, mean_length, mean_log_price = map(
            lit, global_stats.first()
        )
        smoothed_total = col("horizon_total") + _PRIOR_ROWS * col("level")
        horizon_intercept = smoothed_total / (col("horizon_rows") + _PRIOR_ROWS)
        length_intercept = global_intercept + slope * (col("length") - mean_length)
        intercept = coalesce(
            horizon_intercept, "level", length_intercept, global_intercept
        )
        joined = df.join(self.routes, ROUTE_KEY, "left").join(
            self.horizons, _HORIZON_KEYS, "left"
        )
        return self.effects.transform(joined).select(
            *df.columns,
            exp(intercept + col("effect")).alias("predicted_usd"),
            exp(coalesce("route_mean", mean_log_price)).alias("baseline_usd"),
        )


def train_and_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    price_col: str,
    feature_cols: Sequence[str],
    folder: Folder,
) -> tuple[DataFrame, Accuracy]:
    """Fit a model, save it, and score `test_df` with the saved copy.

    Accuracy is computed on test rows with a non-null price. If `train_df` is empty, nothing is scored.
    """
    if train_df.isEmpty():
        empty_predictions = test_df.limit(0).withColumn(
            "predicted_usd", lit(None).cast("double")
        )
        return empty_predictions, Accuracy(0, None, None)
    PriceModel.fit(train_df, price_col, feature_cols).save(folder)
    predictions = materialize(PriceModel.load(folder).predict(test_df))
    errors = [
        avg(F.abs(log(c) - log(price_col))) for c in ("predicted_usd", "baseline_usd")
    ]
    return predictions.drop("baseline_usd"), Accuracy(
        *predictions.agg(count(price_col), *errors).first()
    )
