"""Route segmentation by clustering normalized booking curves."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from farelake.functions.times import days_ahead
from farelake.operators.planning import DEFAULT_HORIZONS
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import materialize


def normalized_booking_curves(
    observations: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return each route's mean lowest fare per horizon, divided by its mean across horizons.

    Routes missing any horizon are dropped.
    """
    curve_cols = {days: f"shape_{days}" for days in sorted(horizons, reverse=True)}
    fare = col("min_price_usd").cast("double")
    means = [
        avg(when(days_ahead() == days, fare)).alias(name)
        for days, name in curve_cols.items()
    ]
    route_mean = sum(col(name) for name in curve_cols.values()) / len(curve_cols)
    curves = observations.groupBy(*ROUTE_KEY).agg(*means).dropna()
    return curves.select(
        *ROUTE_KEY,
        *[(col(name) / route_mean).alias(name) for name in curve_cols.values()],
    )


def cluster_routes(
    curves: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Assign each route a `segment` using the lowest-cost model from `n_init` k-means runs."""
    curves = materialize(curves)
    if curves.isEmpty():
        return curves.withColumn("segment", lit(None).cast("int"))
    feature_cols = [name for name in curves.columns if name not in ROUTE_KEY]
    features = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        curves
    )
    # The default block solver fails when there are fewer distinct curves than clusters.
    k_means = KMeans(k=n_clusters, predictionCol="segment", maxIter=100, solver="row")
    models = [k_means.setSeed(seed).fit(features) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
