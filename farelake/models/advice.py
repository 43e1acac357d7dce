"""Buy-or-wait advice: predict whether a departure's lowest fare drops at its next observation."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, lag, lead, lit, log, when

from farelake.functions.times import days_ahead
from farelake.operators.trends import series_window
from farelake.schemas import ROUTE_KEY, SEARCH_KEY
from farelake.sources.folders import Folder
from farelake.sources.scratch import materialize

_FEATURE_COLUMNS = [
    "above_usual",
    "above_next_horizon",
    "below_average",
    "last_change",
    "choice",
]


def _build_examples(observations: DataFrame) -> DataFrame:
    """Build each observation's label and point-in-time features, as of its run date."""
    log_fare = col("log_fare")
    expanding_window = (
        Window.partitionBy(*ROUTE_KEY, "days_ahead")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    horizon_window = Window.partitionBy(*ROUTE_KEY, "run_date").orderBy("days_ahead")
    derived_cols = {
        "above_usual": log_fare - col("usual"),
        "above_next_horizon": log_fare
        - coalesce(lag("usual").over(horizon_window), "usual"),
        "below_average": log("avg_price_usd") - log_fare,
        "choice": log("offer_count"),
        "label": col("fell").cast("double"),
    }
    return (
        observations.withColumns(
            {"days_ahead": days_ahead(), "log_fare": log("min_price_usd")}
        )
        .withColumns(
            {
                "fell": lead("min_price_usd").over(series_window())
                < col("min_price_usd"),
                "known_on": lead("run_date").over(series_window()),
                "last_change": coalesce(
                    log_fare - lag(log_fare).over(series_window()), lit(0.0)
                ),
                "usual": avg(log_fare).over(expanding_window),
            }
        )
        .withColumns(derived_cols)
        .select(
            *SEARCH_KEY, "fell", "label", "known_on", "days_ahead", *_FEATURE_COLUMNS
        )
    )


def _build_pipeline() -> Pipeline:
    horizon = ["days_ahead"]
    stages = [
        FeatureHasher(
            inputCols=horizon, categoricalCols=horizon, outputCol="step", numFeatures=64
        ),
        VectorAssembler(inputCols=["step", *_FEATURE_COLUMNS], outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages)


def buy_or_wait(
    observations: DataFrame, cutoff: date, model_dir: Folder
) -> tuple[DataFrame, float | None]:
    """Train on labels known by `cutoff`, save the model, and return advice for later observations.

    Also returns the ROC AUC over the holdout rows that already have a label. The advice is empty if
    there are no training rows.
    """
    examples = materialize(_build_examples(observations))
    training = examples.filter(col("known_on") <= cutoff)
    holdout = examples.filter(col("run_date") > cutoff)
    if training.isEmpty():
        scored = holdout.limit(0).withColumn(
            "fall_probability", lit(None).cast("double")
        )
    else:
        _build_pipeline().fit(training).save(model_dir.path)
        predictions = PipelineModel.load(model_dir.path).transform(holdout)
        scored = predictions.withColumn(
            "fall_probability", vector_to_array("probability")[1]
        )

    labelled = scored.dropna(subset="label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fall_probability")
    auc = None if labelled.isEmpty() else evaluator.evaluate(labelled)
    advice = when(col("fall_probability") > 0.5, "wait").otherwise("buy")
    return (
        scored.select(*SEARCH_KEY, "fell", "fall_probability", advice.alias("advice")),
        auc,
    )
