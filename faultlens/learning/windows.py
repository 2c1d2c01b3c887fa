"""Outlier and outage models that train on historical log windows and score later ones."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import utc_hour
from faultlens.operators.detection import error_count_aggs, filter_timestamped_events
from faultlens.operators.timeline import SlidingAggregate, with_sliding_aggregates
from faultlens.rule import DEFAULT_RULE, AlertRule

OUTLIER_FEATURES = (
    "volume",
    "errors",
    "error_surge",
    "previous_errors",
    "other_failures",
)
OUTAGE_FEATURES = (
    *OUTLIER_FEATURES,
    "error_share",
    "previous_share",
    "sustained",
    "usual_volume",
)

# Prevents an infinite score when a feature has zero variance in the training data.
_MIN_STDDEV = 0.1


def build_window_features(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Build one feature row per non-empty window, using only that window and earlier ones."""
    other_failures = F.count_if((F.col("status_code") >= 400) & ~rule.is_error())
    counts = (
        filter_timestamped_events(events)
        .groupBy(rule.window_start())
        .agg(*error_count_aggs(rule), other_failures.alias("other_count"))
    )
    sliding_aggs = {
        "errors_before": SlidingAggregate(
            F.sum("error_count"), -rule.window, -rule.window
        ),
        "total_before": SlidingAggregate(
            F.sum("total_count"), -rule.window, -rule.window
        ),
        "total_lately": SlidingAggregate(
            F.sum("total_count"), -20 * rule.window, -rule.window
        ),
    }
    total = F.col("total_count")
    errors = F.col("error_count")
    features = {
        "volume": F.log1p(total),
        "errors": F.log1p(errors),
        "error_surge": errors / F.sqrt(total),
        "previous_errors": F.log1p("errors_before"),
        "other_failures": F.col("other_count") / F.sqrt(total),
        "error_share": errors / (total + 2),
        "previous_share": F.col("errors_before") / (F.col("total_before") + 2),
        "sustained": F.log1p(F.least(errors, "errors_before")),
        "usual_volume": F.log1p(F.col("total_lately") / 20),
    }
    features_df = (
        with_sliding_aggregates(counts, [], "window_start", sliding_aggs)
        .fillna(0)
        .withColumns(features)
    )
    return features_df.select("window_start", "total_count", *features)


def train_normal_profile(windows: DataFrame, path: str) -> None:
    """Save each feature's mean and standard deviation per hour of day and overall (null ``hour``)."""
    feature_stats = [
        F.struct(
            F.avg(name).alias("mean"),
            F.greatest(F.stddev_pop(name), F.lit(_MIN_STDDEV)).alias("deviation"),
        ).alias(name)
        for name in OUTLIER_FEATURES
    ]
    hourly = windows.withColumn("hour", utc_hour("window_start"))
    hourly.rollup("hour").agg(F.struct(*feature_stats).alias("normal")).write.parquet(
        path
    )


def score_outliers(windows: DataFrame, path: str) -> DataFrame:
    """Add ``outlier_score``: the L2 norm of the feature z-scores against that hour's saved profile.

    Hours unseen in training fall back to the overall profile. An empty profile gives a score of 0.
    """
    profile = windows.sparkSession.read.parquet(path)
    overall_baseline = profile.filter(F.col("hour").isNull()).select("normal").scalar()
    # Safe to broadcast: the profile has at most 25 rows.
    joined = windows.join(
        F.broadcast(profile), utc_hour("window_start") == F.col("hour"), "left"
    )
    baseline = F.col("normal")
    squared_z_scores = [
        ((F.col(name) - baseline[name].mean) / baseline[name].deviation) ** 2
        for name in OUTLIER_FEATURES
    ]
    score = F.coalesce(F.sqrt(_sum_columns(squared_z_scores)), F.lit(0.0)).alias(
        "outlier_score"
    )
    return joined.withColumn("normal", F.coalesce(baseline, overall_baseline)).select(
        *windows.columns, score
    )


def _sum_columns(columns: Sequence[Column]) -> Column:
    return sum(columns[1:], columns[0])


def train_outage_model(windows: DataFrame, path: str) -> None:
    """Fit and save a logistic regression for ``is_outage``.

    If only one class is present, save a constant model that predicts the positive rate instead.
    """
    training_df = windows.withColumn("label", F.col("is_outage").cast("double"))
    positive_rate = training_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        stages = [
            VectorAssembler(inputCols=list(OUTAGE_FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-3),
        ]
    else:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {positive_rate}D AS outage_probability FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(training_df).save(path)


def predict_outages(windows: DataFrame, path: str) -> DataFrame:
    """Add the ``outage_probability`` predicted by the saved model."""
    scored = PipelineModel.load(path).transform(windows)
    if "probability" in scored.columns:
        scored = scored.withColumn(
            "outage_probability", vector_to_array("probability")[1]
        )
    return scored.select(*windows.columns, "outage_probability")
