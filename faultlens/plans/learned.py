"""Queries that train a model on the stored data and apply it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.times import shift_time
from faultlens.learning import blame, streams, templates, topics, windows
from faultlens.operators.outages import label_outages
from faultlens.operators.ranking import newest
from faultlens.sources.inputs import STORED_DIMENSIONS, load
from faultlens.sources.scratch import materialize, new_scratch_path

# The most recent period of data, held out from training and used for scoring.
HOLDOUT_PERIOD = timedelta(hours=48)


def _training_cutoff(df: DataFrame, time_col: str) -> Column:
    return shift_time(F.lit(newest(df, time_col)).cast("timestamp"), -HOLDOUT_PERIOD)


def _load_labelled_windows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    """Return the log windows with their features and labels, and the training cutoff time."""
    events = load(spark, data_dir, "service_logs")
    tickets = load(spark, data_dir, "outage_tickets")
    labelled = materialize(
        label_outages(windows.build_window_features(events), tickets)
    )
    return labelled, _training_cutoff(events, "received_at")


def window_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each window in the last two days using an unsupervised model."""
    labelled, cutoff = _load_labelled_windows(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    windows.train_normal_profile(
        labelled.filter(F.col("window_start") < cutoff), model_path
    )
    scored = windows.score_outliers(
        labelled.filter(F.col("window_start") >= cutoff), model_path
    )
    return scored.select("window_start", "total_count", "is_outage", "outlier_score")


def outage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the outage probability of each window in the last two days, training on earlier tickets."""
    labelled, cutoff = _load_labelled_windows(spark, data_dir)
    label_as_of_cutoff = F.col("is_outage") & (F.col("outage_since") < cutoff)
    training_data = labelled.filter(F.col("window_start") < cutoff).withColumn(
        "is_outage", label_as_of_cutoff
    )
    model_path = new_scratch_path(spark, "model")
    windows.train_outage_model(training_data, model_path)
    scored = windows.predict_outages(
        labelled.filter(F.col("window_start") >= cutoff), model_path
    )
    return scored.select("window_start", "is_outage", "outage_probability")


def blamed_service_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the responsible service for each request in the last two days, training on earlier requests."""
    requests = load(spark, data_dir, "explain_requests")
    is_before_cutoff = F.col("raised_at") < _training_cutoff(requests, "raised_at")
    model_path = new_scratch_path(spark, "model")
    blame.train_blame_model(requests.filter(is_before_cutoff), model_path)
    predictions = blame.predict_blame(requests.filter(~is_before_cutoff), model_path)
    return predictions.select(
        "request_id", "blamed_service", "predicted_service", "confidence"
    )


def per_stream_anomaly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stream's later windows for drift from its earlier status code distribution."""
    return streams.score_status_drift(load(spark, data_dir, "metric_history"))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stream's last ten totals with forecasts to distinguish real drops from normal low traffic."""
    return streams.backtest_forecasts(load(spark, data_dir, "metric_history"))


def cluster_chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored chunks into 16 topics to show what the knowledge base covers."""
    return topics.cluster_chunks(
        load(spark, data_dir, "chunk_vectors"), STORED_DIMENSIONS
    )


def mine_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract templates from all error messages, with their placeholders and frequencies."""
    return templates.summarize_error_templates(load(spark, data_dir, "service_logs"))


def varied_incident_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten error messages per incident, deduplicated by template."""
    return templates.sample_by_template(load(spark, data_dir, "service_logs"))
