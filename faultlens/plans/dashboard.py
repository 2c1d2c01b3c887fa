"""Queries that serve the dashboard and its list of alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import alerts, dashboard
from faultlens.operators.ranking import newest
from faultlens.rule import LOOKBACK
from faultlens.sources.inputs import load, load_or_empty


def dashboard_recent_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return stored metrics starting ``lookback`` before ``as_of``, oldest first.

    ``lookback`` defaults to ten minutes and ``as_of`` to the start of the latest window.
    """
    metric_history = load(spark, data_dir, "metric_history")
    return dashboard.recent_metrics(
        metric_history, as_of or newest(metric_history, "window_start"), lookback
    )


def dashboard_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest alerts with time labels, or no rows if none have been stored yet."""
    return dashboard.latest_alerts(load_or_empty(spark, data_dir, "alert_history"))


def dashboard_status_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per window, pivoted by status, for the bar chart."""
    return dashboard.status_series(load(spark, data_dir, "metric_history"))


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per monitored stream with its last ten minutes of metrics, health and latest alert."""
    metric_history = load(spark, data_dir, "metric_history")
    alert_history = load_or_empty(spark, data_dir, "alert_history")
    return dashboard.fleet_status(
        metric_history, alert_history, as_of=newest(metric_history, "window_start")
    )


def alert_metric_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ten minutes of metrics preceding each stored alert."""
    alert_history = load(spark, data_dir, "alert_history")
    metric_history = load(spark, data_dir, "metric_history")
    return alerts.metrics_before_alerts(alert_history, metric_history)


def parse_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored model response into its three parts and flag whether it has the requested format."""
    parsed = alerts.split_insights(load(spark, data_dir, "alert_history"))
    return parsed.select("alert_id", *alerts.INSIGHT_PARTS, "is_complete")
