"""Queries on the metric history written by the monitors."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import baselines, calibration, metrics
from faultlens.sources.inputs import load


def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute, hourly and daily rollups for long-range charts, per stream and overall."""
    return metrics.roll_up(load(spark, data_dir, "metric_history"))


def metric_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stream's metrics, which error rates alone cannot reveal."""
    return metrics.find_metric_gaps(load(spark, data_dir, "metric_history"))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's five-minute, one-hour and all-time burn rates for a 5% error budget."""
    return metrics.compute_burn_rates(load(spark, data_dir, "metric_history"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain after applying a five-minute cooldown per stream."""
    return baselines.apply_alert_cooldown(load(spark, data_dir, "metric_history"))


def smoothed_error_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error rate spikes against each stream's moving baseline instead of a fixed threshold."""
    return baselines.detect_spikes(load(spark, data_dir, "metric_history"))


def error_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained elevated failure rates, even if they stay below the alert threshold."""
    return baselines.detect_drift(load(spark, data_dir, "metric_history"))


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's baseline failure rate and propose an alert threshold."""
    return calibration.calibrate(load(spark, data_dir, "metric_history"))
