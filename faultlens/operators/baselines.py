"""Stateful detectors that evaluate each window against its stream's history."""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import to_micros
from faultlens.operators.metrics import get_nonempty_windows, compute_window_totals
from faultlens.operators.recurrence import WindowSeries, run_detector
from faultlens.rule import DEFAULT_RULE, AlertRule


@dataclass(frozen=True)
class Cooldown:
    """Assigns each firing window to the alert it triggered or to the earlier alert that suppresses it."""

    pause: timedelta = timedelta(minutes=5)

    columns = "sent_at timestamp, window_start timestamp, total_count bigint, failed_count bigint"

    def run(self, state: list | None, windows: WindowSeries) -> tuple[list, list]:
        (sent_at,) = state or [None]
        cooldown_micros, rows = to_micros(self.pause), []
        for start, total, failed in windows.one_by_one():
            if sent_at is None or start - sent_at >= cooldown_micros:
                sent_at = start
            rows.append((sent_at, start, total, failed))
        return list(zip(*rows)), [sent_at]


@dataclass(frozen=True)
class MovingBaseline:
    """Detects failure rate spikes using an exponentially weighted moving average (EWMA) and variance."""

    weight: float = 0.1
    tolerance: float = 3.0
    warm_up: int = 10
    count_threshold: int = DEFAULT_RULE.count_threshold

    columns = (
        "window_start timestamp, error_rate double, expected_rate double, spread double, "
        "is_spike boolean"
    )

    def run(self, state: list | None, windows: WindowSeries) -> tuple[list, list]:
        rates = windows.failed / windows.total
        n_seen, mean, variance = state or [0, rates[0], 0.0]
        means = self._smoothed(mean, rates)
        residuals = rates - means[:-1]
        variances = self._smoothed(variance, (1 - self.weight) * residuals**2)
        stddevs = np.sqrt(variances[:-1])
        prior_counts = n_seen + np.arange(len(rates))
        is_eligible = (prior_counts >= self.warm_up) & (
            windows.failed > self.count_threshold
        )
        is_spike = is_eligible & (residuals - self.tolerance * stddevs > 1e-9)
        baseline_columns = (
            np.ma.array(values, mask=prior_counts == 0)
            for values in (means[:-1], stddevs)
        )
        next_state = [
            min(n_seen + len(rates), self.warm_up + 1),
            means[-1],
            variances[-1],
        ]
        return [windows.start, rates, *baseline_columns, is_spike], next_state

    def _smoothed(self, initial: float, values: np.ndarray) -> np.ndarray:
        """Return ``initial`` followed by the EWMA after each value."""
        return (
            pd.Series(np.append(initial, values))
            .ewm(alpha=self.weight, adjust=False)
            .mean()
            .to_numpy()
        )


@dataclass(frozen=True)
class CusumDrift:
    """Detects drift using a CUSUM of failures in excess of one in ``tolerate_one_in`` (Page, 1954)."""

    tolerate_one_in: int = 10
    limit: int = 1_000

    columns = "window_start timestamp, score bigint, drift_start timestamp, window_count bigint"

    def run(self, state: list | None, windows: WindowSeries) -> tuple[list, list]:
        score, drift_start, window_count = state or [0, None, 0]
        rows = []
        for start, total, failed in windows.one_by_one():
            drift_start, window_count = (
                (drift_start, window_count + 1) if score else (start, 1)
            )
            score = max(0, score + self.tolerate_one_in * failed - total)
            if score > self.limit:
                rows.append((start, score, drift_start, window_count))
                score = 0
        return list(zip(*rows)), [score, drift_start, window_count]


def apply_alert_cooldown(
    history: DataFrame, cooldown: Cooldown = Cooldown(), rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the firing windows that send an alert, each with the number of later windows it suppresses."""
    firing_windows = get_nonempty_windows(history, rule).where(
        rule.fires("failed_count")
    )
    return (
        run_detector(firing_windows, cooldown)
        .groupBy("stream_id", "sent_at")
        .agg(
            F.min_by("total_count", "window_start").alias("total_count"),
            F.min_by("failed_count", "window_start").alias("failed_count"),
            (F.count("*") - 1).alias("muted_count"),
        )
        .withColumnRenamed("sent_at", "window_start")
    )


def detect_spikes(
    history: DataFrame,
    baseline: MovingBaseline = MovingBaseline(),
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each non-empty window with its stream's expected failure rate and a spike flag."""
    return run_detector(get_nonempty_windows(history, rule), baseline)


def detect_drift(
    history: DataFrame, drift: CusumDrift = CusumDrift(), rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the windows where the CUSUM score of excess failures exceeds the alarm limit."""
    return run_detector(compute_window_totals(history, rule), drift)
