"""Lightweight per-stream models trained on each monitored stream's stored metrics."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import DAY, to_micros, micros_between, period_number
from faultlens.functions.vectors import to_matrix
from faultlens.operators.metrics import (
    count_where,
    get_latest_counts,
    compute_window_totals,
)
from faultlens.operators.ranking import top_n_per_key
from faultlens.operators.timeline import RunningAggregate, with_running_aggregates
from faultlens.rule import DEFAULT_RULE, WINDOW, AlertRule
from faultlens.sources.scratch import materialize

MIN_WINDOWS = 40

_CYCLES_PER_WINDOW = np.linspace(1 / 240, 1 / 8, 160)
# Exponential decay half-lives, in windows, for the harmonic fit and the weighted mean.
_WAVE_HALF_LIFE = 60
_LEVEL_HALF_LIFE = 10


def score_status_drift(
    history: DataFrame, rule: AlertRule = DEFAULT_RULE, min_windows: int = MIN_WINDOWS
) -> DataFrame:
    """Score the later half of each stream's windows against the earlier half's status distribution.

    The score is the G statistic of the window's counts, which has roughly the same distribution in
    every healthy stream regardless of volume. Models are stored as table rows and are fitted and
    applied by aggregation, so one long stream parallelizes as well as many short ones.
    """
    windows = _split_train_test_windows(history, rule, min_windows)
    status_counts = materialize(windows.select("*", F.inline("counts")).drop("counts"))
    event_count = F.col("event_count")
    observed_share = event_count / F.col("total_count")

    # Use medians so that outages in the training half do not distort the baseline.
    weights = (
        status_counts.filter(F.col("is_training") & (event_count > 0))
        .groupBy("stream_id", "status")
        .agg(
            (F.percentile_approx(observed_share, 0.5) * F.count("*")).alias("weight"),
            F.sum(event_count).alias("seen"),
        )
    )
    normalizers = weights.groupBy("stream_id").agg(
        F.sum("weight").alias("scale"), F.sum("seen").alias("size")
    )
    # Additive smoothing (pseudocount 0.5) gives statuses unseen in training a nonzero probability.
    expected_share = (F.col("weight") / F.col("scale") * F.col("size") + 0.5) / (
        F.col("size") + 1
    )
    g_term = F.when(
        event_count > 0, 2 * event_count * F.log(observed_share / expected_share)
    )
    return (
        status_counts.filter(~F.col("is_training"))
        .join(weights, ["stream_id", "status"], "left")
        .fillna({"weight": 0.0})
        .join(normalizers, "stream_id")
        .groupBy("stream_id", "window_start", "rule_fires")
        .agg(F.greatest(F.sum(g_term), F.lit(0.0)).alias("misfit_score"))
    )


def _split_train_test_windows(
    history: DataFrame, rule: AlertRule, min_windows: int
) -> DataFrame:
    """Return each stream's non-empty windows, with ``is_training`` set on the earlier half.

    Streams with fewer than ``min_windows`` non-empty windows are dropped.
    """
    # Wrap the status in a struct to make it a null-safe join key.
    status_count = F.struct(F.struct("status_code").alias("status"), "event_count")
    windows = materialize(
        get_latest_counts(history)
        .groupBy("stream_id", "window_start")
        .agg(
            F.sum("event_count").alias("total_count"),
            count_where(F.col("status_code") == rule.error_status).alias(
                "failed_count"
            ),
            F.collect_list(status_count).alias("counts"),
        )
        .filter(F.col("total_count") > 0)
    )
    stream_lengths = windows.groupBy("stream_id").agg(F.count("*").alias("length"))
    numbered_windows = with_running_aggregates(
        windows,
        keys=["stream_id"],
        order_by=["window_start"],
        block=period_number("window_start", DAY),
        folds={"place": RunningAggregate(F.sum, F.lit(1))},
    )
    return numbered_windows.join(
        stream_lengths.filter(F.col("length") >= min_windows), "stream_id"
    ).select(
        "stream_id",
        "window_start",
        "total_count",
        "counts",
        rule.fires("failed_count").alias("rule_fires"),
        (2 * F.col("place") <= F.col("length")).alias("is_training"),
    )


def backtest_forecasts(
    history: DataFrame,
    horizon: int = 10,
    min_windows: int = MIN_WINDOWS,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Forecast each stream's last ``horizon`` totals from all preceding windows.

    Each day of a stream is reduced with ``compute_harmonic_stats`` and the model is fitted from the
    summed statistics, so one long stream parallelizes as well as many short ones.
    """
    if min_windows <= horizon:
        raise ValueError("min_windows must exceed the horizon")
    totals = materialize(compute_window_totals(history).drop("failed_count"))
    latest_windows = top_n_per_key(
        totals, ["stream_id"], [F.desc("window_start")], horizon + 1, "age"
    )
    actual = F.when(F.col("age") <= horizon, F.struct("window_start", "total_count"))
    holdouts = latest_windows.groupBy("stream_id").agg(
        F.min("window_start").alias("known_until"),
        F.collect_list(actual).alias("actual"),
    )
    holdouts = materialize(holdouts)

    def to_window_offset(window_start: Column | str) -> Column:
        return micros_between("known_until", window_start) / to_micros(window)

    training = totals.join(holdouts.drop("actual"), "stream_id").filter(
        F.col("window_start") <= F.col("known_until")
    )
    quartiles = F.percentile_approx("total_count", [0.25, 0.75]).alias("quartiles")
    stream_stats = training.groupBy("stream_id").agg(
        quartiles, F.count("*").alias("length")
    )
    training_with_stats = training.join(
        stream_stats.filter(F.col("length") >= min_windows - horizon), "stream_id"
    )
    # Clip outliers so that traffic bursts do not distort the fit.
    q1, q3 = (F.col("quartiles")[i].cast("double") for i in (0, 1))
    clipped_total = F.greatest(
        2 * q1 - q3 - 1, F.least(F.col("total_count"), 2 * q3 - q1 + 1)
    )
    points = F.collect_list(F.array(to_window_offset("window_start"), clipped_total))

    @F.arrow_udf("array<double>")
    def compute_daily_stats(days: pa.Array) -> pa.Array:
        series = (day.values.flatten().to_numpy().reshape(-1, 2).T for day in days)
        return pa.array(
            [compute_harmonic_stats(times, values) for times, values in series],
            pa.list_(pa.float64()),
        )

    @F.arrow_udf("array<double>")
    def forecast_streams(times: pa.Array, stats: pa.Array) -> pa.Array:
        forecasts = [
            forecast(
                future_times.values.to_numpy(),
                to_matrix(daily_stats.values).sum(axis=0),
            )
            for future_times, daily_stats in zip(times, stats)
        ]
        return pa.array(forecasts, pa.list_(pa.float64()))

    daily_points = training_with_stats.groupBy(
        "stream_id", period_number("window_start", DAY)
    ).agg(points.alias("points"))
    grouped_daily_stats = daily_points.select(
        "stream_id", compute_daily_stats("points").alias("sums")
    ).groupBy("stream_id")
    predicted = forecast_streams(
        F.transform("actual.window_start", to_window_offset), "sums"
    )
    return (
        grouped_daily_stats.agg(F.collect_list("sums").alias("sums"))
        .join(holdouts, "stream_id")
        .withColumn("forecast_total", predicted)
        .select("stream_id", F.inline(F.arrays_zip("actual", "forecast_total")))
        .select("stream_id", "actual.*", "forecast_total")
        .withColumnRenamed("total_count", "actual_total")
    )


def _fourier_basis(times: np.ndarray) -> np.ndarray:
    """Return the intercept, sine and cosine terms for each candidate period and time."""
    phases = 2 * np.pi * _CYCLES_PER_WINDOW[:, None] * times
    return np.stack([np.ones_like(phases), np.sin(phases), np.cos(phases)], axis=-1)


def compute_harmonic_stats(times: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute the sufficient statistics for ``forecast``, which are additive across sets of windows.

    Times are offsets in windows, with 0 at the last observed window. Weights decay exponentially
    with age.
    """
    basis = _fourier_basis(times)
    augmented = np.concatenate([basis, basis[..., :1] * totals[:, None]], axis=-1)
    cross_products = (augmented.mT * np.exp2(times / _WAVE_HALF_LIFE)) @ augmented
    level_weights = np.exp2(times / _LEVEL_HALF_LIFE)
    return np.append(cross_products, [level_weights @ totals, level_weights.sum()])


def forecast(times: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Forecast totals at future times using an intercept plus a sinusoid with the best-fitting period.

    Falls back to the exponentially weighted mean when no sinusoid explains enough of the variance.
    """
    cross_products = stats[:-2].reshape(-1, 4, 4)
    gram = cross_products[:, :3, :3]
    moments = cross_products[:, :3, 3:]
    sum_squares = cross_products[0, 3, 3]
    # Ridge regularization keeps the coefficients stable for long periods.
    coefficients = np.linalg.solve(gram + np.diag([0.0, 1.0, 1.0]), moments)
    losses = sum_squares - (coefficients.mT @ moments).ravel()
    best_index = losses.argmin()
    total_sum_squares = sum_squares - moments[0, 0, 0] ** 2 / gram[0, 0, 0]
    if losses[best_index] >= 0.8 * total_sum_squares:
        return np.full(len(times), max(0.0, stats[-2] / stats[-1]))
    return np.maximum(
        0.0, (_fourier_basis(times)[best_index] @ coefficients[best_index])[:, 0]
    )
