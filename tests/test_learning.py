"""Evaluate the models on held-out data and on small inputs with known expected results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlens.learning import blame, streams, templates, topics, windows
from faultlens.plans import learned, learned_sql
from faultlens.plans.incidents_sql import INCIDENT_SAMPLES
from faultlens.plans.retrieval_sql import VALID_CHUNK_EMBEDDINGS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event,
    create_df,
    collect_sorted_rows,
    normalize_vectors,
)


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * (~labels).sum())


def test_outlier_scores_rank_outages_high(spark, data_dir, duck):
    result = learned.window_outlier_scores(spark, data_dir).toArrow()
    expected = (
        duck.sql(learned_sql.LABELLED_WINDOWS).filter("is_held_out").to_arrow_table()
    )
    columns = ("window_start", "total_count", "is_outage")
    assert collect_sorted_rows(result, *columns) == collect_sorted_rows(
        expected, *columns
    )
    scored = result.to_pandas()
    assert np.isfinite(scored.outlier_score).all()
    assert compute_roc_auc(scored.outlier_score, scored.is_outage) >= 0.70


def test_outage_classifier_beats_base_rate_baseline(spark, data_dir, duck):
    result = learned.outage_classifier(spark, data_dir).toArrow()
    labelled = duck.sql(learned_sql.LABELLED_WINDOWS)
    columns = ("window_start", "is_outage")
    assert collect_sorted_rows(result, *columns) == collect_sorted_rows(
        labelled.filter("is_held_out").to_arrow_table(), *columns
    )
    base_rate = labelled.filter("NOT is_held_out").df().is_outage.mean()
    scored = result.to_pandas()
    assert scored.outage_probability.between(0, 1).all()
    brier_score = ((scored.outage_probability - scored.is_outage) ** 2).mean()
    assert brier_score <= 0.85 * ((base_rate - scored.is_outage) ** 2).mean()


def test_window_features_ignore_later_events(spark):
    early_events = [make_event(second, 500, "down") for second in range(0, 90, 7)]
    later_events = [make_event(second, 500, "down") for second in range(90, 200)]
    early_features_df = windows.build_window_features(
        create_df(spark, "service_logs", early_events)
    )
    all_features_df = windows.build_window_features(
        create_df(
            spark, "service_logs", [*early_events, *later_events, make_event(None)]
        )
    )
    assert collect_sorted_rows(early_features_df) == collect_sorted_rows(
        all_features_df.where(F.col("window_start") < timestamp_at(90))
    )


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.0), ([False], 0.0), ([True], 1.0)]
)
def test_single_class_outage_model_predicts_base_rate(spark, tmp_path, labels, share):
    features_df = windows.build_window_features(
        create_df(spark, "service_logs", [make_event(0), make_event(30)])
    )
    train_df = features_df.withColumn(
        "is_outage", F.explode(F.lit(labels).cast("array<boolean>"))
    )
    windows.train_outage_model(train_df, str(tmp_path / "model"))
    scored_df = windows.predict_outages(features_df, str(tmp_path / "model"))
    assert collect_sorted_rows(scored_df, "outage_probability") == [(share,), (share,)]


def test_outlier_profile_handles_empty_history_and_unseen_hours(spark, tmp_path):
    burst = [make_event(7_200, 500, "down") for _ in range(20)]
    features_df = windows.build_window_features(
        create_df(spark, "service_logs", [make_event(0), make_event(3_600), *burst])
    )
    empty_path = str(tmp_path / "empty")
    first_hour_path = str(tmp_path / "first_hour")
    windows.train_normal_profile(features_df.limit(0), empty_path)
    assert (
        collect_sorted_rows(
            windows.score_outliers(features_df, empty_path), "outlier_score"
        )
        == [(0.0,)] * 3
    )
    windows.train_normal_profile(
        features_df.where(F.col("window_start") == timestamp_at(0)), first_hour_path
    )
    scores = dict(
        collect_sorted_rows(
            windows.score_outliers(features_df, first_hour_path),
            "window_start",
            "outlier_score",
        )
    )
    assert (
        scores[timestamp_at(0)]
        == scores[timestamp_at(3_600)]
        == 0
        < scores[timestamp_at(7_200)]
    )


def test_misfit_scores_rank_alerting_windows_high(spark, data_dir, duck):
    result = learned.per_stream_anomaly_models(spark, data_dir).toArrow()
    expected = duck.sql(learned_sql.LATER_HALF_WINDOWS).to_arrow_table()
    assert collect_sorted_rows(result, *expected.column_names) == collect_sorted_rows(
        expected
    )
    scored = result.to_pandas()
    assert np.isfinite(scored.misfit_score).all() and (scored.misfit_score >= 0).all()
    assert compute_roc_auc(scored.misfit_score, scored.rule_fires) >= 0.80


def test_status_drift_uses_per_stream_baseline(spark):
    baseline_counts = {1: [(200, 90), (None, 10)], 2: [(200, 50), (500, 50)]}
    rows = [
        (stream_id, step, timestamp_at(30 * step), status, count)
        for stream_id in baseline_counts
        for step in range(8)
        for status, count in baseline_counts[2 if step == 7 else stream_id]
    ]
    scored_df = streams.score_status_drift(
        create_df(spark, "metric_history", rows), min_windows=8
    )
    anomalies = [
        row[:2]
        for row in collect_sorted_rows(
            scored_df, "stream_id", "window_start", "misfit_score"
        )
        if row[2] > 1
    ]
    assert anomalies == [(1, timestamp_at(210))]


def test_forecasts_beat_last_value_baseline(spark, large_data_dir, large_duck):
    result = learned.traffic_forecast(spark, large_data_dir).toArrow()
    expected = large_duck.sql(learned_sql.HELD_OUT_TOTALS).to_arrow_table()
    columns = ("stream_id", "window_start", "actual_total")
    assert collect_sorted_rows(result, *columns) == collect_sorted_rows(
        expected, *columns
    )
    forecasts = result.to_pandas()
    baseline = expected.to_pandas()
    total_abs_error = (forecasts.forecast_total - forecasts.actual_total).abs().sum()
    assert (
        np.isfinite(forecasts.forecast_total).all()
        and (forecasts.forecast_total >= 0).all()
    )
    assert total_abs_error <= 0.30 * forecasts.actual_total.sum()
    assert total_abs_error <= (baseline.last_known - baseline.actual_total).abs().sum()


def test_held_out_counts_do_not_leak_into_forecasts(spark):
    rows = [
        (1, step, timestamp_at(30 * step), 200, 50 if step < 30 else 9_000)
        for step in range(40)
    ]
    short_stream_rows = [
        (2, step, timestamp_at(30 * step), 200, 5) for step in range(39)
    ]
    result = streams.backtest_forecasts(
        create_df(spark, "metric_history", rows + short_stream_rows)
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(1, timestamp_at(30 * step), 9_000, 50.0) for step in range(30, 40)],
    )


def test_forecast_captures_seasonality_despite_missing_windows():
    times = np.delete(np.arange(100.0), np.s_[40:55])
    totals = 100 + 30 * np.sin(times * 2 * np.pi / 25)
    times -= times[-11]
    stats = streams.compute_harmonic_stats(
        times[:30], totals[:30]
    ) + streams.compute_harmonic_stats(times[30:-10], totals[30:-10])
    assert streams.forecast(times[-10:], stats) == pytest.approx(totals[-10:], abs=4)


def test_oldest_window_affects_forecast(spark):
    sine_wave = [round(100 + 30 * np.sin(step / 4)) for step in range(300)]
    totals = {1: sine_wave, 2: [sine_wave[0] + 20, *sine_wave[1:]]}
    rows = [
        (stream_id, 0, timestamp_at(30 * i - 900), 200, total)
        for stream_id in totals
        for i, total in enumerate(totals[stream_id])
    ]
    forecasts = [
        row[-1]
        for row in collect_sorted_rows(
            streams.backtest_forecasts(create_df(spark, "metric_history", rows))
        )
    ]
    assert forecasts == pytest.approx(sine_wave[-10:] * 2, abs=5)
    assert forecasts[:10] != pytest.approx(forecasts[10:], abs=1e-3)


def test_blame_classifier_beats_majority_class_baseline(spark, data_dir, duck):
    predictions = (
        learned.blamed_service_classifier(spark, data_dir).toArrow().to_pandas()
    )
    requests = duck.sql(learned_sql.REQUEST_LABELS).df()
    label_counts = Counter(requests[requests.is_past].blamed_service.dropna())
    assert sorted(predictions.request_id) == sorted(
        requests[~requests.is_past].request_id
    )
    assert (
        predictions.predicted_service.isin(label_counts).all()
        and predictions.confidence.between(0, 1).all()
    )
    labelled = predictions.dropna()
    baseline_accuracy = (
        labelled.blamed_service == label_counts.most_common(1)[0][0]
    ).mean()
    assert (
        labelled.predicted_service == labelled.blamed_service
    ).mean() >= baseline_accuracy + 0.25


def test_blame_classifier_falls_back_to_majority_class(spark, tmp_path):
    def create_requests_df(*cases):
        rows = [
            (request_id, "c", timestamp_at(0), texts, None, label)
            for request_id, (texts, label) in enumerate(cases)
        ]
        return create_df(spark, "explain_requests", rows)

    train_df = create_requests_df(
        (["till: down"], "till"),
        (["mail: down"], "mail"),
        (None, "mail"),
        (["x"], None),
    )
    test_df = create_requests_df(
        (["TILL: slow 7"], "mail"),
        (None, None),
        ([], None),
        ([None, "unheard of"], None),
    )
    blame.train_blame_model(train_df, str(tmp_path / "model"))
    predictions_df = blame.predict_blame(test_df, str(tmp_path / "model"))
    assert collect_sorted_rows(
        predictions_df, "request_id", "predicted_service"
    ) == list(enumerate(["till", *["mail"] * 3]))

    blame.train_blame_model(train_df.limit(0), str(tmp_path / "blank"))
    null_predictions_df = blame.predict_blame(test_df, str(tmp_path / "blank"))
    assert (
        collect_sorted_rows(null_predictions_df, "predicted_service", "confidence")
        == [(None, None)] * 4
    )


def compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 16, replace=False
    )
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster_no].mean(axis=0)
                for cluster_no in np.unique(assignments)
            ]
        )
    return distances.min(axis=1).sum()


def test_topic_clusters_are_a_converged_kmeans_solution(spark, data_dir, duck):
    result = (
        learned.cluster_chunk_vectors(spark, data_dir)
        .toArrow()
        .sort_by("chunk_id")
        .to_pandas()
    )
    valid_chunks = duck.sql(VALID_CHUNK_EMBEDDINGS).df()
    assert list(result.chunk_id) == list(valid_chunks.id)
    assert set(result.cluster_no) == set(range(16))
    points = normalize_vectors(list(valid_chunks.embedding))
    centroids = np.array(
        [
            points[result.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(16)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.cluster_no]
    assert result.squared_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.97
    assert assigned_distances.sum() <= 1.05 * np.median(
        [compute_kmeans_cost(points, seed) for seed in range(5)]
    )


@pytest.mark.parametrize(
    ("directions", "used"), [(0, 0), (1, 1), (5, 5), (16, 16), (18, 16)]
)
def test_cluster_count_equals_distinct_directions_up_to_k(spark, directions, used):
    # Near-identical directions and many duplicates of one cause plain k-means to leave clusters empty.
    vectors = [[1.0, 0.5**i] for i in range(directions)] + [[2.0, 2.0]] * (
        10 * directions
    )
    rows = [
        (chunk_id, "c", None, vector, None)
        for chunk_id, vector in enumerate([*vectors, None])
    ]
    clusters = dict(
        collect_sorted_rows(
            topics.cluster_chunks(create_df(spark, "chunk_vectors", rows), 2),
            "chunk_id",
            "cluster_no",
        )
    )
    assert len(clusters) == len(vectors)
    assert len(set(clusters.values())) == used
    assert all(
        clusters[duplicate_id] == clusters[0]
        for duplicate_id in range(directions, len(vectors))
    )


def test_templates_account_for_every_error(spark, data_dir, duck):
    mined_templates = (
        learned.mine_error_templates(spark, data_dir).toArrow().to_pandas()
    )
    totals = duck.sql(learned_sql.ERROR_TOTALS)
    assert [
        (mined_templates.error_count.sum(), mined_templates.message_count.sum())
    ] == totals.fetchall()
    assert mined_templates.template.is_unique
    assert (
        mined_templates.error_count.nlargest(20).sum()
        >= 0.95 * mined_templates.error_count.sum()
    )


def test_template_mining_recovers_message_patterns(spark):
    services = ("till", "mail", "stock")
    messages = [
        *[
            f"{a}: call to {b} gave up after {len(a + b)}00 ms"
            for a in services
            for b in services
        ],
        *[f"unknown code '{code}'" for code in ("abc", "größe", "x7", "ghi")],
        "  UNKNOWN CODE 'LOUD'\t",
        "unknown code 'traced'\n\tat shop.till(step:4)\n\tat shop.main(step:1)",
        "disk full",
        "disk slow",
        *["timeout", "refused", "panic", ""],
    ]
    logs_df = create_df(
        spark,
        "service_logs",
        [*[make_event(0, 500, text) for text in messages], make_event(0, 404, "no")],
    )
    assert collect_sorted_rows(
        templates.summarize_error_templates(logs_df),
        "template",
        "slot_count",
        "error_count",
    ) == [
        ("", 0, 1),
        ("<*>: call to <*> gave up after <*> ms", 3, 9),
        ("disk full", 0, 1),
        ("disk slow", 0, 1),
        ("panic", 0, 1),
        ("refused", 0, 1),
        ("timeout", 0, 1),
        ("unknown code '<*>'", 1, 6),
    ]


def test_template_mining_detects_correlated_slots(spark):
    dependencies = {"till": "mail", "mail": "stock", "stock": "till"}
    errors = ("token expired", "no free slot", "disk is nearly full")
    messages = [f"{service}: {error}" for service in dependencies for error in errors]
    messages += [
        f"{service} cannot reach {dependency}"
        for service, dependency in dependencies.items()
    ]
    templates_df = templates.summarize_error_templates(
        create_df(
            spark, "service_logs", [make_event(0, 500, text) for text in messages]
        )
    )
    assert ("<*> cannot reach <*>", 3) in collect_sorted_rows(
        templates_df, "template", "error_count"
    )


def test_sample_by_template_keeps_rare_error_among_frequent_variants(spark):
    variants = [
        make_event(0, 500, f"a lock {lock_id} expired") for lock_id in (*range(12), 7)
    ]
    logs_df = create_df(
        spark,
        "service_logs",
        [
            *variants,
            make_event(1, 500, "zone is down"),
            make_event(2),
            make_event(30, 500, "calm"),
        ],
    )
    assert collect_sorted_rows(templates.sample_by_template(logs_df)) == [
        (timestamp_at(0), 15, 14, 2, 14, "a lock 7 expired\nzone is down")
    ]


def test_varied_samples_cover_all_incidents(spark, data_dir, duck):
    result = learned.varied_incident_samples(spark, data_dir).toArrow()
    expected = duck.sql(INCIDENT_SAMPLES).select(
        "window_start, total_count, error_count"
    )
    assert collect_sorted_rows(result, *expected.columns) == collect_sorted_rows(
        expected.to_arrow_table()
    )
    counts = collect_sorted_rows(
        result, "templates_shown", "errors_covered", "error_count"
    )
    assert all(
        1 <= shown <= 10 and (covered == errors or shown == 10)
        for shown, covered, errors in counts
    )
