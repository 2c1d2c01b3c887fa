"""Boundary tests for the alert rule and the reports built on it."""

import pytest

from faultlens.functions.text import format_percent, message_signature, tokens
from faultlens.operators import delivery, detection, outages, traffic, triage
from faultlens.rule import AlertRule
from tests.support import (
    DAY_SECONDS,
    assert_same_rows,
    timestamp_at,
    make_error_burst,
    make_event,
    create_df,
    collect_sorted_rows,
)


def run_incident_sampling(spark, events, rule=AlertRule()):
    return detection.sample_incidents(
        detection.count_messages(create_df(spark, "service_logs", events), rule), rule
    )


def test_thresholds_are_exclusive_and_count_only_qualifying_errors(spark):
    events = [
        *make_error_burst(0, errors=5),
        *make_error_burst(30, errors=6),
        *make_error_burst(60, errors=6, others=24),
        *make_error_burst(90, errors=6, others=23),
        *make_error_burst(120, errors=6, message=""),
        *[make_event(150, 500, None) for _ in range(9)],
        *[make_event(180, 503, "busy") for _ in range(9)],
        *[make_event(210, None, "odd") for _ in range(9)],
        *[make_event(None, 500, "undated") for _ in range(9)],
    ]
    assert_same_rows(
        collect_sorted_rows(run_incident_sampling(spark, events)),
        [
            (timestamp_at(30), 6, 6, 1.0, "down"),
            (timestamp_at(90), 29, 6, 6 / 29, "down"),
            (timestamp_at(120), 6, 6, 1.0, ""),
        ],
    )


def test_alert_rule_is_configurable(spark):
    events = [
        make_event(0, 503, "busy"),
        make_event(0, 503, "busy"),
        make_event(0, 500, "down"),
    ]
    rule = AlertRule(rate_threshold=0.5, count_threshold=1, error_status=503)
    assert collect_sorted_rows(
        run_incident_sampling(spark, events, rule), "error_count", "log_sample"
    ) == [(2, "busy")]
    with pytest.raises(ValueError, match="share"):
        AlertRule(rate_threshold=20)


def test_sample_is_first_ten_distinct_messages_by_code_point(spark):
    texts = ["😀", "～", "b", "B", " b", "é", "", "a\nb", "10", "9", "z"]
    events = [make_event(0, 500, text) for text in texts * 2]
    assert collect_sorted_rows(run_incident_sampling(spark, events), "log_sample") == [
        ("\n".join(sorted(texts)[:10]),)
    ]
    messages = detection.incident_messages(
        create_df(spark, "service_logs", [*events, make_event(40, 500, "calm")])
    )
    expected = sorted((text, 2, text != "😀") for text in texts)
    assert (
        collect_sorted_rows(messages, "error_message", "occurrences", "in_sample")
        == expected
    )


def test_window_includes_start_and_excludes_end(spark):
    logs = create_df(
        spark,
        "service_logs",
        [make_event(29.999999), make_event(30), make_event(30, None), make_event(None)],
    )
    assert collect_sorted_rows(traffic.count_by_status(logs)) == [
        (timestamp_at(0), 200, 1),
        (timestamp_at(30), None, 1),
        (timestamp_at(30), 200, 1),
    ]
    assert collect_sorted_rows(
        traffic.count_by_status(logs, window=None), "window_start"
    )[0] == (timestamp_at(29.999999),)


def test_format_percent_rounds_half_up(spark):
    cases = {
        (9, 32): "28.13%",
        (0, 5): "0.00%",
        (1, 1): "100.00%",
        (1, 20_000): "0.01%",
        (201, 20_000): "1.01%",
    }
    counts = create_df(spark, "part bigint, whole bigint", list(cases))
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            counts.select("*", format_percent("part", "whole"))
        )
    } == cases


def test_signatures_and_tokens_match_only_ascii_alphanumerics(spark):
    df = create_df(
        spark, "text string", [("Node n7a_2 é9 \N{KELVIN SIGN}İx  " + "a" * 100_000,)]
    )
    row = df.select(message_signature("text"), tokens("text")).first()
    assert row[0] == "Node #_# é# \N{KELVIN SIGN}İx  " + "a" * 100_000
    assert row[1] == ["node", "n7a", "2", "9", "x", "a" * 100_000]


def test_detects_failing_event_type_masked_by_healthy_traffic(spark):
    masked_burst = [
        *[make_event(0, 500, "down", kind=None) for _ in range(6)],
        *make_error_burst(0, errors=0, others=24),
    ]
    incidents = detection.detect_incidents_by(
        create_df(spark, "service_logs", [*masked_burst, *make_error_burst(30)]),
        "event_type",
    )
    assert collect_sorted_rows(incidents) == [
        (timestamp_at(0), None, 6, 6, 1.0, True),
        (timestamp_at(30), "search", 6, 6, 1.0, False),
    ]


def test_delayed_burst_alerts_in_different_event_and_arrival_time_windows(spark):
    delayed = [make_event(0, 500, "down", received=95) for _ in range(6)]
    logs = create_df(
        spark,
        "service_logs",
        [*delayed, make_event(None, received=90), *make_error_burst(300)],
    )
    assert collect_sorted_rows(detection.compare_event_and_arrival_time(logs)) == [
        (timestamp_at(0), 0, 0, 6, 6, "event"),
        (timestamp_at(90), 7, 6, 0, 0, "arrival"),
        (timestamp_at(300), 6, 6, 6, 6, "both"),
    ]


def test_incidents_merge_across_midnight_but_not_across_empty_windows(spark):
    events = [
        *make_error_burst(-60, message="b"),
        *make_error_burst(-30, message="a"),
        *make_error_burst(0, 6, 6, "c"),
        *make_error_burst(60),
    ]
    assert collect_sorted_rows(
        triage.merge_consecutive_incidents(create_df(spark, "service_logs", events))
    ) == [
        (timestamp_at(-60), timestamp_at(30), 3, 24, 18, 1.0, "a"),
        (timestamp_at(60), timestamp_at(90), 1, 6, 6, 1.0, "down"),
    ]


def test_recovery_requires_success_within_ten_minutes_after_last_error(spark):
    success_times = {
        "same": -5,
        "before": -6,
        "soon": -4,
        "limit": 595,
        "beyond": 595.000001,
    }
    events = [
        make_event(-5, 500, "down", user=user)
        for user in [*success_times, "refused", "", None]
    ]
    events += [make_event(time, 302, user=user) for user, time in success_times.items()]
    events += [
        make_event(9, 404, user="refused"),
        make_event(-9, user="bystander"),
        make_event(9, user=""),
    ]
    assert collect_sorted_rows(
        triage.compute_user_impact(create_df(spark, "service_logs", events))
    ) == [(timestamp_at(-30), 7, 6, 2, 2)]


def test_suspect_signatures_are_ranked_by_excess_over_baseline(spark):
    incident = [
        *make_error_burst(0, 5, message="usual 1"),
        *make_error_burst(0, 4, message="new"),
        *make_error_burst(0, 4, 7, "also new"),
    ]
    baseline = make_error_burst(30, 2, 8, "usual 22")
    assert collect_sorted_rows(
        triage.rank_suspect_signatures(
            create_df(spark, "service_logs", incident + baseline)
        )
    ) == [
        (timestamp_at(0), 1, "also new", 4, 0.0),
        (timestamp_at(0), 2, "new", 4, 0.0),
        (timestamp_at(0), 3, "usual #", 5, 4.0),
    ]
    assert collect_sorted_rows(
        triage.rank_suspect_signatures(create_df(spark, "service_logs", incident))
    )[0] == (timestamp_at(0), 1, "usual #", 5, 0.0)


def test_ticket_interval_includes_start_and_excludes_end(spark):
    intervals = [
        (29, 31),
        (30, 60),
        (-10, 0),
        (-3 * DAY_SECONDS, 3 * DAY_SECONDS),
        (5, None),
        (5, 5),
        (9, 5),
    ]
    tickets = create_df(
        spark,
        "outage_tickets",
        [
            (n, timestamp_at(start), timestamp_at(end), None)
            for n, (start, end) in enumerate(intervals)
        ],
    )
    logs = create_df(
        spark,
        "service_logs",
        [
            *make_error_burst(0),
            *make_error_burst(DAY_SECONDS),
            *make_error_burst(9 * DAY_SECONDS),
        ],
    )
    assert collect_sorted_rows(outages.compute_detection_delays(logs, tickets)) == [
        (0, "caught", 1, timestamp_at(30), 1.0),
        (1, "missed", 0, None, None),
        (2, "missed", 0, None, None),
        (3, "caught", 2, timestamp_at(30), 3.0 * DAY_SECONDS + 30),
        *[(n, "invalid", 0, None, None) for n in (4, 5, 6)],
    ]
    assert_same_rows(
        collect_sorted_rows(outages.backtest_thresholds(logs, tickets, [20], [5, 6])),
        [(20, 5, 3, 2, 2, 2 / 3, 0.5), (20, 6, 0, 0, 0, None, 0.0)],
    )


def test_watermark_uses_previous_batches_and_never_decreases(spark):
    events = [
        make_event(None, received=-DAY_SECONDS),
        make_event(-10, received=-10),
        make_event(-70, 500, "late", received=0),
        make_event(-69.999999, received=1),
        make_event(None, received=2 * DAY_SECONDS),
    ]
    assert collect_sorted_rows(
        delivery.audit_lateness(create_df(spark, "service_logs", events))
    ) == [
        (timestamp_at(-DAY_SECONDS), None, 1, 0, 0),
        (timestamp_at(-30), None, 1, 0, 0),
        (timestamp_at(0), timestamp_at(-70), 2, 1, 1),
        (timestamp_at(2 * DAY_SECONDS), timestamp_at(-70), 1, 0, 0),
    ]


def test_offset_gaps_are_found_within_and_across_blocks(spark):
    offsets = [5, 7, 65_535, 65_536, 2**40]
    rows = [
        *[(0, offset, timestamp_at(n), None) for n, offset in enumerate(offsets)],
        (1, 6, timestamp_at(0), b""),
    ]
    assert collect_sorted_rows(
        delivery.find_offset_gaps(create_df(spark, "log_messages", rows))
    ) == [
        (0, 6, 6, 1, timestamp_at(0), timestamp_at(1)),
        (0, 8, 65_534, 65_527, timestamp_at(1), timestamp_at(2)),
        (0, 65_537, 2**40 - 1, 2**40 - 65_537, timestamp_at(3), timestamp_at(4)),
    ]
