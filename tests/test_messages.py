"""Test decoding, encoding and validation of raw messages. All payloads are synthetic, many intentionally malformed."""

import json
import random
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError

from faultlens.jobs import ingest
from faultlens.operators.messages import EVENT_COLUMNS, decode_messages, encode_events
from faultlens.sources.inputs import SCHEMAS
from faultlens.sources.topics import FolderTopic, KafkaTopic
from faultlens.streaming.runtime import StreamRun, supervise_queries
from tests.brute_force import decode_payload
from tests.support import (
    DAY_SECONDS,
    timestamp_at,
    make_event,
    create_df,
    collect_sorted_rows,
)

MALFORMED_PAYLOADS = [
    b" ",
    b"null",
    b"17",
    b'"text"',
    b'[{"user_id": "a"}]',
    b'{"user_id": "a"',
    b'{"user_id": "a"} trailing',
    b'{"user_id": "a"}{"user_id": "b"}',
    b'{"user_id": "a"}, {"user_id": "b"}',
    b'{"user_id": "a"}]}',
    b'{"status_code":500,"error_message":"x"}],"x":[1',
    b'{"timestamp":"2025-03-03T00:00:00"}],"is_whole":true} junk',
    b'{"user_id": "a"},"is_whole":true}]',
    b'{"user_id": "a",}',
    b"{'user_id': 'a'}",
    b'{"user_id": "a", "other": NaN}',
    b'{"user_id": "line\nbreak"}',
    b'{"user_id": "\xff\xfe"}',
]


def messages(spark, payloads, time=0):
    return create_df(
        spark,
        "log_messages",
        [
            (0, offset, timestamp_at(time), payload)
            for offset, payload in enumerate(payloads)
        ],
    )


def decode_payloads(spark, payloads, *columns):
    rows = collect_sorted_rows(
        decode_messages(messages(spark, payloads)), "msg_offset", *columns
    )
    return [row[1:] for row in rows]


def test_payload_is_corrupt_unless_single_json_object(spark):
    rows = decode_payloads(
        spark, [None, b"", *MALFORMED_PAYLOADS], *EVENT_COLUMNS, "is_corrupt", "reason"
    )
    reasons = ["empty"] * 2 + ["malformed"] * len(MALFORMED_PAYLOADS)
    assert rows == [(*[None] * 5, True, reason) for reason in reasons]


def test_invalid_status_does_not_affect_other_fields(spark):
    invalid_statuses = [
        '"500"',
        "500.0",
        "5e2",
        "2147483648",
        "true",
        "[500]",
        '{"code": 500}',
        '""',
        "1" * 50,
    ]
    invalid_statuses.append('{"a": 1, "a": 2}')
    valid_statuses = {
        "500": 500,
        "-2147483648": -(2**31),
        "null": None,
        '"x", "status_code": 7': 7,
    }
    payloads = [
        f'{{"status_code": {status}, "user_id": "a"}}'.encode()
        for status in [*invalid_statuses, *valid_statuses]
    ]
    assert decode_payloads(spark, payloads, "status_code", "user_id", "is_corrupt") == [
        *[(None, "a", True)] * len(invalid_statuses),
        *[(status, "a", False) for status in valid_statuses.values()],
    ]


def test_string_fields_preserve_their_text(spark):
    cases = {
        b"{}": None,
        b'{"USER_ID": "a", "nested": {"user_id": "b"}}': None,
        b'\n{ "user_id" :\r\n" a\\n\\u00e9\\ud83d\\ude00 " }\t': " a\né😀 ",
        b'{"user_id": ""}': "",
        b'{"user_id": 42}': "42",
        b'{"user_id": 12345678901234567890.5}': "12345678901234567890.5",
        b'{"user_id": 0.0001}': "0.0001",
        b'{"user_id": "1.0E-4", "more": {"user_id": 7}}': "1.0E-4",
        b'{"user_id": {"a": [1, true, null]}}': '{"a":[1,true,null]}',
        b'{"user_id": "first", "user_id": "last"}': "last",
    }
    assert decode_payloads(spark, list(cases), "user_id", "is_corrupt") == [
        (text, False) for text in cases.values()
    ]


def test_decoding_fuzzed_payloads_matches_strict_parser(spark):
    rng = random.Random(0)
    base_record = {
        "user_id": "é",
        "event_type": None,
        "status_code": 500,
        "more": [{}],
        "error_message": 'a "b"',
    }
    fragments = [
        *map(str.encode, '"{}[],:\\ 0-.e\n\0'),
        b"",
        b"\xc3",
        b"null",
        b'"status_code":7,',
    ]
    injection_suffixes = [
        b'],"x":[1',
        b'],"is_whole":true}',
        b'],"values":[{}',
        b',"is_whole":true}',
        b',"x":[]',
    ]
    payloads = []
    for i in range(25_000):
        payload = bytearray(json.dumps(base_record, ensure_ascii=False).encode())
        payload += b"" if i % 5 else rng.choice(injection_suffixes)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(payload))
            payload[position : position + rng.choice([0, 0, 1, 3])] = rng.choice(
                fragments
            )
        payloads.append(bytes(payload))
    assert decode_payloads(spark, payloads, *EVENT_COLUMNS[1:], "is_corrupt") == list(
        map(decode_payload, payloads)
    )


def test_only_full_iso_timestamps_parse_as_event_time(spark):
    valid_timestamps = {
        "2025-03-03T00:00:05": timestamp_at(5),
        "2025-03-03 00:00:05.25": timestamp_at(5.25),
        "2025-03-03T00:00:05.0000019Z": timestamp_at(5.000001),
        "2025-03-03T02:00:05+02:00": timestamp_at(5),
        "2025-03-02T18:30:05-0530": timestamp_at(5),
        "2025-03-03T00:01": timestamp_at(60),
        "2025-03-03T01:01+01": timestamp_at(60),
    }
    invalid_timestamps = [
        "",
        "2025",
        "2025-03-03",
        "03/03/2025 00:00",
        "2025-02-30T00:00:00",
        "now",
        1740960005,
    ]
    invalid_timestamps += [
        "2025-03-03T25:00:00",
        "2025-03-03T00:00:05\n",
        "2025-03-03T00:00:05 Europe/Paris",
    ]
    payloads = [
        json.dumps({"timestamp": ts}).encode()
        for ts in [*valid_timestamps, *invalid_timestamps, None]
    ]
    assert decode_payloads(spark, payloads, "event_time", "is_corrupt", "reason") == [
        *[(ts, False, None) for ts in valid_timestamps.values()],
        *[(None, False, "bad_time")] * len(invalid_timestamps),
        (None, False, "no_time"),
    ]


EDGE_CASE_EVENTS = [
    make_event(
        1.000001, 500, 'quote " slash \\ break \r\n nul \0 {context} %s é😀', user=""
    ),
    make_event(2, 200, "", kind=" "),
    make_event(None, None, None, user=None, kind=None),
    make_event(
        (datetime(2025, 3, 9, 2, 30, tzinfo=UTC) - timestamp_at(0)).total_seconds()
    ),
    make_event(
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC) - timestamp_at(0)
        ).total_seconds()
    ),
]


def test_encoded_messages_include_every_field(spark):
    payloads = collect_sorted_rows(
        encode_events(create_df(spark, "service_logs", EDGE_CASE_EVENTS))
    )
    parsed_messages = [json.loads(payload) for (payload,) in payloads]
    assert all(
        list(message) == ["timestamp", *EVENT_COLUMNS[1:]]
        for message in parsed_messages
    )
    assert {tuple(message.values()) for message in parsed_messages} == {
        (row[2] and row[2].strftime("%Y-%m-%dT%H:%M:%S.%f"), *row[3:])
        for row in EDGE_CASE_EVENTS
    }


def test_events_round_trip_through_folder_topic(spark, tmp_path):
    events_df = create_df(spark, "service_logs", EDGE_CASE_EVENTS * 2)
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(encode_events(events_df))
    assert collect_sorted_rows(
        decode_messages(topic.read(spark)), *EVENT_COLUMNS
    ) == collect_sorted_rows(events_df, *EVENT_COLUMNS)


def test_event_stream_can_be_published(spark, tmp_path):
    events_df = create_df(spark, "service_logs", EDGE_CASE_EVENTS)
    topic = FolderTopic(str(tmp_path / "topic"))
    events_df.write.parquet(str(tmp_path / "events"))
    stream = spark.readStream.schema(SCHEMAS["service_logs"]).parquet(
        str(tmp_path / "events")
    )
    run = StreamRun(spark, str(tmp_path / "checkpoints"), interval=None)
    supervise_queries([run.start(topic.publisher(encode_events(stream)), "publisher")])
    assert collect_sorted_rows(
        decode_messages(topic.read(spark)), *EVENT_COLUMNS
    ) == collect_sorted_rows(events_df, *EVENT_COLUMNS)


def test_publishing_to_an_unreachable_topic_fails(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        FolderTopic(str(tmp_path / "file" / "topic")).publish(messages(spark, [b"{}"]))


def test_kafka_settings_and_records_are_mapped(spark):
    topic = KafkaTopic(
        "broker.invalid:9092", "logs", "earliest", 500, {"kafka.client.id": "monitor"}
    )
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "monitor",
    }
    read_options = {
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.stream_options() == common_options | read_options
    assert topic.write_options() == common_options | {"topic": "logs"}
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    mapped_df = topic.as_messages(
        create_df(spark, schema, [(None, b"{}", 3, 9, timestamp_at(1))])
    )
    assert mapped_df.dtypes == messages(spark, []).dtypes
    assert collect_sorted_rows(mapped_df) == [(3, 9, timestamp_at(1), b"{}")]


def test_each_message_is_routed_to_either_events_or_quarantine(spark, tmp_path):
    events = ingest.events_table(spark, str(tmp_path / "events"))
    quarantine = ingest.quarantine_table(spark, str(tmp_path / "quarantine"))
    valid_payload = b'{"timestamp": "2025-03-03T00:00:00", "extra": 1}'
    invalid_payloads = {
        None: "empty",
        b"\xff": "malformed",
        b'{"status_code": "500"}': "bad_status",
        b"{}": "no_time",
    }
    counts = ingest.validate_messages(
        messages(spark, [*invalid_payloads, valid_payload]), events, quarantine
    )
    assert counts == dict.fromkeys(invalid_payloads.values(), 1)
    assert set(collect_sorted_rows(quarantine.read(), "payload", "reason")) == set(
        invalid_payloads.items()
    )
    assert collect_sorted_rows(events.read(), "msg_offset", "event_time") == [
        (4, timestamp_at(0))
    ]

    ingest.validate_messages(messages(spark, [b""], DAY_SECONDS), events, quarantine)
    assert (
        ingest.validate_messages(
            messages(spark, [valid_payload] * 5), events, quarantine
        )
        == {}
    )
    assert collect_sorted_rows(quarantine.read(), "received_at") == [
        (timestamp_at(DAY_SECONDS),)
    ]
    assert events.read().count() == 5
