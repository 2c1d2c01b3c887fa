"""Tests for prompts, model calls and stored explanations, using fake models and responses."""

import io
import json
import time
import urllib.request
import uuid

import pytest
from pyspark import cloudpickle

from faultlens.functions.prompts import (
    PROMPT_SUFFIX,
    PROMPT_MIDDLE,
    PROMPT_PREFIX,
    build_prompt,
)
from faultlens.jobs.knowledge_base import load_documents
from faultlens.models.base import Writer
from faultlens.models.offline import (
    EXTRACTIVE_WRITER,
    HASHING_EMBEDDER,
    generate_extractive_answer,
)
from faultlens.models.served import (
    ModelServer,
    get_configured_embedder,
    get_configured_writer,
)
from faultlens.operators.evidence import (
    retrieve_incident_evidence,
    retrieve_request_evidence,
)
from faultlens.operators.inference import embed, generate
from faultlens.plans import explanations
from faultlens.plans.incidents_sql import INCIDENT_SAMPLES
from faultlens.plans.knowledge_sql import DEFAULT_RUNBOOKS
from faultlens.plans.shared_sql import REQUEST_SAMPLES_CTE
from tests.brute_force import find_nearest_runbook_chunks
from tests.support import assert_same_rows, timestamp_at, create_df, collect_sorted_rows


def test_incident_runbook_retrieval_matches_brute_force(spark, data_dir, duck):
    incidents = duck.sql(INCIDENT_SAMPLES).select("window_start, log_sample").fetchall()
    runbook_rows = duck.sql(DEFAULT_RUNBOOKS).fetchall()
    nearest = find_nearest_runbook_chunks(
        [sample for _, sample in incidents], runbook_rows, need_words=True
    )
    expected = [
        (start, rank, *match[:3])
        for start, sample in incidents
        for rank, match in enumerate(nearest[sample], 1)
    ]
    assert_same_rows(
        collect_sorted_rows(explanations.incident_runbook_matches(spark, data_dir)),
        expected,
    )


def test_retrieves_context_for_log_sample_without_tokens(spark):
    chunks = create_df(
        spark,
        "doc_id bigint, chunk_no int, chunk_text string",
        [(2, 0, "disk"), (1, 0, "---")],
    )
    incidents = create_df(
        spark, "log_sample string", [("",), ("disk full",), ("disk full",)]
    )
    evidence = retrieve_incident_evidence(
        incidents, embed(chunks, "chunk_text", HASHING_EMBEDDER), HASHING_EMBEDDER
    )
    assert collect_sorted_rows(evidence, "log_sample", "context") == [
        ("", "---\n\ndisk"),
        *[("disk full", "disk\n\n---")] * 2,
    ]


def test_prompts_include_sample_and_context_verbatim(spark):
    requests = [
        (
            1,
            "c",
            timestamp_at(0),
            ["{context} %s", None, "$1 \\", "$1 \\"],
            [1.0, 0.0],
            None,
        ),
        (2, "c", timestamp_at(0), None, [0.0, 1.0], None),
        (3, "empty", timestamp_at(0), [], [1.0, 0.0], None),
    ]
    chunks = [
        (1, "c", "{log_sample}", [1.0, 0.0], None),
        (2, "c", "far", [1.0, 1.0], None),
        (3, "c", None, [0.0, 1.0], None),
    ]
    evidence = retrieve_request_evidence(
        create_df(spark, "explain_requests", requests),
        create_df(spark, "chunk_vectors", chunks),
        2,
    )
    expected = [("$1 \\\n{context} %s", "{log_sample}\n\nfar"), ("", "far"), ("", "")]
    assert collect_sorted_rows(evidence.select("request_id", build_prompt())) == [
        (request_id, PROMPT_PREFIX + sample + PROMPT_MIDDLE + context + PROMPT_SUFFIX)
        for request_id, (sample, context) in enumerate(expected, 1)
    ]


def test_explain_from_error_text_matches_brute_force(spark, data_dir, duck):
    runbook_rows = duck.sql(
        "SELECT collection_name, doc_id, body FROM runbooks"
    ).fetchall()
    expected = []
    for request_id, collection, sample in duck.sql(
        f"WITH {REQUEST_SAMPLES_CTE} FROM samples"
    ).fetchall():
        collection_runbooks = [row[1:] for row in runbook_rows if row[0] == collection]
        nearest = find_nearest_runbook_chunks(
            [sample], collection_runbooks, need_words=True
        )[sample]
        context = "\n\n".join(match[3] for match in nearest)
        response = generate_extractive_answer(
            PROMPT_PREFIX + sample + PROMPT_MIDDLE + context + PROMPT_SUFFIX
        )
        top_doc_id = nearest[0][0] if nearest else None
        expected.append(
            (
                request_id,
                sample,
                context,
                top_doc_id,
                response,
                None,
                EXTRACTIVE_WRITER.name,
            )
        )
    assert_same_rows(
        collect_sorted_rows(explanations.explain_from_error_text(spark, data_dir)),
        expected,
    )


def test_generate_respects_concurrency_limit(spark):
    def respond_slowly(_):
        started = time.time()
        time.sleep(0.05)
        return json.dumps([started, time.time()])

    prompts = spark.range(0, 24, 1, 8).selectExpr("string(id) AS prompt")
    responses = generate(
        prompts,
        "prompt",
        Writer("slow", lambda: respond_slowly, max_concurrent_calls=2),
    )
    intervals = [
        json.loads(text) for (text,) in collect_sorted_rows(responses, "insight_text")
    ]
    assert len(intervals) == 24
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_generates_complete_insight_for_every_request(spark, data_dir, duck):
    insights = explanations.generate_insights(spark, data_dir)
    requests = duck.sql("SELECT request_id FROM explain_requests ORDER BY 1").fetchall()
    expected = [
        (request_id, EXTRACTIVE_WRITER.name, None, True) for (request_id,) in requests
    ]
    assert (
        collect_sorted_rows(
            insights, "request_id", "model_name", "insight_error", "is_complete"
        )
        == expected
    )


def test_extractive_answer_quotes_runbook():
    context = "**Root Cause:** The pool ran dry. It took a while.\r\n**Solution:** Enlarge it."
    assert generate_extractive_answer(
        PROMPT_PREFIX + "no slot\nother" + PROMPT_MIDDLE + context + PROMPT_SUFFIX
    ) == (
        'Summary: Requests are failing with errors such as "no slot".\n'
        "Hypothesis: The pool ran dry.\n"
        "Recommendation: Enlarge it."
    )


def test_served_models_send_http_requests_and_parse_responses(monkeypatch):
    responses = {
        "http://models.invalid/v1/chat/completions": {
            "choices": [{"message": {"content": "reply"}}]
        },
        "http://models.invalid/v1/embeddings": {
            "data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]
        },
    }
    request_bodies = []

    def fake_urlopen(request, timeout):
        request_bodies.append(json.loads(request.data))
        return io.BytesIO(json.dumps(responses[request.full_url]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    server = ModelServer("http://models.invalid/v1/")
    writer, embedder = cloudpickle.loads(
        cloudpickle.dumps((server.writer("big"), server.embedder("small")))
    )
    assert writer.load()("why?") == "reply"
    assert embedder.load()(["a", "b"]) == [[1], [2]]
    assert request_bodies == [
        {"model": "big", "messages": [{"role": "user", "content": "why?"}]},
        {"model": "small", "input": ["a", "b"]},
    ]


def test_session_config_selects_models(spark):
    session = spark.newSession()
    # The URL scheme is unsupported, so the call fails before attempting a connection.
    for key, value in {
        "url": "nowhere://models/v1",
        "model": "big",
        "maxConcurrentCalls": "3",
    }.items():
        session.conf.set(f"spark.faultlens.writer.{key}", value)
    writer = get_configured_writer(session)
    assert (writer.name, writer.max_concurrent_calls) == ("big", 3)
    assert get_configured_embedder(session).name.startswith("stand-in")
    result = generate(
        create_df(spark, "prompt string", [("why?",)]), "prompt", writer
    ).first()
    assert result.insight_text is None and result.insight_error.startswith("URLError")
