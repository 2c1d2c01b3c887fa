"""Tests for chunking, embedding and knowledge base maintenance."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from faultlens.jobs import knowledge_base
from faultlens.models.base import Embedder
from faultlens.models.offline import HASHING_EMBEDDER, count_hashed_tokens
from faultlens.operators import runbooks
from faultlens.operators.chunking import Chunker
from faultlens.operators.inference import embed
from faultlens.plans import knowledge, streams
from faultlens.plans.knowledge_sql import (
    DEFAULT_RUNBOOKS,
    OTHER_COLLECTIONS,
    OUTAGE_SUMMARIES,
    LATEST_RUNBOOK_VERSIONS,
)
from faultlens.sources.files import read_documents
from faultlens.sources.knowledge import KnowledgeBase, ModelMismatch
from tests.brute_force import split_into_chunks, hash_vectorize
from tests.support import (
    timestamp_at,
    list_parquet_files,
    make_event,
    create_df,
    collect_sorted_rows,
)


def make_runbook(doc_id, body, collection="c"):
    return doc_id, collection, f"{doc_id}.md", timestamp_at(0), body


def make_runbook_edit(edit_id, doc_id, body, time=1, collection="c"):
    return (
        edit_id,
        doc_id,
        timestamp_at(time),
        body is None,
        collection,
        f"{doc_id}.md",
        body,
    )


def list_partition_files(kb_dir):
    return set(kb_dir.glob("shelf=*/part-*.parquet"))


def make_constant_embedder(value: float, name: str = "constant") -> Embedder:
    return Embedder(name, lambda: lambda texts: [[value]] * len(texts))


@settings(max_examples=500, database=None)
@given(st.text("ab😀 \n\r\t", max_size=200), st.integers(1, 25), st.integers(0, 24))
def test_chunks_match_brute_force_and_preserve_text(text, size, overlap):
    chunks = Chunker(size, overlap % size).split(text)
    assert chunks == split_into_chunks(text, size, overlap % size)
    assert all(0 < len(chunk) <= size for chunk in chunks)
    assert "".join("".join(Chunker(size, 0).split(text)).split()) == "".join(
        text.split()
    )


def test_chunk_lengths_for_known_inputs():
    paragraphs = "\n\n".join(
        "x" * length for length in (46, 95, 3, 470, 3, 483, 3, 522)
    )
    assert [len(chunk) for chunk in Chunker().split(paragraphs)] == [625, 493, 527]
    assert [len(chunk) for chunk in Chunker().split("😀" * 2_500)] == [
        1_000,
        1_000,
        700,
    ]
    assert Chunker().split("\N{NO-BREAK SPACE}\r\n\N{IDEOGRAPHIC SPACE}") == []
    with pytest.raises(ValueError, match="overlap"):
        Chunker(100, 100)


@settings(database=None, deadline=None)
@given(st.lists(st.text("aB7 _-éİ\N{KELVIN SIGN}\n", max_size=30), max_size=6))
def test_hashed_token_counts_match_brute_force(texts):
    assert count_hashed_tokens(texts).tolist() == [
        hash_vectorize(text).tolist() for text in texts
    ]


def test_chunk_runbooks_matches_brute_force(spark, data_dir, duck):
    runbook_rows = duck.sql("SELECT doc_id, body FROM runbooks ORDER BY 1").fetchall()
    expected = [
        (doc_id, *chunk)
        for doc_id, body in runbook_rows
        for chunk in enumerate(split_into_chunks(body))
    ]
    assert collect_sorted_rows(knowledge.chunk_runbooks(spark, data_dir)) == expected


def test_embed_accepts_custom_models_and_validates_output(spark):
    texts = create_df(
        spark, "text string", [("a",), (None,), ("ccc",), ("",), ("a",)]
    ).coalesce(1)
    length_embedder = Embedder(
        "lengths", lambda: lambda batch: [[len(text), len(batch)] for text in batch], 1
    )
    assert collect_sorted_rows(embed(texts, "text", length_embedder)) == [
        (None, None),
        ("", [0, 1]),
        ("a", [1, 1]),
        ("a", [1, 1]),
        ("ccc", [3, 1]),
    ]
    assert collect_sorted_rows(
        embed(texts.filter("text IS NULL"), "text", length_embedder)
    ) == [(None, None)]
    with pytest.raises(PythonException, match="one finite vector"):
        embed(texts, "text", make_constant_embedder(np.nan)).collect()


def test_files_are_read_byte_for_byte(spark, tmp_path):
    bodies = {
        "7.md": "\N{BYTE ORDER MARK}a\r\nb\n\n",
        "old notes/x/8.md": " ",
        "guide.md": "é😀",
        "9.md": "",
    }
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(body.encode())
    documents = dict(
        collect_sorted_rows(
            read_documents(spark, str(tmp_path), ids_from_names=True), "doc_id", "body"
        )
    )
    assert (documents.pop(7), documents.pop(8), *documents.values()) == tuple(
        bodies.values()
    )[:3]


def test_read_documents_assigns_unique_ids_and_logs_skipped_paths(
    spark, tmp_path, caplog
):
    docs_dir = tmp_path / "books 100%"
    names = ["_drafts/a.md", "_index.md", "cart/500.md", "pay/500.md", "pay/x/_y"]
    for name in [*names, ".git/config", "pay/.500.md.swp"]:
        (docs_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (docs_dir / name).write_text(name)
    documents = collect_sorted_rows(
        read_documents(spark, str(docs_dir)), "body", "source_path", "doc_id"
    )
    assert [row[:2] for row in documents] == [
        (name, f"file:{docs_dir}/{name}") for name in names
    ]
    assert len({row[2] for row in documents}) == len(names)
    assert "['.git', 'pay/.500.md.swp']" in caplog.text


def test_rebuild_replaces_only_target_collection(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path / "base"))
    docs_dir = tmp_path / "books"
    other_collections = ["", "Main", "main/..", "größe=1 %", "x" * 400]
    documents = [
        make_runbook(doc_id, "other", name)
        for doc_id, name in enumerate(other_collections)
    ]
    knowledge_base.load_documents(
        kb, create_df(spark, "runbooks", documents), HASHING_EMBEDDER
    )
    files_before = list_parquet_files(tmp_path / "base")
    docs_dir.mkdir()
    for body, chunks in [("one two", ["one", "two"]), ("new", ["new"]), ("", [])]:
        (docs_dir / "guide.md").write_text(body)
        chunk_count = knowledge_base.load_folder(
            kb, str(docs_dir), HASHING_EMBEDDER, Chunker(5, 0), "main"
        )
        assert chunk_count == len(other_collections) + len(chunks)
        expected = [
            (text, hash_vectorize(text).tolist(), HASHING_EMBEDDER.name)
            for text in chunks
        ]
        assert (
            collect_sorted_rows(
                kb.collection("main"), "chunk_text", "embedding", "model_name"
            )
            == expected
        )
    assert files_before <= list_parquet_files(tmp_path / "base")
    assert all(
        collect_sorted_rows(kb.collection(name), "collection_name") == [(name,)]
        for name in other_collections
    )


def test_rejects_mismatched_embedding_model(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path))
    knowledge_base.load_documents(
        kb, create_df(spark, "runbooks", [make_runbook(1, "text")]), HASHING_EMBEDDER
    )
    with pytest.raises(ModelMismatch, match="token-hashing"):
        kb.collection("c", make_constant_embedder(1))
    with pytest.raises(ModelMismatch):
        knowledge_base.apply_edits(
            kb,
            create_df(spark, "runbook_edits", [make_runbook_edit(1, 2, "new")]),
            make_constant_embedder(1),
        )


def test_edits_reuse_embeddings_and_ignore_stale_versions(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path))
    chunker = Chunker(6, 0)
    documents = [
        make_runbook(1, "kept kept gone"),
        make_runbook(2, "moved", "vacated"),
        make_runbook(3, "drop"),
        make_runbook(4, "stay"),
    ]
    knowledge_base.load_documents(
        kb, create_df(spark, "runbooks", documents), make_constant_embedder(1), chunker
    )
    initial_edits = [
        make_runbook_edit(2, 1, "fresh kept", time=0),
        make_runbook_edit(1, 1, "loser", time=0),
        make_runbook_edit(3, 2, "moved"),
        make_runbook_edit(4, 3, None, time=9),
        make_runbook_edit(5, 4, "stale", time=-1),
        make_runbook_edit(6, 5, None, time=9),
        make_runbook_edit(7, 6, "kept"),
    ]
    knowledge_base.apply_edits(
        kb,
        create_df(spark, "runbook_edits", initial_edits),
        make_constant_embedder(2),
        chunker,
    )
    assert collect_sorted_rows(
        kb.chunks(), "doc_id", "chunk_no", "collection_name", "chunk_text", "embedding"
    ) == [
        (1, 0, "c", "fresh", [2]),
        (1, 1, "c", "kept", [1]),
        (2, 0, "c", "moved", [1]),
        (4, 0, "c", "stay", [1]),
        (6, 0, "c", "kept", [2]),
    ]
    files_before = list_parquet_files(tmp_path)
    stale_edits = [
        *initial_edits,
        make_runbook_edit(8, 3, "ghost"),
        make_runbook_edit(9, 5, "ghost"),
    ]
    knowledge_base.apply_edits(
        kb,
        create_df(spark, "runbook_edits", stale_edits),
        make_constant_embedder(3),
        chunker,
    )
    assert list_parquet_files(tmp_path) == files_before

    knowledge_base.apply_edits(
        kb,
        create_df(spark, "runbook_edits", [make_runbook_edit(10, 3, " ", time=10)]),
        make_constant_embedder(3),
    )
    assert collect_sorted_rows(kb.documents(), "doc_id", "edit_id", "chunk_count") == [
        (1, 2, 2),
        (2, 3, 1),
        (3, 10, 0),
        (4, None, 1),
        (6, 7, 1),
    ]


def test_edit_rewrites_one_partition_of_large_collection(spark, tmp_path):
    documents = create_df(
        spark, "runbooks", [make_runbook(doc_id, "old") for doc_id in range(40)]
    )
    kb = KnowledgeBase(spark, str(tmp_path), shelves=4)
    knowledge_base.load_documents(kb, documents, HASHING_EMBEDDER)
    files_before = list_partition_files(tmp_path)
    knowledge_base.apply_edits(
        kb,
        create_df(spark, "runbook_edits", [make_runbook_edit(1, 7, "new")]),
        HASHING_EMBEDDER,
    )
    assert (
        len(files_before) == 4
        and len(files_before & list_partition_files(tmp_path)) == 3
    )
    assert Counter(collect_sorted_rows(kb.collection("c"), "chunk_text")) == {
        ("old",): 39,
        ("new",): 1,
    }

    knowledge_base.load_documents(
        KnowledgeBase(spark, str(tmp_path)), documents, HASHING_EMBEDDER
    )
    assert Counter(collect_sorted_rows(kb.collection("c"), "chunk_text")) == {
        ("old",): 40
    }


def test_edit_reads_and_rewrites_only_affected_partition_by_default(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path))
    documents = [make_runbook(doc_id, "old") for doc_id in range(400)]
    knowledge_base.load_documents(
        kb, create_df(spark, "runbooks", documents), HASHING_EMBEDDER
    )
    target_partition = kb.read().filter("doc_id = 7").first().shelf
    other_files = {
        file: file.read_bytes()
        for file in list_partition_files(tmp_path)
        if f"{target_partition}/" not in str(file)
    }
    for file in other_files:
        file.write_text("damaged on purpose, so that reading it fails")
    knowledge_base.apply_edits(
        kb,
        create_df(spark, "runbook_edits", [make_runbook_edit(1, 7, "new")]),
        HASHING_EMBEDDER,
    )
    assert len(other_files) == 9 and other_files.keys() < list_partition_files(tmp_path)
    for file, content in other_files.items():
        file.write_bytes(content)
    assert Counter(collect_sorted_rows(kb.collection("c"), "chunk_text")) == {
        ("old",): 399,
        ("new",): 1,
    }


def test_small_collection_uses_one_partition_until_size_limit(spark, tmp_path):
    def add_to_first_collection(doc_ids):
        edits = create_df(
            spark,
            "runbook_edits",
            [make_runbook_edit(doc_id, doc_id, "new", 1, "c0") for doc_id in doc_ids],
        )
        knowledge_base.apply_edits(kb, edits, HASHING_EMBEDDER)

    kb = KnowledgeBase(spark, str(tmp_path))
    documents = [
        make_runbook(doc_id, "old", f"c{doc_id % 40}") for doc_id in range(400)
    ]
    knowledge_base.load_documents(
        kb, create_df(spark, "runbooks", documents), HASHING_EMBEDDER
    )
    add_to_first_collection(range(400, 420))
    assert len(list_partition_files(tmp_path)) == 40
    add_to_first_collection(range(420, 520))
    assert len(list_partition_files(tmp_path)) == 42
    assert Counter(collect_sorted_rows(kb.collection("c0"), "chunk_text")) == {
        ("old",): 10,
        ("new",): 120,
    }


def test_outage_summaries_are_stored_alongside_runbooks(spark, data_dir, duck):
    runbook_rows = duck.sql(
        "SELECT 'runbook', doc_id, collection_name, body FROM runbooks"
    ).fetchall()
    summaries = duck.sql(OUTAGE_SUMMARIES).fetchall()
    ticket_rows = [
        ("ticket", doc_id, "incident_runbooks", body) for doc_id, body in summaries
    ]
    assert ticket_rows and collect_sorted_rows(
        knowledge.add_outages_to_knowledge_base(spark, data_dir)
    ) == sorted(
        (source_kind, doc_id, chunk_no, collection, text)
        for source_kind, doc_id, collection, body in runbook_rows + ticket_rows
        for chunk_no, text in enumerate(split_into_chunks(body))
    )


def test_outage_summary_and_runbook_with_same_id_do_not_collide(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path))
    knowledge_base.load_documents(
        kb, create_df(spark, "runbooks", [make_runbook(1, "old")]), HASHING_EMBEDDER
    )
    files_before = list_partition_files(tmp_path)
    tickets = create_df(
        spark,
        "outage_tickets",
        [(1, timestamp_at(0), timestamp_at(9), None), (2, timestamp_at(0), None, "a")],
    )
    errors = [
        make_event(time, 500, text)
        for time, text in [(0, "b"), (1, "b"), (2, ""), (3, "a"), (9, "over")]
    ]
    logs = create_df(spark, "service_logs", errors)
    for _ in range(2):
        knowledge_base.add_postmortems(
            kb, tickets, logs, HASHING_EMBEDDER, collection="c"
        )
    assert files_before < list_partition_files(tmp_path)
    knowledge_base.apply_edits(
        kb,
        create_df(spark, "runbook_edits", [make_runbook_edit(1, 1, "new")]),
        HASHING_EMBEDDER,
    )
    assert collect_sorted_rows(
        kb.collection("c"), "source_kind", "doc_id", "chunk_text"
    ) == [
        ("runbook", 1, "new"),
        (
            "ticket",
            1,
            "## Incident: unknown\n**Date:** 2025-03-03\n**Error Logs:**\nb\n\na",
        ),
    ]
    with pytest.raises(ModelMismatch):
        knowledge_base.add_postmortems(
            kb, tickets, logs, make_constant_embedder(1), collection="c"
        )


def test_incremental_update_matches_rebuild_from_latest_versions(spark, data_dir, duck):
    original_chunks = {
        doc_id: split_into_chunks(body)
        for doc_id, body in duck.sql("SELECT doc_id, body FROM runbooks").fetchall()
    }
    expected = sorted(
        (doc_id, chunk_no, collection, text, text in original_chunks.get(doc_id, []))
        for doc_id, collection, *_, body in duck.sql(LATEST_RUNBOOK_VERSIONS).fetchall()
        for chunk_no, text in enumerate(split_into_chunks(body))
    )
    assert (
        collect_sorted_rows(knowledge.update_knowledge_base(spark, data_dir))
        == expected
    )


def test_streaming_sync_matches_chunk_counts_of_latest_versions(spark, data_dir, duck):
    expected = sorted(
        (doc_id, len(split_into_chunks(body)))
        for doc_id, *_, body in duck.sql(LATEST_RUNBOOK_VERSIONS).fetchall()
    )
    assert (
        collect_sorted_rows(
            streams.stream_runbook_sync(spark, data_dir, deliveries=2),
            "doc_id",
            "chunk_count",
        )
        == expected
    )


def test_replace_collection_preserves_other_imported_collections(spark, data_dir, duck):
    other_collections = duck.sql(OTHER_COLLECTIONS).fetchall()
    chunks = [
        chunk
        for _, body in duck.sql(DEFAULT_RUNBOOKS).fetchall()
        for chunk in split_into_chunks(body)
    ]
    replaced_collection = ("incident_runbooks", len(chunks), 0, sum(map(len, chunks)))
    assert Counter(
        collect_sorted_rows(knowledge.replace_collection(spark, data_dir))
    ) == Counter([*other_collections, replaced_collection])


def test_parse_sections_uses_first_line_for_each_label(spark):
    body = "## A \n**Date:**\n**Date:** later\n **Symptom:** indented\n"
    body += "### sub\n**Solution:**\tx ## y\n## \n**service:** no"
    documents = [
        make_runbook(1, body),
        make_runbook(2, "intro\n" + body.replace("\n", "\r\n")),
        make_runbook(3, None),
        make_runbook(4, "##x"),
    ]
    sections = [
        (0, "A", "", None, None, None, "x ## y"),
        (1, "", None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        runbooks.parse_sections(create_df(spark, "runbooks", documents))
    ) == [(doc_id, *section) for doc_id in (1, 2) for section in sections]


def test_runbook_coverage_pairs_quotes_within_each_line(spark):
    logs = [
        make_event(None, 500, text)
        for text in ("lock 1", "lock 22", " or ", "open", "")
    ]
    documents = [
        make_runbook(5, '"lock 3" or "lock 4" "open\n"lock 5" ""'),
        make_runbook(4, 'see "lock 6"'),
        make_runbook(3, None),
    ]
    coverage = runbooks.compute_runbook_coverage(
        create_df(spark, "service_logs", logs), create_df(spark, "runbooks", documents)
    )
    assert collect_sorted_rows(coverage) == [
        ("", 1, 1, 5),
        (" or ", 1, 0, None),
        ("lock #", 2, 2, 4),
        ("open", 1, 0, None),
    ]
