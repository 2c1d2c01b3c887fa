import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from faultlens.llm import language_model, queries
from faultlens.llm.language_model import score_documents, train_language_model
from tests.llm.samples import EDGE_CASE_ROWS, documents, create_documents_from_texts
from tests.support import assert_same_rows, collect_sorted_rows


class ReferencePPMModel:
    """Reference PPM model (escape method C) that trains and scores one byte at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.words = Counter()
        for text in texts:
            self.words.update(self.tokens(text))
            for contexts, byte in self.events(text):
                for context in contexts:
                    self.followers[context][byte] += 1
                    if self.followers[context][byte] > 1:
                        break
        self.word_mass = self.words.total() + 0.5 * (len(self.words) + 1)

    def tokens(self, text):
        return [*(text or "").encode().lower().split(), None]

    def events(self, text):
        encoded = b"\t" * self.order + b" ".join(self.tokens(text)[:-1]) + b"\n"
        for pos in range(self.order, len(encoded)):
            yield (
                encoded[start:pos] for start in range(pos - self.order, pos + 1)
            ), encoded[pos]

    def probability(self, contexts, byte):
        excluded, escape_prob = set(), 1.0
        for context in contexts:
            if counts := self.followers.get(context):
                denominator = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        counts = [self.words[token] for token in self.tokens(text)]
        base_score = sum(math.log10((count + 0.5) / self.word_mass) for count in counts)
        log_probs = [
            math.log10(self.probability(*event)) for event in self.events(text)
        ]
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            len(log_probs),
            math.fsum(log_probs),
        )


def test_reference_probabilities_sum_to_one():
    model = ReferencePPMModel(["abracadabra", "a cab"], 2)
    for context in (b"ra", b"ab", b"zb", b"zz"):
        contexts = [context, context[1:], b""]
        assert sum(
            model.probability(contexts, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "_KEYS_PER_STEP", 200)
    monkeypatch.setattr(language_model, "_KEYS_PER_TALLY", 100)
    rng = random.Random(order)
    random_rows = [
        (20 + i, "".join(rng.choices("aAbw12 é", k=40)), "a") for i in range(60)
    ]
    training_rows = EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[7:] + random_rows[:30]
    reference_model = ReferencePPMModel([text for _, text, _ in training_rows], order)
    model = train_language_model(documents(spark, training_rows), order)
    scored_df = score_documents(
        documents(spark, EDGE_CASE_ROWS + random_rows), model, block_bytes=10_000
    )
    expected = [
        (doc_id, *reference_model.scores(text))
        for doc_id, text, _ in EDGE_CASE_ROWS + random_rows
    ]
    assert_same_rows(collect_sorted_rows(scored_df), expected)


def test_words_differing_by_one_byte_or_length_are_counted_separately(spark):
    variants = (
        (length, pos, char)
        for length in range(1, 35)
        for pos in range(length)
        for char in "ab\0"
    )
    words = sorted(
        {"a" * pos + char + "a" * (length - pos - 1) for length, pos, char in variants}
    )
    texts = [" ".join(words), "\v \r\n\f\t".join(["", *reversed(words), ""]).upper()]
    model = train_language_model(create_documents_from_texts(spark, texts), order=0)
    assert collect_sorted_rows(model.words, "count") == [(2,)] * (len(words) + 1)


def test_empty_tables(spark):
    empty_model = train_language_model(documents(spark, []))
    scored_df = score_documents(
        create_documents_from_texts(spark, ["Ab  c"]), empty_model
    )
    assert_same_rows(
        collect_sorted_rows(scored_df), [(0, 3, 0, 0.0, 5, -5 * math.log10(256))]
    )
    assert collect_sorted_rows(score_documents(documents(spark, []), empty_model)) == []


def test_full_corpus_excludes_held_out_texts_from_training(spark, data_dir, corpus):
    texts = {row["doc_id"]: row["text"] for row in corpus}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ReferencePPMModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 4
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {reference_model.words.total()}
    for row in rows[::5]:
        n_tokens, n_known, base_score, _, score = reference_model.scores(
            texts[row.doc_id]
        )
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )
    assert (
        sorted(row.bits_per_byte for row in rows if row.held_out)[
            len(held_out_ids) // 2
        ]
        < 3
    )
