import random
import re
import textwrap
from itertools import pairwise

from faultlens.llm import queries
from faultlens.llm.license_templates import TEMPLATES
from faultlens.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    create_documents_from_texts,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATE_BIGRAMS = [(license_id, bigrams(text)) for license_id, text in TEMPLATES]


def brute_force_license_matches(text, threshold=0.8):
    """Return the best Dice score per matched license, comparing every passage and template without pruning."""
    delimiters = r"\n(?:[^\w\n]|_)*\n", r"\n", r"(?<=[.!?])\s+"
    matches = {}
    for passage in {
        text,
        *(part for delimiter in delimiters for part in re.split(delimiter, text)),
    }:
        passage_bigrams = bigrams(passage)
        candidates = (
            (
                -2
                * len(passage_bigrams & template)
                / (len(passage_bigrams) + len(template)),
                license_id,
            )
            for license_id, template in TEMPLATE_BIGRAMS
        )
        negated_dice, license_id = min(candidates)
        if -negated_dice >= threshold:
            matches[license_id] = max(-negated_dice, matches.get(license_id, 0))
    return matches


def run_license_scan(spark, texts, **options):
    rows = (
        scan_licenses(create_documents_from_texts(spark, texts), **options)
        .orderBy("doc_id")
        .select("licenses")
        .collect()
    )
    return [row.licenses for row in rows]


def test_every_template_is_recognised_after_reformatting(spark):
    def format_as_comment(text):
        lines = textwrap.wrap(text.upper().replace("LICENSE", "LICENCE"), 200)
        return "\n".join(f" * {line}" for line in lines)

    matches = run_license_scan(
        spark, [format_as_comment(text) for _, text in TEMPLATES]
    )
    assert [(best.license, best.dice) for best, *_ in matches] == [
        (license_id, 1.0) for license_id, _ in TEMPLATES
    ]


def test_pruning_preserves_all_matches(spark):
    rng, texts = random.Random(1), []
    for i, (_, template) in enumerate(TEMPLATES):
        # Deliberately corrupt the template by dropping or replacing random words.
        words = template.split(" ")
        words = [
            word if rng.random() > 0.1 else rng.choice(["", "x y"]) for word in words
        ]
        texts.append(
            rng.choice(["\n", "\n\n", ". "]).join(
                [generate_text(i, 20), " ".join(words), "End"]
            )
        )
    for threshold in (0.8, 0.5):
        rows = run_license_scan(spark, texts, threshold=threshold)
        matches = [{match.license: match.dice for match in row} for row in rows]
        assert matches == [
            brute_force_license_matches(text, threshold) for text in texts
        ]
        assert 0 < sum(map(bool, matches)) < len(texts)


def test_spans_locate_notices_at_end_of_long_document(spark):
    text = f"😀 {generate_text(1, 30_000)}\nReleased under the MIT License.\nCopyright Someone. All rights reserved."
    (matches,) = run_license_scan(spark, [text])
    assert [
        (match.license, text[match.start : match.start + match.length])
        for match in matches
    ] == [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        ("MIT", "Released under the MIT License."),
    ]


def test_threshold_is_inclusive_and_ties_break_by_smallest_license_id(spark):
    templates = [("B", "a b c d e f"), ("A", "a b c d e g"), ("C", "single")]
    matches = run_license_scan(
        spark, ["a b c d e x", "a b c d x y", "single"], templates=templates
    )
    assert [[(match.license, match.dice) for match in row] for row in matches] == [
        [("A", 0.8)],
        [],
        [],
    ]


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark):
    scanned_df = scan_licenses(documents(spark, EDGE_CASE_ROWS))
    rows = collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "size(licenses)", "start")
    )
    assert_same_rows(rows, [(doc_id, 0, "extra") for doc_id, *_ in EDGE_CASE_ROWS])
    assert not re.search(
        "Python|Pandas|Exchange|from_json", get_physical_plan(scanned_df)
    )
    assert run_license_scan(spark, []) == []


def test_full_corpus_matches_brute_force(spark, data_dir, corpus):
    licenses_by_doc = dict(
        collect_sorted_rows(queries.license_scan(spark, data_dir), "doc_id", "licenses")
    )
    candidate_texts = {
        row["doc_id"]: row["text"]
        for row in corpus
        if re.search("(?i)licen|rights", row["text"])
    }
    assert len(licenses_by_doc) == len(corpus) and candidate_texts
    assert {
        doc_id for doc_id, license_ids in licenses_by_doc.items() if license_ids
    } <= set(candidate_texts)
    assert all(
        licenses_by_doc[doc_id] == ",".join(sorted(brute_force_license_matches(text)))
        for doc_id, text in candidate_texts.items()
    )
