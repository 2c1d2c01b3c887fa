"""License detection using the Dice coefficient between the word bigram sets of passages and templates."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm.corpus import array_literal, let, zip_with_offset, text_or_empty
from faultlens.llm.license_templates import TEMPLATES

# Paragraph, line and sentence boundaries. A line without letters or digits ends a paragraph.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s+")
_TEMPLATES_TYPE = (
    "array<struct<license: string, bigrams: array<string>, fewest: int, most: int>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column: an array of ``(license, dice, start, length)``, one per detected license.

    The full text and each paragraph, line and sentence are checked as passages, ignoring case, punctuation
    and the "licence"/"license" spelling. A passage matches the license of its most similar template if
    their Dice coefficient is at least ``threshold``. Each license is reported with its best passage, as a
    zero-based character span. Matches are sorted by descending score, then identifier, then start offset.

    The scan is a single projection of built-in functions, with no shuffle. Null or empty text yields an
    empty array. Every row is scanned, including duplicates and rows with a null id, and empty input returns
    an empty result. Other columns pass through, and an existing ``licenses`` column is replaced.
    """
    prepared_templates = _prepare_templates(
        documents.sparkSession, templates, Fraction(str(threshold))
    )
    vocabulary = array_literal(
        sorted(
            {
                bigram
                for template in prepared_templates
                for bigram in template["bigrams"]
            }
        ),
        "array<string>",
    )
    text = text_or_empty()

    def prefilter_templates(text_bigrams: Column) -> Column:
        """Keep templates with enough overlap with the full text, an upper bound on any passage's overlap."""
        return F.filter(
            array_literal(prepared_templates, _TEMPLATES_TYPE),
            lambda template: (F.size(text_bigrams) >= template.fewest)
            & (_intersection_size(template.bigrams, text_bigrams) >= template.fewest),
        )

    def match_passages(candidates: Column) -> Column:
        splits = [
            F.array(text),
            *(F.split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS),
        ]
        passages = F.when(
            F.size(candidates) > 0, F.array_distinct(F.concat(*splits))
        ).otherwise(F.array())
        matches = F.transform(
            passages, lambda passage: _best_match(passage, text, candidates, threshold)
        )
        return let(
            F.sort_array(F.filter(matches, lambda match: match.isNotNull())),
            _best_per_license,
        )

    candidates = let(F.array_intersect(_bigrams(text), vocabulary), prefilter_templates)
    return documents.withColumn("licenses", let(candidates, match_passages))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: Fraction
) -> list[dict]:
    """Compute each template's bigrams and the range of passage bigram counts that can meet the threshold.

    The lower bound is also the minimum number of bigrams a passage must share with the template.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = array_literal([text for _, text in templates], "array<string>")
    bigram_sets = (
        spark.range(1)
        .select(F.transform(texts, lambda text: F.array_distinct(_bigrams(text))))
        .first()[0]
    )
    min_size_ratio = threshold / (2 - threshold)
    return [
        {
            "license": license_id,
            "bigrams": bigrams,
            "fewest": math.ceil(len(bigrams) * min_size_ratio),
            "most": math.floor(len(bigrams) / min_size_ratio),
        }
        for (license_id, _), bigrams in zip(templates, bigram_sets)
        if bigrams
    ]


def _bigrams(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    return let(
        words,
        lambda tokens: zip_with_offset(
            tokens, 1, lambda left, right: F.concat_ws(" ", left, right)
        ),
    )


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right))


def _best_match(
    passage: Column, text: Column, candidates: Column, threshold: float
) -> Column:
    """Return the passage's best match as a struct that sorts best first, or null if it is below the threshold."""

    def find_best_template(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            dice = (
                2
                * _intersection_size(bigrams, template.bigrams)
                / (F.size(bigrams) + F.size(template.bigrams))
            )
            return F.struct((-dice).alias("order"), template.license.alias("license"))

        eligible_templates = F.filter(
            candidates,
            lambda template: F.size(bigrams).between(template.fewest, template.most),
        )
        return F.array_min(F.transform(eligible_templates, score_template))

    def build_match(best: Column) -> Column:
        span = (F.position(passage, text) - 1).alias("start"), F.length(passage).alias(
            "length"
        )
        match = F.struct(
            best.order.alias("order"), best.license.alias("license"), *span
        )
        return F.when(-best.order >= threshold, match)

    return let(
        let(F.array_distinct(_bigrams(passage)), find_best_template), build_match
    )


def _best_per_license(ordered: Column) -> Column:
    def get_first_match(license_id: Column) -> Column:
        match = F.element_at(
            ordered, F.array_position(ordered.license, license_id).cast("int")
        )
        span = match.start.alias("start"), match.length.alias("length")
        return F.struct(
            license_id.alias("license"), (-match.order).alias("dice"), *span
        )

    return F.transform(F.array_distinct(ordered.license), get_first_match)
