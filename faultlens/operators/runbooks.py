"""Runbook parsing, error coverage and vector store data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.text import message_signature
from faultlens.functions.vectors import l2_norm, is_finite_nonzero
from faultlens.rule import DEFAULT_RULE, AlertRule

# Maps each output column to its line label in a runbook section.
SECTION_LABELS = {
    "date_text": "**Date:**",
    "service_name": "**Service:**",
    "symptom": "**Symptom:**",
    "root_cause": "**Root Cause:**",
    "solution": "**Solution:**",
}


def parse_sections(runbooks: DataFrame) -> DataFrame:
    """Return one row per ``## `` section, with its heading and the first line of each labelled field."""

    def trim_whitespace(text: Column) -> Column:
        return F.btrim(text, F.lit(" \t\r"))

    def extract_field(label: str) -> Column:
        value = F.regexp_extract("section", rf"\n\Q{label}\E([^\n]*)", 1)
        return F.when(F.col("section").contains(f"\n{label}"), trim_whitespace(value))

    sections = F.split(F.concat(F.lit("\n"), "body"), r"\n## ")
    return (
        runbooks.select("doc_id", F.posexplode(sections).alias("place", "section"))
        .filter(F.col("place") > 0)
        .select(
            "doc_id",
            (F.col("place") - 1).alias("section_no"),
            trim_whitespace(F.substring_index("section", "\n", 1)).alias("heading"),
            *[
                extract_field(label).alias(name)
                for name, label in SECTION_LABELS.items()
            ],
        )
    )


def compute_runbook_coverage(
    events: DataFrame, runbooks: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Count each error signature's occurrences and the runbooks that cite it in double quotes."""
    error_counts = (
        events.filter(rule.is_error())
        .groupBy(message_signature("error_message").alias("signature"))
        .agg(F.count("*").alias("error_count"))
    )
    quoted_strings = F.regexp_extract_all("body", F.lit(r'"([^"\n]*+)"'))
    citations = (
        runbooks.select(
            "doc_id",
            F.explode(F.array_distinct(F.transform(quoted_strings, message_signature))),
        )
        .groupBy(F.col("col").alias("signature"))
        .agg(F.count("*").alias("doc_count"), F.min("doc_id").alias("first_doc_id"))
    )
    return error_counts.join(citations, "signature", "left").fillna({"doc_count": 0})


def audit_vectors(chunks: DataFrame, dimensions: int) -> DataFrame:
    """Report embedding validity, norm range, and missing or duplicate texts for each collection."""
    states = ("no_vector", "wrong_size", "bad_values", "usable")
    state = (
        F.when(F.col("embedding").isNull(), "no_vector")
        .when(F.size("embedding") != dimensions, "wrong_size")
        .when(~is_finite_nonzero("embedding"), "bad_values")
        .otherwise("usable")
    )
    # Compare hashes to avoid shuffling the full text.
    digest = F.sha2(F.nullif("chunk_text", F.lit("")), 256)
    annotated = chunks.withColumns({"state": state, "digest": digest}).withColumn(
        "norm", F.when(F.col("state") == "usable", l2_norm("embedding"))
    )
    return annotated.groupBy("collection_name").agg(
        F.count("*").alias("chunk_count"),
        *[F.count_if(F.col("state") == name).alias(name) for name in states],
        F.count_if(F.col("digest").isNull()).alias("no_text"),
        (F.count("digest") - F.count_distinct("digest")).alias("repeated_texts"),
        F.min("norm").alias("min_norm"),
        F.max("norm").alias("max_norm"),
    )
