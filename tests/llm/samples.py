"""Small synthetic corpora and helpers for the tests."""

import random

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block key count size node group first document before length piece start offset sequence_id shard "
    "bucket slot epoch position target weight score kept n_words n_tokens licenses payload content record"
).split()

edge_case_texts = strategies.lists(
    strategies.sampled_from(
        [
            *" \t\n\r\x0b\x1c\x85\xa0 　▁.,'\"-|<>09aAsté中😀\x00",
            "  ",
            "the",
            "'s",
            "<s>",
            "<|endoftext|>",
        ]
    )
    | strategies.characters(exclude_categories=["Cs"]),
    max_size=30,
).map("".join)


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


# (doc_id, text, source): nulls in every column, blank and very long texts, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "b"),
    (4, "One", "a"),
    (5, "oNE", None),
    (6, "Élan\xa0élan 中文 😀 <s> <|endoftext|> a\x00b\r\n# | #\r\n# | #", "b"),
    (7, generate_text(7, 40_000), "a"),
    (8, "x" * 30_000, "c"),
    (9, generate_text(9, 60), "c"),
    (9, generate_text(9, 60), "c"),
    (10, generate_text(10, 50), "b"),
    (10, generate_text(11, 50), "b"),
    (None, generate_text(9, 60), None),
    (None, None, None),
    (-(2**63), generate_text(12, 30), "a"),
    (2**63 - 1, generate_text(12, 30), "a"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, source)`` rows, with extra columns to expose name collisions."""
    df = create_df(spark, "doc_id bigint, text string, source string", rows)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
