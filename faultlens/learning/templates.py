"""Learn error message templates made up of constant tokens and wildcards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.text import message_signature
from faultlens.operators.detection import count_messages, rollup_message_counts
from faultlens.operators.ranking import top_n_per_key
from faultlens.rule import SAMPLE_SIZE, DEFAULT_RULE, AlertRule
from faultlens.sources.scratch import IterationCheckpointer, materialize

WILDCARD = "<*>"

_WORD_CHARS = r"\p{L}\p{M}\p{N}_#"


def _normalize_message(message: Column | str) -> Column:
    """Strip stack frames, mask numbers, and normalize case and whitespace so equivalent errors match."""
    without_frames = F.regexp_replace(message, r"\r?\n[ \t]+at [^\n]*+", "")
    return F.trim(
        F.regexp_replace(F.lower(message_signature(without_frames)), r"\s+", " ")
    )


def learn_templates(messages: DataFrame, min_variants: int = 3) -> DataFrame:
    """Add a ``template`` for each distinct normalized message in the ``shape`` column.

    A word becomes a wildcard when at least ``min_variants`` templates differ only in that word, or
    when it is the only difference from a template with a wildcard at that position. Such templates
    are grouped by a hash of their remaining tokens. A word that fills ``min_variants`` different
    wildcards, such as a service name, becomes a wildcard everywhere; this detects parameters that only
    vary together. Merging templates exposes more wildcards, so the process repeats until convergence.
    """
    tokens = F.regexp_extract_all(
        "shape", F.lit(f"[{_WORD_CHARS}]++|[^{_WORD_CHARS}]++"), 0
    )
    template_ckpt, word_ckpt, wildcard_ckpt = (
        IterationCheckpointer(messages.sparkSession) for _ in range(3)
    )
    templates = template_ckpt.save(messages.withColumn("pieces", tokens))
    while not (
        wildcards := wildcard_ckpt.save(
            _find_wildcard_positions(
                word_ckpt.save(_explode_words(templates)), min_variants
            )
        )
    ).isEmpty():
        masked_tokens = F.transform(
            "pieces",
            lambda token, pos: F.when(F.array_contains("places", pos), "#").otherwise(
                token
            ),
        )
        joined = templates.join(
            wildcards, _template_id() == F.col("template_id"), "left"
        )
        templates = template_ckpt.save(
            joined.select(*messages.columns, masked_tokens.alias("pieces"))
        )
    template = F.replace(F.array_join("pieces", ""), F.lit("#"), F.lit(WILDCARD))
    return templates.select(*messages.columns, template.alias("template"))


def _template_id() -> Column:
    return F.xxhash64("pieces")


def _explode_words(templates: DataFrame) -> DataFrame:
    """Return one row per word of each template, with a hash of the remaining tokens in ``others``."""
    token_hashes = F.transform("pieces", lambda token, pos: F.xxhash64(token, pos))
    combined_hash = F.aggregate(
        token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    return (
        templates.select("pieces")
        .distinct()
        .withColumns({"template_id": _template_id(), "whole": combined_hash})
        .select("template_id", "whole", F.posexplode("pieces").alias("place", "piece"))
        .filter(F.col("piece").rlike(f"^[{_WORD_CHARS}]"))
        .withColumn("others", F.col("whole").bitwiseXOR(F.xxhash64("piece", "place")))
        .filter(F.col("others") != 0)
    )


def _find_wildcard_positions(words: DataFrame, min_variants: int) -> DataFrame:
    """Return the token positions (``places``) to replace with wildcards for each ``template_id``."""
    is_wildcard = F.col("piece") == "#"
    variable_contexts = (
        words.groupBy("others")
        .agg(F.count("*").alias("variants"), F.bool_or(is_wildcard).alias("has_slot"))
        .filter(
            F.col("variants") >= F.when(F.col("has_slot"), 2).otherwise(min_variants)
        )
    )
    variable_words = words.filter(~is_wildcard).join(
        variable_contexts, "others", "left_semi"
    )
    frequent_values = (
        variable_words.groupBy("piece").count().filter(F.col("count") >= min_variants)
    )
    return (
        variable_words.unionByName(words.join(frequent_values, "piece", "left_semi"))
        .groupBy("template_id")
        .agg(F.collect_set("place").alias("places"))
    )


def summarize_error_templates(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return each template with its wildcard, error and distinct message counts, plus an example."""
    message_counts = events.filter(rule.is_error()).groupBy("error_message").count()
    frequency_sort_key = F.struct((-F.col("count")).alias("rarity"), "error_message")
    normalized_messages = message_counts.groupBy(
        _normalize_message("error_message").alias("shape")
    ).agg(
        F.sum("count").alias("error_count"),
        F.count("*").alias("message_count"),
        F.min(frequency_sort_key).alias("example"),
    )
    return (
        learn_templates(normalized_messages)
        .groupBy("template")
        .agg(
            F.regexp_count("template", F.lit(rf"\Q{WILDCARD}\E")).alias("slot_count"),
            F.sum("error_count").alias("error_count"),
            F.sum("message_count").alias("message_count"),
            F.min("example").error_message.alias("example_message"),
        )
    )


def sample_by_template(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Build a log sample per incident from the most frequent message of each of its top templates."""
    message_counts = materialize(
        count_messages(events, rule).withColumn(
            "shape", _normalize_message("error_message")
        )
    )
    errors = message_counts.filter(F.col("error_message").isNotNull())
    incidents = rollup_message_counts(message_counts).filter(rule.fires())
    frequency_sort_key = F.struct(
        (-F.col("occurrences")).alias("rarity"), "error_message"
    )
    template_counts = (
        errors.join(
            incidents.select("window_start", "total_count", "error_count"),
            "window_start",
        )
        .join(learn_templates(errors.select("shape").distinct()), "shape")
        .groupBy("window_start", "total_count", "error_count", "template")
        .agg(
            F.sum("occurrences").alias("errors"),
            F.min(frequency_sort_key).error_message.alias("message"),
        )
    )
    top_templates = top_n_per_key(
        template_counts,
        ["window_start"],
        [F.desc("errors"), "template"],
        sample_size,
        "place",
    )
    sample_lines = F.sort_array(F.collect_list(F.struct("place", "message"))).message
    return top_templates.groupBy("window_start", "total_count", "error_count").agg(
        F.count("*").alias("templates_shown"),
        F.sum("errors").alias("errors_covered"),
        F.array_join(sample_lines, "\n").alias("log_sample"),
    )
