"""Column expressions for log messages and other text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The look-behind and the possessive quantifiers keep matching linear on very long words.
_TOKEN_WITH_DIGIT = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def message_signature(text: Column | str) -> Column:
    """Normalize a message to its template by replacing each token that contains a digit with ``#``."""
    return F.regexp_replace(text, _TOKEN_WITH_DIGIT, "#")


def tokens(text: Column | str) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens.

    Only ASCII is lowercased, because Unicode lowercasing maps a few other characters to ASCII letters.
    """
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit("[a-z0-9]++"), 0)


def message_sample(messages: Column | str, max_messages: int) -> Column:
    """Return the first ``max_messages`` distinct messages in code-point order, one per line; empty if none."""
    distinct_messages = F.sort_array(F.array_compact(F.array_distinct(messages)))
    return F.coalesce(
        F.array_join(F.slice(distinct_messages, 1, max_messages), "\n"), F.lit("")
    )


def user_id_or_null(user_id: Column | str = "user_id") -> Column:
    """Return the user id, or null if it is missing or empty."""
    return F.nullif(user_id, F.lit(""))


def format_percent(count_col: str, total_col: str) -> Column:
    """Format a ratio of counts as a percentage, e.g. ``28.13%``, rounding half up in integer arithmetic."""
    basis_points = F.call_function(
        "div", F.col(count_col) * 20_000 + F.col(total_col), F.col(total_col) * 2
    )
    integer_part = F.call_function("div", basis_points, F.lit(100))
    return F.concat(
        integer_part,
        F.lit("."),
        F.lpad((basis_points % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )
