"""Strict parsing of JSON objects with Spark's built-in parser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def with_json_object(
    df: DataFrame, output_col: str, raw_json: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``raw_json`` into the struct column ``output_col``; null unless it is exactly one JSON object.

    ``from_json`` stops after the first value, so it would accept ``{"a": 1} junk``. When the input is
    wrapped in an array, extra content causes a syntax error, adds a second element, or closes the array
    early. To catch the last case, input containing ``]`` must also parse as an object field value.
    """
    wrapped_json = F.concat(F.lit('{"value":'), raw_json, F.lit(',"is_whole":true}'))
    can_wrap = (
        ~raw_json.contains("]")
        | F.from_json(wrapped_json, "is_whole boolean", _STRICT_JSON_OPTIONS)[
            "is_whole"
        ]
    )
    envelope = F.from_json(
        F.concat(
            F.lit('{"values":['),
            F.when(can_wrap, raw_json),
            F.lit('],"is_whole":true}'),
        ),
        f"values array<struct<{fields_ddl}>>, is_whole boolean, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    # Spark does not inline generators into downstream filters, so explode prevents repeated parsing.
    parsed_df = df.withColumn(output_col, F.explode(F.array(envelope)))
    parsed_col = F.col(output_col)
    is_single_object = (
        parsed_col.is_whole
        & parsed_col.unreadable.isNull()
        & (F.size(parsed_col["values"]) == 1)
    )
    return parsed_df.withColumn(
        output_col, F.when(is_single_object, F.get(parsed_col["values"], 0))
    )


def with_exact_number(field: Column, field_name: str, raw_json: Column) -> Column:
    """Restore the original numeric literal from ``raw_json`` for a field parsed as a string.

    The parser converts decimals to doubles, which can round long or large values and add an exponent.
    """
    literal = F.regexp_extract(
        raw_json, rf'(?s)\A.*"{field_name}"\s*:\s*(-?\d[\d.eE+-]*)', 1
    )
    # Check for a decimal point first so most values skip the regex.
    was_reformatted = field.contains(".") & field.rlike(
        r"\A-?(?:\d\.\d+E-?\d+|(?=.{16})\d+\.\d+)\z"
    )
    is_same_number = literal.try_cast("double") == field.try_cast("double")
    return F.when(was_reformatted & is_same_number, literal).otherwise(field)


def is_absent(field: Column) -> Column:
    """Check whether a variant field is missing or JSON null."""
    return field.isNull() | F.is_variant_null(field)


def as_int(field: Column) -> Column:
    """Return a variant field if it is a 32-bit JSON integer, else null (including ``"500"`` and ``500.0``)."""
    return F.when(
        F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "int")
    )


def as_string(field: Column) -> Column:
    """Return a variant field if it is a JSON string, else null."""
    return F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")
    )
