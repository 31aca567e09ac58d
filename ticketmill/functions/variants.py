"""Parse JSON with an unreliable schema using Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from ticketmill.session import ALLOW_DUPLICATE_JSON_KEYS_CONF, SESSION_DEFAULTS


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``; null unless it holds one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with its checksum, which is the second element only if the input held
    exactly one value. Sets ``ALLOW_DUPLICATE_JSON_KEYS_CONF`` to the library default if it is
    unset in the session.
    """
    conf = df.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_JSON_KEYS_CONF, None) is None:
        conf.set(
            ALLOW_DUPLICATE_JSON_KEYS_CONF,
            SESSION_DEFAULTS[ALLOW_DUPLICATE_JSON_KEYS_CONF],
        )
    checksum = xxhash64(input_col)
    wrapped_json = concat(
        lit("["), input_col, lit(","), checksum.cast("string"), lit("]")
    )
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == checksum
    return df.withColumn(output_col, try_parse_json(wrapped_json)).withColumn(
        output_col, when(is_single_value, variant_get(output_col, "$[0]", "variant"))
    )


def get_json_array(variant: Column | str, key: str) -> Column:
    """Return the array at ``key``, or null if the value is missing or not an array."""
    return try_variant_get(variant, f"$.{key}", "array<variant>")


def get_json_string(variant: Column | str, key: str) -> Column:
    """Return the string at ``key``, or null if the value is missing or not a string."""
    value = variant_get(variant, f"$.{key}", "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_json_number(variant: Column | str, key: str) -> Column:
    """Return the number at ``key`` as a double, or null if the value is missing or not a number."""
    value = variant_get(variant, f"$.{key}", "variant")
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))
