"""Exact data profiling. Profiles pre-aggregate by value, so a skewed value reduces to one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    regexp_replace,
    row_number,
    size,
    struct,
    when,
)

from ticketmill.cleaning.rules import VALUE_RULES, FieldRules, normalize
from ticketmill.functions.columns import exact_column, sum_if
from ticketmill.functions.numbers import exact_mean, ratio, rounded_percent
from ticketmill.functions.text import fold
from ticketmill.operators.dedup import top_n_per_key
from ticketmill.profiling.cells import cells, count_values, load_month
from ticketmill.scratch import materialize

# Minimal pattern for detecting an email address within a string.
EMAIL_PATTERN = r"[A-Za-z0-9._-]@[A-Za-z0-9-]++[.][A-Za-z]{2}"

# Rows checked up front to detect high-cardinality columns. Affects performance, not results.
_FIRST_ROWS = 200


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts for each column."""
    total_rows = F.sum("rows")
    null_count = sum_if(isnull("value"), "rows")
    return (
        count_values(df)
        .groupBy("column_name")
        .agg(
            total_rows.alias("total_rows"),
            null_count.alias("null_count"),
            rounded_percent(null_count, total_rows, places=1)
            .cast("double")
            .alias("null_pct"),
            count("value").alias("distinct_count"),
        )
    )


def get_typical_values(
    df: DataFrame,
    order: Sequence[str],
    few: int = 30,
    top: int = 15,
    examples: int = 10,
) -> DataFrame:
    """Return each column's most frequent values, or example values if its cardinality is high.

    Columns with at most ``few`` distinct values return the ``top`` most frequent; the rest return
    their first ``examples`` values. The first ``few + 1`` distinct values in ``order`` cover both
    cases, since finding fewer means that all have been found. If the leading rows already contain
    that many, as with IDs and free text, the column's other values are not counted or shuffled.
    """
    max_values = max(few + 1, examples)
    arrival = struct(*order).alias("arrival")
    high_cardinality_df = (
        _get_earliest_values(
            cells(df.orderBy(*order).limit(_FIRST_ROWS), arrival), max_values
        )
        .groupBy("column_name")
        .agg(collect_list("value").alias("first_values"))
        .filter(size("first_values") == max_values)
    )
    candidates_df = (
        cells(df, arrival)
        .join(broadcast(high_cardinality_df), "column_name", "left")
        .filter(isnull("first_values") | array_contains("first_values", col("value")))
    )
    earliest_df = _get_earliest_values(candidates_df, max_values)

    column_window = Window.partitionBy("column_name")
    is_low_cardinality = col("has_few")
    frequency_rank = row_number().over(
        column_window.orderBy(desc("occurrences"), "value")
    )
    return (
        earliest_df.withColumn("has_few", count("*").over(column_window) <= few)
        .withColumn(
            "position", when(is_low_cardinality, frequency_rank).otherwise(col("nth"))
        )
        .filter(col("position") <= when(is_low_cardinality, top).otherwise(examples))
        .withColumn("kind", when(is_low_cardinality, "top").otherwise("example"))
        .select("column_name", "position", "kind", "value", "occurrences")
    )


def _get_earliest_values(cells_df: DataFrame, max_values: int) -> DataFrame:
    value_counts_df = (
        cells_df.filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("occurrences"), F.min("arrival").alias("arrival"))
    )
    return top_n_per_key(
        value_counts_df, ["column_name"], ["arrival"], max_values, "nth"
    )


def count_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count format patterns per column, masking each digit as 9 and each run of letters as A."""
    pattern = regexp_replace(regexp_replace("value", "[A-Za-z]+", "A"), "[0-8]", "9")
    patterns_df = materialize(
        cells(df.select(*map(exact_column, columns)))
        .filter(isnotnull("value"))
        .groupBy("column_name", pattern.alias("shape"))
        .agg(count("*").alias("occurrences"), F.min("value").alias("example"))
    )
    totals_df = patterns_df.groupBy("column_name").agg(
        F.sum("occurrences").alias("filled")
    )
    # Safe to broadcast: the totals have only one row per column.
    return (
        patterns_df.join(broadcast(totals_df), "column_name")
        .withColumn("share", col("occurrences") / col("filled"))
        .select("column_name", "shape", "occurrences", "share", "example")
    )


def tag_columns(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Infer each column's type and flag columns that contain PII.

    A type is assigned when more than half of the non-null values pass its cleaning rule. A column
    is flagged when at least 1% of them are known names, or at least 1% contain an email address.
    """
    value = col("value")
    non_null_count = col("filled")
    parsed_df = normalize(
        count_values(df).withColumns({"created_at": value, "cost": value})
    )
    conditions = {
        "filled": value.isNotNull(),
        "timestamp_values": isnotnull("created_at"),
        "number_values": isnotnull("cost"),
        "name_values": isnotnull("spelling"),
        "email_values": value.contains("@") & value.rlike(EMAIL_PATTERN),
    }
    type_tag = (
        when(2 * col("timestamp_values") > non_null_count, "timestamp")
        .when(2 * col("number_values") > non_null_count, "number")
        .otherwise("text")
    )
    is_pii = (non_null_count > 0) & (
        100 * greatest("name_values", "email_values") >= non_null_count
    )
    spellings_df = aliases.select("spelling").distinct()
    return (
        parsed_df.join(spellings_df, fold(value) == col("spelling"), "left")
        .groupBy("column_name")
        .agg(
            *(
                sum_if(condition, "rows").alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumns({"type_tag": type_tag, "is_personal": is_pii})
    )


def count_rejections(
    bronze_df: DataFrame, rules: FieldRules = VALUE_RULES, top: int = 10
) -> DataFrame:
    """Return the ``top`` most frequent values that each field's cleaning rule sets to null."""
    normalized_df = normalize(
        bronze_df.select(*rules, struct(*rules).alias("_typed")), rules
    )
    rejected_cols = (
        when(isnull(name), col(f"_typed.{name}")).alias(name) for name in rules
    )
    counts_df = count_values(normalized_df.select(*rejected_cols)).filter(
        isnotnull("value")
    )
    ranked_df = top_n_per_key(
        counts_df, ["column_name"], [desc("rows"), "value"], top, "position"
    )
    return ranked_df.select(
        "column_name", "position", "value", col("rows").alias("occurrences")
    )


def profile_by_month(bronze_df: DataFrame) -> DataFrame:
    """Compute the null rate, distinct count and new value count per column and load month."""
    first_month = F.min("load_month").over(Window.partitionBy("value", "column_name"))
    month_window = Window.partitionBy("column_name").orderBy("load_month")
    return (
        cells(bronze_df, load_month())
        .groupBy("column_name", "value", "load_month")
        .count()
        .withColumn("is_new", isnotnull("value") & (col("load_month") == first_month))
        .groupBy("column_name", "load_month")
        .agg(
            F.sum("count").alias("total_rows"),
            ratio(100 * sum_if(isnull("value"), "count"), F.sum("count")).alias(
                "null_pct"
            ),
            count("value").alias("distinct_count"),
            count_if("is_new").alias("new_values"),
        )
        .withColumn("previous_null_pct", lag("null_pct").over(month_window))
    )


def describe_tickets(silver_df: DataFrame) -> DataFrame:
    """Summarize the cleaned tickets in one row: total and distinct counts, means and date range."""
    return silver_df.agg(
        count("*").alias("total_tickets"),
        count_distinct("category").alias("unique_categories"),
        count_distinct("building").alias("unique_buildings"),
        count_distinct("assigned_to").alias("unique_vendors"),
        count_distinct("submitted_by").alias("unique_submitters"),
        exact_mean("cost").alias("avg_cost"),
        exact_mean("resolution_hours").alias("avg_resolution_hours"),
        F.min("created_at").alias("earliest_ticket"),
        F.max("created_at").alias("latest_ticket"),
    )
