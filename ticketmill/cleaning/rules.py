"""Row-level rules that repair, normalize and enrich ticket fields.

A rule is a no-op if the DataFrame lacks its required columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    rint,
    when,
)

from ticketmill import vocabulary
from ticketmill.functions.columns import is_true, zero_if_null
from ticketmill.functions.labels import (
    canonical_category,
    priority_level,
    lookup_known_submitter,
    without_placeholder,
)
from ticketmill.functions.numbers import (
    parse_cost,
    parse_whole_number,
    without_dollars,
    without_sla_sentinel,
)
from ticketmill.functions.text import (
    fold,
    is_one_of,
    repair_punctuation,
    strip,
    title_case,
)
from ticketmill.functions.times import parse_timestamp, seconds_between
from ticketmill.operators.projections import ColumnTransform, fence, transform_columns

FieldRules = Mapping[str, Sequence[ColumnTransform]]

FREE_TEXT_FIELDS = ("description", "resolution_notes", "category")

# Transforms that repair each free-text field.
TEXT_REPAIRS: FieldRules = dict.fromkeys(FREE_TEXT_FIELDS, (repair_punctuation, strip))

# Transforms that parse each field's raw string into its normalized value.
VALUE_RULES: FieldRules = {
    "created_at": (fold, parse_timestamp),
    "resolved_at": (fold, parse_timestamp),
    "category": (fold, canonical_category),
    "priority": (fold, priority_level),
    "status": (strip, without_placeholder),
    "building": (strip, without_placeholder),
    "cost": (without_dollars, strip, parse_cost),
    "sla_hours": (strip, parse_whole_number, without_sla_sentinel),
}

# Data quality flag for each field that is null after cleaning, in reporting order.
MISSING_VALUE_FLAGS = {
    "category": "category_null_after_cleaning",
    "priority": "priority_null_after_cleaning",
    "cost": "cost_cleaned_to_null",
    "sla_hours": "sla_cleaned_to_null",
}


def repair_encoding(
    tickets: DataFrame, repairs: FieldRules = TEXT_REPAIRS
) -> DataFrame:
    """Fix mis-encoded punctuation (mojibake) in the free-text fields."""
    return fence(transform_columns(tickets, repairs))


def repair_swapped_fields(
    tickets: DataFrame, always_overwrite: bool = False
) -> DataFrame:
    """Null out a category that is long enough to be a description, and flag the row ``_swapped``.

    The text replaces a missing or very short description, or any one if ``always_overwrite`` is set.
    """
    if "category" not in tickets.columns:
        return tickets
    category = col("category")
    description = col("description")
    is_swapped = is_true(length(category) > vocabulary.MAX_CATEGORY_LENGTH)
    repairs = {"_swapped": is_swapped, "category": when(~is_swapped, category)}
    if "description" in tickets.columns:
        is_too_short = (
            zero_if_null(length(description)) < vocabulary.MIN_DESCRIPTION_LENGTH
        )
        should_overwrite = is_swapped if always_overwrite else is_swapped & is_too_short
        repairs["description"] = when(should_overwrite, category).otherwise(description)
    return tickets.withColumns(repairs)


def normalize(tickets: DataFrame, rules: FieldRules = VALUE_RULES) -> DataFrame:
    """Parse timestamps and amounts, and map labels to their canonical values."""
    return fence(transform_columns(tickets, rules))


def normalize_submitters(
    tickets: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Map each submitter ``spelling`` to its ``full_name``, and title-case unmatched names."""
    if "submitted_by" not in tickets.columns:
        return tickets
    tickets = transform_columns(tickets, {"submitted_by": [strip]})
    lookup_key = lower("submitted_by")
    if aliases is None:
        tickets = tickets.withColumn("_name", lookup_known_submitter(lookup_key))
    else:
        # A unique join key prevents fan-out and lets Spark eliminate the join when it is unused.
        lookup = (
            aliases.groupBy("spelling")
            .agg(F.min("full_name"))
            .toDF("_spelling", "_name")
        )
        tickets = tickets.join(lookup, lookup_key == col("_spelling"), "left")
    name = coalesce("_name", title_case(col("submitted_by")))
    is_valid = ~is_one_of(col("submitted_by"), ("", *vocabulary.JUNK_SUBMITTERS))
    return tickets.withColumn("submitted_by", when(is_valid, name)).drop(
        "_spelling", "_name"
    )


def derive_metrics(tickets: DataFrame) -> DataFrame:
    """Add ``resolution_hours``, ``is_sla_breached``, ``is_resolved`` and ``_temporal_anomaly``.

    Hours are rounded to two decimal places before comparison, so a few seconds over the SLA is not
    a breach, and a ticket resolved a few seconds before its creation has 0 resolution hours.
    """
    columns = set(tickets.columns)
    metrics = {}
    if {"created_at", "resolved_at"} <= columns:
        created = col("created_at")
        resolved = col("resolved_at")
        elapsed = seconds_between(created, resolved).cast("double")
        tickets = tickets.withColumn(
            "_hundredths", rint(elapsed / 3600 * 100).cast("bigint")
        )
        hundredths = when(col("_hundredths") >= 0, col("_hundredths"))
        hours = (hundredths * lit("0.01").cast("decimal(2,2)")).cast("decimal(10,2)")
        metrics |= {
            "_temporal_anomaly": is_true(resolved < created),
            "resolution_hours": hours,
        }
        if "sla_hours" in columns:
            metrics["is_sla_breached"] = (
                hundredths > col("sla_hours").cast("bigint") * 100
            )
    if "status" in columns:
        metrics["is_resolved"] = lower("status").isin(*vocabulary.RESOLVED_STATUSES)
    return tickets.withColumns(metrics).drop("_hundredths")


def add_cleaning_flags(tickets: DataFrame) -> DataFrame:
    """Add ``_cleaning_flags``, an array of the data quality issues that remain after cleaning."""
    columns = set(tickets.columns)
    flags = {
        flag: isnull(name)
        for name, flag in MISSING_VALUE_FLAGS.items()
        if name in columns
    }
    if "_temporal_anomaly" in columns:
        flags["temporal_anomaly"] = col("_temporal_anomaly")
    flag_array = array(
        *(when(cond, flag).otherwise("") for flag, cond in flags.items())
    )
    return tickets.withColumn("_cleaning_flags", array_remove(flag_array, ""))
