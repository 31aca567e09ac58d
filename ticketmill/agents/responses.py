"""Parse logged model responses, which should be JSON but are often malformed."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    to_json,
    when,
)

from ticketmill.agents.models import CLASSIFIER, DATA_QUALITY, GOLD_DESIGN
from ticketmill.functions.columns import zero_if_null
from ticketmill.functions.variants import (
    get_json_array,
    get_json_number,
    get_json_string,
    with_parsed_json,
)

MIN_CONFIDENCE = 0.5


class ResponseFormat(NamedTuple):
    """The JSON keys for an agent's item list and item name, and the resulting proposal type."""

    list_key: str
    name_key: str
    proposal_type: str


RESPONSE_FORMATS = {
    CLASSIFIER: ResponseFormat("mappings", "raw", "category_mapping"),
    DATA_QUALITY: ResponseFormat("rules", "rule_name", "cleaning_rule"),
    GOLD_DESIGN: ResponseFormat("models", "model_name", "gold_model"),
}


def by_response_format(func: Callable[[ResponseFormat], Column]) -> Column:
    """Apply ``func`` to the response format of each row's ``agent_name``; null if unknown."""
    agent_name = col("agent_name")
    cases = (
        when(agent_name == agent, func(fmt)) for agent, fmt in RESPONSE_FORMATS.items()
    )
    return coalesce(*cases)


def parse_responses(calls: DataFrame) -> DataFrame:
    """Add each call's parsed ``answer``, its agent-specific ``items`` array and an ``outcome``.

    The outcome is ``missing``, ``invalid``, ``no_items`` or ``items``.
    """
    outcome = (
        when(isnull("response"), "missing")
        .when(isnull("answer"), "invalid")
        .when(size("items") > 0, "items")
        .otherwise("no_items")
    )
    return (
        with_parsed_json(calls, "response", "answer")
        .withColumn(
            "items",
            by_response_format(lambda fmt: get_json_array("answer", fmt.list_key)),
        )
        .withColumn("outcome", outcome)
    )


def explode_response_items(calls: DataFrame) -> DataFrame:
    """Return one row per response ``item``, with its ``position``, ``item_name`` and ``item_json``.

    A call without items produces one row at position 0. ``raw_response`` is populated only for
    invalid responses.
    """
    # A JSON null array element is extracted as SQL NULL, so restore its JSON text.
    item_json = when(isnotnull("index"), coalesce(to_json("item"), lit("null")))
    return (
        parse_responses(calls)
        .withColumn("raw_response", when(col("outcome") == "invalid", col("response")))
        .select("*", posexplode_outer("items").alias("index", "item"))
        .withColumns(
            {
                "position": zero_if_null(col("index") + 1),
                "item_name": by_response_format(
                    lambda fmt: get_json_string("item", fmt.name_key)
                ),
                "item_json": item_json,
            }
        )
        .drop("response", "answer", "items", "index")
    )


def extract_classifier_answers(
    calls: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Extract classifier answers, keeping every input column except ``response``.

    ``canonical`` is the ``proposed`` label if it is non-empty and meets ``min_confidence``,
    otherwise null.
    """
    proposed = col("proposed")
    is_accepted = (proposed != "") & (col("confidence") >= min_confidence)
    return (
        explode_response_items(calls.filter(col("agent_name") == CLASSIFIER))
        .filter(col("position") > 0)
        .select(
            *calls.drop("response").columns,
            "position",
            coalesce("item_name", lit("")).alias("raw"),
            get_json_string("item", "canonical").alias("proposed"),
            zero_if_null(get_json_number("item", "confidence")).alias("confidence"),
        )
        .withColumn("canonical", when(is_accepted, proposed))
    )
