"""Extract proposals from model responses and update their status from reviewer decisions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from ticketmill.agents.models import CLASSIFIER
from ticketmill.agents.responses import (
    by_response_format,
    extract_classifier_answers,
    explode_response_items,
)
from ticketmill.functions.columns import is_true
from ticketmill.functions.numbers import ratio
from ticketmill.functions.times import seconds_between
from ticketmill.operators.dedup import last_per_key
from ticketmill.operators.joins import join_skewed_groups
from ticketmill.scratch import materialize

DECISIONS = ("APPROVED", "REJECTED")


class ReviewOutcome(NamedTuple):
    """The proposals updated by reviews, and the invalid reviews, each with a ``reason``."""

    decided: DataFrame
    unusable: DataFrame


def to_json_object(*fields: Column | str) -> Column:
    """Serialize fields to a JSON object. Nulls are kept because a null category is a valid answer."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def collect_mappings() -> Column:
    """Aggregate a group's mapping entries into a sorted array, which must fit in one row."""
    return sort_array(collect_list(struct("raw", "canonical"))).alias("mappings")


def extract_proposals(calls: DataFrame) -> DataFrame:
    """Extract pending proposals from call responses, without assigning IDs.

    Each rule or gold model becomes a separate proposal. A call's mappings are combined into one.
    """
    call_cols = ("call_id", "run_id", "agent_name", "created_at")
    item_proposals = (
        explode_response_items(calls.filter(col("agent_name") != CLASSIFIER))
        .filter(col("position") > 0)
        .withColumns({"item_count": lit(1), "proposal": col("item_json")})
        .select(*call_cols, "position", "item_count", "proposal")
    )
    # Collecting a response's entries into one row is safe because they came from a single row.
    mapping_proposals = (
        last_per_key(
            extract_classifier_answers(calls), ["call_id", "raw"], ["position"]
        )
        .groupBy(*call_cols)
        .agg(
            lit(0).alias("position"),
            count("*").cast("int").alias("item_count"),
            to_json_object(collect_mappings()).alias("proposal"),
        )
    )
    proposal_type = by_response_format(
        lambda response_format: lit(response_format.proposal_type)
    )
    return item_proposals.unionByName(mapping_proposals).withColumns(
        {"proposal_type": proposal_type, "status": lit("PENDING")}
    )


def summarize_queue(proposals: DataFrame) -> DataFrame:
    """Summarize the backlog, approval rate and time to decision per agent and proposal type."""
    status = col("status")
    is_decided = col("status").isin(*DECISIONS)
    wait_seconds = when(
        is_decided, seconds_between(col("created_at"), col("reviewed_at"))
    )
    return proposals.groupBy("agent_name", "proposal_type").agg(
        count("*").alias("proposals"),
        count_if(status == "PENDING").alias("pending"),
        F.min(when(status == "PENDING", col("created_at"))).alias("oldest_pending"),
        count_if(is_decided).alias("decided"),
        ratio(count_if(status == "APPROVED"), count_if(is_decided)).alias(
            "approval_rate"
        ),
        ratio(F.sum(wait_seconds), 3600 * count(wait_seconds)).alias(
            "avg_hours_to_decision"
        ),
    )


def apply_latest_reviews(proposals: DataFrame, reviews: DataFrame) -> ReviewOutcome:
    """Apply each proposal's latest review, unless the proposal has an equal or later ``reviewed_at``."""
    is_valid_decision = is_true(col("decision").isin(*DECISIONS))
    latest_reviews = last_per_key(
        reviews.filter(is_valid_decision), ["proposal_id"], ["reviewed_at", "review_id"]
    )
    updated_proposals = (
        proposals.join(
            latest_reviews.select("proposal_id", struct("*").alias("review")),
            "proposal_id",
        )
        .filter(~is_true(col("reviewed_at") >= col("review.reviewed_at")))
        .withColumns(
            {
                "status": col("review.decision"),
                "reviewed_at": col("review.reviewed_at"),
                "reviewer_notes": col("review.reviewer_notes"),
                "applied_review_id": col("review.review_id"),
            }
        )
        .drop("review")
    )

    review_counts = reviews.groupBy("proposal_id").agg(count("*").alias("orphans"))
    orphan_counts = materialize(
        review_counts.join(proposals, "proposal_id", "left_anti")
    )
    reason = when(~is_valid_decision, "unknown decision").when(
        col("orphans") > 0, "unknown proposal"
    )
    invalid_reviews = (
        join_skewed_groups(
            reviews.distinct(), orphan_counts, ["proposal_id"], "orphans"
        )
        .select(*reviews.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )
    return ReviewOutcome(updated_proposals, invalid_reviews)
