"""Load, merge and validate mappings from ``raw`` to ``canonical`` category labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    when,
)

from ticketmill.agents.models import CLASSIFIER
from ticketmill.agents.responses import RESPONSE_FORMATS
from ticketmill.functions.variants import (
    get_json_array,
    get_json_string,
    with_parsed_json,
)
from ticketmill.operators.dedup import last_per_key
from ticketmill.scratch import materialize
from ticketmill.vocabulary import CATEGORIES

MAPPING_PROPOSAL_TYPE = RESPONSE_FORMATS[CLASSIFIER].proposal_type

# Any non-rejected mapping can serve as the classifier's cache, but silver requires an approved one.
CACHEABLE_STATUSES = ("APPROVED", "PENDING")
APPLICABLE_STATUSES = ("APPROVED",)


def get_latest_mapping_proposal(
    proposals: DataFrame, statuses: Sequence[str] = CACHEABLE_STATUSES
) -> DataFrame:
    """Return the classifier's latest mapping proposal with a status in ``statuses``, if any."""
    return (
        proposals.filter(col("agent_name") == CLASSIFIER)
        .filter(col("proposal_type") == MAPPING_PROPOSAL_TYPE)
        .filter(col("status").isin(*statuses))
        .orderBy(desc("created_at"), desc("proposal_id"))
        .limit(1)
    )


def get_mapping_entries(proposal: DataFrame, stored_entries: DataFrame) -> DataFrame:
    """Return ``raw``, ``canonical`` and ``proposal_id`` for each label of at most one proposal.

    Entries come from the matching rows of ``stored_entries``. Proposals that were imported or
    extracted from a response hold them inline as JSON instead, and the last entry per label is kept.
    """
    exploded_entries = posexplode_outer(get_json_array("parsed", "mappings")).alias(
        "index", "entry"
    )
    inline_entries = (
        with_parsed_json(proposal, "proposal", "parsed")
        .select("proposal_id", exploded_entries)
        .withColumns(
            {key: get_json_string("entry", key) for key in ("raw", "canonical")}
        )
        .filter(isnotnull("raw"))
    )
    # The join key includes run_id because a run that fails partway leaves its proposal ID free for reuse.
    matched_entries = stored_entries.join(
        broadcast(proposal), ["proposal_id", "run_id"], "left_semi"
    )
    columns = ["raw", "canonical", "proposal_id"]
    return (
        last_per_key(inline_entries, ["raw"], ["index"])
        .select(*columns)
        .union(matched_entries.select(*columns))
    )


def count_labels(bronze: DataFrame) -> DataFrame:
    """Return each distinct non-null category as ``raw``, with its row count in ``bronze_rows``."""
    labeled_df = bronze.filter(isnotnull("category"))
    return labeled_df.groupBy(col("category").alias("raw")).agg(
        count("*").alias("bronze_rows")
    )


def upsert_answers(cached_mapping: DataFrame, answers: DataFrame) -> DataFrame:
    """Upsert validated answers into a mapping, keeping the latest answer per label even if null."""
    latest_answers = last_per_key(answers, ["raw"], ["call_id", "position"])
    cached_entries = cached_mapping.select("raw", struct("canonical").alias("cached"))
    new_entries = latest_answers.select("raw", struct("canonical").alias("new"))
    origin = (
        when(isnull("new"), "cache").when(isnull("cached"), "new").otherwise("both")
    )
    return cached_entries.join(new_entries, "raw", "full").select(
        "raw",
        coalesce("new", "cached")["canonical"].alias("canonical"),
        col("cached.canonical").alias("cached_canonical"),
        origin.alias("origin"),
    )


def to_silver_mapping(mapping: DataFrame) -> DataFrame:
    """Filter a mapping to valid silver categories, for use as a cleaner's ``category_mapping``.

    The result is materialized so that counting it to choose a join strategy is cheap.
    """
    return materialize(mapping.filter(col("canonical").isin(*CATEGORIES)))
