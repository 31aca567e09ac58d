"""Group records that describe the same incident."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lag,
    last,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from ticketmill.cleaning.rules import normalize
from ticketmill.functions.columns import all_of, is_true
from ticketmill.functions.text import fold
from ticketmill.operators.graphs import connected_components
from ticketmill.operators.joins import join_skewed_groups
from ticketmill.operators.projections import transform_columns
from ticketmill.scratch import materialize

# Records that match on all of these columns are candidate duplicates.
_MATCH_KEY_COLUMNS = ("building", "submitted_by", "description")


def group_incidents(records: DataFrame) -> DataFrame:
    """Assign each bronze row the ``group_hash`` and ``group_size`` of its incident.

    Records are grouped transitively if they share an id, or share a match key within 24 hours.
    Case and surrounding whitespace are ignored. To avoid pairwise comparison, all records with the
    same id form one node, and each node in a match key's session links to one anchor node.
    """
    keyed_df = materialize(_add_nodes_and_match_keys(records))
    components = connected_components(_build_episode_edges(keyed_df))

    # Most records are singletons and can be left out of the joins.
    members = materialize(
        keyed_df.groupBy("node")
        .agg(count("*").alias("records"), F.min("_row_hash").alias("lowest_hash"))
        .join(components, "node", "left")
        .filter((col("records") > 1) | isnotnull("component"))
        .withColumn("component", coalesce("component", "node"))
    )
    incidents = members.groupBy("component").agg(
        F.min("lowest_hash").alias("group_hash"), F.sum("records").alias("group_size")
    )
    node_groups = materialize(
        join_skewed_groups(members, incidents, ["component"], "group_size")
    )
    record_keys = keyed_df.select("_row_hash", "ticket_id", "node")
    return join_skewed_groups(record_keys, node_groups, ["node"], "records").select(
        "_row_hash",
        "ticket_id",
        coalesce("group_hash", "_row_hash").alias("group_hash"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _add_nodes_and_match_keys(records: DataFrame) -> DataFrame:
    """Derive each record's ``node``, ``day`` and hashed match key (``story``, null if incomplete)."""
    with_id = records.withColumn("id", col("ticket_id"))
    folded = transform_columns(
        with_id, dict.fromkeys(["id", *_MATCH_KEY_COLUMNS], [fold])
    )
    node = when(col("id") != "", concat(lit("#"), "id")).otherwise(col("_row_hash"))
    match_key = when(
        all_of(col(column) != "" for column in _MATCH_KEY_COLUMNS),
        unhex(sha2(to_json(array(*_MATCH_KEY_COLUMNS)), 256)),
    )
    base_columns = ("_row_hash", "ticket_id", "created_at")
    normalized = normalize(
        folded.select(*base_columns, node.alias("node"), match_key.alias("story"))
    )
    return normalized.withColumn("day", col("created_at").cast("date"))


def _build_episode_edges(keyed_df: DataFrame) -> DataFrame:
    """Sessionize records by match key and link each node to the anchor of each of its sessions.

    Records from the same day are all within 24 hours, so they are pre-aggregated. The window that
    merges days into sessions (episodes) then sees one row per day, even for a hot match key.
    """
    matchable = keyed_df.dropna(subset=["story", "day"])
    daily_stats = matchable.groupBy("story", "day").agg(
        F.min("created_at").alias("earliest"),
        F.max("created_at").alias("latest"),
        F.min("node").alias("first_node"),
        F.max("node").alias("last_node"),
        count("*").alias("records"),
    )
    day_window = Window.partitionBy("story").orderBy("day")
    anchor = col("anchor")
    is_same_session = is_true(
        col("earliest") - lag("latest").over(day_window) <= timedelta(hours=24)
    )
    anchors = materialize(
        daily_stats.withColumn("anchor", when(~is_same_session, col("first_node")))
        .withColumn("anchor", last(anchor, ignorenulls=True).over(day_window))
        .filter((anchor != col("first_node")) | (anchor != col("last_node")))
        .select("story", "day", "records", "anchor")
    )
    record_keys = matchable.select("story", "day", "node", "_row_hash")
    with_anchors = join_skewed_groups(record_keys, anchors, ["story", "day"], "records")
    return with_anchors.select("node", "anchor").toDF("a", "b")
