"""Find spelling variants of category labels and submitter names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    instr,
    lit,
    overlay,
    sequence,
    substr,
    substring,
    when,
)

from ticketmill.functions.columns import most_frequent, sum_if
from ticketmill.functions.text import fold
from ticketmill.operators.graphs import connected_components
from ticketmill.operators.joins import join_skewed_groups
from ticketmill.operators.projections import fence
from ticketmill.scratch import materialize
from ticketmill.vocabulary import MAX_CATEGORY_LENGTH


def cluster_similar_labels(bronze: DataFrame, min_length: int = 4) -> DataFrame:
    """Cluster category labels that are transitively connected by an edit distance of 1.

    Each cluster (``family``) is named after its most frequent label. Labels shorter than
    ``min_length`` are excluded, since unrelated short words are often one edit apart.
    """
    label_counts = _count_spellings(bronze, "category").toDF("label", "records")
    has_valid_length = F.length("label").between(min_length, MAX_CATEGORY_LENGTH)
    labels = materialize(label_counts.filter(has_valid_length))
    components = connected_components(
        _build_single_edit_edges(labels)
    ).withColumnRenamed("node", "label")
    members = materialize(
        labels.join(components, "label", "left").withColumn(
            "component", coalesce("component", "label")
        )
    )
    clusters = members.groupBy("component").agg(
        most_frequent(col("label"), col("records")).alias("family"),
        count("*").alias("family_labels"),
        F.sum("records").alias("family_records"),
    )
    return join_skewed_groups(members, clusters, ["component"], "family_labels").drop(
        "component"
    )


def propose_aliases(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Propose the most likely full name for each abbreviated name not already in ``aliases``.

    An abbreviated name and its candidates share the first initial and the rest of the name, so a
    single aggregation on that key finds the matches.
    """
    name = col("spelling")
    record_count = col("count")
    is_abbreviated = name.rlike(r"^\p{L}\. ")
    abbreviation = concat(
        substring(name, 1, 1), lit("."), substr(name, instr(name, " "))
    )
    candidate_records = when(~is_abbreviated, record_count)
    return (
        _count_spellings(bronze, "submitted_by")
        .filter(name.contains(" "))
        .groupBy(abbreviation.alias("short_name"))
        .agg(
            sum_if(is_abbreviated, "count").alias("records"),
            count(candidate_records).alias("candidates"),
            most_frequent(when(~is_abbreviated, name), record_count).alias(
                "best_match"
            ),
            (F.max(candidate_records) / F.sum(candidate_records)).alias("match_share"),
        )
        .filter(col("records") > 0)
        .join(
            aliases.select(col("spelling").alias("short_name")),
            "short_name",
            "left_anti",
        )
    )


def _count_spellings(bronze: DataFrame, column: str) -> DataFrame:
    return fence(bronze.groupBy(fold(col(column)).alias("spelling")).count())


def _build_single_edit_edges(labels: DataFrame) -> DataFrame:
    """Build enough edges to connect all labels at edit distance 1, without pairwise comparison.

    Patterns are generated by substituting or inserting a wildcard at each position. Two labels are
    one edit apart if and only if they share a pattern, so each only needs an edge to the pattern's
    minimum label. A pattern matches at most one label per character of the alphabet, plus one.
    """
    position = col("place")
    width = col("width")
    length = F.length("label")
    patterns = (
        labels.select("label", explode(sequence(lit(1), length + 1)).alias("place"))
        .withColumn("width", explode(lit([0, 1])))
        .filter(position + width <= length + 1)
        .withColumn("rest", overlay("label", lit(""), position, width))
    )
    min_label = F.min("label").over(Window.partitionBy("rest", "place"))
    return patterns.select("label", min_label).toDF("a", "b")
