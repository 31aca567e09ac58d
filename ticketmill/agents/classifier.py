"""Classifier agent that maps raw categories to the taxonomy, classifying each distinct label once."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.agents.mappings import count_labels
from ticketmill.agents.models import (
    CALL_RESULT_SCHEMA,
    CLASSIFIER,
    Model,
    ModelCallError,
    Request,
    ask,
)
from ticketmill.agents.responses import extract_classifier_answers
from ticketmill.agents.store import AgentStore
from ticketmill.functions.labels import invert_aliases
from ticketmill.operators.dedup import last_per_key
from ticketmill.operators.sequences import add_row_numbers
from ticketmill.schemas import to_ddl
from ticketmill.scratch import materialize, materialize_with_metrics
from ticketmill.vocabulary import CATEGORY_ALIASES

Taxonomy = Sequence[tuple[str, str]]

DEFAULT_TAXONOMY: Taxonomy = tuple(invert_aliases(CATEGORY_ALIASES).items())
BATCH_SIZE = 25

_INSTRUCTIONS = """\
You sort the category labels of building maintenance tickets.
The only categories, each with some typical words, are: {taxonomy}
A label may be misspelt or a whole sentence; go by what it is about. Use null for test entries and
nonsense, and lower your confidence when two categories fit.
Answer with one JSON object whose "mappings" list has, for each label, "raw" (the label exactly as
given), "canonical", "confidence" (0 to 1) and "reasoning".
"""


def read_taxonomy(terms: DataFrame) -> Taxonomy:
    """Collect the taxonomy as ``(term, category)`` pairs, ordered by ``term_id``."""
    return list(
        map(tuple, terms.orderBy("term_id").select("term", "category").collect())
    )


def classify_categories(
    store: AgentStore,
    bronze: DataFrame,
    model: Model,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    batch_size: int = BATCH_SIZE,
    concurrent_calls: int | None = None,
) -> DataFrame:
    """Classify labels missing from the cached mapping and propose the extended mapping.

    Returns every cached or classified label with ``raw``, ``canonical`` and ``origin``, plus
    ``confidence`` and ``batch_no`` for new labels. Unanswered labels are not cached, so the next
    run retries them. ``concurrent_calls`` limits how many tasks call the model at once.

    If any calls fail, the others are still logged and cached before :class:`ModelCallError` is raised.
    """
    num_partitions = (
        concurrent_calls or bronze.sparkSession.sparkContext.defaultParallelism
    )
    is_cached = col("origin").eqNullSafe("cache")
    with store.warehouse.log.run(CLASSIFIER) as run:
        cached_mapping = store.mapping().withColumn("origin", lit("cache"))
        labels, run.details = materialize_with_metrics(
            count_labels(bronze).join(cached_mapping, "raw", "full"),
            total_unique_values=count("bronze_rows"),
            newly_classified=count_if(~is_cached),
            from_cache=count_if(is_cached),
        )
        run.rows_in = run.details["total_unique_values"]

        # Materialize the calls immediately, or Spark would call the model again for every action.
        batches = _batch_labels(labels.where(~is_cached), batch_size).repartition(
            num_partitions, "batch_no"
        )
        calls, error_metrics = materialize_with_metrics(
            _call_model_per_batch(batches, model, _build_instructions(taxonomy)),
            count=count("error"),
            example=F.min("error"),
        )
        store.log_new_calls(calls, col("batch_no"), run)

        cached_labels = labels.where(is_cached).drop("bronze_rows")
        classified_labels = _extract_valid_answers(
            calls, sorted({category for _, category in taxonomy})
        )
        mapping = materialize(
            cached_labels.unionByName(classified_labels, allowMissingColumns=True)
        )
        store.propose_mapping(mapping.where(is_cached | isnotnull("confidence")), run)
        run.rows_out = 1
        if error_metrics["count"]:
            raise ModelCallError(
                "{count} of the calls failed, with {example}".format_map(error_metrics)
            )
    return mapping


def _build_instructions(taxonomy: Taxonomy) -> str:
    terms_by_category: dict[str, list[str]] = {}
    for term, category in taxonomy:
        terms_by_category.setdefault(category, []).append(term)
    return _INSTRUCTIONS.format(
        taxonomy=json.dumps(terms_by_category, ensure_ascii=False)
    )


def _batch_labels(labels: DataFrame, batch_size: int) -> DataFrame:
    """Group labels into full batches to minimize the number of model calls."""
    return (
        add_row_numbers(labels.select("raw"), ["raw"], "label_no")
        .groupBy(ceil(col("label_no") / batch_size).alias("batch_no"))
        .agg(sort_array(collect_list("raw")).alias("labels"))
    )


def _call_model_per_batch(
    batches: DataFrame, model: Model, instructions: str
) -> DataFrame:
    schema = StructType.fromDDL(to_ddl(dict(batches.dtypes) | CALL_RESULT_SCHEMA))
    arrow_schema = to_arrow_schema(schema)

    def classify_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            calls = []
            for label_batch in record_batch.to_pylist():
                evidence = json.dumps(
                    {"labels": label_batch["labels"]}, ensure_ascii=False
                )
                calls.append(
                    label_batch
                    | ask(model, Request(CLASSIFIER, instructions, evidence))
                )
            yield pa.RecordBatch.from_pylist(calls, arrow_schema)

    return batches.mapInArrow(classify_partition, schema)


def _extract_valid_answers(calls: DataFrame, categories: list[str]) -> DataFrame:
    """Left join each requested label to its own call's answer, if confident and in the taxonomy."""
    answers = last_per_key(
        extract_classifier_answers(calls.drop("labels")),
        ["batch_no", "raw"],
        ["position"],
    )
    canonical = when(col("canonical").isin(categories), col("canonical"))
    return (
        calls.select("batch_no", explode("labels").alias("raw"))
        .join(answers, ["batch_no", "raw"], "left")
        .withColumns({"canonical": canonical, "origin": lit("new")})
        .select("raw", "canonical", "origin", "confidence", "batch_no")
    )
