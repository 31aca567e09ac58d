"""Infer a category by matching taxonomy keywords in text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    get,
    isnotnull,
    min_by,
    posexplode_outer,
    size,
    struct,
)

from ticketmill.functions.columns import zero_if_null
from ticketmill.functions.numbers import ratio
from ticketmill.functions.text import words
from ticketmill.session import get_single_task_rows


def score_keywords(
    texts: DataFrame, keys: Sequence[str], terms: DataFrame
) -> DataFrame:
    """Return the ``category`` with the most whole-word term matches in each row's ``text``.

    ``hits`` counts that category's distinct matched terms, and ``confidence`` is their share of all
    matched terms. Ties are broken by lowest ``term_id``. ``keys`` must uniquely identify each row.
    """
    hits = col("hits")
    # Repartition by row key so all three aggregations share one shuffle. By default, Spark would
    # size partitions by compressed bytes, a small fraction of the aggregations' memory footprint.
    spark = texts.sparkSession
    num_partitions = max(
        texts.count() // get_single_task_rows(spark),
        spark.sparkContext.defaultParallelism,
    )
    return (
        _find_terms(texts, keys, terms)
        .repartition(num_partitions, *keys)
        .distinct()
        .groupBy(*keys, "category")
        .agg(count("term_id").alias("hits"), F.min("term_id").alias("first_term"))
        .groupBy(*keys)
        .agg(
            min_by("category", struct(-hits, "first_term")).alias("category"),
            F.max(hits).cast("int").alias("hits"),
            zero_if_null(ratio(F.max(hits), F.sum(hits))).alias("confidence"),
        )
    )


def _find_terms(texts: DataFrame, keys: Sequence[str], terms: DataFrame) -> DataFrame:
    """Return one row per term occurrence, and at least one row per text.

    The join key is each term's first word, so the work per text does not grow with the taxonomy
    and only the matches need to be shuffled.
    """
    phrase = col("phrase")
    phrases = terms.select("term_id", "category", words(col("term")).alias("phrase"))
    (max_phrase_length,) = phrases.agg(F.max(size(phrase))).first()
    # Zip shifted copies of the word array to build the n-gram starting at each word.
    shifted_words = (
        F.slice("words", 1 + offset, size("words"))
        for offset in range(max_phrase_length or 1)
    )
    first_word_matches = get("from_here", 0) == get(phrase, 0)
    phrase_matches = F.slice("from_here", 1, size(phrase)) == phrase
    return (
        texts.select(*keys, words(col("text")).alias("words"))
        .select(
            *keys, posexplode_outer(arrays_zip(*shifted_words)).alias("index", "zipped")
        )
        .select(*keys, "index", array("zipped.*").alias("from_here"))
        .join(phrases, first_word_matches & phrase_matches, "left")
        .filter(isnotnull("term_id") | (zero_if_null("index") == 0))
        .select(*keys, "term_id", "category")
    )
