"""Tests for the properties of Spark physical plans that affect scalability."""

import re

import pytest
from pyspark.sql.functions import isnotnull

from ticketmill.analytics.gold import SLA_PERFORMANCE
from ticketmill.catalog import all_queries
from ticketmill.cleaning.layers import silver_facts, silver_view
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.operators.dedup import get_new_records
from ticketmill.schemas import ARRIVAL_ORDER
from ticketmill.sources.datasets import read_input

QUERIES = all_queries()
JVM_COMPILE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    """Return a function that explains a query, with AQE disabled so the full plan is shown."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def explain(query, mode="simple"):
        query(session, data_dirs["small"]).explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|Single)", plan))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("cleaning_flags", 0),
        ("csv_scan_inferred", 0),
        ("confidence_gate", 0),
        ("dedup_by_key", 1),
        ("keyword_categories", 1),
        ("run_health", 1),
        ("monthly_trend", 2),
        ("column_profile", 3),
    ],
)
def test_queries_run_in_jvm_within_shuffle_limit(plan_of, name, most):
    plan = plan_of(QUERIES[name])
    assert count_shuffles(plan) <= most
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["cleaning_summary", "sla_summary", "stratified_sample"]
)
def test_records_are_hashed_at_most_once_and_unused_medians_are_pruned(plan_of, name):
    plan = plan_of(QUERIES[name])
    assert plan.count("sha2(") <= 1
    assert "frequency" not in plan and not re.search(
        "hashpartitioning.*resolution_hours", plan
    )


def test_median_sorts_within_bins_instead_of_whole_groups(plan_of):
    plan = plan_of(
        lambda spark, data_dir: SLA_PERFORMANCE.build(silver_facts(spark, data_dir))
    )
    sorts = re.findall(r"Sort \[.*resolution_hours#.*", plan)
    assert sorts and all("_bin#" in sort for sort in sorts)


def test_chart_query_prunes_unused_columns(plan_of):
    plan = plan_of(QUERIES["monthly_trend"], "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert "description" not in read_schema
    assert "Join" not in plan


def test_filter_does_not_recompute_cleaned_column(plan_of):
    def get_dated_tickets(spark, data_dir):
        return silver_facts(spark, data_dir).filter(isnotnull("created_at"))

    conditions = re.findall("Condition : (.*)", plan_of(get_dated_tickets, "formatted"))
    assert any(
        re.fullmatch(r"isnotnull\(created_at#\d+\)", condition)
        for condition in conditions
    )


def test_duplicates_are_dropped_before_shuffle(plan_of):
    def select_new_records(spark, data_dir):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        bronze_df = add_bronze_columns(read_input(spark, data_dir, "raw_tickets"))
        return get_new_records(bronze_df, bronze_df, "_row_hash", ARRIVAL_ORDER)

    plan = plan_of(select_new_records)
    assert count_shuffles(plan) == 2
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("query", [silver_view, QUERIES["vendor_efficiency"]])
def test_generated_methods_are_below_jit_compile_limit(plan_of, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert max(map(int, method_sizes)) < JVM_COMPILE_LIMIT
