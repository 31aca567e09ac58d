"""Tests that sample and sketch estimates stay within their stated error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.support.brute_force import parse_csv
from tests.support.compare import sql_rows, collect_tuples
from tests.support.tables import record, records
from ticketmill.analytics.queries import approx_resolution_quantiles
from ticketmill.cleaning.records import to_bronze
from ticketmill.plans.bronze import load_records
from ticketmill.profiling import approximate, exact, queries
from ticketmill.profiling.stored import refresh_monthly_sketches
from ticketmill.schemas import TICKET_FIELDS

parametrize_datasets = pytest.mark.parametrize("data", ["medium", "odd", "empty"])


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.seeded_sample])
def test_seeded_sample(query, data, result_of, data_dirs):
    bronze = sql_rows("FROM ${bronze} ORDER BY arrival", data_dirs[data])
    index_by_hash = {row["_row_hash"]: index for index, row in enumerate(bronze)}
    sample = result_of(query, data).sort_by("position").to_pylist()

    assert [row["position"] for row in sample] == list(
        range(1, min(200, len(bronze)) + 1)
    )
    sampled_indices = {index_by_hash[row["_row_hash"]] for row in sample}
    assert len(sampled_indices) == len(sample)
    assert (
        not bronze
        or 70 <= sum(index < len(bronze) / 2 for index in sampled_indices) <= 130
    )
    for row in sample:
        fields = [row[name] for name in TICKET_FIELDS]
        assert fields == [
            bronze[index_by_hash[row["_row_hash"]]][name] for name in TICKET_FIELDS
        ]
        expected_csv_fields = (
            [field or "" for field in fields] if row["position"] <= 30 else []
        )
        assert parse_csv(row["csv_line"] or "")[0] == expected_csv_fields


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.stratified_sample])
def test_stratified_sample_by_category(query, data, result_of, data_dirs):
    strata_sql = """
        SELECT *, percent_rank() OVER (PARTITION BY stratum ORDER BY arrival) < 0.5 AS is_early
        FROM (SELECT *, coalesce(${as_category(category)}, 'Unknown') AS stratum FROM ${bronze})
    """
    bronze = {row["_row_hash"]: row for row in sql_rows(strata_sql, data_dirs[data])}
    stratum_sizes = Counter(row["stratum"] for row in bronze.values())
    sample = {row["_row_hash"]: row for row in result_of(query, data).to_pylist()}

    sample_sizes = Counter(row["stratum"] for row in sample.values())
    assert sample_sizes == {
        stratum: min(size, 18) for stratum, size in stratum_sizes.items()
    }
    assert sum(row["weight"] for row in sample.values()) == pytest.approx(len(bronze))
    assert (
        0.3 * len(sample)
        <= sum(bronze[key]["is_early"] for key in sample)
        <= 0.7 * len(sample)
    )
    for key, row in sample.items():
        assert row["stratum_rows"] == stratum_sizes[row["stratum"]]
        assert all(
            row[name] == bronze[key][name] for name in row.keys() & bronze[key].keys()
        )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.sampled_column_profile])
def test_full_sample_returns_exact_rates(query, data, result_of, data_dirs):
    rates_sql = f"""
        SELECT
            column_name,
            count(arrival) AS total_rows,
            count(arrival) AS sample_rows,
            100 * (total_rows - count(value)) / nullif(total_rows, 0) AS null_pct,
            100 * count(*) FILTER (lower(${{stripped(value)}}) IN {approximate.FILLER_VALUES})
                / nullif(total_rows, 0) AS placeholder_pct
        FROM ${{ticket_fields}} LEFT JOIN ${{bronze_cells}} USING (column_name)
        GROUP BY column_name ORDER BY column_name
    """
    profile = result_of(query, data).sort_by("column_name").to_pylist()
    assert profile == sql_rows(rates_sql, data_dirs[data])


def test_partial_sample_estimates_rates_within_tolerance(spark):
    note = when(col("id") < 20_000, " TBD").when(col("id") < 70_000, "fine")
    df = spark.range(100_000).select(col("id").alias("_id"), note.alias("note"))
    (profile,) = approximate.profile_sample(df, "_id").collect()
    assert (profile.total_rows, profile.sample_rows) == (100_000, 10_000)
    assert (profile.null_pct, profile.placeholder_pct) == pytest.approx(
        (30, 20), abs=2.5
    )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_distinct_profile])
def test_distinct_estimates(query, data, result_of, data_dirs):
    counts_sql = """
        SELECT column_name, ifnull(load_month, 'ALL') AS period, count(value), count(DISTINCT value)
        FROM ${bronze_cells} GROUP BY column_name, ROLLUP (load_month) ORDER BY ALL
    """
    estimates = sorted(
        tuple(row.values()) for row in result_of(query, data).to_pylist()
    )
    for estimate, row in zip(
        estimates, sql_rows(counts_sql, data_dirs[data]), strict=True
    ):
        *exact_values, distinct_count = row.values()
        assert estimate == (*exact_values, pytest.approx(distinct_count, rel=0.05))


def test_sketch_refresh_reads_only_new_rows(spark, warehouse, tmp_path):
    load_records(
        warehouse, records(spark, record("1", "2024-03-31"), record("2", "2024-04-01"))
    )
    refresh_monthly_sketches(warehouse)
    processed_files = list(tmp_path.glob("warehouse/bronze/raw_tickets/*/*.parquet"))
    new_records = record("3", "2024-04-02"), record("1", "2024-05-01", cost="5")
    warehouse.bronze.append(to_bronze(records(spark, *new_records)))
    for file in processed_files:
        file.write_text("no longer readable")
    estimates_df = refresh_monthly_sketches(warehouse)
    assert collect_tuples(
        estimates_df.filter("column_name = 'ticket_id'").drop("column_name")
    ) == [
        ("2024-03", 1, 1),
        ("2024-04", 2, 2),
        ("2024-05", 1, 1),
        ("ALL", 4, 3),
    ]


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_frequent_values])
def test_frequent_values(query, data, result_of, data_dirs):
    bronze = sql_rows("FROM ${bronze}", data_dirs[data])
    counts = Counter(
        (name, row[name]) for row in bronze for name in TICKET_FIELDS if row[name]
    )
    result = result_of(query, data).to_pylist()
    estimates = {(row["column_name"], row["value"]): row for row in result}

    assert {key for key, count in counts.items() if 100 * count >= len(bronze)} <= set(
        estimates
    )
    for key, row in estimates.items():
        assert 200 * counts[key] >= len(bronze) == row["total_rows"]
        assert 200 * abs(row["occurrences_estimate"] - counts[key]) <= len(bronze)


def test_finds_frequent_value_in_high_cardinality_column(spark):
    bucket = col("id") % 1000
    code = (
        when(bucket < 10, "1%")
        .when(bucket < 14, "0.4%")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(0, 300_000, 1, 12).select(code.alias("code"))
    (actual,) = approximate.estimate_frequent_values(df).collect()
    assert (actual.value, actual.occurrences_estimate) == (
        "1%",
        pytest.approx(3000, abs=750),
    )


@parametrize_datasets
@pytest.mark.parametrize("query", [approx_resolution_quantiles])
def test_resolution_quantiles(query, data, result_of, data_dirs):
    durations_sql = """
        SELECT place, list(resolution_hours ORDER BY resolution_hours) AS hours
        FROM (SELECT *, ifnull(building, 'Unknown') AS place FROM ${silver})
        WHERE resolution_hours IS NOT NULL GROUP BY ROLLUP (place) HAVING count(*) > 0
    """
    hours_by_building = {
        row["place"]: row["hours"] for row in sql_rows(durations_sql, data_dirs[data])
    }
    for row in result_of(query, data).to_pylist():
        hours = hours_by_building.pop(None if row["is_total"] else row["building"])
        assert row["tickets"] == len(hours)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * len(hours) / 100), 1)
            max_rank = math.ceil((percentile + 0.5) * len(hours) / 100)
            assert row[f"p{percentile}_hours"] in hours[min_rank - 1 : max_rank]
    assert not hours_by_building


def test_profiling_supports_arbitrary_schemas(spark):
    df = spark.range(4).selectExpr("id", "id % 2", "if(id = 0, NULL, true)")
    df = df.toDF("_id", "a.b", "value")
    assert collect_tuples(exact.profile_columns(df)) == [
        ("a.b", 4, 0, 0, 2),
        ("value", 4, 1, 25, 1),
    ]
    assert collect_tuples(exact.get_typical_values(df, ["_id"], few=1, examples=1)) == [
        ("a.b", 1, "example", "0", 2),
        ("value", 1, "top", "true", 3),
    ]
