"""Tests for approved gold models and cleaning rules. All proposals are synthetic."""

import json
import re
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, when

from tests.support.compare import assert_same_rows, run_sql, sql_rows, collect_tuples
from tests.support.tables import at, input_table, record, records
from ticketmill.agents import queries
from ticketmill.agents.approved_rules import REJECTED_RULES_TABLE, apply_rules
from ticketmill.agents.publishing import publish_approved_models
from ticketmill.cleaning.records import to_bronze
from ticketmill.plans.medallion import run_layers
from ticketmill.schemas import TICKET_FIELDS

CATEGORY_COUNTS_SQL = "SELECT category, count(*) FROM silver.tickets GROUP BY category"


@pytest.fixture
def upserted(spark, warehouse):
    for layer in ("bronze", "silver"):
        run_layers(
            warehouse, records(spark, record("1"), record("2")), layer, mode="upsert"
        )
    return warehouse


def approved(spark, proposal_type, *payloads):
    rows = (
        {
            "proposal_id": proposal_id,
            "proposal_type": proposal_type,
            "status": "APPROVED",
        }
        | {"proposal": json.dumps(payload)}
        | payload.pop("row", {})
        for proposal_id, payload in enumerate(payloads)
    )
    return input_table(spark, "agent_proposals", rows)


def model(name, query, columns="label TEXT, tickets BIGINT"):
    return {
        "model_name": f"gold.{name}",
        "sql_create": f"CREATE TABLE IF NOT EXISTS gold.{name} (\n{columns}\n);",
        "sql_populate": f"INSERT INTO gold.{name} {query}",
    }


def test_gold_sql_is_validated_by_query_plan_not_text(spark, upserted):
    full_ddl = """id SERIAL PRIMARY KEY, label VARCHAR(9) NOT NULL, -- shown, as is
        tickets NUMERIC(10, 2) CHECK (tickets IN (1, 2)), _refreshed_at TIMESTAMP DEFAULT NOW(),
        UNIQUE (label, tickets)"""
    nested_sql = """WITH t AS (SELECT tickets.cost FROM Silver.`tickets`)
        SELECT '\U0001f600', (SELECT sum(s.cost) FROM silver.tickets AS s) + count(*) FROM t;"""
    spark.range(1).createOrReplaceTempView("another_table")
    valid_models = [
        model("literal", "SELECT 'silver.tickets', count(*) FROM silver.tickets"),
        model(
            "like",
            "SELECT 'x', count(*) FROM silver.tickets WHERE building LIKE '%reflector%'",
        ),
        model("nested", nested_sql),
        model("full", f"(label, tickets) {CATEGORY_COUNTS_SQL}", full_ddl),
    ]
    invalid_models = [
        model("comment", "SELECT 'x', 1 -- silver.tickets"),
        model("file", "SELECT 'x', 1 FROM silver.tickets, parquet.`/nowhere`"),
        model(
            "view",
            "SELECT 'x', (SELECT max(id) FROM another_table) FROM silver.tickets",
        ),
        model(
            "script",
            "SELECT TRANSFORM (cost) USING 'cat' AS (a, b) FROM silver.tickets",
        ),
    ]
    outcomes_df = publish_approved_models(
        upserted, approved(spark, "gold_model", *valid_models, *invalid_models)
    )

    assert collect_tuples(outcomes_df, "proposal_id", "published") == [
        (n, n < 4) for n in range(8)
    ]
    assert collect_tuples(upserted.read("gold.literal")) == [("silver.tickets", 2)]
    assert collect_tuples(upserted.read("gold.nested")) == [("\U0001f600", 202)]
    assert collect_tuples(upserted.read("gold.full").dropna(), "label", "tickets") == [
        ("HVAC", 2)
    ]


def test_infrastructure_error_fails_run(spark, upserted, tmp_path):
    for file in tmp_path.glob("warehouse/silver/latest_tickets/*/*.parquet"):
        file.write_text("no longer readable")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish_approved_models(
            upserted, approved(spark, "gold_model", model("sound", CATEGORY_COUNTS_SQL))
        )
    assert max(upserted.log.runs().collect()).status == "FAILED"


def test_applies_rules_in_order_and_rejects_invalid_rules(spark, warehouse):
    def make_rule(column, sql, **overrides):
        return {
            "rule_name": sql,
            "column": column,
            "implementation_sql": sql,
            "row": overrides,
        }

    invalid_rules = [
        make_rule("floor", "'3'"),
        make_rule("cost", None),
        make_rule("cost", "CAST(ticket_id AS INT)"),
        *(
            make_rule("cost", sql)
            for sql in ("1 +", "_row_hash", "*", "rand()", "now()", "max(cost)")
        ),
        *(
            make_rule("cost", sql)
            for sql in ("(SELECT 1)", "explode(array(1))", "max(cost) OVER ()")
        ),
        make_rule("cost", "reflect('java.lang.String', 'valueOf', 1)"),
    ]
    valid_rules = [
        make_rule("building", "concat(building, '!')"),
        make_rule("building", "concat(building, '!')"),
        make_rule("status", "if(ticket_id = '1', length(building), NULL)"),
        make_rule("priority", "'unapproved'", status="PENDING"),
        make_rule("ticket_id", "upper(ticket_id)"),
    ]
    proposals_df = approved(
        spark,
        "cleaning_rule",
        make_rule("building", "'last'"),
        *invalid_rules,
        *valid_rules,
    )
    timestamped_df = proposals_df.withColumn(
        "created_at", when(col("proposal_id") == 0, at("2025-01-01"))
    )
    cleaned_df = apply_rules(
        warehouse, to_bronze(records(spark, record("1"), record("x"))), timestamped_df
    )

    assert collect_tuples(
        cleaned_df, "ticket_id", "status", "building", "cost", "changed_fields"
    ) == [
        ("1", "6", "last", "100", "status,building"),
        ("X", None, "last", "100", "ticket_id,status,building"),
    ]
    rejected_ids = collect_tuples(
        warehouse.read(REJECTED_RULES_TABLE).dropna(), "proposal_id"
    )
    assert rejected_ids == [
        (proposal_id,) for proposal_id in range(1, len(invalid_rules) + 1)
    ]
    log_entries = warehouse.log.rules().orderBy("applied_at").collect()
    assert [entry.rows_affected for entry in log_entries] == [2, 2, 1, 2]


@pytest.mark.parametrize("data", ["small", "empty"])
@pytest.mark.parametrize("query", [queries.apply_approved_rules])
def test_approved_rule_results_match_duckdb(query, data, result_of, data_dirs):
    data_dir = data_dirs[data]
    proposals = sql_rows(
        """FROM agent_proposals WHERE proposal_type = 'cleaning_rule' AND status = 'APPROVED'
        ORDER BY created_at NULLS FIRST, proposal_id""",
        data_dir,
    )
    rules = (json.loads(row["proposal"]) for row in proposals)
    cleaned = bronze = run_sql("FROM ${bronze}", data_dir).select(
        ["_row_hash", *TICKET_FIELDS]
    )
    for column, sql in dict.fromkeys(
        map(itemgetter("column", "implementation_sql"), rules)
    ):
        # DuckDB trims all Unicode spaces by default.
        sql = re.sub(r"TRIM\((\w+)\)", r"TRIM(\1, ' ')", sql)
        cleaned = run_sql(
            f"SELECT * REPLACE ({sql} AS {column}) FROM ruled", data_dir, ruled=cleaned
        )
    expected = [
        after
        | {
            "changed_fields": ",".join(
                name for name in after if after[name] != before[name]
            )
        }
        for before, after in zip(bronze.to_pylist(), cleaned.to_pylist(), strict=True)
    ]
    assert_same_rows(result_of(query, data).to_pylist(), expected)
