"""Validate model-proposed SQL by inspecting Spark's parsed and analyzed logical plans.

These checks catch mistakes but are not a sandbox: SQL is trusted only because a reviewer approved it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark plan nodes that run external code or resolve identifiers dynamically.
_UNSAFE_NODE_PATTERN = re.compile(
    "Reflect|ScriptTransformation|UD[AT]?F|WithUnresolvedIdentifier"
)
_NON_ROW_LOCAL_PATTERN = re.compile(
    "^(?:Current.*|Now|LocalTimestamp|Exists|ListQuery|.*Subquery)$"
)
_LITERAL_TABLES = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}
# Standard SQLSTATE codes for data errors, plus Spark's code for errors raised by the query itself.
_DATA_ERROR_PATTERN = re.compile(r"\[[A-Z_.]+\][^\n]*SQLSTATE: (?:2[12]...|P0001)")


class InvalidProposalError(Exception):
    """Raised when a proposal's SQL is invalid."""


@contextmanager
def rejecting_mistakes() -> Iterator[None]:
    """Re-raise SQL errors as :class:`InvalidProposalError`. Cluster failures still fail the job."""
    try:
        yield
    except AnalysisException as error:
        raise InvalidProposalError(str(error).strip().splitlines()[0]) from error
    except (PySparkException, Py4JJavaError) as error:
        if error_match := _DATA_ERROR_PATTERN.search(str(error)):
            raise InvalidProposalError(error_match[0]) from error
        raise


def parse_row_expression(df: DataFrame, sql: str) -> Column:
    """Parse SQL into a string column, validating that it is deterministic and row-local."""
    expr = F.expr(sql).cast("string")
    plan = _analyzed_plan(df.select(expr))
    node_types = _validate_node_types(plan)
    is_simple_projection = plan.nodeName() == "Project" and plan.child().equals(
        _analyzed_plan(df)
    )
    if (
        not is_simple_projection
        or not plan.deterministic()
        or any(map(_NON_ROW_LOCAL_PATTERN.match, node_types))
    ):
        raise InvalidProposalError(
            "The expression must depend only on the fields of its own row"
        )
    return expr


def parse_insert(
    spark: SparkSession, statement: str, target: str, source: str, view: str
) -> tuple[list[str], DataFrame]:
    """Parse an INSERT INTO ``target`` and return its column list and the rows it would insert.

    The INSERT itself is never executed. Its query must read the ``source`` table and no other.
    Each reference to that table found by the parser is rewritten to the temporary ``view``.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    insert_plan = parser.parsePlan(statement)
    _validate_node_types(insert_plan)
    if (
        insert_plan.nodeName() != "InsertIntoStatement"
        or insert_plan.table().name().lower() != target
    ):
        raise InvalidProposalError(f"A statement is missing or is not about {target}")

    replacements = []
    for parent, node in _walk_plan(insert_plan):
        if (
            node.nodeName() == "UnresolvedRelation"
            and node.multipartIdentifier().size() > 1
        ):
            if node.name().lower() != source:
                raise InvalidProposalError(f"The query may read only {source}")
            alias = (
                ""
                if parent.nodeName() == "SubqueryAlias"
                else f" {source.split('.')[-1]}"
            )
            origin = node.origin()
            replacements.append(
                (origin.startIndex().get(), origin.stopIndex().get() + 1, view + alias)
            )
    for start, end, view_ref in sorted(replacements, reverse=True):
        statement = statement[:start] + view_ref + statement[end:]

    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    query_plan = parser.parsePlan(statement).query()
    df = DataFrame(dataset_class.ofRows(spark._jsparkSession, query_plan), spark)
    _validate_node_types(_analyzed_plan(df))
    if set(_iter_source_tables(_analyzed_plan(df))) != {view}:
        raise InvalidProposalError(f"The query must read {source}, and nothing else")
    return [name.lower() for name in _items(insert_plan.userSpecifiedCols())], df


def _analyzed_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().analyzed()


def _validate_node_types(plan: JavaObject) -> set[str]:
    """Return the plan's operator and expression types, raising if any is not plain SQL."""
    node_types = set()
    json.loads(
        plan.toJSON(), object_hook=lambda node: node_types.add(node.get("class", ""))
    )
    node_types = {class_name.rpartition(".")[2] for class_name in node_types}
    if any(map(_UNSAFE_NODE_PATTERN.search, node_types)):
        raise InvalidProposalError("Only plain SQL is allowed")
    return node_types


def _iter_source_tables(plan: JavaObject) -> Iterator[str]:
    for _, node in _walk_plan(plan):
        if node.nodeName() == "View":
            yield node.desc().identifier().table()
        elif node.children().isEmpty() and node.nodeName() not in _LITERAL_TABLES:
            yield node.nodeName()


def _walk_plan(plan: JavaObject) -> Iterator[tuple[JavaObject, JavaObject]]:
    """Yield ``(parent, child)`` operator pairs, recursing into subqueries but not views."""
    for child in _items(plan.children()) + _items(plan.innerChildren()):
        yield plan, child
        if child.nodeName() != "View":
            yield from _walk_plan(child)


def _items(scala_seq: JavaObject) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
