"""Queries that train and evaluate each model on a data directory, using a scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmill.cleaning.layers import silver_view
from ticketmill.learning.breach_risk import score_breach_risk
from ticketmill.learning.categories import train_label_mapping, suggest_categories
from ticketmill.learning.forecast import forecast_volume
from ticketmill.sources.datasets import read_input
from ticketmill.sources.warehouse import Warehouse


def learned_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and true categories for held-out raw values."""
    labels_df = read_input(spark, data_dir, "category_labels")
    return train_label_mapping(Warehouse.scratch(spark), labels_df)


def learned_ticket_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled tickets and for the held-out test set."""
    return suggest_categories(Warehouse.scratch(spark), silver_view(spark, data_dir))


def learned_breach_risk(
    spark: SparkSession, data_dir: str, since: date = date(2025, 4, 1)
) -> DataFrame:
    """Score SLA breach risk for recent tickets with a model trained on earlier tickets."""
    return score_breach_risk(
        Warehouse.scratch(spark), silver_view(spark, data_dir), since
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2024, 1, 2),
    history: int = 70,
) -> DataFrame:
    """Return eight weeks of forecast and actual ticket volume by building and category."""
    silver_df = silver_view(spark, data_dir)
    return forecast_volume(Warehouse.scratch(spark), silver_df, first_week, history)
