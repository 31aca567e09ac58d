"""Weekly ticket volume forecasts by building and category.

Most buildings have too few tickets to estimate seasonality, so forecasting is top-down: each
category is forecast across all buildings, then allocated by each building's historical share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add, isnotnull, lit

from ticketmill.functions.columns import zero_if_null, sum_if
from ticketmill.functions.labels import unknown_if_missing
from ticketmill.functions.times import weeks_since
from ticketmill.scratch import materialize, materialize_with_count
from ticketmill.sources.literals import create_small_df
from ticketmill.sources.warehouse import Warehouse

WEEKS_PER_YEAR = 365.25 / 7
BASELINE_WEEKS = 13


def forecast_volume(
    warehouse: Warehouse,
    silver_df: DataFrame,
    first_week: date,
    history: int,
    horizon: int = 8,
) -> DataFrame:
    """Fit on ``history`` weeks starting at ``first_week`` and forecast the next ``horizon`` weeks.

    Each row includes the ``actual_tickets`` observed so far. Errors for the forecast and for a
    trailing-mean baseline are recorded in the run log.
    """
    week = col("week")
    baseline_weeks = min(BASELINE_WEEKS, history)
    with warehouse.log.run("volume_forecast") as run:
        counts_df = materialize(
            silver_df.withColumn("week", weeks_since(first_week, col("created_at")))
            .filter(week.between(0, history + horizon - 1))
            .groupBy(
                unknown_if_missing("building"), unknown_if_missing("category"), "week"
            )
            .count()
        )
        history_df = counts_df.filter(week < history)
        series_df = history_df.groupBy("building", "category").agg(
            F.sum("count").alias("past_tickets"),
            (sum_if(week >= history - baseline_weeks, "count") / baseline_weeks).alias(
                "baseline_tickets"
            ),
        )
        forecast_df, run.rows_out = materialize_with_count(
            series_df.join(
                broadcast(_forecast_weekly_shares(history_df, history, horizon)),
                "category",
            )
            .join(counts_df, ["building", "category", "week"], "left")
            .select(
                "building",
                "category",
                date_add(lit(first_week), 7 * week).alias("week_start"),
                zero_if_null("count").alias("actual_tickets"),
                (col("past_tickets") * col("share_of_past")).alias("forecast_tickets"),
                "baseline_tickets",
            )
        )
        run.details = compute_forecast_errors(forecast_df).first().asDict()
    return forecast_df.drop("baseline_tickets")


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row of total absolute errors for the weekly sums by building and by category."""
    levels = ("building", "category")
    methods = ("forecast", "baseline")
    absolute_errors = (
        F.abs(F.sum(col(f"{method}_tickets") - col("actual_tickets"))).alias(method)
        for method in methods
    )
    total_errors = (
        sum_if(isnotnull(level), method).alias(f"{method}_error_by_{level}")
        for level in levels
        for method in methods
    )
    grouping_sets = [(level, "week_start") for level in levels]
    return (
        forecast_df.groupingSets(grouping_sets, *levels, "week_start")
        .agg(*absolute_errors)
        .agg(*total_errors)
    )


def forecast_seasonal_counts(weekly_counts: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast each row of weekly counts as a shared linear trend times its own annual seasonality.

    The seasonal component is shrunk by the fraction attributable to noise, so flat series stay flat.
    """
    history = weekly_counts.shape[1]
    weeks = np.arange(history + horizon)
    angle = 2 * np.pi * weeks / WEEKS_PER_YEAR
    # Seasonality cannot be separated from trend with less than a year of history.
    fourier_terms = np.column_stack([np.sin(angle), np.cos(angle)]) * (
        history >= WEEKS_PER_YEAR
    )

    design_matrix = np.column_stack([np.ones_like(weeks), weeks, fourier_terms])
    intercept, slope = np.linalg.lstsq(
        design_matrix[:history], weekly_counts.sum(axis=0)
    )[0][:2]
    trend = np.maximum(intercept + slope * weeks, 0)[:, None]

    def fit(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fitted = (terms @ np.linalg.lstsq(terms[:history], weekly_counts.T)[0]).T
        return fitted[:, history:], ((fitted[:, :history] - weekly_counts) ** 2).sum(
            axis=1, keepdims=True
        )

    trend_forecast, trend_sse = fit(trend)
    seasonal_forecast, seasonal_sse = fit(np.hstack([trend, trend * fourier_terms]))
    sse_reduction_from_noise = (
        fourier_terms.shape[1] * seasonal_sse / max(history - 3, 1)
    )
    seasonal_weight = np.clip(
        1 - sse_reduction_from_noise / np.maximum(trend_sse - seasonal_sse, 1e-9), 0, 1
    )
    return np.maximum(
        trend_forecast + seasonal_weight * (seasonal_forecast - trend_forecast), 0
    )


def _forecast_weekly_shares(
    history_df: DataFrame, history: int, horizon: int
) -> DataFrame:
    """Return each category's forecast per ``week`` as a fraction of its historical ticket total."""
    # Safe to collect: silver has 11 category labels, so there are at most 11 rows per week.
    totals = history_df.groupBy("category", "week").sum("count").collect()
    categories = sorted({category for category, _, _ in totals})
    weekly_counts = np.zeros((len(categories), history))
    for category, week, ticket_count in totals:
        weekly_counts[categories.index(category), week] = ticket_count

    shares = forecast_seasonal_counts(weekly_counts, horizon) / weekly_counts.sum(
        axis=1, keepdims=True
    )
    rows = [
        {
            "category": categories[index],
            "week": history + step,
            "share_of_past": float(share),
        }
        for (index, step), share in np.ndenumerate(shares)
    ]
    schema = {"category": "string", "week": "int", "share_of_past": "double"}
    return create_small_df(history_df.sparkSession, rows, schema)
