"""Predict a ticket's SLA breach risk from the features available at assignment time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    floor,
    hour,
    isnotnull,
    lit,
    log2,
    weekday,
)

from ticketmill.functions.columns import timestamp_ntz_literal
from ticketmill.functions.numbers import ratio
from ticketmill.learning.registry import save_and_reload
from ticketmill.scratch import materialize, materialize_with_metrics
from ticketmill.sources.warehouse import Warehouse

_NUM_FEATURES = 2**16
_NUM_RISK_BINS = 10_000

# L2 regularization strength, expressed in training rows. It mainly affects rare feature values.
_PRIOR_ROWS = 10


def score_breach_risk(
    warehouse: Warehouse, silver: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on tickets created before ``cutoff_date`` and predict ``risk`` for the rest.

    The model is a logistic regression on hashed categorical features, so missing and unseen values
    can be scored. Ranking metrics for scored tickets with a known outcome go to the run log.
    """
    output_columns = ("_bronze_row_hash", "ticket_id", "is_sla_breached")
    is_scoring_row = col("created_at") >= timestamp_ntz_literal(cutoff_date)
    is_training_row = ~is_scoring_row & isnotnull("is_sla_breached")
    with warehouse.log.run("breach_model") as run:
        eligible = silver.dropna(subset=["created_at", "sla_hours"])
        tickets, counts = materialize_with_metrics(
            eligible.select(
                *output_columns, "created_at", build_risk_features().alias("inputs")
            ),
            examples=count_if(is_training_row),
            later=count_if(is_scoring_row),
        )
        run.rows_in, run.rows_out = counts["examples"], counts["later"]

        scoring_df, risk = tickets.filter(is_scoring_row), lit(None).cast("double")
        if run.rows_in:
            label = col("is_sla_breached").cast("double").alias("label")
            model = _build_regression_pipeline(run.rows_in).fit(
                tickets.filter(is_training_row).select("inputs", label)
            )
            scoring_df = save_and_reload(warehouse, run, model).transform(scoring_df)
            risk = vector_to_array("probability")[1]

        scored = materialize(scoring_df.select(*output_columns, risk.alias("risk")))
        run.details |= compute_ranking_metrics(scored).first().asDict()
    return scored


def build_risk_features() -> Column:
    """Build the model's ``inputs`` for a silver row: an array of tokens such as ``priority=High``.

    SLA hours are bucketed so that rare values share a weight with nearby common ones.
    """
    features = {
        name: col(name) for name in ("category", "priority", "building", "assigned_to")
    }
    features["sla_band"] = F.round(2 * log2("sla_hours"))
    features["weekday"] = weekday(col("created_at").cast("date"))
    features["shift"] = floor(hour("created_at") / 6)
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def _build_regression_pipeline(num_training_rows: int) -> Pipeline:
    hasher = HashingTF(
        inputCol="inputs", outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LogisticRegression(
        regParam=_PRIOR_ROWS / num_training_rows,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression])


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted risk and observed breach rate.

    Risk scores are grouped into narrow bins to bound the number of rows to sort.
    """
    breached, met = col("breached"), col("met")
    risk_bins = (
        scored.dropna(subset=["is_sla_breached", "risk"])
        .groupBy(floor(col("risk") * _NUM_RISK_BINS).alias("step"))
        .agg(
            count_if("is_sla_breached").cast("double").alias("breached"),
            count_if(~col("is_sla_breached")).cast("double").alias("met"),
            F.sum("risk").alias("risk"),
        )
        .withColumn("met_below", F.sum(met).over(Window.orderBy("step")) - met / 2)
    )
    concordant_pairs = F.sum(breached * col("met_below"))
    return risk_bins.agg(
        ratio(concordant_pairs, F.sum(breached) * F.sum(met)).alias("area_under_roc"),
        ratio(F.sum("risk"), F.sum(breached + met)).alias("mean_risk"),
        ratio(F.sum(breached), F.sum(breached + met)).alias("share_breached"),
    )
