"""Persist the adjusted Cox model as tables, for review and for scoring members without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe
from cohortline.models.cox import CoxFit
from cohortline.models.terms import (
    CONFOUNDERS,
    HAS_KNOWN_REGION,
    build_coefficient_table,
    build_covariance_table,
    linear_predictor,
)
from cohortline.sources.store import StudyStore

COEFFICIENTS, COVARIANCE, BASELINE_HAZARD = MODEL_TABLES = (
    "cox_coefficients",
    "cox_covariance",
    "cox_baseline_hazard",
)


def store_model(store: StudyStore, cox: CoxFit) -> None:
    """Write the coefficients, their covariance and the baseline hazard."""
    spark = store.spark
    baseline_rows = (
        {"day": day, "log_cumulative_hazard": hazard}
        for day, hazard in zip(
            cox.event_days.tolist(), cox.log_cumulative_hazard.tolist()
        )
    )
    tables = {
        COEFFICIENTS: build_coefficient_table(spark, cox.fit).selectExpr(
            "*", "exp(beta) AS hr", f"{cox.n_events}L AS n_events"
        ),
        COVARIANCE: build_covariance_table(spark, cox.fit),
        BASELINE_HAZARD: create_small_dataframe(
            spark, baseline_rows, "day int, log_cumulative_hazard double"
        ),
    }
    store.write_summaries(**tables)


def predict_risks(
    store: StudyStore, members: DataFrame, horizon_days: int
) -> DataFrame:
    """Predict each member's risk of the outcome by `horizon_days`, if never exposed and if always exposed.

    Both risks are null for members whose region is unknown to the model.
    """
    coefficients = dict(
        store.read(COEFFICIENTS).select("term", "scoring_beta").collect()
    )
    baseline_hazard = store.read(BASELINE_HAZARD).filter(F.col("day") <= horizon_days)
    log_baseline = baseline_hazard.selectExpr(
        "coalesce(max(log_cumulative_hazard), double('-inf'))"
    ).scalar()

    def build_risk_sql(exposed: int) -> str:
        log_score = linear_predictor(
            {"exposed": str(exposed), **CONFOUNDERS}, coefficients
        )
        return f"if({HAS_KNOWN_REGION}, abs(expm1(-exp(log_baseline + {log_score}))), NULL)"

    return members.withColumn("log_baseline", log_baseline).selectExpr(
        "member_id",
        f"{build_risk_sql(0)} AS risk_unexposed",
        f"{build_risk_sql(1)} AS risk_exposed",
    )
