"""Exposure misclassification rates, used as inputs to the bias analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import translate
from cohortline.functions.reshape import aggregate_rows
from cohortline.operators.exposure import EVIDENCE_SOURCES, SAME_DOSE_WINDOW_DAYS

_CAPTURE_CONDITIONS = {
    "n_registry_only": "NOT billed",
    "n_billing_only": "NOT registered",
    "n_both": "registered AND billed",
}


def compute_misclassification_rates(
    members: DataFrame, evidence: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Return one row per (recorded, true) product pair, computed from the dated evidence of `members`.

    The recorded product comes from a member's earliest row, with ties broken by source priority, then product
    name. The true product comes from their first claim, if it follows within a week. `share` is the fraction of a
    recorded product's validated members that have each true product. `missed_ratio` is a capture-recapture estimate
    of vaccinated members missed by both the registry and billing per observed member, assuming independent sources.
    """
    product_names = sorted(product.name for product in products)
    n_ranks = len(product_names) + 1
    n_sources = len(EVIDENCE_SOURCES)
    product_rank = F.coalesce(
        translate("product", {name: rank for rank, name in enumerate(product_names)}),
        F.lit(len(product_names)),
    )
    source_rank = translate(
        "src", {src: rank for rank, src in enumerate(EVIDENCE_SOURCES)}
    )
    # Pack date, source and product into one long so that Spark can aggregate without sorting.
    precedence = (
        F.unix_date("exposure_date").cast("long") * n_sources + source_rank
    ) * n_ranks + product_rank
    vaccinated = (
        evidence.filter("exposure_date IS NOT NULL")
        .withColumn("precedence", precedence)
        .groupBy("member_id")
        .agg(
            F.expr(f"pmod(min(precedence), {n_ranks}) AS recorded"),
            F.expr(
                f"pmod(min(if(src = 'claims', precedence, NULL)), {n_ranks}) AS claimed"
            ),
            F.expr(
                "datediff(min(if(src = 'claims', exposure_date, NULL)), min(exposure_date)) AS days_to_claim"
            ),
            F.expr("bool_or(src = 'registry') AS registered"),
            F.expr("bool_or(src <> 'registry') AS billed"),
        )
        .join(members.select("member_id"), "member_id")
    )
    row_exprs = (
        {
            "recorded_product": f"'{recorded_product}'",
            "true_product": f"'{true_product}'",
            "n_validated": f"count_if(recorded = {i} AND claimed = {j} AND days_to_claim <= {SAME_DOSE_WINDOW_DAYS})",
            **{
                name: f"count_if({condition})"
                for name, condition in _CAPTURE_CONDITIONS.items()
            },
        }
        for i, recorded_product in enumerate(product_names)
        for j, true_product in enumerate(product_names)
    )
    n_missed_sql = "try_divide(double(n_registry_only) * n_billing_only, n_both)"
    return aggregate_rows(vaccinated, row_exprs).selectExpr(
        "recorded_product",
        "true_product",
        "n_validated",
        "try_divide(n_validated, sum(n_validated) OVER (PARTITION BY recorded_product)) AS share",
        *_CAPTURE_CONDITIONS,
        f"try_divide({n_missed_sql}, {' + '.join(_CAPTURE_CONDITIONS)}) AS missed_ratio",
    )
