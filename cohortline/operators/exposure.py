"""Derive each member's vaccination status and dates from the registry, medical claims and pharmacy fills."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import is_vaccine, product_of
from cohortline.functions.reshape import union_by_name

# Evidence sources in priority order, most reliable first.
EVIDENCE_SOURCES = ("registry", "claims", "pharmacy")

# Records from two sources at most this many days apart are treated as the same dose.
SAME_DOSE_WINDOW_DAYS = 7

EXPOSURE_STATUS_COLUMNS = ("exposure_status", "exposure_start_date", "exposure_timing")
FOLLOWUP_COLUMNS = (
    "member_id",
    "index_date",
    "followup_end",
    *EXPOSURE_STATUS_COLUMNS,
    "exposure_onset_date",
)

_CODE_RANGE = Decimal(2**64)
_SHORT_CODE_BITS = 32


def extract_registry_doses(
    registry: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Convert every registry row to dose evidence, regardless of its CVX code."""
    return registry.withColumn("product", product_of("cvx_code", products)).selectExpr(
        "member_id",
        "dose_date AS exposure_date",
        "'registry' AS src",
        "cvx_code AS cvx",
        "product",
    )


def extract_claim_doses(claims: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Extract dose evidence from medical claims for a vaccine."""
    return (
        claims.filter(is_vaccine("proc_code", products))
        .withColumn("product", product_of("proc_code", products))
        .selectExpr(
            "member_id",
            "claim_date AS exposure_date",
            "'claims' AS src",
            "proc_code AS cpt",
            "product",
        )
    )


def extract_billed_doses(
    claims: DataFrame, fills: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Extract dose evidence from medical claims and pharmacy fills for a vaccine."""
    pharmacy_doses = (
        fills.filter(is_vaccine("ndc", products))
        .withColumn("product", product_of("ndc", products))
        .selectExpr(
            "member_id", "fill_date AS exposure_date", "'pharmacy' AS src", "product"
        )
    )
    return union_by_name([extract_claim_doses(claims, products), pharmacy_doses])


def build_dose_evidence(
    registry: DataFrame,
    claims: DataFrame,
    fills: DataFrame,
    products: Sequence[Product],
) -> DataFrame:
    """Union the dose records from all sources, keeping duplicates and null dates. Supports streaming DataFrames."""
    return union_by_name(
        [
            extract_registry_doses(registry, products),
            extract_billed_doses(claims, fills, products),
        ]
    ).selectExpr("member_id", "exposure_date", "src", "cvx", "cpt", "product")


def with_exposure_status(members: DataFrame) -> DataFrame:
    """Replace `first_dose_date` with the `EXPOSURE_STATUS_COLUMNS`.

    A member is vaccinated if they have a dated dose, even after follow-up ended. The vaccination is
    prevalent if the first dose is on or before the index date, and incident if it is later.
    """
    return members.selectExpr(
        "* EXCEPT (first_dose_date)",
        "if(first_dose_date IS NULL, 'unvaccinated', 'vaccinated') AS exposure_status",
        "first_dose_date AS exposure_start_date",
        """CASE WHEN first_dose_date <= index_date THEN 'prevalent'
                WHEN first_dose_date > index_date THEN 'incident' END AS exposure_timing""",
    )


def derive_member_exposure(
    cohort: DataFrame, evidence: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Return each cohort member's vaccination status, first dose date and per-source evidence summary.

    A source's first code comes from its earliest row with a non-null date and code; ties take the smallest code.
    Date and code are packed into one number so Spark can aggregate without sorting. Decimal arithmetic is slow,
    so that number is a long unless the code needs more than 32 bits. Evidence is aggregated to one row per
    member before joining to the cohort, so it is scanned once and hot members cannot skew the join.
    """
    cpt_codes = F.lit(sorted(product.proc_code for product in products))
    epoch_day = F.unix_date("exposure_date")
    cvx = F.col("cvx")
    offset = 2 ** (_SHORT_CODE_BITS - 1)
    is_short_code = cvx.between(-offset, offset - 1)

    def min_packed(code: Column) -> Column:
        return F.min(
            F.shiftleft(epoch_day.cast("long"), _SHORT_CODE_BITS) + (code + offset)
        )

    def unpack_code(packed_col: str) -> Column:
        return F.col(packed_col).bitwiseAND(2 * offset - 1) - offset

    member_summary = evidence.groupBy("member_id").agg(
        F.expr("min(exposure_date) AS first_dose_date"),
        *(F.expr(f"count_if(src = '{src}') AS n_{src}") for src in EVIDENCE_SOURCES),
        min_packed(F.when(is_short_code, cvx)).alias("first_cvx"),
        F.min(F.when(~is_short_code, epoch_day * F.lit(_CODE_RANGE) + cvx)).alias(
            "first_wide_cvx"
        ),
        min_packed(F.array_position(cpt_codes, F.col("cpt")) - 1).alias("first_cpt"),
    )
    short_code_day = F.shiftright("first_cvx", _SHORT_CODE_BITS).cast("int")
    earliest_packed = F.least(
        "first_wide_cvx", short_code_day * F.lit(_CODE_RANGE) + unpack_code("first_cvx")
    )
    earliest_code = (
        F.pmod(earliest_packed + _CODE_RANGE / 2, F.lit(_CODE_RANGE)) - _CODE_RANGE / 2
    ).cast("long")
    first_cvx = F.when(F.isnull("first_wide_cvx"), unpack_code("first_cvx")).otherwise(
        earliest_code
    )
    code_cols = {
        "first_cvx": first_cvx,
        "first_cpt": F.get(cpt_codes, unpack_code("first_cpt")),
    }
    return with_exposure_status(
        cohort.join(member_summary.withColumns(code_cols), "member_id", "left")
    ).selectExpr(
        "member_id",
        "index_date",
        *EXPOSURE_STATUS_COLUMNS,
        *(f"coalesce(n_{src}, 0) > 0 AS exposed_{src}" for src in EVIDENCE_SOURCES),
        "coalesce(n_registry, 0) AS n_registry_doses",
        "first_cvx AS registry_first_cvx",
        "first_cpt AS claims_first_cpt",
    )


def with_onset_date(members: DataFrame, lag_days: int | Column) -> DataFrame:
    """Set `exposure_onset_date`, the date on which protection is assumed to begin.

    This is the index date for members vaccinated by then, and `lag_days` after the first dose otherwise.
    """
    onset = F.when(F.expr("exposure_start_date <= index_date"), F.col("index_date"))
    return members.withColumn(
        "exposure_onset_date",
        onset.otherwise(F.date_add("exposure_start_date", lag_days)),
    )


def followup_windows(
    cohort: DataFrame, exposure: DataFrame, lag_days: int
) -> DataFrame:
    """Join the stored cohort and exposure tables to get each member's follow-up window and protection onset date."""
    cohort_exposure = cohort.join(
        exposure.select("member_id", *EXPOSURE_STATUS_COLUMNS), "member_id"
    )
    return with_onset_date(cohort_exposure, lag_days).selectExpr(*FOLLOWUP_COLUMNS)


def count_by_exposure(followup: DataFrame) -> DataFrame:
    """Count members by vaccination status and timing."""
    timing = F.expr("coalesce(exposure_timing, 'n/a') AS exposure_timing")
    return followup.groupBy("exposure_status", timing).agg(F.expr("count(*) AS n"))


def aggregate_first_doses(evidence: DataFrame) -> DataFrame:
    """Return each member's first dose date, the highest-priority source reporting it, and row counts per source.

    Uses a single aggregation over fixed-width values, so it can run as a stateful streaming aggregation.
    """
    first_dose_expr = f"least({', '.join(f'first_{src}' for src in EVIDENCE_SOURCES)})"
    when_clauses = " ".join(
        f"WHEN first_{src} THEN '{src}'" for src in EVIDENCE_SOURCES
    )
    return (
        evidence.groupBy("member_id")
        .agg(
            *(
                F.expr(f"min(if(src = '{src}', exposure_date, NULL)) AS first_{src}")
                for src in EVIDENCE_SOURCES
            ),
            *(
                F.expr(f"count_if(src = '{src}') AS n_{src}")
                for src in EVIDENCE_SOURCES
            ),
        )
        .selectExpr(
            "member_id",
            f"{first_dose_expr} AS first_dose_date",
            f"CASE {first_dose_expr} {when_clauses} END AS first_source",
            *(f"n_{src}" for src in EVIDENCE_SOURCES),
        )
    )
