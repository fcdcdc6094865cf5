"""Reconciliation of registry doses against product availability windows and member claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import product_of
from cohortline.functions.reshape import union_by_name
from cohortline.operators.exposure import extract_claim_doses
from cohortline.operators.skew import HotKeys, hot_keys, salted_join

BOTH_CHECKS_REASON = "availability+cross-source"

FLAGGED_COLUMNS = (
    "registry_id",
    "member_id",
    "dose_date",
    "cvx_code",
    "reg_product",
    "source",
    "reason",
)


def with_availability_check(
    doses: DataFrame, availability: DataFrame, date_column: str = "dose_date"
) -> DataFrame:
    """Add `avail_violation`, which is true if the dose date is outside the availability window of its `cvx_code`.

    Both bounds are inclusive. The result is null if the date is null or the code is not in `availability`.
    """
    return doses.join(availability, "cvx_code", "left").selectExpr(
        *doses.columns,
        f"{date_column} < available_from OR coalesce({date_column} > available_to, false) AS avail_violation",
    )


def find_implausible_doses(registry: DataFrame, availability: DataFrame) -> DataFrame:
    """Return one alert per registry row that fails the availability check or cannot be checked. Supports streaming."""
    return (
        registry.join(availability, "cvx_code", "left")
        .selectExpr(
            "registry_id",
            "member_id",
            "dose_date",
            "cvx_code",
            "source",
            """CASE WHEN available_from IS NULL THEN 'unknown_code'
                    WHEN dose_date IS NULL THEN 'no_date'
                    WHEN dose_date < available_from THEN 'before_launch'
                    WHEN dose_date > available_to THEN 'after_withdrawal' END AS problem""",
            """CASE WHEN dose_date < available_from THEN datediff(available_from, dose_date)
                    WHEN dose_date > available_to THEN datediff(dose_date, available_to) END AS days_outside""",
        )
        .filter("problem IS NOT NULL")
    )


def reconcile(
    registry: DataFrame,
    claims: DataFrame,
    availability: DataFrame,
    products: Sequence[Product],
    hot_members: HotKeys | None = None,
) -> DataFrame:
    """Return every registry row with `reg_product`, the availability and cross-source checks, `flagged` and `reason`.

    `cross_discordant` means that the member has no medical claim for that product on any date.
    A row is flagged if it fails either check. `reason` is null if the availability check is null.
    """
    claimed_products = (
        extract_claim_doses(claims, products)
        .selectExpr("member_id", "product AS reg_product")
        .distinct()
    )
    doses = registry.withColumn("reg_product", product_of("cvx_code", products))
    joined = salted_join(
        doses,
        claimed_products.selectExpr("*", "true AS claimed"),
        ["member_id", "reg_product"],
        "left",
        hot=hot_members,
    )
    return with_availability_check(joined, availability).selectExpr(
        *doses.columns,
        "avail_violation",
        "claimed IS NULL AS cross_discordant",
        "claimed IS NULL OR coalesce(avail_violation, false) AS flagged",
        f"""CASE WHEN avail_violation THEN if(claimed, 'availability', '{BOTH_CHECKS_REASON}')
                 WHEN NOT avail_violation AND claimed IS NULL THEN 'cross-source' END AS reason""",
    )


def select_flagged_records(reconciled: DataFrame) -> DataFrame:
    """Return the flagged rows with the columns sent to the registry vendor."""
    return reconciled.filter("flagged").select(*FLAGGED_COLUMNS)


def find_nearest_claims(
    registry: DataFrame, claims: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Return `claims_product` and `days_to_claim` of the vaccine claim nearest in time, per member and `dose_date`.

    Ties are broken by earliest claim, then by lowest procedure code. This is a bidirectional as-of join:
    doses and claims are unioned into one timeline per member, with a single row per day.
    """
    sorted_products = sorted(products, key=lambda product: product.proc_code)
    proc_codes = F.lit([product.proc_code for product in sorted_products])
    product_names = F.lit([product.name for product in sorted_products])
    events = union_by_name(
        [
            registry.selectExpr("member_id", "dose_date AS day", "true AS has_dose"),
            extract_claim_doses(claims, products).select(
                "member_id",
                F.expr("exposure_date AS day"),
                F.array_position(proc_codes, F.col("cpt")).alias("code"),
            ),
        ]
    )
    timeline = (
        events.filter("day IS NOT NULL")
        .groupBy("member_id", "day")
        .agg(F.expr("bool_or(has_dose) AS has_dose"), F.expr("int(min(code)) AS code"))
    )
    last_claim = F.last(
        F.expr("if(code IS NULL, NULL, struct(day, code))"), ignorenulls=True
    )
    member_window = Window.partitionBy("member_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    nearest_claim_sql = "if(earlier IS NULL OR datediff(later.day, day) < datediff(day, earlier.day), later, earlier)"
    return (
        timeline.withColumns(
            {
                "earlier": last_claim.over(member_window.orderBy("day")),
                "later": last_claim.over(member_window.orderBy(F.desc("day"))),
            }
        )
        .withColumn("nearest", F.expr(nearest_claim_sql))
        .filter("has_dose AND nearest IS NOT NULL")
        .select(
            "member_id",
            F.expr("day AS dose_date"),
            F.element_at(product_names, F.col("nearest.code")).alias("claims_product"),
            F.expr("abs(datediff(nearest.day, day)) AS days_to_claim"),
        )
    )


def reclassify(
    registry: DataFrame,
    claims: DataFrame,
    availability: DataFrame,
    products: Sequence[Product],
) -> DataFrame:
    """Reconcile the registry and add `final_product`, which flagged rows take from the nearest claim, if any.

    The original `reg_product` is kept, and `reclassified` indicates whether the two differ.
    """
    hot_members = hot_keys(registry, "member_id")
    reconciled = reconcile(registry, claims, availability, products, hot_members)
    nearest_claims = find_nearest_claims(registry, claims, products)
    return (
        salted_join(
            reconciled,
            nearest_claims,
            ["member_id", "dose_date"],
            "left",
            hot=hot_members,
        )
        .selectExpr(
            "*",
            "if(flagged, coalesce(claims_product, reg_product), reg_product) AS final_product",
        )
        .selectExpr("*", "NOT (final_product <=> reg_product) AS reclassified")
    )
