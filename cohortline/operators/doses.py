"""Dose reports: yearly counts, dose numbering, schedule adherence and reconciliation with billing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import is_vaccine, product_of, translate
from cohortline.functions.measures import percent
from cohortline.functions.reshape import explode_records
from cohortline.operators.exposure import SAME_DOSE_WINDOW_DAYS
from cohortline.operators.reconciliation import with_availability_check
from cohortline.sources.scratch import materialize

# Due dates for each schedule, as day offsets from the first dose.
TWO_DOSE_SCHEDULE = (0, 180)
THREE_DOSE_SCHEDULE = (0, 60, 180)


def count_doses_by_year(registry: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Count dated registry rows per year and known product. Useful for spotting doses dated before a product's launch."""
    return (
        registry.filter(
            is_vaccine("cvx_code", products) & F.col("dose_date").isNotNull()
        )
        .groupBy(
            F.year("dose_date").alias("dose_year"),
            product_of("cvx_code", products).alias("product"),
        )
        .agg(F.expr("count(*) AS n"))
    )


def _number_dose_days(registry: DataFrame) -> DataFrame:
    """Return one row per member and dose date, numbered chronologically."""
    member_window = "OVER (PARTITION BY member_id ORDER BY dose_date)"
    return (
        registry.filter("dose_date IS NOT NULL")
        .groupBy("member_id", "dose_date")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(dose_number) AS n_numbered"),
            F.expr("min(dose_number) AS lowest_number"),
            F.expr("max(dose_number) AS highest_number"),
        )
        .selectExpr(
            "*",
            f"row_number() {member_window} AS dose_ordinal",
            f"datediff(dose_date, lag(dose_date) {member_window}) AS days_since_previous",
        )
    )


def check_dose_numbers(registry: DataFrame) -> DataFrame:
    """Number each member's dose dates and flag those where a recorded dose number is missing or does not match."""
    return _number_dose_days(registry).selectExpr(
        "member_id",
        "dose_date",
        "dose_ordinal",
        "days_since_previous",
        "n_records",
        """n_numbered < n_records OR lowest_number <> dose_ordinal OR highest_number <> dose_ordinal
           AS number_mismatch""",
    )


def build_dose_schedule(registry: DataFrame, last_due_date: date) -> DataFrame:
    """Return each member's doses due by `last_due_date`, with their due and administration dates.

    A member is on the three-dose schedule if any dated record has a dose number of three or more.
    """
    max_doses = len(THREE_DOSE_SCHEDULE)
    dose_date_exprs = ", ".join(
        f"min(if(dose_ordinal = {i + 1}, dose_date, NULL))" for i in range(max_doses)
    )
    schedule = F.when(
        F.max("highest_number") >= max_doses, F.lit(list(THREE_DOSE_SCHEDULE))
    )
    return (
        _number_dose_days(registry)
        .groupBy("member_id")
        .agg(
            schedule.otherwise(F.lit(list(TWO_DOSE_SCHEDULE))).alias("plan"),
            F.expr(f"array({dose_date_exprs}) AS given"),
        )
        .selectExpr("*", "posexplode(plan) AS (place, days_after_first)")
        .selectExpr(
            "member_id",
            "place + 1 AS dose_number",
            "size(plan) AS planned_doses",
            "date_add(given[0], days_after_first) AS due_date",
            "given[place] AS given_date",
        )
        .filter(F.col("due_date") <= last_due_date)
        .withColumn("days_late", F.datediff("given_date", "due_date"))
    )


def compute_capture_rates(
    evidence: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Compute, per year and product, how many billed doses have a registry record within `SAME_DOSE_WINDOW_DAYS`.

    A billed dose is a distinct member, date and product in claims or fills. Evidence is aggregated to one row
    per member and date with the products as bitmasks, then matched to nearby dates with a sliding window.
    """
    product_bits = {product.name: 2 << i for i, product in enumerate(products)}
    member_window = Window.partitionBy("member_id").orderBy(
        F.unix_date("exposure_date")
    )
    return (
        evidence.filter("exposure_date IS NOT NULL")
        .withColumn("bit", F.coalesce(translate("product", product_bits), F.lit(1)))
        .groupBy("member_id", "exposure_date")
        .agg(
            F.expr("bit_or(if(src = 'registry', bit, 0)) AS registered"),
            F.expr("bit_or(if(src = 'registry', 0, bit)) AS billed"),
        )
        .withColumn(
            "nearby",
            F.bit_or("registered").over(
                member_window.rangeBetween(
                    -SAME_DOSE_WINDOW_DAYS, SAME_DOSE_WINDOW_DAYS
                )
            ),
        )
        .select(
            "*",
            explode_records(
                {"product": name, "bit": bit} for name, bit in product_bits.items()
            ),
        )
        .filter("billed & bit <> 0")
        .groupBy(F.year("exposure_date").alias("dose_year"), "product")
        .agg(
            F.expr("count(*) AS n_billed"),
            F.expr("count_if(registered <> 0) AS n_same_day"),
            F.expr("count_if(nearby <> 0) AS n_within_week"),
            F.expr("count_if(nearby & bit <> 0) AS n_same_product"),
        )
        .withColumn("capture_pct", percent("n_within_week", "n_billed"))
    )


def infer_products_from_calendar(
    evidence: DataFrame, availability: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Return the newest product available on each member's first dose date, and whether a record on that date agrees.

    CVX codes have at most three digits, so `availability` is small enough to collect in a scalar subquery.
    """
    availability_array = availability.selectExpr(
        """sort_array(collect_list(
               struct(-unix_date(available_from) AS newest_first, cvx_code, available_from, available_to)))"""
    ).scalar()
    first_date_entries = ", ".join(
        f"'{product.name}', min(if(product = '{product.name}', exposure_date, NULL))"
        for product in products
    )
    on_market_expr = "filter(market, p -> first_dose_date BETWEEN p.available_from AND nvl(p.available_to, first_dose_date))"
    return (
        evidence.filter("exposure_date IS NOT NULL")
        .groupBy("member_id")
        .agg(
            F.expr("min(exposure_date) AS first_dose_date"),
            F.expr(f"map({first_date_entries}) AS first_days"),
        )
        .withColumn("market", availability_array)
        .selectExpr("*", f"{on_market_expr} AS on_market")
        .selectExpr("*", "get(on_market, 0).cvx_code AS cvx_code")
        .withColumn("calendar_product", product_of("cvx_code", products))
        .selectExpr(
            "member_id",
            "first_dose_date",
            "size(on_market) AS n_on_market",
            "cvx_code AS calendar_cvx",
            "calendar_product",
            "first_days[calendar_product] <=> first_dose_date AS agrees",
        )
    )


def summarise_off_market_billing(
    claims: DataFrame,
    providers: DataFrame,
    availability: DataFrame,
    products: Sequence[Product],
) -> DataFrame:
    """Compute each provider's share of vaccine claims dated outside the product's availability window.

    `peer_share` pools all other providers in the same specialty. Null specialties form their own group.
    """
    vaccine_claims = claims.filter(is_vaccine("proc_code", products)).dropna(
        subset=["claim_date", "provider_id"]
    )
    cvx_code = translate(
        "proc_code", {product.proc_code: product.cvx_code for product in products}
    )
    provider_totals = (
        with_availability_check(
            vaccine_claims.withColumn("cvx_code", cvx_code), availability, "claim_date"
        )
        .groupBy("provider_id")
        .agg(
            F.expr("count(*) AS n_claims"),
            F.expr("count(DISTINCT member_id) AS n_members"),
            F.expr("count_if(avail_violation) AS n_outside"),
        )
        .join(providers.select("provider_id", "specialty"), "provider_id", "left")
    )
    provider_totals = materialize(provider_totals, "provider-totals")
    specialty_totals = provider_totals.groupBy(F.expr("specialty AS peer_group")).agg(
        F.expr("sum(n_claims) AS all_claims"), F.expr("sum(n_outside) AS all_outside")
    )
    return provider_totals.join(
        specialty_totals, F.expr("specialty <=> peer_group")
    ).selectExpr(
        "provider_id",
        "specialty",
        "n_claims",
        "n_members",
        "n_outside",
        "n_outside / n_claims AS outside_share",
        "try_divide(all_outside - n_outside, all_claims - n_claims) AS peer_share",
    )
