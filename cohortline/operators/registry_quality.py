"""Reconciliation summaries: the quality report, the release gate and the refresh history."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import is_vaccine, product_of
from cohortline.functions.measures import percent
from cohortline.functions.reshape import (
    prepend_labels,
    create_small_dataframe,
    union_by_name,
)
from cohortline.operators.reconciliation import reconcile, with_availability_check
from cohortline.operators.skew import hot_keys

# Maps each breakdown section of the report to the column that flagged rows are grouped by.
BREAKDOWNS = {"by_reason": "reason", "by_product": "reg_product", "by_source": "source"}


def summarise_flags(registry: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return the quality report's status, totals and breakdowns as rows of `section`, `item`, `n` and `pct`."""
    member_counts = (
        union_by_name(
            [
                registry.selectExpr("member_id", "1 AS record"),
                flagged.selectExpr("member_id", "1 AS flag"),
            ]
        )
        .groupBy("member_id")
        .agg(F.expr("count(record) AS n_records"), F.expr("count(flag) AS n_flagged"))
    )
    overview = (
        member_counts.selectExpr(
            "coalesce(sum(n_records), 0) AS records_total",
            "coalesce(sum(n_flagged), 0) AS records_flagged",
            "count(*) AS members_total",
            "count_if(n_flagged > 0) AS members_flagged",
        )
        .selectExpr("""stack(5,
                'status', if(records_flagged > 0, 'ANOMALY DETECTED', 'NO ANOMALY'), records_flagged, NULL,
                'totals', 'records_total', records_total, NULL,
                'totals', 'records_flagged', records_flagged, records_total,
                'totals', 'members_total', members_total, NULL,
                'totals', 'members_flagged', members_flagged, members_total
            ) AS (section, item, n, out_of)""")
        .select("section", "item", "n", percent("n", "out_of").alias("pct"))
    )
    stack_args = ", ".join(
        f"'{section}', {column}" for section, column in BREAKDOWNS.items()
    )
    breakdowns = (
        flagged.selectExpr(f"stack({len(BREAKDOWNS)}, {stack_args}) AS (section, item)")
        .filter("item IS NOT NULL")
        .groupBy("section", "item")
        .agg(F.expr("count(*) AS n"))
    )
    return union_by_name([overview, breakdowns])


def evaluate_release_gate(
    before: DataFrame,
    after: DataFrame,
    claims: DataFrame,
    availability: DataFrame,
    products: Sequence[Product],
    max_impossible_pct: float,
) -> DataFrame:
    """Return each feed's flag counts before and after a registry correction, and the resulting `decision`.

    A feed is held if more than `max_impossible_pct` percent of its doses still fall outside their
    product's availability window. Both versions are reconciled in one pass over the claims.
    """
    columns = ("member_id", "dose_date", "cvx_code", "source")
    registry_versions = union_by_name(
        [
            prepend_labels(before.select(*columns), corrected=False),
            prepend_labels(after.select(*columns), corrected=True),
        ]
    )
    should_hold = _exceeds_max_pct(
        "n_impossible_after", "n_records_after", max_impossible_pct
    )
    return (
        reconcile(
            registry_versions,
            claims,
            availability,
            products,
            hot_keys(before, "member_id"),
        )
        .groupBy("source")
        .agg(
            F.expr("count_if(NOT corrected) AS n_records_before"),
            F.expr("count_if(NOT corrected AND flagged) AS n_flagged_before"),
            F.expr("count_if(corrected) AS n_records_after"),
            F.expr("count_if(corrected AND flagged) AS n_flagged_after"),
            F.expr("count_if(corrected AND avail_violation) AS n_impossible_after"),
        )
        .withColumn("decision", F.when(should_hold, "hold").otherwise("release"))
    )


def find_held_feeds(
    registry: DataFrame, availability: DataFrame, max_impossible_pct: float
) -> DataFrame:
    """Return the feeds that `evaluate_release_gate` would hold if `registry` were the corrected version."""
    grouped_by_feed = with_availability_check(registry, availability).groupBy("source")
    counts = grouped_by_feed.agg(
        F.expr("count(*) AS n_records"),
        F.expr("count_if(avail_violation) AS n_impossible"),
    )
    return counts.filter(
        _exceeds_max_pct("n_impossible", "n_records", max_impossible_pct)
    )


def _exceeds_max_pct(numerator: str, denominator: str, max_pct: float) -> Column:
    return F.col(numerator) * 100 > F.col(denominator) * Decimal(str(max_pct))


def summarise_miscoding_patterns(reclassified: DataFrame) -> DataFrame:
    """Count availability violations by feed, recorded product and nearest claim's product, with their date range.

    A code mapping error in a feed appears as one large group with a well-defined date range; noise is scattered.
    """
    return (
        reclassified.filter("avail_violation")
        .groupBy("source", "reg_product", "claims_product")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT member_id) AS n_members"),
            F.expr("min(dose_date) AS first_dose_date"),
            F.expr("max(dose_date) AS last_dose_date"),
        )
    )


def replay_quarterly_refreshes(
    registry: DataFrame,
    claims: DataFrame,
    availability: DataFrame,
    products: Sequence[Product],
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Compute point-in-time reconciliation counts at each quarter end, from the rows received by that date.

    Nothing is recomputed per quarter. A row is flagged for one contiguous range of refreshes, from its arrival
    until a supporting claim arrives, so each count is a running sum of the deltas at those two points.
    """
    n_refreshes = 4 * (last_year - first_year + 1)
    quarter_index_sql = (
        f"4 * (year(received_date) - {first_year}) + quarter(received_date) - 1"
    )
    first_refresh_sql = f"least(greatest({quarter_index_sql}, 0), {n_refreshes})"
    claim_arrivals = (
        claims.filter(is_vaccine("proc_code", products))
        .groupBy("member_id", product_of("proc_code", products).alias("product"))
        .agg(F.expr(f"min({first_refresh_sql}) AS claimed"))
    )
    dose_arrivals = (
        with_availability_check(registry, availability)
        .groupBy(
            "member_id",
            product_of("cvx_code", products).alias("product"),
            F.expr(f"{first_refresh_sql} AS arrived"),
            F.expr("coalesce(avail_violation, false) AS impossible"),
        )
        .agg(F.expr("count(*) AS n"))
    )
    prior_arrivals_window = (
        Window.partitionBy("member_id")
        .orderBy("arrived")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flag_intervals = (
        dose_arrivals.join(claim_arrivals, ["member_id", "product"], "left")
        .selectExpr(
            "*", f"greatest(arrived, coalesce(claimed, {n_refreshes})) AS supported"
        )
        .selectExpr("*", f"if(impossible, {n_refreshes}, supported) AS cleared")
        .withColumn("member_cleared", F.max("cleared").over(prior_arrivals_window))
    )
    deltas = flag_intervals.selectExpr("""stack(9,
            'records', arrived, n,
            'availability', arrived, if(impossible, n, 0),
            'cross_source', arrived, n,
            'cross_source', supported, -n,
            'flagged', arrived, n,
            'flagged', cleared, -n,
            'members_flagged', greatest(arrived, member_cleared), 1L,
            'members_flagged', greatest(cleared, member_cleared), -1L,
            'cleared', cleared, if(cleared > arrived, n, 0)
        ) AS (measure, since, change)""")
    cumulative_measures = (
        "records",
        "availability",
        "cross_source",
        "flagged",
        "members_flagged",
    )
    seed_row = create_small_dataframe(
        registry.sparkSession, [{"since": 0}], "since int"
    )
    return (
        union_by_name([deltas.filter(f"since < {n_refreshes}"), seed_row])
        .groupBy("measure", "since")
        .agg(F.expr("sum(change) AS change"))
        .selectExpr("*", f"explode(sequence(since, {n_refreshes - 1})) AS refresh")
        .groupBy(
            F.expr(
                f"last_day(add_months(DATE '{first_year}-03-01', 3 * refresh)) AS refresh_date"
            )
        )
        .agg(
            *(
                F.expr(f"sum(if(measure = '{measure}', change, 0)) AS n_{measure}")
                for measure in cumulative_measures
            ),
            F.expr(
                "sum(if(measure = 'cleared' AND refresh = since, change, 0)) AS n_cleared"
            ),
        )
    )
