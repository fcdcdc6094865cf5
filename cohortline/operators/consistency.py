"""Cross-source consistency checks: services against coverage, and deaths against later activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.operators.enrollment import (
    build_continuous_periods,
    compute_coverage_envelopes,
)
from cohortline.operators.skew import hot_keys, is_hot_key, salted_join

# Year range for the monthly join buckets. Dates outside it are clamped to the first or last bucket.
_FIRST_YEAR, _LAST_YEAR = 1990, 2050


def find_services_outside_coverage(
    services: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Return the rows whose `service_date` is outside the member's coverage, without bridging gaps.

    Adds `placement` (no_coverage, before_first, in_gap or after_last) and `days_from_coverage`. To avoid
    join fan-out, each row matches only the latest period starting on or before its date, or else the first.
    A catch-all account can have thousands of periods, so the join is bucketed by month for hot members.
    """
    hot_members = hot_keys(services, "member_id")

    def month_bucket(date_col: str) -> Column:
        month_index = F.expr(f"12 * year({date_col}) + month({date_col})")
        clamped = F.least(
            F.greatest(month_index, F.lit(12 * _FIRST_YEAR)), F.lit(12 * _LAST_YEAR)
        )
        return F.when(is_hot_key("member_id", hot_members), clamped).otherwise(0)

    next_start = F.lead("cov_start").over(
        Window.partitionBy("member_id").orderBy("cov_start")
    )
    periods = (
        build_continuous_periods(enrollment, gap_days=1)
        .withColumn("next_start", next_start)
        .selectExpr(
            "*",
            "if(period_id = 1, DATE '0001-01-01', cov_start) AS joins_from",
            "coalesce(next_start - 1, DATE '9999-12-31') AS joins_to",
        )
        .withColumn(
            "month",
            F.explode(F.sequence(month_bucket("joins_from"), month_bucket("joins_to"))),
        )
    )
    dated_services = services.filter("service_date IS NOT NULL").withColumn(
        "month", month_bucket("service_date")
    )
    in_range = F.expr("service_date BETWEEN joins_from AND joins_to")
    return (
        salted_join(
            dated_services,
            periods,
            ["member_id", "month"],
            "left",
            matching=in_range,
            hot=hot_members,
        )
        .filter("cov_start IS NULL OR service_date NOT BETWEEN cov_start AND cov_end")
        .selectExpr(
            *services.columns,
            """CASE WHEN cov_start IS NULL THEN 'no_coverage'
                    WHEN service_date < cov_start THEN 'before_first'
                    WHEN next_start IS NULL THEN 'after_last'
                    ELSE 'in_gap' END AS placement""",
            """if(service_date < cov_start,
                  datediff(cov_start, service_date),
                  least(datediff(service_date, cov_end), datediff(next_start, service_date)))
               AS days_from_coverage""",
        )
    )


def check_death_consistency(
    mortality: DataFrame, enrollment: DataFrame, services: DataFrame
) -> DataFrame:
    """Count each member's distinct death dates and check the earliest against coverage and later activity.

    `within_coverage` uses the member's coverage envelope, including gaps. Claims, fills and doses in
    `services` are counted if they are dated after the death. Members without a death date are omitted.
    """
    deaths = (
        mortality.filter("death_date IS NOT NULL")
        .groupBy("member_id")
        .agg(
            F.expr("min(death_date) AS death_date"),
            F.expr("count(DISTINCT death_date) AS n_death_dates"),
        )
    )
    count_sources = {
        "n_claims_after": "medical_claims",
        "n_fills_after": "pharmacy_claims",
        "n_doses_after": "vaccine_registry",
    }
    service_dates = services.select("table_name", "member_id", "service_date")
    post_death_counts = (
        salted_join(
            service_dates,
            deaths,
            ["member_id"],
            matching=F.expr("service_date > death_date"),
        )
        .groupBy("member_id")
        .agg(
            *(
                F.expr(f"count_if(table_name = '{table}') AS {name}")
                for name, table in count_sources.items()
            )
        )
    )
    return (
        deaths.join(compute_coverage_envelopes(enrollment), "member_id", "left")
        .join(post_death_counts, "member_id", "left")
        .selectExpr(
            *deaths.columns,
            "coalesce(death_date BETWEEN first_covered AND last_covered, false) AS within_coverage",
            *(f"coalesce({name}, 0) AS {name}" for name in count_sources),
        )
    )
