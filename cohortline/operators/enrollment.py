"""Coverage spans: continuous periods, envelopes and monthly denominators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.reshape import explode_records
from cohortline.operators.skew import HotKeys, preaggregate_hot_keys


def filter_valid_spans(enrollment: DataFrame) -> DataFrame:
    """Keep spans whose dates are both non-null and whose end is on or after their start."""
    return enrollment.filter("enroll_end >= enroll_start")


def build_continuous_periods(
    enrollment: DataFrame,
    gap_days: int,
    by: Sequence[str] = ("member_id",),
    n_tasks: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Merge coverage spans into periods with `period_id`, `cov_start`, `cov_end` and `n_spans`.

    A span begins a new period only if it starts more than `gap_days` after every earlier span ended.
    """
    return merge_periods(spans_as_periods(enrollment, by), gap_days, by, n_tasks, hot)


def spans_as_periods(
    enrollment: DataFrame, by: Sequence[str] = ("member_id",)
) -> DataFrame:
    """Convert each valid span to a single-span period."""
    return filter_valid_spans(enrollment).selectExpr(
        *by, "enroll_start AS cov_start", "enroll_end AS cov_end", "1L AS n_spans"
    )


def merge_periods(
    periods: DataFrame,
    gap_days: int,
    by: Sequence[str] = ("member_id",),
    n_tasks: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Merge periods, first pre-aggregating to one row per start date to bound the size of each window partition.

    `n_tasks` sets the number of partitions, for callers that fan out the merged periods downstream.
    Given the `hot` keys of the first column in `by`, only those are pre-aggregated, saving a shuffle for the rest.
    """
    agg_exprs = F.expr("max(cov_end) AS cov_end"), F.expr("sum(n_spans) AS n_spans")
    preaggregated = preaggregate_hot_keys(
        periods, by[0], hot, lambda df: df.groupBy(*by, "cov_start").agg(*agg_exprs)
    )
    return bridge_gaps(
        preaggregated.repartition(n_tasks, *by) if n_tasks else preaggregated,
        gap_days,
        by,
    )


def bridge_gaps(
    periods: DataFrame, gap_days: int | Column, by: Sequence[str]
) -> DataFrame:
    """Merge periods that overlap or are at most `gap_days` apart. Each must cover at least one day.

    Only the first row of each merged period is kept. Its end date is the running maximum of `cov_end`
    just before the next merged period starts, so a single sort is enough and no group-by is needed.
    """
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY cov_start"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        periods.selectExpr(
            *by,
            "cov_start",
            f"max(cov_end) {preceding_window} AS end_before",
            f"max(cov_end) {full_window} AS last_end",
            f"coalesce(sum(n_spans) {preceding_window}, 0) AS spans_before",
            f"sum(n_spans) {full_window} AS all_spans",
        )
        .filter(
            F.expr("end_before IS NULL")
            | (F.expr("datediff(cov_start, end_before)") > gap_days)
        )
        .selectExpr(
            *by,
            f"row_number() OVER ({window_spec}) AS period_id",
            "cov_start",
            f"coalesce(lead(end_before) OVER ({window_spec}), last_end) AS cov_end",
            f"coalesce(lead(spans_before) OVER ({window_spec}), all_spans) - spans_before AS n_spans",
        )
    )


def compute_coverage_envelopes(enrollment: DataFrame) -> DataFrame:
    """Return each member's `first_covered` and `last_covered` dates, ignoring gaps in between."""
    return (
        filter_valid_spans(enrollment)
        .groupBy("member_id")
        .agg(
            F.expr("min(enroll_start) AS first_covered"),
            F.expr("max(enroll_end) AS last_covered"),
        )
    )


def split_envelopes(
    enrollment: DataFrame, gap_days: int, gap_from: float = 0.4, gap_to: float = 0.6
) -> DataFrame:
    """Split each member's envelope around a synthetic gap and flag whether the `gap_days` rule would bridge it.

    `gap_from` and `gap_to` position the gap as fractions of the envelope's length.
    """

    def date_at_fraction(fraction: float) -> Column:
        offset = F.round(F.datediff("last_covered", "first_covered") * fraction)
        return F.date_add("first_covered", offset.cast("int"))

    segments = explode_records(
        [
            {
                "piece": 1,
                "span_start": F.col("first_covered"),
                "span_end": F.col("leaves"),
            },
            {
                "piece": 2,
                "span_start": F.col("returns"),
                "span_end": F.col("last_covered"),
            },
        ]
    )
    gap_length = F.datediff("returns", "leaves")
    return (
        compute_coverage_envelopes(enrollment)
        .withColumns(
            {"leaves": date_at_fraction(gap_from), "returns": date_at_fraction(gap_to)}
        )
        .select(
            "member_id",
            segments,
            gap_length.alias("gap_days"),
            (gap_length <= gap_days).alias("bridged"),
        )
    )


def compute_monthly_denominators(
    enrollment: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct members and covered days per calendar month and plan type, within the given date range.

    Periods are aggregated by first and last month before being exploded into months, so the size of
    the explode depends on the date range rather than the number of members.
    """
    clipped = filter_valid_spans(enrollment).withColumns(
        {
            "enroll_start": F.greatest("enroll_start", F.lit(start_date)),
            "enroll_end": F.least("enroll_end", F.lit(end_date)),
        }
    )
    member_plan_window = Window.partitionBy("member_id", "plan_type").orderBy(
        "cov_start"
    )
    month_ranges = (
        build_continuous_periods(clipped, gap_days=1, by=("member_id", "plan_type"))
        .withColumn("previous_end", F.lag("cov_end").over(member_plan_window))
        .groupBy(
            "plan_type",
            F.expr("trunc(cov_start, 'month') AS first_month"),
            F.expr("trunc(cov_end, 'month') AS last_month"),
        )
        .agg(
            F.expr("count(*) AS n_periods"),
            F.expr(
                "count_if(previous_end >= trunc(cov_start, 'month')) AS n_already_counted"
            ),
            F.expr("sum(day(cov_start) - 1) AS days_before"),
            F.expr("sum(datediff(last_day(cov_end), cov_end)) AS days_after"),
        )
    )
    return (
        month_ranges.withColumn(
            "month_start",
            F.expr("explode(sequence(first_month, last_month, INTERVAL 1 MONTH))"),
        )
        .groupBy("month_start", "plan_type")
        .agg(
            F.expr(
                "sum(n_periods - if(month_start = first_month, n_already_counted, 0)) AS n_members"
            ),
            F.expr(
                """sum(n_periods * day(last_day(month_start))
                       - if(month_start = first_month, days_before, 0)
                       - if(month_start = last_month, days_after, 0)) AS member_days"""
            ),
        )
    )
