"""Summarize each member's claims history before and after their index date in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import is_vaccine
from cohortline.operators.skew import HotKeys, preaggregate_hot_keys


def extract_claim_events(
    claims: DataFrame,
    outcome_codes: Sequence[str],
    screening_codes: Sequence[str] = (),
    products: Sequence[Product] = (),
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return outcome, screening and dose claims with a flag for each type. A claim can have several flags set."""
    return claims.select(
        "member_id",
        F.expr("claim_date AS event_date"),
        F.col("dx_code").isin(*outcome_codes).alias("is_outcome"),
        F.col("proc_code").isin(*screening_codes).alias("is_screening"),
        is_vaccine("proc_code", products).alias("is_dose"),
        *extra_columns,
    ).filter("is_outcome OR is_screening OR is_dose")


def extract_dose_events(
    registry: DataFrame,
    fills: DataFrame,
    products: Sequence[Product],
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return doses from the registry and pharmacy fills, with the same columns as `extract_claim_events`."""
    doses = registry.select(
        "member_id", F.expr("dose_date AS event_date"), *extra_columns
    ).union(
        fills.filter(is_vaccine("ndc", products)).select(
            "member_id", "fill_date", *extra_columns
        )
    )
    return doses.selectExpr(
        "*", "false AS is_outcome", "false AS is_screening", "true AS is_dose"
    )


def with_history(
    members: DataFrame,
    events: DataFrame,
    by: Sequence[str] = (),
    n_tasks: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a summary of each member's dated events. `members` must be unique and have an `index_date`.

    Adds `first_outcome_date` (at any time), `next_outcome_date` (the first after the index date),
    `baseline_screen_n` (screenings up to the index date, with no lookback limit) and `first_dose_date`. Events are
    pre-aggregated to one row per member and day before the join, so the number of calendar days bounds the skew.
    `by` names additional event columns to group by, giving one summary per member and group.

    If `hot` is given, only the hot members' events are pre-aggregated, which avoids a shuffle for the rest. Setting
    `n_tasks` uses a shuffle hash join to avoid sorting; it must be large enough for each task's members to fit in memory.
    """
    dated_events = events.filter("event_date IS NOT NULL").select(
        "member_id",
        *by,
        F.expr("if(is_outcome OR is_screening, event_date, NULL) AS day"),
        F.expr("is_outcome AS has_outcome"),
        F.expr("if(is_screening, 1L, 0L) AS n_screens"),
        F.expr("if(is_dose, event_date, NULL) AS first_dose"),
    )
    daily_aggs = (
        F.expr("bool_or(has_outcome) AS has_outcome"),
        F.expr("sum(n_screens) AS n_screens"),
        F.expr("min(first_dose) AS first_dose"),
    )
    daily_events = preaggregate_hot_keys(
        dated_events,
        "member_id",
        hot,
        lambda df: df.groupBy("member_id", *by, "day").agg(*daily_aggs),
    )
    if n_tasks:
        members = members.repartition(n_tasks, "member_id").hint("shuffle_hash")
        daily_events = daily_events.repartition(n_tasks, "member_id")
    return (
        members.join(daily_events, "member_id", "left")
        .groupBy(*members.columns, *by)
        .agg(
            F.expr("min(if(has_outcome, day, NULL)) AS first_outcome_date"),
            F.expr(
                "min(if(has_outcome AND day > index_date, day, NULL)) AS next_outcome_date"
            ),
            F.expr("sum(if(day <= index_date, n_screens, 0)) AS baseline_screen_n"),
            F.expr("min(first_dose) AS first_dose_date"),
        )
    )


def with_history_by_year(
    members: DataFrame, events: DataFrame, years: range
) -> DataFrame:
    """Compute `with_history` as of each `cut_date`: every December 31 in `years` on or after the member's index date.

    An event counts from its `arrival_year` onward. Each member's summaries are accumulated in arrival order and
    forward-filled until the next arrival, which avoids holding aggregation state per member and cut date.
    """
    arrival_window = Window.partitionBy(*members.columns).orderBy("arrival_year")
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    agg_funcs = {
        "first_outcome_date": F.min,
        "next_outcome_date": F.min,
        "baseline_screen_n": F.sum,
        "first_dose_date": F.min,
    }
    # A member's first summary also generates the rows for earlier cut dates, where its values are nulled out.
    valid_from_year = F.when(
        F.row_number().over(arrival_window) > 1, F.col("arrival_year")
    )
    included_members = members.filter(F.year("index_date") < years.stop)
    return (
        with_history(
            included_members,
            events.filter(F.col("arrival_year") < years.stop),
            by=["arrival_year"],
        )
        .select(
            *members.columns,
            "arrival_year",
            *(
                agg_func(name).over(cumulative_window).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
            F.greatest(F.year("index_date"), F.lit(years.start), valid_from_year).alias(
                "first_cut"
            ),
            (F.lead("arrival_year", default=years.stop).over(arrival_window) - 1).alias(
                "last_cut"
            ),
        )
        .selectExpr(
            "*",
            "explode(if(first_cut <= last_cut, sequence(first_cut, last_cut), NULL)) AS cut_year",
        )
        .selectExpr(
            *members.columns,
            "make_date(cut_year, 12, 31) AS cut_date",
            *(
                f"if(arrival_year <= cut_year, {name}, NULL) AS {name}"
                for name in agg_funcs
            ),
        )
        .fillna({"baseline_screen_n": 0})
    )
