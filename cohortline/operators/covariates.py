"""Baseline covariates and their balance between the exposure groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.config import REGIONS, Product, StudyConfig
from cohortline.functions.codes import is_vaccine
from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.operators.enrollment import filter_valid_spans
from cohortline.operators.skew import salted_join

VACCINATED_AT_ENTRY = "exposure_onset_date <=> index_date"


def region_indicators(regions: Iterable[str] = REGIONS) -> dict[str, str]:
    """Return one-hot SQL expressions keyed like `region_south`. A null or unlisted region is 0 in all of them."""
    return {
        f"region_{region.lower()}": f"int(region <=> '{region}')" for region in regions
    }


def summarise_baseline_history(
    cohort: DataFrame,
    claims: DataFrame,
    fills: DataFrame,
    enrollment: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Summarise each member's utilisation from `baseline_start` through `index_date`, and their plan at index.

    `days_since_screen` has an unbounded lookback. If plans overlap, the most recently started one is used,
    with ties broken alphabetically. `cohort` is read several times, so materialize it first.
    """
    baselines = cohort.select("member_id", "baseline_start", "index_date")

    def aggregate_by_member(
        df: DataFrame, condition: str, *agg_exprs: str
    ) -> DataFrame:
        matched = salted_join(df, baselines, ["member_id"], matching=F.expr(condition))
        return matched.groupBy("member_id").agg(*map(F.expr, agg_exprs))

    in_baseline = "claim_date >= baseline_start"
    is_screening = (
        F.col("proc_code").isin(*config.screening_codes).alias("is_screening")
    )
    claim_stats = aggregate_by_member(
        claims.select("member_id", "claim_date", "dx_code", is_screening),
        f"claim_date <= index_date AND ({in_baseline} OR is_screening)",
        f"count(DISTINCT claim_date) FILTER (WHERE {in_baseline}) AS n_visit_days",
        f"count(DISTINCT dx_code) FILTER (WHERE {in_baseline}) AS n_diagnoses",
        f"count(DISTINCT claim_date) FILTER (WHERE {in_baseline} AND is_screening) AS n_screen_days",
        "min(if(is_screening, datediff(index_date, claim_date), NULL)) AS days_since_screen",
    )
    drug_counts = aggregate_by_member(
        fills.filter("days_supply > 0").select("member_id", "fill_date", "ndc"),
        "fill_date BETWEEN baseline_start AND index_date",
        "count(DISTINCT ndc) AS n_drugs",
    )
    plans = aggregate_by_member(
        filter_valid_spans(enrollment)
        .filter("plan_type IS NOT NULL")
        .drop("enroll_id"),
        "index_date BETWEEN enroll_start AND enroll_end",
        "min(struct(datediff(index_date, enroll_start), plan_type)).plan_type AS plan_type",
    )
    count_cols = ("n_visit_days", "n_diagnoses", "n_screen_days", "n_drugs")
    return (
        baselines.join(claim_stats, "member_id", "left")
        .join(drug_counts, "member_id", "left")
        .join(plans, "member_id", "left")
        .selectExpr(
            "member_id",
            *(f"coalesce({c}, 0) AS {c}" for c in count_cols),
            "days_since_screen",
            "plan_type",
        )
    )


def screen_confounder_codes(
    members: DataFrame, claims: DataFrame, fills: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Estimate the confounding bias from not adjusting for each code recorded during baseline.

    Members vaccinated by cohort entry count as exposed. Vaccination records themselves are excluded.
    `risk_ratio` compares the outcome risk of members with and without the code. `bias_factor` is the multiplicative
    bias in the exposure's risk ratio if the code is ignored (Bross, 1966). Materialize `members` first.
    """
    baselines = members.selectExpr(
        "member_id",
        "baseline_start",
        "index_date",
        f"{VACCINATED_AT_ENTRY} AS exposed",
        "event = 1 AS has_event",
    )
    count_exprs = (
        "count(*) AS n_members",
        "count_if(exposed) AS n_exposed",
        "count_if(has_event) AS n_events",
    )
    total_members, total_exposed, total_events = baselines.selectExpr(
        *count_exprs
    ).first()

    def exclude_vaccines(df: DataFrame, code_col: str) -> DataFrame:
        return df.filter(~is_vaccine(code_col, products).eqNullSafe(True))

    record_dfs = [
        exclude_vaccines(claims, "proc_code").selectExpr(
            "member_id", "claim_date AS day", "dx_code", "proc_code"
        ),
        exclude_vaccines(fills, "ndc").selectExpr(
            "member_id", "fill_date AS day", "ndc"
        ),
    ]
    unpivot_expr = "stack(3, 'dx_code', dx_code, 'proc_code', proc_code, 'ndc', ndc) AS (code_type, code)"
    in_baseline = F.expr("day BETWEEN baseline_start AND index_date")
    risk_without_code = (
        f"try_divide({total_events} - n_events, {total_members} - n_members)"
    )
    bias_expr = "try_divide(1 + share_exposed * (risk_ratio - 1), 1 + share_unexposed * (risk_ratio - 1))"
    return (
        salted_join(
            union_by_name(record_dfs), baselines, ["member_id"], matching=in_baseline
        )
        .selectExpr("member_id", "exposed", "has_event", unpivot_expr)
        .filter("code IS NOT NULL")
        .distinct()
        .groupBy("code_type", "code")
        .agg(*map(F.expr, count_exprs))
        .selectExpr(
            "*",
            f"try_divide(n_exposed, {total_exposed}) AS share_exposed",
            f"try_divide(n_members - n_exposed, {total_members - total_exposed}) AS share_unexposed",
            f"try_divide(n_events / n_members, {risk_without_code}) AS risk_ratio",
        )
        .selectExpr("*", f"{bias_expr} AS bias_factor")
    )


def compute_standardized_differences(
    members: DataFrame, weight: str = "1"
) -> DataFrame:
    """Compare members vaccinated by cohort entry with all others, one row per measured confounder.

    `std_difference` is the difference in means divided by the square root of the average sample variance. It is
    null if either group has fewer than two members or both have zero variance. With a `weight` column, means and
    variances are weighted as in Austin and Stuart (Statistics in Medicine, 2015).
    """
    covariates = {
        "age_at_index": "age_at_index",
        "baseline_screen_n": "baseline_screen_n",
        **region_indicators(),
    }
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in covariates.items()
    )
    moments = (
        members.selectExpr(
            f"{VACCINATED_AT_ENTRY} AS exposed",
            f"double({weight}) AS w",
            f"stack({len(covariates)}, {stack_args}) AS (covariate, x)",
        )
        .groupBy("covariate", "exposed")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(w * x) / sum(w) AS mean"),
            F.expr("""CASE WHEN count(*) < 2 THEN NULL
                        WHEN min(x) = max(x) THEN 0
                        ELSE (sum(w) * sum(w * x * x) - pow(sum(w * x), 2)) / (pow(sum(w), 2) - sum(w * w))
                   END AS variance"""),
        )
    )
    names_df = create_small_dataframe(
        members.sparkSession,
        ({"covariate": name} for name in covariates),
        "covariate string",
    )
    return (
        union_by_name([moments, names_df])
        .groupBy("covariate")
        .agg(
            F.expr("sum(if(exposed, n, 0)) AS n_exposed"),
            F.expr("sum(if(NOT exposed, n, 0)) AS n_unexposed"),
            F.expr("max(if(exposed, mean, NULL)) AS mean_exposed"),
            F.expr("max(if(NOT exposed, mean, NULL)) AS mean_unexposed"),
            F.expr("if(count(variance) = 2, sqrt(avg(variance)), NULL) AS spread"),
        )
        .selectExpr(
            "* EXCEPT (spread)",
            "try_divide(mean_exposed - mean_unexposed, spread) AS std_difference",
        )
    )
