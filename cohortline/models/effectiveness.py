"""Vaccine effectiveness, 100 * (1 - hazard ratio), overall and by subgroup, exposure level and period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import REGIONS
from cohortline.functions.bands import ADULT_AGE_BANDS, age_band
from cohortline.functions.measures import DAYS_PER_YEAR
from cohortline.functions.reshape import (
    prepend_labels,
    create_small_dataframe,
    union_by_name,
)
from cohortline.models.cox import CoxFit, fit_cox
from cohortline.models.glm import POISSON, fit_glm
from cohortline.models.terms import (
    CONFOUNDERS,
    HAS_KNOWN_REGION,
    build_coefficient_table,
    hazard_ratio_columns,
    two_sided_p,
)
from cohortline.models.two_groups import COUNT_COLUMNS, fit_crude, fit_per_group
from cohortline.operators.outcomes import with_time_to_event
from cohortline.operators.person_time import (
    UNEXPOSED_DAYS,
    split_at_days,
    split_at_onset,
    time_total_aggregates,
)
from cohortline.session import run_concurrently
from cohortline.sources.scratch import materialize

CRUDE = "crude"
ADJUSTED = "adjusted (age, region, screening)"
ADJUSTED_TERMS = {"exposed": "exposed", **CONFOUNDERS}

_ESTIMATE_SCHEMA = "n_events long, beta double, std_error double"


def fit_adjusted(intervals: DataFrame) -> CoxFit:
    """Fit the primary model (exposure plus confounders) on members with a known region."""
    model_input = intervals.filter(HAS_KNOWN_REGION).withColumn(
        "model", F.lit(ADJUSTED)
    )
    return fit_cox(model_input, ADJUSTED_TERMS, [ADJUSTED])[ADJUSTED]


def fit_crude_and_adjusted(
    intervals: DataFrame, scenarios: Sequence[str]
) -> dict[tuple[str, str], CoxFit]:
    """Fit the crude and adjusted models per `scenario`, keyed by (scenario, model). Each model scans `intervals`."""
    model_input = intervals.withColumnRenamed("scenario", "model")
    fits = run_concurrently(
        intervals.sparkSession,
        lambda: fit_crude(model_input, scenarios),
        lambda: fit_cox(
            model_input.filter(HAS_KNOWN_REGION), ADJUSTED_TERMS, scenarios
        ),
    )
    return {
        (scenario, model): model_fits[scenario]
        for scenario in scenarios
        for model, model_fits in zip((CRUDE, ADJUSTED), fits)
    }


def fit_with_proxy_covariates(intervals: DataFrame, proxies: DataFrame) -> DataFrame:
    """Refit the primary model with the columns of `proxies` (one row per member) as linear terms; return all estimates."""
    spark = intervals.sparkSession
    model = "with proxies"
    terms = ADJUSTED_TERMS | {
        name: name for name in proxies.columns if name != "member_id"
    }
    model_input = prepend_labels(
        intervals.filter(HAS_KNOWN_REGION).join(proxies, "member_id"), model=model
    )
    full, primary = run_concurrently(
        spark,
        lambda: fit_cox(model_input, terms, [model])[model],
        lambda: fit_adjusted(intervals),
    )
    primary_betas = {
        term: primary.fit.estimate(term)["beta"] for term in ADJUSTED_TERMS
    }
    rows = (
        {
            "term": t,
            "n_events": full.n_events,
            "without": primary_betas.get(t),
            **full.fit.estimate(t),
        }
        for t in terms
    )
    return (
        create_small_dataframe(
            spark, rows, f"term string, without double, {_ESTIMATE_SCHEMA}"
        )
        .withColumns(hazard_ratio_columns())
        .selectExpr(
            "term",
            "n_events",
            "hr",
            "hr_lci",
            "hr_uci",
            "exp(without) AS hr_without_proxies",
            "if(term = 'exposed', ve_pct, NULL) AS ve_pct",
        )
    )


def estimate_by_data_cut(cohorts: DataFrame, years: range) -> DataFrame:
    """Return cohort size, events, person-days and the primary estimate for each year-end data cut.

    `cohorts` has one row per member and `cut_date`. All cuts are processed in the same passes over the data.
    A cut has no estimate unless both exposure groups have events.
    """
    date_columns = (
        "index_date",
        "followup_end",
        "next_outcome_date",
        "exposure_onset_date",
    )
    cohorts = cohorts.selectExpr(
        "string(cut_date) AS model",
        *date_columns,
        "age_at_index",
        "region",
        "baseline_screen_n",
    )
    cohorts = materialize(cohorts, "data-cuts")
    intervals = split_at_onset(with_time_to_event(cohorts))
    total_columns = [
        f"{measure}_{group}"
        for measure in ("events", "days")
        for group in ("exposed", "unexposed")
    ]
    cuts = {
        f"{year}-12-31": dict.fromkeys(["n_cohort", *total_columns], 0)
        for year in years
    }
    for cut, n_members in cohorts.groupBy("model").count().collect():
        cuts[cut]["n_cohort"] = n_members
    for cut, exposed, events, days in (
        intervals.groupBy("model", "exposed").agg(*time_total_aggregates()).collect()
    ):
        group = "exposed" if exposed else "unexposed"
        cuts[cut] |= {f"events_{group}": events, f"days_{group}": days}
    if estimable := [
        cut
        for cut, counts in cuts.items()
        if counts["events_exposed"] and counts["events_unexposed"]
    ]:
        n_intervals = sum(cuts[cut]["n_cohort"] for cut in estimable)
        for cut, cox in fit_cox(
            intervals.filter(HAS_KNOWN_REGION), ADJUSTED_TERMS, estimable, n_intervals
        ).items():
            cuts[cut] |= cox.fit.estimate("exposed")
    rows = (
        {"cut_date": date.fromisoformat(cut), **metrics}
        for cut, metrics in cuts.items()
    )
    schema = f"cut_date date, n_cohort long, {' long, '.join(total_columns)} long, beta double, std_error double"
    table = create_small_dataframe(cohorts.sparkSession, rows, schema).withColumns(
        hazard_ratio_columns()
    )
    return table.select(
        "cut_date", "n_cohort", *total_columns, "hr", "hr_lci", "hr_uci", "ve_pct"
    )


def build_estimate_table(
    spark: SparkSession, fits: Mapping[tuple[str, str], CoxFit]
) -> DataFrame:
    """Return events, exposed days, hazard ratio, effectiveness, confidence limits and p-value per scenario and model."""
    rows = (
        {
            "scenario": scenario,
            "model": model,
            "n_events": cox.n_events,
            "exposed_days": int(cox.days_by_term["exposed"]),
            "p_value": two_sided_p(**cox.fit.estimate("exposed")),
            **cox.fit.estimate("exposed"),
        }
        for (scenario, model), cox in fits.items()
    )
    schema = f"scenario string, model string, exposed_days long, p_value double, {_ESTIMATE_SCHEMA}"
    return create_small_dataframe(spark, rows, schema).withColumns(
        hazard_ratio_columns()
    )


def compare_with_target(
    spark: SparkSession, cox: CoxFit, target_hr: float
) -> DataFrame:
    """Return a single row comparing the estimate with a prespecified hazard ratio."""
    row = {
        "target_hr": target_hr,
        "n_events": cox.n_events,
        **cox.fit.estimate("exposed"),
    }
    return (
        create_small_dataframe(spark, [row], f"target_hr double, {_ESTIMATE_SCHEMA}")
        .withColumns(hazard_ratio_columns())
        .selectExpr(
            "target_hr",
            "n_events",
            "hr",
            "hr_lci",
            "hr_uci",
            "(beta - ln(target_hr)) / std_error AS z_score",
            "target_hr BETWEEN hr_lci AND hr_uci AS recovered",
        )
    )


def estimate_by_exposure_level(
    intervals: DataFrame, scenarios: Sequence[str], column: str, levels: Sequence[str]
) -> DataFrame:
    """Estimate the adjusted hazard ratio of each exposure level versus unexposed time, per scenario.

    `column` holds an exposed interval's level, such as its product. Exposed time outside `levels` is
    excluded, as are levels without events, which would have no finite estimate.
    """
    model_input = materialize(
        intervals.filter(HAS_KNOWN_REGION)
        .filter((F.col("exposed") == 0) | F.col(column).isin(*levels))
        .selectExpr(
            "scenario AS model",
            f"if(exposed = 1, {column}, NULL) AS level",
            "start_day",
            "stop_day",
            "event",
            *(f"{expr} AS {term}" for term, expr in CONFOUNDERS.items()),
        ),
        "exposure-levels",
    )
    levels_with_events = (
        model_input.filter("event = 1 AND level IS NOT NULL")
        .select("model", "level")
        .distinct()
        .collect()
    )
    level_filter = F.col("level").isNull() | F.concat_ws("/", "model", "level").isin(
        ["/".join(row) for row in levels_with_events]
    )
    terms = {level: f"int(level <=> '{level}')" for level in levels} | {
        term: term for term in CONFOUNDERS
    }
    rows = (
        {
            "scenario": scenario,
            column: level,
            "n_events": int(cox.events_by_term[level]),
            **cox.fit.estimate(level),
        }
        for scenario, cox in fit_cox(
            model_input.filter(level_filter), terms, scenarios
        ).items()
        for level in levels
    )
    table = create_small_dataframe(
        intervals.sparkSession,
        rows,
        f"scenario string, {column} string, {_ESTIMATE_SCHEMA}",
    )
    return table.withColumns(hazard_ratio_columns())


def _fill_missing_groups(groups: DataFrame, fits: DataFrame) -> DataFrame:
    """Return the fits with hazard ratio columns, adding a zero-count row for each group without intervals."""
    return (
        union_by_name([fits, groups])
        .groupBy(*groups.columns)
        .agg(
            *(F.expr(f"coalesce(max({name}), 0) AS {name}") for name in COUNT_COLUMNS),
            *(F.expr(f"max({name}) AS {name}") for name in ("beta", "std_error")),
        )
        .withColumns(hazard_ratio_columns())
    )


def estimate_by_subgroup(analysis_set: DataFrame) -> DataFrame:
    """Fit the crude model for each region, each age band and new users (members unexposed at entry)."""
    band = age_band(F.col("age_at_index"))
    subgroups = {
        **{f"region_{region.lower()}": f"region = '{region}'" for region in REGIONS},
        **{f"age_{name}": f"age_band = '{name}'" for name in ADULT_AGE_BANDS},
        "new_users": f"{UNEXPOSED_DAYS} > 0",
    }
    membership_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in subgroups.items()
    )
    members = (
        analysis_set.withColumn("age_band", band)
        .selectExpr("*", f"explode(array({membership_exprs})) AS subgroup")
        .filter("subgroup IS NOT NULL")
    )
    all_subgroups = create_small_dataframe(
        analysis_set.sparkSession,
        ({"subgroup": name} for name in subgroups),
        "subgroup string",
    )
    return _fill_missing_groups(
        all_subgroups, fit_per_group(split_at_onset(members), ["subgroup"])
    )


def estimate_by_followup_period(
    intervals: DataFrame, first_days: Sequence[int]
) -> DataFrame:
    """Fit the crude model for each follow-up period. Under proportional hazards the hazard ratios agree."""
    periods = create_small_dataframe(
        intervals.sparkSession,
        ({"first_day": day} for day in first_days),
        "first_day int",
    )
    return _fill_missing_groups(
        periods, fit_per_group(split_at_days(intervals, first_days), ["first_day"])
    )


def fit_poisson_rate_model(incidence: DataFrame, base_year: int) -> DataFrame:
    """Fit a Poisson model to the output of `compute_incidence_by_year_and_age` and return one row per term.

    The intercept's `rate_ratio` is the rate per 1,000 person-years of the youngest unexposed adults in
    `base_year`. Older age bands without events are excluded from the fit and have no estimate.
    """
    reference_band, *older_bands = ADULT_AGE_BANDS
    terms = {
        "intercept": "1",
        "exposed": "exposed",
        **{f"age_{band}": f"int(age_band = '{band}')" for band in older_bands},
        "year": f"calendar_year - {base_year}",
    }
    model_input = incidence.selectExpr(
        "*", "sum(events) OVER (PARTITION BY age_band) AS band_events"
    ).filter(f"band_events > 0 OR age_band = '{reference_band}'")
    fit = fit_glm(
        model_input,
        POISSON,
        terms,
        outcome="events",
        size=f"person_days / {1000 * DAYS_PER_YEAR}D",
    )
    return build_coefficient_table(incidence.sparkSession, fit).selectExpr(
        "term", "beta", "std_error", "exp(beta) AS rate_ratio"
    )
