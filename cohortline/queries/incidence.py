"""Person-time, incidence rate and cumulative incidence queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.models import multistate
from cohortline.models.case_series import fit_case_series
from cohortline.models.conditional_poisson import period_rate_ratios
from cohortline.operators import person_time, safety, survival
from cohortline.operators.outcomes import summarise_outcomes
from cohortline.operators.risk_periods import DOSE_PERIODS, aggregate_time_by_period
from cohortline.operators.scenarios import SCENARIOS, aggregate_time_by_product
from cohortline.plans.study import Study

THREE_YEARS_IN_DAYS = 1096


def outcome_summary(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarise members, outcomes and person-years for the ever- and never-vaccinated groups."""
    return summarise_outcomes(Study.over(spark, data_dir, config).analysis_set())


def person_time_intervals(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split each member's follow-up into unexposed and exposed intervals for survival modelling."""
    return (
        Study.over(spark, data_dir, config)
        .intervals()
        .select(*person_time.INTERVAL_COLUMNS)
    )


def incidence_rates(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute incidence rates per 1,000 person-years for exposed and unexposed time."""
    return person_time.compute_incidence_by_exposure(
        Study.over(spark, data_dir, config).intervals()
    )


def incidence_by_age_and_year(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute person-time, outcomes and rates by calendar year, attained age band and exposure."""
    return person_time.compute_incidence_by_year_and_age(
        Study.over(spark, data_dir, config).intervals()
    )


def onset_lag_sweep(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    lags: Sequence[int] = (0, 14, 28, 180, 365),
) -> DataFrame:
    """Assess the rate ratio's sensitivity to the assumed lag between first dose and onset of protection."""
    return person_time.sweep_onset_lags(
        Study.over(spark, data_dir, config).followed_members(), lags
    )


def km_cumulative_incidence(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate Kaplan-Meier curves for the ever- and never-vaccinated groups. Descriptive only due to immortal time bias."""
    return survival.kaplan_meier(Study.over(spark, data_dir, config).analysis_set())


def km_yearly_risks(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the Kaplan-Meier risk table: number at risk, risk and confidence interval after each year."""
    return survival.estimate_yearly_risks(
        Study.over(spark, data_dir, config).analysis_set()
    )


def competing_risk_incidence(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the cumulative incidence of the outcome and of death, treating them as competing events."""
    return survival.estimate_competing_risks(
        Study.over(spark, data_dir, config).followed_members()
    )


def multistate_curves(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate state occupancy probabilities (unexposed, exposed, diagnosed, dead) over follow-up, without immortal time bias."""
    return multistate.estimate_state_occupancy(
        multistate.exposure_stays(Study.over(spark, data_dir, config).intervals())
    )


def multistate_mean_days(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    horizon_days: int = THREE_YEARS_IN_DAYS,
) -> DataFrame:
    """Estimate mean days in each state (unexposed, exposed, diagnosed, dead) up to `horizon_days`, by region."""
    state_intervals = multistate.exposure_stays(
        Study.over(spark, data_dir, config).intervals()
    )
    return multistate.estimate_mean_days_in_states(
        state_intervals, horizon_days, by=["region"]
    )


def multistate_predictions(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    from_days: Sequence[int] = (0, 365, 730),
    horizons: Sequence[int] = (365, THREE_YEARS_IN_DAYS, 1826),
) -> DataFrame:
    """Estimate transition probabilities with 95% confidence intervals for members unexposed or exposed at each of `from_days`."""
    state_intervals = multistate.exposure_stays(
        Study.over(spark, data_dir, config).intervals()
    )
    return multistate.estimate_transition_probabilities(
        state_intervals, from_days, horizons
    )


def landmark_incidence(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    landmarks: Sequence[int] = (180, 365, 730),
) -> DataFrame:
    """Compute outcome counts and three-year risk after each landmark, by exposure status at the landmark."""
    risks = survival.estimate_landmark_risks(
        Study.over(spark, data_dir, config).analysis_set(),
        landmarks,
        THREE_YEARS_IN_DAYS,
    )
    return risks.withColumnRenamed("risk_pct", "risk_3y_pct")


def product_person_time(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate person-time by product, with flagged registry rows as recorded, excluded and reclassified."""
    study = Study.over(spark, data_dir, config).narrowed()
    return aggregate_time_by_product(
        study.scenario_intervals(study.reclassified_registry(), list(SCENARIOS))
    )


def acute_risk_window_rates(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    event_codes: Sequence[str] = ("R68.7",),
    windows: Sequence[int] = (14, 28),
) -> DataFrame:
    """Compare acute event rates inside and outside the risk window after a fill, for each drug."""
    study = Study.over(spark, data_dir, config)
    claims = study.sources["medical_claims"]
    fills = study.sources["pharmacy_claims"]
    return safety.compute_risk_window_rates(
        study.cohort(), claims, fills, event_codes, windows
    )


def self_controlled_case_series(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    event_codes: Sequence[str] = ("R68.7",),
    windows: Sequence[int] = (14, 28),
) -> DataFrame:
    """Estimate each drug's rate ratio for an acute event after a fill, using a self-controlled case series."""
    study = Study.over(spark, data_dir, config)
    claims = study.sources["medical_claims"]
    fills = study.sources["pharmacy_claims"]
    cases = safety.compute_case_person_time(
        study.cohort(), claims, fills, event_codes, windows
    )
    return fit_case_series(cases, by=["ndc", "window_days"])


def dose_period_time(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    event_codes: Sequence[str] = ("R68.7",),
    periods: Mapping[str, tuple[int, int]] = DOSE_PERIODS,
) -> DataFrame:
    """Aggregate person-days and acute events for each member with an event, by dose risk period and quarter."""
    study = Study.over(spark, data_dir, config)
    events = safety.materialize_observed_events(
        study.cohort(), study.sources["medical_claims"], event_codes
    )
    return aggregate_time_by_period(events, study.evidence(), periods)


def vaccine_safety_profile(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    event_codes: Sequence[str] = ("R68.7",),
    periods: Mapping[str, tuple[int, int]] = DOSE_PERIODS,
) -> DataFrame:
    """Estimate within-member acute event rate ratios before, on and after the dose date, adjusted for season and age."""
    return period_rate_ratios(
        dose_period_time(spark, data_dir, config, event_codes, periods), list(periods)
    )


def outcome_wide_rates(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute exposed and unexposed rates for every diagnosis, to screen for safety signals and confounding."""
    study = Study.over(spark, data_dir, config)
    return safety.compute_rates_by_diagnosis(
        study.followup(), study.sources["medical_claims"]
    )
