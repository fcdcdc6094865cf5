"""Vaccine effectiveness (VE) models, model diagnostics and sensitivity analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.functions.codes import translate
from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.models import bias, effectiveness, propensity, stored_cox
from cohortline.models.bootstrap import bootstrap_crude_hr
from cohortline.models.diagnostics import diagnose
from cohortline.models.fine_gray import (
    FineGrayFit,
    fit_fine_gray,
    compute_standardised_incidence,
)
from cohortline.models.influence import compute_influence
from cohortline.models.miscoding import (
    DEFAULT_BATCH_RULE,
    BatchDetectionRule,
    find_miscoded_batches,
    repair_registry,
)
from cohortline.models.multistate import exposure_stays
from cohortline.models.rival_events import fit_competing_event_hazards
from cohortline.models.terms import (
    HAS_KNOWN_REGION,
    build_coefficient_table,
    hazard_ratio_columns,
)
from cohortline.operators.covariates import (
    summarise_baseline_history,
    compute_standardized_differences,
)
from cohortline.operators.exposure_errors import compute_misclassification_rates
from cohortline.operators.outcomes import ANALYSIS_COLUMNS
from cohortline.operators.person_time import (
    INTERVAL_COLUMNS,
    compute_incidence_by_year_and_age,
    split_at_doses,
    split_at_onset,
)
from cohortline.operators.reconciliation import with_availability_check
from cohortline.operators.scenarios import SCENARIOS
from cohortline.operators.survival import EXITS_BY_DEATH
from cohortline.plans.study import Study
from cohortline.session import run_concurrently
from cohortline.sources.scratch import materialize
from cohortline.sources.store import StudyStore

FIVE_YEARS_IN_DAYS = 1826

_HR_COLUMNS = ("hr", "hr_lci", "hr_uci")
_ENDS_IN_DEATH = f"stop_day = time_days AND {EXITS_BY_DEATH}"


def cox_adjusted_model(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and save the adjusted Cox model and return all its coefficients."""
    store = StudyStore(spark, study_dir)
    stored_cox.store_model(
        store,
        effectiveness.fit_adjusted(Study.over(spark, data_dir, config).intervals()),
    )
    return store.read(stored_cox.COEFFICIENTS).select(
        "term", "beta", "std_error", "hr", "log_likelihood", "n_events"
    )


def cox_risk_scores(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    horizon_days: int = FIVE_YEARS_IN_DAYS,
) -> DataFrame:
    """Fit and save the adjusted Cox model, then predict each member's risk with and without vaccination."""
    store = StudyStore(spark, study_dir)
    members = materialize(
        Study.over(spark, data_dir, config).analysis_set(), "analysis-set"
    )
    stored_cox.store_model(store, effectiveness.fit_adjusted(split_at_onset(members)))
    return stored_cox.predict_risks(store, members, horizon_days)


def cox_model_diagnostics(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Test the adjusted model for proportional hazards, per term and globally, and write the Schoenfeld residuals."""
    intervals = Study.over(spark, data_dir, config).intervals().filter(HAS_KNOWN_REGION)
    diagnostics = diagnose(intervals, effectiveness.ADJUSTED_TERMS)
    StudyStore(spark, study_dir).write_summaries(
        schoenfeld_residuals=diagnostics.residual_table(spark)
    )
    return diagnostics.drift_tests(spark)


def competing_risk_regression(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate Fine-Gray subdistribution hazard ratios for the adjusted terms, with death as a competing event."""
    model = _fit_with_competing_deaths(
        Study.over(spark, data_dir, config).followed_members().filter(HAS_KNOWN_REGION)
    )
    return (
        build_coefficient_table(spark, model.fit)
        .withColumns(hazard_ratio_columns())
        .selectExpr(
            "term",
            *(f"{name} AS s{name}" for name in _HR_COLUMNS),
            f"{model.n_events}L AS n_outcomes",
            f"{model.n_competing}L AS n_deaths",
        )
    )


def competing_risk_profile(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate cause-specific and subdistribution hazard ratios for the outcome and death, with proportionality tests."""
    state_intervals = exposure_stays(
        split_at_onset(_materialize_analysis_set(spark, data_dir, config))
    )
    return fit_competing_event_hazards(state_intervals, effectiveness.ADJUSTED_TERMS)


def adjusted_cumulative_incidence(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    horizons: Sequence[int] = (365, 1096, FIVE_YEARS_IN_DAYS, 3652),
) -> DataFrame:
    """Estimate standardised cumulative incidence with no or all members vaccinated at entry, with death as a competing event."""
    members = _materialize_analysis_set(spark, data_dir, config)
    return compute_standardised_incidence(
        members,
        _fit_with_competing_deaths(members),
        effectiveness.ADJUSTED_TERMS,
        horizons,
    )


def robust_hazard_ratios(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit the adjusted Cox and Fine-Gray models; return sandwich confidence intervals and model-based standard errors."""
    intervals = split_at_onset(_materialize_analysis_set(spark, data_dir, config))

    def fit_robust_model(model_name: str, competing_condition: str) -> DataFrame:
        influence = compute_influence(
            intervals, effectiveness.ADJUSTED_TERMS, competing_condition
        )
        model_std_errors = build_coefficient_table(spark, influence.fit).selectExpr(
            "term", "std_error AS model_std_error"
        )
        robust_estimates = build_coefficient_table(
            spark, influence.robust_fit()
        ).withColumns(hazard_ratio_columns())
        return prepend_labels(
            robust_estimates.join(model_std_errors, "term"), model=model_name
        )

    estimates = run_concurrently(
        spark,
        lambda: fit_robust_model("cox", "false"),
        lambda: fit_robust_model("fine_gray", _ENDS_IN_DEATH),
    )
    return union_by_name(estimates).selectExpr(
        "model",
        "term",
        *_HR_COLUMNS,
        "std_error AS robust_std_error",
        "model_std_error",
    )


def member_influence(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each member's observed and expected outcomes and their influence on the adjusted log hazard ratio."""
    intervals = split_at_onset(_materialize_analysis_set(spark, data_dir, config))
    return compute_influence(intervals, effectiveness.ADJUSTED_TERMS).on_term("exposed")


def _materialize_analysis_set(
    spark: SparkSession, data_dir: str, config: StudyConfig
) -> DataFrame:
    members = (
        Study.over(spark, data_dir, config).followed_members().filter(HAS_KNOWN_REGION)
    )
    return materialize(members.select(*ANALYSIS_COLUMNS, "death_date"), "analysis-set")


def _fit_with_competing_deaths(members: DataFrame) -> FineGrayFit:
    return fit_fine_gray(
        split_at_onset(members), effectiveness.ADJUSTED_TERMS, _ENDS_IN_DEATH
    )


def ve_recovery_check(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    target_hr: float = 0.45,
) -> DataFrame:
    """Check whether the adjusted estimate's confidence interval contains the prespecified `target_hr`."""
    fit = effectiveness.fit_adjusted(Study.over(spark, data_dir, config).intervals())
    return effectiveness.compare_with_target(spark, fit, target_hr)


def ve_comorbidity_adjusted(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the adjusted model with and without baseline diagnosis and drug counts as comorbidity proxies."""
    study = Study.over(spark, data_dir, config)
    members = materialize(
        study.followed_members().select(*ANALYSIS_COLUMNS, "baseline_start"),
        "analysis-set",
    )
    history_tables = (
        study.sources[name]
        for name in ("medical_claims", "pharmacy_claims", "enrollment")
    )
    proxies = summarise_baseline_history(members, *history_tables, config).select(
        "member_id", "n_diagnoses", "n_drugs"
    )
    return effectiveness.fit_with_proxy_covariates(split_at_onset(members), proxies)


def study_data_cuts(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check estimate stability using the rows received by each year end, up to the year after the study ends."""
    years = range(config.study_start.year, config.study_end.year + 2)
    return effectiveness.estimate_by_data_cut(
        Study.over(spark, data_dir, config).cohorts_at_year_ends(years), years
    )


def ve_excluding_flagged(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate crude and adjusted effectiveness with and without the flagged registry records."""
    study = Study.over(spark, data_dir, config).narrowed()
    scenarios = ["as_recorded", "exclude_flagged"]
    intervals = study.scenario_intervals(study.reconciled_registry(), scenarios)
    intervals = materialize(
        intervals.select("scenario", *INTERVAL_COLUMNS).drop("member_id"), "intervals"
    )
    estimates = effectiveness.build_estimate_table(
        spark, effectiveness.fit_crude_and_adjusted(intervals, scenarios)
    )
    return estimates.select(
        "scenario", "model", "n_events", "exposed_days", *_HR_COLUMNS, "ve_pct"
    )


def ve_by_product(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate adjusted effectiveness per product, with flagged registry rows as recorded, excluded and reclassified."""
    study = Study.over(spark, data_dir, config).narrowed()
    return _estimate_by_product(study, study.reclassified_registry())


def ve_after_batch_repair(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    rule: BatchDetectionRule = DEFAULT_BATCH_RULE,
) -> DataFrame:
    """Estimate effectiveness per product after dropping or repairing only the miscoded batches, including rows with no claim."""
    study = Study.over(spark, data_dir, config).narrowed()
    linked = materialize(study.linked_registry(), "linked-registry")
    repaired = repair_registry(
        linked, materialize(find_miscoded_batches(linked, rule), "miscoded-batches")
    )
    return _estimate_by_product(
        study,
        with_availability_check(repaired, study.sources.lookup("product_availability")),
    )


def _estimate_by_product(study: Study, checked_registry: DataFrame) -> DataFrame:
    scenarios = list(SCENARIOS)
    products = [product.name for product in study.config.products]
    intervals = study.scenario_intervals(checked_registry, scenarios)
    estimates = effectiveness.estimate_by_exposure_level(
        intervals, scenarios, "product", products
    )
    return estimates.select("scenario", "product", "n_events", *_HR_COLUMNS, "ve_pct")


def ve_by_dose_count(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate adjusted effectiveness after one, two, and three or more doses, treating dose count as time-varying."""
    study = Study.over(spark, data_dir, config).narrowed()
    scenario = "as_recorded"
    levels = ["one", "two", "three_plus"]
    intervals = split_at_doses(
        study.analysis_set(), study.evidence(), config.onset_lag_days, len(levels)
    )
    labelled = intervals.withColumn(
        "doses", translate("doses", dict(enumerate(levels, start=1)))
    )
    estimates = effectiveness.estimate_by_exposure_level(
        prepend_labels(labelled, scenario=scenario), [scenario], "doses", levels
    )
    return estimates.select("doses", "n_events", *_HR_COLUMNS, "ve_pct")


def ve_by_subgroup(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate crude effectiveness by region, by age band and among new users."""
    estimates = effectiveness.estimate_by_subgroup(
        Study.over(spark, data_dir, config).analysis_set()
    )
    return estimates.select(
        "subgroup",
        "n_members",
        "events_exposed",
        "events_unexposed",
        *_HR_COLUMNS,
        "ve_pct",
    )


def ve_by_followup_period(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    first_days: Sequence[int] = (1, 366, 1097, 1827),
) -> DataFrame:
    """Estimate the crude hazard ratio per follow-up period to check that it is constant over time."""
    estimates = effectiveness.estimate_by_followup_period(
        Study.over(spark, data_dir, config).intervals(), first_days
    )
    return estimates.select(
        "first_day", "person_days", "events_exposed", "events_unexposed", *_HR_COLUMNS
    )


def ve_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    n_replicates: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Bootstrap a confidence interval for the crude hazard ratio, independent of the model-based variance."""
    return bootstrap_crude_hr(
        Study.over(spark, data_dir, config).analysis_set(), n_replicates, seed
    )


def adjusted_rate_model(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    base_year: int = 2015,
) -> DataFrame:
    """Fit a Poisson model and return rate ratios for exposure, attained age and calendar year."""
    strata = compute_incidence_by_year_and_age(
        Study.over(spark, data_dir, config).intervals()
    )
    return effectiveness.fit_poisson_rate_model(strata, base_year)


def propensity_scores(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each member's propensity score for vaccination by entry and their weight; write the model coefficients."""
    weighted, fit = propensity.compute_propensity_weights(
        Study.over(spark, data_dir, config).analysis_set()
    )
    StudyStore(spark, study_dir).write_summaries(
        propensity_coefficients=build_coefficient_table(spark, fit)
    )
    return weighted.select("member_id", "treated", "propensity", "weight")


def weighted_covariate_balance(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute standardised differences to check covariate balance after propensity weighting."""
    weighted, _ = propensity.compute_propensity_weights(
        Study.over(spark, data_dir, config).analysis_set()
    )
    return compute_standardized_differences(weighted, "weight")


def ve_propensity_weighted(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate propensity-weighted effectiveness as a cross-check of the adjusted model."""
    weighted, _ = propensity.compute_propensity_weights(
        Study.over(spark, data_dir, config).analysis_set()
    )
    return propensity.estimate_weighted_effectiveness(weighted).select(
        "n_members", "n_events", "effective_n", *_HR_COLUMNS, "ve_pct"
    )


def exposure_error_rates(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate product misclassification in the analysis set and the number of vaccinated members missed by all sources."""
    study = Study.over(spark, data_dir, config).narrowed()
    return compute_misclassification_rates(
        study.analysis_set(), study.evidence(), config.products
    )


def misclassification_bias_analysis(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    n_simulations: int = 2000,
    seed: int = 1,
) -> DataFrame:
    """Estimate effectiveness per product, corrected for the measured rates of miscoded and unrecorded doses."""
    study = Study.over(spark, data_dir, config).narrowed()
    scenarios = ["as_recorded"]
    registry = materialize(study.reclassified_registry(), "reclassified-registry")
    intervals = materialize(
        study.scenario_intervals(registry, scenarios).filter(HAS_KNOWN_REGION),
        "intervals",
    )
    estimates = effectiveness.estimate_by_exposure_level(
        intervals, scenarios, "product", [p.name for p in config.products]
    )
    error_counts = bias.count_misclassification(
        intervals, registry, study.checked_evidence(registry)
    )
    return bias.compute_corrected_estimates(
        estimates, error_counts, n_simulations, seed
    )
