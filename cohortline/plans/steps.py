"""Pipeline steps of a study. Each step declares its dependencies and reads the stored outputs of upstream steps."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortline.errors import InvariantError
from cohortline.functions.reshape import (
    prepend_labels,
    create_small_dataframe,
    union_by_name,
)
from cohortline.models.effectiveness import (
    ADJUSTED,
    build_estimate_table,
    fit_crude_and_adjusted,
)
from cohortline.models.stored_cox import MODEL_TABLES, store_model
from cohortline.operators import exposure
from cohortline.operators.cohort import compute_attrition, select_cohort
from cohortline.operators.doses import count_doses_by_year
from cohortline.operators.history import extract_claim_events, with_history
from cohortline.operators.invariants import (
    check_study_invariants,
    require_no_violations,
)
from cohortline.operators.outcomes import (
    ANALYSIS_COLUMNS,
    summarise_outcomes,
    with_time_to_event,
)
from cohortline.operators.person_time import (
    compute_incidence_by_exposure,
    split_at_onset,
)
from cohortline.operators.reconciliation import select_flagged_records
from cohortline.operators.registry_quality import summarise_flags
from cohortline.operators.reports import PANEL_BUILDERS, render_quality_report
from cohortline.operators.skew import hot_keys
from cohortline.operators.survival import kaplan_meier
from cohortline.plans.study import Study
from cohortline.session import run_concurrently, estimate_num_partitions
from cohortline.sources.schemas import RESULT_SCHEMAS
from cohortline.sources.store import StudyStore


@dataclass(frozen=True)
class Step:
    """A pipeline step with persisted outputs. It must be recomputed when any of its dependencies changes.

    Attributes:
        after: The upstream steps whose outputs it reads.
        tables: The source tables it reads.
        settings: The study config fields it uses.
    """

    name: str
    stage: str
    run: Callable[[Study, StudyStore], None]
    outputs: tuple[str, ...]
    after: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


def store_cohort(study: Study, store: StudyStore) -> None:
    """Compute and write every member's eligibility and the resulting cohort."""
    write_cohort(study.eligibility(), store)


def write_cohort(eligibility: DataFrame, store: StudyStore) -> None:
    """Write the eligibility table and the cohort selected from it."""
    store.write("cohort", select_cohort(store.write("eligibility", eligibility)))


def store_attrition(study: Study, store: StudyStore) -> None:
    """Validate the attrition funnel against the stored cohort size, then write it as a table and as CSV."""
    attrition_rows, cohort_size = run_concurrently(
        store.spark,
        compute_attrition(store.read("eligibility"), study.config).collect,
        store.read("cohort").count,
    )
    require_attrition_matches_cohort(attrition_rows[-1].n_remaining, cohort_size)
    attrition_df = create_small_dataframe(
        store.spark,
        (row.asDict() for row in attrition_rows),
        RESULT_SCHEMAS["attrition_table"].toDDL(),
    )
    store.write_summaries(attrition=attrition_df, attrition_table=attrition_df)


def require_attrition_matches_cohort(n_remaining: int, cohort_size: int) -> None:
    """Raise `InvariantError` if the member count after the last attrition step differs from the cohort size."""
    if n_remaining != cohort_size:
        raise InvariantError(
            f"the funnel ends at {n_remaining} members but the cohort has {cohort_size}"
        )


def store_exposure(study: Study, store: StudyStore) -> None:
    """Derive and write the exposure of each member of the stored cohort."""
    store.write(
        "exposure",
        exposure.derive_member_exposure(
            store.read("cohort"), study.evidence(), study.config.products
        ),
    )


def store_followup(study: Study, store: StudyStore) -> None:
    """Compute and write the follow-up windows and the member counts by exposure status and timing."""
    followup = exposure.followup_windows(
        store.read("cohort"), store.read("exposure"), study.config.onset_lag_days
    )
    write_followup(followup, store)


def write_followup(followup: DataFrame, store: StudyStore) -> None:
    """Write the given follow-up windows and their exposure summary."""
    store.write_summaries(
        exposure_summary=exposure.count_by_exposure(store.write("followup", followup))
    )


def store_analysis_set(study: Study, store: StudyStore) -> None:
    """Compute and write the analysis set and its outcome summary."""
    write_analysis_set(
        build_analysis_rows(study, store.read("cohort"), store.read("followup")), store
    )


def build_analysis_rows(
    study: Study, cohort: DataFrame, followup: DataFrame
) -> DataFrame:
    """Build the analysis set from a cohort and its follow-up windows."""
    covariates = cohort.select("member_id", "age_at_index", "region")
    claims = study.narrowed().sources["medical_claims"]
    events = extract_claim_events(
        claims, study.config.outcome_codes, study.config.screening_codes
    )
    hot_members, *row_counts = run_concurrently(
        cohort.sparkSession,
        lambda: hot_keys(claims, "member_id"),
        claims.count,
        cohort.count,
    )
    n_partitions = estimate_num_partitions(cohort.sparkSession, max(row_counts))
    members = with_history(
        followup.join(covariates, "member_id"),
        events,
        n_tasks=n_partitions,
        hot=hot_members,
    )
    return with_time_to_event(members).select(*ANALYSIS_COLUMNS)


def write_analysis_set(members: DataFrame, store: StudyStore) -> None:
    """Write the given analysis set and its outcome summary."""
    analysis_set = store.write("analysis_set", members)
    store.write_summaries(outcome_summary=summarise_outcomes(analysis_set))


def store_estimates(study: Study, store: StudyStore) -> None:
    """Write the effectiveness estimates, incidence rates, cumulative incidence curve and adjusted model."""
    analysis_set = store.read("analysis_set")
    intervals = split_at_onset(analysis_set)
    fits, _ = run_concurrently(
        store.spark,
        lambda: fit_crude_and_adjusted(
            prepend_labels(intervals, scenario="as_recorded"), ["as_recorded"]
        ),
        lambda: store.write_summaries(
            incidence_rates=compute_incidence_by_exposure(intervals),
            km_curve=kaplan_meier(analysis_set),
        ),
    )
    run_concurrently(
        store.spark,
        lambda: store.write_summaries(
            ve_estimates=build_estimate_table(store.spark, fits)
        ),
        lambda: store_model(store, fits["as_recorded", ADJUSTED]),
    )


def store_quality_report(study: Study, store: StudyStore) -> None:
    """Write the flagged registry records, their summary as CSV and Markdown, and the dose counts per year."""
    registry = study.sources["vaccine_registry"]
    flagged = store.write(
        "qc_flagged_members", select_flagged_records(study.reconciled_registry())
    )
    summary, _ = run_concurrently(
        store.spark,
        lambda: store.write("qc_summary", summarise_flags(registry, flagged)),
        lambda: store.write_summaries(
            doses_over_time=count_doses_by_year(registry, study.config.products)
        ),
    )
    store.write("qc_report", render_quality_report(summary))


def verify_study(study: Study, store: StudyStore) -> None:
    """Check the invariants on the stored tables, write the results, and raise on any violation."""
    stored_dfs = (store.read(name) for name in ("attrition", "cohort", "analysis_set"))
    store.write_summaries(
        study_invariants=check_study_invariants(
            study.sources["member_demographics"], *stored_dfs, study.config
        )
    )
    require_no_violations(store.read("study_invariants"))


def dashboard(store: StudyStore) -> DataFrame:
    """Build the dashboard panels from the result files only, skipping any panel whose file is missing."""
    empty_df = create_small_dataframe(
        store.spark, [], RESULT_SCHEMAS["dashboard_tables"].toDDL()
    )
    return union_by_name(
        [
            empty_df,
            *(
                build_panel(store.read(name))
                for name, build_panel in PANEL_BUILDERS.items()
                if store.has(name)
            ),
        ]
    )


def store_dashboard(study: Study, store: StudyStore) -> None:
    """Write the dashboard panels."""
    store.write_summaries(dashboard_tables=dashboard(store))


# Steps run sequentially, so a failure prevents all later steps from running.
STEPS = (
    Step(
        "cohort",
        "cohort",
        store_cohort,
        outputs=("eligibility", "cohort"),
        tables=("member_demographics", "enrollment", "medical_claims", "mortality"),
        settings=(
            "study_start",
            "study_end",
            "baseline_days",
            "gap_days",
            "min_age",
            "outcome_codes",
        ),
    ),
    Step(
        "attrition",
        "cohort",
        store_attrition,
        outputs=("attrition", "attrition_table"),
        after=("cohort",),
    ),
    Step(
        "exposure",
        "exposure",
        store_exposure,
        outputs=("exposure",),
        after=("cohort",),
        tables=("vaccine_registry", "medical_claims", "pharmacy_claims"),
        settings=("products",),
    ),
    Step(
        "followup",
        "exposure",
        store_followup,
        outputs=("followup", "exposure_summary"),
        after=("cohort", "exposure"),
        settings=("onset_lag_days",),
    ),
    Step(
        "analysis_set",
        "outcome",
        store_analysis_set,
        outputs=("analysis_set", "outcome_summary"),
        after=("cohort", "followup"),
        tables=("medical_claims",),
        settings=("outcome_codes", "screening_codes"),
    ),
    Step(
        "invariants",
        "verify",
        verify_study,
        outputs=("study_invariants",),
        after=("cohort", "attrition", "analysis_set"),
        tables=("member_demographics",),
    ),
    Step(
        "estimates",
        "analysis",
        store_estimates,
        outputs=("ve_estimates", "incidence_rates", "km_curve", *MODEL_TABLES),
        after=("analysis_set",),
    ),
    Step(
        "quality_report",
        "qc",
        store_quality_report,
        outputs=("qc_flagged_members", "qc_summary", "qc_report", "doses_over_time"),
        tables=("vaccine_registry", "medical_claims", "product_availability"),
        settings=("products",),
    ),
    Step(
        "dashboard",
        "dashboard",
        store_dashboard,
        outputs=("dashboard_tables",),
        after=("attrition", "analysis_set", "estimates", "quality_report"),
    ),
)

STAGES = tuple(dict.fromkeys(step.stage for step in STEPS))
# Member-level stages: each writes one row per member, derived only from that member's records.
MEMBER_STAGES = ("cohort", "exposure", "outcome")
STEP_BY_OUTPUT = {output: step for step in STEPS for output in step.outputs}
