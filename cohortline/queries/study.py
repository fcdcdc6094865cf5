"""End-to-end queries for the study stages. Each query writes its outputs and reads one back as its result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.operators.person_time import split_at_onset, time_total_aggregates
from cohortline.plans.runner import StudyRun
from cohortline.plans.steps import MEMBER_STAGES, STEP_BY_OUTPUT
from cohortline.plans.study import Study
from cohortline.sources.loading import audit_load, describe_load
from cohortline.sources.named_tables import DEFAULT_NAMESPACE, NamedStore
from cohortline.sources.scratch import materialize

MAIN_OUTPUTS = (
    "cohort",
    "attrition",
    "exposure",
    "followup",
    "analysis_set",
    "outcome_summary",
    "ve_estimates",
    "incidence_rates",
    "km_curve",
    "qc_flagged_members",
    "doses_over_time",
)

MEMBER_TRACE_SQL = """
SELECT member_id, cohort.index_date, cohort.followup_end, exposure.exposure_status, exposure.exposure_start_date,
       followup.exposure_onset_date, analysis_set.event, analysis_set.time_days
FROM `{namespace}`.cohort
LEFT JOIN `{namespace}`.exposure USING (member_id)
LEFT JOIN `{namespace}`.followup USING (member_id)
LEFT JOIN `{namespace}`.analysis_set USING (member_id)
"""


def source_tables_load(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Copy the eight source tables into the study directory, write previews, and return load statistics."""
    return describe_load(StudyRun.over(spark, data_dir, study_dir).load().store)


def source_copy_audit(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Compare the stored copy of each source table with the current input, ignoring file layout and row order.

    The copy is reported as "before" and the input as "after". If there is no copy yet, the sources are loaded first.
    """
    run = StudyRun.over(spark, data_dir, study_dir)
    if not run.store.has_sources():
        run.load()
    return audit_load(run.study.sources, run.store)


def cohort_build(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the cohort: continuously enrolled adult women who are alive and outcome-free at entry."""
    return StudyRun.over(spark, data_dir, study_dir, config).build("cohort")


def cohort_attrition(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the attrition table, after validating that its final step matches the stored cohort."""
    return StudyRun.over(spark, data_dir, study_dir, config).build("attrition")


def exposure_index(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write each cohort member's first dose and the evidence from the registry, claims and pharmacy fills."""
    return StudyRun.over(spark, data_dir, study_dir, config).build("exposure")


def followup_windows(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write each cohort member's follow-up window and exposure onset date."""
    return StudyRun.over(spark, data_dir, study_dir, config).build("followup")


def outcome_analysis_set(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one row per member with follow-up, including covariates and time to outcome or censoring."""
    return StudyRun.over(spark, data_dir, study_dir, config).build("analysis_set")


def ve_estimates(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write crude and adjusted vaccine effectiveness estimates from time-varying Cox models.

    Also writes the incidence rates, Kaplan-Meier curve and fitted model.
    """
    return StudyRun.over(spark, data_dir, study_dir, config).build("ve_estimates")


def registry_qc_report(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the registry data quality report and flagged records, and return the summary metrics."""
    return StudyRun.over(spark, data_dir, study_dir, config).build("qc_summary")


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Format the result files as display text for the panels of a one-page dashboard.

    Panels whose file is missing are omitted. The study is run only if `study_dir` does not already contain one.
    """
    return _inspect_study(
        StudyRun.over(spark, data_dir, study_dir, config), "dashboard_tables"
    )


def study_invariants(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Validate that the stored attrition, cohort and person-time are consistent, raising on any violation.

    Tables are checked as stored, using the config they were built with. The study is run only if `study_dir`
    does not already contain one.
    """
    return _inspect_study(
        StudyRun.over(spark, data_dir, study_dir, config), "study_invariants"
    )


def study_run_all(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the sources, recompute every stage, and return the size of each main output."""
    run = StudyRun.over(spark, data_dir, study_dir, config).load()
    run.run()
    return run.describe(MAIN_OUTPUTS)


def study_named_tables(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the study as catalog tables bucketed for shuffle-free joins, and return their member-level join.

    Registers `cohort`, `attrition`, `exposure`, `followup` and `analysis_set` in `namespace`.
    """
    store = NamedStore(spark, study_dir, namespace)
    StudyRun(Study.over(spark, data_dir, config), store).run(MEMBER_STAGES)
    return spark.sql(MEMBER_TRACE_SQL.format(namespace=store.namespace))


def study_restart(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    later_lag_days: int = 28,
) -> DataFrame:
    """Stop a run after the exposure stage, resume it, then rerun in the same directory with a different onset lag.

    Returns the person-time totals and the stages computed for each of the last two runs.
    """
    partial_run = StudyRun.over(spark, data_dir, config=config)
    partial_run.run(["cohort", "exposure"])

    def resume_and_summarize(run_name: str, run_config: StudyConfig) -> DataFrame:
        run = StudyRun.over(spark, data_dir, partial_run.store.folder, run_config)
        computed_stages = run.run(["cohort", "exposure", "outcome"], resume=True)
        intervals_df = split_at_onset(run.store.read("analysis_set"))
        totals_df = intervals_df.groupBy("exposed").agg(
            F.expr("count(*) AS n_members"), *time_total_aggregates()
        )
        return prepend_labels(totals_df, run_name=run_name).withColumn(
            "stages_run", F.lit(",".join(computed_stages))
        )

    resumed_df = materialize(resume_and_summarize("resumed", config), "resumed-totals")
    return union_by_name(
        [
            resumed_df,
            resume_and_summarize(
                f"lag_{later_lag_days}", replace(config, onset_lag_days=later_lag_days)
            ),
        ]
    )


def _inspect_study(run: StudyRun, output: str) -> DataFrame:
    """Build and return a reporting output without recomputing an existing study."""
    if not run.has_begun():
        return run.build(output)
    run.as_stored().run([STEP_BY_OUTPUT[output].stage])
    return run.store.read(output)
