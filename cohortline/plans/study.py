"""A study defined as lazy query plans over its source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.operators import cohort, exposure, linkage, reconciliation, scenarios
from cohortline.operators.enrollment import build_continuous_periods
from cohortline.operators.history import (
    extract_claim_events,
    extract_dose_events,
    with_history,
    with_history_by_year,
)
from cohortline.operators.outcomes import ANALYSIS_COLUMNS, with_time_to_event
from cohortline.operators.person_time import split_at_onset
from cohortline.operators.skew import HotKeys, hot_keys
from cohortline.session import run_concurrently, estimate_num_partitions
from cohortline.sources.schemas import ARRIVAL_COLUMN
from cohortline.sources.scratch import materialize
from cohortline.sources.tables import SourceTables

_CLAIM_COLUMNS = ["member_id", "claim_date", "dx_code", "proc_code"]


@dataclass(frozen=True)
class Study:
    """Exposes each study table as a method that returns a DataFrame without persisting it.

    Each step appends columns to the member's row instead of joining back to earlier results, so the analysis
    set scans each source table once.
    """

    sources: SourceTables
    config: StudyConfig = DEFAULT_CONFIG

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
    ) -> Study:
        """Create a study from the source tables in `data_dir`."""
        return cls(SourceTables(spark, data_dir), config)

    def members_with_deaths(self) -> DataFrame:
        """Return member demographics with death dates."""
        deaths = cohort.get_death_dates(self.sources["mortality"])
        return self.sources["member_demographics"].join(deaths, "member_id", "left")

    def members(self) -> DataFrame:
        """Return member demographics with death dates and first outcome dates."""
        first_outcomes = cohort.get_first_outcome_dates(
            self.sources["medical_claims"], self.config.outcome_codes
        )
        # Force a sort-merge join: member IDs compress so well that Spark's file-size estimate would broadcast millions.
        return self.members_with_deaths().join(
            first_outcomes.hint("merge"), "member_id", "left"
        )

    def index_periods(
        self, n_partitions: int | None = None, hot: HotKeys | None = None
    ) -> DataFrame:
        """Return each enrolled member's candidate index date, if any, and its enrollment period."""
        periods = build_continuous_periods(
            self.sources["enrollment"],
            self.config.gap_days,
            n_tasks=n_partitions,
            hot=hot,
        )
        return cohort.index_periods(periods, self.config)

    def eligibility(self) -> DataFrame:
        """Return every member's index date and eligibility flags, from which the cohort and attrition are derived.

        Members are shuffled once into partitions small enough for hash joins, so only the enrollment spans are sorted.
        """
        sources = self.sources
        members = sources["member_demographics"]
        spans = sources["enrollment"]
        hot, *row_counts = run_concurrently(
            sources.spark,
            partial(hot_keys, spans, "member_id"),
            members.count,
            spans.count,
        )
        n_partitions = estimate_num_partitions(sources.spark, max(row_counts))
        periods = self.index_periods(n_partitions, hot)
        deaths = cohort.get_death_dates(sources["mortality"])
        first_outcomes = cohort.get_first_outcome_dates(
            sources["medical_claims"], self.config.outcome_codes
        )
        joined_df = members.repartition(n_partitions, "member_id").join(
            periods.hint("shuffle_hash"), "member_id", "left"
        )
        for dates_df in (deaths, first_outcomes):
            joined_df = joined_df.join(
                dates_df.repartition(n_partitions, "member_id").hint("shuffle_hash"),
                "member_id",
                "left",
            )
        columns = (
            *members.columns,
            "death_date",
            "first_outcome_date",
            *periods.columns[1:],
        )
        return cohort.with_eligibility_flags(joined_df.select(*columns), self.config)

    def cohort(self) -> DataFrame:
        """Return the eligible members."""
        return cohort.select_cohort(self.eligibility())

    def evidence(self) -> DataFrame:
        """Return all dose records from the registry, medical claims and pharmacy claims."""
        sources = self.sources
        return exposure.build_dose_evidence(
            sources["vaccine_registry"],
            sources["medical_claims"],
            sources["pharmacy_claims"],
            self.config.products,
        )

    def followup(self) -> DataFrame:
        """Return the cohort with exposure status and protection onset date."""
        return self._cohort_with_history(screening_codes=()).drop("baseline_screen_n")

    def followed_members(self) -> DataFrame:
        """Return the analysis set with all other member-level columns retained."""
        return with_time_to_event(
            self._cohort_with_history(self.config.screening_codes)
        )

    def analysis_set(self) -> DataFrame:
        """Return one row per followed member with exposure, covariates and time to event."""
        return self.followed_members().selectExpr(*ANALYSIS_COLUMNS)

    def intervals(self) -> DataFrame:
        """Return the unexposed and exposed person-time intervals of the followed members."""
        return split_at_onset(self.followed_members())

    def linked_registry(self) -> DataFrame:
        """Return every registry row with the product from the single claim linked to its dose, if any."""
        registry = self.sources["vaccine_registry"].select(
            "registry_id", "member_id", "dose_date", "cvx_code", "source"
        )
        return linkage.with_linked_claims(
            registry, linkage.link_doses(self.evidence()), self.config.products
        )

    def reconciled_registry(self) -> DataFrame:
        """Return every registry row with the results of the two data quality checks."""
        return reconciliation.reconcile(*self._registry_inputs())

    def reclassified_registry(self) -> DataFrame:
        """Return the reconciled registry with the product inferred from claims."""
        return reconciliation.reclassify(*self._registry_inputs())

    def checked_evidence(self, checked_registry: DataFrame) -> DataFrame:
        """Return all dose evidence, taking the registry rows from the reconciled or reclassified registry."""
        sources = self.sources
        billed_doses = exposure.extract_billed_doses(
            sources["medical_claims"], sources["pharmacy_claims"], self.config.products
        )
        return scenarios.checked_evidence(checked_registry, billed_doses)

    def scenario_intervals(
        self, checked_registry: DataFrame, scenario_names: Sequence[str]
    ) -> DataFrame:
        """Return person-time per product under each named scenario for handling flagged registry rows."""
        claims = self.sources["medical_claims"]
        events = extract_claim_events(
            claims, self.config.outcome_codes, self.config.screening_codes
        )
        followed_members = with_time_to_event(self._eligible_given(events))
        evidence = self.checked_evidence(checked_registry)
        return scenarios.scenario_intervals(
            followed_members, evidence, self.config.onset_lag_days, scenario_names
        )

    def cohorts_at_year_ends(self, years: range) -> DataFrame:
        """Return the cohort with history and exposure as of each `cut_date`, using rows received by that December 31.

        A data cut truncates the study window, which can remove a member's index date but never move it. Enrollment
        is therefore merged once, and the records are scanned once and aggregated by arrival year.
        """
        sources, config = self.sources, self.config
        arrival_columns = [
            F.expr(f"greatest(year({ARRIVAL_COLUMN}), {years.start}) AS arrival_year")
        ]
        code_sets = config.outcome_codes, config.screening_codes, config.products
        events = extract_claim_events(
            sources["medical_claims"], *code_sets, arrival_columns
        ).unionByName(
            extract_dose_events(
                sources["vaccine_registry"],
                sources["pharmacy_claims"],
                config.products,
                arrival_columns,
            )
        )
        n_rows = max(
            sources["member_demographics"].count() * len(years),
            sources["enrollment"].count(),
        )
        n_partitions = estimate_num_partitions(sources.spark, n_rows)
        all_members = self.members_with_deaths().repartition(n_partitions, "member_id")
        members_with_index = all_members.join(
            self.index_periods(n_partitions), "member_id"
        )
        members = (
            cohort.with_eligibility_flags(
                with_history_by_year(members_with_index, events, years), config
            )
            .filter(cohort.ELIGIBLE)
            .withColumn("followup_end", F.least("followup_end", "cut_date"))
        )
        return exposure.with_onset_date(
            exposure.with_exposure_status(members), config.onset_lag_days
        )

    def uses_claim(self) -> Column:
        """Return a predicate that matches medical claims for an outcome, a screening or a dose."""
        config = self.config
        procedure_codes = [
            *config.screening_codes,
            *(product.proc_code for product in config.products),
        ]
        return F.col("dx_code").isin(*config.outcome_codes) | F.col("proc_code").isin(
            procedure_codes
        )

    def relevant_claims(self, *extra_columns: str) -> DataFrame:
        """Return the medical claim rows and columns needed for cohort, exposure, outcomes and reconciliation."""
        filtered_claims = self.sources["medical_claims"].filter(self.uses_claim())
        return filtered_claims.select(*extra_columns, *_CLAIM_COLUMNS)

    def narrowed(self) -> Study:
        """Return this study backed by a materialized extract of `relevant_claims`, to avoid repeated full scans.

        An overridden registry, such as one merged with its corrections, is also materialized so it is computed once.
        """
        sources = self.sources
        if sources["medical_claims"].columns == _CLAIM_COLUMNS:
            return self
        extract_jobs = {
            "medical_claims": partial(
                materialize, self.relevant_claims(), "study-claims"
            )
        }
        if "vaccine_registry" in sources.replacements:
            extract_jobs["vaccine_registry"] = partial(
                materialize, sources["vaccine_registry"], "study-registry"
            )
        for table, extract_df in zip(
            extract_jobs, run_concurrently(sources.spark, *extract_jobs.values())
        ):
            sources = sources.deriving(table, extract_df)
        return Study(sources, self.config)

    def replacing(self, **tables: DataFrame) -> Study:
        """Return a copy of this study with the given source tables overridden."""
        return Study(self.sources.replacing(**tables), self.config)

    def _eligible_given(self, events: DataFrame) -> DataFrame:
        """Return the cohort with its history. The washout check reuses `events`, so claims are scanned once."""
        members_with_index = self.members_with_deaths().join(
            self.index_periods(), "member_id"
        )
        return cohort.with_eligibility_flags(
            with_history(members_with_index, events), self.config
        ).filter(cohort.ELIGIBLE)

    def _cohort_with_history(self, screening_codes: Sequence[str]) -> DataFrame:
        sources, config = self.sources, self.config
        claim_events = extract_claim_events(
            sources["medical_claims"],
            config.outcome_codes,
            screening_codes,
            config.products,
        )
        dose_events = extract_dose_events(
            sources["vaccine_registry"], sources["pharmacy_claims"], config.products
        )
        members = exposure.with_exposure_status(
            self._eligible_given(claim_events.unionByName(dose_events))
        )
        return exposure.with_onset_date(members, config.onset_lag_days)

    def _registry_inputs(self) -> tuple:
        sources = self.sources
        availability = sources.lookup("product_availability")
        return (
            sources["vaccine_registry"],
            sources["medical_claims"],
            availability,
            self.config.products,
        )
