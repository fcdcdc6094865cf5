"""Incrementally recompute a stored study for a subset of its members."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cohortline.operators.cohort import select_cohort
from cohortline.operators.exposure import followup_windows, derive_member_exposure
from cohortline.operators.skew import hot_keys, salted_join
from cohortline.plans import steps
from cohortline.plans.runner import StudyRun
from cohortline.plans.study import Study
from cohortline.session import run_concurrently
from cohortline.sources.scratch import materialize


def subset_study_to_members(
    study: Study, members: DataFrame, original_study: Study
) -> Study:
    """Return `study` restricted to a materialized extract of the records of `members`, which must be distinct.

    Hot keys are sampled from `original_study`, whose tables are cheaper to read.
    """
    sources = study.sources

    def extract_member_rows(table: str, df: DataFrame) -> DataFrame:
        hot_members = hot_keys(original_study.sources[table], "member_id")
        return materialize(
            salted_join(df, members, ["member_id"], "left_semi", hot=hot_members),
            f"revised-{table}",
        )

    source_dfs = {
        "enrollment": sources["enrollment"].select(
            "member_id", "enroll_start", "enroll_end"
        ),
        "medical_claims": study.relevant_claims(),
        "vaccine_registry": sources["vaccine_registry"].select(
            "member_id", "dose_date", "cvx_code"
        ),
    }
    extracts = run_concurrently(
        sources.spark,
        *(partial(extract_member_rows, *item) for item in source_dfs.items()),
    )
    demographics = sources["member_demographics"].join(
        members, "member_id", "left_semi"
    )
    return study.replacing(
        member_demographics=demographics, **dict(zip(source_dfs, extracts))
    )


def replace_member_rows(
    run: StudyRun, members: DataFrame, subset_study: Study, amendment: str | None = None
) -> None:
    """Replace the rows of `members` with those from `subset_study` in every table from eligibility to analysis set.

    A member's rows depend only on that member's records, so if no other member's records have changed, the tables,
    attrition funnel and summaries match a full rebuild. An interruption leaves the downstream steps stale,
    and the next run recomputes them. See `StudyRun.update` for `amendment`.
    """
    store, config = run.store, run.study.config
    eligibility = materialize(subset_study.eligibility(), "revised-eligibility")
    cohort = select_cohort(eligibility)
    exposure = materialize(
        derive_member_exposure(cohort, subset_study.evidence(), config.products),
        "revised-exposure",
    )
    followup = followup_windows(cohort, exposure, config.onset_lag_days)
    revised_dfs = {
        "eligibility": eligibility,
        "exposure": exposure,
        "followup": followup,
    }
    revised_dfs["analysis_set"] = steps.build_analysis_rows(
        subset_study, cohort, followup
    )

    def merge_revised_rows(name: str) -> DataFrame:
        return materialize(
            store.read(name)
            .join(members, "member_id", "left_anti")
            .unionByName(revised_dfs[name]),
            name,
        )

    merged_dfs = dict(
        zip(
            revised_dfs,
            run_concurrently(
                store.spark,
                *(partial(merge_revised_rows, name) for name in revised_dfs),
            ),
        )
    )
    actions = {
        "cohort": lambda: steps.write_cohort(merged_dfs["eligibility"], store),
        "attrition": lambda: steps.store_attrition(run.study, store),
        "exposure": lambda: store.write("exposure", merged_dfs["exposure"]),
        "followup": lambda: steps.write_followup(merged_dfs["followup"], store),
        "analysis_set": lambda: steps.write_analysis_set(
            merged_dfs["analysis_set"], store
        ),
    }
    run.update(actions, amendment)
