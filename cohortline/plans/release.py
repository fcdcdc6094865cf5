"""Study estimates before and after corrections, each with a release or hold decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.models.effectiveness import CRUDE, estimate_by_exposure_level
from cohortline.operators.registry_quality import find_held_feeds
from cohortline.operators.scenarios import scenario_intervals
from cohortline.plans.deliveries import with_deliveries
from cohortline.plans.runner import StudyRun
from cohortline.plans.steps import STAGES
from cohortline.session import run_concurrently
from cohortline.sources.schemas import SOURCE_SCHEMAS
from cohortline.sources.tables import SourceTables

_AS_RECORDED_SCENARIOS = ["as_recorded"]


def correct_study(
    run: StudyRun, deliveries: SourceTables, max_impossible_pct: float
) -> DataFrame:
    """Apply both deliveries, recompute the affected stages, and write the before and after estimates.

    The pre-correction estimates are reused, so calling this again does not revert the study to its uncorrected state.
    """
    before_df = _store_version_estimates("before", run, max_impossible_pct, resume=True)
    corrected_run = with_deliveries(run, deliveries)
    after_df = _store_version_estimates(
        "after", corrected_run, max_impossible_pct, resume=False
    )
    run.store.write_summaries(released_estimates=union_by_name([before_df, after_df]))
    corrected_run.run(["dashboard"])
    return run.store.read("released_estimates")


def _store_version_estimates(
    version: str, run: StudyRun, max_impossible_pct: float, resume: bool
) -> DataFrame:
    output = f"estimates_{version}_corrections"

    def write_estimates() -> None:
        narrowed_run = StudyRun(run.study.narrowed(), run.store)
        narrowed_run.run(
            [stage for stage in STAGES if stage != "dashboard"],
            resume and not run.amendments(),
        )
        run.store.write(
            output,
            prepend_labels(
                _build_gated_estimates(narrowed_run, max_impossible_pct),
                data_version=version,
            ),
        )

    lineage = {
        "settings": {
            **run.study.config.to_dict(),
            "max_impossible_pct": max_impossible_pct,
        },
        "tables": [run.study.sources.fingerprint(table) for table in SOURCE_SCHEMAS],
    }
    run.compute(
        output, lineage, write_estimates, reusable=resume and run.store.has(output)
    )
    return run.store.read(output)


def _build_gated_estimates(run: StudyRun, max_impossible_pct: float) -> DataFrame:
    """Combine the stored overall estimates with per-product estimates and add a release decision.

    Product miscoding cannot affect the overall estimates, so only the per-product ones can be held.
    """
    study, store = run.study, run.store
    evidence = study.checked_evidence(study.reconciled_registry())
    intervals = scenario_intervals(
        store.read("analysis_set"),
        evidence,
        study.config.onset_lag_days,
        _AS_RECORDED_SCENARIOS,
    )
    products = [product.name for product in study.config.products]
    availability = study.sources.lookup("product_availability")
    by_product, all_feeds_pass, n_cohort, n_flagged = run_concurrently(
        store.spark,
        lambda: estimate_by_exposure_level(
            intervals, _AS_RECORDED_SCENARIOS, "product", products
        ),
        find_held_feeds(
            study.sources["vaccine_registry"], availability, max_impossible_pct
        ).isEmpty,
        store.read("cohort").count,
        store.read("qc_flagged_members").count,
    )
    overall = store.read("ve_estimates").selectExpr(
        "*", f"if(model = '{CRUDE}', 'crude', 'adjusted') AS estimate"
    )
    by_product = by_product.withColumnRenamed("product", "estimate")
    gated_dfs = [
        prepend_labels(overall, decision="release"),
        prepend_labels(by_product, decision="release" if all_feeds_pass else "hold"),
    ]
    count_columns = F.lit(n_cohort).cast("long").alias("n_cohort"), F.lit(
        n_flagged
    ).cast("long").alias("n_flagged")
    return union_by_name(gated_dfs).select(
        "estimate",
        *count_columns,
        "n_events",
        "hr",
        "hr_lci",
        "hr_uci",
        "ve_pct",
        "decision",
    )
