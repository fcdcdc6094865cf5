"""Jobs that ingest incremental deliveries into a study folder. Each is safe to interrupt and rerun.

Deliveries may arrive individually or batched in one table, out of order and more than once. The line with the
highest `line_id` takes precedence for each claim, and the most recently issued correction for each registry record.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.errors import StudyError
from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.operators import merges
from cohortline.operators.person_time import UNEXPOSED_DAYS
from cohortline.operators.skew import hot_keys, salted_join
from cohortline.plans.maintained import REMOVED, MergeOnReadTable
from cohortline.plans.revision import replace_member_rows, subset_study_to_members
from cohortline.plans.runner import StudyRun
from cohortline.plans.steps import (
    MEMBER_STAGES,
    STEP_BY_OUTPUT,
    require_attrition_matches_cohort,
)
from cohortline.plans.study import Study
from cohortline.session import run_concurrently
from cohortline.sources import files
from cohortline.sources.claim_extract import (
    get_accepted_lines,
    parse_claim_lines,
    get_quarantined_lines,
)
from cohortline.sources.schemas import (
    DELIVERY_SCHEMAS,
    get_content_columns,
    get_key_column,
)
from cohortline.sources.scratch import materialize
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables

# Maps each table that deliveries update to the columns that order conflicting changes to the same record.
_PRECEDENCE_COLUMNS = {
    "medical_claims": ("line_id",),
    "vaccine_registry": ("issued_at", "correction_id"),
}


def ingest_claim_extract(lines: DataFrame, store: StudyStore) -> DataFrame:
    """Parse a delivery once, store valid claims, quarantine invalid lines, and return every line with its status."""
    parsed = materialize(parse_claim_lines(lines), "claim-extract")
    run_concurrently(
        store.spark,
        lambda: store.write("delivered_claims", get_accepted_lines(parsed)),
        lambda: _upsert_quarantine(
            store,
            "delivered_claims_quarantine",
            get_quarantined_lines(parsed),
            parsed.select("line_id"),
        ),
    )
    return parsed.drop("raw_line")


def _upsert_quarantine(
    store: StudyStore, name: str, invalid_rows: DataFrame, delivered_ids: DataFrame
) -> None:
    """Add rows to a quarantine table, replacing existing rows in `delivered_ids`. No rows are lost if interrupted."""
    versioned_table = store.versioned(name)
    if versioned_table.exists() or store.has(name):
        existing_rows = (
            versioned_table.read() if versioned_table.exists() else store.read(name)
        )
        invalid_rows = versioned_table.commit(
            invalid_rows.unionByName(
                existing_rows.join(
                    delivered_ids.distinct(), delivered_ids.columns, "left_anti"
                )
            )
        )
    store.write(name, invalid_rows)


def _is_loaded(sources: SourceTables, store: StudyStore, table: str) -> bool:
    return store.has_sources() and store.sources.fingerprint(
        table
    ) == sources.fingerprint(table)


def _open_merge_table(
    sources: SourceTables, store: StudyStore, table: str
) -> MergeOnReadTable:
    source_rows = (store.sources if _is_loaded(sources, store, table) else sources)[
        table
    ].select(get_content_columns(table))
    base_rows = (
        source_rows.withColumn("origin", F.lit("kept"))
        if table == "medical_claims"
        else source_rows
    )
    return MergeOnReadTable(
        store.versioned(table),
        get_key_column(table),
        _PRECEDENCE_COLUMNS[table],
        base_rows,
    )


def _initialise_merge_table(
    sources: SourceTables, store: StudyStore, table: str
) -> MergeOnReadTable:
    """Initialise a source's merge-on-read table. A source already loaded into the study is not copied again."""
    sources = sources.pinned([table])
    merge_table = _open_merge_table(sources, store, table)
    merge_table.start_from(
        None if _is_loaded(sources, store, table) else merge_table.source,
        sources.fingerprint(table),
    )
    return merge_table


def delivered_lines(sources: SourceTables) -> DataFrame:
    """Return the valid lines of the CSV deliveries as typed claims, including superseded ones."""
    return get_accepted_lines(parse_claim_lines(sources["claim_extract_lines"]))


def build_corrected_registry(sources: SourceTables) -> DataFrame:
    """Return the registry with the vendor's corrections applied, without persisting it."""
    effective_corrections = merges.corrections_in_force(sources["registry_corrections"])
    return merges.apply_corrections(sources["vaccine_registry"], effective_corrections)


def merge_claims(
    sources: SourceTables, lines: DataFrame, store: StudyStore
) -> DataFrame:
    """Upsert a delivery's valid `lines` into the merge-on-read claims table, which is initialised from the source."""
    merge_table, latest_lines = run_concurrently(
        store.spark,
        lambda: _initialise_merge_table(sources, store, "medical_claims"),
        lambda: materialize(merges.get_latest_claim_lines(lines), "delivered-claims"),
    )
    upserts = merges.with_upsert_action(
        latest_lines, merge_table.read(near=latest_lines), merge_table.hot_keys()
    )
    merge_table.replace(
        upserts.withColumn(REMOVED, F.lit(False)), {"origin": F.lit("kept")}
    )
    return merge_table.read().drop("line_id")


def merge_registry(
    sources: SourceTables, corrections: DataFrame, store: StudyStore
) -> DataFrame:
    """Merge `corrections` into the merge-on-read registry table, quarantining those with an unknown change type."""
    invalid_corrections = merges.filter_invalid_corrections(corrections)
    merge_table, _ = run_concurrently(
        store.spark,
        lambda: _initialise_merge_table(sources, store, "vaccine_registry"),
        lambda: _upsert_quarantine(
            store,
            "registry_corrections_quarantine",
            invalid_corrections,
            corrections.select("correction_id"),
        ),
    )
    effective_corrections = merges.corrections_in_force(corrections)
    merge_table.replace(
        effective_corrections.selectExpr(
            "* EXCEPT (change_type)", f"change_type = 'delete' AS {REMOVED}"
        )
    )
    return merge_table.read().drop("issued_at")


def with_deliveries(run: StudyRun, deliveries: SourceTables) -> StudyRun:
    """Merge both delivery tables into the study folder, and return a run whose stages read the merged tables."""
    deliveries.require_declared_schemas(DELIVERY_SCHEMAS)
    sources = run.study.sources.pinned(_PRECEDENCE_COLUMNS)
    store = run.store

    def ingest_and_merge_claims() -> None:
        ingest_claim_extract(deliveries["claim_extract_lines"], store)
        merge_claims(sources, store.read("delivered_claims"), store)

    corrections = deliveries["registry_corrections"]
    run_concurrently(
        store.spark,
        ingest_and_merge_claims,
        lambda: merge_registry(sources, corrections, store),
    )
    return with_merged_sources(StudyRun(Study(sources, run.study.config), store))


def with_merged_sources(run: StudyRun) -> StudyRun:
    """Return a run whose stages read the source tables with all previously merged deliveries applied."""
    sources = run.study.sources.pinned(_PRECEDENCE_COLUMNS)

    def read_merged_source(table: str) -> tuple | None:
        merge_table = _open_merge_table(sources, run.store, table)
        columns = get_content_columns(table)
        if merge_table.base.basis() == sources.fingerprint(table) and (
            state := merge_table.state(columns)
        ):
            return table, merge_table.read().select(columns), state
        return None

    for merged_source in filter(
        None,
        run_concurrently(
            sources.spark,
            *(partial(read_merged_source, table) for table in _PRECEDENCE_COLUMNS),
        ),
    ):
        sources = sources.deriving(*merged_source)
    return StudyRun(Study(sources, run.study.config), run.store)


def apply_delivery(run: StudyRun, delivery: SourceTables) -> StudyRun:
    """Merge one delivery into a stored study, update the study, and return a run that reads the merged tables.

    `run` reads the original source tables, and `delivery` contains one or both delivery tables. The tables from
    the cohort through the analysis set are recomputed for the affected members only, or in full if they were
    already stale. The quality checks run next, along with every downstream stage that has existing output. A
    delivery that changes no records triggers no recomputation.
    """
    delivery = _fill_missing_delivery_table(delivery)
    store = run.store
    previous_run = with_merged_sources(run)
    merged_run = active_run = with_deliveries(run, delivery)
    if (
        previous_run.is_current(MEMBER_STAGES)
        and not merged_run.is_current(MEMBER_STAGES)
        and not run.amendments()
    ):
        old_study, new_study = run_concurrently(
            store.spark,
            partial(_with_claim_extract, previous_run.study),
            merged_run.study.narrowed,
        )
        affected_members = _find_affected_members(
            old_study, store.read("delivered_claims"), delivery["registry_corrections"]
        )
        active_run = StudyRun(new_study, store)
        replace_member_rows(
            active_run,
            affected_members,
            subset_study_to_members(new_study, affected_members, old_study),
        )
    existing_stages = (
        step.stage
        for output, step in STEP_BY_OUTPUT.items()
        if files.exists(store.spark, store.location(output))
    )
    active_run.run(
        [*MEMBER_STAGES, "qc", *existing_stages], resume=not run.amendments()
    )
    require_attrition_matches_cohort(
        *run_concurrently(
            store.spark,
            partial(_read_final_attrition_count, store),
            store.read("cohort").count,
        )
    )
    return merged_run


def collect_study_totals(run: StudyRun) -> dict[str, int]:
    """Collect source and output row counts and person-time totals, for logging after a delivery."""
    sources, store = run.study.sources, run.store
    exposed_days_expr = f"sum(time_days - {UNEXPOSED_DAYS}) AS exposed_days"
    metric_queries = [
        sources["medical_claims"].selectExpr("count(*) AS n_claims"),
        sources["vaccine_registry"].selectExpr("count(*) AS n_registry"),
        store.read("qc_flagged_members").selectExpr("count(*) AS n_flagged"),
        store.read("cohort").selectExpr("count(*) AS n_cohort"),
        store.read("attrition").selectExpr("max_by(n_remaining, step) AS n_funnel_end"),
        store.read("exposure").selectExpr(
            "count_if(exposure_status = 'vaccinated') AS n_vaccinated"
        ),
        store.read("followup").selectExpr(
            "count_if(exposure_timing = 'incident') AS n_incident"
        ),
        store.read("analysis_set").selectExpr(
            "sum(event) AS events", "sum(time_days) AS person_days", exposed_days_expr
        ),
    ]
    rows = run_concurrently(store.spark, *(query.first for query in metric_queries))
    return {name: value or 0 for row in rows for name, value in row.asDict().items()}


def refresh_analysis_set(run: StudyRun) -> DataFrame:
    """Incrementally refresh the stored study from the two delivery tables, and return the changed analysis rows.

    Unlike `apply_delivery`, this does not persist merged sources, so the two tables must contain every delivery to
    apply. A study built from different settings or source files is rebuilt first. It is then recomputed only for
    members who gain or lose a relevant record, or who were affected by an earlier refresh. Afterwards, all tables
    from the cohort through the analysis set match a full rebuild and serve as input to the downstream stages.
    """
    study = run.study
    store = run.store
    refreshed_members_table = run.store.versioned("refreshed_members")
    delivery_fingerprint = " + ".join(map(study.sources.fingerprint, DELIVERY_SCHEMAS))
    run.run(MEMBER_STAGES, resume=True)
    if run.amendments().get("analysis_set") == delivery_fingerprint:
        empty_df = store.read("analysis_set").limit(0)
        return merges.find_changed_rows(empty_df, empty_df, "member_id")

    materialize_lines = partial(
        materialize, delivered_lines(study.sources), "delivered-lines"
    )
    study, lines = run_concurrently(
        store.spark, partial(_with_claim_extract, study), materialize_lines
    )
    previously_refreshed = (
        [refreshed_members_table.read()] if refreshed_members_table.exists() else []
    )
    affected_members = refreshed_members_table.commit(
        _find_affected_members(
            study, lines, study.sources["registry_corrections"], previously_refreshed
        )
    )
    corrected_study = study.replacing(
        medical_claims=merges.upsert_claims(
            study.sources["medical_claims"], merges.get_latest_claim_lines(lines)
        ),
        vaccine_registry=build_corrected_registry(study.sources),
    )

    def read_affected_rows() -> DataFrame:
        return store.read("analysis_set").join(
            affected_members, "member_id", "left_semi"
        )

    previous_rows = materialize(read_affected_rows(), "analysis-set")
    replace_member_rows(
        run,
        affected_members,
        subset_study_to_members(corrected_study, affected_members, study),
        delivery_fingerprint,
    )
    return materialize(
        merges.find_changed_rows(previous_rows, read_affected_rows(), "member_id"),
        "analysis-set-changes",
    )


def _with_claim_extract(study: Study) -> Study:
    """Return the study backed by a materialized extract of its relevant claims, including `claim_id`."""
    return study.replacing(
        medical_claims=materialize(study.relevant_claims("claim_id"), "study-claims")
    )


def _find_affected_members(
    study: Study,
    lines: DataFrame,
    corrections: DataFrame,
    extra_member_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return a superset of the members for whom these changes add or remove a record that `study` uses."""
    affected_dfs = [lines.filter(study.uses_claim()), corrections, *extra_member_dfs]
    for key, existing_rows, changes in [
        ("claim_id", study.relevant_claims("claim_id"), lines),
        ("registry_id", study.sources["vaccine_registry"], corrections),
    ]:
        candidates, _ = merges.split_by_candidate_keys(
            existing_rows.select(key, "member_id"), changes.select(key)
        )
        changed_keys = changes.select(key).distinct().hint("merge")
        affected_dfs.append(
            salted_join(
                candidates, changed_keys, [key], hot=hot_keys(existing_rows, key)
            )
        )
    return materialize(
        union_by_name(df.select("member_id") for df in affected_dfs).distinct(),
        "concerned-members",
    )


def _fill_missing_delivery_table(delivery: SourceTables) -> SourceTables:
    """Substitute an empty DataFrame for a missing delivery table. Raise `StudyError` if both are missing."""
    present_tables = {
        table
        for table in DELIVERY_SCHEMAS
        if files.exists(delivery.spark, delivery.path(table))
    }
    missing_tables = (
        DELIVERY_SCHEMAS.keys() - present_tables - delivery.replacements.keys()
    )
    if len(missing_tables) == len(DELIVERY_SCHEMAS):
        raise StudyError(
            f"{delivery.folder} holds neither {' nor '.join(DELIVERY_SCHEMAS)}"
        )
    return delivery.replacing(
        **{
            table: create_small_dataframe(
                delivery.spark, [], DELIVERY_SCHEMAS[table].toDDL()
            )
            for table in missing_tables
        }
    )


def _read_final_attrition_count(store: StudyStore) -> int:
    return store.read("attrition").selectExpr("max_by(n_remaining, step)").first()[0]
