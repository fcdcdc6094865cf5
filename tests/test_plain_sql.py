"""Tests that every query expressible in SQL returns exactly the same rows as its reference SQL."""

import re

import pytest

from cohortline.queries import catalog
from cohortline.queries.plain_sql import list_sql_names
from tests.support import assert_same_rows, expected, get_query_plan, sorted_rows

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_names()]

FIXED_ROW_QUERIES = [
    "cohort_parameter_sweep",
    "covariate_balance",
    "exposure_error_rates",
    "onset_lag_sweep",
    "qc_refresh_history",
    "registry_qc_report",
    "study_invariants",
]
SALTED_JOIN_QUERIES = [
    "acute_risk_window_rates",
    "baseline_covariates",
    "claims_outside_coverage",
    "claims_upsert",
    "confounder_code_screen",
    "contract_quarantine",
    "duplicate_keys",
    "exposure_index",
    "feed_release_gate",
    "mortality_consistency",
    "outcome_wide_rates",
    "registry_reclassified",
    "self_controlled_case_series",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    assert_same_rows(result_df, expected(data_dir, name))


@pytest.mark.parametrize("name", FIXED_ROW_QUERIES)
def test_report_returns_fixed_rows_for_empty_input(spark, empty_dir, name):
    assert_same_rows(QUERIES[name](spark, empty_dir), expected(empty_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "claims_snapshot_diff",
        "feed_change_points",
        "linked_product_agreement",
        "miscoded_batch_records",
        "multistate_curves",
        "multistate_mean_days",
        "multistate_predictions",
        "self_controlled_case_series",
        "stream_feed_alarms",
        "study_named_tables",
        "vaccination_uptake",
    ],
)
def test_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_contract_report_lists_every_rule_for_empty_input(
    spark, empty_dir, awkward_dir
):
    rules = sorted_rows(
        expected(awkward_dir, "data_contract_report"),
        "table_name",
        "rule",
        "column_name",
    )
    assert sorted_rows(QUERIES["data_contract_report"](spark, empty_dir)) == [
        (*rule, 0, 0) for rule in rules
    ]


@pytest.mark.parametrize("name", SALTED_JOIN_QUERIES)
def test_salting_does_not_change_results(spark, awkward_dir, as_at_scale, name):
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected(awkward_dir, name))
