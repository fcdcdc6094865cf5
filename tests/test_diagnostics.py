"""Tests for the proportional hazards diagnostics (score tests for time-varying effects)."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortline.errors import ConvergenceWarning
from cohortline.models.diagnostics import chi_square_p_value, diagnose
from cohortline.queries.effectiveness import cox_model_diagnostics
from tests import brute_force
from tests.support import index_by_key, expected, sorted_rows

TERMS = [
    "exposed",
    "age_at_index",
    "region_northeast",
    "region_south",
    "region_west",
    "baseline_screen_n",
]


def run_diagnostics(spark, **columns):
    intervals_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame({"start_day": 0, **columns}))
    )
    return diagnose(
        intervals_df,
        {name: name for name in columns if name not in ("stop_day", "event")},
    )


def test_score_statistics_match_brute_force_extended_model(spark, data_dir, store):
    rows = brute_force.filter_known_regions(
        expected(data_dir, "person_time_intervals").to_pandas()
    )
    columns = [rows.exposed, *brute_force.get_confounders(rows)]
    beta = brute_force.fit_adjusted_cox(rows).beta
    result = index_by_key(cox_model_diagnostics(spark, data_dir, store.folder), "term")
    indices_by_term = {term: [i] for i, term in enumerate(TERMS)} | {
        "global": list(range(6))
    }
    assert result.keys() == indices_by_term.keys()
    for term, indices in indices_by_term.items():
        assert result[term]["df"] == len(indices)
        assert result[term]["chi_square"] == pytest.approx(
            brute_force.drift_statistic(rows, columns, beta, indices)
        )

    residuals = store.read("schoenfeld_residuals").toPandas()
    for term, group in residuals.groupby("term"):
        assert dict(zip(group.day, group.n_events)) == dict(
            rows.stop_day[rows.event == 1].value_counts()
        )
        assert group.residual.sum() == pytest.approx(0, abs=1e-6)
        assert np.average(group.local_beta, weights=group.n_events) == pytest.approx(
            beta[TERMS.index(term)]
        )


def test_rejects_proportional_hazards_for_waning_but_not_constant_effect(spark):
    rng, n = np.random.default_rng(2), 5000
    exposed, older = rng.binomial(1, 0.5, (2, n))
    daily_hazard = (
        0.005 * (1 + older) * np.where(exposed, np.linspace(0.2, 1.2, 100)[:, None], 1)
    )
    events = rng.random((100, n)) < daily_hazard
    stop_day = np.where(events.any(axis=0), events.argmax(axis=0) + 1, 100)
    result = run_diagnostics(
        spark,
        stop_day=stop_day,
        event=events.any(axis=0).astype(int),
        exposed=exposed,
        older=older,
        same=3,
    )
    tests = index_by_key(result.drift_tests(spark), "term")
    assert (
        max(tests["exposed"]["p_value"], tests["global"]["p_value"]) < 1e-10
        and tests["older"]["p_value"] > 0.01
    )
    assert (
        list(tests["same"].values()) == ["same", 0, None, None]
        and tests["global"]["df"] == 2
    )
    residuals = result.residual_table(spark).where("term = 'exposed'").toPandas()
    assert (
        residuals.local_beta[residuals.day <= 20].mean()
        < -0.9
        < -0.2
        < residuals.local_beta[residuals.day > 80].mean()
    )


def test_matches_hand_computed_example(spark):
    """Both risk sets are half exposed, so each has variance 1/4 and the two events have residuals of +/-1/2."""
    result = run_diagnostics(
        spark, stop_day=[1, 1, 3, 3], event=[1, 0, 0, 1], exposed=[1, 0, 1, 0]
    )
    residuals = sorted_rows(
        result.residual_table(spark), "day", "residual", "local_beta"
    )
    assert residuals == [pytest.approx((1, 0.5, 2)), pytest.approx((3, -0.5, -2))]
    assert (
        sorted_rows(result.drift_tests(spark), "chi_square", "p_value")
        == [pytest.approx((2, 0.1572992))] * 2
    )


def test_single_event_day_returns_null_statistics(spark):
    result = run_diagnostics(
        spark, stop_day=5, event=[1, 0, 0, 1], exposed=[1, 0, 1, 0]
    )
    assert sorted_rows(result.drift_tests(spark)) == [
        ("exposed", 1, None, None),
        ("global", 1, None, None),
    ]


def test_empty_cohort_warns_and_returns_null_statistics(spark, empty_dir):
    with pytest.warns(ConvergenceWarning):
        assert (
            sorted_rows(
                cox_model_diagnostics(spark, empty_dir), "df", "chi_square", "p_value"
            )
            == [(0, None, None)] * 7
        )


@pytest.mark.parametrize(
    ("df", "critical"), [(1, 3.841459), (2, 5.991465), (5, 11.070498), (6, 12.591587)]
)
def test_chi_square_p_value_matches_published_critical_values(df, critical):
    assert [
        chi_square_p_value(value, df) for value in (0, critical, 1e6)
    ] == pytest.approx([1, 0.05, 0])
