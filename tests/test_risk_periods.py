"""Tests for the self-controlled case series with multiple risk periods per dose, adjusted for season and age."""

import numpy as np
import pandas as pd
import pytest

from cohortline.errors import ConvergenceWarning
from cohortline.models.conditional_poisson import fit_conditional_poisson
from cohortline.operators.risk_periods import DOSE_PERIODS
from cohortline.queries.incidence import dose_period_time, vaccine_safety_profile
from tests import brute_force
from tests.members import (
    HPV4,
    claim,
    dose,
    resolve_date,
    eligible_member,
    write_members,
)
from tests.support import index_by_key, expected, sorted_rows
from tests.test_case_series import acute
from tests.test_competing_risks import to_spark_df


def test_overlapping_periods_match_hand_calculation(result):
    """The second quarter starts on day 90. The day-90 dose overlaps the risk periods of the day-80 dose."""
    doses = [dose(-20), dose(80), dose(80), claim(90, HPV4), dose(None)]
    members = {
        "A": [*eligible_member(100), *doses, *map(acute, (0, 8, 9, 89, 90, 90, 101))],
        "no event": [*eligible_member(), dose(5)],
    }
    assert result("dose_period_time", **members) == [
        ("A", "baseline", 2011, 1, 57, 1),
        ("A", "before_dose", 2011, 1, 14, 0),
        ("A", "days_15_to_28", 2011, 1, 8, 1),
        ("A", "days_1_to_7", 2011, 1, 7, 0),
        ("A", "days_1_to_7", 2011, 2, 7, 0),
        ("A", "days_8_to_14", 2011, 1, 2, 1),
        ("A", "days_8_to_14", 2011, 2, 3, 0),
        ("A", "dose_day", 2011, 1, 1, 0),
        ("A", "dose_day", 2011, 2, 1, 1),
    ]


def test_fit_matches_poisson_model_with_member_fixed_effects(spark):
    rng = np.random.default_rng(3)
    member_ids = np.arange(600) % 40
    cells = pd.DataFrame(
        {
            "member_id": member_ids,
            "days": rng.integers(1, 9, 600),
            "a": rng.normal(size=600),
        }
    )
    cells["b"] = rng.binomial(1, 0.3, 600)
    cells["events"] = rng.poisson(
        cells.days * np.exp(0.3 * cells.a - 0.5 * cells.b + member_ids / 40 - 1)
    )
    fit = fit_conditional_poisson(
        to_spark_df(spark, cells),
        {"a": "a + 2000", "b": "b = 1", "fixed": "member_id / 7"},
    )
    x = np.column_stack([cells.a, cells.b, np.eye(40)[member_ids]])
    reference_fit = brute_force.poisson(
        x, cells.events.to_numpy(), cells.days.to_numpy()
    )
    assert (
        fit.coefficients[:2] == pytest.approx(reference_fit.beta[:2])
        and fit.estimate("fixed")["beta"] is None
    )
    assert fit.covariance[:2, :2] == pytest.approx(reference_fit.covariance[:2, :2])


def test_recovers_true_rate_ratios_under_seasonal_confounding(spark, tmp_path):
    rng = np.random.default_rng(4)
    members = {}
    n_cases = 0
    in_autumn = np.array([resolve_date(day).month >= 10 for day in range(731)])
    for i in range(700):
        dose_day = int(rng.integers(290, 330))
        rates = rng.uniform(0.002, 0.02) * np.where(in_autumn, 4, 1)
        rates[dose_day + 1 : dose_day + 8] *= 3
        rates[dose_day - 14 : dose_day] *= 0.5
        event_days = np.flatnonzero(rng.random(731) < rates).tolist()
        members[f"M{i}"] = [
            *eligible_member(730),
            dose(dose_day),
            *map(acute, event_days),
        ]
        n_cases += any(day > 0 for day in event_days)
    folder = write_members(tmp_path, **members)
    estimates = index_by_key(vaccine_safety_profile(spark, folder), "term")
    true_ratios = {
        "before_dose": 0.5,
        "days_1_to_7": 3,
        "days_15_to_28": 1,
        "quarter_2": 1,
        "quarter_4": 4,
        "per_year": 1,
    }
    assert {
        term: estimates[term]["rate_ratio"] for term in true_ratios
    } == pytest.approx(true_ratios, rel=0.15)
    assert (estimates["days_1_to_7"]["n_days"], estimates["per_year"]["n_days"]) == (
        n_cases * 7,
        n_cases * 730,
    )
    cells = spark.createDataFrame(expected(folder, "dose_period_time"))
    unadjusted = fit_conditional_poisson(
        cells, {name: f"period = '{name}'" for name in DOSE_PERIODS}
    )
    assert np.exp(unadjusted.estimate("days_15_to_28")["beta"]) > 2


def test_empty_tables_warn_and_invalid_periods_raise(spark, empty_dir):
    with pytest.warns(ConvergenceWarning):
        assert [
            row[1:] for row in sorted_rows(vaccine_safety_profile(spark, empty_dir))
        ] == [(0, 0, None, None, None)] * 9
    with pytest.raises(ValueError, match="ends before"):
        dose_period_time(spark, empty_dir, periods={"backward": (7, 1)})
