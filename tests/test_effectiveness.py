"""Tests that compare the model queries with brute-force fits on the reference SQL output."""

import math
import warnings

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortline.errors import ConvergenceWarning
from cohortline.models.bootstrap import resample_follow_up
from cohortline.queries import effectiveness as queries
from cohortline.queries.plain_sql import load_sql
from cohortline.queries.study import ve_estimates
from cohortline.sources.schemas import INPUT_SCHEMAS, SERVICE_DATES
from tests import brute_force
from tests.support import index_by_key, day, expected, run_sql, write_tables

ADJUSTED = "adjusted (age, region, screening)"
COX_TERMS = [
    "exposed",
    "age_at_index",
    "region_northeast",
    "region_south",
    "region_west",
    "baseline_screen_n",
]

pytestmark = pytest.mark.filterwarnings("error::cohortline.errors.ConvergenceWarning")


def close(value):
    return pytest.approx(value, rel=1e-6, abs=1e-9)


def expected_pdf(data_dir, query_name):
    return expected(data_dir, query_name).to_pandas()


def assert_hazard_ratio(row, estimate, term=0):
    expected_hr = estimate.hazard_ratio(term)
    assert {name: row[name] for name in expected_hr} == close(expected_hr)
    if "ve_pct" in row:
        assert row["ve_pct"] == close(100 * (1 - expected_hr["hr"]))


def assert_crude_fit(row, intervals):
    events = [intervals.event[intervals.exposed == group].sum() for group in (1, 0)]
    assert [row["events_exposed"], row["events_unexposed"]] == events
    if all(events):
        assert_hazard_ratio(row, brute_force.cox(intervals, [intervals.exposed]))
    else:
        assert (row["hr"], row["hr_lci"], row["hr_uci"]) == (None, None, None)


def test_crude_and_adjusted_estimates(spark, data_dir):
    intervals = expected_pdf(data_dir, "person_time_intervals")
    result = index_by_key(ve_estimates(spark, data_dir), "model")
    expected_fits = {
        "crude": brute_force.cox(intervals, [intervals.exposed]),
        ADJUSTED: brute_force.fit_adjusted_cox(intervals),
    }
    assert result.keys() == expected_fits.keys()
    assert result["crude"]["n_events"] == intervals.event.sum()
    assert (
        result[ADJUSTED]["n_events"]
        == brute_force.filter_known_regions(intervals).event.sum()
    )
    for model, estimate in expected_fits.items():
        row = result[model]
        assert_hazard_ratio(row, estimate)
        assert (row["ve_lci"], row["ve_uci"]) == close(
            (100 * (1 - row["hr_uci"]), 100 * (1 - row["hr_lci"]))
        )
        z = estimate.beta[0] / math.sqrt(estimate.covariance[0, 0])
        assert row["p_value"] == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-5, abs=0
        )


def test_adjusted_model_is_stored_with_its_covariance(spark, data_dir, store):
    estimate = brute_force.fit_adjusted_cox(
        expected_pdf(data_dir, "person_time_intervals")
    )
    result = index_by_key(
        queries.cox_adjusted_model(spark, data_dir, store.folder), "term"
    )
    assert [result[term]["beta"] for term in COX_TERMS] == close(estimate.beta)
    assert [result[term]["hr"] for term in COX_TERMS] == close(np.exp(estimate.beta))
    assert [result[term]["std_error"] for term in COX_TERMS] == close(
        np.sqrt(np.diag(estimate.covariance))
    )
    assert [row["log_likelihood"] for row in result.values()] == close(
        6 * [estimate.log_likelihood]
    )
    stored = index_by_key(store.read("cox_covariance"), "term_a", "term_b")
    assert np.array(
        [[stored[a, b]["covariance"] for b in COX_TERMS] for a in COX_TERMS]
    ) == close(estimate.covariance)


def test_risk_scores(spark, data_dir):
    intervals = brute_force.filter_known_regions(
        expected_pdf(data_dir, "person_time_intervals")
    )
    beta = brute_force.fit_adjusted_cox(intervals).beta
    score = np.exp(
        np.column_stack([intervals.exposed, *brute_force.get_confounders(intervals)])
        @ beta
    )
    event_days = intervals.stop_day[
        (intervals.event == 1) & (intervals.stop_day <= 1826)
    ]
    baseline_hazard = sum(
        1 / score[(intervals.start_day < t) & (t <= intervals.stop_day)].sum()
        for t in event_days
    )
    members = expected_pdf(data_dir, "outcome_analysis_set")
    hazards = baseline_hazard * np.exp(
        np.column_stack(brute_force.get_confounders(members)) @ beta[1:]
    )
    result = index_by_key(queries.cox_risk_scores(spark, data_dir), "member_id")
    assert len(result) == len(members)
    for member, region, hazard in zip(members.member_id, members.region, hazards):
        expected_risks = (
            close(1 - np.exp(-hazard * np.exp([0, beta[0]])))
            if region in brute_force.REGIONS
            else [None, None]
        )
        assert [
            result[member]["risk_unexposed"],
            result[member]["risk_exposed"],
        ] == expected_risks


def test_recovery_check_passes_only_when_target_is_within_confidence_interval(
    spark, awkward_dir
):
    estimate = brute_force.fit_adjusted_cox(
        expected_pdf(awkward_dir, "person_time_intervals")
    )
    std_error = math.sqrt(estimate.covariance[0, 0])
    for z_score, recovered in [(1.9, True), (-2.0, False)]:
        target = math.exp(estimate.beta[0] - z_score * std_error)
        (row,) = queries.ve_recovery_check(
            spark, awkward_dir, target_hr=target
        ).collect()
        assert_hazard_ratio(row.asDict(), estimate)
        assert (row.target_hr, row.z_score, row.recovered) == (
            target,
            close(z_score),
            recovered,
        )


def test_extreme_screening_count_at_first_event_does_not_overflow(
    spark, sample_dir, tmp_path
):
    member = {"member_id": "heavily screened"}
    tables = {
        "member_demographics": [
            {**member, "birth_year": 1980, "sex": "F", "region": "West"}
        ],
        "enrollment": [
            {
                **member,
                "enroll_start": day("2010-01-01"),
                "enroll_end": day("2015-01-01"),
            }
        ],
        "medical_claims": [
            *6000 * [{**member, "claim_date": day("2010-06-01"), "proc_code": "88175"}],
            {**member, "claim_date": day("2011-01-02"), "dx_code": "D06.9"},
        ],
    }
    tied_member_ids = (
        expected_pdf(sample_dir, "outcome_analysis_set")
        .query("time_days == 1")
        .member_id.tolist()
    )
    for name in INPUT_SCHEMAS:
        rows = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        tables[name] = [
            *tables.get(name, []),
            *(row for row in rows if row.get("member_id") not in tied_member_ids),
        ]
    folder = write_tables(tmp_path, **tables)
    estimate = brute_force.fit_adjusted_cox(
        expected_pdf(folder, "person_time_intervals")
    )
    result = index_by_key(queries.cox_adjusted_model(spark, folder), "term")
    assert 6000 * estimate.beta[-1] > 710
    assert [result[term]["beta"] for term in COX_TERMS] == close(estimate.beta)


def test_adjustment_for_comorbidity_proxies(spark, awkward_dir):
    rows = expected_pdf(awkward_dir, "person_time_intervals").merge(
        expected_pdf(awkward_dir, "baseline_covariates")
    )
    rows = brute_force.filter_known_regions(rows)
    estimate = brute_force.cox(
        rows,
        [
            rows.exposed,
            *brute_force.get_confounders(rows),
            rows.n_diagnoses,
            rows.n_drugs,
        ],
    )
    hrs_without_proxies = [
        *map(close, np.exp(brute_force.fit_adjusted_cox(rows).beta)),
        None,
        None,
    ]
    result = index_by_key(queries.ve_comorbidity_adjusted(spark, awkward_dir), "term")
    assert len(result) == 8
    for i, term in enumerate([*COX_TERMS, "n_diagnoses", "n_drugs"]):
        row = result[term]
        assert term == "exposed" or row.pop("ve_pct") is None
        assert_hazard_ratio(row, estimate, i)
        assert (row["n_events"], row["hr_without_proxies"]) == (
            rows.event.sum(),
            hrs_without_proxies[i],
        )


def test_each_data_cut_matches_rerun_on_rows_received_by_cut_date(spark, data_dir):
    with warnings.catch_warnings(action="ignore", category=ConvergenceWarning):
        result = index_by_key(queries.study_data_cuts(spark, data_dir), "cut_date")
    assert sorted(result) == [day(f"{year}-12-31") for year in range(2006, 2025)]
    for year in (2006, 2010, 2016, 2023, 2024):
        cut_date = day(f"{year}-12-31")
        as_of_filter = [("received_date", "<=", cut_date)]
        snapshot = {
            name: pq.read_table(f"{data_dir}/{name}.parquet", filters=as_of_filter)
            for name in SERVICE_DATES
        }
        cohort, intervals = (
            run_sql(
                data_dir,
                load_sql(name).replace("2023-12-31", f"{min(year, 2023)}-12-31"),
                **snapshot,
            ).to_pandas()
            for name in ("cohort_build", "person_time_intervals")
        )
        groups = [intervals[intervals.exposed == exposed] for exposed in (1, 0)]
        totals = [
            *(rows.event.sum() for rows in groups),
            *((rows.stop_day - rows.start_day).sum() for rows in groups),
        ]
        assert list(result[cut_date].values())[1:6] == [len(cohort), *totals]
        if not all(totals):
            assert result[cut_date]["hr"] is None
        elif year > 2010:
            assert_hazard_ratio(
                result[cut_date], brute_force.fit_adjusted_cox(intervals)
            )


def test_estimates_without_flagged_records(spark, awkward_dir):
    intervals = expected_pdf(awkward_dir, "scenario_intervals")
    result = index_by_key(
        queries.ve_excluding_flagged(spark, awkward_dir), "scenario", "model"
    )
    assert len(result) == 4
    for (scenario, model), row in result.items():
        subset = intervals[intervals.scenario == scenario]
        subset = (
            subset if model == "crude" else brute_force.filter_known_regions(subset)
        )
        assert row["n_events"] == subset.event.sum()
        assert (
            row["exposed_days"]
            == (subset.exposed * (subset.stop_day - subset.start_day)).sum()
        )
        estimate = (
            brute_force.cox(subset, [subset.exposed])
            if model == "crude"
            else brute_force.fit_adjusted_cox(subset)
        )
        assert_hazard_ratio(row, estimate)


def test_estimates_by_product(spark, data_dir):
    intervals = brute_force.filter_known_regions(
        expected_pdf(data_dir, "scenario_intervals")
    )
    result = index_by_key(queries.ve_by_product(spark, data_dir), "scenario", "product")
    assert len(result) == 9
    products = ["HPV2", "HPV4", "HPV9"]
    for scenario, rows in intervals[intervals["product"] != "unknown"].groupby(
        "scenario"
    ):
        estimate = brute_force.cox(
            rows,
            [
                *(rows["product"] == p for p in products),
                *brute_force.get_confounders(rows),
            ],
        )
        for term, product in enumerate(products):
            assert (
                result[scenario, product]["n_events"]
                == rows.event[rows["product"] == product].sum()
            )
            assert_hazard_ratio(result[scenario, product], estimate, term)


def test_estimates_by_dose_count(spark, data_dir):
    rows = brute_force.filter_known_regions(
        expected_pdf(data_dir, "dose_count_intervals")
    )
    estimate = brute_force.cox(
        rows,
        [*(rows.doses == n for n in (1, 2, 3)), *brute_force.get_confounders(rows)],
    )
    result = index_by_key(queries.ve_by_dose_count(spark, data_dir), "doses")
    for term, doses in enumerate(["one", "two", "three_plus"]):
        assert result[doses]["n_events"] == rows.event[rows.doses == term + 1].sum()
        assert_hazard_ratio(result[doses], estimate, term)


def test_estimates_by_subgroup(spark, data_dir):
    rows = expected_pdf(data_dir, "person_time_intervals")
    prevalent_users = rows.member_id[(rows.exposed == 1) & (rows.start_day == 0)]
    subgroups = {
        **{
            f"region_{region.lower()}": rows.region == region
            for region in brute_force.REGIONS
        },
        "age_18_26": rows.age_at_index.between(18, 26),
        "age_27_45": rows.age_at_index.between(27, 45),
        "age_46_plus": rows.age_at_index >= 46,
        "new_users": ~rows.member_id.isin(prevalent_users),
    }
    result = index_by_key(queries.ve_by_subgroup(spark, data_dir), "subgroup")
    assert result.keys() == subgroups.keys()
    for name, mask in subgroups.items():
        assert result[name]["n_members"] == rows.member_id[mask].nunique()
        assert_crude_fit(result[name], rows[mask])


def test_estimates_by_followup_period(spark, data_dir):
    rows = expected_pdf(data_dir, "person_time_intervals")
    result = index_by_key(queries.ve_by_followup_period(spark, data_dir), "first_day")
    assert len(result) == 4
    for first_day, last_day in [(1, 365), (366, 1096), (1097, 1826), (1827, 99_999)]:
        clipped = rows.assign(
            start_day=rows.start_day.clip(lower=first_day - 1),
            stop_day=rows.stop_day.clip(upper=last_day),
            event=rows.event * (rows.stop_day <= last_day),
        ).query("stop_day > start_day")
        assert (
            result[first_day]["person_days"]
            == (clipped.stop_day - clipped.start_day).sum()
        )
        assert_crude_fit(result[first_day], clipped)


def test_poisson_rate_model(spark, data_dir):
    cells = expected_pdf(data_dir, "incidence_by_age_and_year")
    terms = {
        "intercept": np.ones(len(cells)),
        "exposed": cells.exposed,
        "age_27_45": cells.age_band == "27_45",
        "age_46_plus": cells.age_band == "46_plus",
        "year": cells.calendar_year - 2015,
    }
    x = np.column_stack(list(terms.values()))
    estimate = brute_force.poisson(
        x, cells.events.to_numpy(), cells.person_days.to_numpy() / 365_250
    )
    result = index_by_key(queries.adjusted_rate_model(spark, data_dir), "term")
    assert [result[term]["beta"] for term in terms] == close(estimate.beta)
    assert [result[term]["rate_ratio"] for term in terms] == close(
        np.exp(estimate.beta)
    )
    assert [result[term]["std_error"] for term in terms] == close(
        np.sqrt(np.diag(estimate.covariance))
    )


def weighted_members(data_dir):
    members = brute_force.filter_known_regions(
        expected_pdf(data_dir, "outcome_analysis_set")
    )
    treated = (members.exposure_onset_date == members.index_date).to_numpy(int)
    x = np.column_stack([np.ones(len(members)), *brute_force.get_confounders(members)])
    propensity = 1 / (1 + np.exp(-x @ brute_force.fit_logistic(x, treated).beta))
    clipped = propensity.clip(0.01, 0.99)
    weight = np.where(
        treated, treated.mean() / clipped, (1 - treated.mean()) / (1 - clipped)
    )
    return members.assign(treated=treated, propensity=propensity, weight=weight)


def test_propensity_scores(spark, data_dir, store):
    columns = ["treated", "propensity", "weight"]
    expected_scores = weighted_members(data_dir).sort_values("member_id")
    result = (
        queries.propensity_scores(spark, data_dir, store.folder)
        .toArrow()
        .to_pandas()
        .sort_values("member_id")
    )
    assert list(result.member_id) == list(expected_scores.member_id)
    assert result[columns].to_numpy() == close(expected_scores[columns].to_numpy())
    assert store.read("propensity_coefficients").count() == 6


def test_covariate_balance_after_weighting(spark, awkward_dir):
    members = weighted_members(awkward_dir).assign(
        region_west=lambda pdf: 1 * (pdf.region == "West")
    )
    groups = [members[members.treated == treated] for treated in (1, 0)]
    result = index_by_key(
        queries.weighted_covariate_balance(spark, awkward_dir), "covariate"
    )
    for covariate in ("age_at_index", "baseline_screen_n", "region_west"):
        means = [np.average(group[covariate], weights=group.weight) for group in groups]
        pooled_std = np.sqrt(
            np.mean(
                [np.cov(group[covariate], aweights=group.weight) for group in groups]
            )
        )
        expected_values = [
            *map(len, groups),
            *means,
            (means[0] - means[1]) / pooled_std,
        ]
        assert list(result[covariate].values())[1:] == close(expected_values)


def test_propensity_weighted_estimate(spark, data_dir):
    first_intervals = expected_pdf(data_dir, "person_time_intervals").query(
        "start_day == 0"
    )
    rows = first_intervals.merge(weighted_members(data_dir)[["member_id", "weight"]])
    (row,) = queries.ve_propensity_weighted(spark, data_dir).collect()
    assert (row.n_members, row.n_events) == (len(rows), rows.event.sum())
    assert row.effective_n == close(rows.weight.sum() ** 2 / (rows.weight**2).sum())
    assert_hazard_ratio(row.asDict(), brute_force.fit_weighted_cox(rows))


def test_bootstrap_interval_approximates_wald_interval_on_sample_data(
    spark, sample_dir
):
    intervals = expected_pdf(sample_dir, "person_time_intervals")
    estimate = brute_force.cox(intervals, [intervals.exposed])
    std_error = math.sqrt(estimate.covariance[0, 0])
    wald = estimate.hazard_ratio()
    (row,) = queries.ve_bootstrap_interval(spark, sample_dir).collect()
    assert (row.hr, row.n_replicates, row.n_usable) == (close(wald["hr"]), 200, 200)
    assert row.boot_se == pytest.approx(std_error, rel=0.2)
    assert abs(math.log(row.boot_lci / wald["hr_lci"])) < 0.7 * std_error
    assert abs(math.log(row.boot_uci / wald["hr_uci"])) < 0.7 * std_error


def test_bootstrap_summary_matches_brute_force_replicate_fits(spark, awkward_dir):
    members = spark.createDataFrame(expected(awkward_dir, "outcome_analysis_set"))
    betas = []
    for _, replicate in (
        resample_follow_up(members, 12, seed=1)
        .toArrow()
        .to_pandas()
        .groupby("replicate")
    ):
        sample = replicate.loc[replicate.index.repeat(replicate.copies)]
        unexposed = sample.assign(
            exposed=0, start_day=0, stop_day=sample.unexposed_days
        )
        exposed = sample.assign(
            exposed=1, start_day=sample.unexposed_days, stop_day=sample.time_days
        )
        rows = pd.concat([unexposed, exposed], ignore_index=True).query(
            "stop_day > start_day"
        )
        rows = rows.assign(event=rows.event * (rows.stop_day == rows.time_days))
        betas.append(brute_force.cox(rows, [rows.exposed]).beta[0])
    original, *refits = betas
    expected_row = (
        math.exp(original),
        12,
        12,
        np.std(refits, ddof=1),
        *np.percentile(np.exp(refits), [2.5, 97.5]),
    )
    assert tuple(
        queries.ve_bootstrap_interval(spark, awkward_dir, n_replicates=12).first()
    ) == close(expected_row)


def test_bias_analysis_uses_as_recorded_estimates_as_baseline(spark, awkward_dir):
    recorded = index_by_key(
        queries.ve_by_product(spark, awkward_dir).where("scenario = 'as_recorded'"),
        "product",
    )
    result = index_by_key(
        queries.misclassification_bias_analysis(spark, awkward_dir),
        "product",
        "correction",
    )
    assert len(result) == 12
    for (product, correction), row in result.items():
        assert row["n_events"] == recorded[product]["n_events"]
        assert (
            row["hr_lci"]
            < row["bias_lci"]
            <= row["hr"]
            <= row["bias_uci"]
            < row["hr_uci"]
        )
        assert row["ve_shift"] == close(row["ve_pct"] - recorded[product]["ve_pct"])
        assert (row["bias_lci"] == close(row["bias_uci"])) == (correction == "none")
