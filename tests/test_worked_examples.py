"""Query tests on small member datasets with hand-calculated expected values."""

from tests.members import (
    HPV2,
    HPV4,
    HPV4_NDC,
    HPV9,
    with_values,
    claim,
    death,
    dose,
    fill,
    resolve_date,
    outcome,
    with_received_date,
    span,
    eligible_member,
)
from tests.support import day


def test_outcome_takes_precedence_over_same_day_death_and_risk_set_includes_censoring_day(
    result,
):
    assert result(
        "competing_risk_incidence",
        a=[*eligible_member(), outcome(10), death(10)],
        b=[*eligible_member(20), death(21)],
        c=[*eligible_member(), death(20)],
        d=[*eligible_member(), outcome(30)],
        e=eligible_member(40),
    ) == [
        ("unvaccinated", 10, 5, 1, 0, 20, 0),
        ("unvaccinated", 20, 4, 0, 1, 20, 20),
        ("unvaccinated", 30, 2, 1, 0, 50, 20),
        ("unvaccinated", 40, 1, 0, 0, 50, 20),
    ]


def test_landmark_includes_same_day_onset_and_excludes_same_day_exit(result):
    assert result(
        "landmark_incidence",
        leaves=[*eligible_member(), outcome(180)],
        onset_on_180=[*eligible_member(365), dose(166)],
        onset_on_181=[*eligible_member(2000), dose(167), outcome(180 + 1096)],
        never=[*eligible_member(2000), outcome(180 + 1097)],
    ) == [
        (180, 0, 2, 2, 2193, 50),
        (180, 1, 1, 0, 185, 0),
        (365, 0, 1, 1, 912, 100),
        (365, 1, 1, 1, 911, 100),
        (730, 0, 1, 1, 547, 100),
        (730, 1, 1, 1, 546, 100),
    ]


def test_registry_capture_matches_doses_within_seven_days_inclusive(result):
    assert result(
        "registry_capture_rate",
        same_day=[claim(100, HPV4), fill(100, HPV4_NDC), dose(100, None)],
        serves_two=[claim(100, HPV4), fill(114, HPV4_NDC), dose(107), dose(107)],
        too_far=[claim(100, HPV4), claim(None, HPV4), dose(92), dose(108), dose(None)],
        over_new_year=[claim(-1, HPV2), dose(0, 118)],
    ) == [(2010, "HPV2", 1, 0, 1, 1, 100), (2011, "HPV4", 4, 1, 3, 2, 75)]


def test_two_and_three_dose_schedules_are_truncated_at_study_end(result):
    assert result(
        "dose_schedule",
        late=[dose("2023-07-04"), dose("2024-01-05"), dose(None, number=3)],
        later=[dose("2023-07-05")],
        three=[dose(0), dose(0), dose(50, number=4)],
    ) == [
        ("late", 1, 2, day("2023-07-04"), day("2023-07-04"), 0),
        ("late", 2, 2, day("2023-12-31"), day("2024-01-05"), 5),
        ("later", 1, 2, day("2023-07-05"), day("2023-07-05"), 0),
        ("three", 1, 3, resolve_date(0), resolve_date(0), 0),
        ("three", 2, 3, resolve_date(60), resolve_date(50), -10),
        ("three", 3, 3, resolve_date(180), None, None),
    ]


def test_product_by_calendar_selects_newest_available_product_with_inclusive_bounds(
    result,
):
    assert result(
        "product_by_calendar",
        a=[dose("2006-09-03")],
        b=[dose("2015-03-01", 165), dose("2015-03-02", 118)],
        c=[dose("2015-03-02"), claim("2015-03-02", HPV9)],
        d=[dose("2017-02-28")],
        e=[dose("2017-03-01", 165)],
        undated=[dose(None)],
    ) == [
        ("a", day("2006-09-03"), 0, None, None, False),
        ("b", day("2015-03-01"), 2, 118, "HPV2", False),
        ("c", day("2015-03-02"), 3, 165, "HPV9", True),
        ("d", day("2017-02-28"), 2, 165, "HPV9", False),
        ("e", day("2017-03-01"), 1, 165, "HPV9", True),
    ]


def test_provider_is_compared_with_same_specialty_peers(result):
    specialties = {"p": "GP", "q": "GP", "r": "gp", "s": None}
    assert result(
        "provider_coding_check",
        [
            {"provider_id": provider, "specialty": specialty}
            for provider, specialty in specialties.items()
        ],
        a=[
            *3 * [claim("2017-03-01", HPV4, provider="p")],
            claim("2015-03-02", HPV9, provider="q"),
        ],
        b=[
            claim("2017-02-28", HPV4, provider="p"),
            claim("2015-03-01", HPV9, provider="r"),
            claim(0, HPV9),
        ],
        c=[
            claim(0, HPV4, provider="s"),
            claim(0, HPV9, provider="unknown"),
            claim(None, HPV9, provider="s"),
        ],
    ) == [
        ("p", "GP", 4, 2, 3, 0.75, 0),
        ("q", "GP", 1, 1, 0, 0, 0.75),
        ("r", "gp", 1, 1, 1, 1, None),
        ("s", None, 1, 1, 0, 0, 1),
        ("unknown", None, 1, 1, 1, 1, 0),
    ]


def test_covered_days_are_deduplicated_per_plan_and_clipped_to_study_period(result):
    assert result(
        "enrolled_members_by_month",
        a=[
            span("2005-06-01", "2006-01-10", "X"),
            span("2006-01-05", "2006-01-12", "X"),
            span(-1826, -1826),
        ],
        b=[
            span("2006-01-31", "2006-02-01", "X"),
            span("2006-02-03", "2006-02-03", "X"),
            span(5, 4, "X"),
        ],
        c=[span("2023-12-31", "2099-12-31", "x"), span(0, None, "x")],
    ) == [
        (day("2006-01-01"), None, 1, 1),
        (day("2006-01-01"), "X", 2, 13),
        (day("2006-02-01"), "X", 1, 2),
        (day("2023-12-01"), "x", 1, 1),
    ]


def test_miscoded_dose_reallocates_person_time_between_products(result):
    assert result(
        "product_person_time",
        miscoded=[*eligible_member(), dose(86, 165), claim(186, HPV4), outcome(500)],
        tied=[*eligible_member(100), dose(0, 999), fill(0, HPV4_NDC)],
    ) == [
        ("as_recorded", "HPV9", 1, 1, 400),
        ("as_recorded", "none", 1, 0, 100),
        ("as_recorded", "unknown", 1, 0, 100),
        ("exclude_flagged", "HPV4", 2, 1, 400),
        ("exclude_flagged", "none", 1, 0, 200),
        ("reclassified", "HPV4", 1, 1, 400),
        ("reclassified", "none", 1, 0, 100),
        ("reclassified", "unknown", 1, 0, 100),
    ]


def test_first_dose_is_validated_by_claim_within_seven_days(result):
    rows = result(
        "exposure_error_rates",
        wrong=[*eligible_member(), dose(10, 165), claim(17, HPV4), claim(17, HPV9)],
        right=[*eligible_member(), claim(2000, HPV9)],
        too_late=[*eligible_member(), dose(10, 165), claim(18, HPV2)],
        registry_only=[*eligible_member(), dose(10, None), claim(None, HPV4)],
        not_followed=[*eligible_member(0), claim(0, HPV2)],
    )
    assert {row[4:] for row in rows} == {(1, 1, 2, 0.125)} and {
        row[2:4] for row in rows[:6]
    } == {(0, None)}
    assert [row[:4] for row in rows[6:]] == [
        ("HPV9", "HPV2", 0, 0),
        ("HPV9", "HPV4", 1, 0.5),
        ("HPV9", "HPV9", 1, 0.5),
    ]


def test_confounder_screen_covers_baseline_start_through_index_date(result):
    assert result(
        "confounder_code_screen",
        exposed=[
            *eligible_member(),
            claim(0, HPV4, dx="on a dose"),
            claim(-365, dx="I10"),
            outcome(5),
        ],
        dosed_later=[
            *eligible_member(),
            dose(1),
            claim(0, dx="I10"),
            claim(0, dx="I10"),
            outcome(5),
        ],
        ill=[*eligible_member(), claim(-366, dx="I10"), outcome(5)],
        well=[*eligible_member(), claim(1, dx="I10"), fill(-5, ""), fill(None, "A")],
    ) == [
        ("dx_code", "I10", 2, 1, 2, 1, 0.3333, 2, 1.5),
        ("ndc", "", 1, 0, 0, 0, 0.3333, 0, 1.5),
    ]


def test_baseline_covariates_count_days_and_distinct_codes(result):
    visits = [
        claim(-366, "88175", "old"),
        claim(-365, dx=""),
        *2 * [claim(0, dx="I10")],
        claim(1, "88175"),
    ]
    fills = [fill(-365, "A"), fill(0, "A"), fill(0, "B", supply=0), fill(1, "C")]
    plans = [
        span(-10, 0, "b"),
        span(-10, 5, "a"),
        span(-20, 5, "A"),
        span(1, 5, "later"),
    ]
    assert result(
        "baseline_covariates", a=[*eligible_member(), *visits, *fills, *plans]
    ) == [("a", 2, 2, 0, 1, 366, "a")]


def test_first_code_is_minimum_on_earliest_date_including_int64_extremes(result):
    doses = [
        dose("1900-01-01", 2**63 - 1),
        dose("1900-01-02", -(2**63)),
        dose(None, 1),
        dose("1899-01-01", None),
    ]
    rows = result(
        "exposure_index",
        a=[*eligible_member(), *doses, claim(5, HPV9), claim(5, HPV2), claim(6, HPV4)],
        b=[*eligible_member(), dose(3, -(2**63)), dose(3, 62)],
    )
    assert [row[-3:] for row in rows] == [(4, 2**63 - 1, HPV2), (2, -(2**63), None)]


def test_feed_is_held_only_above_one_percent_threshold(result):
    def make_feed(source, n_valid):
        return [
            dose(0, 165, source=source),
            *n_valid * [dose(0, source=source)],
            claim(0, HPV4),
        ]

    assert result(
        "feed_release_gate", a=make_feed("at", 99), b=make_feed("over", 98)
    ) == [
        ("at", 100, 1, 100, 1, 1, "release"),
        ("over", 99, 1, 99, 1, 1, "hold"),
    ]


def test_data_cut_includes_cutoff_date_and_late_arriving_row_can_exclude_member(result):
    rows = result(
        "study_data_cuts",
        ill_before=[*eligible_member(), with_received_date(outcome(-5), "2013-01-01")],
        dosed=[
            *eligible_member(),
            with_received_date(dose(0), "2012-12-31"),
            with_received_date(outcome(400), "2012-12-31"),
        ],
    )
    assert [
        (cutoff_date.year, *metrics[:6]) for cutoff_date, *metrics in rows[4:8]
    ] == [
        (2010, 0, 0, 0, 0, 0, None),
        (2011, 2, 0, 0, 0, 728, None),
        (2012, 2, 1, 0, 400, 730, None),
        (2013, 1, 1, 0, 400, 0, None),
    ]


def test_approximate_covered_days_sum_raw_spans_without_deduplication(result):
    spans = [*2 * [span(0, 10)], span(5, 2), span(7, 7), span(0, None)]
    assert result(
        "feasibility_member_flags",
        a=[*eligible_member(100), *spans, fill(None, HPV4_NDC)],
    ) == [("a", "F", "West", 43, 482, False, True)]


def test_age_windows_are_clipped_and_retained_when_empty(result):
    assert result(
        "member_age_windows",
        a=[*eligible_member(), death(-365)],
        b=eligible_member(birth_year=1979),
        c=eligible_member(birth_year=2005)[:1],
        implausible=eligible_member(birth_year=1899),
    ) == [
        (
            "a",
            day("2006-09-04"),
            day("2006-12-31"),
            True,
            resolve_date(-365),
            resolve_date(-365),
            False,
        ),
        (
            "b",
            day("2006-09-04"),
            day("2005-12-31"),
            False,
            resolve_date(-365),
            resolve_date(1000),
            True,
        ),
        ("c", day("2016-01-01"), day("2023-12-31"), True, None, None, False),
    ]


def test_enrollment_span_split_bridges_gaps_up_to_45_days(result):
    assert result(
        "enrollment_span_split",
        a=[span(0, 5), span(200, 225)],
        b=[span(0, 226), span(300, 299)],
    ) == [
        ("a", 1, resolve_date(0), resolve_date(90), 45, True),
        ("a", 2, resolve_date(135), resolve_date(225), 45, True),
        ("b", 1, resolve_date(0), resolve_date(90), 46, False),
        ("b", 2, resolve_date(136), resolve_date(226), 46, False),
    ]


def test_null_dose_number_is_flagged_as_mismatch(result):
    doses = [
        *2 * [dose(0, number=1)],
        dose(60, number=2),
        dose(60),
        dose(None, number=3),
    ]
    assert result("dose_order_check", a=doses) == [
        ("a", resolve_date(0), 1, None, 2, False),
        ("a", resolve_date(60), 2, 60, 2, True),
    ]


def test_event_on_january_first_is_assigned_to_new_year_and_age_band(result):
    assert result(
        "incidence_by_age_and_year",
        a=[*eligible_member(birth_year=1985), dose(86), outcome(365)],
    ) == [
        (2011, "18_26", 0, 1, 100, 0, 0),
        (2011, "18_26", 1, 1, 264, 0, 0),
        (2012, "27_45", 1, 1, 1, 1, 365_250),
    ]


def test_event_within_onset_lag_is_classified_as_unexposed(result):
    assert result(
        "onset_lag_sweep",
        a=[*eligible_member(), dose(10), outcome(38)],
        prevalent=[*eligible_member(100), dose(0)],
    ) == [
        (0, 1, 128, 0, 10, None),
        (14, 1, 114, 0, 24, None),
        *((lag, 0, 100, 1, 38, 0) for lag in (28, 180, 365)),
    ]


def test_14_day_risk_window_excludes_day_15_after_fill(result):
    case_records = [
        *eligible_member(100),
        fill(-10, "A"),
        fill(0, "A"),
        claim(15, dx="R68.7"),
    ]
    assert result(
        "acute_risk_window_rates", ill=case_records, well=eligible_member(100)
    ) == [
        ("A", 14, 1, 14, 0, 101, 1, 0),
        ("A", 28, 1, 15, 1, 100, 0, None),
    ]


def test_washout_is_per_diagnosis_and_onset_day_is_unexposed(result):
    assert result(
        "outcome_wide_rates",
        on_onset=[*eligible_member(100), dose(6), claim(20, dx="X")],
        on_last_day=[*eligible_member(100), dose(0), claim(100, dx="X")],
        at_entry=[*eligible_member(100), claim(0, dx="X"), claim(5, dx="X")],
        afterwards=[*eligible_member(100), claim(101, dx="X"), claim(101, dx="Y")],
    ) == [("X", 3, 1, 100, 1, 120, 1.2)]


def test_availability_bounds_are_inclusive_and_only_claims_corroborate_doses(result):
    rows = result(
        "registry_reconciliation",
        a=[dose("2017-02-28"), dose("2017-03-01"), claim(None, HPV4)],
        b=[
            dose("2015-03-02", 165),
            dose("2015-03-01", 165),
            dose(None),
            dose(0, 999),
            fill(0, HPV4_NDC),
        ],
    )
    assert [row[-5:] for row in rows] == [
        ("HPV4", False, False, False, None),
        ("HPV4", True, False, True, "availability"),
        ("HPV9", False, True, True, "cross-source"),
        ("HPV9", True, True, True, "availability+cross-source"),
        ("HPV4", None, True, True, None),
        (None, None, True, True, None),
    ]


def test_reclassification_breaks_ties_by_earliest_claim_then_lowest_code(result):
    rows = result(
        "registry_reclassified",
        a=[dose(10, 165), claim(5, HPV2), claim(15, HPV4)],
        b=[dose(10, None), claim(900, HPV2), claim(900, HPV4)],
        c=[dose(10), claim(10, HPV2), claim(500, HPV4)],
        d=[dose(None, None), claim(0, HPV4)],
    )
    assert [row[3:] for row in rows] == [
        ("HPV9", True, "HPV2", "HPV2", True),
        (None, True, "HPV4", "HPV4", True),
        ("HPV4", False, "HPV2", "HPV4", False),
        (None, True, None, None, False),
    ]


def test_exposure_is_affected_only_if_flagged_dose_precedes_all_valid_records(result):
    assert result(
        "analysis_set_qc_flags",
        a=[*eligible_member(), dose(10, 165), dose(None, 165), claim(11, HPV4)],
        b=[*eligible_member(), dose(10, 165), claim(10, HPV4)],
        c=eligible_member(),
    ) == [
        ("a", "vaccinated", 0, 1000, 2, True, resolve_date(11), True),
        ("b", "vaccinated", 0, 1000, 1, True, resolve_date(10), False),
        ("c", "unvaccinated", 0, 1000, 0, False, None, False),
    ]


def test_qc_flag_is_set_in_quarter_dose_is_received_and_cleared_in_quarter_claim_is_received(
    result,
):
    rows = result(
        "qc_refresh_history",
        a=[
            with_received_date(dose(0), "2012-03-31"),
            with_received_date(claim(0, HPV4), "2012-04-01"),
        ],
    )
    assert rows[23:27] == [
        (day("2011-12-31"), 0, 0, 0, 0, 0, 0),
        (day("2012-03-31"), 1, 0, 1, 1, 1, 0),
        (day("2012-06-30"), 1, 0, 0, 0, 0, 1),
        (day("2012-09-30"), 1, 0, 0, 0, 0, 0),
    ]


def test_claim_in_one_day_enrollment_gap_is_outside_coverage(result):
    services = [claim(-1), claim(0), claim(11), claim(20), claim(None), fill(23, "A")]
    rows = result(
        "claims_outside_coverage",
        a=[span(0, 10), *2 * [span(12, 20)], *services],
        b=[span(5, 4), claim(5)],
    )
    assert [row[2:] for row in rows] == [
        ("a", resolve_date(-1), "before_first", 1),
        ("a", resolve_date(11), "in_gap", 1),
        ("b", resolve_date(5), "no_coverage", None),
        ("a", resolve_date(23), "after_last", 3),
    ]


def test_mortality_check_counts_only_services_after_earliest_death_date(result):
    services = [claim(5), *2 * [claim(6)], fill(None, "A"), dose(9)]
    assert result(
        "mortality_consistency",
        a=[death(5), death(5), death(9), span(0, 1), span(5, 5), *services],
        b=[death(0)],
    ) == [
        ("a", resolve_date(5), 2, True, 2, 0, 1),
        ("b", resolve_date(0), 1, False, 0, 0, 0),
    ]


def test_detects_duplicates_key_conflicts_and_orphan_references(result):
    duplicate_claims = [
        with_values(with_received_date(claim(0), received_day), claim_id="resent")
        for received_day in (1, 2)
    ]
    conflicting_claims = [
        with_values(claim(0, dx=dx), claim_id="reused") for dx in (None, "")
    ]
    members = {
        "a": [
            eligible_member()[0],
            *duplicate_claims,
            *conflicting_claims,
            claim(0, provider=""),
        ],
        "A": [claim(None)],
    }
    assert [row[1:] for row in result("duplicate_keys", **members)] == [
        ("resent", 2, 1, False),
        ("reused", 2, 2, True),
    ]
    assert [row[2:] for row in result("orphan_references", **members)] == [
        ("A", 1),
        ("", 1),
    ]
    assert dict(row[1:] for row in result("contract_quarantine", **members)) == dict(
        accepted=1, repeat=1, key_conflict=2, foreign_key=1, not_null=1
    )
    assert [
        row[1:] for row in result("data_contract_report", **members) if row[-1]
    ] == [
        ("foreign_key", "member_id", 6, 1),
        ("foreign_key", "provider_id", 6, 1),
        ("not_null", "claim_date", 6, 1),
        ("primary_key", "claim_id", 6, 2),
    ]


def test_covariate_balance_uses_sample_variances_and_exposure_at_entry(result):
    rows = result(
        "covariate_balance",
        a=[*eligible_member(), dose(0)],
        b=[*eligible_member(birth_year=1978), dose(-9)],
        c=[*eligible_member(birth_year=1976), dose(1)],
        d=eligible_member(birth_year=1972),
    )
    assert (rows[0], rows[-1]) == (
        ("age_at_index", 2, 2, 32, 37, -2.2361),
        ("region_west", 2, 2, 1, 1, None),
    )


def test_index_date_depends_on_allowed_gap_and_baseline_length(result):
    rows = result(
        "cohort_parameter_sweep",
        a=[eligible_member()[0], span(-365, -200), span(-170, 365)],
    )
    assert rows[:3] == [
        (1, 180, 1, 1, 355, 1),
        (1, 365, 1, 1, 170, 1),
        (1, 730, 0, 0, 0, 0),
    ]
    assert rows[3:6] == [
        (30, 180, 1, 1, 550, 1),
        (30, 365, 1, 1, 365, 1),
        (30, 730, 1, 1, 0, 1),
    ]


def test_claim_lines_are_numbered_by_member_date_and_claim_type_with_null_dates_last(
    result,
):
    assert result(
        "claims_union_renumber",
        a=[claim(None), fill(0, "A"), claim(0, "1")],
        B=[claim(9)],
    ) == [
        (1, "MC00000001", "B", resolve_date(9), "medical", "K2", None),
        (2, "MC00000002", "a", resolve_date(0), "medical", "K1", "1"),
        (3, "MC00000003", "a", resolve_date(0), "pharmacy", "K0", "A"),
        (4, "MC00000004", "a", None, "medical", "K0", None),
    ]
