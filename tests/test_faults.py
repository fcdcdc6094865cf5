"""Tests for injecting miscoded registry records and detecting exactly those records."""

import pyarrow.parquet as pq
import pytest

from cohortline.config import HPV_PRODUCTS
from cohortline.operators.faults import MiscodingSpec, inject_miscoding, score_detection
from cohortline.operators.reconciliation import select_flagged_records, reconcile
from cohortline.queries.registry import detector_check, registry_fault_injection
from tests.awkward import MARKET_AVAILABILITY
from tests.support import day, expected, sorted_rows

EARLY_DOSE = {"source": "IIS_ALDER", "cvx_code": 62, "dose_date": day("2015-03-01")}


@pytest.fixture
def market(table):
    return table("product_availability", *MARKET_AVAILABILITY)


def test_injection_recodes_only_candidates_and_stores_ground_truth(
    spark, data_dir, store
):
    registry = pq.read_table(f"{data_dir}/vaccine_registry.parquet")
    result = registry_fault_injection(spark, data_dir, store.folder).toArrow()
    unchanged_cols = ("registry_id", "member_id", "dose_date", "source")
    assert sorted_rows(result, *unchanged_cols, "original_cvx") == sorted_rows(
        registry, *unchanged_cols, "cvx_code"
    )
    rows = result.to_pylist()
    tampered = [row for row in rows if row["tampered"]]
    assert len(tampered) == (3 * len(rows) + 50) // 100
    assert all(
        row["cvx_code"] == (165 if row["tampered"] else row["original_cvx"])
        for row in rows
    )
    assert {(row["source"], row["original_cvx"]) for row in tampered} == {
        ("IIS_ALDER", 62),
        ("IIS_ALDER", 118),
    }
    assert max(row["dose_date"] for row in tampered) < day("2015-03-02")
    assert sorted_rows(store.read("fault_truth"), "seed", "n_planted") == [
        (123, len(tampered))
    ]
    assert sorted_rows(store.read("fault_truth_records"), "registry_id") == sorted(
        (r["registry_id"],) for r in tampered
    )
    assert store.read("tampered_registry").columns == registry.column_names


def test_sampling_is_uniform_and_depends_only_on_seed(table, market):
    doses = [{**EARLY_DOSE, "registry_id": f"{n:04d}"} for n in range(1000)]
    doses += 500 * [{**EARLY_DOSE, "registry_id": "c"}]

    def get_tampered_ids(registry, seed):
        fault = inject_miscoding(registry, market, MiscodingSpec(rate=0.2, seed=seed))
        return [
            registry_id
            for (registry_id,) in sorted_rows(
                fault.rows.filter("tampered"), "registry_id"
            )
        ]

    tampered_ids = get_tampered_ids(table("vaccine_registry", *doses), seed=1)
    assert (len(tampered_ids), tampered_ids.count("c")) == (300, 100)
    assert 75 < sum(registry_id < "0500" for registry_id in tampered_ids) < 125
    assert (
        get_tampered_ids(
            table("vaccine_registry", *reversed(doses)).repartition(3), seed=1
        )
        == tampered_ids
    )
    assert get_tampered_ids(table("vaccine_registry", *doses), seed=2) != tampered_ids


@pytest.mark.parametrize(
    ("n_candidates", "n_others", "n_planted"),
    [(10, 40, 2), (10, 39, 1), (2, 200, 2), (0, 50, 0)],
)
def test_fault_count_rounds_half_up_and_is_capped_at_candidate_count(
    table, market, n_candidates, n_others, n_planted
):
    launch_day_dose = {**EARLY_DOSE, "dose_date": day("2015-03-02")}
    registry = table(
        "vaccine_registry", *n_candidates * [EARLY_DOSE], *n_others * [launch_day_dose]
    )
    assert (
        inject_miscoding(registry, market, MiscodingSpec())
        .rows.filter("tampered")
        .count()
        == n_planted
    )


def test_both_checks_flag_exactly_the_injected_records_in_clean_registry(table, market):
    members = [{"member_id": f"M{n}"} for n in range(200)]
    registry = table(
        "vaccine_registry", *({**EARLY_DOSE, **member} for member in members)
    )
    claims = table(
        "medical_claims", *({"proc_code": "90649", **member} for member in members)
    )
    df = inject_miscoding(registry, market, MiscodingSpec()).rows
    flagged = select_flagged_records(
        reconcile(df.select(registry.columns), claims, market, HPV_PRODUCTS)
    )
    assert sorted_rows(flagged, "registry_id", "member_id") == sorted_rows(
        df.filter("tampered"), "registry_id", "member_id"
    )
    assert sorted_rows(flagged, "source", "reason") == 6 * [
        ("IIS_ALDER", "availability+cross-source")
    ]


def test_detector_finds_all_injected_faults_in_dirty_data(spark, data_dir, store):
    (score,) = detector_check(spark, data_dir, store.folder).collect()
    injected = sorted_rows(store.read("fault_truth_records"), "member_id")
    flagged_after = expected(
        data_dir,
        "qc_flagged_records",
        vaccine_registry=store.read("tampered_registry").toArrow(),
    )
    assert score[:5] == (len(injected), len(injected), 0, 0, 1)
    assert score.n_flagged_before == expected(data_dir, "qc_flagged_records").num_rows
    assert score.n_flagged_after == flagged_after.num_rows
    assert score.n_members_caught == len(set(injected))
    assert 0 < score.n_both_tests <= score.n_planted


def test_score_detection_counts_false_negatives_and_false_positives(table):
    def make_df(*ids):
        df = table(
            "vaccine_registry",
            *({**EARLY_DOSE, "registry_id": id_, "member_id": id_} for id_ in ids),
        )
        return df.selectExpr("*", "'availability' AS reason")

    score = score_detection(
        make_df("hit", "hit", "miss"),
        make_df("old"),
        make_df("hit", "hit", "old", "new"),
    ).first()
    assert (score.n_caught, score.n_missed, score.n_false_alarms) == (2, 1, 1)
    assert (
        score.n_members_caught,
        score.n_members_missed,
        score.n_members_false_alarms,
    ) == (1, 1, 1)
