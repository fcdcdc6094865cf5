"""Tests for one-to-one record linkage between registry doses and claims."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.operators.linkage import align_dose_sequences, link_doses
from cohortline.queries.registry import dose_linkage
from tests.members import HPV4, HPV9, claim, dose, resolve_date
from tests.support import expected, sorted_rows

DOSE_SETS = st.sets(
    st.tuples(st.integers(0, 24), st.sampled_from(["HPV2", "HPV4", None])), max_size=6
)

MEMBERS = {
    "one claim for two": [dose(0), dose(0), dose(4), claim(2, HPV4), claim(2, HPV4)],
    "product before nearness": [dose(0, 165), dose(6), claim(0, HPV4)],
    "number before product": [dose(0, 165), dose(8), claim(7, HPV4), claim(15, HPV9)],
    "too far": [dose(0, 999), claim(8, HPV4), dose(None), claim(0, "88175")],
}


def in_order(doses) -> list[tuple]:
    return sorted(doses, key=lambda record: (record[0], record[1] is None, record[1]))


def linkage_cost(links, doses, claims) -> tuple:
    """Return a cost to minimize: prefer more links, then more product matches, then a smaller total date gap."""
    pairs = [(doses[i], claims[j]) for i, j in links]
    n_product_matches = sum(a[1] == b[1] and a[1] is not None for a, b in pairs)
    return (
        -len(pairs),
        -n_product_matches,
        sum(abs(a[0] - b[0]) for a, b in pairs),
        list(links),
    )


def link_by_brute_force(doses, claims) -> list[tuple]:
    linkages = (
        list(zip(left, right))
        for size in range(min(len(doses), len(claims)) + 1)
        for left in combinations(range(len(doses)), size)
        for right in combinations(range(len(claims)), size)
    )
    valid_linkages = (
        links
        for links in linkages
        if all(abs(doses[i][0] - claims[j][0]) <= 7 for i, j in links)
    )
    return min(valid_linkages, key=lambda links: linkage_cost(links, doses, claims))


def link_by_dynamic_programming(doses, claims) -> list[tuple]:
    @cache
    def min_cost(i: int, j: int) -> tuple:
        if i == len(doses) or j == len(claims):
            return linkage_cost([], doses, claims)
        within_window = abs(doses[i][0] - claims[j][0]) <= 7
        link_costs = (
            [linkage_cost([(i, j), *min_cost(i + 1, j + 1)[-1]], doses, claims)]
            if within_window
            else []
        )
        return min(min_cost(i + 1, j), min_cost(i, j + 1), *link_costs)

    for i in reversed(range(len(doses))):
        min_cost(i, 0)
    return min_cost(0, 0)[-1]


@settings(max_examples=500, deadline=None)
@given(DOSE_SETS.map(in_order), DOSE_SETS.map(in_order))
def test_alignment_matches_brute_force(doses, claims):
    pairs = align_dose_sequences(doses, claims, 7)
    assert (
        [pair for pair in pairs if None not in pair]
        == link_by_brute_force(doses, claims)
        == link_by_dynamic_programming(doses, claims)
    )
    for side, records in enumerate((doses, claims)):
        assert sorted(pair[side] for pair in pairs if pair[side] is not None) == list(
            range(len(records))
        )


def test_dose_linkage_matches_reference_over_full_member_history(spark, data_dir):
    evidence_by_member = defaultdict(
        lambda: {"registry": set(), "claims": set(), "pharmacy": set()}
    )
    expected_links = Counter()
    for row in expected(data_dir, "exposure_evidence").to_pylist():
        if row["exposure_date"]:
            evidence_by_member[row["member_id"]][row["src"]].add(
                (row["exposure_date"].toordinal(), row["product"])
            )
    for member, evidence in evidence_by_member.items():
        doses, claims = in_order(evidence["registry"]), in_order(evidence["claims"])
        links = dict(link_by_dynamic_programming(doses, claims))
        expected_links.update(
            (member, *record, *(claims[links[i]] if i in links else [None] * 2))
            for i, record in enumerate(doses)
        )
        expected_links.update(
            (member, None, None, *record)
            for j, record in enumerate(claims)
            if j not in links.values()
        )
    actual = sorted_rows(dose_linkage(spark, data_dir).drop("status"))
    assert (
        Counter(
            (m, a and a.toordinal(), x, b and b.toordinal(), y)
            for m, a, x, b, y in actual
        )
        == expected_links
    )


def test_linkage_prioritizes_link_count_then_product_then_date_gap(result):
    assert result("dose_linkage", **MEMBERS) == [
        (
            "number before product",
            resolve_date(0),
            "HPV9",
            resolve_date(7),
            "HPV4",
            "product_differs",
        ),
        (
            "number before product",
            resolve_date(8),
            "HPV4",
            resolve_date(15),
            "HPV9",
            "product_differs",
        ),
        (
            "one claim for two",
            resolve_date(0),
            "HPV4",
            resolve_date(2),
            "HPV4",
            "agree",
        ),
        ("one claim for two", resolve_date(4), "HPV4", None, None, "registry_only"),
        (
            "product before nearness",
            resolve_date(0),
            "HPV9",
            None,
            None,
            "registry_only",
        ),
        (
            "product before nearness",
            resolve_date(6),
            "HPV4",
            resolve_date(0),
            "HPV4",
            "agree",
        ),
        ("too far", None, None, resolve_date(8), "HPV4", "claims_only"),
        ("too far", resolve_date(0), None, None, None, "registry_only"),
    ]


def test_product_agreement_summary(result):
    assert result("linked_product_agreement", **MEMBERS) == [
        ("agree", "HPV4", "HPV4", 2, 4.0, 0.5),
        ("claims_only", None, "HPV4", 1, None, 0.25),
        ("product_differs", "HPV4", "HPV9", 1, 7.0, 1.0),
        ("product_differs", "HPV9", "HPV4", 1, 7.0, 0.25),
        *(
            ("registry_only", product, None, 1, None, None)
            for product in (None, "HPV4", "HPV9")
        ),
    ]


def test_links_hot_key_with_daily_doses_of_every_product_for_twenty_years(spark):
    source_products = [
        ("registry", product) for product in ("HPV2", "HPV4", "HPV9", None)
    ]
    source_products += [("claims", product) for _, product in source_products[:3]]
    evidence_df = (
        spark.createDataFrame(source_products * 3, "src string, product string")
        .selectExpr("*", "explode(sequence(1, 7300)) AS day")
        .selectExpr(
            "'all' AS member_id",
            "DATE '2004-01-01' + day AS exposure_date",
            "src",
            "product",
        )
    )
    links_df = link_doses(evidence_df).selectExpr(
        "status", "datediff(dose_date, claim_date) AS apart"
    )
    assert sorted_rows(links_df.groupBy("status", "apart").count()) == [
        ("agree", 0, 3 * 7300),
        ("registry_only", None, 7300),
    ]
