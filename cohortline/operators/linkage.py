"""One-to-one record linkage of registry doses and vaccine claims, so that no claim validates multiple doses.

Each member's two dose sequences are aligned in date order. The timeline is first sessionized into episodes at gaps
longer than the maximum link distance, which no link can span. Nearly all episodes have at most one dose per source
and need no search. The rest are aligned by banded dynamic programming over the allowed pairs, at a cost linear in
their doses. Doses are deduplicated by day and product, so the number of calendar days bounds even a catch-all account.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import product_of
from cohortline.operators.exposure import SAME_DOSE_WINDOW_DAYS
from cohortline.operators.skew import salted_join
from cohortline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# (days since the Unix epoch, product name)
Dose = tuple[int, str | None]


def link_doses(evidence: DataFrame, max_days: int = SAME_DOSE_WINDOW_DAYS) -> DataFrame:
    """Link the dated 'registry' and 'claims' rows of `evidence`, returning one row per link or unlinked dose.

    Each source is ordered by date, then product (nulls last). See `align_dose_sequences` for how links are chosen.

    Returns:
        `member_id`; `dose_date` and `reg_product` from the registry; `claim_date` and `claim_product` from the claim;
        and a `status`: agree, product_differs, registry_only or claims_only. Duplicate input rows are ignored.
    """
    over_clause = "OVER (PARTITION BY member_id ORDER BY day)"

    def collect_doses_sql(src: str) -> str:
        return f"sort_array(collect_list(if(src = '{src}', struct(day, product IS NULL, product), NULL))) AS {src}"

    @F.arrow_udf("array<struct<dose: int, claim: int>>")
    def align_episodes(episodes: pa.Array) -> pa.Array:
        pairs = [
            episode
            and align_dose_sequences(
                *(
                    [(d["day"], d["product"]) for d in doses]
                    for doses in episode.values()
                ),
                max_days,
            )
            for episode in episodes.to_pylist()
        ]
        return pa.array(
            pairs, pa.list_(pa.struct({"dose": pa.int32(), "claim": pa.int32()}))
        )

    episodes = (
        evidence.filter("src IN ('registry', 'claims') AND exposure_date IS NOT NULL")
        .selectExpr("member_id", "unix_date(exposure_date) AS day", "src", "product")
        .distinct()
        .selectExpr("*", f"day - lag(day) {over_clause} > {max_days} AS opens")
        .selectExpr("*", f"count_if(opens) {over_clause} AS episode")
        .groupBy("member_id", "episode")
        .agg(F.expr(collect_doses_sql("registry")), F.expr(collect_doses_sql("claims")))
    )
    multi_dose_episode = F.expr(
        "if(size(registry) > 1 OR size(claims) > 1, struct(registry, claims), NULL)"
    )
    return (
        episodes.select(
            "*",
            F.inline(
                F.coalesce(
                    align_episodes(multi_dose_episode),
                    F.expr("array(struct(0 AS dose, 0 AS claim))"),
                )
            ),
        )
        .selectExpr(
            "member_id", "get(registry, dose) AS dose", "get(claims, claim) AS claim"
        )
        .selectExpr(
            "member_id",
            "date_from_unix_date(dose.day) AS dose_date",
            "dose.product AS reg_product",
            "date_from_unix_date(claim.day) AS claim_date",
            "claim.product AS claim_product",
            """CASE WHEN claim IS NULL THEN 'registry_only'
                    WHEN dose IS NULL THEN 'claims_only'
                    WHEN dose.product = claim.product THEN 'agree'
                    ELSE 'product_differs' END AS status""",
        )
    )


def align_dose_sequences(
    doses: Sequence[Dose], claims: Sequence[Dose], max_days: int
) -> list[tuple[int | None, int | None]]:
    """Align two date-sorted sequences, returning the linked index pairs, then each unlinked index paired with None.

    Links span at most `max_days` and never cross. The optimal alignment has the most links, then the most product
    matches, then the smallest total date difference, and then the lexicographically smallest list of pairs.
    """
    claim_days = [day for day, _ in claims]
    bands = [
        range(
            bisect_left(claim_days, day - max_days),
            bisect_right(claim_days, day + max_days),
        )
        for day, _ in doses
    ]
    # One score encodes the first three objectives: each weight exceeds the maximum total of the lower-priority terms.
    agreement_weight = max_days * len(doses) + 1
    link_weight = agreement_weight * (len(doses) + 1)

    def score_link(dose: Dose, claim: Dose) -> int:
        return (
            link_weight
            + agreement_weight * (dose[1] is not None and dose[1] == claim[1])
            - abs(dose[0] - claim[0])
        )

    # Backward pass: best_scores[j] is the maximum score for aligning the doses processed so far with claims[j:].
    best_scores = [0] * (len(claims) + 1)
    filled_from = len(claims)
    band_scores = []
    for dose, band in zip(reversed(doses), reversed(bands)):
        best_scores[band.start : filled_from] = [best_scores[filled_from]] * (
            filled_from - band.start
        )
        filled_from = band.start
        band_scores.append(
            [score_link(dose, claims[j]) + best_scores[j + 1] for j in band]
        )
        for j, score in zip(reversed(band), reversed(band_scores[-1])):
            best_scores[j] = max(best_scores[j], best_scores[j + 1], score)

    links, remaining_score, next_claim_idx = {}, best_scores[filled_from], 0
    for i, (band, scores) in enumerate(zip(bands, reversed(band_scores))):
        j = next(
            (
                j
                for j, score in zip(band, scores)
                if j >= next_claim_idx and score == remaining_score
            ),
            None,
        )
        if j is not None:
            links[i], remaining_score, next_claim_idx = (
                j,
                remaining_score - score_link(doses[i], claims[j]),
                j + 1,
            )
    unlinked_doses = ((i, None) for i in range(len(doses)) if i not in links)
    return [
        *links.items(),
        *unlinked_doses,
        *((None, j) for j in sorted(set(range(len(claims))) - set(links.values()))),
    ]


def with_linked_claims(
    registry: DataFrame, links: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Add `reg_product` to every registry row, and `claim_product` where its dose is linked to a claim.

    Rows that report the same dose share its link, regardless of feed.
    """
    linked_claims = links.filter(
        "dose_date IS NOT NULL AND claim_date IS NOT NULL"
    ).selectExpr(
        "member_id", "dose_date", "reg_product AS linked_product", "claim_product"
    )
    doses = registry.withColumn("reg_product", product_of("cvx_code", products))
    same_product = "reg_product <=> linked_product"
    return salted_join(
        doses,
        linked_claims,
        ["member_id", "dose_date"],
        "left",
        matching=F.expr(same_product),
    ).drop("linked_product")


def compute_product_agreement(links: DataFrame) -> DataFrame:
    """Cross-tabulate registry and claim products, with each cell's share of the claimed product's doses."""
    return (
        links.groupBy("status", "reg_product", "claim_product")
        .agg(
            F.expr("count(*) AS n_doses"),
            F.expr("avg(abs(datediff(dose_date, claim_date))) AS mean_days_apart"),
        )
        .selectExpr("*", "sum(n_doses) OVER (PARTITION BY claim_product) AS n_claimed")
        .selectExpr(
            "* EXCEPT (n_claimed)",
            "if(claim_product IS NULL, NULL, n_doses / n_claimed) AS share_of_claimed",
        )
    )
