"""Detect batches that a feed recorded under the wrong product, and classify the registry rows in them.

A linked claim shows whether a dose was recorded correctly. Unlike a quality flag, this check ignores missing
claims, so a billing gap is not mistaken for miscoding. For each product, change-point detection splits a feed's
linked doses into segments with a constant rate of doses miscoded as that product; segments with too high a rate
are batches. The denominator is the whole feed, because a product that is off the market appears only through
sporadic errors in either source. Findings from the linked doses are then extrapolated to the batch's unlinked doses.

Doses are pre-aggregated by day in Spark, so the detection input is bounded by the date range, not the feed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortline.models.change_points import (
    find_optimal_segment_starts,
    binomial_deviance,
    change_point_confidence_set,
)
from cohortline.operators.skew import salted_join
from cohortline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CODING_KEYS = ("source", "reg_product")
_BATCH_DATE_COLUMNS = ("earliest_date", "first_date", "last_date", "latest_date")
_BATCH_STATS_SCHEMA = """n_contradicted long, miscoding_rate double, n_linked long, n_unlinked long,
    likely_product string, likely_share double"""


@dataclass(frozen=True)
class BatchDetectionRule:
    """Thresholds for classifying a segment of doses as miscoded.

    Attributes:
        tolerated: Background mismatch rate allowed among a feed's doses. The default allows 1% from each source.
        odds: Minimum likelihood ratio of a segment's observed, higher rate against the tolerated rate.
        penalty: Penalty per segment, as for `detect_segments`.
    """

    tolerated: float = 0.02
    odds: float = 1000
    penalty: float = 3

    def __post_init__(self) -> None:
        if not (0 < self.tolerated < 1 < self.odds and self.penalty > 0):
            raise ValueError(
                "a batch rule needs 0 < tolerated < 1 < odds and a positive penalty"
            )

    def is_met(self, n: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Return whether each segment of `n` linked doses, `k` of them miscoded, meets the rule."""
        null_deviance = -2 * (
            k * math.log(self.tolerated) + (n - k) * math.log1p(-self.tolerated)
        )
        return (k > self.tolerated * n) & (
            null_deviance - binomial_deviance(n, k) >= 2 * math.log(self.odds)
        )


DEFAULT_BATCH_RULE = BatchDetectionRule()


def find_miscoded_batches(
    linked: DataFrame, rule: BatchDetectionRule = DEFAULT_BATCH_RULE
) -> DataFrame:
    """Return one row per miscoded batch of a `source` and `reg_product`, given the output of `with_linked_claims`.

    Rows with a null date or product are dropped, duplicates are each counted, and a null source is treated as
    its own feed. Adjacent miscoded segments are merged into one batch.

    Returns:
        `first_date` and `last_date` are the dates of the batch's first and last linked doses. `earliest_date` and
        `latest_date` are the 95% confidence limits of its start and end, and never overlap between batches. They are
        null if no correctly coded segment precedes or follows, so a batch without a `latest_date` may be ongoing.

        The statistics cover `first_date` to `last_date`. `n_contradicted` counts rows whose claim has another
        product, and `miscoding_rate` is their share of all linked rows in the feed. `n_linked` and `n_unlinked` count
        the `reg_product` rows with and without a claim. `likely_product` is the most frequent product among the
        mismatched claims (ties broken by name), and `likely_share` is its share of the linked rows.
        `expected_miscoded` assumes that unlinked rows are miscoded at the same rate as linked ones.
    """
    daily_counts = (
        linked.where("dose_date IS NOT NULL AND reg_product IS NOT NULL")
        .groupBy(*_CODING_KEYS, F.expr("unix_date(dose_date) AS day"), "claim_product")
        .count()
    )
    fields = [
        *(f"{name} string" for name in _CODING_KEYS),
        *(f"{name} int" for name in _BATCH_DATE_COLUMNS),
        _BATCH_STATS_SCHEMA,
    ]
    schema = StructType.fromDDL(", ".join(fields))
    arrow_schema = to_arrow_schema(schema)

    def detect_batches(feed_counts: pa.Table) -> pa.Table:
        source = feed_counts["source"][0].as_py()
        products = feed_counts["reg_product"].unique().to_pylist()
        batches = [
            batch | {"source": source}
            for product in products
            for batch in _detect_feed_batches(feed_counts, product, rule)
        ]
        return pa.Table.from_pylist(batches, arrow_schema)

    return (
        daily_counts.groupBy("source")
        .applyInArrow(detect_batches, schema)
        .withColumns(
            {name: F.date_from_unix_date(name) for name in _BATCH_DATE_COLUMNS}
        )
        .selectExpr(
            "*", "n_contradicted * (1 + n_unlinked / n_linked) AS expected_miscoded"
        )
    )


def classify_batch_records(linked: DataFrame, batches: DataFrame) -> DataFrame:
    """Classify the rows of `linked` within a batch's confidence limits, adding its first date as `batch_date`.

    `finding` is 'miscoded' or 'sound' for rows with a linked claim. Unlinked rows are 'suspect' between the batch's
    first and last dates and 'borderline' outside them. `proposed_product` is the claim's product for a miscoded row,
    and the batch's likely product for a suspect row if over half of the batch's linked rows have that product;
    otherwise it is null. Scans `linked` twice.
    """
    return _join_batch_findings(linked, batches, "inner")


def repair_registry(linked: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `final_product` to every row: the product proposed by `classify_batch_records`, or else the recorded one.

    Miscoded and suspect rows are `flagged`. Isolated mismatches outside the batches are left unchanged, since the
    error could equally be in the claim.
    """
    return _join_batch_findings(linked, batches, "left").selectExpr(
        *linked.columns,
        "coalesce(finding IN ('miscoded', 'suspect'), false) AS flagged",
        "coalesce(proposed_product, reg_product) AS final_product",
    )


def _join_batch_findings(linked: DataFrame, batches: DataFrame, how: str) -> DataFrame:
    join_key = f"struct({', '.join(_CODING_KEYS)}) AS coding"
    in_date_range = F.expr(
        "dose_date BETWEEN coalesce(earliest_date, dose_date) AND coalesce(latest_date, dose_date)"
    )
    batch_ranges = batches.selectExpr(
        join_key, *_BATCH_DATE_COLUMNS, "likely_product", "likely_share"
    )
    return salted_join(
        linked.selectExpr("*", join_key),
        batch_ranges,
        ["coding"],
        how,
        matching=in_date_range,
    ).selectExpr(
        *linked.columns,
        "first_date AS batch_date",
        """CASE WHEN first_date IS NULL THEN NULL
                WHEN claim_product = reg_product THEN 'sound'
                WHEN claim_product IS NOT NULL THEN 'miscoded'
                WHEN dose_date BETWEEN first_date AND last_date THEN 'suspect'
                ELSE 'borderline' END AS finding""",
        """CASE WHEN finding = 'miscoded' THEN claim_product
                WHEN finding = 'suspect' AND likely_share > 0.5 THEN likely_product END AS proposed_product""",
    )


def _detect_feed_batches(
    daily_counts: pa.Table, reg_product: str, rule: BatchDetectionRule
) -> Iterator[dict[str, Any]]:
    """Yield the batches miscoded as `reg_product`, from one feed's counts by `day`, registry product and claim product."""
    claim_products = daily_counts["claim_product"].to_pylist()
    other_products = sorted(set(claim_products) - {None, reg_product})
    columns = [None, reg_product, *other_products]
    days, day_indices = np.unique(daily_counts["day"].to_numpy(), return_inverse=True)
    cell_indices = (day_indices, list(map(columns.index, claim_products)))
    counts = daily_counts["count"].to_numpy()
    feed_counts, product_counts = np.zeros((2, len(days), len(columns)), np.int64)
    np.add.at(feed_counts, cell_indices, counts)
    np.add.at(
        product_counts,
        cell_indices,
        counts * (daily_counts["reg_product"].to_numpy() == reg_product),
    )
    n = feed_counts[:, 1:].sum(axis=1)
    k = product_counts[:, 2:].sum(axis=1)
    for boundaries in (
        _find_batch_boundaries(days[n > 0].tolist(), n[n > 0], k[n > 0], rule)
        if other_products
        else ()
    ):
        in_batch = (boundaries[1] <= days) & (days <= boundaries[2])
        n_unlinked, n_matching, *mismatch_counts = (
            product_counts[in_batch].sum(axis=0).tolist()
        )
        n_linked = n_matching + sum(mismatch_counts)
        yield dict(zip(_BATCH_DATE_COLUMNS, boundaries)) | {
            "reg_product": reg_product,
            "n_contradicted": sum(mismatch_counts),
            "miscoding_rate": sum(mismatch_counts) / n[in_batch].sum(),
            "n_linked": n_linked,
            "n_unlinked": n_unlinked,
            "likely_product": other_products[np.argmax(mismatch_counts)],
            "likely_share": max(mismatch_counts) / n_linked,
        }


def _find_batch_boundaries(
    days: list[int], n: np.ndarray, k: np.ndarray, rule: BatchDetectionRule
) -> Iterator[tuple[int | None, ...]]:
    """Yield the `_BATCH_DATE_COLUMNS` values of each batch, given `n` linked and `k` miscoded doses per day."""
    starts = find_optimal_segment_starts(n, k, rule.penalty * math.log(n.sum()))
    is_miscoded = rule.is_met(np.add.reduceat(n, starts), np.add.reduceat(k, starts))
    transitions = np.flatnonzero(np.diff(is_miscoded, prepend=not is_miscoded[0]))
    bounds = [*starts[transitions], len(days)]
    confidence_sets = {
        cut: lo + change_point_confidence_set(n[lo:hi], k[lo:hi], cut - lo)
        for lo, cut, hi in zip(bounds, bounds[1:], bounds[2:])
    }
    latest = -math.inf
    for start, end, is_batch in zip(bounds, bounds[1:], is_miscoded[transitions]):
        if is_batch:
            earliest = (
                max(days[confidence_sets[start][0] - 1], latest) + 1
                if start in confidence_sets
                else None
            )
            latest = (
                days[confidence_sets[end][-1]] - 1 if end in confidence_sets else None
            )
            yield earliest, days[start], days[end - 1], latest
