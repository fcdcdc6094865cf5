"""Change point detection in the daily proportion of flagged records, by PELT (Killick, Fearnhead and Eckley, 2012).

Spark counts the records per group and day, so each search processes at most one row per day, regardless of
group size. The search is exact: it prunes only candidate starts that can no longer be optimal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The true change point's deviance exceeds the minimum by more than this in at most 5% of cases (Siegmund, 1988).
_CHANGE_POINT_DEVIANCE_95 = -2 * math.log(1 - math.sqrt(0.95))


def detect_segments(
    records: DataFrame, by: Sequence[str], day: str, flag: str, penalty: float = 3
) -> DataFrame:
    """Return each group's minimum-cost segmentation by day, with no limit on segment count or length.

    A segment's cost is its binomial deviance under its own flagged proportion, plus `penalty` times the logarithm
    of the group's record count. Records with a null date are dropped, and null group keys form their own group.

    Returns:
        The `by` columns, `first_date`, `last_date`, `n_records`, `n_flagged` and `flagged_share`.
    """
    daily_counts = (
        records.filter(F.col(day).isNotNull())
        .groupBy(*by, F.col(day).alias("day"))
        .agg(F.expr("count(*) AS n_records"), F.count_if(flag).alias("n_flagged"))
    )
    schema = daily_counts.selectExpr(
        *by, "day AS first_date", "day AS last_date", "n_records", "n_flagged"
    ).schema

    def segment_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("day")
        counts = group["n_records"].to_numpy(), group["n_flagged"].to_numpy()
        starts = find_optimal_segment_starts(*counts, penalty * np.log(counts[0].sum()))
        first_rows = group.take(starts)
        last_rows = group.take(np.append(starts[1:], len(group)) - 1)
        totals = (np.add.reduceat(per_day, starts) for per_day in counts)
        return pa.table(
            [
                *(first_rows[name] for name in by),
                first_rows["day"],
                last_rows["day"],
                *totals,
            ],
            names=schema.names,
        )

    segments = daily_counts.groupBy(*by).applyInArrow(
        segment_group, schema.toNullable()
    )
    return segments.selectExpr("*", "n_flagged / n_records AS flagged_share")


def find_optimal_segment_starts(
    n_records: np.ndarray, n_flagged: np.ndarray, segment_penalty: float
) -> np.ndarray:
    """Return the start indices of the optimal segments, where each costs its deviance plus `segment_penalty`.

    Within a run of days of equal proportion, the deviance is concave in the split position, so such splits are skipped.
    """
    run_starts = np.flatnonzero(np.diff(n_flagged / n_records, prepend=-1))
    n, k = (
        np.append(0, np.add.reduceat(counts, run_starts).cumsum())
        for counts in (n_records, n_flagged)
    )
    min_cost = np.zeros(len(n))
    last_start = np.zeros(len(n), np.intp)
    candidates = np.zeros(1, np.intp)
    for end in range(1, len(n)):
        costs = min_cost[candidates] + binomial_deviance(
            n[end] - n[candidates], k[end] - k[candidates]
        )
        last_start[end], min_cost[end] = (
            candidates[costs.argmin()],
            costs.min() + segment_penalty,
        )
        candidates = np.append(candidates[costs <= min_cost[end]], end)
    starts = [last_start[-1]]
    while starts[-1]:
        starts.append(last_start[starts[-1]])
    return run_starts[starts[::-1]]


def change_point_confidence_set(
    n_records: np.ndarray, n_flagged: np.ndarray, change_point: int
) -> np.ndarray:
    """Return a 95% confidence set, as sorted indices, for the `change_point` at which the second of two segments starts."""
    n, k = n_records.cumsum(), n_flagged.cumsum()
    costs = binomial_deviance(n[:-1], k[:-1]) + binomial_deviance(
        n[-1] - n[:-1], k[-1] - k[:-1]
    )
    return 1 + np.flatnonzero(
        costs <= costs[change_point - 1] + _CHANGE_POINT_DEVIANCE_95
    )


def binomial_deviance(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return -2 times the log-likelihood of `k` flagged records out of `n`, at the observed proportion."""
    n_minority = np.minimum(k, n - k)
    return -2 * (
        n_minority * np.log(np.maximum(n_minority, 1) / n)
        + (n - n_minority) * np.log1p(-n_minority / n)
    )
