"""Poisson bootstrap confidence interval for the crude hazard ratio.

Each member gets a Poisson(1) weight, which needs no coordination between tasks. Members with the same
follow-up pattern (onset day, exit day and event) are exchangeable, so m of them get a single Poisson(m)
weight. After one aggregation, the cost is therefore bounded by the length of follow-up, not the cohort size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.models.two_groups import fit_per_group
from cohortline.operators.person_time import UNEXPOSED_DAYS, split_at_onset
from cohortline.session import get_shuffle_partitions

_FOLLOW_UP_COLUMNS = ("unexposed_days", "time_days", "event")
_NUM_BUCKETS = 1024


def resample_follow_up(
    analysis_set: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    """Return the number of `copies` of each follow-up pattern per `replicate`. Replicate 0 is the original data.

    Patterns are sampled per hash bucket. Each bucket has its own seed and sort order, so draws are unaffected by row
    order or task retries. The date range allows about 40 million patterns, so a bucket holds at most about 40,000.
    """

    def resample_bucket(patterns: pa.Table) -> pa.Table:
        patterns = patterns.sort_by(
            [(name, "ascending") for name in _FOLLOW_UP_COLUMNS]
        )
        n_members = patterns["count"].to_numpy()
        rng = np.random.default_rng([seed, patterns["lot"][0].as_py()])
        copies = np.column_stack(
            [n_members, rng.poisson(n_members[:, None], (len(n_members), n_replicates))]
        )
        offsets = np.arange(len(n_members) + 1, dtype=np.int32) * (n_replicates + 1)
        return patterns.select(list(_FOLLOW_UP_COLUMNS)).append_column(
            "draws", pa.ListArray.from_arrays(offsets, copies.ravel())
        )

    patterns = analysis_set.groupBy(
        F.expr(f"{UNEXPOSED_DAYS} AS unexposed_days"), "time_days", "event"
    ).count()
    # Each pattern explodes into a row per replicate, so use more partitions than the input size suggests.
    return (
        patterns.withColumn(
            "lot", F.pmod(F.hash(*_FOLLOW_UP_COLUMNS), F.lit(_NUM_BUCKETS))
        )
        .repartition(get_shuffle_partitions(analysis_set.sparkSession), "lot")
        .groupBy("lot")
        .applyInArrow(
            resample_bucket,
            "unexposed_days int, time_days int, event int, draws array<long>",
        )
        .selectExpr(*_FOLLOW_UP_COLUMNS, "posexplode(draws) AS (replicate, copies)")
        .filter("copies > 0")
    )


def bootstrap_crude_hr(
    analysis_set: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    """Return one row with the crude `hr`, its log-scale bootstrap standard error and its 95% percentile limits."""
    resamples = split_at_onset(
        resample_follow_up(analysis_set, n_replicates, seed), "unexposed_days"
    )
    # Sum the replicates in sorted order so that floating-point rounding is deterministic too.
    sum_of_squares = (
        "aggregate(betas, 0D, (total, beta) -> total + pow(beta - mean_beta, 2))"
    )
    return (
        fit_per_group(resamples, ["replicate"], "copies")
        .selectExpr(
            "exp(max(if(replicate = 0, beta, NULL))) AS hr",
            "sort_array(collect_list(if(replicate > 0, beta, NULL))) AS betas",
            "percentile(if(replicate > 0, exp(beta), NULL), array(0.025, 0.975)) AS limits",
        )
        .selectExpr(
            "*",
            "try_divide(aggregate(betas, 0D, (total, beta) -> total + beta), size(betas)) AS mean_beta",
        )
        .selectExpr(
            "hr",
            f"{n_replicates} AS n_replicates",
            "size(betas) AS n_usable",
            f"if(size(betas) > 1, sqrt({sum_of_squares} / (size(betas) - 1)), NULL) AS boot_se",
            "limits[0] AS boot_lci",
            "limits[1] AS boot_uci",
        )
    )
