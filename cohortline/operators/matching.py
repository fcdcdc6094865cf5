"""Risk-set matching of newly exposed members, without enumerating each member's candidates.

A member is available as a comparator from their index date until exposure onset or exit. Each new user
draws a random rank among the members available in their stratum on the match date, and the comparator is
the candidate at that rank when ordered by a seeded hash. Sampling is uniform and depends only on who is
available on that date, never on later events.

The candidate at a given rank is found by radix selection on the hash, one digit per step. Each step needs only
running counts per day and narrows the comparator's bucket by a factor of 16. Members are joined to candidates
only once buckets hold a few dozen rows, so the cost is O(n log n) even if all members are in one stratum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import union_by_name
from cohortline.operators.skew import salted_join
from cohortline.sources.scratch import materialize

_DIGIT_BITS = 4
_RADIX = 1 << _DIGIT_BITS
_FINAL_GROUP_SIZE = 32


def match_new_users(members: DataFrame, strata: Sequence[str], seed: int) -> DataFrame:
    """Match each member with exposure onset during follow-up to a same-stratum member still unexposed on that date.

    `members` is the analysis set with the `strata` columns, which are compared with null-safe equality.
    Returns `member_id`, `match_date`, `n_candidates` and `comparator_id`, which is null if there is no
    candidate. Comparators are sampled with replacement and can later become new users themselves.
    """
    pool = materialize(
        members.selectExpr(
            "member_id",
            f"to_json(struct({', '.join(strata)})) AS stratum",
            f"xxhash64({seed}, 'order', member_id) AS hash",
            "index_date AS available_from",
            "least(exit_date, exposure_onset_date) AS available_until",
            "exposure_onset_date < exit_date AS is_new_user",
        ).filter("available_until > available_from"),
        "matching-pool",
    )
    new_users = pool.filter("is_new_user").selectExpr(
        "member_id",
        "stratum",
        "available_until AS match_date",
        "0L AS branch",
        f"xxhash64({seed}, 'draw', member_id) AS rank",
        "bigint(NULL) AS n_candidates",
    )
    depth = _compute_bucket_depth(pool)
    for level in range(depth):
        new_users = materialize(
            _descend_bucket_level(new_users, pool, level), "matching-step"
        )
    return _pick_comparators(new_users, pool, depth)


def _compute_bucket_depth(pool: DataFrame) -> int:
    max_stratum_size = (
        pool.groupBy("stratum").count().agg(F.max("count")).first()[0] or 1
    )
    return max(1, math.ceil(math.log(max_stratum_size / _FINAL_GROUP_SIZE, _RADIX)))


def _hash_bucket_sql(depth: int) -> str:
    """Return the SQL expression for the lowest `depth` digits of a candidate's hash."""
    return f"hash & {_RADIX**depth - 1}L"


def _join_lookup(
    new_users: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each new user to their single `lookup` row. Join keys can be skewed, e.g. after a mass vaccination."""
    new_users, lookup = (
        df.withColumn("whole_key", F.xxhash64(*keys)) for df in (new_users, lookup)
    )
    return salted_join(new_users, lookup, ["whole_key", *keys], "left")


def _descend_bucket_level(
    new_users: DataFrame, pool: DataFrame, level: int
) -> DataFrame:
    """Move each new user to the child bucket (`branch`) containing their rank, and make the rank relative to it."""
    availability_deltas = pool.selectExpr(
        "stratum",
        f"{_hash_bucket_sql(level)} AS branch",
        f"shiftright(hash, {level * _DIGIT_BITS}) & {_RADIX - 1} AS digit",
        "stack(2, available_from, 1, available_until, -1) AS (match_date, change)",
    )
    keys = ["match_date", "stratum", "branch"]
    cumulative_window = (
        "PARTITION BY stratum, branch ORDER BY match_date ROWS UNBOUNDED PRECEDING"
    )
    # available[d] counts the bucket's candidates on that day whose next digit is at most d.
    running_counts = ", ".join(
        f"sum(change_{d}) OVER ({cumulative_window})" for d in range(_RADIX)
    )
    candidate_counts = (
        union_by_name(
            [availability_deltas, new_users.selectExpr(*keys, "true AS asked")]
        )
        .groupBy(*keys)
        .agg(
            F.expr("bool_or(asked) AS asked"),
            *(
                F.expr(f"sum(if(digit <= {d}, change, 0)) AS change_{d}")
                for d in range(_RADIX)
            ),
        )
        .selectExpr(*keys, "asked", f"array({running_counts}) AS available")
        .filter("asked")
    )
    return (
        _join_lookup(new_users, candidate_counts, keys)
        .withColumn("rank", F.expr("pmod(rank, nullif(element_at(available, -1), 0))"))
        .withColumn("digit", F.expr("size(filter(available, n -> n <= rank))"))
        .selectExpr(
            "member_id",
            "stratum",
            "match_date",
            f"branch + shiftleft(bigint(digit), {level * _DIGIT_BITS}) AS branch",
            "rank - coalesce(get(available, digit - 1), 0) AS rank",
            "coalesce(n_candidates, element_at(available, -1)) AS n_candidates",
        )
    )


def _pick_comparators(new_users: DataFrame, pool: DataFrame, depth: int) -> DataFrame:
    """Select the candidate at the remaining rank within each new user's leaf bucket.

    Candidates are sorted by hash digits, least significant first, which is the order further levels would produce.
    `depth` therefore affects only performance, not the result.
    """
    sort_key = "reverse(lpad(hex(hash), 16, '0'))"
    leaf_buckets = pool.groupBy(
        "stratum", F.expr(f"{_hash_bucket_sql(depth)} AS branch")
    ).agg(
        F.expr(
            f"sort_array(collect_list(struct({sort_key}, member_id, available_from, available_until))) AS few"
        )
    )
    available_candidates = "filter(few, c -> c.available_from <= match_date AND match_date < c.available_until)"
    return _join_lookup(new_users, leaf_buckets, ["stratum", "branch"]).selectExpr(
        "member_id",
        "match_date",
        "n_candidates",
        f"get({available_candidates}, int(rank)).member_id AS comparator_id",
    )
