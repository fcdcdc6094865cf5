"""Fault injection: add a known miscoding to a copy of the registry to verify that the quality checks detect it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.operators.numbering import number_rows
from cohortline.operators.reconciliation import BOTH_CHECKS_REASON
from cohortline.sources.scratch import materialize

RECORD_COLUMNS = ("registry_id", "member_id", "dose_date", "cvx_code", "source")


@dataclass(frozen=True)
class MiscodingSpec:
    """Parameters of a fault in which a feed reports older products under the code of one not yet launched.

    `rate` is the fraction of all registry rows to recode, capped by the number of eligible doses in the feed.
    """

    source: str = "IIS_ALDER"
    true_codes: tuple[int, ...] = (62, 118)
    false_code: int = 165
    rate: float = 0.03
    seed: int = 123


DEFAULT_MISCODING = MiscodingSpec()


@dataclass(frozen=True)
class InjectedFault:
    """A registry with an injected miscoding. `rows` has the registry columns plus `original_cvx` and `tampered`."""

    rows: DataFrame
    miscoding: MiscodingSpec
    launch: date | None
    n_planted: int
    n_records: int

    def description(self) -> DataFrame:
        """Return a one-row summary of the injection: rule, seed, recoded row count and achieved rate."""
        spec = self.miscoding
        record = {
            "rule": (
                f"doses of codes {list(spec.true_codes)} from {spec.source} before {self.launch} "
                f"are recoded to {spec.false_code}"
            ),
            "seed": spec.seed,
            "n_planted": self.n_planted,
            "rate": self.n_planted / self.n_records if self.n_records else None,
        }
        return create_small_dataframe(
            self.rows.sparkSession,
            [record],
            "rule string, seed long, n_planted long, rate double",
        )


def inject_miscoding(
    registry: DataFrame, availability: DataFrame, miscoding: MiscodingSpec
) -> InjectedFault:
    """Recode an exact number of candidate rows, sampled by seed and independently of input order.

    Candidates are sorted by a seeded hash and numbered, then evenly spaced row numbers are selected. This gives a
    simple random sample in which a large group of duplicate rows is still sampled proportionally.
    """
    false_product = availability.filter(F.col("cvx_code") == miscoding.false_code)
    launch_date = false_product.agg(F.min("available_from")).first()[0]
    is_candidate = (
        (F.col("source") == miscoding.source)
        & F.col("cvx_code").isin(*miscoding.true_codes)
        & (F.col("dose_date") < F.lit(launch_date))
    )
    sort_keys = [
        F.xxhash64(F.lit(miscoding.seed), *registry.columns),
        *map(F.col, registry.columns),
    ]
    candidates, n_candidates = number_rows(
        registry.filter(is_candidate), sort_keys, "place"
    )
    n_records = registry.count()
    n_requested = (Decimal(str(miscoding.rate)) * n_records).to_integral_value(
        ROUND_HALF_UP
    )
    n_injected = min(int(n_requested), n_candidates)
    is_sampled = f"CAST(place AS DECIMAL(19)) * {n_injected} % {max(n_candidates, 1)} < {n_injected}"
    labeled = union_by_name(
        [
            candidates.selectExpr(*registry.columns, f"{is_sampled} AS tampered"),
            registry.filter(~is_candidate.eqNullSafe(True)).selectExpr(
                "*", "false AS tampered"
            ),
        ]
    )
    recoded = labeled.withColumns(
        {
            "original_cvx": F.col("cvx_code"),
            "cvx_code": F.expr(f"if(tampered, {miscoding.false_code}, cvx_code)"),
        }
    )
    return InjectedFault(recoded, miscoding, launch_date, n_injected, n_records)


def score_detection(
    injected: DataFrame, flagged_before: DataFrame, flagged_after: DataFrame
) -> DataFrame:
    """Return one row of detection metrics comparing the flagged rows with the injected ground truth.

    All three inputs are counted per record, so duplicate rows count separately. An injected row that is not flagged
    is a false negative; any other newly flagged row is a false positive. Member-level metrics follow the same rules.
    """
    records = union_by_name(
        [
            injected.selectExpr(*RECORD_COLUMNS, "'planted' AS list"),
            flagged_before.selectExpr(*RECORD_COLUMNS, "'before' AS list"),
            flagged_after.selectExpr(*RECORD_COLUMNS, "'after' AS list", "reason"),
        ]
    )
    per_record = (
        records.groupBy(*RECORD_COLUMNS)
        .agg(
            *(
                F.expr(f"count_if(list = '{name}') AS {name}")
                for name in ("planted", "before", "after")
            ),
            F.expr(f"count_if(reason = '{BOTH_CHECKS_REASON}') AS both_tests"),
        )
        .selectExpr("*", "least(planted, after) AS caught")
    )
    count_exprs = {
        "n_planted": "planted",
        "n_caught": "caught",
        "n_missed": "planted - caught",
        "n_false_alarms": "greatest(after - caught - before, 0)",
        "n_flagged_before": "before",
        "n_flagged_after": "after",
        "n_both_tests": "least(caught, both_tests)",
    }
    per_record = materialize(per_record, "detection")
    per_member = per_record.groupBy("member_id").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items())
    )
    n_feeds = (
        per_record.filter("caught > 0").selectExpr("count(DISTINCT source)").scalar()
    )
    return per_member.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs),
        "count_if(n_caught > 0) AS n_members_caught",
        "count_if(n_planted > 0 AND n_flagged_after = 0) AS n_members_missed",
        "count_if(n_flagged_after > 0 AND n_flagged_before + n_planted = 0) AS n_members_false_alarms",
    ).withColumn("n_feeds", n_feeds)
