"""Streaming CUSUM test (Page, 1954) that detects an elevated rate of impossible doses in each registry feed.

Each feed's state holds two counts per received date, so its size is bounded by the number of days. Storing daily
counts rather than just the running score attributes late rows to the correct day, which makes alarms independent
of file order, batch size and restarts. Rows are pre-aggregated by feed and day within each task before the
shuffle, so large feeds cause very little skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortline.operators.reconciliation import with_availability_check
from cohortline.session import register_pickle_by_value
from cohortline.streaming.feeds import Feeds
from cohortline.streaming.job import StreamingJob
from cohortline.streaming.monitors import build_upsert_job

register_pickle_by_value(__name__)

_COUNT_COLUMNS = ["n_records", "n_impossible"]
_DAILY_SCHEMA = "source string, day long, n_records long, n_impossible long"
_STATE_SCHEMA = "day array<long>, n_records array<long>, n_impossible array<long>"


@dataclass(frozen=True)
class CusumAlarm:
    """Log-likelihood ratio CUSUM that detects a shift from the `acceptable` rate to the `alarming` rate.

    The alarm triggers when the likelihood ratio of the records since the score was last zero reaches `odds`,
    and the score then resets. At the acceptable rate, the average run length is at least `odds` records.
    """

    acceptable: float = 0.01
    alarming: float = 0.03
    odds: float = 1000

    def __post_init__(self) -> None:
        if not (0 < self.acceptable < self.alarming < 1 < self.odds):
            raise ValueError("an alarm needs 0 < acceptable < alarming < 1 < odds")

    def scores(
        self, daily_counts: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[float, bool]]:
        """Yield (score, triggered) for each day, given (total, invalid) record counts in date order."""
        invalid_llr = math.log(self.alarming / self.acceptable)
        valid_llr = math.log((1 - self.alarming) / (1 - self.acceptable))
        running_score = 0.0
        for n_records, n_invalid in daily_counts:
            score = max(
                0.0,
                running_score
                + n_invalid * invalid_llr
                + (n_records - n_invalid) * valid_llr,
            )
            triggered = score >= math.log(self.odds)
            running_score = 0.0 if triggered else score
            yield score, triggered


DEFAULT_ALARM = CusumAlarm()


def feed_alarms(
    feeds: Feeds,
    availability: DataFrame,
    folder: str,
    alarm: CusumAlarm = DEFAULT_ALARM,
) -> StreamingJob:
    """Build a job that maintains `n_records`, `n_impossible`, `score` and `alarm` per `source` and `received_date`.

    Rows with a null availability check result are excluded, and a null source is treated as its own feed. Each
    micro-batch upserts only the days whose values changed.
    """

    def with_scores(daily_counts: pd.DataFrame) -> pd.DataFrame:
        scores = alarm.scores(
            zip(daily_counts["n_records"], daily_counts["n_impossible"])
        )
        return daily_counts.join(
            pd.DataFrame(scores, daily_counts.index, ["score", "alarm"])
        )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        days, *counts = state.get if state.exists else ([], [], [])
        previous = updated = pd.DataFrame(
            dict(zip(_COUNT_COLUMNS, counts)),
            pd.Index(days, "int64", name="day"),
            dtype="int64",
        )
        for pdf in batches:
            updated = (
                pd.concat([updated, pdf.set_index("day")[_COUNT_COLUMNS]])
                .groupby("day")
                .sum()
            )
        state.update(
            (
                updated.index.tolist(),
                *(updated[name].tolist() for name in _COUNT_COLUMNS),
            )
        )
        updated = with_scores(updated)
        is_changed = updated.ne(with_scores(previous).reindex(updated.index)).any(
            axis=1
        )
        yield updated[is_changed].reset_index().assign(source=key[0])

    checked_df = with_availability_check(feeds["vaccine_registry"], availability).where(
        "avail_violation IS NOT NULL"
    )
    scores_df = (
        checked_df.selectExpr(
            "source",
            "bigint(unix_date(received_date))",
            "1L",
            "bigint(avail_violation)",
        )
        .toDF("source", "day", *_COUNT_COLUMNS)
        .mapInArrow(_count_by_day, _DAILY_SCHEMA)
        .groupBy("source")
        .applyInPandasWithState(
            update_state,
            f"{_DAILY_SCHEMA}, score double, alarm boolean",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("day", F.expr("date_from_unix_date(int(day))"))
        .withColumnRenamed("day", "received_date")
    )
    return build_upsert_job(scores_df, ["source", "received_date"], folder)


def _count_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts per task. A Spark aggregation would add a second stateful operator, unsupported here."""
    totals = []
    for batch in batches:
        table = pa.Table.from_batches(
            [
                *totals,
                batch.cast(pa.schema(zip(batch.schema.names, batch.schema.types))),
            ]
        )
        sums = table.group_by(["source", "day"], use_threads=False).aggregate(
            [(name, "sum") for name in _COUNT_COLUMNS]
        )
        totals = sums.rename_columns(table.column_names).to_batches()
    yield from totals
