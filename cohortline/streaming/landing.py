"""Streaming jobs that merge each micro-batch with the existing rows for the same keys.

The target table is their only state, which avoids duplicating it in a state store and lets the jobs reuse
the batch operators, including their skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import union_by_name
from cohortline.operators import merges
from cohortline.operators.enrollment import merge_periods, spans_as_periods
from cohortline.sources import files
from cohortline.sources.schemas import CLAIM_COLUMNS, INPUT_SCHEMAS
from cohortline.streaming.feeds import Feeds
from cohortline.streaming.job import StreamingJob
from cohortline.streaming.sinks import AppendTable, KeyedTable


def _merge_batch(
    table: KeyedTable,
    batch_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `merge_fn` to the union of the batch and the existing rows for its keys, and upsert the result."""
    keys_df = batch_df.select(*table.keys)
    existing_df = table.read(before=batch_id, near=keys_df).join(
        keys_df.distinct(), list(table.keys), "left_semi"
    )
    table.upsert(merge_fn(union_by_name([existing_df, batch_df])), batch_id)


def distinct_claims(feeds: Feeds, folder: str) -> StreamingJob:
    """Build a job that appends new claim lines, deduplicating by content against the full history.

    Duplicates share a claim date, so the read is pruned to the batch's service dates. Existing lines are then
    semi-joined to the batch's row hashes, which Spark broadcasts if there are few. The remaining candidates
    are compared column by column, so hash collisions cannot drop rows.
    """
    claims_df = feeds["medical_claims"].select(CLAIM_COLUMNS)
    table = AppendTable(
        feeds.spark,
        files.join(folder, "table"),
        claims_df.schema.toNullable().toDDL(),
        ["claim_date"],
    )
    line_hash = F.xxhash64(*CLAIM_COLUMNS).alias("line_hash")
    join_condition = F.expr(
        " AND ".join(f"arrived.{name} <=> alike.{name}" for name in CLAIM_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if batch_id > 0:
            existing_df = table.read(before=batch_id, near=batch_df).select(
                "*", line_hash
            )
            candidates_df = existing_df.join(
                batch_df.select(line_hash).distinct(), "line_hash", "left_semi"
            )
            new_df = new_df.alias("arrived").join(
                candidates_df.alias("alike"), join_condition, "left_anti"
            )
        table.append(new_df, batch_id)

    return StreamingJob(
        feeds.spark,
        folder,
        claims_df.writeStream.foreachBatch(process_batch),
        table.read,
    )


def enrollment_periods(feeds: Feeds, gap_days: int, folder: str) -> StreamingJob:
    """Build a job that maintains each member's continuous enrollment periods. Late spans can extend or merge them."""
    spans_df = spans_as_periods(feeds["enrollment"])
    table = KeyedTable(
        feeds.spark,
        files.join(folder, "table"),
        spans_df.schema.toNullable().toDDL(),
        ["member_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch(
            table,
            batch_df,
            batch_id,
            lambda periods_df: merge_periods(periods_df, gap_days).drop("period_id"),
        )

    return StreamingJob(
        feeds.spark,
        folder,
        spans_df.writeStream.foreachBatch(process_batch),
        table.read,
    )


def first_outcomes(
    feeds: Feeds, followup: DataFrame, outcome_codes: Sequence[str], folder: str
) -> StreamingJob:
    """Build a job that maintains each cohort member's first outcome during follow-up.

    A late-arriving claim with an earlier date replaces the stored outcome. `followup` is read on every
    micro-batch, so pass a materialized table.
    """
    claims_df = feeds["medical_claims"].filter(F.col("dx_code").isin(*outcome_codes))
    schema = "member_id string, event_date date, dx_code string, first_received date, exposed int"
    table = KeyedTable(feeds.spark, files.join(folder, "table"), schema, ["member_id"])

    def get_earliest_events(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("member_id").agg(
            F.expr("min(event_date) AS event_date"),
            F.expr("min(struct(event_date, dx_code)).dx_code AS dx_code"),
            F.expr(
                "min(struct(event_date, first_received)).first_received AS first_received"
            ),
            F.expr("min_by(exposed, event_date) AS exposed"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = (
            batch_df.groupBy("member_id", "claim_date", "dx_code")
            .agg(F.expr("min(received_date) AS first_received"))
            .join(followup, "member_id")
            .filter("claim_date > index_date AND claim_date <= followup_end")
            .selectExpr(
                "member_id",
                "claim_date AS event_date",
                "dx_code",
                "first_received",
                "if(claim_date > exposure_onset_date, 1, 0) AS exposed",
            )
        )
        _merge_batch(table, events_df, batch_id, get_earliest_events)

    projected_df = claims_df.select(
        "member_id", "claim_date", "dx_code", "received_date"
    )
    return StreamingJob(
        feeds.spark,
        folder,
        projected_df.writeStream.foreachBatch(process_batch),
        table.read,
    )


def get_corrections_quarantine(feeds: Feeds, folder: str) -> AppendTable:
    """Return the table where `current_corrections` quarantines corrections with an unknown change type."""
    schema = INPUT_SCHEMAS["registry_corrections"].toDDL()
    return AppendTable(
        feeds.spark, files.join(folder, "quarantine"), schema, ["registry_id"]
    )


def current_corrections(feeds: Feeds, folder: str) -> StreamingJob:
    """Build a job that maintains the current correction for each registry record.

    Deletes are retained as tombstones so that an older upsert cannot restore a deleted record.
    """
    corrections_df = feeds["registry_corrections"]
    schema = merges.corrections_in_force(corrections_df).schema.toDDL()
    table = KeyedTable(
        feeds.spark, files.join(folder, "table"), schema, ["registry_id"]
    )
    quarantine = get_corrections_quarantine(feeds, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(merges.filter_invalid_corrections(batch_df), batch_id)
        _merge_batch(table, batch_df, batch_id, merges.corrections_in_force)

    return StreamingJob(
        feeds.spark,
        folder,
        corrections_df.writeStream.foreachBatch(process_batch),
        table.read,
    )
