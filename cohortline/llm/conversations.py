"""Detect faults in chat transcripts and repair their role order at minimum edit cost.

A normal-sized conversation is processed as a single chunk, and its text is shuffled once. A larger conversation is
range-partitioned, sorted and split into chunks. Each chunk is summarized by a small transition table, and chaining
these tables gives the state at each chunk boundary. Chunks are then repaired independently, with the same result
as repairing the whole conversation. The repair UDFs receive one digit per turn rather than the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm.edit_tables import (
    AFTER_USER,
    TERMINAL_VECTOR_ID,
    ROLE_INITIALS,
    OTHER_ROLE,
    START,
    STATES,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    edit_tables,
)
from cohortline.llm.joins import lookup
from cohortline.llm.tasks import to_matrix, distribute_library
from cohortline.session import get_shuffle_partitions
from cohortline.sources.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_TURN_OVERHEAD_BYTES = 64
_ROW_RANGE_BITS = 15
_PLAN_SCHEMA = "struct<cost: long, audit: string, sources: array<int>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Repair conversations given as rows of `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Rows are ordered by turn, nulls first, with ties broken by role and text. A null role or text is treated as an
    empty string, and a null `conv_id` is a valid id. Empty input produces empty output. Each row is assigned the
    first matching fault: `blank` if its text is empty or only ASCII whitespace, `duplicate` if the same role and
    text appeared earlier, or `truncated` if it does not end in one of `.!?`. Blank and duplicate rows are always
    deleted. Roles are matched by their first letter.

    Returns:
        One row per conversation. A conversation larger than `piece_bytes` instead has one row per chunk, with
        increasing `piece` ids and `whole` set to false. `turns` holds the repaired `role` and `text`; inserted
        turns have empty text. `audit` is the minimum-cost edit script, with ties broken lexicographically, and
        `cost` is its total cost. `gaps` counts skipped turn numbers, `illegal` counts invalid role transitions
        between adjacent rows, and each fault column counts the rows with that fault.
    """
    distribute_library(turns.sparkSession)
    normalized = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sizes = normalized.groupBy(F.col("conv_id").alias("large_id")).agg(
        F.sum(_estimate_turn_bytes()).alias("n_bytes")
    )
    large_ids = lookup(
        sizes.filter(F.col("n_bytes") > piece_bytes).select("large_id"),
        "large-conversations",
    )
    if large_ids.isEmpty():
        return _apply_repairs(_group_whole_conversations(normalized), costs, whole=True)
    is_large = F.col("conv_id").eqNullSafe(F.col("large_id"))
    chunks = _add_chunk_boundary_state(
        _split_into_chunks(
            normalized.join(large_ids, is_large, "left_semi"), piece_bytes
        ),
        costs,
    )
    unchunked = _group_whole_conversations(
        normalized.join(large_ids, is_large, "left_anti")
    )
    return _apply_repairs(unchunked, costs, whole=True).unionByName(
        _apply_repairs(chunks, costs, whole=False)
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with `COUNT_COLUMNS`, `audit` and `repaired_sha256` of its `role:text` lines.

    SHA-256 digests cannot be merged, so the chunks of a large conversation are streamed through one task in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    df = repaired.withColumn("lines", F.array_join(lines, "\n").cast("binary"))
    unchunked = df.filter("whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for _, group in groupby(chunks, lambda chunk: chunk["conv_id"][0].as_py()):
            digest, separator, chunk_stats = hashlib.sha256(), b"", []
            for chunk in group:
                chunk_stats += chunk.drop_columns("lines").to_pylist()
                if content := chunk["lines"][0].as_py():
                    digest.update(separator + content)
                    separator = b"\n"
            totals = {
                name: [min(sum(map(itemgetter(name), chunk_stats)), 2**63 - 1)]
                for name in COUNT_COLUMNS
            }
            strings = {
                "audit": ["".join(map(itemgetter("audit"), chunk_stats))],
                "repaired_sha256": [digest.hexdigest()],
            }
            yield pa.record_batch({"conv_id": chunk["conv_id"], **totals, **strings})

    sorted_chunks = (
        df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return unchunked.union(
        sorted_chunks.select("conv_id", *COUNT_COLUMNS, "audit", "lines").mapInArrow(
            merge_chunks, unchunked.schema
        )
    )


def _estimate_turn_bytes() -> Column:
    return (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + _TURN_OVERHEAD_BYTES
    )


def _collect_turns(is_duplicate: Column) -> Column:
    """Aggregate turns into a sorted array of structs, each tagged with its fault type."""
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(is_duplicate, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    row = F.struct(
        "turn", "role", "text", is_duplicate.alias("seen_earlier"), fault.alias("fault")
    )
    return F.sort_array(F.collect_list(row)).alias("rows")


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    return (
        turns.repartition("conv_id")
        .withColumn("copy", occurrence)
        .groupBy("conv_id")
        .agg(_collect_turns(F.col("copy") > 1))
        .selectExpr(
            "*",
            "0L AS piece",
            f"{START} AS state",
            "int(NULL) AS behind",
            "bigint(NULL) AS turn_before",
            "string(NULL) AS role_before",
        )
    )


def _split_into_chunks(turns: DataFrame, piece_bytes: int) -> DataFrame:
    """Assign row ids in sort order and group short id ranges into chunks.

    The sort key includes the source partition id, so even identical rows can be spread across partitions.
    """
    sort_keys = ["conv_id", "turn", "role", "text", "origin"]
    numbered = materialize(
        turns.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(turns.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*turns.columns, F.monotonically_increasing_id().alias("number")),
        "numbered-turns",
    )
    first_occurrences = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("number").alias("number")
    )
    cumulative_bytes = F.sum(_estimate_turn_bytes()).over(
        Window.partitionBy("conv_id", "stretch").orderBy("number")
    )
    chunks = (
        numbered.join(
            first_occurrences.selectExpr("number", "true AS is_first"), "number", "left"
        )
        .withColumn("stretch", F.shiftright("number", _ROW_RANGE_BITS))
        .withColumn("part", F.floor(cumulative_bytes / piece_bytes))
        .groupBy("conv_id", "stretch", "part")
        .agg(F.min("number").alias("piece"), _collect_turns(F.col("is_first").isNull()))
    )
    return materialize(chunks.drop("stretch", "part"), "conversation-pieces")


def _add_chunk_boundary_state(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's entry state, the cost vector id of its suffix (`behind`), and the preceding turn and role."""

    @F.arrow_udf("array<smallint>")
    def compute_transitions(encoded_turns: pa.Array) -> pa.Array:
        return pa.array(
            [
                edit_tables(costs).effect(digits).ravel()
                for digits in encoded_turns.to_pylist()
            ],
            pa.list_(pa.int16()),
        )

    def chain_transitions(group: pa.Table) -> pa.Table:
        group, shape = group.sort_by("piece"), (
            len(edit_tables(costs).vectors),
            len(STATES) + 1,
        )
        transitions = to_matrix(group["effect"], shape[0] * shape[1]).reshape(
            -1, *shape
        )
        vector_ids, states = [TERMINAL_VECTOR_ID], [START]
        for table in transitions[:0:-1]:
            vector_ids.append(table.item(vector_ids[-1], -1))
        vector_ids.reverse()
        for table, vector_id in zip(transitions[:-1], vector_ids):
            states.append(table.item(vector_id, states[-1]))
        boundary_columns = {
            "state": pa.array(states, pa.int32()),
            "behind": pa.array([*vector_ids[:-1], None], pa.int32()),
            **{
                f"{name}_before": pa.array([None, *group[name][:-1]], group[name].type)
                for name in ("turn", "role")
            },
        }
        return pa.table({"piece": group["piece"], **boundary_columns})

    last_turn = F.element_at("rows", -1)
    last_turn_columns = last_turn["turn"].alias("turn"), F.left(
        last_turn["role"], F.lit(1)
    ).alias("role")
    boundaries = (
        chunks.select(
            "conv_id",
            "piece",
            compute_transitions(_encode_turns()).alias("effect"),
            *last_turn_columns,
        )
        .groupBy("conv_id")
        .applyInArrow(
            chain_transitions,
            "piece long, state int, behind int, turn_before long, role_before string",
        )
    )
    return chunks.join(lookup(boundaries, "piece-links"), "piece")


def _encode_turns() -> Column:
    def encode_turn(row: Column) -> Column:
        position = F.array_position(
            F.lit(list(ROLE_INITIALS)), F.left(row["role"], F.lit(1))
        )
        role = F.when(position > 0, position - 1).otherwise(OTHER_ROLE)
        fault = row["fault"]
        return (
            F.when(fault.isNull(), role)
            .when(fault == "truncated", role + TRUNCATED)
            .otherwise(UNUSABLE)
        )

    return F.array_join(F.transform("rows", encode_turn).cast("array<string>"), "")


def _parse_source_positions(audit: str) -> list[int | None]:
    """Return each repaired turn's 1-based source row position: negative if its role changed, None if inserted."""
    source_positions, position = [], 0
    for edit in audit:
        position += edit != "I"
        if edit != "D":
            source_positions.append({"K": position, "R": -position}.get(edit))
    return source_positions


def _apply_repairs(chunks: DataFrame, costs: EditCosts, whole: bool) -> DataFrame:
    @F.arrow_udf(_PLAN_SCHEMA)
    def plan_repairs(
        encoded_turns: pa.Array, states: pa.Array, vector_ids: pa.Array
    ) -> pa.Array:
        traces = list(
            map(
                edit_tables(costs).trace,
                encoded_turns.to_pylist(),
                states.to_pylist(),
                vector_ids.to_pylist(),
            )
        )
        fields = {
            "cost": pa.int64(),
            "audit": pa.string(),
            "sources": pa.list_(pa.int32()),
        }
        return pa.array(
            [(cost, audit, _parse_source_positions(audit)) for cost, audit in traces],
            pa.struct(fields),
        )

    rows = F.col("rows")
    source_positions = F.col("plan.sources")

    def get_previous(name: str, index: Column) -> Column:
        return F.when(index > 0, F.get(rows, index - 1)[name]).otherwise(
            F.col(f"{name}_before")
        )

    def is_illegal_transition(row: Column, index: Column) -> Column:
        return ~F.concat(
            F.left(get_previous("role", index), F.lit(1)), F.left(row["role"], F.lit(1))
        ).isin("su", "ua", "au")

    def build_repaired_turn(position: Column, index: Column) -> Column:
        row = F.get(rows, F.abs(position) - 1)
        starts_with_system = (
            F.get(rows, source_positions[0] - 1)["role"]
            .startswith("s")
            .eqNullSafe(True)
        )
        user_at_odd_index = starts_with_system | (F.col("state") == AFTER_USER)
        expected_role = F.when((index % 2 == 1) == user_at_odd_index, "user").otherwise(
            "assistant"
        )
        role = F.when(position > 0, row["role"]).otherwise(expected_role)
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def count(items: Column) -> Column:
        return F.size(items).cast("long")

    turn_span = F.array_max(rows["turn"]).cast("decimal(20)") - F.coalesce(
        "turn_before", F.array_min(rows["turn"])
    )
    n_increments = count(
        F.filter(rows, lambda row, index: row["turn"] > get_previous("turn", index))
    )
    return chunks.withColumn(
        "plan", plan_repairs(_encode_turns(), "state", "behind")
    ).select(
        "conv_id",
        "piece",
        F.lit(whole).alias("whole"),
        F.least(F.zeroifnull(turn_span - n_increments), F.lit(2**63 - 1))
        .cast("long")
        .alias("gaps"),
        *(
            (count(rows) - count(F.array_remove(rows["fault"], fault))).alias(fault)
            for fault in FAULT_TYPES
        ),
        count(F.filter(rows, is_illegal_transition)).alias("illegal"),
        "plan.cost",
        "plan.audit",
        F.transform(source_positions, build_repaired_turn).alias("turns"),
    )
