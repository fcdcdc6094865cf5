"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest

from cohortline.llm.conversations import repair_conversations, build_repair_report
from cohortline.llm.edit_tables import TERMINAL_VECTOR_ID, START, EditCosts, edit_tables
from tests.llm import brute_force
from tests.support import index_by_key, get_query_plan

EDIT_TABLES = edit_tables(EditCosts())
ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "usher",
    "User",
    "",
    None,
]
ENDINGS = [".", "?", "! \n\x0b", "", ",", ". ", ". "]


def make_conversations_df(spark, rows):
    fields = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    for name in (
        "rows",
        "piece",
        "state",
        "plan",
        "copy",
        "number",
        "cost",
        "audit",
        "whole",
        "large_id",
    ):
        table = table.append_column(name, table["turn"])
    return spark.createDataFrame(table)


def brute_force_edits(turn_codes: str) -> tuple[int, str]:
    defects = [(None, "truncated", "blank")[int(code) // 4] for code in turn_codes]
    return brute_force.find_min_cost_edits(
        ["suat"[int(code) % 4] for code in turn_codes], defects
    )[:2]


def random_rows(conv_id: int | None, n_rows: int) -> list[tuple]:
    rng = random.Random(str(conv_id))
    texts = [
        None,
        "",
        " \t",
        *(f"Línea {n}\nof text{rng.choice(ENDINGS)}" for n in range(2 * n_rows)),
    ]
    return [
        (conv_id, *map(rng.choice, ([None, *range(-2, n_rows)], ROLES, texts)))
        for _ in range(n_rows)
    ]


def test_short_conversations_get_lexicographically_first_min_cost_edits():
    for turn_codes in (
        "".join(codes)
        for length in range(5)
        for codes in product("012345678", repeat=length)
    ):
        assert EDIT_TABLES.trace(turn_codes) == brute_force_edits(turn_codes)


def test_long_conversations_match_brute_force_with_and_without_splitting():
    rng = random.Random(0)
    for _ in range(300):
        turn_codes = "".join(rng.choices("0111222345678", k=rng.randint(5, 40)))
        split_idx = rng.randint(0, len(turn_codes))
        suffix_vector_id = EDIT_TABLES.effect(turn_codes[split_idx:])[
            TERMINAL_VECTOR_ID, -1
        ]
        head = EDIT_TABLES.trace(turn_codes[:split_idx], START, suffix_vector_id)
        tail = EDIT_TABLES.trace(
            turn_codes[split_idx:],
            EDIT_TABLES.effect(turn_codes[:split_idx])[suffix_vector_id, START],
        )
        assert (
            EDIT_TABLES.trace(turn_codes)
            == (head[0] + tail[0], head[1] + tail[1])
            == brute_force_edits(turn_codes)
        )


def test_edit_costs_determine_selected_edits():
    assert EDIT_TABLES.trace("11") == (3, "KR")
    assert edit_tables(EditCosts(insert=1)).trace("11") == (2, "KIKI")
    assert edit_tables(EditCosts(delete=1)).trace("11") == (2, "DD")
    with pytest.raises(ValueError, match="whole numbers"):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (4, "user", "Well"),
        (5, "user", " "),
    ]
    rows = [*((1, *turn) for turn in turns), (2, 0, "assistant", "Yes.")]
    first, second = sorted(
        repair_conversations(make_conversations_df(spark, rows))
        .drop("piece", "whole")
        .collect()
    )
    assert first == (
        1,
        2,
        1,
        1,
        1,
        3,
        14,
        "KKDRD",
        [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Well")],
    )
    assert second == (2, 0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Yes.")])


@pytest.mark.parametrize("piece_bytes", [10**7, 700])
def test_edge_case_rows_and_skewed_conversation_match_brute_force(
    spark, small_batches, either_join, piece_bytes
):
    rows = [row for conv_id in range(120) for row in random_rows(conv_id, conv_id % 12)]
    rows += [
        *random_rows(None, 20),
        *random_rows(-1, 400),
        *[(-2, 7, "user", "Again.")] * 60,
        (-3, None, None, None),
    ]
    rows += [
        (-4, -(2**63), "user", "word " * 200_000),
        (-4, 2**63 - 1, "assistant", f".{' ' * 200_000}"),
    ]
    repaired_df = repair_conversations(
        make_conversations_df(spark, rows), piece_bytes=piece_bytes
    )
    chunks = sorted(repaired_df.collect(), key=lambda row: row.piece)
    report = index_by_key(build_repair_report(repaired_df), "conv_id")
    assert report.keys() == {row[0] for row in rows}
    for conv_id, actual in report.items():
        conv_rows = [
            (turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        turns = [
            turn for chunk in chunks if chunk.conv_id == conv_id for turn in chunk.turns
        ]
        assert actual | {"turns": turns} == brute_force.repair_conversation(
            conv_rows
        ) | {"conv_id": conv_id}
    assert (
        max(len(chunk.audit.replace("I", "")) for chunk in chunks)
        <= piece_bytes // 64 + 1
    )


def test_small_conversations_are_shuffled_once(spark):
    plan = get_query_plan(
        repair_conversations(make_conversations_df(spark, random_rows(1, 5)))
    )
    assert (
        len(re.findall(r"\) Exchange", plan))
        == len(re.findall(r"\) ArrowEvalPython", plan))
        == 1
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(
            repair_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )
