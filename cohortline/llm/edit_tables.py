"""Find the minimum-cost edits that give a conversation a valid role order, using the Four Russians method.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. Each turn is
encoded as one decimal digit. The costs of the remaining turns from each of the grammar's four states form a cost
vector, and after subtracting the minimum only a few distinct vectors can occur. The effect of every four-digit
block on every vector is therefore precomputed, and a conversation's cost is computed backward with one lookup
per block (Arlazarov, Dinic, Kronrod and Faradzev, 1970; Masek and Paterson, 1980).

An edit script consists of D(elete), I(nsert), K(eep) and R(erole). For the traceback, each block is expanded
backward into the cost vectors that follow its turns. With the remaining cost known, each step takes the first
letter that is still optimal, which yields the lexicographically smallest minimum-cost script.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cache

import numpy as np

# A turn's digit is the index of its role's initial in this string, or OTHER_ROLE, plus TRUNCATED if it is truncated.
ROLE_INITIALS = "sua"
OTHER_ROLE, TRUNCATED, UNUSABLE = 3, 4, 8

START, _AFTER_SYSTEM, AFTER_USER, _AFTER_ASSISTANT = STATES = range(4)
# Id of the cost vector after a conversation's last turn.
TERMINAL_VECTOR_ID = 0

_PADDING_DIGIT = 9
_BLOCK_SIZE = 4
# For each state: the next state after a turn with the expected role, and that role's index in ROLE_INITIALS.
_NEXT_STATE = (AFTER_USER, AFTER_USER, _AFTER_ASSISTANT, AFTER_USER)
_EXPECTED_ROLE = (1, 1, 2, 1)
_TURNS_TO_FINISH = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for keeping a truncated turn. Small values keep the tables small."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if not all(cost in range(1, 10) for cost in astuple(self)):
            raise ValueError("costs have to be whole numbers from 1 to 9")


class EditTables:
    """Lookup tables indexed by the id of the cost vector after a turn or block, its digits, and its entry state."""

    def __init__(self, costs: EditCosts) -> None:
        self.vectors = [tuple(costs.insert * turns for turns in _TURNS_TO_FINISH)]
        vector_ids = {self.vectors[0]: TERMINAL_VECTOR_ID}
        self._before = []
        self._moves = []
        added_costs = []
        # Breadth-first search: the list grows during iteration until no digit produces a new vector.
        for suffix_costs in self.vectors:
            best_moves = [
                [
                    _find_best_transition(costs, digit, state, suffix_costs)
                    for state in STATES
                ]
                for digit in range(10)
            ]
            added_costs.append([min(moves)[0] for moves in best_moves])
            prev_vectors = [
                tuple(cost - min_cost for cost, _, _ in moves)
                for moves, min_cost in zip(best_moves, added_costs[-1])
            ]
            for vector in prev_vectors:
                if vector_ids.setdefault(vector, len(vector_ids)) == len(self.vectors):
                    self.vectors.append(vector)
            self._before.append([vector_ids[vector] for vector in prev_vectors])
            self._moves.append([[move[1:] for move in moves] for moves in best_moves])
        exit_states = [
            [[state for _, state in moves] for moves in by_digit]
            for by_digit in self._moves
        ]
        self._tabulate_blocks(
            np.array(self._before, np.int16),
            np.array(added_costs, np.int16),
            np.array(exit_states, np.int8),
        )

    def _tabulate_blocks(
        self, prev_ids: np.ndarray, added_costs: np.ndarray, exit_states: np.ndarray
    ) -> None:
        """Build the block tables by appending one digit at a time until the blocks have `_BLOCK_SIZE` digits."""
        self._block_before, self._block_added, self._block_exits = (
            prev_ids,
            added_costs,
            exit_states,
        )
        vector_id = np.arange(len(prev_ids))[:, None, None, None]
        digit = np.arange(10)[:, None, None]
        for _ in range(_BLOCK_SIZE - 1):
            extended_tables = (
                self._block_before[prev_ids],
                self._block_added[prev_ids] + added_costs[:, :, None],
                exit_states[vector_id, digit, self._block_exits[prev_ids]],
            )
            self._block_before, self._block_added, self._block_exits = (
                table.swapaxes(1, 2).reshape(len(prev_ids), -1, *table.shape[3:])
                for table in extended_tables
            )

    def trace(
        self, digits: str, state: int = START, suffix_id: int | None = None
    ) -> tuple[int, str]:
        """Return the cost and edit script for the encoded turns, starting from `state`.

        `suffix_id` is the id of the cost vector for the turns that follow, or None if the conversation ends here.
        """
        blocks = _split_into_blocks(digits)
        end_id = TERMINAL_VECTOR_ID if suffix_id is None else suffix_id
        boundary_ids, cost = [end_id], 0
        for block in map(int, reversed(blocks)):
            cost += self._block_added.item(boundary_ids[-1], block)
            boundary_ids.append(self._block_before.item(boundary_ids[-1], block))
        cost += self.vectors[boundary_ids.pop()][state]
        script = []
        for block in blocks:
            vector_ids = [boundary_ids.pop()]
            for digit in map(int, block[:0:-1]):
                vector_ids.append(self._before[vector_ids[-1]][digit])
            for digit in map(int, block):
                edits, state = self._moves[vector_ids.pop()][digit][state]
                script.append(edits)
        if suffix_id is None:
            return cost, "".join(script) + "I" * _TURNS_TO_FINISH[state]
        return cost - self.vectors[suffix_id][state], "".join(script)

    def effect(self, digits: str) -> np.ndarray:
        """Return the transition table for the encoded turns, with one row per cost vector that may follow them.

        Each row holds the exit state for each entry state, then the id of the cost vector before the turns.
        """
        vector_ids = np.arange(len(self.vectors))
        exit_states = np.tile(np.array(STATES), (len(vector_ids), 1))
        for block in map(int, reversed(_split_into_blocks(digits))):
            exit_states = np.take_along_axis(
                exit_states, self._block_exits[vector_ids, block], axis=1
            )
            vector_ids = self._block_before[vector_ids, block]
        return np.column_stack([exit_states, vector_ids]).astype(np.int16)


@cache
def edit_tables(costs: EditCosts) -> EditTables:
    """Return the lookup tables for `costs`, cached per process."""
    return EditTables(costs)


def _split_into_blocks(digits: str) -> list[str]:
    return [
        digits[start : start + _BLOCK_SIZE].ljust(_BLOCK_SIZE, str(_PADDING_DIGIT))
        for start in range(0, len(digits), _BLOCK_SIZE)
    ]


def _find_best_transition(
    costs: EditCosts, digit: int, state: int, suffix_costs: tuple[int, ...]
) -> tuple[int, str, int]:
    """Return the total cost, edits and next state of the best move for one turn.

    No move's edit script is a prefix of another's, so ties can safely be broken one turn at a time.
    """
    if digit == _PADDING_DIGIT:
        return suffix_costs[state], "", state
    is_truncated, role = divmod(digit, TRUNCATED)
    moves = []
    for n_inserts in range(len(STATES)):
        options = [(costs.delete, "D", state)]
        if digit != UNUSABLE:
            keep_cost = costs.truncated * is_truncated
            options.append((keep_cost + costs.rerole, "R", _NEXT_STATE[state]))
            if role == _EXPECTED_ROLE[state]:
                options.append((keep_cost, "K", _NEXT_STATE[state]))
            elif role == ROLE_INITIALS.index("s") and state == START:
                options.append((keep_cost, "K", _AFTER_SYSTEM))
        moves += [
            (
                n_inserts * costs.insert + cost + suffix_costs[next_state],
                "I" * n_inserts + edit,
                next_state,
            )
            for cost, edit, next_state in options
        ]
        state = _NEXT_STATE[state]
    return min(moves)
