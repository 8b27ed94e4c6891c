"""Minimum-cost edits that make a conversation's roles alternate, using bidirectional Dijkstra.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant
pairs. A lattice node is (rows consumed, grammar state), and an edge is one edit: Keep, Rerole,
Delete or Insert. An *edit script* (the audit string) encodes a path as the initials of its edits.

The search uses only a conversation's *shape*, one symbol per row: the role as ``s``, ``u``, ``a``
or ``o`` (other), in upper case if the text is truncated, or ``x`` for a row that must be deleted.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Sentinel for any accepting state, i.e. one in which a conversation may end.
END = -1
MUST_DELETE = "x"
_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_FORWARD, _BACKWARD = 1, -1

Node = tuple[int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated row. Keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and no surcharge may be negative"
            )


def min_cost_edits(
    shape: str, costs: EditCosts, entry: int = START, exit: int = END
) -> tuple[float, str]:
    """Return the minimum cost from state `entry` to state `exit` over `shape`, and its edit script.

    Ties go to the lexicographically smallest script. The cost is infinite if no path exists. Unless
    `exit` is END, nothing is inserted after the last row, as that belongs to the next part.
    """
    forward = _SearchFrontier(shape, costs, exit, _FORWARD)
    backward = _SearchFrontier(shape, costs, exit, _BACKWARD)
    best = forward.settle((0, entry), 0, "", backward)
    for state in (START, AFTER_ASSISTANT) if exit == END else (exit,):
        best = min(best, backward.settle((len(shape), state), 0, "", forward))

    # Continue when the frontier costs sum to exactly the best cost, so all tied paths are compared.
    while (
        forward.heap
        and backward.heap
        and forward.heap[0][0] + backward.heap[0][0] <= best[0]
    ):
        smaller, larger = sorted(
            (forward, backward), key=lambda frontier: len(frontier.settled)
        )
        cost, _, script, node = heapq.heappop(smaller.heap)
        if node not in smaller.settled:
            best = min(best, smaller.settle(node, cost, script, larger))
    return best


class _SearchFrontier:
    """One search direction: its heap, and the cost and smallest script of each settled node."""

    def __init__(self, shape: str, costs: EditCosts, exit: int, direction: int):
        self.shape, self.direction = shape, direction
        self.edges = cache(partial(_edges, direction=direction, costs=costs))
        self.last_insertion = len(shape) - (exit != END)
        self.settled: dict[Node, tuple[int, str]] = {}
        self.heap: list[tuple[int, int, str, Node]] = []

    def settle(
        self, node: Node, cost: int, script: str, other: _SearchFrontier
    ) -> tuple[float, str]:
        """Settle a node, enqueue its neighbours, and return its best path that meets `other`."""
        self.settled[node], best = (cost, script), (math.inf, "")
        for target, edge_cost, op in ((node, 0, ""), *self._neighbours(node)):
            new_script = self._extended(script, op)
            if target in other.settled:
                other_cost, other_script = other.settled[target]
                best = min(
                    best,
                    (
                        cost + edge_cost + other_cost,
                        self._extended(new_script, other_script),
                    ),
                )
            if target not in self.settled:
                # Zero-cost edits consume a row, so this order settles a node after all its tied paths.
                progress = self.direction * target[0]
                heapq.heappush(
                    self.heap, (cost + edge_cost, progress, new_script, target)
                )
        return best

    def _extended(self, script: str, ops: str) -> str:
        return script + ops if self.direction == _FORWARD else ops + script

    def _neighbours(self, node: Node) -> Iterator[tuple[Node, int, str]]:
        row, state = node
        if row <= self.last_insertion:
            for next_state, cost, op in self.edges(None, state):
                yield (row, next_state), cost, op
        if 0 <= (next_row := row + self.direction) <= len(self.shape):
            symbol = self.shape[min(row, next_row)]
            for next_state, cost, op in self.edges(symbol, state):
                yield (next_row, next_state), cost, op


def _edges(
    symbol: str | None, state: int, direction: int, costs: EditCosts
) -> list[tuple]:
    """Return (state, cost, op) for each edit of a row, or for insertions if `symbol` is None."""
    if direction == _BACKWARD:
        outgoing = (
            (src, *edge)
            for src in STATES
            for edge in _edges(symbol, src, _FORWARD, costs)
        )
        return [(src, cost, op) for src, dst, cost, op in outgoing if dst == state]
    next_state = _NEXT_STATE[state, _expected_role(state)[0]]
    if symbol is None:
        return [(next_state, costs.insert, "I")]
    edges = [(state, costs.delete, "D")]
    penalty = costs.truncated * symbol.isupper()
    if symbol != MUST_DELETE:
        edges.append((next_state, costs.rerole + penalty, "R"))
    if (state, symbol.lower()) in _NEXT_STATE:
        edges.append((_NEXT_STATE[state, symbol.lower()], penalty, "K"))
    return edges


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def apply_edits(shape: str, script: str, state: int = START) -> list[dict]:
    """Apply a script, returning each turn's `row` (None if inserted) and `role` (None if kept)."""
    turns, row = [], 0
    for op in script:
        if op != "D":
            role = None if op == "K" else _expected_role(state)
            turns.append({"row": None if op == "I" else row, "role": role})
            state = _NEXT_STATE[state, role[0] if role else shape[row].lower()]
        row += op != "I"
    return turns


def part_transitions(
    shape: str, costs: EditCosts, is_last: bool
) -> list[tuple[int, int, int]]:
    """Return each feasible (entry, exit, cost) for part of a conversation, sorted by edit script."""
    state_pairs = [
        (entry, exit) for entry in STATES for exit in ([END] if is_last else STATES)
    ]
    paths = sorted(
        (*min_cost_edits(shape, costs, *pair)[::-1], *pair) for pair in state_pairs
    )
    return [(entry, exit, cost) for _, cost, entry, exit in paths if cost < math.inf]


def min_cost_path(parts: Sequence[Sequence[Sequence[int]]]) -> list[tuple[int, int]]:
    """Return each part's (entry, exit) on the minimum-cost path, given its `part_transitions`.

    Parts must be consecutive. No edit script of a part is a prefix of another, so choosing the
    first of any tied transitions gives the lexicographically smallest script overall.
    """
    cost_to_end, best_exits = {END: 0}, []
    for transitions in reversed(parts):
        costs, exits = {}, {}
        for entry, exit, cost in transitions:
            if cost + cost_to_end[exit] < costs.get(entry, math.inf):
                costs[entry], exits[entry] = cost + cost_to_end[exit], exit
        cost_to_end = costs
        best_exits.append(exits)
    states = [START]
    for exits in reversed(best_exits):
        states.append(exits[states[-1]])
    return list(zip(states, states[1:]))
