"""Minimum-cost repair of chat role sequences using dynamic programming.

Valid sequences follow a state machine whose state is the role of the last emitted turn: an optional
system turn comes first, then user and assistant turns alternate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}


class TurnEdit(NamedTuple):
    """An edit to one input turn. If `inserted` is set, an empty turn with that role precedes it."""

    cost: float
    role: str
    merged: bool = False
    inserted: str | None = None


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit type. `guess` is the cost of labelling a turn whose role is unknown."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    guess: float = 1.0

    def edits(self, state: str, input_role: str | None) -> Iterator[TurnEdit]:
        """Yield the valid edits from `state` for a turn with `input_role`."""

        def label_cost(role: str) -> float:
            return (
                0.0
                if role == input_role
                else self.guess if input_role is None else self.relabel
            )

        for role in ALLOWED_TRANSITIONS[state]:
            yield TurnEdit(label_cost(role), role)
        if state != START:
            yield TurnEdit(self.merge + label_cost(state), state, merged=True)
        for inserted_role in ALLOWED_TRANSITIONS[state]:
            for role in ALLOWED_TRANSITIONS[inserted_role]:
                yield TurnEdit(
                    self.insert + label_cost(role), role, inserted=inserted_role
                )


def find_min_cost_path(
    steps: Sequence[dict[str, list[TurnEdit]]],
    start_state: str,
    exit_costs: dict[str, float],
) -> tuple[float, list[TurnEdit]]:
    """Return the minimum total cost and its path of one edit per step.

    Each edit's role is the next state. The path must end in a state in `exit_costs`, whose cost is
    added to the total. Ties go to the first path found. If no path exists, the cost is infinite.
    """
    costs, backpointers = {start_state: 0.0}, []
    for edits_by_state in steps:
        next_costs, predecessors = {}, {}
        for state, path_cost in costs.items():
            for edit in edits_by_state[state]:
                if path_cost + edit.cost < next_costs.get(edit.role, math.inf):
                    next_costs[edit.role], predecessors[edit.role] = (
                        path_cost + edit.cost,
                        (state, edit),
                    )
        costs = next_costs
        backpointers.append(predecessors)
    final_costs = {
        state: costs[state] + exit_costs[state]
        for state in costs
        if state in exit_costs
    }
    if not final_costs:
        return math.inf, []
    state, path = min(final_costs, key=final_costs.get), []
    for predecessors in reversed(backpointers):
        state, edit = predecessors[state]
        path.append(edit)
    return min(final_costs.values()), path[::-1]
