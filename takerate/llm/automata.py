"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

END_SYMBOL = "$"

# Pseudocount added to every symbol in every state, so that no string has zero probability.
SMOOTHING = 0.05


class _State:
    def __init__(self) -> None:
        self.counts: Counter[str] = Counter()
        self.successors: dict[str, _State] = {}
        self.n_visits = 0


class Automaton(NamedTuple):
    """Transition table mapping each state and symbol to ``(log-probability, next state)``. The start state is 0."""

    moves: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, string: str) -> float:
        """Return the log-probability that the automaton emits exactly this string."""
        total, state = 0.0, 0
        for symbol in string + END_SYMBOL:
            log_probability, state = self.moves[state][symbol]
            total += log_probability
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example, count in sorted(Counter(examples).items()):
        state = root
        for symbol in example + END_SYMBOL:
            state.counts[symbol] += count
            state.n_visits += count
            if symbol != END_SYMBOL:
                state = state.successors.setdefault(symbol, _State())
    return root


def _state_distance(left: _State, right: _State) -> float:
    symbols = left.counts.keys() | right.counts.keys()
    return max(
        abs(left.counts[symbol] / left.n_visits - right.counts[symbol] / right.n_visits)
        for symbol in symbols
    )


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Check that two states and, recursively, their same-symbol successors pass the Hoeffding compatibility test."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        if _state_distance(left, right) > bound_factor * (
            left.n_visits**-0.5 + right.n_visits**-0.5
        ):
            return False
        for symbol, successor in right.successors.items():
            if symbol in left.successors and successor.n_visits > bound_factor**2:
                stack.append((left.successors[symbol], successor))
    return True


def _fold_branch(target: _State, candidate: _State) -> None:
    """Merge the counts and transitions of the subtree rooted at ``candidate`` into ``target`` and its successors."""
    stack = [(target, candidate)]
    while stack:
        dst, src = stack.pop()
        dst.counts.update(src.counts)
        dst.n_visits += src.n_visits
        for symbol, successor in src.successors.items():
            if dst.successors.setdefault(symbol, successor) is not successor:
                stack.append((dst.successors[symbol], successor))


def _merge_states(root: _State, significance: float) -> dict[_State, int]:
    """Merge each frontier state, most visited first, into the closest compatible state, or keep it as a new state."""
    state_ids = {root: 0}
    while frontier := [
        (state, *edge)
        for state in state_ids
        for edge in state.successors.items()
        if edge[1] not in state_ids
    ]:
        parent, symbol, candidate = max(frontier, key=lambda edge: edge[2].n_visits)
        by_distance = sorted(
            state_ids, key=lambda state: _state_distance(state, candidate)
        )
        if target := next(
            (
                state
                for state in by_distance
                if _are_compatible(state, candidate, significance)
            ),
            None,
        ):
            parent.successors[symbol] = target
            _fold_branch(target, candidate)
        else:
            state_ids[candidate] = len(state_ids)
    return state_ids


def infer_automaton(
    examples: Iterable[str], alphabet: str, significance: float = 0.05
) -> Automaton:
    """Infer an automaton over an ``alphabet`` without ``END_SYMBOL``. A higher ``significance`` keeps more states.

    A symbol never observed in a state transitions to a sink state with a uniform distribution over all symbols.
    """
    state_ids = _merge_states(_build_prefix_tree(examples), significance)
    symbols = alphabet + END_SYMBOL

    def build_transition(state: _State, symbol: str) -> tuple[float, int]:
        probability = (state.counts[symbol] + SMOOTHING) / (
            state.n_visits + SMOOTHING * len(symbols)
        )
        return math.log(probability), state_ids.get(
            state.successors.get(symbol), len(state_ids)
        )

    return Automaton(
        [
            {symbol: build_transition(state, symbol) for symbol in symbols}
            for state in [*state_ids, _State()]
        ]
    )
