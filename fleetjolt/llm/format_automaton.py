"""Infer a string format as a probabilistic automaton using ALERGIA (Carrasco and Oncina, 1994).

States emit single characters but transition on character class (digit, lowercase, uppercase, or otherwise the
character itself). A fixed prefix therefore remains a chain of low-entropy states, while a random body has enough
examples per state to merge into a loop.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""
_SYMBOLS = (END, *string.ascii_letters, *string.digits, *string.punctuation)
_CHAR_CLASSES = dict.fromkeys(string.digits, "0") | dict.fromkeys(
    string.ascii_lowercase, "a"
)
_CHAR_CLASSES |= dict.fromkeys(string.ascii_uppercase, "A")
_UNKNOWN_SYMBOL_BITS = 24.0


@dataclass(eq=False)
class _State:
    visits: int = 0
    emitted: Counter = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class FormatAutomaton:
    """Automaton with per-state symbol costs in bits and transitions by character class. State 0 is the initial state.

    Unseen transitions fall back to the most visited state (``busiest``), so every string has a finite cost.
    """

    costs: list[dict[str, float]]
    successors: list[dict[str, int]]
    busiest: int

    @classmethod
    def infer(
        cls, examples: Iterable[str], significance: float = 0.05
    ) -> "FormatAutomaton":
        """Build a prefix tree from ``examples`` and merge states that are indistinguishable at this significance level."""
        states = [_build_prefix_tree(examples)]
        while frontier := [
            (state, char_class)
            for state in states
            for char_class, successor in state.successors.items()
            if successor not in states
        ]:
            parent, char_class = max(
                frontier, key=lambda edge: edge[0].successors[edge[1]].visits
            )
            child = parent.successors[char_class]
            if compatible_states := [
                state for state in states if _are_compatible(state, child, significance)
            ]:
                parent.successors[char_class] = min(
                    compatible_states,
                    key=lambda state: sum(
                        map(abs, _frequency_differences(state, child))
                    ),
                )
                _merge_subtree(parent.successors[char_class], child)
            else:
                states.append(child)

        symbol_counts = sum((state.emitted for state in states), Counter())
        prior = {
            symbol: (symbol_counts[symbol] + 1)
            / (symbol_counts.total() + len(_SYMBOLS))
            for symbol in {*_SYMBOLS, *symbol_counts}
        }
        return cls(
            [
                {
                    symbol: math.log2((state.visits + 1) / (state.emitted[symbol] + p))
                    for symbol, p in prior.items()
                }
                for state in states
            ],
            [
                {
                    char_class: states.index(successor)
                    for char_class, successor in state.successors.items()
                }
                for state in states
            ],
            states.index(max(states, key=lambda state: state.visits)),
        )

    def bits(self, text: str) -> float:
        """Return the negative log-likelihood of ``text`` in bits."""
        state, total = 0, 0.0
        for symbol in text:
            total += self.costs[state].get(symbol, _UNKNOWN_SYMBOL_BITS)
            state = self.successors[state].get(
                _CHAR_CLASSES.get(symbol, symbol), self.busiest
            )
        return total + self.costs[state][END]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, END):
            state.visits += 1
            state.emitted[symbol] += 1
            if symbol != END:
                state = state.successors.setdefault(
                    _CHAR_CLASSES.get(symbol, symbol), _State()
                )
    return root


def _frequency_differences(left: _State, right: _State) -> list[float]:
    """Return the differences between two states' emission frequencies, per symbol and per character class."""
    by_class: Counter = Counter()
    by_symbol = []
    for symbol in sorted(left.emitted.keys() | right.emitted.keys()):
        by_symbol.append(
            left.emitted[symbol] / left.visits - right.emitted[symbol] / right.visits
        )
        by_class[_CHAR_CLASSES.get(symbol, symbol)] += by_symbol[-1]
    return [*by_symbol, *by_class.values()]


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Check that emission frequencies agree within the Hoeffding bound, recursively along all shared transitions."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(state, subtree)]
    for left, right in pairs:
        bound = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        if max(map(abs, _frequency_differences(left, right))) > bound:
            return False
        pairs += [
            (left.successors[char_class], successor)
            for char_class, successor in right.successors.items()
            if char_class in left.successors
        ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    for target, source in pairs:
        target.visits += source.visits
        target.emitted.update(source.emitted)
        for char_class, successor in source.successors.items():
            if target.successors.setdefault(char_class, successor) is not successor:
                pairs.append((target.successors[char_class], successor))
