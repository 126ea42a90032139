"""A word-level suffix automaton that recognizes every substring of a text (Blumer et al., 1985)."""

from array import array
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

_NO_WORD = ...


class SuffixAutomaton(NamedTuple):
    """Per-state tables of transitions, suffix links, longest substring lengths and first-occurrence end positions.

    State ``p`` represents the text's first ``p`` words and transitions to ``p + 1`` on the word ``spine[p]``. Most
    states have no other transition, so only the additional ones are stored, in ``branches``. Cloned states are
    numbered after the prefix states and store all their transitions in ``branches``.
    """

    spine: list[Hashable]
    branches: list[dict[Hashable, int] | None]
    links: array
    lengths: array
    first_ends: array

    @classmethod
    def of(cls, words: Iterable[Hashable]) -> "SuffixAutomaton":
        """Build the automaton in linear time; it has at most two states per word."""
        interned: dict[Hashable, Hashable] = {}
        text = [interned.setdefault(word, word) for word in words]
        spine = [*text, _NO_WORD]
        branches = [None] * (len(text) + 1)
        links = [-1] + [0] * len(text)
        lengths = array("i", range(len(text) + 1))
        first_ends = array("i", range(-1, len(text)))

        for new_state, word in enumerate(text, 1):
            state = links[new_state - 1]
            while state >= 0:
                if spine[state] is word:
                    target = state + 1
                    break
                if branches[state] is None:
                    branches[state] = {word: new_state}
                elif (
                    target := branches[state].setdefault(word, new_state)
                ) != new_state:
                    break
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[new_state] = target
                continue
            clone = len(links)
            transitions = dict(branches[target] or ())
            if spine[target] is not _NO_WORD:
                transitions[spine[target]] = target + 1
            spine.append(_NO_WORD)
            branches.append(transitions)
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[new_state] = clone
            # A spine transition extends its state's longest substring, so it never needs to be redirected.
            while (
                state >= 0 and branches[state] and branches[state].get(word) == target
            ):
                branches[state][word] = clone
                state = links[state]
        return cls(spine, branches, array("i", links), lengths, first_ends)

    def matching_statistics(
        self, words: Iterable[Hashable], limits: Iterable[int]
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that occurs in the text before that word's limit.

        Each limit is a position in the indexed text and may exceed the previous limit by at most one.
        """
        spine, branches, links, lengths, first_ends = self
        state = length = 0
        for word, limit in zip(words, limits):
            while True:
                target = (
                    state + 1
                    if spine[state] == word
                    else branches[state] and branches[state].get(word)
                )
                if target and first_ends[target] < limit:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield length
