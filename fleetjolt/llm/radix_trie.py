"""A radix trie of full texts that tracks the smallest document id for each text (Morrison, 1968)."""

from collections import Counter
from collections.abc import Hashable, Iterator


class _Node:
    """Represents the first ``depth`` bytes of ``text``, so edge labels reference texts without copying them."""

    __slots__ = ("children", "depth", "first", "holders", "text")

    def __init__(self, text: bytes, depth: int) -> None:
        self.text, self.depth = text, depth
        self.children: dict[int, _Node] = {}
        self.first = 0.0
        self.holders: Counter | None = None


class RadixTrie:
    """A trie whose terminal nodes store the smallest id seen for each distinct text and the row counts for that id."""

    def __init__(self) -> None:
        self._root = _Node(b"", 0)

    def insert(
        self, text: bytes, doc_id: float, row: Hashable, count: int
    ) -> list[tuple[Hashable, int]]:
        """Insert ``count`` copies of a row and return any rows newly identified as duplicates of a smaller id."""
        terminal = self._terminal(text)
        if terminal.holders and doc_id > terminal.first:
            return [(row, count)]
        if terminal.holders and doc_id == terminal.first:
            terminal.holders[row] += count
            return []
        duplicates = list(terminal.holders.items()) if terminal.holders else []
        terminal.first, terminal.holders = doc_id, Counter({row: count})
        return duplicates

    def originals(self) -> Iterator[tuple[bytes, Hashable, int]]:
        """Yield ``(text, row, count)`` for every row that has the smallest id for its text."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            if node.holders:
                text = node.text[: node.depth]
                yield from ((text, row, count) for row, count in node.holders.items())

    def _terminal(self, text: bytes) -> _Node:
        node = self._root
        while node.depth < len(text):
            next_byte = text[node.depth]
            child = node.children.get(next_byte)
            if child is None:
                child = _Node(text, len(text))
            elif (
                prefix_length := _common_prefix_length(
                    text, child.text, node.depth, child.depth
                )
            ) < child.depth:
                old_child = child
                child = _Node(text, prefix_length)
                child.children[old_child.text[prefix_length]] = old_child
            node.children[next_byte] = node = child
        return node


def _common_prefix_length(text: bytes, other: bytes, start: int, end: int) -> int:
    """Return the length of the common prefix of two texts, capped at ``end``.

    The texts must match up to ``start``, and ``other`` must be at least ``end`` bytes long.
    """
    label = memoryview(other)
    if text.startswith(label[start:end], start):
        return end
    while end - start > 1:
        middle = (start + end) // 2
        start, end = (
            (middle, end)
            if text.startswith(label[start:middle], start)
            else (start, middle)
        )
    return start
