"""A compressed radix (Patricia) trie over byte strings that remembers each string's owner."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field


@dataclass
class Owner:
    """What a terminal node stores: the smallest identifier and the number of rows."""

    smallest: int | None
    rows: int

    def add(self, identifier: int | None, rows: int) -> None:
        if self.smallest is None or (identifier is not None and identifier < self.smallest):
            self.smallest = identifier
        self.rows += rows


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    owner: Owner | None = None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    if label[:high] == text[at:at + high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle
    return low


class RadixTrie:
    """Full strings as paths; ``held`` is the number of label bytes in memory."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.held = 0

    def add(self, text: bytes, identifier: int | None, rows: int = 1) -> Owner:
        """Insert a string, or count another row of it; returns what its terminal node stores."""
        node, at = self._root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(child.label)
                node, at = child, len(text)
                continue
            same = _shared(child.label, text, at)
            if same < len(child.label):
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            node, at = child, at + same
        if node.owner is None:
            node.owner = Owner(identifier, rows)
        else:
            node.owner.add(identifier, rows)
        return node.owner

    def drain(self) -> Iterator[tuple[bytes, Owner]]:
        """Take out every string with its owner."""
        root, self._root, self.held = self._root, _Node(b""), 0
        yield from _strings(root, b"")

    def spill(self, limit: int) -> Iterator[tuple[bytes, Owner]]:
        """Take out the heaviest subtrees until at most ``limit`` bytes are held."""
        sizes = {key: _weight(child) for key, child in self._root.children.items()}
        for key in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= limit:
                return
            child = self._root.children.pop(key)
            self.held -= sizes[key]
            yield from _strings(child, b"")


def _weight(top: _Node) -> int:
    total, stack = 0, [top]
    while stack:
        node = stack.pop()
        total += len(node.label)
        stack.extend(node.children.values())
    return total


def _strings(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, Owner]]:
    stack = [(top, prefix)]
    while stack:
        node, path = stack.pop()
        path += node.label
        if node.owner is not None:
            yield path, node.owner
        stack.extend((child, path) for child in node.children.values())
