"""A compressed radix (Patricia) trie of byte strings, for use inside one task."""

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

# A string, the smallest identifier that came with it, and the number of its copies.
Terminal = tuple[bytes, int | None, int]

# About what Python needs for the nodes that one more string brings.
_NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0


class RadixTrie:
    """Non-empty byte strings whose terminal nodes hold the smallest identifier and a count."""

    def __init__(self):
        self._root = _Node(b"")
        self._subtree_bytes: Counter[int] = Counter()
        self.strings = 0
        self.bytes = 0

    @staticmethod
    def bytes_for(strings: int, length: int) -> int:
        """About the memory that so many strings of this total length take."""
        return length + strings * _NODE_BYTES

    def insert(self, key: bytes, owner: int | None, copies: int = 1) -> None:
        """Count ``copies`` more of ``key``. An owner of None never displaces another."""
        node, at = self._root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
            elif not key.startswith(child.label, at):
                fork = node.children[key[at]] = _Node(
                    commonprefix([child.label, key[at:]])
                )
                child.label = child.label[len(fork.label) :]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        if not node.copies:
            added = self.bytes_for(1, len(key))
            self.strings += 1
            self.bytes += added
            self._subtree_bytes[key[0]] += added
        node.copies += copies
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def pop_largest_subtree(self) -> tuple[int, list[Terminal]]:
        """Remove the heaviest subtree of the root, and return its first byte and its terminals."""
        first = max(self._subtree_bytes, key=self._subtree_bytes.get)
        terminals = list(_iter_terminals(self._root.children.pop(first)))
        self.bytes -= self._subtree_bytes.pop(first)
        self.strings -= len(terminals)
        return first, terminals

    def terminals(self) -> Iterator[Terminal]:
        """Every string of the trie, in no particular order."""
        return _iter_terminals(self._root)


def _iter_terminals(top: _Node) -> Iterator[Terminal]:
    pending = [(b"", top)]
    while pending:
        prefix, node = pending.pop()
        key = prefix + node.label
        if node.copies:
            yield key, node.owner, node.copies
        pending.extend((key, child) for child in node.children.values())
