"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, ICDE 2013).

Each node stores its children in the smallest of four layouts that fits (capacity 4, 16, 48 or 256)
and grows to the next when full. Non-branching paths are compressed: a node represents all bytes
between its parent's depth and its own. A key may be a prefix of another key.
"""

from bisect import bisect_left
from collections.abc import Iterator


class _SortedChildren:
    """Node4/Node16 layout: parallel arrays of key bytes and children, sorted by key byte."""

    __slots__ = "capacity", "_bytes", "_children"

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._bytes = bytearray()
        self._children = []

    def get(self, byte: int) -> "Node | None":
        index = self._bytes.find(byte)
        return self._children[index] if index >= 0 else None

    def add(self, byte: int, child: "Node") -> None:
        index = bisect_left(self._bytes, byte)
        self._bytes.insert(index, byte)
        self._children.insert(index, child)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return zip(self._bytes, self._children)


class _IndexedChildren:
    """Node48 layout: up to 48 children, looked up through a 256-entry slot index."""

    __slots__ = "_slots", "_children"
    capacity = 48

    def __init__(self):
        self._slots = bytearray(256)
        self._children = [None]

    def get(self, byte: int) -> "Node | None":
        return self._children[self._slots[byte]]

    def add(self, byte: int, child: "Node") -> None:
        self._slots[byte] = len(self._children)
        self._children.append(child)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return (
            (byte, self._children[slot])
            for byte, slot in enumerate(self._slots)
            if slot
        )


class _DirectChildren:
    """Node256 layout: children indexed directly by key byte."""

    __slots__ = ("_children",)
    capacity = 256

    def __init__(self):
        self._children = [None] * 256

    def get(self, byte: int) -> "Node | None":
        return self._children[byte]

    def add(self, byte: int, child: "Node") -> None:
        self._children[byte] = child

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return ((byte, child) for byte, child in enumerate(self._children) if child)


def _choose_node_layout(
    n_children: int,
) -> _SortedChildren | _IndexedChildren | _DirectChildren:
    if n_children <= 16:
        return _SortedChildren(4 if n_children <= 4 else 16)
    return (
        _IndexedChildren()
        if n_children <= _IndexedChildren.capacity
        else _DirectChildren()
    )


class Node:
    """A node for the prefix ``key[:depth]``. ``value`` is set if a stored key ends here."""

    __slots__ = "key", "depth", "value", "layout", "n_children"

    def __init__(
        self, key: bytes, depth: int, value=None, layout=None, n_children: int = 0
    ):
        self.key = key
        self.depth = depth
        self.value = value
        self.layout, self.n_children = layout, n_children

    def adopt(self, child: "Node") -> None:
        if self.layout is None or self.n_children == self.layout.capacity:
            old_layout, self.layout = self.layout, _choose_node_layout(
                self.n_children + 1
            )
            for byte, sibling in old_layout.items() if old_layout else ():
                self.layout.add(byte, sibling)
        self.layout.add(child.key[self.depth], child)
        self.n_children += 1

    def split(self, depth: int) -> None:
        """Split the compressed path at ``depth``, moving the remainder to a new child."""
        suffix_node = Node(
            self.key, self.depth, self.value, self.layout, self.n_children
        )
        self.depth, self.value, self.layout, self.n_children = depth, None, None, 0
        self.adopt(suffix_node)


def _first_difference(left: bytes, right: bytes, start: int, end: int) -> int:
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8


class RadixTree:
    def __init__(self):
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value) -> None:
        """Insert or overwrite the value for ``key``. ``value`` must not be None."""
        node = self.root
        while node.depth < len(key):
            child = node.layout and node.layout.get(key[node.depth])
            if child is None:
                node.adopt(Node(key, len(key), value))
                return
            prefix_len = _first_difference(
                key, child.key, node.depth, min(len(key), child.depth)
            )
            if prefix_len < child.depth:
                child.split(prefix_len)
            node = child
        node.value = value

    def bottom_up(self) -> Iterator[tuple[Node, int]]:
        """Iterate over (node, parent depth) in post-order. The root's parent depth is -1."""
        stack, visited = [(self.root, -1)], []
        while stack:
            node, _ = entry = stack.pop()
            visited.append(entry)
            if node.layout:
                stack += [(child, node.depth) for _, child in node.layout.items()]
        return reversed(visited)
