"""A Patricia trie (Morrison, 1968): a trie of byte strings that compresses each non-branching path into one edge."""

from collections.abc import Iterator
from typing import Any

import numpy as np


class Node:
    """A trie node. `label` holds the bytes of its incoming edge, and the node is terminal if it has a `value`."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.value: Any = None


class RadixTrie:
    """Maps byte strings to nodes, storing shared prefixes only once."""

    def __init__(self) -> None:
        self._root = Node(b"")
        self.label_bytes = 0

    def insert(self, key: bytes) -> Node:
        """Return the node for `key`, creating it if necessary."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
                self.label_bytes += len(child.label)
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split_edge(
                    child, _common_prefix_length(child.label, key[depth:])
                )
            node, depth = child, depth + len(child.label)
        return node

    def spill(self) -> Iterator[tuple[bytes, Any]]:
        """Clear the trie and yield the key and value of every terminal node, releasing one subtree at a time."""
        stack = [(b"", self._root)]
        self._root, self.label_bytes = Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.value is not None:
                yield key, node.value
            stack += ((key, child) for child in node.children.values())


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length


def _split_edge(node: Node, prefix_length: int) -> Node:
    """Split the incoming edge of `node` after `prefix_length` bytes and return the new parent node."""
    parent = Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent
