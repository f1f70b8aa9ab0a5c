"""A ternary search tree over sequences of symbols (Bentley and Sedgewick, 1997), for one shard of keys."""

from collections.abc import Iterator, Sequence


class TernaryTree:
    """A tree built from distinct ``keys`` in ascending order, balanced by inserting each range's median first.

    Nodes are numbered from 1, and each represents one prefix. The nodes that extend a prefix by one symbol form a
    binary search tree rooted at that prefix's middle link. 0 represents both the empty prefix and a null link.
    """

    def __init__(self, keys: Sequence[Sequence]):
        self.symbols: list = [None]
        self.ends = [0] * len(keys)
        self._lower = [0]
        self._middle = [0]
        self._higher = [0]
        ranges = [(0, len(keys))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                median = (low + high) // 2
                *_, self.ends[median] = self.path(keys[median])
                ranges += (low, median), (median + 1, high)

    def path(self, key: Sequence) -> Iterator[int]:
        """Yield the node for each prefix of ``key``, shortest first, inserting any missing nodes."""
        node = 0
        for symbol in key:
            links, prev_node = self._middle, node
            while (node := links[prev_node]) and symbol != self.symbols[node]:
                links = self._lower if symbol < self.symbols[node] else self._higher
                prev_node = node
            if not node:
                node = links[prev_node] = len(self.symbols)
                self.symbols.append(symbol)
                for links in (self._lower, self._middle, self._higher):
                    links.append(0)
            yield node

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield (node, parent) pairs without recursion, parents first. A parent is the prefix one symbol shorter."""
        stack = [(self._middle[0], 0)]
        while stack:
            node, parent = stack.pop()
            if node:
                yield node, parent
                stack += (
                    (self._higher[node], parent),
                    (self._middle[node], node),
                    (self._lower[node], parent),
                )
