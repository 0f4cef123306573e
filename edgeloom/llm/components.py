"""Sets of linked neighbours within one task."""

from __future__ import annotations


class Union:
    """Sets of neighbours within one task; a set's root is its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, a: int) -> int:
        parent = self.parent
        root = a
        while (up := parent.get(root, root)) != root:
            root = up
        while a != root:
            parent[a], a = root, parent.get(a, a)
        return root

    def join(self, a: int, b: int) -> bool:
        """Whether the two were apart before."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True
