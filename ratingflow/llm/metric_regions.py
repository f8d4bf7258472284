"""Exact joins of sets within a Jaccard distance, by nearest pivots.

A few members of a region are its pivots and are compared with all others. Each other
member belongs to its nearest pivot, and the triangle inequality tells which further
pivots' regions may hold a partner: those at most twice the limit further away. A
member that shares nothing with a pivot can have no partner near it. Those far from
all pivots form a region of their own. All these regions are joined in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIVOTS = 8
REST = -1


def nearest_pivots(distance: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """The members of each pivot's region, and of the rest; ``distance`` has a line for each pivot.

    Any two members within the limit of each other meet in at least one region.
    """
    limit = 1 - percent / 100
    home, least = distance.argmin(0), distance.min(0)
    # a partner of such a member still shares something with its pivot
    settled = least < 1 - limit - 1e-9
    for pivot, line in enumerate(distance):
        core = settled & (home == pivot)
        if core.any():
            yield pivot, np.flatnonzero(core | ((line <= least + 2 * limit + 1e-9) & (line < 1)))
    if not settled.all():
        yield REST, np.flatnonzero(~settled)


class Region:
    """Sets that fit into memory, with the groups that links form among them."""

    def __init__(self, sets: list[np.ndarray], percent: int, joined: np.ndarray | None = None):
        """``joined`` marks sets that are known to be one group."""
        self.percent = percent
        self.sizes = np.array([len(values) for values in sets], np.int64)
        self.ends = np.cumsum(np.append(0, self.sizes))
        values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.held = np.zeros(len(values), bool)
        self.group = np.arange(len(sets))
        if joined is not None:
            self.group[joined] = REST
        self.links: list[tuple[int, int]] = []

    def compare(self, one: int) -> tuple[np.ndarray, np.ndarray]:
        """Distance of all sets to one of them, and which are within the limit."""
        own = self.codes[self.ends[one] : self.ends[one + 1]]
        self.held[own] = True
        common = np.add.reduceat(self.held[self.codes], self.ends[:-1], dtype=np.int64)
        self.held[own] = False
        both = self.sizes + self.sizes[one]
        return (both - 2 * common) / (both - common), (100 + self.percent) * common >= self.percent * both

    def _link(self, one: int, members: np.ndarray) -> np.ndarray:
        distance, near = self.compare(one)
        for other in members[near[members]].tolist():
            if self.group[other] != self.group[one]:
                self.links.append((one, other))
                self.group[self.group == self.group[other]] = self.group[one]
        return distance

    def join(self, members: np.ndarray) -> None:
        """Find links that join ``members`` into the same groups as all their links do."""
        if len(members) < 2 or (self.group[members] == self.group[members[0]]).all():
            return
        chosen = np.linspace(0, len(members) - 1, min(PIVOTS, len(members))).astype(int)
        distance = np.array([self._link(pivot, members) for pivot in members[chosen].tolist()])
        left = np.delete(members, chosen)
        if not len(left):
            return
        parts = [left[part] for _, part in nearest_pivots(distance[:, left], self.percent)]
        if 2 * sum(len(part) ** 2 for part in parts) <= len(members) ** 2:
            for part in parts:
                self.join(part)
        else:
            # sets about equally far from each other: regions would hold most of them again
            for one in left.tolist():
                if (self.group[left] != self.group[one]).any():
                    self._link(one, left)
