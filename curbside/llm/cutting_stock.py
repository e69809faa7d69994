"""Fill equal bins from a histogram of item sizes, by column generation.

A pattern says how many items of each size share a bin. A linear program finds
how often to use each pattern. It starts with one pattern per size; the duals of
its solution say what an item of each size is worth, a knapsack over the bin
finds the pattern worth most, and that pattern enters while it is worth more
than a bin.
"""

from __future__ import annotations

import numpy as np

Pattern = dict[int, int]

_TOLERANCE = 1e-9
# The program is close to its optimum long before; what is left falls to rounding.
_MOST_PATTERNS = 2000


def _worth_most(worth: np.ndarray, sizes: list[int], capacity: int) -> np.ndarray:
    """Counts per size of the pattern with the highest total worth."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        for k, size in enumerate(sizes):
            if size <= room and best[room - size] + worth[k] > best[room] + _TOLERANCE:
                best[room], last[room] = best[room - size] + worth[k], k
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return counts


def plan(demand: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns, each with the number of bins that use it; together they hold exactly the demand.

    ``demand`` maps sizes from 1 to ``capacity`` to counts. The program's
    solution is rounded down and the few items left over are filled in greedily;
    those bins come last.
    """
    sizes = sorted(size for size, count in demand.items() if count > 0)
    if not sizes:
        return []
    wanted = np.array([demand[size] for size in sizes], float)
    basis = np.diag([float(capacity // size) for size in sizes])
    for _ in range(_MOST_PATTERNS):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = _worth_most(worth, sizes, capacity)
        if entering @ worth <= 1 + 1e-6:
            break
        used = np.linalg.solve(basis, wanted)
        change = np.linalg.solve(basis, entering)
        steps = np.where(change > _TOLERANCE, used / np.where(change > _TOLERANCE, change, 1), np.inf)
        basis[:, int(np.argmin(steps))] = entering
    times = np.floor(np.maximum(np.linalg.solve(basis, wanted), 0)).astype(int)
    left = wanted.astype(int)
    bins = []
    for k in np.argsort(-(np.array(sizes) @ basis)):
        counts = basis[:, k].round().astype(int)
        fitting = min((left[i] // c for i, c in enumerate(counts) if c), default=0)
        if (n := int(min(times[k], fitting))) > 0:
            left -= n * counts
            bins.append(({sizes[i]: int(c) for i, c in enumerate(counts) if c}, n))
    while left.any():
        counts, room = np.zeros(len(sizes), int), capacity
        for i in reversed(range(len(sizes))):
            counts[i] = min(left[i], room // sizes[i])
            room -= counts[i] * sizes[i]
        n = int(min(left[i] // c for i, c in enumerate(counts) if c))
        left -= n * counts
        bins.append(({sizes[i]: int(c) for i, c in enumerate(counts) if c}, n))
    return bins
