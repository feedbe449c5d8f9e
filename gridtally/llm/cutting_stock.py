"""Patterns that fill sequences with pieces of few different sizes.

The cutting-stock linear program has a column for every way to fill a sequence.
Only useful columns are made: a knapsack over the current prices of the sizes
finds the pattern that would help most, until none helps.
"""

from __future__ import annotations

import numpy as np

#: Stop when no pattern can lower the number of sequences by more than this share.
TOLERANCE = 1e-4


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, by dynamic programming over the capacity."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            options = value[room - sizes[:n]] + prices[:n]
            best = int(options.argmax())
            if options[best] > value[room]:
                value[room], last[room] = options[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], pattern


def fractional_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Solves the linear program by the simplex method: patterns (one a column) and how often each is used."""
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / patterns.diagonal())
    times = demand / patterns.diagonal()
    while True:
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + TOLERANCE:
            return patterns, times
        change = inverse @ pattern
        grows = change > 1e-9
        ratio = np.full(len(times), np.inf)
        ratio[grows] = times[grows] / change[grows]
        out = int(ratio.argmin())
        step = ratio[out]
        times = np.maximum(times - step * change, 0)
        times[out] = step
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def fill_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) and whole numbers of sequences that use up the demand exactly.

    ``sizes`` ascend.  The linear program's numbers are rounded down; the pieces left over, a few for
    each size at most, fill further sequences largest first.
    """
    if not len(sizes):
        return []
    patterns, times = fractional_plan(sizes, demand, capacity)
    whole = np.floor(times + 1e-6).astype(np.int64)
    plan = [(patterns[:, i].astype(np.int64), int(whole[i])) for i in np.flatnonzero(whole)]
    left = demand.astype(np.int64).copy()
    for pattern, n in plan:
        left -= pattern * n
    while (left < 0).any():  # rounding up by the margin above took too many
        i = next(i for i, (pattern, _) in enumerate(plan) if (pattern[left < 0] > 0).any())
        left += plan[i][0]
        plan[i] = (plan[i][0], plan[i][1] - 1)
        plan = [x for x in plan if x[1]]
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        plan.append((pattern, n))
        left -= pattern * n
    return plan
