"""Plan how items of whole-number lengths share sequences, from a count of items per length.

The plan follows linear grouping. Large lengths are sorted and cut into groups of equally
many items, whose lengths are all rounded up to the group's longest. For these few sizes a
linear programme finds the best mix of configurations, that is, of sets of sizes that fit
into one sequence. Actual lengths then take the places of their group, and the small items
and leftovers go where they fit best.

Lengths are bounded, so the plan needs the same memory for a thousand items and for a
trillion: equal sequences are kept as one run with a number of repeats.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

#: What to try: the share of a sequence from which items count as large, and the number of
#: their groups. The first suits long items, the others short ones; the best plan counts.
SETTINGS = ((1 / 4, 24), (1 / 8, 24), (1 / 8, 48))
#: Steps after which the programme keeps the mix it has, which is then only near the best.
STEPS = 2_000


@dataclass(frozen=True)
class Run:
    """``repeats`` sequences that each hold items of the same ``lengths``, in this order."""

    lengths: tuple[int, ...]
    repeats: int


def best_fill(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """How often to take each size so that the most value fits into one sequence."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        best[room], choice[room] = best[room - 1], -1
        fits = np.flatnonzero(sizes <= room)
        worth = best[room - sizes[fits]] + values[fits]
        top = int(worth.argmax())
        if worth[top] > best[room] + 1e-12:
            best[room], choice[room] = worth[top], fits[top]
    taken, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            taken[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return taken, float(best[capacity])


def best_mix(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many whole sequences of each to make, without exceeding ``wanted`` items a size.

    Simplex steps over configurations that are made when needed: the prices of the sizes
    under the present mix tell which configuration would save most.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(STEPS):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        taken, worth = best_fill(sizes, prices, capacity)
        if worth <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, np.column_stack([wanted, taken]).astype(float)).T
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = taken
    amounts = np.floor(np.linalg.solve(basis, wanted.astype(float)) + 1e-6).astype(np.int64)
    return [(column.astype(np.int64), int(n)) for column, n in zip(basis.T, amounts) if n > 0]


def longest(counts: np.ndarray, held: list[int], least: int, most: int) -> list[int]:
    """The longest length from ``least`` to ``most`` of which items are left beside those held; none if there is none."""
    found = np.flatnonzero(counts[least:most + 1])[::-1] + least
    return next(([int(n)] for n in found if counts[n] > held.count(n)), [])


def large_runs(counts: np.ndarray, capacity: int, large: float, groups: int) -> list[Run]:
    """Sequences for the large items; takes them out of ``counts``, where what found no place stays.

    Items shorter than their group's size leave room. So the last place of a sequence, and
    any that is left beyond it, goes to the longest item that fits there, of whatever group.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths >= large * capacity][::-1]
    if not len(lengths):
        return []
    seen = np.cumsum(counts[lengths])
    group = np.minimum((seen - 1) * groups // seen[-1], groups - 1)
    members = [lengths[group == g] for g in np.unique(group)]
    sizes = np.array([m[0] for m in members])
    wanted = np.array([counts[m].sum() for m in members])
    runs = []
    mix = best_mix(sizes, wanted, capacity)
    for taken, repeats in sorted(mix, key=lambda m: m[0].tolist(), reverse=True):
        groups_held = np.repeat(np.arange(len(sizes)), taken)
        while repeats:
            held: list[int] = []
            for g in groups_held[:-1]:
                held += longest(counts, held, members[g][-1], members[g][0])
            while fits := longest(counts, held, lengths[-1], capacity - sum(held)):
                held += fits
            if not held:
                break
            times = min(repeats, *(int(counts[n]) // held.count(n) for n in held))
            for n in held:
                counts[n] -= times
            runs.append(Run(tuple(held), times))
            repeats -= times
    return runs


def best_fit(runs: list[Run], counts: np.ndarray, capacity: int) -> list[Run]:
    """Add the items of ``counts`` from the longest on, each to the fullest sequence that has room for it."""
    open_runs = sorted((capacity - sum(r.lengths), r.lengths, r.repeats) for r in runs)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(open_runs, (length,))
            room, held, repeats = open_runs.pop(at) if at < len(open_runs) else (capacity, (), left)
            each = min(room // length, left)
            times = min(repeats, left // each)
            insort(open_runs, (room - each * length, held + (length,) * each, times))
            if held and repeats > times:
                insort(open_runs, (room, held, repeats - times))
            left -= each * times
    return [Run(held, repeats) for _, held, repeats in open_runs]


def plan(counts: np.ndarray, capacity: int) -> list[Run]:
    """Sequences of at most ``capacity`` for ``counts[n]`` items of each length ``n`` from 1 to ``capacity``."""
    plans = []
    for large, groups in SETTINGS:
        left = counts.copy()
        plans.append(best_fit(large_runs(left, capacity, large, groups), left, capacity))
    return min(plans, key=lambda runs: sum(r.repeats for r in runs))
