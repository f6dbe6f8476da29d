"""Metric trees over integer points, built from anchors, that assign whole balls to cluster centres.

Anchors are points far from each other, each of which owns the points nearest to it. The tree
is built from the middle out: anchors are merged into ever larger balls upwards, and each
anchor's own points get a tree of the same kind downwards. Every ball caches the sum and the
number of its points. Centres are sent down from the root, and a ball passes on only those
that may be nearest to some point in it. Once one is left, it owns the whole ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Points that are compared one by one instead of being split further.
LEAF_POINTS = 48
#: Distances are kept apart by at least this much, relative to their size, before rounding could matter.
MARGIN = 1e-9


@dataclass
class Ball:
    """Points ``rows`` within ``radius`` of ``centre``; their sum and number are cached."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    total: np.ndarray
    parts: list[Ball] = field(default_factory=list)


def squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all ``points`` to all ``others``; exact for integers below 2^22."""
    return (points**2).sum(1)[:, None] - 2 * points @ others.T + (others**2).sum(1)


def ball(points: np.ndarray, rows: np.ndarray, parts: list[Ball] | None = None) -> Ball:
    mine = points[rows]
    total = mine.sum(0)
    centre = total / len(rows)
    return Ball(rows, centre, float(np.sqrt(((mine - centre) ** 2).sum(1).max())), total, parts or [])


def anchored(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The rows that each anchor owns.

    The next anchor is the point farthest from its own one, and takes the points that are
    nearer to it. Points less than half as far from their anchor as the two anchors are
    apart cannot be, so they are not compared.
    """
    mine = points[rows]
    anchors = [0]
    owner = np.zeros(len(rows), np.int64)
    far = ((mine - mine[0]) ** 2).sum(1)
    for new in range(1, int(np.sqrt(len(rows))) + 1):
        at = int(far.argmax())
        if far[at] == 0:
            break
        apart = ((mine[anchors] - mine[at]) ** 2).sum(1)
        ask = np.flatnonzero(apart[owner] < 4 * far)
        near = ((mine[ask] - mine[at]) ** 2).sum(1)
        won = near < far[ask]
        owner[ask[won]], far[ask[won]] = new, near[won]
        anchors.append(at)
    return [rows[owner == a] for a in range(len(anchors))]


def grow(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """The tree over ``points``, or over some of their rows."""
    rows = np.arange(len(points)) if rows is None else rows
    root = ball(points, rows)
    if len(rows) <= LEAF_POINTS or root.radius == 0:
        return root
    balls = [grow(points, owned) for owned in anchored(points, rows)]
    while len(balls) > 1:
        # The two balls that fit into the smallest common one are merged.
        centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
        size = np.sqrt(np.maximum(squares(centres, centres), 0)) + radii[:, None] + radii
        np.fill_diagonal(size, np.inf)
        i, j = sorted(divmod(int(size.argmin()), len(balls)))
        second, first = balls.pop(j), balls.pop(i)
        balls.append(ball(points, np.concatenate([first.rows, second.rows]), [first, second]))
    return balls[0]


def assign(tree: Ball, points: np.ndarray, centres: np.ndarray) -> Iterator[tuple[Ball | None, np.ndarray, np.ndarray]]:
    """Yield (ball, rows, nearest centre): a ball that one centre owns, or None with rows told apart one by one.

    Ties go to the centre with the lower index. A centre equal to an earlier one owns nothing.
    """
    _, distinct = np.unique(centres, axis=0, return_index=True)
    stack = [(tree, np.sort(distinct))]
    while stack:
        at, asked = stack.pop()
        entries = centres[asked]
        far = ((entries - at.centre) ** 2).sum(1)
        best = int(far.argmin())
        # A centre is out if the plane halfway to the best one leaves the whole ball on the other side.
        apart = np.sqrt(((entries - entries[best]) ** 2).sum(1))
        asked = asked[far - far[best] <= 2 * at.radius * apart + MARGIN * (1 + far + apart * at.radius)]
        if len(asked) == 1:
            yield at, at.rows, asked
        elif at.parts:
            stack += [(part, asked) for part in at.parts]
        else:
            yield None, at.rows, asked[squares(points[at.rows], centres[asked]).argmin(1)]
