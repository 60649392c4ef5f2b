"""Thinning out lines to the points that are needed to redraw them (Ramer 1972, Douglas and Peucker 1973)."""

from __future__ import annotations

import numpy as np

#: Lines within a square of this side are measured in 64 bits, others with Python's unbounded integers.
NARROW = 1 << 15


def _farthest(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the segments from point ``a`` to point ``b``: those with a point over 1 pixel away, and the first of the farthest.

    Squared distances are compared as whole numbers, multiplied by the squared length.
    """
    inner = b - a - 1
    begin = np.cumsum(inner) - inner
    segment = np.repeat(np.arange(len(a)), inner)
    at = np.arange(len(segment)) - begin[segment] + a[segment] + 1
    dx, dy = (x[b] - x[a])[segment], (y[b] - y[a])[segment]
    px, py = x[at] - x[a][segment], y[at] - y[a][segment]
    length = dx * dx + dy * dy
    along = px * dx + py * dy
    unit = np.maximum(length, 1)
    beside = (px * dy - py * dx) ** 2
    far = np.where(along <= 0, (px * px + py * py) * unit, np.where(along >= length, ((px - dx) ** 2 + (py - dy) ** 2) * unit, beside))
    found = np.flatnonzero((far == np.maximum.reduceat(far, begin)[segment]) & (far > unit))
    first = np.ones(len(found), bool)
    first[1:] = segment[found][1:] != segment[found][:-1]
    return segment[found[first]], at[found[first]]


def needed_points(x: np.ndarray, y: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which points of the lines that begin at ``starts`` stay.

    All open segments of all lines are split in the same round, so there is no recursion
    and the number of rounds is that of the most winding line alone.
    """
    ends = np.append(starts[1:], len(x)) - 1
    stay = np.zeros(len(x), bool)
    stay[starts] = stay[ends] = True
    spans = [np.maximum.reduceat(v, starts) - np.minimum.reduceat(v, starts) for v in (x, y)]
    narrow = np.maximum(*spans) < NARROW
    for some, number in ((narrow, np.int64), (~narrow, object)):
        a, b = starts[some], ends[some]
        if not len(a):
            continue
        own_x, own_y = x.astype(number), y.astype(number)
        while len(a := a[(open_ := b - a > 1)]):
            b = b[open_]
            split, at = _farthest(own_x, own_y, a, b)
            stay[at] = True
            a, b = np.concatenate([a[split], at]), np.concatenate([at, b[split]])
    return stay
