"""Covered areas against hand-worked values and a fine grid of points."""

import numpy as np
import pytest

from skyfence.functions import scanline


def shape(*parts):
    return scanline.part_edges([{"rings": [[{"x": x, "y": y} for x, y in ring] for ring in part]} for part in parts])


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def covers(parts, x, y):
    """Even-odd rule, point by point."""
    def inside(ring):
        hit = np.zeros(len(x), bool)
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if ay != by:
                hit ^= ((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / (by - ay))
        return hit
    return np.any([inside(p[0]) & ~np.any([np.zeros(len(x), bool), *map(inside, p[1:])], axis=0) for p in parts], axis=0)


@pytest.mark.parametrize("a, b, area", [
    ([[square(0, 0, 2)]], [[square(1, 1, 2)]], 1.0),
    ([[square(0, 0, 2)]], [[square(2, 0, 2)]], 0.0),  # a common border
    ([[square(0, 0, 4), square(1, 1, 2)]], [[square(0, 0, 4)]], 12.0),
    ([[square(0, 0, 4), square(1, 1, 2)]], [[square(1, 1, 2)]], 0.0),
    ([[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]], [[square(0, 0, 2)]], 2.0),  # a ring that crosses itself
    ([[square(0, 0, 2)], [square(1, 0, 2)]], [[square(0, 0, 3)]], 6.0),  # overlapping parts count once
    ([[[(0, 0), (4, 0), (0, 4)]]], [[[(0, 0), (4, 4), (0, 4)]]], 4.0),  # open rings
])
def test_common_area(a, b, area):
    assert scanline.common_area(shape(*a), shape(*b)) == pytest.approx(area, abs=1e-12)
    assert scanline.common_area(shape(*b), shape(*a)) == pytest.approx(area, abs=1e-12)


@pytest.mark.parametrize("seed", range(8))
def test_trapezoids_cover_what_the_parts_cover(seed):
    rng = np.random.default_rng(seed)
    parts = [[[tuple(map(int, p)) for p in rng.integers(-300, 1300, (rng.integers(3, 9), 2))] for _ in range(rng.integers(1, 3))] for _ in range(6)]
    rows, members = scanline.trapezoids(shape(*parts), (0, 0, 1000, 1000))
    x, y = rng.uniform(0, 1000, (2, 20_000))
    count = np.zeros(len(x), int)
    for y0, l0, r0, y1, l1, r1 in rows:
        t = (y - y0) / (y1 - y0)
        count += (t > 0) & (t < 1) & (x > l0 + t * (l1 - l0)) & (x < r0 + t * (r1 - r0))
    assert count.max() <= 2 and (count > 1).mean() < 0.002
    assert ((count > 0) != covers(parts, x, y)).mean() < 0.01  # rounding to whole numbers moves borders a little
    for part, row in members:  # the named trapezoid lies in the part's own box
        xy = np.array(parts[part][0])
        y0, l0, r0, y1, l1, r1 = rows[row]
        assert y0 < xy[:, 1].max() and y1 > xy[:, 1].min() and min(l0, l1) < xy[:, 0].max() and max(r0, r1) > xy[:, 0].min()
    assert len(members) >= 3
