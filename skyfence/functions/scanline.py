"""Areas covered by polygons, found slab by slab with numpy.

Every height at which an edge ends or two edges cross cuts the plane into slabs.  Within
a slab no edges cross, so sorting them along its middle line gives the covered
stretches between them.  This holds for rings that cross themselves, overlapping parts
and holes of any form, and needs no repair of the input.

Edges are rows x1, y1, x2, y2, part, ring; ring 0 of a part is its outer ring, the others its holes.
A part covers what is inside its outer ring and inside none of its holes, by the even-odd rule.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


def part_edges(parts: list[dict]) -> np.ndarray:
    """The edges of a geometry's parts; a ring that is open is closed by its first position."""
    out = [np.zeros((0, 6))]
    for k, part in enumerate(parts):
        for r, ring in enumerate(part["rings"]):
            xy = np.array([(q["x"], q["y"]) for q in ring])
            ends = np.roll(xy, -1, axis=0)
            out.append(np.column_stack((xy, ends, np.full(len(xy), k), np.full(len(xy), r))))
    return np.concatenate(out)


def _upward(edges: np.ndarray) -> np.ndarray:
    """The edges that aren't level, each from its lower end to its upper."""
    edges = edges[edges[:, 1] != edges[:, 3]]
    down = edges[:, 1] > edges[:, 3]
    edges[down] = edges[down][:, [2, 3, 0, 1, 4, 5]]
    return edges


def _crossings(edges: np.ndarray) -> np.ndarray:
    """Heights at which two edges meet."""
    order = np.argsort(edges[:, 1])
    x1, y1, x2, y2 = edges[order, :4].T
    left, right = np.minimum(x1, x2), np.maximum(x1, x2)
    out = [np.zeros(0)]
    for k in range(0, len(edges), BLOCK):
        b = slice(k, k + BLOCK)
        last = np.searchsorted(y1, y2[b].max(), "right")
        a, c = np.nonzero((y1[k:last] <= y2[b, None]) & (y2[k:last] >= y1[b, None]) & (left[k:last] <= right[b, None]) & (right[k:last] >= left[b, None]))
        a, c = a[a < c] + k, c[a < c] + k
        dx, dy, ex, ey = x2[a] - x1[a], y2[a] - y1[a], x2[c] - x1[c], y2[c] - y1[c]
        turn = dx * ey - dy * ex
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((x1[c] - x1[a]) * ey - (y1[c] - y1[a]) * ex) / turn
            u = ((x1[c] - x1[a]) * dy - (y1[c] - y1[a]) * dx) / turn
        meet = (turn != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        out.append((y1[a] + t * dy)[meet])
    return np.concatenate(out)


def _at(edges: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Where each edge is at a height."""
    x1, y1, x2, y2 = edges.T[:4]
    return np.where(y == y2, x2, x1 + (y - y1) / (y2 - y1) * (x2 - x1))


def _middles(heights: np.ndarray) -> np.ndarray:
    return (heights[:-1] + heights[1:]) / 2.0


def _changes(edges: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(line, x, edge, step): where each part begins (1) or ceases (-1) to cover each of the level lines, given by ascending heights."""
    first, last = (np.searchsorted(lines, edges[:, c]) for c in (1, 3))
    count = last - first
    edge = np.repeat(np.arange(len(edges)), count)
    slab = np.arange(len(edge)) - np.repeat(np.cumsum(count) - count - first, count)
    x = _at(edges[edge], lines[slab])
    part, ring = edges[edge, 4], edges[edge, 5]
    order = np.lexsort((x, ring, part, slab))
    slab, x, edge, part, ring = (v[order] for v in (slab, x, edge, part, ring))
    new = np.flatnonzero(np.r_[True, (slab[1:] != slab[:-1]) | (part[1:] != part[:-1]) | (ring[1:] != ring[:-1])]) if len(slab) else np.zeros(0, int)
    rank = np.arange(len(slab)) - np.repeat(new, np.diff(np.r_[new, len(slab)]))
    step = 1 - 2 * (rank % 2)
    order = np.lexsort((-step, x, part, slab))
    slab, x, edge, step, hole = (v[order] for v in (slab, x, edge, step, ring > 0))
    covered = (np.cumsum(np.where(hole, 0, step)) > 0) & (np.cumsum(np.where(hole, step, 0)) == 0)
    changed = np.flatnonzero(covered != np.r_[False, covered[:-1]]) if len(slab) else np.zeros(0, int)
    return slab[changed], x[changed], edge[changed], np.where(covered[changed], 1, -1)


def common_area(a: np.ndarray, b: np.ndarray, least_width: float = 1e-10) -> float:
    """Area that both shapes cover; stretches narrower than `least_width` are taken for contact."""
    box = [max(a[:, [0, 2]].min(), b[:, [0, 2]].min()), max(a[:, [1, 3]].min(), b[:, [1, 3]].min()),
           min(a[:, [0, 2]].max(), b[:, [0, 2]].max()), min(a[:, [1, 3]].max(), b[:, [1, 3]].max())]
    if box[0] >= box[2] or box[1] >= box[3]:
        return 0.0
    b = b.copy()
    b[:, 4] += a[:, 4].max() + 1
    edges = np.concatenate((a, b))
    owner = np.repeat([0, 1], [len(a), len(b)])
    near = (np.maximum(edges[:, 1], edges[:, 3]) > box[1]) & (np.minimum(edges[:, 1], edges[:, 3]) < box[3]) & (edges[:, 1] != edges[:, 3])
    edges, owner = _upward(edges[near]), owner[near]
    heights = np.unique(np.clip(np.concatenate((edges[:, 1], edges[:, 3], _crossings(edges), box[1::2])), box[1], box[3]))
    slab, x, edge, step = _changes(edges, _middles(heights))
    order = np.lexsort((-step, x, slab))
    slab, x, step, second = slab[order], x[order], step[order], owner[edge[order]] == 1
    both = (np.cumsum(np.where(second, 0, step)) > 0) & (np.cumsum(np.where(second, step, 0)) > 0)
    k = np.flatnonzero(both)
    width = x[k + 1] - x[k]
    return float(np.sum(np.where(width > least_width, width * (heights[slab[k] + 1] - heights[slab[k]]), 0.0)))


def trapezoids(edges: np.ndarray, box: tuple[int, int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """What the parts cover together within a box, as trapezoids that don't overlap, and one trapezoid of each part.

    Positions are whole numbers.  Returns rows (y0, left0, right0, y1, left1, right1), level at y0 and y1,
    and pairs (part, row) for every part that covers something.
    """
    west, south, east, north = box
    edges = edges.astype(float)
    edges[:, [0, 2]] -= west
    edges[:, [1, 3]] -= south
    width, height = float(east - west), float(north - south)
    edges = _upward(edges[(np.maximum(edges[:, 1], edges[:, 3]) > 0) & (np.minimum(edges[:, 1], edges[:, 3]) < height)])
    x1, y1, x2, y2 = edges.T[:4]
    with np.errstate(divide="ignore", invalid="ignore"):
        sides = np.concatenate([np.where((np.minimum(x1, x2) < s) & (np.maximum(x1, x2) > s), y1 + (s - x1) / (x2 - x1) * (y2 - y1), 0.0) for s in (0.0, width)])
    heights = np.unique(np.clip(np.rint(np.concatenate((y1, y2, _crossings(edges), sides, [0.0, height]))), 0.0, height))
    slab, x, edge, step = _changes(edges, _middles(heights))
    x = np.clip(x, 0.0, width)
    order = np.lexsort((-step, x, slab))
    slab, edge, step, part = slab[order], edge[order], step[order], edges[edge[order], 4].astype(np.int64)
    depth = np.cumsum(step)
    opens, closes = np.flatnonzero((depth == 1) & (step == 1)), np.flatnonzero(depth == 0)
    slab_of = slab[opens]

    def ends(y: np.ndarray) -> np.ndarray:
        """Left and right ends at a border of the slabs, kept in their order where rounding would turn it."""
        x = np.column_stack([np.rint(np.clip(_at(edges[edge[k]], y), 0.0, width)) for k in (opens, closes)]).astype(np.int64)
        shift = np.repeat(slab_of, 2) * (1 << 40)
        return (np.maximum.accumulate(x.ravel() + shift) - shift).reshape(-1, 2)

    low, high = ends(heights[slab_of]), ends(heights[slab_of + 1])
    y0, y1 = (heights[slab_of + k].astype(np.int64) + south for k in (0, 1))
    wide = (low[:, 1] > low[:, 0]) | (high[:, 1] > high[:, 0])
    held = np.repeat(np.arange(len(opens)), closes - opens + 1)
    part, held = part[wide[held]], (np.cumsum(wide) - 1)[held[wide[held]]]
    part, first = np.unique(part, return_index=True)
    return np.column_stack((y0, low + west, y1, high + west))[wide], np.column_stack((part, held[first]))


def covered_stretches(edges: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, start, end): the stretches of each level line that the parts cover together."""
    line, x, _, step = _changes(_upward(edges), lines)
    order = np.lexsort((-step, x, line))
    line, x, depth = line[order], x[order], np.cumsum(step[order])
    opens, closes = np.flatnonzero((depth == 1) & (step[order] == 1)), np.flatnonzero(depth == 0)
    return line[opens], x[opens], x[closes]
