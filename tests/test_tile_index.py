"""The tile index against points of each geometry, and lookups that read a stored index."""

import json

import numpy as np
import pytest

from skyfence.operators.tile_index import geometry_tiles
from tests.test_scanline import covers, square


def tiles_of(parts, last):
    """{level: {(tx, ty): inside}}, and the kept tiles as (level, tx, ty, inside)."""
    found, kept = {}, []
    for level, tx, ty, inside, keep in geometry_tiles(parts, last):
        found[level] = dict(zip(zip(tx.tolist(), ty.tolist()), inside.tolist()))
        assert len(found[level]) == len(tx)
        kept += [(level, *t) for t in zip(tx[keep].tolist(), ty[keep].tolist(), inside[keep].tolist())]
    return found, kept


def part(dim, *rings):
    return {"dim": dim, "rings": [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]}


@pytest.mark.parametrize("seed", range(6))
def test_tiles_hold_exactly_the_points(seed):
    rng = np.random.default_rng(seed)
    rings = [[tuple(p) for p in rng.uniform(-40, 40, (6, 2))] for _ in range(3)]
    rings = [[r + r[:1]] for r in rings]
    found, kept = tiles_of([part(2, *r) for r in rings], 7)
    x, y = rng.uniform(-45, 45, (2, 60_000))
    inside = covers(rings, x, y)
    for level, tiles in found.items():
        side = 360 / 2 ** level
        own = list(zip(((x + 180) // side).astype(int).tolist(), ((y + 90) // side).astype(int).tolist()))
        assert {t for t, hit in zip(own, inside) if hit} <= set(tiles)
        assert all(hit for t, hit in zip(own, inside) if tiles.get(t))
    assert len(found[7]) < 1.5 * len({t for t, hit in zip(own, inside) if hit}) + 600
    # the kept tiles cover the geometry once
    side = 360 / 2 ** 7
    area = sum(4 ** (7 - level) for level, *_ in kept)
    assert area == len(found[7])


def test_borders_corners_and_other_kinds():
    found, _ = tiles_of([part(0, [(180, 90)])], 3)
    assert found == {3: {(7, 3): False}, 2: {(3, 1): False}, 1: {(1, 0): False}, 0: {(0, 0): False}}
    assert set(tiles_of([part(0, [(190, 0)])], 3)[0][3]) == set()
    assert {(4, 2), (5, 2), (6, 2), (7, 2)} <= set(tiles_of([part(1, [(1, 10), (300, 10)])], 3)[0][3])
    whole, kept = tiles_of([part(2, square(-180, -90, 360))], 3)
    assert len(whole[3]) == 32 and len(whole[0]) == 1
