"""The dissolve on small hand-built grids, against shapes worked out by hand."""

import json

from pyspark.sql import functions as F

from skyfence.operators.dissolve import Dissolve
from skyfence.plans.zones import zones_table

D = 1.0 / 120.0  # one 30-arc-second cell


def square(i, j, clockwise=False, extra=False, multi=False):
    x0, y0 = -100.0 + i * D, 35.0 + j * D
    ring = [[x0, y0], [x0 + D, y0], [x0 + D, y0 + D], [x0, y0 + D], [x0, y0]]
    if extra:
        ring = [[x0, y0], [x0 + D / 2, y0], [x0 + D, y0], [x0 + D, y0 + D], [x0, y0 + D], [x0, y0]]
    if clockwise:
        ring = ring[::-1]
    if multi:
        return json.dumps({"type": "MultiPolygon", "coordinates": [[ring]]})
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def box(i, j, width, height):
    x0, y0 = -100.0 + i * D, 35.0 + j * D
    x1, y1 = x0 + width * D, y0 + height * D
    return json.dumps({"type": "Polygon", "coordinates": [[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]})


def frames(spark, cells, links):
    c = spark.createDataFrame(cells, "grid_id long, shape string, max_height int, unit string")
    c = c.withColumn("updated_at", F.current_timestamp())
    lk = spark.createDataFrame(links, "grid_id long, airport_id long")
    return c, lk


def test_l_shape_corner_contact_and_hole(spark):
    cells = [
        # L-shape of three cells, one clockwise and one with an extra collinear vertex
        (1, square(0, 0), 100, "Feet"), (2, square(1, 0, clockwise=True), 100, "Feet"), (3, square(0, 1, extra=True), 100, "Feet"),
        # a lone cell touching the L only at a corner
        (4, square(2, 2), 100, "Feet"),
        # a ring of eight cells around an empty middle, wrapped as MultiPolygon once
        *[(10 + k, square(10 + a, 10 + b, multi=(k == 0)), 200, "Feet") for k, (a, b) in enumerate(
            [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2), (1, 2), (0, 2), (0, 1)])],
        # twin of cell 1 (same footprint, other id)
        (30, square(0, 0, clockwise=True), 100, "Feet"),
    ]
    links = [(g, 7) for g, *_ in cells]
    c, lk = frames(spark, cells, links)
    d = Dissolve(spark, c, lk)
    comps = {r["grid_id"]: (r["component"], r["size"]) for r in d.components().collect()}
    assert comps[1] == (1, 4) and comps[2] == (1, 4) and comps[3] == (1, 4) and comps[30] == (1, 4)
    assert comps[4] == (4, 1)
    assert all(comps[10 + k] == (10, 8) for k in range(8))
    parts = {r["part_key"]: r for r in d.parts().collect()}
    assert set(parts) == {1, 4, 10}
    assert abs(parts[1]["area_deg2"] - 3 * D * D) < 1e-10
    assert parts[1]["holes"] == 0 and parts[1]["cells"] == 4
    assert len(parts[1]["rings"][0]) == 7  # six corners of the L, closed
    assert abs(parts[10]["area_deg2"] - 8 * D * D) < 1e-10
    assert parts[10]["holes"] == 1
    assert len(parts[10]["rings"][0]) == 5 and len(parts[10]["rings"][1]) == 5
    z = {r["zone_key"]: r for r in zones_table(d.zones()).collect()}
    assert set(z) == {1, 4, 10}
    geom = json.loads(z[10]["geom"])
    assert geom["type"] == "Polygon" and len(geom["coordinates"]) == 2


def test_corner_contact_inside_one_component_makes_a_hole(spark):
    # A U of seven cells, a lid cell (1, 2) closing it and a cell (1, 3) on top of the lid:
    # the open middle (1, 1) is a hole, and (1, 3) joins through its edge with the lid.
    pos = [(0, 0), (1, 0), (2, 0), (0, 1), (2, 1), (0, 2), (2, 2), (1, 3)]
    cells = [(k + 1, square(a, b), 50, "Feet") for k, (a, b) in enumerate(pos)]
    cells.append((20, square(1, 2), 50, "Feet"))
    c, lk = frames(spark, cells, [(g, 3) for g, *_ in cells])
    parts = Dissolve(spark, c, lk).parts().collect()
    by_key = {r["part_key"]: r for r in parts}
    main = by_key[1]
    assert main["holes"] == 1
    assert abs(main["area_deg2"] - 9 * D * D) < 1e-10
    assert main["cells"] == 9


def test_hole_touching_shell_at_a_corner(spark):
    # Cells around an open cell (1, 1), with the corner cell (2, 2) missing: the open cell
    # stays a hole that meets the outside only at the corner point (2, 2) - (1, 1) share.
    pos = [(0, 0), (1, 0), (2, 0), (0, 1), (2, 1), (0, 2), (1, 2), (3, 2), (3, 1), (2, 3), (3, 3)]
    cells = [(k + 1, square(a, b), 60, "Feet") for k, (a, b) in enumerate(pos)]
    c, lk = frames(spark, cells, [(g, 4) for g, *_ in cells])
    parts = {r["part_key"]: r for r in Dissolve(spark, c, lk).parts().collect()}
    # (2, 3)/(3, 3)/(3, 2)/(3, 1) join the rest through (2, 1) - (3, 1); (1, 2) touches (2, 3) at a corner only
    assert set(parts) == {1}
    p = parts[1]
    assert p["cells"] == 11
    assert abs(p["area_deg2"] - 11 * D * D) < 1e-10
    assert p["holes"] == 2


def test_failed_sets_and_groups(spark):
    bad_open = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [D, 0], [D, D], [0, D]]]})
    cells = [
        (1, square(0, 0), 100, "Feet"), (2, square(1, 0), 100, "Feet"),
        (3, square(5, 5), 100, "Feet"), (4, None, 100, "Feet"), (5, bad_open, 100, "Feet"), (6, "{oops", 100, "Feet"),
        (7, square(0, 5), None, None), (8, square(1, 5), None, None),
        (9, square(3, 0), 100, "Feet"), (10, square(4, 0), 100, "feet"),
    ]
    links = [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 4), (7, 5), (8, 5), (9, 6), (10, 6)]
    c, lk = frames(spark, cells, links)
    d = Dissolve(spark, c, lk)
    failed = {tuple(r["airport_ids"]): (r["cells"], r["reason"]) for r in d.failed.collect()}
    assert failed == {(2,): (2, "no_shape"), (3,): (1, "invalid_polygon"), (4,): (1, "bad_shape")}
    parts = {r["part_key"]: r["cells"] for r in d.parts().collect()}
    # null height and unit group together; 'feet' and 'Feet' do not
    assert parts == {1: 2, 7: 2, 9: 1, 10: 1}


def test_overlapping_cells_unite(spark):
    cells = [
        (1, square(0, 0), 100, "Feet"), (2, square(0.5, 0.5), 100, "Feet"),  # half a cell apart diagonally
        (3, square(5, 5), 100, "Feet"), (4, square(5, 5.5), 100, "Feet"), (5, square(5, 5.5), 100, "Feet"),  # shifted, with a twin
        (6, box(10, 10, 3, 3), 100, "Feet"), (7, square(11, 11), 100, "Feet"),  # one inside the other
        (8, box(20, 21, 3, 1), 100, "Feet"), (9, box(21, 20, 1, 3), 100, "Feet"),  # a cross
    ]
    c, lk = frames(spark, cells, [(g, 7) for g, *_ in cells])
    parts = {r["part_key"]: r for r in Dissolve(spark, c, lk).parts().collect()}
    found = {k: (r["cells"], round(r["area_deg2"] / D / D, 6), r["holes"], len(r["rings"][0]) - 1) for k, r in parts.items()}
    assert found == {1: (2, 1.75, 0, 8), 3: (3, 1.5, 0, 4), 6: (2, 9.0, 0, 4), 8: (2, 5.0, 0, 12)}


def test_cells_of_any_form_unite(spark):
    def polygon(*rings):
        return json.dumps({"type": "Polygon", "coordinates": [[[-100 + x * D, 35 + y * D] for x, y in ring] for ring in rings]})

    cells = [
        (1, polygon([(0, 0), (4, 0), (0, 4), (0, 0)]), 100, "Feet"), (2, polygon([(4, 4), (0, 4), (4, 0), (4, 4)]), 100, "Feet"),  # two halves of a square
        (3, square(1, 1), 100, "Feet"),  # hidden inside
        (4, polygon([(10, 0), (14, 2), (10, 4), (10, 0)]), 100, "Feet"), (5, polygon([(14, 0), (14, 4), (10, 2), (14, 0)]), 100, "Feet"),  # two crossing wedges
        (6, polygon([(20, 0), (26, 0), (26, 6), (20, 6), (20, 0)], [(21, 1), (21, 5), (25, 5), (25, 1), (21, 1)]), 100, "Feet"),  # a frame
        (7, square(23, 3), 100, "Feet"),  # alone in the frame's hole
        (8, square(0, 0), 200, "Feet"), (9, square(1, 0), 200, "Feet"),  # a group of plain cells
    ]
    c, lk = frames(spark, cells, [(g, 7) for g, *_ in cells])
    d = Dissolve(spark, c, lk)
    found = {r["part_key"]: (r["cells"], round(r["area_deg2"] / D / D, 4), r["holes"]) for r in d.parts().collect()}
    # each wedge has an area of 8, and they share a rhombus of 4
    assert found == {1: (3, 16.0, 0), 4: (2, 12.0, 0), 6: (1, 20.0, 1), 7: (1, 1.0, 0), 8: (2, 2.0, 0)}
    assert {r["grid_id"]: r["component"] for r in d.components().collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8}


def test_only_rings_that_cross_themselves_fail(spark):
    def polygon(ring):
        return json.dumps({"type": "Polygon", "coordinates": [[[-100 + x * D, 35 + y * D] for x, y in ring]]})

    cells = [
        (1, polygon([(0, 0), (1, 0), (1, 0), (1, 1), (0, 1), (0, 0)]), 100, "Feet"),  # a repeated position
        (2, polygon([(0, 0), (1, 1), (1, 0), (0, 1), (0, 0)]), 100, "Feet"),
        (3, polygon([(0, 0), (2, 0), (1, 1), (2, 2), (0, 2), (1, 1), (0, 0)]), 100, "Feet"),  # two triangles that touch
    ]
    c, lk = frames(spark, cells, [(g, g) for g, *_ in cells])
    d = Dissolve(spark, c, lk)
    assert [tuple(r) for r in d.failed.collect()] == [([2], 1, "invalid_polygon")]
    assert sorted((r["cells"], round(r["area_deg2"] / D / D, 6)) for r in d.parts().collect()) == [(1, 1.0), (1, 1.0), (1, 1.0)]
