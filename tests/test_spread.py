"""Points and polygons dealt to tasks by place: the same pairs as testing each with each, and none moved twice."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from skyfence.functions.numbers import parse_finite
from skyfence.operators import lookup as L
from skyfence.operators import spread
from tests.tables import write_tables


def star(n, lon, lat, size, turn=1):
    """A closed ring around a point whose corners lie at two distances in turn."""
    corners = [(2 * math.pi * k * turn / n, size * (1 if k % 2 else 0.6)) for k in range(n)]
    ring = [[lon + r * math.cos(a), lat + r * math.sin(a)] for a, r in corners]
    return ring + ring[:1]


def holds(polygon, x, y):
    """Even-odd test of one polygon with plain arithmetic."""
    odd = False
    for ring in polygon:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            odd ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return odd


@pytest.mark.parametrize("most", [5, 60, 10_000])
def test_pairs_equal_testing_each_with_each(spark, monkeypatch, most):
    monkeypatch.setattr(spread, "MOST", most)
    r = random.Random(3)
    points = [(k, r.gauss(10, 2), r.gauss(50, 2)) for k in range(300)] + [(300 + k, 10.01, 50.01) for k in range(150)] + [(450, 179.999, 0.5), (451, -179.999, 0.5)]
    shapes = [[[star(r.choice([4, 12, 300]), r.gauss(10, 2), r.gauss(50, 2), r.choice([0.05, 0.5, 4]))]] for _ in range(80)]
    shapes += [[[star(40, 10, 50, 5), star(40, 10, 50, 2)]], [[star(41, 10, 50, 4, turn=7)]], [[star(30, 9, 50, 2)], [star(30, 10, 50, 2)]],
               [[[[179, 0], [180, 0], [180, 1], [179, 1], [179, 0]]], [[[-180, 0], [-179, 0], [-179, 1], [-180, 1], [-180, 0]]]]]
    areas = L.prepare_geometries(spark.createDataFrame([(k, json.dumps({"type": "MultiPolygon", "coordinates": s})) for k, s in enumerate(shapes)], "restriction_id long, geom string"))
    found = [tuple(x) for x in L.point_in_polygon_pairs(spark.createDataFrame(points, "request_id long, lon_deg double, lat_deg double"), areas).collect()]
    assert sorted(found) == [(p, s) for p, x, y in points for s, parts in enumerate(shapes) if any(holds(part, x, y) for part in parts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    ring = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    area = json.dumps({"type": "Polygon", "coordinates": [ring]})
    return write_tables(spark, tmp_path_factory.mktemp("spread"), restrictions=[{"restriction_id": 1, "geom": area}], grid_cells=[{"grid_id": 1, "shape": area, "max_height": 100, "unit": "Feet"}],
                        cell_airports=[{"grid_id": 1, "airport_id": 1}], airports=[{"airport_id": 1, "faa_id": "AAA"}], feed_pages=[],
                        lookup_requests=[{"request_id": 1, "client_id": "c", "lat": "0.5", "long": "0.5", "rad": "1"}])


def test_numbers_as_sent(spark):
    texts = {" 35.2": 35.2, "1e1": 10.0, "-5\n": -5.0, ".5\t": 0.5, "7.": 7.0, "1e999": None, "NaN": None, "Infinity": None, "35,2": None, "": None, " ": None, "1 2": None, "5d": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_finite(F.col("t")).alias("v"))
    assert {r["t"]: r["v"] for r in df.collect()} == texts
