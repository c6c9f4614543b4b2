"""Points and shapes dealt to tasks by place and reach: the same distances as measuring each pair."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfence.operators import lookup as L
from skyfence.operators import spread
from tests.test_spread import star


@pytest.mark.parametrize("most", [20, 10_000])
def test_distances_equal_measuring_each_pair(spark, monkeypatch, most):
    monkeypatch.setattr(spread, "MOST", most)
    r = random.Random(5)
    places = [(10, 50), (179.9, -20), (0, 88.5), (40, -89)]
    points = [(k, *((x + r.gauss(0, 2) + 180) % 360 - 180, max(-90.0, min(90.0, y + r.gauss(0, 1)))), r.choice([10.0, 3e3, 2e4, 2e5, 2e6])) for k in range(160) for x, y in [places[k % 4]]]
    points += [(160, 10.0, 50.0, 5.0), (161, 180.0, -20.0, 5.0), (162, -180.0, -20.0, 5.0)]
    shapes = [("Polygon", [star(r.choice([4, 12, 300]), r.gauss(10, 2), r.gauss(50, 1), r.choice([0.05, 0.5, 4]))]) for _ in range(40)]
    shapes += [("Polygon", [star(40, 10, 50, 5), star(40, 10, 50, 2)]), ("Point", [10, 51]), ("LineString", [[5, 49], [15, 52]]), ("Polygon", [[[0, 87], [120, 87], [-120, 87], [0, 87]]]),
               ("Polygon", [[[0, -88], [120, -88], [-120, -88], [0, -88]]]), ("MultiPolygon", [[[[179, -21], [180, -21], [180, -19], [179, -19], [179, -21]]], [[[-180, -21], [-179, -21], [-179, -19], [-180, -19], [-180, -21]]]])]
    prepared = L.prepare_geometries(spark.createDataFrame([(k, json.dumps({"type": t, "coordinates": c})) for k, (t, c) in enumerate(shapes)], "restriction_id long, geom string"))
    probes = spark.createDataFrame(points, "request_id long, lon_deg double, lat_deg double, radius_m double")
    found = {(x[0], x[1]): x[2] for x in L.radius_join(probes, prepared).collect()}
    pairs = L.with_reach(probes, "request_id", "lon_deg", "lat_deg", F.col("radius_m")).crossJoin(prepared.select("restriction_id"))
    measured = {(x[0], x[1]): x[2] for x in L.exact_distances(pairs, L.edge_runs(prepared)).collect()}
    assert found.keys() == measured.keys() and max(abs(found[k] - measured[k]) for k in found) < 0.01


@pytest.mark.parametrize("most", [20, 10_000])
def test_counts_equal_those_of_the_pairs_without_listing_them(spark, monkeypatch, most):
    monkeypatch.setattr(spread, "MOST", most)
    r = random.Random(6)
    # many points and shapes at one place, so that its tile is shared out among groups
    points = [(k, 10.0, 50.0, r.choice([10.0, 3e3, 2e4])) for k in range(60)] + [(60 + k, r.gauss(10, 1), r.gauss(50, 1), 3e4) for k in range(60)] + [(120, -100.0, 0.0, 5.0)]
    shapes = [{"type": "Polygon", "coordinates": [star(8, 10 + r.gauss(0, 0.1), 50 + r.gauss(0, 0.1), 0.1)]} for _ in range(60)]
    prepared = L.prepare_geometries(spark.createDataFrame([(k, json.dumps(s)) for k, s in enumerate(shapes)], "restriction_id long, geom string"))
    probes = spark.createDataFrame(points, "request_id long, lon_deg double, lat_deg double, radius_m double")
    expected = {}
    for request, _, metres in L.radius_join(probes, prepared).collect():
        n, least = expected.get(request, (0, float("inf")))
        expected[request] = (n + 1, min(least, metres))
    counts = L.radius_join(probes, prepared, counted=True)
    assert counts.columns == ["request_id", "matches", "min_distance_m"]
    assert {x[0]: (x[1], x[2]) for x in counts.collect()} == expected and expected and 120 not in expected
