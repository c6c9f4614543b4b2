"""Tile-keyed lookups against brute force over every pair, and distances against known values."""

import json
import math
import os

import numpy as np
from pyspark.sql import functions as F
from skyfence.operators import lookup as L
from skyfence.sources.tables import Tables


def restriction_rows(spark, rows):
    schema = ("restriction_id long, name string, category string, geom string, floor_ft double, ceiling_ft double, "
              "valid_from timestamp, valid_to timestamp, verified_at timestamp, source_url string")
    return spark.createDataFrame([(i, f"r{i}", "test", g, None, None, None, None, None, None) for i, g in rows], schema)


def probes(spark, rows):
    return spark.createDataFrame(rows, "request_id long, lat_deg double, lon_deg double, radius_m double")


def test_distance_along_the_equator(spark):
    r = restriction_rows(spark, [(1, json.dumps({"type": "Point", "coordinates": [1.0, 0.0]}))])
    p = probes(spark, [(1, 0.0, 0.0, 200000.0)])
    d = L.radius_join(p, L.prepare_geometries(r)).collect()
    # one degree of longitude on the WGS84 equator is a * pi / 180 metres
    assert len(d) == 1 and abs(d[0]["distance_m"] - 6378137.0 * math.pi / 180.0) < 0.05


def test_inside_polygon_is_zero_and_hole_is_not(spark):
    shell = [[-1, -1], [1, -1], [1, 1], [-1, 1], [-1, -1]]
    hole = [[-0.5, -0.5], [-0.5, 0.5], [0.5, 0.5], [0.5, -0.5], [-0.5, -0.5]]
    r = restriction_rows(spark, [(1, json.dumps({"type": "Polygon", "coordinates": [shell, hole]})), (2, None), (3, "{bad")])
    p = probes(spark, [(1, 0.8, 0.8, 1.0), (2, 0.0, 0.0, 1.0), (3, 0.0, 0.0, 60000.0)])
    got = {(x["request_id"], x["restriction_id"]): x["distance_m"] for x in L.radius_join(p, L.prepare_geometries(r)).collect()}
    assert got.get((1, 1)) == 0.0
    assert (2, 1) not in got  # in the hole, 0.5 degree from the hole's edge
    assert abs(got[(3, 1)] - 55300) < 500
    pip = {(x["request_id"], x["restriction_id"]) for x in L.point_in_polygon_pairs(p, L.prepare_geometries(r)).collect()}
    assert pip == {(1, 1)}


def test_radius_join_equals_all_pairs(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    v = L.valid_requests(t.lookup_requests)
    prepared = L.stored_geometries(t.restrictions)
    fast = {(r["request_id"], r["restriction_id"]) for r in L.radius_join(v, prepared).collect()}
    # every pair, without tiles (small data only)
    cand = L.with_reach(v, "request_id", "lon_deg", "lat_deg", F.lit(4e7)).crossJoin(prepared.select("restriction_id"))
    d = L.exact_distances(cand, L.edge_runs(prepared))
    assert d.count() == cand.count()
    d = d.join(v.select("request_id", "radius_m"), "request_id")
    rows = d.collect()
    slow = {(r["request_id"], r["restriction_id"]) for r in rows if r["distance_m"] <= r["radius_m"]}
    near = {(r["request_id"], r["restriction_id"]) for r in rows if abs(r["distance_m"] - r["radius_m"]) < 0.01}
    assert len(slow) > 0
    assert (fast ^ slow) <= near


def test_nearest_equals_all_pairs(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    v = L.valid_requests(t.lookup_requests)
    prepared = L.stored_geometries(t.restrictions)
    fast = {r["request_id"]: (r["restriction_id"], r["distance_m"]) for r in L.nearest(v, prepared).collect()}
    cand = L.with_reach(v, "request_id", "lon_deg", "lat_deg", F.lit(4e7)).crossJoin(prepared.select("restriction_id"))
    d = L.exact_distances(cand, L.edge_runs(prepared))
    best = d.groupBy("request_id").agg(F.min(F.struct("distance_m", "restriction_id")).alias("b")).collect()
    for r in best:
        rid, dist = fast[r["request_id"]]
        assert abs(dist - r["b"]["distance_m"]) < 1e-6


def ring(n, lon, lat, size):
    """A closed ring of n edges around a point."""
    turns = [2 * math.pi * k / n for k in range(n)] + [0.0]
    return [[lon + size * math.cos(t), lat + size * math.sin(t)] for t in turns]


def joined(spark, shapes, points, join=L.radius_join):
    r = restriction_rows(spark, [(k, json.dumps({"type": t, "coordinates": c})) for k, (t, c) in enumerate(shapes)])
    return {(x[0], x[1]): x[-1] for x in join(probes(spark, points), L.prepare_geometries(r)).collect()}


def test_areas_around_a_pole(spark):
    north, south = ([[[0, s * 85], [120, s * 85], [-120, s * 85], [0, s * 85]]] for s in (1, -1))
    holed = [north[0], ring(12, 0, 89.9, 0.01), [[0, 88], [-120, 88], [120, 88], [0, 88]]]
    found = joined(spark, [("Polygon", north), ("Polygon", south), ("Polygon", holed)], [(1, 89.0, 10.0, 5.0), (2, -89.0, 77.0, 5.0), (3, 90.0, 0.0, 5.0), (4, 70.0, 0.0, 5.0), (5, 86.0, -3.0, 5.0)])
    assert set(found) == {(1, 0), (2, 1), (3, 0), (5, 0), (5, 2)} and set(found.values()) == {0.0}


def test_overlapping_parts_both_cover(spark):
    parts = [[ring(4, 0, 0, 1)], [ring(4, 0.5, 0, 1)], [ring(200, 9, 9, 1)]]
    points = [(1, 0.0, 0.2, 1.0), (2, 0.0, -0.9, 1.0), (3, 0.0, 3.0, 1.0), (4, 9.3, 9.3, 1.0)]
    assert joined(spark, [("MultiPolygon", parts)], points) == {(1, 0): 0.0, (2, 0): 0.0, (4, 0): 0.0}
    assert set(joined(spark, [("MultiPolygon", parts)], points, L.point_in_polygon_pairs)) == {(1, 0), (2, 0), (4, 0)}


def test_tiles_of_any_geometry_are_few(spark):
    shapes = [{"type": "Point", "coordinates": [10.0, 89.99]}, {"type": "Point", "coordinates": [0.0, 0.0]},
              {"type": "Polygon", "coordinates": [[[-60, -60], [60, -60], [60, 60], [-60, 60], [-60, -60]]]}]
    prepared = L.prepare_geometries(restriction_rows(spark, list(enumerate(map(json.dumps, shapes)))))
    levels = spark.range(17).select(F.col("id").cast("int").alias("level"))
    counts = L.distance_tiles(prepared, levels).groupBy("restriction_id", "level").count().collect()
    assert len(counts) == 3 * 17 and max(r["count"] for r in counts) <= 25


def test_each_number_of_a_request_is_parsed_once(spark):
    log = spark.createDataFrame([(1, " 10 ", "20", "5"), (1, " 10 ", "20", "5"), (2, "91", "20", "5"), (3, "x", "20", "5"), (4, None, "20", "5")],
                                "request_id long, lat string, long string, rad string")
    valid = L.valid_requests(log)
    assert [tuple(x) for x in valid.select("request_id", "lat_deg", "lon_deg", "radius_m").collect()] == [(1, 10.0, 20.0, 5.0)]
    plan = valid.select("request_id", "lat_deg", "lon_deg", "radius_m")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 3


def test_the_log_is_dealt_out_before_its_numbers_are_parsed(spark, tmp_path):
    """However few files hold it: the stage that reads them must not parse."""
    columns = "request_id long, client_id string, lat string, long string, rad string"
    log = spark.createDataFrame([(1, "a", "1", "2", "3"), (1, "a", "1", "2", "3"), (2, "a", "1", "2", "1e999"), (3, "b", " 91", "2", "3"), (4, "b", " 9.5 ", "-2", "0")], columns)
    log.coalesce(1).write.parquet(str(tmp_path / "log"))
    valid = L.valid_requests(spark.read.schema(columns).parquet(str(tmp_path / "log")))
    assert sorted(map(tuple, valid.select("request_id", "lat_deg", "lon_deg", "radius_m").collect())) == [(1, 1.0, 2.0, 3.0), (4, 9.5, -2.0, 0.0)]
    steps = str(valid._jdf.queryExecution().optimizedPlan()).splitlines()  # the last step comes first
    dealt = next(k for k, step in enumerate(steps) if "Repartition" in step)
    assert any("regexp_extract" in step for step in steps[:dealt]) and not any("regexp_extract" in step for step in steps[dealt:])
