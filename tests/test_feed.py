"""The feed gate and ingest on a handmade feed with a bad page, an error page and an empty page."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyfence.operators.feed import Feed, filled_slots, unpivot_slots
from skyfence.operators.ingest import Ingest

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def feature(oid, ceiling=100, unit="Feet", airports=(), laanc=1):
    x = -100.0 + oid / 120.0
    props = {"OBJECTID": oid, "CEILING": ceiling, "UNIT": unit}
    for n, code in enumerate(airports, start=1):
        if code is not None:
            props[f"APT{n}_FAAID"] = code
            props[f"APT{n}_NAME"] = f"Field {code}"
            props[f"APT{n}_LAANC"] = laanc
    ring = [[x, 35.0], [x + 1 / 120, 35.0], [x + 1 / 120, 35 + 1 / 120], [x, 35 + 1 / 120], [x, 35.0]]
    return {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [ring]}, "properties": props}


def page(offset, feats, minute=0, body=None):
    text = body if body is not None else json.dumps({"type": "FeatureCollection", "features": feats})
    return (offset, T0 + dt.timedelta(minutes=minute), 200, text)


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_offset long, fetched_at timestamp, http_status int, body string")


def test_gate_end_of_feed_and_rejection(spark):
    bad = feature(9)
    bad["geometry"] = {"type": "Polygon", "coordinates": [[[1, 2]]]}
    rows = [
        page(0, [feature(1, airports=("AAA",)), feature(2, airports=("AAA", "BBB"))]),
        page(2, [feature(3)]),                      # short page: the feed goes on
        page(3, [feature(4), bad]),                 # a bad feature rejects this and later pages
        page(5, [feature(5)]),
        page(6, [], body='{"error": "made-up server error for the test"}'),
        page(7, []),
        page(0, [feature(1, ceiling=400, airports=("AAA",))], minute=5),  # refetch: the later one counts
    ]
    f = Feed(pages(spark, rows))
    gate = {r["page_offset"]: (r["accepted"], r["first_bad_pos"]) for r in f.gate().collect()}
    assert gate == {0: (True, None), 2: (True, None), 3: (False, 1), 5: (False, None)}
    report = {r["page_offset"]: r["status"] for r in f.page_report().collect()}
    assert report == {0: "accepted", 2: "accepted", 3: "rejected", 5: "rejected", 6: "end", 7: "after_end"}
    acc = {r["object_id"]: r["max_height"] for r in f.accepted.collect()}
    assert acc == {1: 400, 3: 100}


def test_ingest_last_write_wins(spark):
    rows = [
        page(0, [feature(1, airports=("AAA", None, "BBB")), feature(2, airports=("CCC",), laanc="1")]),
        page(2, [feature(1, ceiling=50, airports=("BBB",), laanc=0)]),
        page(3, []),
    ]
    f = Feed(pages(spark, rows))
    slots = {(r["pos"], r["slot"], r["page_offset"]): (r["faa_id"], r["laanc"]) for r in filled_slots(unpivot_slots(f.accepted)).collect()}
    assert slots[(0, 1, 0)] == ("AAA", True) and slots[(0, 3, 0)] == ("BBB", True) and slots[(1, 1, 0)] == ("CCC", False)
    cells = spark.createDataFrame([(1, None, 10, "Feet", T0), (99, None, 20, "Feet", T0)],
                                  "grid_id long, shape string, max_height int, unit string, updated_at timestamp")
    links = spark.createDataFrame([(1, 7), (99, 7)], "grid_id long, airport_id long")
    apts = spark.createDataFrame([(7, "AAA", None, "Old name", False)],
                                 "airport_id long, faa_id string, icao string, name string, laanc_enabled boolean")
    run = Ingest(f, cells, links, apts, as_of=dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    c = {r["grid_id"]: r["max_height"] for r in run.cells().collect()}
    assert c == {1: 50, 2: 100, 99: 20}
    a = {r["faa_id"]: r for r in run.airports().collect()}
    assert a["AAA"]["airport_id"] == 7 and a["AAA"]["name"] == "Field AAA" and a["AAA"]["laanc_enabled"] is True
    assert a["BBB"]["laanc_enabled"] is False and a["BBB"]["airport_id"] > 7
    ids = {k: v["airport_id"] for k, v in a.items()}
    lk = {(r["grid_id"], r["airport_id"]) for r in run.links().collect()}
    assert lk == {(1, ids["BBB"]), (2, ids["CCC"]), (99, 7)}
    stamped = run.cells().where(F.col("grid_id") == 2).first()["updated_at"]
    assert stamped.year == 2026 and stamped.month == 6
