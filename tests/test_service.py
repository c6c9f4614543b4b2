"""The end-to-end jobs over one small folder of tables, with results worked out by hand."""

import datetime as dt
import json

import pytest

from skyfence.operators.feed import Feed
from tests.tables import write_tables
from tests.test_feed import T0, feature, page, pages

MINUTE = dt.timedelta(minutes=1)


def shape(oid):
    return json.dumps(feature(oid)["geometry"])


def area(x, y, size=0.02):
    ring = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Cells 1 to 3 side by side (the feed raises cell 2 and adds cell 5), four restrictions, and requests in and around them."""
    mid = lambda oid: (35.004, -100 + (oid + 0.5) / 120)  # latitude and longitude of a cell's middle
    day = dt.datetime(2026, 4, 1)
    fetched = [page(0, [feature(1, airports=("AAA",)), feature(2, ceiling=100, airports=("AAA",))]), page(2, [feature(2, ceiling=300, airports=("AAA",)), feature(5, ceiling=0, airports=("AAA",))], 1),
               page(4, [], 2)]
    points = [(1, *mid(1), 10), (2, *mid(2), 10), (3, *mid(3), 400), (4, *mid(5), 1), (5, 10.0, 10.0, 5), (6, 35.005, -89.995, 5), (7, 95.0, 0.0, 1), (8, 10.001, 10.001, 5)]
    requests = [{"request_id": k, "client_id": "even" if k % 2 == 0 else "odd", "received_at": day, "logged_at": day, "lat": str(a), "long": str(b), "rad": str(r), "alt_ft": "150"} for k, a, b, r in points]
    return write_tables(
        spark, tmp_path_factory.mktemp("service"),
        feed_pages=[dict(zip(("page_offset", "fetched_at", "http_status", "body"), p)) for p in fetched],
        grid_cells=[{"grid_id": k, "shape": shape(k), "max_height": h, "unit": "Feet", "updated_at": T0 - MINUTE} for k, h in ((1, 100), (2, 100), (3, 100))],
        cell_airports=[{"grid_id": k, "airport_id": 10} for k in (1, 2, 3)],
        airports=[{"airport_id": 10, "faa_id": "AAA", "laanc_enabled": True}],
        restrictions=[
            {"restriction_id": 1, "geom": area(-90, 35), "verified_at": day, "floor_ft": 0.0, "ceiling_ft": 200.0, "category": "tfr"},
            {"restriction_id": 2, "geom": area(-90, 35), "floor_ft": 200.0}, {"restriction_id": 3, "geom": area(-90, 35), "verified_at": day, "floor_ft": 9.0, "ceiling_ft": 1.0},
            {"restriction_id": 4, "geom": "{", "verified_at": day}, {"restriction_id": 5, "geom": None}],
        lookup_requests=requests + requests[:3])


def test_pages_with_text_after_the_document_end_the_feed(spark):
    whole = json.dumps({"features": [feature(1)]})
    rows = [page(0, [], body=f" {whole}\n"), page(1, [], body=whole + " xx"), page(2, [], body=whole)]
    assert {r["page_offset"]: r["status"] for r in Feed(pages(spark, rows)).page_report().collect()} == {0: "accepted", 1: "end", 2: "after_end"}
    assert [r["features"] for r in Feed(pages(spark, [page(0, [], body=f"{whole},{whole}")])).page_report().collect()] == [0]
