"""The feed, ingest and grid jobs over one small made-up folder of tables, with results worked out by hand."""

import json

import pytest

from skyfence.plans import  ingest
from tests.tables import by_key, write_tables
from tests.test_feed import T0, feature, page


def rows(df, *names):
    return sorted(map(tuple, df.select(*names).collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Cells 1 to 3 side by side; the feed resends 1, raises 2 twice and adds 4, and ends at page 4."""
    fetched = [page(0, [feature(1, airports=("AAA",)), feature(2, 300, airports=("BBB", "DDD"))]),
               page(2, [feature(2, 400, airports=("BBB",), laanc=0), feature(4, None, airports=("AAA",))]), page(4, []), page(6, [feature(9)])]
    requests = [{"request_id": k, "client_id": "app", "received_at": T0, "logged_at": T0, "lat": "35.004", "long": str(-100 + x / 120), "rad": "5"} for k, x in ((1, 2.5), (2, 3.5), (3, 50))]
    return write_tables(
        spark, tmp_path_factory.mktemp("jobs"),
        feed_pages=[dict(zip(("page_offset", "fetched_at", "http_status", "body"), p)) for p in fetched],
        grid_cells=[{"grid_id": k, "shape": json.dumps(feature(k)["geometry"]), "max_height": h, "unit": "Feet", "updated_at": T0} for k, h in ((1, 100), (2, 100), (3, 200))],
        cell_airports=[{"grid_id": g, "airport_id": a} for g, a in ((1, 10), (2, 10), (2, 11), (3, 12), (77, 10))],
        airports=[{"airport_id": 10, "faa_id": "AAA", "name": "Field AAA", "laanc_enabled": True}, {"airport_id": 11, "faa_id": "BBB", "name": "Old", "laanc_enabled": True},
                  {"airport_id": 12, "faa_id": "CCC", "laanc_enabled": False}],
        lookup_requests=requests)


def test_ingest_jobs(spark, folder):
    heights = {1: (100,), 2: (400,), 3: (200,), 4: (None,)}
    assert by_key(ingest.ingest_grid_feed(spark, folder), "grid_id", "max_height") == heights
    assert by_key(ingest.ingest_resume_after_stop(spark, folder, 0), "grid_id", "max_height") == heights
    assert by_key(ingest.upsert_cells(spark, folder), "grid_id", "action") == {1: ("update",), 2: ("update",), 3: ("keep",), 4: ("insert",)}
    assert by_key(ingest.upsert_airports(spark, folder), "faa_id", "action") == {"AAA": ("update",), "BBB": ("update",), "CCC": ("keep",), "DDD": ("insert",)}
    assert {r.faa_id for r in ingest.ingest_airports_state(spark, folder).collect()} == {"AAA", "BBB", "CCC", "DDD"}
    ids = by_key(ingest.assign_airport_ids(spark, folder), "faa_id", "airport_id")
    assert [ids[k] for k in ("AAA", "BBB", "CCC")] == [(10,), (11,), (12,)] and ids["DDD"] > (12,)
    assert rows(ingest.clear_cell_links(spark, folder), "grid_id", "airport_id") == [(3, 12), (77, 10)]
    links = [(1, "AAA", False), (2, "BBB", False), (3, "CCC", False), (4, "AAA", True), (77, "AAA", False)]
    assert rows(ingest.insert_cell_links(spark, folder), "grid_id", "faa_id", "new") == links
    assert rows(ingest.ingest_cell_links_state(spark, folder), "grid_id", "faa_id") == [link[:2] for link in links]
    assert {(r.faa_id, r.stored) for r in ingest.resolve_airport_ids(spark, folder).collect()} == {("AAA", True), ("BBB", True), ("DDD", False)}
    assert by_key(ingest.stamp_updated_at(spark, folder), "grid_id", "touched") == {1: (True,), 2: (True,), 3: (False,), 4: (True,)}
    assert by_key(ingest.cell_change_report(spark, folder), "grid_id", "change", "old_height", "new_height") == {
        1: ("same", 100, 100), 2: ("changed", 100, 400), 3: ("untouched", 200, None), 4: ("new", None, None)}
    assert by_key(ingest.airport_attribute_changes(spark, folder), "faa_id", "old_name", "new_name", "old_laanc", "new_laanc") == {"BBB": ("Old", "Field BBB", True, False)}
