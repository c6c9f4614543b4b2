"""The streamed ingest against the batch ingest, on a made-up feed whose later fetches undo earlier ones."""

import json

import pytest

from skyfence.operators.feed import Feed
from skyfence.operators.ingest import Ingest
from skyfence.sources.tables import Tables
from skyfence.streaming.feed import run_ingest_stream, streamed_ingest

from .tables import write_tables
from .test_feed import T0, feature, page, pages

BROKEN = {"type": "Feature", "geometry": None, "properties": {"OBJECTID": 8}}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("stored"),
        grid_cells=[{"grid_id": 1, "max_height": 10, "updated_at": T0}, {"grid_id": 99, "max_height": 20, "updated_at": T0}],
        cell_airports=[{"grid_id": 1, "airport_id": 7}, {"grid_id": 99, "airport_id": 7}],
        airports=[{"airport_id": 7, "faa_id": "AAA", "name": "Old name", "laanc_enabled": False}])


def rows(df, *drop):
    return sorted(json.dumps(r.asDict(), default=str, sort_keys=True) for r in df.drop(*drop).collect())


def test_stream_equals_batch_after_every_leg(spark, stored, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    first = page(0, [feature(1, airports=("AAA", "BBB")), feature(2, airports=("CCC",))])
    legs = [
        [first, page(4, [feature(2, ceiling=50, airports=("DDD",)), feature(4)])],
        [first],                                                        # a copy of a fetch changes nothing
        [page(2, [feature(3), BROKEN]), page(6, [])],                   # a bad page stops page 4, which came before it
        [page(2, [feature(3, airports=("BBB",))], minute=3)],           # fetched again without the bad feature
        [page(4, [feature(4, ceiling=70)], minute=5)],                  # cell 2 left page 4: page 0 decides again
        [page(4, [feature(2, ceiling=1)], minute=1)],                   # an old fetch that arrives late
    ]
    landed, times = [], []
    for leg in legs:
        landed += leg
        pages(spark, leg).coalesce(1).write.mode("append").parquet(landing)
        run_ingest_stream(spark, landing, out, checkpoint)
        got = streamed_ingest(spark, stored, out)
        t = Tables(spark, stored)
        want = Ingest(Feed(pages(spark, landed)), t.grid_cells, t.cell_airports, t.airports)
        assert rows(got.cells(), "updated_at") == rows(want.cells(), "updated_at")
        assert rows(got.airports()) == rows(want.airports())
        assert rows(got.links()) == rows(want.links())
        assert rows(got.feed.page_report()) == rows(want.feed.page_report())
        assert rows(got.feed.rejected_features()) == rows(want.feed.rejected_features())
        times.append({r["grid_id"]: r["updated_at"] for r in got.cells().collect()})
    assert set(times[2]) == {1, 2, 99} and set(times[3]) == {1, 2, 3, 4, 99}
    assert times[1] == times[0] and times[5] == times[4]
    assert times[4][2] == times[0][1] and times[4][4] > times[3][4]
