"""Stored zones over two dissolves of small hand-built grids."""

from skyfence.operators.dissolve import Dissolve
from skyfence.plans.zones import compare_zones, write_zone_tables
from tests.test_dissolve import frames, square


def test_old_zones_keep_their_ids_and_only_new_ones_are_added(spark, tmp_path):
    before = [(1, square(0, 0), 100, "Feet"), (2, square(1, 0), 100, "Feet"), (3, square(5, 5), None, "Feet"), (4, square(9, 9), 50, "Feet")]
    after = [(1, square(0, 0), 100, "Feet"), (2, square(1, 0), 200, "Feet"), (3, square(5, 5), None, "Feet"), (4, square(12, 9), 50, "Feet")]
    airports = spark.createDataFrame([(7, "AAA"), (8, "BBB")], "airport_id long, faa_id string")
    old = Dissolve(spark, *frames(spark, before, [(1, 7), (2, 7), (3, 7), (4, 8)]))
    new = Dissolve(spark, *frames(spark, after, [(1, 7), (2, 7), (3, 7), (4, 8), (4, 9)]))

    one = write_zone_tables(old, airports, str(tmp_path / "one"), 1)
    two = write_zone_tables(new, airports, str(tmp_path / "two"), 2, one)
    again = write_zone_tables(new, airports, str(tmp_path / "again"), 3, two)

    def rows(folder, name):
        return {tuple(r) for r in spark.read.parquet(f"{folder}/{name}").collect()}

    zones = {r["zone_id"]: (r["run"], r["zone_key"]) for r in spark.read.parquet(f"{two}/zones").collect()}
    assert sorted(zones.values()) == [(1, 1), (1, 3), (1, 4), (2, 1), (2, 2), (2, 4)]
    assert rows(one, "zones") < rows(two, "zones") == rows(again, "zones")
    assert rows(one, "zone_links") < rows(two, "zone_links") == rows(again, "zone_links")
    assert sorted((*zones[z], code) for z, code in rows(two, "zone_links")) == [
        (1, 1, "AAA"), (1, 4, "BBB"), (2, 1, "AAA"), (2, 2, "AAA"), (2, 4, "BBB")]

    changes = {(r["old_key"], r["new_key"], r["change"]) for r in compare_zones(old.zones(), new.zones(), new.cells).collect()}
    assert changes == {(1, None, "outdated"), (3, 3, "kept"), (4, None, "gone"), (None, 1, "added"), (None, 2, "added"), (None, 4, "added")}


def test_changed_sets_alone_give_the_zones_of_a_full_dissolve(spark, tmp_path):
    before = [(1, square(0, 0), 100, "Feet"), (2, square(1, 0), 100, "Feet"), (3, square(5, 5), None, "Feet"), (4, square(9, 9), 50, "Feet"),
              (5, square(20, 0), 50, "Feet"), (6, None, 50, "Feet"), (7, square(30, 0), 50, "Feet"), (8, None, 50, "Feet")]
    # cell 2 gets the set of 3, cell 6 gets a shape, 9 is a twin of the untouched 3, and 10 joins 5
    after = [*before[:5], (6, square(21, 3), 50, "Feet"), *before[6:], (9, square(5, 5), None, "Feet"), (10, square(21, 0), 50, "Feet")]
    links = [(1, 10), (2, 10), (3, 11), (4, 12), (5, 13), (6, 13), (7, 14), (8, 14)]
    new_links = [(2, 11) if pair == (2, 10) else pair for pair in links] + [(9, 15), (10, 13)]
    airports = spark.createDataFrame([(k, f"A{k}") for k in range(10, 16)], "airport_id long, faa_id string")
    old, new = frames(spark, before, links), frames(spark, after, new_links)
    first = write_zone_tables(Dissolve(spark, *old), airports, str(tmp_path / "first"), 1)
    part = Dissolve(spark, *new, since=old)
    assert {tuple(r.airport_ids) for r in part.changed.collect()} == {(10,), (11,), (13,), (15,)}
    assert {r.grid_id for r in part.components().collect()} == {1, 2, 3, 5, 6, 9, 10}

    whole_run = write_zone_tables(Dissolve(spark, *new), airports, str(tmp_path / "whole"), 2, first)
    part_run = write_zone_tables(part, airports, str(tmp_path / "part"), 2, first)
    for name in ("zones", "zone_links", "failed_airport_sets"):
        whole, got = (sorted(map(str, spark.read.parquet(f"{folder}/{name}").collect())) for folder in (whole_run, part_run))
        assert got == whole and got
    unchanged = Dissolve(spark, *new, since=new)
    assert unchanged.zones().count() == 0 and unchanged.failed.count() == 0
