"""Shape checks and exports on a few handmade cells."""

import json

from skyfence.functions.geojson import with_geometry
from skyfence.plans import zones

D = 1 / 120


def tables(spark, folder, cells):
    frame = spark.createDataFrame([(i, s, 100, "Feet") for i, s in cells], "grid_id long, shape string, max_height int, unit string")
    frame.selectExpr("*", "timestamp'2026-03-01' as updated_at").write.parquet(f"{folder}/grid_cells.parquet")
    spark.createDataFrame([(i, 7) for i, _ in cells], "grid_id long, airport_id long").write.parquet(f"{folder}/cell_airports.parquet")
    spark.createDataFrame([(7, "ABC", None, "A", True)], "airport_id long, faa_id string, icao string, name string, laanc_enabled boolean").write.parquet(f"{folder}/airports.parquet")
    return str(folder)


def test_a_filter_on_shapes_does_not_repeat_their_parse(spark):
    parsed = with_geometry(spark.createDataFrame([(1, None)], "grid_id long, shape string"), "shape", "g")
    once, kept = (df._jdf.queryExecution().optimizedPlan().toString().count("from_json") for df in (parsed, parsed.where("g IS NOT NULL")))
    assert once == kept > 0
