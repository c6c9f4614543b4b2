"""Which cells lie wholly in a zone, on shapes that corners and centres alone would misjudge."""

import json

from pyspark.sql import functions as F

from skyfence.operators.dissolve import Dissolve
from skyfence.plans.zones import contained_cells
from tests.test_dissolve import D, box, frames, square


def test_notches_and_holes_cut_cells_out(spark):
    ring = [(0, 0), (6, 0), (6, 6), (0, 6), (0, 0)]
    slit = [(1.4, 0.2), (1.4, 0.8), (1.6, 0.8), (1.6, 0.2), (1.4, 0.2)]  # a hole within cell 11, off its centre and corners
    frame = json.dumps({"type": "Polygon", "coordinates": [[[-100 + x * D, 35 + y * D] for x, y in r] for r in (ring, [(x - 0.3, y) for x, y in slit])]})
    triangle = json.dumps({"type": "Polygon", "coordinates": [[[-100 + x * D, 35 + y * D] for x, y in [(3, 3), (5, 3), (3, 5), (3, 3)]]]})
    cut = json.dumps({"type": "Polygon", "coordinates": [[[-100 + x * D, 35 + y * D] for x, y in [(1, 0), (2, 0), (2, 1), (1, 0.9), (1, 0)]]]})
    cells, links = frames(spark, [(1, frame, 100, "Feet")], [(1, 7)])
    zones = Dissolve(spark, cells, links).zones()
    others = [(1, frame, 100, "Feet"), (10, square(0, 0), 100, "Feet"), (11, square(1, 0), 100, "Feet"), (12, square(5.5, 5), 100, "Feet"), (13, square(5, 5), 100, "feet"),
              (14, triangle, 100, "Feet"), (15, cut, 100, "Feet"), (16, box(2, 1, 4, 5), 100, "Feet"), (17, box(0, 0, 2, 2), 100, "Feet"), (18, square(5, 5), None, "Feet"), (19, None, 100, "Feet")]
    table = frames(spark, others, links=[(1, 7)])[0].withColumn("extra", F.lit(1))
    assert sorted(r["grid_id"] for r in contained_cells(zones, table).collect()) == [1, 10, 14, 16]
