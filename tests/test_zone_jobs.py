"""Jobs over hexagon cells and zones, on rows with known answers."""

import json
import math
import random
import struct
from propgrid.operators.hotspots import hotspots
from propgrid.plans.spatial_jobs import zone_label_coverage


def square(x0, y0, x1, y1):
    points = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<dd", *p) for p in points)


def test_hotspots_equal_a_direct_count(spark):
    rng = random.Random(3)
    value = {(q, r): float(rng.randint(1, 6)) for q in range(-6, 7) for r in range(-6, 7) if rng.random() < 0.6}
    value[90, 90] = 6.0  # no neighbour
    df = spark.createDataFrame([(f"{q}_{r}", q, r, v) for (q, r), v in value.items()], "cell_id string, q long, r long, v double")
    n, mean = len(value), sum(value.values()) / len(value)
    spread = math.sqrt(sum((v - mean) ** 2 for v in value.values()) / n)
    rows = hotspots(df, "v").collect()
    assert len(rows) == n and {r.cluster for r in rows} == {"good", "poor", "none"}
    for row in rows:
        q, r = map(int, row.cell_id.split("_"))
        near = [value[q + a, r + b] for a in (-1, 0, 1) for b in (-1, 0, 1) if abs(a + b) < 2 and (q + a, r + b) in value]
        k, local = len(near), sum(near) / len(near)
        z = k * (local - mean) / (spread * math.sqrt(k * (n - k) / (n - 1)))
        assert row.n_cells == k and math.isclose(row.local_score, local) and math.isclose(row.z, z, abs_tol=1e-9)
        assert row.cluster == ("none" if k == 1 or abs(z) < 1.96 else "good" if z > 0 else "poor")


def test_hotspots_of_equal_or_single_cells_have_no_z(spark):
    for rows in ([("a", 0, 0, 2.0)], [("a", 0, 0, 2.0), ("b", 5, 5, 2.0)]):
        found = hotspots(spark.createDataFrame(rows, "cell_id string, q long, r long, v double"), "v").collect()
        assert len(found) == len(rows) and all(r.z is None and r.cluster == "none" for r in found)


def test_label_coverage_keeps_empty_zones(spark):
    zones = spark.createDataFrame([("01", square(0, 0, 1, 1)), ("02", square(1, 0, 2, 1))], "zone string, geometry binary")
    points = spark.createDataFrame([(0.5, 0.5, "Good"), (0.6, 0.5, "good"), (1.0, 0.5, "Good"), (None, 0.5, "Good")],
                                   "lon double, lat double, condition_cat string")
    rows = zone_label_coverage(points, zones, "zone").collect()
    assert {tuple(r) for r in rows} == {("01", 2, 1, 50.0), ("02", 0, 0, None)}
