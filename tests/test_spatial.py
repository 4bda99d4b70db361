import struct

import numpy as np
import pyarrow as pa

from propgrid.operators.spatial import PolygonIndex, first_match


def wkb_polygon(*rings):
    out = [struct.pack("<BII", 1, 3, len(rings))]
    for ring in rings:
        out.append(struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", x, y) for x, y in ring))
    return bytes(b"".join(out))


def square(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return pts[::-1] if clockwise else pts


def layer(spark):
    rows = [("A", wkb_polygon(square(0, 0, 1, 1))), ("B", wkb_polygon(square(1, 0, 2, 1))),
            ("H", wkb_polygon(square(3, 0, 6, 3), square(4, 1, 5, 2, clockwise=True)))]
    return spark.createDataFrame(rows, "zid string, geometry binary")


POINTS = [(1, 1.0, 0.5), (2, 3.5, 1.0), (3, 4.5, 1.5), (4, 4.0, 1.5), (5, None, None), (6, 10.0, 10.0),
          (7, float("nan"), 0.5), (8, 0.0, 0.0)]


def points(spark):
    return spark.createDataFrame(POINTS, "pid long, lon double, lat double")


def pairs(df):
    return sorted((r.pid, r.zid) for r in df.collect())


def test_boundaries_holes_and_missing(spark):
    idx = PolygonIndex(layer(spark), ["zid"], tile=0.7)
    inter = pairs(idx.join(points(spark), how="left", predicate="intersects"))
    assert inter == sorted([(1, "A"), (1, "B"), (2, "H"), (3, None), (4, "H"), (5, None), (6, None), (7, None),
                            (8, "A")])
    within = pairs(idx.join(points(spark), how="inner", predicate="within"))
    assert within == [(2, "H")]
    semi = sorted(r.pid for r in idx.join(points(spark), how="left_semi").collect())
    assert semi == [1, 2, 4, 8]
    one = {r.pid: r.zid for r in first_match(idx.join(points(spark)), "pid", "zid", ["zid"]).collect()}
    assert one[1] == "A" and one[5] is None


def test_ring_that_is_not_closed(spark):
    ring = wkb_polygon(square(0, 0, 1, 1)[:-1])  # the last point shares its x with the first
    shapes = spark.createDataFrame([("A", ring)], "zid string, geometry binary")
    inside = spark.createDataFrame([(1, 0.5, 0.5), (2, 1.5, 0.5)], "pid long, lon double, lat double")
    assert pairs(PolygonIndex(shapes, ["zid"], tile=0.7).join(inside, how="inner")) == [(1, "A")]


def test_tile_size_does_not_change_matches(spark):
    base = pairs(PolygonIndex(layer(spark), ["zid"], tile=0.3).join(points(spark)))
    for t in (0.25, 1.0, 5.0, None):
        assert pairs(PolygonIndex(layer(spark), ["zid"], tile=t).join(points(spark))) == base


def brute_force(px, py, rings):
    cr = np.zeros(len(px), int)
    on = np.zeros(len(px), bool)
    for r in rings:
        x, y = np.array(r["x"]), np.array(r["y"])
        for i in range(len(x) - 1):
            x1, y1, x2, y2 = x[i], y[i], x[i + 1], y[i + 1]
            with np.errstate(invalid="ignore"):
                c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                cr += ((y1 > py) != (y2 > py)) & (((y2 > y1) & (c > 0)) | ((y2 < y1) & (c < 0)))
                on |= (c == 0) & (px >= min(x1, x2)) & (px <= max(x1, x2)) & (py >= min(y1, y2)) & (py <= max(y1, y2))
    return cr % 2 == 1, on


def test_points_in_degrees_match_a_layer_in_web_mercator(spark):
    # One degree of longitude is 111,319.49 m; latitudes 0 and 40 lie at 0 and 4,865,942.28 m.
    zones = spark.createDataFrame([("M", wkb_polygon(square(0, 0, 111319.49, 4865942.28)))], "zid string, geometry binary")
    rows = [(1, 0.5, 39.999), (2, 0.5, 40.001), (3, 1.001, 20.0), (4, 0.999, 0.001), (5, None, 1.0), (6, 0.5, 90.0)]
    located = spark.createDataFrame(rows, "pid long, lon double, lat double")
    assert pairs(PolygonIndex(zones, ["zid"], crs="EPSG:3857").join(located, how="inner")) == [(1, "M"), (4, "M")]


def test_gathered_matches_equal_joined_ones(spark):
    squares = [(f"s{i}{j}", wkb_polygon(square(i, j, i + 1, j + 1))) for i in range(3) for j in range(3)]
    index = PolygonIndex(spark.createDataFrame(squares, "zid string, geometry binary"), ["zid"])
    found = {r.pid: sorted(p.zid for p in r.places or []) for r in index.gather(points(spark), "places").collect()}
    assert found == {1: ["s00", "s10"], 2: [], 3: [], 4: [], 5: [], 6: [], 7: [], 8: ["s00"]}
    assert pairs(index.join(points(spark), how="inner")) == [(pid, zid) for pid, ids in sorted(found.items()) for zid in ids]
