"""Point-in-polygon joins at scale.

A bare geometric predicate would make Spark fall back to a nested-loop join.
Instead both sides get a square tile key and the join is an equi-join on it:

* each polygon is cut into the tiles its bounding box touches; for every
  tile row it keeps only the edges that reach that row's latitude band,
  because a horizontal ray from a point in the band crosses no other edge;
* tiles that no edge touches are wholly inside or wholly outside: outside
  tiles are dropped and inside tiles match without any test;
* each point has exactly one tile, so no pair is produced twice;
* the exact test is an ``aggregate`` over the band's edges that counts ray
  crossings (odd = inside, which handles holes and multipolygons) and notes
  whether the point lies on an edge.  Cross products replace divisions.

``intersects`` is inside or on the boundary; ``within`` is inside and not on
any ring edge.  The polygon side is bounded by the polygon layer, not by the
point data; adaptive execution broadcasts it when its measured size is under
the broadcast threshold and otherwise keeps a shuffled hash/sort-merge join,
with skewed point tiles split by the adaptive skew-join rule.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propgrid.session import scratch_path
from propgrid.sources.sinks import write_table
from propgrid.sources.wkb import wkb_edges


EARTH_RADIUS = 6378137.0  # metres, as web mercator defines it
PAIRS_AT_ONCE = 1 << 20  # pairs that are compared as one array


def _closed(ring: Column) -> tuple[Column, Column]:
    """A ring's x and y, both with the first point appended when the last one differs from it."""
    x, y = ring["x"], ring["y"]
    is_open = (F.element_at(x, 1) != F.element_at(x, -1)) | (F.element_at(y, 1) != F.element_at(y, -1))
    return tuple(F.when(is_open, F.concat(c, F.slice(c, 1, 1))).otherwise(c) for c in (x, y))


def geometry_edges(geom: Column) -> Column:
    """All ring edges of a decoded geometry as ``array<struct<x1, y1, x2, y2>>``."""
    def ring_edges(r):
        xs, ys = _closed(r)
        n = F.greatest(F.size(xs) - 1, F.lit(0))
        return F.zip_with(
            F.arrays_zip(F.slice(xs, 1, n).alias("a"), F.slice(ys, 1, n).alias("b")),
            F.arrays_zip(F.slice(xs, 2, n).alias("a"), F.slice(ys, 2, n).alias("b")),
            lambda p, q: F.struct(p["a"].alias("x1"), p["b"].alias("y1"), q["a"].alias("x2"), q["b"].alias("y2")),
        )
    return F.flatten(F.transform(geom["rings"], ring_edges))


def point_test(px: Column, py: Column, edges: Column, finish=None) -> Column:
    """``struct<crossings int, on_edge boolean>`` of a point against a list of edges.

    ``finish`` maps that struct to the final value inside the same pass."""
    def step(acc, e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        straddles = (e["y1"] > py) != (e["y2"] > py)
        crosses = straddles & (((e["y2"] > e["y1"]) & (cross > 0)) | ((e["y2"] < e["y1"]) & (cross < 0)))
        on = ((cross == 0)
              & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
              & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))
        return F.struct((acc["crossings"] + F.when(crosses, 1).otherwise(0)).alias("crossings"),
                        (acc["on_edge"] | on).alias("on_edge"))
    # Only edges that reach the point's height can count, and few of them do.
    edges = F.filter(edges, lambda e: ((e["y1"] >= py) | (e["y2"] >= py)) & ((e["y1"] <= py) | (e["y2"] <= py)))
    init = F.struct(F.lit(0).alias("crossings"), F.lit(False).alias("on_edge"))
    if finish is None:
        return F.aggregate(edges, init, step)
    return F.aggregate(edges, init, step, finish)


def predicate_of(name: str):
    """Finisher turning the crossing count and edge flag into the named predicate."""
    if name == "intersects":
        return lambda acc: acc["on_edge"] | ((acc["crossings"] % 2) == 1)
    if name == "within":
        return lambda acc: ~acc["on_edge"] & ((acc["crossings"] % 2) == 1)
    if name == "inside_or_edge":
        return lambda acc: F.when(acc["on_edge"], F.lit(2)).otherwise(acc["crossings"] % 2)
    raise ValueError(f"unknown predicate {name}")


def prepare_polygons(layer: DataFrame, attrs: list[str], wkb_col: str = "geometry",
                     geom_col: str | None = None) -> DataFrame:
    """Polygon layer as (attributes, edges, bounding box); decodes WKB unless ``geom_col`` is given."""
    if geom_col is None:
        shape = layer.select(*attrs, wkb_edges(F.col(wkb_col)).alias("_s"))
        return shape.select(*attrs, *[F.col(f"_s.{c}").alias(f"_{c}") for c in ("edges", "minx", "miny", "maxx", "maxy")])
    g = layer.select(*attrs, F.col(geom_col).alias("_g"))
    g = g.select(*attrs, geometry_edges(F.col("_g")).alias("_edges"))
    xs = F.flatten(F.transform("_edges", lambda e: F.array(e["x1"], e["x2"])))
    ys = F.flatten(F.transform("_edges", lambda e: F.array(e["y1"], e["y2"])))
    return g.select(*attrs, "_edges", F.array_min(xs).alias("_minx"), F.array_min(ys).alias("_miny"),
                    F.array_max(xs).alias("_maxx"), F.array_max(ys).alias("_maxy"))


def default_tile_size(polys: DataFrame, per_extent: float = 1.0) -> float:
    """Median polygon extent divided by ``per_extent``: a polygon then spans a handful of
    tiles (or, for large regions, enough tiles that most are wholly inside).

    One small aggregate over the polygon layer (not the points)."""
    row = polys.agg(F.percentile_approx(F.greatest(F.col("_maxx") - F.col("_minx"),
                                                   F.col("_maxy") - F.col("_miny")), 0.5, 1000)).first()
    size = row[0] if row and row[0] else 1.0
    return float(size) / per_extent if size > 0 else 1.0


def tile_polygons(polys: DataFrame, attrs: list[str], tile: float) -> DataFrame:
    """One row per polygon and touched tile: ``_ix, _iy, _inner`` and the band's edges.

    ``_inner`` marks a tile with no edge on it whose centre is inside: every
    point of it matches.  Tiles with no edge whose centre is outside are dropped.
    """
    t = F.lit(tile)
    pad = tile * 1e-6  # a point's tile number may be rounded up
    rows = polys.select(*attrs, "_edges", "_minx", "_miny", "_maxx", "_maxy",
                        F.explode(F.sequence(F.floor(F.col("_miny") / t), F.floor(F.col("_maxy") / t))).alias("_iy"))
    lo_y, hi_y = F.col("_iy") * t - pad, (F.col("_iy") + 1) * t + pad
    rows = rows.withColumn("_band", F.filter("_edges", lambda e: (F.least(e["y1"], e["y2"]) <= hi_y)
                                              & (F.greatest(e["y1"], e["y2"]) >= lo_y)))
    rows = rows.drop("_edges").withColumn(
        "_ix", F.explode(F.sequence(F.floor(F.col("_minx") / t), F.floor(F.col("_maxx") / t))))
    lo_x, hi_x = F.col("_ix") * t - pad, (F.col("_ix") + 1) * t + pad
    # Edges whose bounding box touches the closed tile; none means the tile is
    # uniformly inside or outside.
    touching = F.exists("_band", lambda e: (F.least(e["x1"], e["x2"]) <= hi_x) & (F.greatest(e["x1"], e["x2"]) >= lo_x))
    centre = point_test(lo_x + t / 2, lo_y + t / 2, F.col("_band"))
    rows = rows.withColumn("_touch", touching).withColumn("_centre_in", (centre["crossings"] % 2) == 1)
    rows = rows.where(F.col("_touch") | F.col("_centre_in"))
    return rows.select(*attrs, "_ix", "_iy", "_minx", "_miny", "_maxx", "_maxy",
                       (~F.col("_touch")).alias("_inner"),
                       F.when(F.col("_touch"), F.col("_band")).alias("_band"))


def to_layer_crs(lon: Column, lat: Column, crs: str) -> tuple[Column, Column]:
    """Longitude and latitude in degrees as coordinates of a layer in EPSG:4326 or EPSG:3857 (web mercator)."""
    if crs == "EPSG:4326":
        return lon, lat
    if crs == "EPSG:3857":
        inside = F.when(F.abs(lat) < 90, lat)
        return (F.radians(lon) * EARTH_RADIUS,
                F.log(F.tan(F.lit(math.pi / 4) + F.radians(inside) / 2)) * EARTH_RADIUS)
    raise ValueError(f"unsupported layer coordinates: {crs}")


def matching_pairs(points: pa.Table, polygons: pa.Table, predicate: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of all points and polygons of one tile that match, ordered by point. The test is that of ``point_test``."""
    def numbers(table: pa.Table, name: str) -> np.ndarray:
        return pc.fill_null(table[name].cast(pa.float64()), np.nan).to_numpy()

    px, py = numbers(points, "_px"), numbers(points, "_py")
    minx, miny, maxx, maxy = (numbers(polygons, c) for c in ("_minx", "_miny", "_maxx", "_maxy"))
    inner = polygons["_inner"].to_numpy()
    bands = polygons["_band"].combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(bands), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    edges = [c.to_numpy(zero_copy_only=False) for c in bands.flatten().flatten()]
    found = [np.zeros((2, 0), np.int64)]
    rows = max(1, PAIRS_AT_ONCE // max(1, len(polygons)))
    for low in range(0, len(px) if len(polygons) else 0, rows):
        x, y = px[low:low + rows, None], py[low:low + rows, None]
        near = np.stack(np.nonzero((x >= minx) & (x <= maxx) & (y >= miny) & (y <= maxy)))
        near[0] += low
        # Pairs are cut where their edges fill a piece.
        pieces = np.cumsum(np.where(inner, 0, sizes)[near[1]]) // PAIRS_AT_ONCE
        for pair in np.split(near, np.flatnonzero(np.diff(pieces)) + 1, axis=1):
            count = np.where(inner, 0, sizes)[pair[1]]
            of = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(of)) + np.repeat(starts[pair[1]] - (np.cumsum(count) - count), count)
            (x1, y1, x2, y2), ex, ey = (e[at] for e in edges), px[pair[0]][of], py[pair[0]][of]
            cross = (x2 - x1) * (ey - y1) - (y2 - y1) * (ex - x1)
            crosses = ((y1 > ey) != (y2 > ey)) & np.where(y2 > y1, cross > 0, cross < 0)
            on = ((cross == 0) & (ex >= np.minimum(x1, x2)) & (ex <= np.maximum(x1, x2))
                  & (ey >= np.minimum(y1, y2)) & (ey <= np.maximum(y1, y2)))
            odd = np.bincount(of[crosses], minlength=len(count)) % 2 == 1
            edge = np.bincount(of[on], minlength=len(count)) > 0
            if predicate not in ("intersects", "within"):
                raise ValueError(f"unknown predicate {predicate}")
            found.append(pair[:, inner[pair[1]] | (odd | edge if predicate == "intersects" else odd & ~edge)])
    return tuple(np.concatenate(found, axis=1))


class PolygonIndex:
    """A tiled polygon layer ready to be joined with points.

    ``layer`` has WKB in ``wkb_col`` (or an already decoded struct in
    ``geom_col``); ``attrs`` are the attribute columns carried into matches.
    Points in degrees are projected to ``crs``, the coordinates of the layer.
    """

    def __init__(self, layer: DataFrame, attrs: list[str], wkb_col: str = "geometry",
                 geom_col: str | None = None, tile: float | None = None, cache: bool = False,
                 tiles_per_extent: float = 1.0, crs: str = "EPSG:4326", store: bool = False):
        self.attrs, self.crs = list(attrs), crs
        polys = prepare_polygons(layer, self.attrs, wkb_col, geom_col)
        if store:
            # Large layers are decoded once, not again for the tile size.
            spark = layer.sparkSession
            polys = spark.read.parquet(write_table(polys, scratch_path(spark, "polygons")))
        self.tile = float(tile) if tile else default_tile_size(polys, tiles_per_extent)
        self.tiles = tile_polygons(polys, self.attrs, self.tile)
        if cache:
            # Bounded by the polygon layer; reused by every join against it.
            self.tiles = self.tiles.persist()

    def _tiled(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Points with their coordinates in the layer's system and the tile that they lie in."""
        t = F.lit(self.tile)
        px, py = to_layer_crs(*[F.when(~F.isnan(F.col(c)), F.col(c)) for c in (x, y)], self.crs)
        # Points without coordinates match nothing; tiles drawn by hash keep them from meeting in one task.
        anywhere = F.pmod(F.xxhash64(*points.columns), F.lit(64))
        return points.withColumns({"_px": px, "_py": py}).withColumns(
            {"_pix": F.coalesce(F.floor(F.col("_px") / t), anywhere), "_piy": F.floor(F.coalesce(F.col("_py") / t, F.lit(0.0)))})

    def gather(self, points: DataFrame, out: str, x: str = "lon", y: str = "lat", predicate: str = "intersects") -> DataFrame:
        """Every point once, with the attributes of all polygons that it matches as an array (empty if none).

        Points and polygons of a tile are compared as arrays, so this form suits large tiles with many polygons.
        """
        tiled = self._tiled(points, x, y)
        places = T.ArrayType(T.StructType([self.tiles.schema[a] for a in self.attrs]))
        schema = T.StructType([*points.schema.fields, T.StructField(out, places)])
        names, attrs = points.columns, self.attrs

        def place(located: pa.Table, polygons: pa.Table) -> pa.Table:
            point, polygon = matching_pairs(located, polygons, predicate)
            ends = np.append(0, np.cumsum(np.bincount(point, minlength=len(located)))).astype(np.int32)
            matched = polygons.select(attrs).take(pa.array(polygon)).combine_chunks()
            found = pa.StructArray.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)
                                                for c in matched.columns], attrs)
            return located.select(names).append_column(out, pa.ListArray.from_arrays(ends, found))

        return tiled.groupBy("_pix", "_piy").cogroup(self.tiles.groupBy("_ix", "_iy")).applyInArrow(place, schema)

    def join(self, points: DataFrame, x: str = "lon", y: str = "lat", how: str = "left",
             predicate: str = "intersects") -> DataFrame:
        """Points joined to polygons; ``how`` is left, inner, left_semi or left_anti.

        NULL or NaN coordinates never match.  A point on a shared edge matches
        every touching polygon under ``intersects`` and none under ``within``.
        """
        pts = self._tiled(points, x, y)
        # Fresh names on the polygon side, so points derived from the same
        # source (cell centres of the regions themselves) never clash.
        tcols = [c for c in self.tiles.columns]
        tiles = self.tiles.select(*[F.col(c).alias(f"_pg{i}") for i, c in enumerate(tcols)])
        tc = {c: F.col(f"_pg{i}") for i, c in enumerate(tcols)}
        exact = point_test(F.col("_px"), F.col("_py"), tc["_band"], predicate_of(predicate))
        in_box = ((F.col("_px") >= tc["_minx"]) & (F.col("_px") <= tc["_maxx"])
                  & (F.col("_py") >= tc["_miny"]) & (F.col("_py") <= tc["_maxy"]))
        cond = ((F.col("_pix") == tc["_ix"]) & (F.col("_piy") == tc["_iy"]) & in_box
                & (tc["_inner"] | exact))
        joined = pts.join(tiles, cond, how)
        keep = [F.col(c) for c in points.columns]
        if how in ("left_semi", "left_anti"):
            return joined.select(*keep)
        return joined.select(*keep, *[tc[a].alias(a) for a in self.attrs])


def point_in_polygon_join(points: DataFrame, layer: DataFrame, attrs: list[str], how: str = "left",
                          predicate: str = "intersects", x: str = "lon", y: str = "lat",
                          wkb_col: str = "geometry", tile: float | None = None) -> DataFrame:
    """One-shot form of ``PolygonIndex(layer, attrs).join(points, ...)``."""
    return PolygonIndex(layer, attrs, wkb_col=wkb_col, tile=tile).join(points, x, y, how, predicate)


def first_match(matches: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """One row per key: the matched polygon with the lowest ``order`` value (NULLs when none).

    An aggregate, so the few duplicated boundary points combine map-side.
    """
    picked = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols if c != order]))
    out = matches.groupBy(key).agg(picked.alias("_m"))
    return out.select(key, *[F.col("_m._o").alias(order) if c == order else F.col("_m")[c].alias(c) for c in cols])
