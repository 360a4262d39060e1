"""Greedy marker clusters: how an interactive map gathers markers within 80 pixels.

The browser map walks the markers in order and drops each one into the first
existing cluster whose seed lies within the radius, or starts a new cluster
there. That walk is sequential, so it runs in pandas, but on bounded groups:

1. every point goes to a fine cell of ``fine_px`` screen pixels at each zoom,
   and the cells are counted in Spark (a crowded block of the map becomes a
   handful of weighted cells, however many crashes it holds);
2. cells are grouped by map tile of ``tile_px`` pixels, so a group never holds
   more than (tile_px / fine_px)^2 cells;
3. within a tile the cells are walked in order of their first crash_id (the
   source order) and clustered greedily, using a grid of radius-sized buckets
   to find the nearest seed.

Clusters do not cross tile edges, and positions are rounded to the fine cell
(a fraction of the radius); counts always add up to the view's valid points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.functions.geo import CLUSTER_CELL_PX, DEFAULT_ZOOMS, EARTH_RADIUS
from crashscope.operators.filters import View, view_rows
from crashscope.operators.layers import projected_points

FINE_PX = 8
TILE_PX = 1024

CLUSTER_SCHEMA = "zoom int, tx bigint, ty bigint, cluster int, points bigint, lat double, lon double, seed_px double, seed_py double"


def make_greedy(radius_px: float):
    """The per-partition clustering function, defined inside this call so that
    Spark ships it to the Python workers by value, with no import of this package.

    Rows arrive sorted by tile and first_id; the function keeps the clusters of
    one tile at a time and emits them when the next tile starts.
    """

    columns = ("zoom", "tx", "ty", "cluster", "points", "lat", "lon", "seed_px", "seed_py")

    def cluster_tile(key, px, py, n, slat, slon, out) -> None:
        """Greedy pass over one tile's cells (already in first_id order); appends to out."""
        seeds_x: list[float] = []
        seeds_y: list[float] = []
        counts: list[int] = []
        lat_sum: list[float] = []
        lon_sum: list[float] = []
        buckets: dict[tuple[int, int], list[int]] = {}
        r2 = radius_px * radius_px
        for i in range(len(px)):
            x, y = px[i], py[i]
            bx, by = math.floor(x / radius_px), math.floor(y / radius_px)
            best, best_d = -1, r2
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    for c in buckets.get((bx + dx, by + dy), ()):
                        d = (seeds_x[c] - x) ** 2 + (seeds_y[c] - y) ** 2
                        if d <= best_d:
                            best, best_d = c, d
            if best < 0:
                best = len(seeds_x)
                seeds_x.append(x)
                seeds_y.append(y)
                counts.append(0)
                lat_sum.append(0.0)
                lon_sum.append(0.0)
                buckets.setdefault((bx, by), []).append(best)
            counts[best] += int(n[i])
            lat_sum[best] += slat[i]
            lon_sum[best] += slon[i]
        for k in range(len(counts)):
            out.append((key[0], key[1], key[2], k, counts[k], lat_sum[k] / counts[k], lon_sum[k] / counts[k], seeds_x[k], seeds_y[k]))

    def frame(rows) -> pd.DataFrame:
        df = pd.DataFrame.from_records(rows, columns=columns)
        return df.astype({"zoom": "int32", "tx": "int64", "ty": "int64", "cluster": "int32", "points": "int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None  # (key, arrays) of a tile that may continue in the next batch
        for batch in batches:
            out: list[tuple] = []
            z, tx, ty = batch["zoom"].to_numpy(), batch["tx"].to_numpy(), batch["ty"].to_numpy()
            arrays = [batch[c].to_numpy() for c in ("px", "py", "n", "sum_lat", "sum_lon")]
            change = np.flatnonzero((z[1:] != z[:-1]) | (tx[1:] != tx[:-1]) | (ty[1:] != ty[:-1])) + 1
            bounds = [0, *change.tolist(), len(z)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                key = (int(z[a]), int(tx[a]), int(ty[a]))
                part = [arr[a:b] for arr in arrays]
                if carry is not None:
                    if carry[0] == key:
                        part = [np.concatenate([c, p]) for c, p in zip(carry[1], part)]
                    else:
                        cluster_tile(carry[0], *carry[1], out)
                    carry = None
                if b == len(z):
                    carry = (key, part)
                else:
                    cluster_tile(key, *part, out)
            if out:
                yield frame(out)
        if carry is not None:
            out = []
            cluster_tile(carry[0], *carry[1], out)
            yield frame(out)

    return run


def greedy_clusters(
    points: DataFrame,
    zooms: Sequence[int] = DEFAULT_ZOOMS,
    radius_px: float = CLUSTER_CELL_PX,
    fine_px: int = FINE_PX,
    tile_px: int = TILE_PX,
) -> DataFrame:
    """Greedy clusters of distinct points (crash_id, LATITUDE, LONGITUDE) per zoom."""
    world = 2 * math.pi * EARTH_RADIUS
    zoom_array = F.array(*[F.lit(int(z)) for z in zooms])
    pix = projected_points(points).select(
        "crash_id", "LATITUDE", "LONGITUDE", "x", "y", F.explode(zoom_array).alias("zoom")
    )
    scale = F.lit(256.0) * F.pow(F.lit(2.0), F.col("zoom")) / F.lit(world)
    pix = pix.withColumn("px", F.col("x") * scale).withColumn("py", -F.col("y") * scale)
    cells = pix.groupBy("zoom", F.floor(F.col("px") / fine_px).alias("fx"), F.floor(F.col("py") / fine_px).alias("fy")).agg(
        F.avg("px").alias("px"),
        F.avg("py").alias("py"),
        F.min("crash_id").alias("first_id"),
        F.count("*").alias("n"),
        F.sum("LATITUDE").alias("sum_lat"),
        F.sum("LONGITUDE").alias("sum_lon"),
    )
    tiled = cells.select(
        F.col("zoom").cast("int").alias("zoom"),
        F.floor(F.col("px") / tile_px).alias("tx"),
        F.floor(F.col("py") / tile_px).alias("ty"),
        "px",
        "py",
        "first_id",
        "n",
        "sum_lat",
        "sum_lon",
    )

    ordered = tiled.repartition("zoom", "tx", "ty").sortWithinPartitions("zoom", "tx", "ty", "first_id")
    return ordered.mapInPandas(make_greedy(radius_px), CLUSTER_SCHEMA)


def greedy_marker_clusters(crashes: DataFrame, view: View = View(), zooms: Sequence[int] = DEFAULT_ZOOMS) -> DataFrame:
    """Greedy clusters of a view's distinct crashes with valid coordinates."""
    rows = view_rows(crashes, view, "LATITUDE", "LONGITUDE")
    clusters = greedy_clusters(rows, zooms)
    return clusters.select("zoom", "tx", "ty", "cluster", "points", "lat", "lon")
