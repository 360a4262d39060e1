"""Greedy marker clusters against a plain sequential walk."""

import math

import pytest
from pyspark.sql import functions as F

from crashscope.functions.geo import EARTH_RADIUS
from crashscope.operators.greedy_clusters import greedy_clusters
from crashscope.operators.filters import View, valid_coordinates, view_rows
from crashscope.operators.greedy_clusters import greedy_marker_clusters
from crashscope.sources.tables import read_crashes


def lon_at_pixels(px, zoom):
    """Longitude whose projected x is px screen pixels east of 0 at a zoom level."""
    world = 2 * math.pi * EARTH_RADIUS
    return math.degrees(px * world / (256 * 2**zoom) / EARTH_RADIUS)


def walk(pixels):
    """Points per cluster of the sequential walk: each point joins the nearest seed within 80 pixels or starts a cluster."""
    seeds: dict[float, int] = {}
    for x in pixels:
        near = min(seeds, key=lambda seed: abs(seed - x), default=None)
        if near is not None and abs(near - x) <= 80:
            seeds[near] += 1
        else:
            seeds[x] = 1
    return sorted(seeds.values())


@pytest.mark.parametrize("pixels", [(0, 70, 140), (70, 0, 140), (0, 50, 100, 170), (170, 100, 50, 0), (500, 335, 410, 250, 90, 172, 15)])
def test_walk_in_source_order(spark, pixels):
    zoom = 10
    points = [(i, 0.0, lon_at_pixels(px + 0.5, zoom)) for i, px in enumerate(pixels)]
    df = spark.createDataFrame(points, "crash_id bigint, LATITUDE double, LONGITUDE double")
    assert sorted(r.points for r in greedy_clusters(df, zooms=[zoom]).collect()) == walk(pixels)


def test_the_middle_point_decides():
    assert walk((0, 70, 140)) == [1, 2] and walk((70, 0, 140)) == [3]


def test_counts_add_up_per_zoom(spark, sf001):
    crashes = read_crashes(spark, sf001)
    view = View("Alabama")
    valid = view_rows(crashes, view, "LATITUDE", "LONGITUDE").filter(valid_coordinates()).count()
    sums = greedy_marker_clusters(crashes, view).groupBy("zoom").agg(F.sum("points").alias("n")).collect()
    assert len(sums) == 19
    assert all(r.n == valid for r in sums)
