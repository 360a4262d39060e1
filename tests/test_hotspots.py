"""Hotspots against all pairs of crashes."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashscope.functions.geo import EARTH_RADIUS
from crashscope.operators.components import connected_components
from crashscope.operators.hotspots import _around, crash_hotspots
from crashscope.sources.tables import read_crashes

SCHEMA = "crash_id bigint, LATITUDE double, LONGITUDE double, YEAR int, factor_label string"


def plain_hotspots(rows):
    """Clusters by comparing every pair; rows are distinct (crash_id, lat, lon, year, label)."""
    rows = {r[0]: r for r in rows if r[1] is not None and abs(r[1]) < 90 and abs(r[2]) <= 180 and (r[1], r[2]) != (0, 0)}
    place = {i: (EARTH_RADIUS * math.radians(r[2]), EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(r[1]) / 2))) for i, r in rows.items()}
    order = sorted(place, key=place.get)
    near = {i: [i] for i in place}
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            if place[j][0] - place[i][0] >= 200:
                break
            if math.dist(place[i], place[j]) < 200:
                near[i].append(j)
                near[j].append(i)
    cores = {i for i in near if len(near[i]) >= 3}
    spot = {}
    for i in sorted(cores):
        todo = [] if i in spot else [i]
        while todo:
            j = todo.pop()
            if j not in spot:
                spot[j] = i
                todo += [k for k in near[j] if k in cores]
    for i in place.keys() - cores:
        if close := [j for j in near[i] if j in cores]:
            spot[i] = spot[min(close, key=lambda j: (math.dist(place[i], place[j]), j))]
    found = {}
    for s in set(spot.values()):
        members = [rows[i] for i in spot if spot[i] == s]
        labels = Counter(r[4] for r in members if r[4] is not None)
        top = min(labels, key=lambda k: (-labels[k], k)) if labels else None
        found[s] = (len(members), min(r[3] for r in members), max(r[3] for r in members), top, *(sum(r[c] for r in members) / len(members) for c in (1, 2)))
    return found


def assert_hotspots(crashes, rows):
    found = {r.hotspot_id: r for r in crash_hotspots(crashes).collect()}
    want = plain_hotspots(rows)
    assert found.keys() == want.keys()
    for s, (deaths, first, last, top, lat, lon) in want.items():
        r = found[s]
        assert (r.deaths, r.first_year, r.last_year, r.top_factor) == (deaths, first, last, top)
        assert math.isclose(r.lat, lat, rel_tol=1e-9) and math.isclose(r.lon, lon, rel_tol=1e-9)


def degrees(metres):
    return math.degrees(metres / EARTH_RADIUS)


@pytest.mark.parametrize("spread", [600, 4000])
def test_hotspots_match_all_pairs(spark, spread):
    draw = random.Random(spread)
    rows = [(i, degrees(draw.uniform(1, spread)), degrees(draw.uniform(1, spread) - spread / 2), 2016 + i % 9, draw.choice(["a", "b", None])) for i in range(400)]
    rows += [(1000 + i, *rows[i % 3][1:]) for i in range(60)]  # many deaths at one place
    odd = [(2000, None, None, 2020, "a"), (2001, 99.9999, 999.9999, 2020, "a"), *((3000 + i, 0.0, 0.0, 2020, "a") for i in range(5))]
    assert_hotspots(spark.createDataFrame([*rows, *odd, rows[0], rows[1]], SCHEMA), [*rows, *odd])


def test_borders_ties_and_chains(spark):
    def at(crash_id, east):
        return crash_id, 0.0, 10 + degrees(east), 2020, None

    left, right = [at(i, 0) for i in (5, 6, 7)], [at(i, 300) for i in (1, 2, 3)]
    between, alone = at(9, 150), at(20, 5000)  # the first links both groups
    pair = [at(30, 9000), at(31, 9100)]
    chain = [at(40 + i, 20_000 + 150 * i) for i in range(9)]
    rows = [*left, *right, between, alone, *pair, *chain]
    assert_hotspots(spark.createDataFrame(rows, SCHEMA), rows)
    assert crash_hotspots(spark.createDataFrame([alone, *pair], SCHEMA)).count() == 0
    assert crash_hotspots(spark.createDataFrame([], SCHEMA)).count() == 0


def test_points_are_copied_to_few_tiles(spark):
    cells = spark.range(-40, 40).selectExpr("id as cx").crossJoin(spark.range(-40, 40).selectExpr("id as cy"))
    assert _around(cells).count() < 2 * cells.count()


def test_hotspots_of_the_crash_table(spark, sf0001):
    crashes = read_crashes(spark, sf0001)
    rows = crashes.select("crash_id", "LATITUDE", "LONGITUDE", "YEAR", "factor_label").distinct().collect()
    assert_hotspots(crashes, [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows])


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = connected_components(spark.createDataFrame([*links, *links, (None, 3)], "a long, b long")).collect()
    want = {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200, 202: 200}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(x):
        seen.add(1)
        return x

    links = spark.range(1, 51).select(F.udf(counted, "long").asNondeterministic()("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {1}
    assert seen.value == 50
