"""Hand-made corridor, projection, length and polyline cases."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashscope.functions.polyline import BLOCK_PAIRS, decode_geometry
from crashscope.operators.corridor import box_cells, corridor_candidates, corridor_hits, crash_points, project_mercator
from crashscope.operators.geometry import route_length, route_segments
from crashscope.plans import given_routes

CRASH_SCHEMA = (
    "crash_id bigint, STATENAME string, YEAR int, LATITUDE double, LONGITUDE double, ped_age double, "
    "factor_label string, factor_color string, narrative string"
)

# A straight route along latitude 33.2 and crashes at known projected distances from it.
STRAIGHT = [(0, -87.56, 33.2), (1, -87.55, 33.2), (2, -87.54, 33.2)]
STRAIGHT_CRASHES = [
    (1, -87.55, 33.2),  # on the shared vertex: counted once
    (2, -87.555, 33.2007),  # 93.13 units
    (3, -87.555, 33.2008),  # 106.43 units, only 89 m on the ground
    (4, -87.5392, 33.2),  # 89.06 past the end, inside the round cap
    (5, -87.5392, 33.2007),  # 128.85: inside the box at 100, outside the cap
    (6, -87.55, 33.21),  # far away
    (7, -87.555, 33.2007),  # same place as 2: both count
    (8, float("nan"), float("nan")),  # never a hit
    (9, None, None),
    (10, 999.9999, 99.9999),
    (2, -87.555, 33.2007),  # a repeated row of crash 2
]
EXPECTED = {50: {1}, 100: {1, 2, 4, 7}, 200: {1, 2, 3, 4, 5, 7}}


def crashes_at(spark, rows):
    data = [(cid, "Alabama", 2020, lat, lon, 30.0, "Intersection", "#c53030", "text") for cid, lon, lat in rows]
    return spark.createDataFrame(data, CRASH_SCHEMA)


def vertices(spark, trip_id, coords):
    return spark.createDataFrame([(trip_id, seq, lon, lat) for seq, lon, lat in coords], "trip_id bigint, seq int, lon double, lat double")


def trips_with(spark, trip_id, buffer_m):
    return spark.createDataFrame([(trip_id, buffer_m)], "trip_id bigint, buffer_m int")


def hits_of(spark, coords, buffer_m, crash_rows=STRAIGHT_CRASHES):
    df = given_routes.corridor_join(vertices(spark, 1, coords), trips_with(spark, 1, buffer_m), crashes_at(spark, crash_rows))
    return sorted(r.crash_id for r in df.collect())


@pytest.mark.parametrize("buffer_m", [50, 100, 200])
def test_straight_corridor(spark, buffer_m):
    assert hits_of(spark, STRAIGHT, buffer_m) == sorted(EXPECTED[buffer_m])


def test_direction_and_repeated_vertices_do_not_matter(spark):
    reversed_route = [(i, lon, lat) for i, (_, lon, lat) in enumerate(reversed(STRAIGHT))]
    repeated = [(0, -87.56, 33.2), (1, -87.56, 33.2), (2, -87.55, 33.2), (3, -87.55, 33.2), (4, -87.54, 33.2)]
    back_and_forth = [*STRAIGHT, (3, -87.55, 33.2), (4, -87.54, 33.2)]
    for route in (reversed_route, repeated, back_and_forth):
        assert hits_of(spark, route, 100) == sorted(EXPECTED[100])


def test_zero_radius_and_single_vertex_have_no_hits(spark):
    assert hits_of(spark, STRAIGHT, 0) == []
    assert hits_of(spark, STRAIGHT[:1], 100) == []


def test_projection_and_length(spark):
    crashes = crashes_at(spark, [(1, -87.56, 33.2)])
    row = project_mercator(crashes).first()
    assert row.x == pytest.approx(-9747134.61, abs=0.01)
    assert row.y == pytest.approx(3921880.81, abs=0.01)
    length = route_length(route_segments(vertices(spark, 1, STRAIGHT))).first()
    assert length.distance_km == 2.2


def test_exactly_at_the_radius_is_not_a_hit(spark):
    points = spark.createDataFrame([(1, 0.0, 100.0), (2, 0.0, 99.999), (3, 150.0, 0.0), (4, 149.0, 0.0)], "crash_id bigint, x double, y double")
    segments = spark.createDataFrame([(1, 100, -50.0, 0.0, 50.0, 0.0)], "trip_id bigint, buffer_m int, x1 double, y1 double, x2 double, y2 double")
    got = sorted(r.crash_id for r in corridor_hits(points, segments, ["trip_id"]).collect())
    assert got == [2, 4]


def test_grid_paths_and_cell_sizes_agree(spark, sf001):
    from crashscope.sources import tables as src

    rv, trips, crashes = (src.read_route_vertices(spark, sf001), src.read_trips(spark, sf001), src.read_crashes(spark, sf001))
    segments = given_routes.radius_segments(rv, trips)
    points = crash_points(crashes)
    base = sorted(corridor_hits(points, segments, ["trip_id"]).collect())
    assert len(base) > 0
    shuffled = sorted(corridor_hits(points, segments, ["trip_id"], max_broadcast_rows=0, rows_per_task=5).collect())
    assert shuffled == base
    for cell in (137.0, 5000.0):
        assert sorted(corridor_hits(points, segments, ["trip_id"], cell=cell).collect()) == base


def test_tasks_follow_the_pairs_of_crash_and_segment(spark, monkeypatch):
    from crashscope.operators import corridor

    monkeypatch.setattr(corridor, "PAIRS_PER_TASK", 2_000)
    points = spark.range(200).selectExpr("id as crash_id", "id * 5.0D as x", "50.0D as y")
    segments = spark.range(200).selectExpr("id as trip_id", "100 as buffer_m", "10.0D as x1", "id / 10.0D as y1", "900.0D as x2", "id / 10.0D as y2")
    hits = corridor_hits(points, segments, ["trip_id"], max_broadcast_rows=0, rows_per_task=20)
    assert hits.count() == corridor_hits(points, segments, ["trip_id"]).count()
    assert hits.rdd.getNumPartitions() >= 200 * 200 // 2_000


def test_angles_are_only_worked_out_for_crashes_within_the_radius(spark):
    points = spark.range(9).selectExpr("id as crash_id", "id * 20.0D as x", "50.0D as y")
    segments = spark.createDataFrame([(1, 100, 0.0, 0.0, 50.0, 0.0)], "trip_id bigint, buffer_m int, x1 double, y1 double, x2 double, y2 double")
    hits = corridor_hits(points, segments, ["trip_id"], chords_per_quarter=16)
    plan = hits._jdf.queryExecution().optimizedPlan().toString().upper()
    assert "ATAN2" in plan
    assert not any("ATAN2" in line for line in plan.splitlines() if "JOIN " in line or "FILTER " in line)
    assert sorted(r.crash_id for r in hits.collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_hits_grow_with_radius(spark, sf001):
    rows = {(r.trip_id, r.buffer_m): r.deaths for r in given_routes.hits_by_buffer_width(
        __import__("crashscope.sources.tables", fromlist=["x"]).read_route_vertices(spark, sf001),
        __import__("crashscope.sources.tables", fromlist=["x"]).read_crashes(spark, sf001),
    ).collect()}
    for (trip, width), deaths in rows.items():
        for wider in (100, 200, 400):
            if wider > width:
                assert rows[(trip, wider)] >= deaths


def test_polygon_buffer_only_differs_near_the_edge(spark):
    r = 100.0
    step = math.pi / 32
    # Beyond the end of a segment along +x: corner and mid-chord directions.
    corner = (r - 0.1, 0.0)
    mid = ((r - 0.1) * math.cos(step / 2), (r - 0.1) * math.sin(step / 2))
    deep = (r * 0.99, 0.0)
    pts = [(1, 50 + corner[0], corner[1]), (2, 50 + mid[0], mid[1]), (3, 50 + deep[0], deep[1]), (4, 0.0, 99.9)]
    points = spark.createDataFrame(pts, "crash_id bigint, x double, y double")
    segments = spark.createDataFrame([(1, 100, -50.0, 0.0, 50.0, 0.0)], "trip_id bigint, buffer_m int, x1 double, y1 double, x2 double, y2 double")
    exact = sorted(r.crash_id for r in corridor_hits(points, segments, ["trip_id"]).collect())
    poly = sorted(r.crash_id for r in corridor_hits(points, segments, ["trip_id"], chords_per_quarter=16).collect())
    assert exact == [1, 2, 3, 4]
    assert poly == [1, 3, 4]


def decode(spark, geometry):
    df = spark.createDataFrame([(geometry,)], "g string")
    return decode_geometry(df, "g", "v").first().v


def test_polyline_examples(spark):
    got = decode(spark, "_p~iF~ps|U_ulLnnqC_mqNvxq`@")
    assert [(p.lat, p.lon) for p in got] == [(38.5, -120.2), (40.7, -120.95), (43.252, -126.453)]
    assert [(p.lat, p.lon) for p in decode(spark, "_ksiE~pluO?o}@?o}@")] == [(33.2, -87.56), (33.2, -87.55), (33.2, -87.54)]
    assert len(decode(spark, "_ksiE~pluO")) == 1
    assert decode(spark, "_ksiE~plu") is None
    assert decode(spark, "oops") is None


def encode(points):
    """Plain polyline encoder used only to build test input."""
    out, prev = [], (0, 0)
    for lat, lon in points:
        cur = (round(lat * 1e5), round(lon * 1e5))
        for delta in (cur[0] - prev[0], cur[1] - prev[1]):
            v = ~(delta << 1) if delta < 0 else delta << 1
            while v >= 0x20:
                out.append(chr((0x20 | (v & 0x1F)) + 63))
                v >>= 5
            out.append(chr(v + 63))
        prev = cur
    return "".join(out)


coords = st.tuples(st.integers(-8_999_999, 8_999_999), st.integers(-17_999_999, 17_999_999))


@settings(max_examples=20, deadline=None)
@given(st.lists(coords, min_size=0, max_size=12))
def test_decoding_inverts_encoding(spark, pts):
    points = [(a / 1e5, b / 1e5) for a, b in pts]
    got = decode(spark, encode(points))
    assert [(p.lat, p.lon) for p in got] == points


@pytest.mark.parametrize("n", [1, BLOCK_PAIRS - 1, BLOCK_PAIRS, BLOCK_PAIRS + 1, 3 * BLOCK_PAIRS + 17])
def test_decoding_long_routes_across_blocks(spark, n):
    points = [((i * 7919 % 17_999_999 - 8_999_999) / 1e5, (i * 104729 % 35_999_999 - 17_999_999) / 1e5) for i in range(n)]
    got = decode(spark, encode(points))
    assert [p.seq for p in got] == list(range(n))
    assert [(p.lat, p.lon) for p in got] == points


def test_skew_join_splits_hot_keys_and_keeps_rows(spark):
    from crashscope.operators.execution import skew_join

    left = spark.range(1000).select(F.col("id").alias("trip_id"), F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    right = spark.createDataFrame([("hot", 1.0), ("3", 2.0), ("missing", 3.0)], "k string, v double")
    plain = sorted(left.join(right, "k", "left").collect())
    salted = sorted(skew_join(left, right, ["k"], "left", salt_from="trip_id", rows_per_task=50).select(*left.columns, "v").collect())
    assert [tuple(r) for r in salted] == [tuple(r) for r in sorted(left.join(right, "k", "left").select(*left.columns, "v").collect())]
    assert len(plain) == 1000


def test_numbering_within_a_hot_key_matches_a_window(spark):
    from pyspark.sql import Window

    from crashscope.operators.execution import number_within

    ids = spark.range(50000)
    df = ids.select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 97).alias("trip_id"),
        (F.col("id") * 7919 % 1000003).alias("crash_id"),
    ).dropDuplicates(["trip_id", "crash_id"])
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("trip_id").orderBy("crash_id")).cast("int"))
    got = number_within(df, "trip_id", "crash_id").select(*want.columns)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_candidate_paths_agree(spark, sf001):
    from crashscope.operators.corridor import corridor_candidates
    from crashscope.sources import tables as src

    rv, trips, crashes = (src.read_route_vertices(spark, sf001), src.read_trips(spark, sf001), src.read_crashes(spark, sf001))
    segments = given_routes.radius_segments(rv, trips)
    points = crash_points(crashes)
    base = sorted(corridor_candidates(points, segments, ["trip_id"]).collect())
    shuffled = sorted(corridor_candidates(points, segments, ["trip_id"], max_broadcast_rows=0, rows_per_task=5).collect())
    assert len(base) > 0 and shuffled == base


def test_hybrid_numbering_matches_a_window(spark):
    from pyspark.sql import Window

    from crashscope.operators.execution import number_rows

    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 97).alias("trip_id"),
        (F.col("id") * 7919 % 1000003).alias("crash_id"),
    ).dropDuplicates(["trip_id", "crash_id"])
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("trip_id").orderBy("crash_id")).cast("int"))
    for limit in (1000, 10**9):
        got = number_rows(df, "trip_id", "crash_id", rows_per_task=limit).select(*want.columns)
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_huge_route_segments_match_the_window(spark, sf001):
    from crashscope.sources import tables as src

    rv = src.read_route_vertices(spark, sf001)
    want = route_segments(rv)
    got = route_segments(rv, vertices_per_task=5)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_candidates_of_short_and_very_long_segments(spark):
    # Made-up points and segments over a country; long segments use larger cells.
    draw = random.Random(3)
    places = [(i, draw.uniform(0, 2e6), draw.uniform(0, 1e6)) for i in range(1500)]
    starts = [(draw.uniform(0, 2e6), draw.uniform(0, 1e6)) for _ in range(60)]
    lines = [(1, i, 400, x, y, x + draw.uniform(-1, 1) * 10.0 ** (i % 7), y + draw.uniform(-1, 1) * 10.0 ** (i % 7)) for i, (x, y) in enumerate(starts)]
    lines.append((1, 99, 400, 0.0, 0.0, 1e6, 0.0))
    points = spark.createDataFrame([*places, places[0]], "crash_id bigint, x double, y double")
    segments = spark.createDataFrame(lines, "trip_id bigint, seq int, buffer_m int, x1 double, y1 double, x2 double, y2 double")
    want = {
        (1, seq, i)
        for _, seq, r, ax, ay, bx, by in lines
        for i, x, y in places
        if min(ax, bx) - r <= x <= max(ax, bx) + r and min(ay, by) - r <= y <= max(ay, by) + r
    }
    for limit in (500_000, 0):
        found = corridor_candidates(points, segments, ["trip_id"], max_broadcast_rows=limit, rows_per_task=50).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    cells = box_cells(segments, "buffer_m").groupBy("seq").count()
    assert cells.agg(F.max("count")).first()[0] <= 17 * 17
