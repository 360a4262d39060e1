"""The corridor join: every crash strictly within a route's radius, once per route.

A crash hits a route when its projected point lies closer than the radius to
some segment: with dx = x2 - x1 and dy = y2 - y1, t is the projection of the
point on the segment clamped to [0, 1] (0 for a zero-length segment) and the
distance is hypot(x - x1 - t dx, y - y1 - t dy). Exactly the radius is a miss.

Plan. Spark has no spatial join, and a theta join would compare every crash
with every segment. Instead both sides get grid cells of side ``cell``:

* each crash point takes the one cell it lies in;
* each segment is cut into pieces no longer than ``cell``, and each piece's
  box, padded by the radius, lists the cells it touches. The union of those
  cells covers the corridor, and cutting keeps a long diagonal segment from
  listing the whole square its box would span.

An equi-join on the cell finds the candidates and the exact distance test
refines them. The segment side is broadcast when its measured row count is
under ``max_broadcast_rows``, so the crash table is never shuffled; otherwise
both sides are shuffled on the cell, and cells in which very many pairs meet are
split on both sides, crashes by crash_id and segments by route (repeated crash
rows are collapsed first, so copies of one crash cannot crowd a cell). The number of tasks follows
the number of pairs, which grows with the product of both tables, not with their bytes. Repeated crash rows and a
crash near several segments of one route give duplicate pairs; they all share
the crash's cell and salt, so the final de-duplication groups on the join key
too and needs no further shuffle after a shuffled join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.functions.geo import mercator_x, mercator_y, valid_point
from crashscope.operators.execution import materialize, rows_at_most
from crashscope.operators.filters import is_unique

DEFAULT_CELL = 1000.0
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 2_000
# Pairs of crash and segment that a task of the shuffled join compares, on average.
PAIRS_PER_TASK = 5_000_000
# Padding added to a box before listing its cells, so rounding in the piece
# end points can never leave a corridor point outside every listed cell.
CELL_PAD = 1e-6
# Distances that differ by less count as equal when a hit is placed along its route.
SAME_DISTANCE = 0.001
# A segment's whole box lists cells of its own size class, this many across at most.
BOX_CELLS_ACROSS = 16


def crash_points(crashes: DataFrame, *extra: str) -> DataFrame:
    """Crashes with valid coordinates projected to x, y; repeated rows are kept."""
    cols = [c for c in extra if c not in ("crash_id",)]
    return crashes.filter(valid_point("LATITUDE", "LONGITUDE")).select(
        "crash_id", *cols, mercator_x("LONGITUDE").alias("x"), mercator_y("LATITUDE").alias("y")
    )


def project_mercator(crashes: DataFrame) -> DataFrame:
    """One row per distinct crash with valid coordinates: crash_id, x, y."""
    points = crash_points(crashes)
    return points if is_unique(crashes) else points.dropDuplicates(["crash_id"])


def nearest_fraction(px: Column, py: Column) -> Column:
    """How far along the segment (x1, y1)-(x2, y2) in the same row its nearest point lies, from 0 to 1."""
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    len2 = dx * dx + dy * dy
    raw_t = ((px - F.col("x1")) * dx + (py - F.col("y1")) * dy) / len2
    return F.when(len2 == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw_t)))


def distance_to_segment(px: Column, py: Column) -> Column:
    """Distance from a point to the segment (x1, y1)-(x2, y2) in the same row."""
    t = nearest_fraction(px, py)
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    return F.hypot(px - F.col("x1") - t * dx, py - F.col("y1") - t * dy)


def polygon_test(px: Column, py: Column, distance: Column, r: Column, chords_per_quarter: int) -> Column:
    """Whether a point within the radius of a segment is also inside its polygonal buffer.

    Along the segment the buffer edge is straight and exact. Around an end
    point the round part is drawn with chords whose corners lie on the circle,
    4 * chords_per_quarter around the full turn, the first corner on the
    segment's normal. A point whose nearest segment point is an end point is
    inside when its distance projected on the normal of its chord is below
    r * cos(half the chord angle); the chords cut off at most
    r * (1 - cos(pi / (4 * chords_per_quarter))) of the radius. A point closer than that
    is inside whatever its angle, so only points in this narrow band have theirs worked out.
    """
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    len2 = dx * dx + dy * dy
    along = (px - F.col("x1")) * dx + (py - F.col("y1")) * dy
    at_start = (len2 == 0) | (along <= 0)
    at_end = ~at_start & (along >= len2)
    ex = F.when(at_start, F.col("x1")).otherwise(F.col("x2"))
    ey = F.when(at_start, F.col("y1")).otherwise(F.col("y2"))
    step = math.pi / (2 * chords_per_quarter)
    normal = F.atan2(dy, dx) + F.lit(math.pi / 2)
    angle = F.atan2(py - ey, px - ex)
    offset = F.pmod(angle - normal, F.lit(2 * math.pi))
    middle = normal + (F.floor(offset / step) + 0.5) * step
    uncut = r * F.lit(math.cos(step / 2))
    on_chord = distance * F.cos(angle - middle) < uncut
    return (distance < uncut) | ~(at_start | at_end) | on_chord


def _cells_of_box(min_x: Column, min_y: Column, max_x: Column, max_y: Column, cell: float | Column) -> Column:
    fx0, fx1 = F.floor(min_x / cell), F.floor(max_x / cell)
    fy0, fy1 = F.floor(min_y / cell), F.floor(max_y / cell)
    return F.flatten(
        F.transform(
            F.sequence(fx0, fx1),
            lambda cx: F.transform(F.sequence(fy0, fy1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))),
        )
    )


def _finite_segment() -> Column:
    c = [F.col(n) for n in ("x1", "y1", "x2", "y2")]
    ok = F.lit(True)
    for v in c:
        ok = ok & v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return ok


def box_cells(segments: DataFrame, radius: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Every cell touched by a segment's whole padded box (used for the candidate table).

    The grid has several cell sizes: at level n the side is cell * 2^n. A box takes the
    lowest level at which it is at most BOX_CELLS_ACROSS cells wide and high, so a segment across the
    country lists hundreds of cells, not hundreds of thousands. Columns level, cx and cy.
    """
    r = F.col(radius)
    box = [F.least("x1", "x2") - r, F.least("y1", "y2") - r, F.greatest("x1", "x2") + r, F.greatest("y1", "y2") + r]
    longest = F.greatest(box[2] - box[0], box[3] - box[1])
    level = F.greatest(F.lit(0), F.ceil(F.log2(longest / (BOX_CELLS_ACROSS * cell)))).cast("int")
    leveled = segments.filter((r > 0) & _finite_segment()).withColumn("level", level)
    listed = leveled.withColumn("c", F.explode(_cells_of_box(*box, F.lit(cell) * F.pow(F.lit(2.0), "level"))))
    return listed.select(*segments.columns, "level", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))


def corridor_cells(segments: DataFrame, radius: str, cell: float = DEFAULT_CELL, pad: float = CELL_PAD) -> DataFrame:
    """Cells covering each segment's corridor, from pieces no longer than the cell side."""
    r = F.col(radius) + F.lit(pad)
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    pieces = F.greatest(F.lit(1), F.ceil(F.hypot(dx, dy) / cell)).cast("int")

    def piece_cells(j: Column) -> Column:
        ax = F.col("x1") + dx * j / pieces
        ay = F.col("y1") + dy * j / pieces
        bx = F.col("x1") + dx * (j + 1) / pieces
        by = F.col("y1") + dy * (j + 1) / pieces
        return _cells_of_box(F.least(ax, bx) - r, F.least(ay, by) - r, F.greatest(ax, bx) + r, F.greatest(ay, by) + r, cell)

    cells = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), pieces - 1), piece_cells)))
    return segments.filter((F.col(radius) > 0) & _finite_segment()).withColumn("c", F.explode(cells))


def _point_cells(points: DataFrame, cell: float) -> DataFrame:
    return points.withColumn("cx", F.floor(F.col("x") / cell)).withColumn("cy", F.floor(F.col("y") / cell))


def corridor_hits(
    points: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    radius: str = "buffer_m",
    cell: float = DEFAULT_CELL,
    carry: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
    with_distance: bool = False,
    chords_per_quarter: int | None = None,
    start: str | None = None,
) -> DataFrame:
    """One row per (route keys, crash_id) with the crash strictly inside the corridor.

    points: crash_id, x, y and the ``carry`` columns (repeated crash rows allowed).
    segments: the route keys, x1, y1, x2, y2 and the radius column.
    with_distance adds ``distance``, the crash's distance to the nearest segment.
    chords_per_quarter draws the round ends and corners as polygons with that
    many chords per quarter circle instead of exact arcs (see polygon_test).
    start names a segment column with the length of the route before the segment. It adds
    ``distance`` and ``position``: how far along the route its nearest point to
    the crash lies, the earliest one if several are equally near.
    """
    keys = list(keys)
    slack = SAME_DISTANCE if start else 0.0
    seg_cols = list(dict.fromkeys([*keys, radius, "x1", "y1", "x2", "y2", *([start] if start else [])]))
    seg_cells = corridor_cells(segments.select(*seg_cols), radius, cell, slack + CELL_PAD).select(
        *seg_cols, F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")
    )
    seg_cells = materialize(seg_cells)
    pts = _point_cells(points.select("crash_id", "x", "y", *carry), cell)

    if rows_at_most(seg_cells, max_broadcast_rows):
        pairs = pts.join(F.broadcast(seg_cells), ["cx", "cy"])
        group, carried = ["cx", "cy"], list(carry)
    else:
        # Copies of one crash share its cell and salt; collapse them first (the
        # partial aggregation does so before the shuffle) so that even a crash
        # repeated many times cannot crowd one task.
        if not is_unique(points):
            pts = pts.dropDuplicates(["crash_id"])
        pts, seg_cells = _dealt(pts, seg_cells, keys, rows_per_task)
        pairs = pts.join(seg_cells, ["cx", "cy", "salt"])
        # Each crash has one row here, so what it carries can be grouped on, which takes no sorting of the hits.
        group, carried = ["cx", "cy", "salt", *carry], []

    measured = pairs.withColumn("distance", distance_to_segment(F.col("x"), F.col("y")))
    inside = measured.filter(F.col("distance") < F.col(radius) + slack)
    # Duplicates of a pair share the crash's cell (and salt): grouping on them
    # as well keeps the shuffled join's partitioning.
    aggs = [F.any_value(c).alias(c) for c in carried]
    if chords_per_quarter:
        # As a filter, the long test would join the distance in one piece of code, too large for Java to compile.
        drawn = polygon_test(F.col("x"), F.col("y"), F.col("distance"), F.col(radius), chords_per_quarter)
        aggs.append(F.bool_or(drawn).alias("drawn"))
    if with_distance:
        aggs.append(F.min("distance").alias("distance"))
    if start:
        length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
        position = F.col(start) + nearest_fraction(F.col("x"), F.col("y")) * length
        # Only the route's segments near the crash are listed, never its whole length.
        aggs += [F.collect_set(F.struct("distance", position.alias("position"))).alias("near"), F.any_value(radius).alias("reach")]
    if not aggs:
        aggs = [F.count("*").alias("_n")]
    deduped = inside.groupBy(*group, *keys, "crash_id").agg(*aggs)
    if chords_per_quarter:
        deduped = deduped.filter("drawn")
    if start:
        least = F.array_min("near.distance")
        closest = F.filter("near", lambda n: n["distance"] <= F.col("distance") + SAME_DISTANCE)
        deduped = deduped.withColumn("distance", least).filter(F.col("distance") < F.col("reach"))
        deduped = deduped.withColumn("position", F.array_min(F.transform(closest, lambda n: n["position"])))
    return deduped.select(*keys, "crash_id", *carry, *(["distance"] if with_distance or start else []), *(["position"] if start else []))


def _dealt(
    pts: DataFrame, seg_cells: DataFrame, keys: Sequence[str], rows_per_task: int, cell: Sequence[str] = ("cx", "cy")
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a salt, partitioned by cell and salt into as many tasks as their pairs need.

    Cells in which more than rows_per_task squared pairs of crash and segment meet are split. Such a cell's crashes are dealt out by crash_id and its segments by route,
    into shares of about rows_per_task rows; every share of one side meets every
    share of the other under its own salt. A pair of route and crash always has the same salt.
    """
    cell = list(cell)
    crashes = pts.groupBy(*cell).agg(F.count("*").alias("n"))
    segments = seg_cells.groupBy(*cell).agg(F.count("*").alias("m"))
    shares = [F.ceil(F.col(c) / F.lit(rows_per_task)).cast("int").alias(f"{c}_shares") for c in ("n", "m")]
    met = materialize(crashes.join(segments, cell).withColumn("pairs", F.col("n") * F.col("m")))
    # Stored, the table has a known size, by which Spark broadcasts it or not.
    hot = materialize(met.filter(F.col("pairs") > rows_per_task * rows_per_task).select(*cell, *shares))
    pairs = met.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(int(pts.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_PER_TASK))
    n_shares, m_shares = F.coalesce("n_shares", F.lit(1)), F.coalesce("m_shares", F.lit(1))

    def salted(rows: DataFrame, own: Column, salt: Callable[[Column], Column], others: Column) -> DataFrame:
        salts = F.transform(F.sequence(F.lit(0), others - 1), salt)
        listed = rows.join(hot, cell, "left").withColumn("_own", own).withColumn("salt", F.explode(salts))
        return listed.drop("n_shares", "m_shares", "_own").repartition(tasks, *cell, "salt")

    salted_pts = salted(pts, F.pmod(F.xxhash64("crash_id"), n_shares).cast("int"), lambda other: F.col("_own") * m_shares + other, m_shares)
    salted_segs = salted(seg_cells, F.pmod(F.xxhash64(*keys), m_shares).cast("int"), lambda other: other * m_shares + F.col("_own"), n_shares)
    return salted_pts, salted_segs


def corridor_candidates(
    points: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    radius: str = "buffer_m",
    cell: float = DEFAULT_CELL,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Pairs of segment and crash whose point lies in the segment's padded box, ends included.

    A crash takes one cell of each level that some segment uses; ordinary segments all use the lowest.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([*keys, "seq", radius, "x1", "y1", "x2", "y2"]))
    seg = materialize(box_cells(segments.select(*cols), radius, cell))
    # The sides double from level to level, so there are a few dozen levels at most.
    levels = [r.level for r in seg.select("level").distinct().collect()]
    side = F.lit(cell) * F.pow(F.lit(2.0), "level")
    leveled = points.select("crash_id", "x", "y", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
    pts = leveled.withColumn("cx", F.floor(F.col("x") / side)).withColumn("cy", F.floor(F.col("y") / side))
    cell_key, group = ["level", "cx", "cy"], []
    if rows_at_most(seg, max_broadcast_rows):
        pairs = pts.join(F.broadcast(seg), cell_key)
    else:
        if not is_unique(points):
            pts = pts.dropDuplicates(["crash_id", "level"])
        pts, seg = _dealt(pts, seg, keys, rows_per_task, cell_key)
        # Equal pairs of segment and crash share cell and salt, so they are found without another shuffle.
        group = [*cell_key, "salt"]
        pairs = pts.join(seg, group)
    r = F.col(radius)
    inside = pairs.filter(
        (F.col("x") >= F.least("x1", "x2") - r)
        & (F.col("x") <= F.greatest("x1", "x2") + r)
        & (F.col("y") >= F.least("y1", "y2") - r)
        & (F.col("y") <= F.greatest("y1", "y2") + r)
    )
    return inside.select(*group, *keys, "seq", "crash_id").distinct().drop(*group)
