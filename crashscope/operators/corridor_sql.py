"""DuckDB SQL stating what the supplied-route and corridor queries return.

The corridor here is brute force: every segment against every crash point,
with the exact distance test, so it checks the grid join independently.
"""

from crashscope.operators.explore_sql import DISTINCT_CRASHES, MERC_X, MERC_Y, VALID_POINT

POINTS = f"""points AS (
  SELECT crash_id, {MERC_X.format(lon='LONGITUDE')} AS x, {MERC_Y.format(lat='LATITUDE')} AS y
  FROM {DISTINCT_CRASHES} WHERE {VALID_POINT})"""

SEGMENTS = f"""verts AS (SELECT DISTINCT ON (trip_id, seq) trip_id, seq, lon, lat FROM route_vertices),
segs AS (
  SELECT * FROM (
    SELECT trip_id, seq, {MERC_X.format(lon='lon')} AS x1, {MERC_Y.format(lat='lat')} AS y1,
           lead({MERC_X.format(lon='lon')}) OVER w AS x2, lead({MERC_Y.format(lat='lat')}) OVER w AS y2
    FROM verts WINDOW w AS (PARTITION BY trip_id ORDER BY seq))
  WHERE x2 IS NOT NULL)"""

RADII = "radii AS (SELECT DISTINCT ON (trip_id) trip_id, buffer_m FROM trips)"



def hypot(a: str, b: str) -> str:
    """sqrt(a^2 + b^2) written out, as DuckDB has no hypot."""
    return f"sqrt(({a}) * ({a}) + ({b}) * ({b}))"


T_CLAMPED = """CASE WHEN (s.x2 - s.x1) * (s.x2 - s.x1) + (s.y2 - s.y1) * (s.y2 - s.y1) = 0 THEN 0.0
       ELSE least(1.0, greatest(0.0, ((p.x - s.x1) * (s.x2 - s.x1) + (p.y - s.y1) * (s.y2 - s.y1))
            / ((s.x2 - s.x1) * (s.x2 - s.x1) + (s.y2 - s.y1) * (s.y2 - s.y1)))) END"""


def pair_distances(radius: str) -> str:
    """CTE 'pairs': (trip_id, crash_id, distance, radius) for points inside a segment's padded box."""
    return f"""pairs AS (
  SELECT s.trip_id, p.crash_id, {radius} AS radius,
         {hypot('p.x - s.x1 - t.t * (s.x2 - s.x1)', 'p.y - s.y1 - t.t * (s.y2 - s.y1)')} AS distance
  FROM rsegs s JOIN points p
    ON p.x BETWEEN least(s.x1, s.x2) - {radius} AND greatest(s.x1, s.x2) + {radius}
   AND p.y BETWEEN least(s.y1, s.y2) - {radius} AND greatest(s.y1, s.y2) + {radius},
  LATERAL (SELECT {T_CLAMPED} AS t) t
  WHERE {radius} > 0)"""


HITS = f"""WITH {POINTS}, {SEGMENTS}, {RADII},
rsegs AS (SELECT segs.*, radii.buffer_m FROM segs JOIN radii USING (trip_id)),
{pair_distances('s.buffer_m')},
hits AS (SELECT DISTINCT trip_id, crash_id FROM pairs WHERE distance < radius)"""

ROUTE_SEGMENTS = f"""WITH {SEGMENTS}
SELECT trip_id, seq, x1 AS x1, y1 AS y1, x2 AS x2, y2 AS y2 FROM segs"""

ROUTE_CORRIDORS = f"""WITH {SEGMENTS}, {RADII}
SELECT trip_id, seq, buffer_m, least(x1, x2) - buffer_m AS min_x, least(y1, y2) - buffer_m AS min_y,
       greatest(x1, x2) + buffer_m AS max_x, greatest(y1, y2) + buffer_m AS max_y
FROM segs JOIN radii USING (trip_id)"""

ROUTE_LENGTH = f"""WITH {SEGMENTS}
SELECT trip_id, CAST(printf('%.1f', sum({hypot('x2 - x1', 'y2 - y1')}) / 1000) AS DOUBLE) AS distance_km
FROM segs GROUP BY trip_id"""

ROUTE_PATHS = """WITH verts AS (SELECT DISTINCT ON (trip_id, seq) trip_id, seq, lon, lat FROM route_vertices)
SELECT trip_id,
       list({'lon': lon, 'lat': lat} ORDER BY seq) AS path,
       list({'lat': lat, 'lon': lon} ORDER BY seq) AS latlon,
       arg_min(lon, seq) AS start_lon, arg_min(lat, seq) AS start_lat,
       CAST(count(*) AS INTEGER) AS n_vertices
FROM verts GROUP BY trip_id"""

CORRIDOR_CANDIDATES = f"""WITH {POINTS}, {SEGMENTS}, {RADII},
rsegs AS (SELECT segs.*, radii.buffer_m FROM segs JOIN radii USING (trip_id))
SELECT DISTINCT s.trip_id, s.seq, p.crash_id FROM rsegs s JOIN points p
  ON p.x BETWEEN least(s.x1, s.x2) - s.buffer_m AND greatest(s.x1, s.x2) + s.buffer_m
 AND p.y BETWEEN least(s.y1, s.y2) - s.buffer_m AND greatest(s.y1, s.y2) + s.buffer_m
WHERE s.buffer_m > 0"""

CORRIDOR_JOIN = f"{HITS} SELECT trip_id, crash_id FROM hits"

CORRIDOR_CRASHES = f"{HITS} SELECT h.trip_id, c.* FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id)"

ORDERED_HITS = f"""{HITS}
SELECT trip_id, CAST(row_number() OVER (PARTITION BY trip_id ORDER BY crash_id) AS INTEGER) AS pos, crash_id FROM hits"""

CORRIDOR_COUNTS = f"""{HITS}
SELECT r.trip_id, count(h.crash_id) AS deaths
FROM (SELECT DISTINCT trip_id FROM rsegs) r LEFT JOIN hits h USING (trip_id) GROUP BY r.trip_id"""

CORRIDOR_FACTOR_COUNTS = f"""{HITS}
SELECT h.trip_id, c.factor_label, count(*) AS deaths
FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id) WHERE c.factor_label IS NOT NULL
GROUP BY h.trip_id, c.factor_label"""

DOMINANT_FACTOR = f"""WITH fc AS ({CORRIDOR_FACTOR_COUNTS})
SELECT trip_id, factor_label AS dominant_factor, deaths FROM fc
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY deaths DESC, factor_label) = 1"""

HITS_BY_BUFFER_WIDTH = f"""WITH {POINTS}, {SEGMENTS},
rsegs AS (SELECT segs.*, w.buffer_m FROM segs, (VALUES (50), (100), (200), (400)) AS w(buffer_m)),
{pair_distances('s.buffer_m')},
hits AS (SELECT DISTINCT trip_id, radius AS buffer_m, crash_id FROM pairs WHERE distance < radius)
SELECT r.trip_id, CAST(r.buffer_m AS INTEGER) AS buffer_m, count(h.crash_id) AS deaths
FROM (SELECT DISTINCT trip_id, buffer_m FROM rsegs) r LEFT JOIN hits h USING (trip_id, buffer_m)
GROUP BY r.trip_id, r.buffer_m"""


def _route_marker_sql(hits_cte: str) -> str:
    from crashscope.operators.explore_sql import escaped

    return f"""{hits_cte}
SELECT h.trip_id, c.crash_id, c.LATITUDE AS lat, c.LONGITUDE AS lon, c.factor_color AS color,
       CAST(6 AS INTEGER) AS radius, CAST(0.9 AS DOUBLE) AS fill_opacity,
       {escaped('c.factor_label')} || ' (' || coalesce(CAST(c.YEAR AS VARCHAR), '') || ')' AS tooltip,
       '<div style=''width:260px;font-size:13px''><b style=''color:' || {escaped('c.factor_color')} || '''>'
         || {escaped('c.factor_label')} || '</b><br>' || {escaped('c.narrative')} || '</div>' AS popup
FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id)"""


CORRIDOR_MARKER_TABLE = _route_marker_sql(HITS)

GIVEN_ROUTE_CHECK = f"""{HITS},
fc AS (SELECT h.trip_id, c.factor_label, count(*) AS n FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id)
       WHERE c.factor_label IS NOT NULL GROUP BY h.trip_id, c.factor_label),
dom AS (SELECT trip_id, factor_label FROM fc
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY n DESC, factor_label) = 1),
len AS (SELECT trip_id, CAST(printf('%.1f', sum({hypot('x2 - x1', 'y2 - y1')}) / 1000) AS DOUBLE) AS km FROM segs GROUP BY trip_id),
cnt AS (SELECT trip_id, count(*) AS n FROM hits GROUP BY trip_id),
base AS (SELECT v.trip_id, v.n, radii.buffer_m FROM (SELECT trip_id, count(DISTINCT seq) AS n FROM route_vertices GROUP BY trip_id) v
         JOIN radii USING (trip_id))
SELECT b.trip_id,
       CASE WHEN b.n >= 2 THEN 'ok' ELSE 'routing_failed' END AS status,
       CASE WHEN b.n >= 2 THEN len.km END AS distance_km,
       CASE WHEN b.n >= 2 THEN coalesce(cnt.n, 0) END AS deaths,
       CASE WHEN b.n >= 2 THEN dom.factor_label END AS dominant_factor,
       CASE WHEN b.n >= 2 THEN CAST(coalesce(cnt.n, 0) AS VARCHAR) || ' pedestrian deaths within '
            || CAST(b.buffer_m AS VARCHAR) || ' m of this ' || printf('%.1f', len.km) || ' km route' END AS headline
FROM base b LEFT JOIN len USING (trip_id) LEFT JOIN cnt USING (trip_id) LEFT JOIN dom USING (trip_id)"""
