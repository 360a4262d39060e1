"""DuckDB SQL stating what the route-check queries return.

It decodes the stored router replies, then tests every ok trip's segments
against every crash point by brute force.
"""

from crashscope.operators.corridor_sql import POINTS, hypot, pair_distances, _route_marker_sql
from crashscope.operators.explore_sql import DISTINCT_CRASHES, MERC_X, MERC_Y
from crashscope.operators.replies_sql import OUTCOMES, REQUEST_KEY

CHECKED = f"""{OUTCOMES},
ok AS (SELECT trip_id, {REQUEST_KEY}, buffer_m FROM outcomes WHERE status = 'ok'),
dsegs AS (
  SELECT * FROM (
    SELECT {REQUEST_KEY}, seq, {MERC_X.format(lon='lon')} AS x1, {MERC_Y.format(lat='lat')} AS y1,
           lead({MERC_X.format(lon='lon')}) OVER w AS x2, lead({MERC_Y.format(lat='lat')}) OVER w AS y2
    FROM decoded WINDOW w AS (PARTITION BY {REQUEST_KEY} ORDER BY seq))
  WHERE x2 IS NOT NULL),
rsegs AS (SELECT ok.trip_id, s.seq, s.x1, s.y1, s.x2, s.y2, ok.buffer_m FROM ok JOIN dsegs s USING ({REQUEST_KEY})),
{POINTS},
{pair_distances('s.buffer_m')},
hits AS (SELECT DISTINCT trip_id, crash_id FROM pairs WHERE distance < radius)"""

ROUTE_CHECK = f"""{CHECKED},
fc AS (SELECT h.trip_id, c.factor_label, count(*) AS n FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id)
       WHERE c.factor_label IS NOT NULL GROUP BY h.trip_id, c.factor_label),
dom AS (SELECT trip_id, factor_label FROM fc QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY n DESC, factor_label) = 1),
len AS (SELECT trip_id, CAST(printf('%.1f', sum({hypot('x2 - x1', 'y2 - y1')}) / 1000) AS DOUBLE) AS km FROM rsegs GROUP BY trip_id),
cnt AS (SELECT trip_id, count(*) AS n FROM hits GROUP BY trip_id)
SELECT o.trip_id, o.status, o.error, o.details,
       CASE WHEN o.status = 'ok' THEN len.km END AS distance_km,
       CASE WHEN o.status = 'ok' THEN coalesce(cnt.n, 0) END AS deaths,
       CASE WHEN o.status = 'ok' THEN dom.factor_label END AS dominant_factor,
       CASE WHEN o.status = 'ok' THEN CAST(coalesce(cnt.n, 0) AS VARCHAR) || ' pedestrian deaths within '
            || CAST(o.buffer_m AS VARCHAR) || ' m of this ' || printf('%.1f', len.km) || ' km route' END AS headline
FROM outcomes o LEFT JOIN len USING (trip_id) LEFT JOIN cnt USING (trip_id) LEFT JOIN dom USING (trip_id)"""

ROUTE_CHECK_HITS = f"""{CHECKED}
SELECT h.trip_id, CAST(row_number() OVER (PARTITION BY h.trip_id ORDER BY h.crash_id) AS INTEGER) AS pos, c.*
FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id)"""

ROUTE_CHECK_FACTOR_COUNTS = f"""{CHECKED}
SELECT h.trip_id, c.factor_label, count(*) AS deaths FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id)
WHERE c.factor_label IS NOT NULL GROUP BY h.trip_id, c.factor_label"""

ROUTE_CHECK_MARKERS = _route_marker_sql(CHECKED)

ROUTE_CHECK_PATHS = f"""{OUTCOMES}
SELECT o.trip_id,
       list({{'lon': d.lon, 'lat': d.lat}} ORDER BY d.seq) AS path,
       list({{'lat': d.lat, 'lon': d.lon}} ORDER BY d.seq) AS latlon,
       arg_min(d.lon, d.seq) AS start_lon, arg_min(d.lat, d.seq) AS start_lat,
       CAST(count(*) AS INTEGER) AS n_vertices
FROM outcomes o JOIN decoded d USING ({REQUEST_KEY}) WHERE o.status = 'ok' GROUP BY o.trip_id"""

ROUTE_HOTSPOTS = f"""{CHECKED}
SELECT h.crash_id, count(*) AS trips, c.LATITUDE AS lat, c.LONGITUDE AS lon, c.factor_label
FROM hits h JOIN {DISTINCT_CRASHES} c USING (crash_id)
GROUP BY h.crash_id, c.LATITUDE, c.LONGITUDE, c.factor_label"""

ROUTE_RISK_BY_PROFILE = f"""WITH rc AS ({ROUTE_CHECK}),
t AS (SELECT DISTINCT ON (trip_id) trip_id, profile, buffer_m FROM trips)
SELECT t.profile, t.buffer_m, count(*) AS trips, round(sum(rc.distance_km), 6) AS km, sum(rc.deaths) AS deaths,
       CASE WHEN round(sum(rc.distance_km), 6) > 0 THEN sum(rc.deaths) / round(sum(rc.distance_km), 6) END AS deaths_per_km
FROM rc JOIN t USING (trip_id) WHERE rc.status = 'ok'
GROUP BY t.profile, t.buffer_m"""
