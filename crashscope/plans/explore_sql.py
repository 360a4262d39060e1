"""DuckDB SQL stating what the explore job and the precomputed site tables return."""

from crashscope.operators.explore_sql import DISTINCT_CRASHES, DEFAULT_VIEW, MERC_X, MERC_Y, VALID_POINT, escaped

NATIONAL = "'Entire U.S. (clustered)'"
ALL_YEARS_ROWS = f"(SELECT * FROM {DISTINCT_CRASHES} WHERE YEAR BETWEEN 2016 AND 2024)"
# Each crash once for its state's view (when it has a state) and once for the national view.
VIEWED = f"""viewed AS (
  SELECT STATENAME AS view, * FROM {ALL_YEARS_ROWS} WHERE STATENAME IS NOT NULL
  UNION ALL
  SELECT {NATIONAL} AS view, * FROM {ALL_YEARS_ROWS})"""
RANGES = "ranges AS (SELECT CAST(a.range AS INTEGER) AS lo, CAST(b.range AS INTEGER) AS hi FROM range(2016, 2025) a, range(2016, 2025) b WHERE a.range <= b.range)"

EXPLORE_VIEW = f"""
SELECT count(*) AS deaths,
       avg(CASE WHEN (isfinite(LATITUDE) OR isinf(LATITUDE)) THEN LATITUDE END) AS center_lat,
       avg(CASE WHEN (isfinite(LONGITUDE) OR isinf(LONGITUDE)) THEN LONGITUDE END) AS center_lon,
       CASE WHEN count(*) > 5000 THEN 'clusters' ELSE 'markers' END AS detail_level,
       format('{{:,}}', count(*)) || ' deaths shown' AS headline
FROM {DISTINCT_CRASHES} WHERE {DEFAULT_VIEW}"""

STATE_SUMMARIES = f"""WITH {VIEWED},
agg AS (SELECT view, count(*) AS deaths,
               avg(CASE WHEN (isfinite(LATITUDE) OR isinf(LATITUDE)) THEN LATITUDE END) AS lat,
               avg(CASE WHEN (isfinite(LONGITUDE) OR isinf(LONGITUDE)) THEN LONGITUDE END) AS lon
        FROM viewed GROUP BY view),
fc AS (SELECT view, factor_label, count(*) AS n FROM viewed WHERE factor_label IS NOT NULL GROUP BY view, factor_label),
top AS (SELECT view, factor_label FROM fc QUALIFY row_number() OVER (PARTITION BY view ORDER BY n DESC, factor_label) = 1)
SELECT a.view, a.deaths,
       CASE WHEN a.view = {NATIONAL} THEN 39.5 ELSE a.lat END AS center_lat,
       CASE WHEN a.view = {NATIONAL} THEN -96.5 ELSE a.lon END AS center_lon,
       CASE WHEN a.view = {NATIONAL} OR a.deaths > 5000 THEN 'clusters' ELSE 'markers' END AS detail_level,
       format('{{:,}}', a.deaths) || ' deaths shown' AS headline,
       top.factor_label AS top_factor
FROM agg a LEFT JOIN top USING (view)"""

TOP_FACTORS_BY_STATE = f"""WITH {VIEWED},
fc AS (SELECT view, factor_label, count(*) AS deaths FROM viewed WHERE factor_label IS NOT NULL GROUP BY view, factor_label)
SELECT view, CAST(row_number() OVER (PARTITION BY view ORDER BY deaths DESC, factor_label) AS INTEGER) AS pos,
       factor_label, deaths
FROM fc QUALIFY pos <= 8"""

TOP_FACTORS_ALL_VIEWS = f"""WITH {VIEWED}, {RANGES},
fc AS (SELECT v.view, r.lo, r.hi, v.factor_label, count(*) AS deaths
       FROM viewed v JOIN ranges r ON v.YEAR BETWEEN r.lo AND r.hi
       WHERE v.factor_label IS NOT NULL GROUP BY v.view, r.lo, r.hi, v.factor_label)
SELECT view, lo, hi, CAST(row_number() OVER (PARTITION BY view, lo, hi ORDER BY deaths DESC, factor_label) AS INTEGER) AS pos,
       factor_label, deaths
FROM fc QUALIFY pos <= 8"""

VIEW_SUMMARIES_ALL_RANGES = f"""WITH {VIEWED}, {RANGES},
views AS (SELECT DISTINCT STATENAME AS view FROM crashes WHERE STATENAME IS NOT NULL UNION SELECT {NATIONAL}),
agg AS (SELECT v.view, r.lo, r.hi, count(*) AS deaths,
               avg(CASE WHEN (isfinite(v.LATITUDE) OR isinf(v.LATITUDE)) THEN v.LATITUDE END) AS lat,
               avg(CASE WHEN (isfinite(v.LONGITUDE) OR isinf(v.LONGITUDE)) THEN v.LONGITUDE END) AS lon
        FROM viewed v JOIN ranges r ON v.YEAR BETWEEN r.lo AND r.hi GROUP BY v.view, r.lo, r.hi)
SELECT g.view, r.lo, r.hi, coalesce(a.deaths, 0) AS deaths,
       CASE WHEN g.view = {NATIONAL} THEN 39.5 ELSE a.lat END AS center_lat,
       CASE WHEN g.view = {NATIONAL} THEN -96.5 ELSE a.lon END AS center_lon,
       CASE WHEN g.view = {NATIONAL} OR coalesce(a.deaths, 0) > 5000 THEN 'clusters' ELSE 'markers' END AS detail_level,
       format('{{:,}}', coalesce(a.deaths, 0)) || ' deaths shown' AS headline
FROM views g CROSS JOIN ranges r LEFT JOIN agg a ON a.view = g.view AND a.lo = r.lo AND a.hi = r.hi"""

CELL_SIDE = "(80 * 2 * pi() * 6378137.0 / 256 / pow(2, {z}))"

CLUSTERS_BY_STATE = f"""WITH {VIEWED},
p AS (SELECT view, LATITUDE, LONGITUDE, {MERC_X.format(lon='LONGITUDE')} AS x, {MERC_Y.format(lat='LATITUDE')} AS y
      FROM viewed WHERE {VALID_POINT}),
z AS (SELECT CAST(range AS INTEGER) AS zoom FROM range(0, 19))
SELECT view, zoom, CAST(floor(x / {CELL_SIDE.format(z='zoom')}) AS BIGINT) AS cx,
       CAST(floor(y / {CELL_SIDE.format(z='zoom')}) AS BIGINT) AS cy,
       count(*) AS points, avg(LATITUDE) AS lat, avg(LONGITUDE) AS lon
FROM p, z GROUP BY ALL"""

PUBLISH_MAP_LAYERS = f"""WITH {VIEWED},
counts AS (SELECT view, count(*) AS n FROM viewed GROUP BY view),
marker_rows AS (
  SELECT v.view, 'marker' AS kind, v.crash_id, CAST(NULL AS INTEGER) AS zoom, CAST(NULL AS BIGINT) AS cx,
         CAST(NULL AS BIGINT) AS cy, CAST(NULL AS BIGINT) AS points, v.LATITUDE AS lat, v.LONGITUDE AS lon,
         v.factor_color AS color,
         {escaped('v.factor_label')} || ' (' || coalesce(CAST(v.YEAR AS VARCHAR), '') || ')' AS tooltip,
         '<div style=''width:260px;font-size:13px''><b style=''color:' || {escaped('v.factor_color')} || '''>'
           || {escaped('v.factor_label')} || '</b><br>' || {escaped('v.narrative')} || '</div>' AS popup
  FROM viewed v JOIN counts c USING (view)
  WHERE v.view <> {NATIONAL} AND c.n <= 5000 AND {VALID_POINT}),
cluster_points AS (
  SELECT v.view, CASE WHEN v.view = {NATIONAL} THEN 5 ELSE 7 END AS zoom, v.LATITUDE, v.LONGITUDE,
         {MERC_X.format(lon='v.LONGITUDE')} AS x, {MERC_Y.format(lat='v.LATITUDE')} AS y
  FROM viewed v JOIN counts c USING (view)
  WHERE (v.view = {NATIONAL} OR c.n > 5000) AND {VALID_POINT}),
cluster_rows AS (
  SELECT view, 'cluster' AS kind, CAST(NULL AS BIGINT) AS crash_id, CAST(zoom AS INTEGER) AS zoom,
         CAST(floor(x / {CELL_SIDE.format(z='zoom')}) AS BIGINT) AS cx,
         CAST(floor(y / {CELL_SIDE.format(z='zoom')}) AS BIGINT) AS cy,
         count(*) AS points, avg(LATITUDE) AS lat, avg(LONGITUDE) AS lon,
         CAST(NULL AS VARCHAR) AS color, CAST(NULL AS VARCHAR) AS tooltip, CAST(NULL AS VARCHAR) AS popup
  FROM cluster_points GROUP BY view, zoom, cx, cy)
SELECT * FROM marker_rows UNION ALL SELECT * FROM cluster_rows"""

FACTOR_TRENDS = f"""WITH d AS (SELECT * FROM {DISTINCT_CRASHES} WHERE factor_label IS NOT NULL),
viewed AS (SELECT STATENAME AS view, YEAR AS x, factor_label FROM d WHERE STATENAME IS NOT NULL
           UNION ALL SELECT {NATIONAL}, YEAR, factor_label FROM d),
means AS (SELECT view, count(*) AS n, avg(x) AS m FROM viewed GROUP BY view),
spreads AS (SELECT view, n, m, sum((x - m) * (x - m)) AS s FROM viewed JOIN means USING (view) GROUP BY view, n, m),
sums AS (SELECT view, factor_label, n, s, count(*) AS deaths, count(*) / n AS p, sum(x - m) AS t
         FROM viewed JOIN spreads USING (view) GROUP BY view, factor_label, n, s)
SELECT view, factor_label, deaths, round(p, 6) AS share, round(CASE WHEN s > 0 THEN t / s END, 6) AS slope,
       round(CASE WHEN p < 1 AND s > 0 THEN t / sqrt(p * (1 - p) * s) END, 6) AS z
FROM sums"""
