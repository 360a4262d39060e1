"""DuckDB SQL stating what the explore queries return, for checking the Spark jobs.

Each constant is a complete query over views named after the tables
(crashes, trips, ...), using the explore page's default view: Alabama,
2016 to 2024, no factor filter.
"""

# Computed means are reported to 6 decimals and projected metres to 2, as the jobs do.
# DuckDB's isnan() can miss a NaN read from Parquet after a filter, so a value
# is taken as not NaN when it is finite or infinite.
# One row per crash_id; repeated rows are identical copies.
DISTINCT_CRASHES = "(SELECT DISTINCT ON (crash_id) * FROM crashes)"
DEFAULT_VIEW = "STATENAME = 'Alabama' AND YEAR BETWEEN 2016 AND 2024"
VALID_POINT = (
    "LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND (isfinite(LATITUDE) OR isinf(LATITUDE)) AND (isfinite(LONGITUDE) OR isinf(LONGITUDE)) "
    "AND abs(LATITUDE) < 90 AND abs(LONGITUDE) <= 180"
)
MERC_X = "6378137.0 * radians({lon})"
MERC_Y = "6378137.0 * ln(tan(pi() / 4 + radians({lat}) / 2))"
# Legend colours and family names in display order.
LEGEND_VALUES = """(VALUES
    ('#c53030', 'Crossing / junction context', 1),
    ('#dd6b20', 'Road design (arterials)', 2),
    ('#6b46c1', 'Time of day', 3),
    ('#2c5282', 'Lighting', 4),
    ('#2f855a', 'Weather / exposure', 5),
    ('#718096', 'Other', 6)) AS legend(legend_color, family, family_order)"""


def escaped(col: str) -> str:
    """HTML-escape a column, null as empty text."""
    out = f"coalesce({col}, '')"
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        raw_sql = raw.replace("'", "''")
        out = f"replace({out}, '{raw_sql}', '{esc}')"
    return out


VIEW_COUNT = f"SELECT count(DISTINCT crash_id) AS deaths FROM crashes WHERE {DEFAULT_VIEW}"

VIEW_CENTER = f"""
SELECT avg(CASE WHEN (isfinite(LATITUDE) OR isinf(LATITUDE)) THEN LATITUDE END) AS center_lat,
       avg(CASE WHEN (isfinite(LONGITUDE) OR isinf(LONGITUDE)) THEN LONGITUDE END) AS center_lon
FROM {DISTINCT_CRASHES} WHERE {DEFAULT_VIEW}"""

DETAIL_LEVEL = f"""
SELECT deaths, CASE WHEN deaths > 5000 THEN 'clusters' ELSE 'markers' END AS detail_level
FROM ({VIEW_COUNT})"""

FACTOR_COUNTS = f"""
SELECT factor_label, count(DISTINCT crash_id) AS deaths
FROM crashes WHERE {DEFAULT_VIEW} AND factor_label IS NOT NULL GROUP BY factor_label"""

TOP_FACTORS = f"""
SELECT CAST(row_number() OVER (ORDER BY deaths DESC, factor_label) AS INTEGER) AS pos, factor_label, deaths
FROM ({FACTOR_COUNTS}) ORDER BY deaths DESC, factor_label LIMIT 8"""

DISTINCT_STATES = """
SELECT CAST(row_number() OVER (ORDER BY STATENAME) AS INTEGER) AS pos, STATENAME
FROM (SELECT DISTINCT STATENAME FROM crashes WHERE STATENAME IS NOT NULL)"""

DISTINCT_FACTORS = """
SELECT CAST(row_number() OVER (ORDER BY factor_label) AS INTEGER) AS pos, factor_label
FROM (SELECT DISTINCT factor_label FROM crashes WHERE factor_label IS NOT NULL)"""

FACTOR_FAMILIES = f"""
SELECT crash_id, factor_color, family, family_order
FROM {DISTINCT_CRASHES} c LEFT JOIN {LEGEND_VALUES} ON lower(c.factor_color) = legend.legend_color"""

FILTER_YEARS = f"""
SELECT crash_id, STATENAME, YEAR, LATITUDE, LONGITUDE, factor_label, factor_color, narrative
FROM {DISTINCT_CRASHES} WHERE YEAR BETWEEN 2016 AND 2024"""

FILTER_FACTORS = f"SELECT crash_id, factor_label, factor_color, STATENAME, YEAR FROM {DISTINCT_CRASHES}"

FILTER_STATE = f"""
SELECT crash_id, STATENAME, YEAR, LATITUDE, LONGITUDE FROM {DISTINCT_CRASHES} WHERE STATENAME = 'Alabama'"""

POINT_COORDINATES = f"SELECT crash_id, LATITUDE, LONGITUDE FROM {DISTINCT_CRASHES} WHERE {DEFAULT_VIEW}"

NORMALIZE_AGE = f"""
SELECT crash_id, CASE WHEN ped_age IS NULL OR NOT (isfinite(ped_age) OR isinf(ped_age)) THEN NULL ELSE CAST(ped_age AS BIGINT) END AS ped_age
FROM {DISTINCT_CRASHES}"""

STATE_YEAR_COUNTS = "SELECT STATENAME, YEAR, count(DISTINCT crash_id) AS deaths FROM crashes GROUP BY STATENAME, YEAR"

FACTOR_COUNTS_BY_STATE_YEAR = """
SELECT STATENAME, YEAR, factor_label, count(DISTINCT crash_id) AS deaths
FROM crashes WHERE factor_label IS NOT NULL GROUP BY STATENAME, YEAR, factor_label"""

MARKER_TABLE = f"""
SELECT crash_id, LATITUDE AS lat, LONGITUDE AS lon, factor_color AS color, CAST(5 AS INTEGER) AS radius, CAST(0.85 AS DOUBLE) AS fill_opacity,
       {escaped('factor_label')} || ' (' || coalesce(CAST(YEAR AS VARCHAR), '') || ')' AS tooltip,
       '<div style=''width:260px;font-size:13px''><b style=''color:' || {escaped('factor_color')} || '''>'
         || {escaped('factor_label')} || '</b><br>' || {escaped('narrative')} || '</div>' AS popup
FROM {DISTINCT_CRASHES}
WHERE {DEFAULT_VIEW} AND {VALID_POINT}
  AND (SELECT count(DISTINCT crash_id) FROM crashes WHERE {DEFAULT_VIEW}) <= 5000"""

CLUSTER_POINTS = f"""
WITH p AS (
  SELECT LATITUDE, LONGITUDE, {MERC_X.format(lon='LONGITUDE')} AS x, {MERC_Y.format(lat='LATITUDE')} AS y
  FROM {DISTINCT_CRASHES} WHERE {DEFAULT_VIEW} AND {VALID_POINT}),
z AS (SELECT CAST(range AS INTEGER) AS zoom FROM range(0, 19)),
c AS (
  SELECT zoom, CAST(floor(x / (80 * 2 * pi() * 6378137.0 / 256 / pow(2, zoom))) AS BIGINT) AS cx,
         CAST(floor(y / (80 * 2 * pi() * 6378137.0 / 256 / pow(2, zoom))) AS BIGINT) AS cy, LATITUDE, LONGITUDE
  FROM p, z)
SELECT zoom, cx, cy, count(*) AS points, avg(LATITUDE) AS lat, avg(LONGITUDE) AS lon
FROM c GROUP BY zoom, cx, cy"""

PROJECT_MERCATOR = f"""
SELECT crash_id, {MERC_X.format(lon='LONGITUDE')} AS x, {MERC_Y.format(lat='LATITUDE')} AS y
FROM {DISTINCT_CRASHES} WHERE {VALID_POINT}"""

CRASH_QUALITY_REPORT = f"""WITH d AS {DISTINCT_CRASHES}
SELECT 'repeated_rows' AS "check", (SELECT count(*) FROM crashes) - (SELECT count(DISTINCT crash_id) FROM crashes) AS rows
UNION ALL SELECT 'null_state', count(*) FILTER (WHERE STATENAME IS NULL) FROM d
UNION ALL SELECT 'invalid_coordinates', count(*) FILTER (WHERE NOT coalesce({VALID_POINT}, false)) FROM d
UNION ALL SELECT 'null_age', count(*) FILTER (WHERE ped_age IS NULL OR NOT (isfinite(ped_age) OR isinf(ped_age))) FROM d
UNION ALL SELECT 'fractional_age', count(*) FILTER (WHERE isfinite(ped_age) AND ped_age <> floor(ped_age)) FROM d
UNION ALL SELECT 'null_label', count(*) FILTER (WHERE factor_label IS NULL) FROM d
UNION ALL SELECT 'label_outer_space', count(*) FILTER (WHERE regexp_matches(factor_label,
    '^[\\t\\n\\x{{0B}}\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]|[\\t\\n\\x{{0B}}\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]$')) FROM d
UNION ALL SELECT 'unknown_colour', count(*) FILTER (WHERE factor_color IS NULL
    OR lower(factor_color) NOT IN ('#c53030', '#dd6b20', '#6b46c1', '#2c5282', '#2f855a', '#718096')) FROM d
UNION ALL SELECT 'empty_narrative', count(*) FILTER (WHERE narrative IS NULL OR narrative = '') FROM d"""

LOAD_CRASH_SNAPSHOT = f"""
SELECT crash_id, STATENAME, YEAR, LATITUDE, LONGITUDE,
       CASE WHEN ped_age IS NULL OR NOT (isfinite(ped_age) OR isinf(ped_age)) THEN NULL ELSE CAST(ped_age AS BIGINT) END AS ped_age,
       factor_label, factor_color, narrative, crash_time
FROM {DISTINCT_CRASHES}"""

FILL_MISSING_STATES = f"""WITH d AS {DISTINCT_CRASHES},
placed AS (SELECT crash_id, STATENAME, {MERC_X.format(lon='LONGITUDE')} AS x, {MERC_Y.format(lat='LATITUDE')} AS y
           FROM d WHERE {VALID_POINT} AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
nearest AS (SELECT m.crash_id, s.STATENAME, s.crash_id AS source_id
            FROM placed m JOIN placed s ON m.STATENAME IS NULL AND s.STATENAME IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY m.crash_id ORDER BY sqrt((m.x - s.x) ** 2 + (m.y - s.y) ** 2), s.crash_id) = 1)
SELECT d.crash_id, n.STATENAME, n.source_id FROM d LEFT JOIN nearest n USING (crash_id) WHERE d.STATENAME IS NULL"""
