"""DuckDB SQL stating what the reply, trip and status queries return."""

REQUEST_KEY = "profile, o_lon, o_lat, d_lon, d_lat"

SPACE = r"[\s\p{Z}\x0b\x{85}]+"
DIGITS = "[0-9](_?[0-9])*"
NUMBER = rf"[+-]?({DIGITS}(\.({DIGITS})?)?|\.{DIGITS})([eE][+-]?{DIGITS})?|[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)"


def number(field):
    text = f"regexp_replace(json_extract_string(f, '$.{field}'), '^{SPACE}|{SPACE}$', '', 'g')"
    return f"""CASE WHEN json_type(f, '$.{field}') = 'VARCHAR'
                       THEN CASE WHEN regexp_full_match({text}, '{NUMBER}') THEN TRY_CAST(replace({text}, '_', '') AS DOUBLE) END
                  WHEN json_type(f, '$.{field}') = 'BOOLEAN' THEN CAST(json_extract_string(f, '$.{field}') = 'true' AS DOUBLE)
                  WHEN json_type(f, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(f, '$.{field}') AS DOUBLE)
             END"""


PLACES = f"""places AS (
  SELECT address, found, CASE WHEN found THEN lon END AS lon, CASE WHEN found THEN lat END AS lat, fetched_at
  FROM (
    SELECT address, fetched_at, lon, lat, lon IS NOT NULL AND lat IS NOT NULL AS found
    FROM (
      SELECT address, fetched_at,
             {number('lon')} AS lon, {number('lat')} AS lat
      FROM (
        SELECT address, fetched_at,
               CASE WHEN json_type(jb) = 'ARRAY' AND json_type(jb, '$[0]') = 'OBJECT' THEN json_extract(jb, '$[0]') END AS f
        FROM (
          SELECT address, fetched_at, CASE WHEN json_valid(body) THEN body END AS jb
          FROM geocode_responses
          QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, body ASC NULLS LAST) = 1)))))"""

ROUTES = f"""routes AS (
  SELECT {REQUEST_KEY}, fetched_at,
         CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'routing_failed'
              WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'routing_failed'
              WHEN rt IS NULL OR falsy THEN 'no_route'
              WHEN rt <> 'ARRAY' OR coalesce(json_type(jb, '$.routes[0].geometry'), '') <> 'VARCHAR' THEN 'routing_failed'
              ELSE 'ok' END AS status,
         CASE WHEN status_code IS NULL OR status_code <> 200 THEN substring(body, 1, 300)
              WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'invalid route reply'
              WHEN rt IS NULL OR falsy THEN NULL
              WHEN rt <> 'ARRAY' OR coalesce(json_type(jb, '$.routes[0].geometry'), '') <> 'VARCHAR' THEN 'invalid route reply'
              END AS details,
         CASE WHEN status_code = 200 AND json_type(jb) = 'OBJECT' AND rt = 'ARRAY' AND NOT falsy
                   AND json_type(jb, '$.routes[0].geometry') = 'VARCHAR'
              THEN json_extract_string(jb, '$.routes[0].geometry') END AS geometry
  FROM (
    SELECT *,
           coalesce(rt = 'NULL'
             OR (rt = 'BOOLEAN' AND json_extract_string(jb, '$.routes') = 'false')
             OR (rt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(jb, '$.routes') AS DOUBLE) = 0)
             OR (rt = 'VARCHAR' AND json_extract_string(jb, '$.routes') = '')
             OR (rt = 'ARRAY' AND json_array_length(jb, '$.routes') = 0)
             OR (rt = 'OBJECT' AND len(json_keys(jb, '$.routes')) = 0), false) AS falsy
    FROM (
      SELECT *, CASE WHEN json_type(jb) = 'OBJECT' THEN json_type(jb, '$.routes') END AS rt
      FROM (
        SELECT {REQUEST_KEY}, status_code, body, fetched_at, CASE WHEN json_valid(body) THEN body END AS jb
        FROM route_responses
        QUALIFY row_number() OVER (PARTITION BY {REQUEST_KEY}
                                   ORDER BY fetched_at DESC, body ASC NULLS LAST, status_code) = 1))))"""

DECODED = f"""tok AS (
  SELECT {REQUEST_KEY}, geometry, regexp_extract_all(geometry, '[_-~]*[?-^]') AS toks FROM routes WHERE status = 'ok'),
valid_routes AS (
  SELECT * FROM tok
  WHERE array_to_string(toks, '') = geometry AND len(toks) % 2 = 0
    AND NOT coalesce(list_bool_or(list_transform(toks, lambda t: length(t) > 7)), false)),
tokens AS (SELECT {REQUEST_KEY}, generate_subscripts(toks, 1) AS i, unnest(toks) AS t FROM valid_routes),
raw_values AS (
  SELECT {REQUEST_KEY}, i,
         CAST(list_sum(list_transform(range(length(t)), lambda j: CAST((ascii(t[j + 1]) - 63) & 31 AS BIGINT) << (5 * j))) AS BIGINT) AS v
  FROM tokens),
steps AS (
  SELECT {REQUEST_KEY}, (i - 1) // 2 AS k, (i - 1) % 2 AS axis,
         CASE WHEN v % 2 = 1 THEN -(v >> 1) - 1 ELSE v >> 1 END AS delta
  FROM raw_values),
sums AS (
  SELECT {REQUEST_KEY}, k, axis, sum(delta) OVER (PARTITION BY {REQUEST_KEY}, axis ORDER BY k) AS total FROM steps),
decoded AS (
  SELECT {REQUEST_KEY}, CAST(k AS INTEGER) AS seq,
         CAST(max(CASE WHEN axis = 1 THEN total END) AS DOUBLE) / 100000.0 AS lon,
         CAST(max(CASE WHEN axis = 0 THEN total END) AS DOUBLE) / 100000.0 AS lat
  FROM sums GROUP BY {REQUEST_KEY}, k),
vcount AS (SELECT {REQUEST_KEY}, count(*) AS n FROM decoded GROUP BY {REQUEST_KEY})"""

BLANK = r"""regexp_full_match(coalesce({c}, ''), '[\t\n\x{{0B}}\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{1C}}-\x{{1F}}]*')"""

TRIPS = f"""t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
ends AS (
  SELECT t.trip_id, t.origin, t.destination, t.profile, t.buffer_m,
         ({BLANK.format(c='t.origin')} OR {BLANK.format(c='t.destination')}) AS is_blank,
         o.lon AS o_lon, o.lat AS o_lat, d.lon AS d_lon, d.lat AS d_lat
  FROM t LEFT JOIN (SELECT * FROM places WHERE found) o ON o.address = t.origin
         LEFT JOIN (SELECT * FROM places WHERE found) d ON d.address = t.destination)"""

OUTCOMES = f"""WITH {PLACES}, {ROUTES}, {DECODED}, {TRIPS},
outcomes AS (
  SELECT e.*, coalesce(r.status, 'no_route') AS route_status, r.details AS route_details, coalesce(vc.n, 0) AS n_vertices,
         CASE WHEN e.is_blank THEN 'blank_input'
              WHEN e.o_lon IS NULL OR e.o_lat IS NULL THEN 'origin_not_found'
              WHEN e.d_lon IS NULL OR e.d_lat IS NULL THEN 'destination_not_found'
              WHEN coalesce(r.status, 'no_route') <> 'ok' THEN coalesce(r.status, 'no_route')
              WHEN coalesce(vc.n, 0) < 2 THEN 'routing_failed'
              ELSE 'ok' END AS status,
         CASE WHEN e.is_blank THEN 'Please enter both locations.'
              WHEN e.o_lon IS NULL OR e.o_lat IS NULL THEN 'Could not find location: ' || e.origin
              WHEN e.d_lon IS NULL OR e.d_lat IS NULL THEN 'Could not find location: ' || e.destination
              WHEN coalesce(r.status, 'no_route') = 'no_route' THEN 'No route found.'
              WHEN r.status <> 'ok' THEN 'Routing failed.'
              WHEN coalesce(vc.n, 0) < 2 THEN 'Routing failed.' END AS error,
         CASE WHEN e.is_blank OR e.o_lon IS NULL OR e.o_lat IS NULL OR e.d_lon IS NULL OR e.d_lat IS NULL THEN NULL
              WHEN coalesce(r.status, 'no_route') <> 'ok' THEN r.details
              WHEN coalesce(vc.n, 0) < 2 THEN 'invalid route reply' END AS details
  FROM ends e LEFT JOIN routes r USING ({REQUEST_KEY}) LEFT JOIN vcount vc USING ({REQUEST_KEY}))"""

EXTRACT_PLACES = f"WITH {PLACES} SELECT address, found, lon, lat FROM places"

EXTRACT_ROUTES = f"WITH {ROUTES} SELECT {REQUEST_KEY}, status, details, geometry FROM routes"

DECODE_ROUTES = f"WITH {ROUTES}, {DECODED} SELECT {REQUEST_KEY}, seq, lon, lat FROM decoded"

VALIDATE_TRIPS = f"""SELECT trip_id, ({BLANK.format(c='origin')} OR {BLANK.format(c='destination')}) AS is_blank
FROM (SELECT DISTINCT ON (trip_id) * FROM trips)"""

GEOCODE_TRIPS = f"WITH {PLACES}, {TRIPS} SELECT trip_id, o_lon, o_lat, d_lon, d_lat FROM ends"

RESOLVE_TRIP_ENDPOINTS = f"""WITH {PLACES}, {TRIPS}
SELECT trip_id, is_blank, o_lon, o_lat, d_lon, d_lat,
       CASE WHEN is_blank THEN 'blank_input'
            WHEN o_lon IS NULL OR o_lat IS NULL THEN 'origin_not_found'
            WHEN d_lon IS NULL OR d_lat IS NULL THEN 'destination_not_found'
            ELSE 'resolved' END AS status
FROM ends"""

ATTACH_ROUTES = f"""WITH {PLACES}, {ROUTES}, {TRIPS}
SELECT e.trip_id, r.status IS NOT NULL AS matched, coalesce(r.status, 'no_route') AS status, r.details, r.geometry
FROM ends e LEFT JOIN routes r USING ({REQUEST_KEY})
WHERE e.o_lon IS NOT NULL AND e.o_lat IS NOT NULL AND e.d_lon IS NOT NULL AND e.d_lat IS NOT NULL"""

TRIP_STATUS = f"{OUTCOMES} SELECT trip_id, status, error, details FROM outcomes"

TRIP_STATUS_COUNTS = f"{OUTCOMES} SELECT status, count(*) AS trips FROM outcomes GROUP BY status"

GEOCODE_FAILURES = f"""WITH {PLACES},
t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
needed AS (
  SELECT trip_id, unnest([origin, destination]) AS address FROM t
  WHERE NOT ({BLANK.format(c='origin')} OR {BLANK.format(c='destination')}))
SELECT n.address, CASE WHEN bool_or(p.found IS NULL) THEN 'no_reply' ELSE 'not_found' END AS reason,
       count(DISTINCT n.trip_id) AS trips
FROM needed n LEFT JOIN places p USING (address)
WHERE NOT coalesce(p.found, false)
GROUP BY n.address"""

PENDING_ROUTE_REQUESTS = f"""WITH {PLACES}, {TRIPS}
SELECT {REQUEST_KEY}, count(DISTINCT trip_id) AS trips
FROM ends e
WHERE NOT is_blank AND o_lon IS NOT NULL AND o_lat IS NOT NULL AND d_lon IS NOT NULL AND d_lat IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM route_responses r WHERE r.profile = e.profile AND r.o_lon = e.o_lon
                  AND r.o_lat = e.o_lat AND r.d_lon = e.d_lon AND r.d_lat = e.d_lat)
GROUP BY {REQUEST_KEY}"""

INGEST_ROUTE_REPLIES = f"""WITH {ROUTES}, {DECODED}
SELECT d.{REQUEST_KEY.replace(', ', ', d.')}, d.seq, d.lon, d.lat
FROM decoded d JOIN vcount v USING ({REQUEST_KEY}) WHERE v.n >= 2"""

MERGE_GEOCODE_CACHE = f"WITH {PLACES} SELECT address, found, lon, lat, fetched_at FROM places"

MERGE_ROUTE_CACHE = f"WITH {ROUTES} SELECT {REQUEST_KEY}, status, details, geometry, fetched_at FROM routes"

STREETS = r"""(SELECT *, regexp_extract(plain, '^([0-9]*)', 1) AS digits, length(digits) BETWEEN 1 AND 9 AS numbered,
       CASE WHEN numbered THEN substring(plain, length(digits) + 1) ELSE plain END AS street,
       CASE WHEN numbered THEN CAST(digits AS BIGINT) ELSE 0 END AS number
FROM (SELECT *, regexp_replace(regexp_replace(lower(address), '^{s}+|{s}+$', '', 'g'), '{s}+', ' ', 'g') AS plain FROM {t}))"""
ADDRESS_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"

NEAREST_KNOWN_ADDRESSES = f"""WITH {PLACES},
failed AS ({GEOCODE_FAILURES}),
located AS (SELECT address, lon, lat FROM places WHERE found AND isfinite(lon) AND isfinite(lat))
SELECT f.address, k.address AS neighbour, abs(k.number - f.number) AS gap, k.lon, k.lat
FROM {STREETS.format(s=ADDRESS_SPACE, t='failed')} f
LEFT JOIN {STREETS.format(s=ADDRESS_SPACE, t='located')} k ON f.street = k.street AND f.numbered = k.numbered
QUALIFY row_number() OVER (PARTITION BY f.address ORDER BY abs(k.number - f.number), k.number, k.address) = 1"""
