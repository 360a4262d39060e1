"""Map tiles, danger profiles, reply compaction and the jobs that write their tables."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crashscope.functions.geo import EARTH_RADIUS
from crashscope.operators.replies import extract_places, extract_routes
from crashscope.plans import caches, jobs
from crashscope.sources import tables as src
from tests.compare import rows_of, table_folder


def project(lat, lon):
    return EARTH_RADIUS * math.radians(lon), EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def _plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_danger_profile_against_every_segment(spark, sf0001):
    profile = jobs.route_danger_profile(spark, sf0001).collect()
    paths = {r.trip_id: [project(p.lat, p.lon) for p in r.path] for r in jobs.route_check_paths(spark, sf0001).collect()}
    want, labels = defaultdict(Counter), defaultdict(Counter)
    lengths = {t: sum(math.dist(a, b) for a, b in zip(p, p[1:])) for t, p in paths.items()}
    for hit in jobs.route_check_hits(spark, sf0001).select("trip_id", "LATITUDE", "LONGITUDE", "factor_label").collect():
        x, y = project(hit.LATITUDE, hit.LONGITUDE)
        places, start = [], 0.0
        for (ax, ay), (bx, by) in zip(paths[hit.trip_id], paths[hit.trip_id][1:]):
            length = math.dist((ax, ay), (bx, by))
            t = min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length**2)) if length else 0
            places.append((math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay)), start + t * length))
            start += length
        km = int(min(p for d, p in places if d <= min(places)[0] + 0.001) // 1000)
        want[hit.trip_id][km] += 1
        if hit.factor_label is not None:
            labels[hit.trip_id, km][hit.factor_label] += 1
    assert len(profile) == sum(int(n // 1000) + 1 for n in lengths.values())
    for r in profile:
        assert r.deaths == want[r.trip_id][r.km]
        top = labels[r.trip_id, r.km]
        assert r.top_factor == (min(top, key=lambda k: (-top[k], k)) if top else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_keeps_the_reply_that_counts(spark, data_root, folder):
    data_dir = table_folder(data_root, folder)
    kept = jobs.compact_reply_caches(spark, data_dir)
    places, routes = src.read_geocode_responses(spark, data_dir), src.read_route_responses(spark, data_dir)
    counts = {r.store: (r.n, r.dropped) for r in kept.groupBy("store").agg(F.count("*").alias("n"), F.sum("dropped").alias("dropped")).collect()}
    assert sum(counts["geocode"]) == places.count() and sum(counts["route"]) == routes.count()
    geocode, route = kept.filter("store = 'geocode'"), kept.filter("store = 'route'")
    assert rows_of(extract_places(geocode)) == rows_of(extract_places(places))
    assert rows_of(extract_routes(route)) == rows_of(extract_routes(routes))


def test_jobs_write_all_their_tables(spark, sf0001, scratch):
    jobs.route_check(spark, sf0001, f"{scratch}/check")
    jobs.ingest_route_replies(spark, sf0001, f"{scratch}/replies")
    jobs.explore_view(spark, sf0001, out_dir=f"{scratch}/view")
    jobs.load_crash_snapshot(spark, sf0001, f"{scratch}/crashes")
    written = {name: sorted(os.listdir(f"{scratch}/{name}")) for name in ("check", "replies", "view", "crashes")}
    assert written == {
        "check": ["hits", "paths", "summary"],
        "replies": ["quarantine", "route_vertices"],
        "view": ["clusters", "legend", "markers", "summary", "top_factors"],
        "crashes": ["manifest", "versions"],
    }


@pytest.mark.parametrize(
    "body, found",
    [
        ('[{"lon":"1","lat":"2"}]', True),
        (' [{"lon":1,"lat":2}] \n', True),
        ('[{"lon":"1","lat":"2"}] oops', False),
        ('[{"lon":"1","lat":"2"}],[1]', False),
        ('[{"lon":"1","lat":"2"}]]', False),
        ('[{"lon":"1\\n","lat":"2"}]', True),
        ("", False),
        (None, False),
    ],
)
def test_only_a_whole_reply_counts(spark, body, found):
    rows = spark.createDataFrame([("a", 200, body)], "address string, status_code int, body string")
    assert extract_places(rows.withColumn("fetched_at", F.current_timestamp())).first().found is found


NUMBERS = {
    "1": 1.0, "-0.5": -0.5, "1e3": 1000.0, "true": 1.0, "false": 0.0,
    '" 1 "': 1.0, '"\\u00a01\\u3000"': 1.0, '"1_000"': 1000.0, '"+.5"': 0.5, '"5."': 5.0, '"1_0.2_5e-1"': 1.025,
    '"nan"': "nan", '"-NaN"': "nan", '"INF"': math.inf, '"-Infinity"': -math.inf, '"+inf"': math.inf,
    "null": None, "[1]": None, "{}": None, '""': None, '"1__0"': None, '"_1"': None, '"1_"': None, '"1 0"': None,
    '"1,5"': None, '"."': None, '"e5"': None, '"1e"': None, '"0x1"': None, '"1d"': None, '"infin"': None, '"true"': None,
}


def test_every_way_to_write_a_coordinate(spark):
    rows = [(text, 200, f'[{{"lon":{text},"lat":2}}, "ignored"]') for text in NUMBERS]
    replies = spark.createDataFrame([*rows, ("missing", 200, '[{"lat":2}]')], "address string, status_code int, body string")
    found = {r.address: r for r in extract_places(replies.withColumn("fetched_at", F.current_timestamp())).collect()}
    for text, want in {**NUMBERS, "missing": None}.items():
        row = found[text]
        assert row.found is (want is not None), text
        got = "nan" if row.lon is not None and math.isnan(row.lon) else row.lon
        assert (got, row.lat) == (want, None if want is None else 2.0), text


def test_hits_are_written_in_travel_order(spark, sf001, scratch):
    profile = jobs.route_danger_profile(spark, sf001, scratch)
    hits = spark.read.parquet(f"{scratch}/hits")
    full = jobs.route_check_hits(spark, sf001)
    assert rows_of(hits.select("trip_id", "crash_id")) == rows_of(full.select("trip_id", "crash_id"))
    assert profile.agg(F.sum("deaths")).first()[0] == hits.count() > 0
    for file in hits.inputFiles():
        places = [(r.trip_id, r.position) for r in spark.read.parquet(file).collect()]
        assert places == sorted(places)
    radius = src.read_trips(spark, sf001).select("trip_id", "buffer_m").distinct()
    assert hits.join(radius, "trip_id").filter("distance >= buffer_m or position < 0").count() == 0


def test_merges_during_and_after_compaction_count(spark, scratch, monkeypatch):
    def batch(*rows):
        stored = [(address, f'[{{"lon":{lon},"lat":1}}]', datetime(2026, 1, day)) for address, lon, day in rows]
        return spark.createDataFrame(stored, "address string, body string, fetched_at timestamp")

    def cached():
        return {r.address: r.lon for r in caches.read_geocode_cache(spark, scratch).collect()}

    caches.merge_geocode_batch(batch(("a", 1, 1), ("b", 2, 1)), scratch)
    caches.merge_geocode_batch(batch(("a", 3, 2)), scratch)
    write = caches.publish

    def publish_slowly(*args, **kwargs):
        caches.merge_geocode_batch(batch(("b", 4, 3)), scratch)
        return write(*args, **kwargs)

    monkeypatch.setattr(caches, "publish", publish_slowly)
    caches.compact_geocode_cache(spark, scratch)
    assert cached() == {"a": 3, "b": 4} and len(caches.replaced_merges(spark, scratch)) == 2
    caches.merge_geocode_batch(batch(("c", 5, 1), ("a", 9, 1)), scratch)
    assert cached() == {"a": 3, "b": 4, "c": 5}
    monkeypatch.undo()
    caches.compact_geocode_cache(spark, scratch)
    caches.compact_geocode_cache(spark, scratch)
    assert cached() == {"a": 3, "b": 4, "c": 5} and len(caches.replaced_merges(spark, scratch)) == 4
