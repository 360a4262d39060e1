"""Jobs that write tables: publishing, caches, ingest, map layers and the route-check stream."""

import os
import shutil

import pytest

from crashscope.operators import replies
from crashscope.plans import caches, route_check
from crashscope.sources import tables as src
from crashscope.streaming import route_check_stream as stream
from tests.compare import rows_of


def test_geocode_cache_any_split_any_order(spark, sf001, scratch):
    responses = src.read_geocode_responses(spark, sf001)
    want = rows_of(replies.extract_places(responses))
    batches = caches.monthly_batches(responses)
    root = os.path.join(scratch, "cache")
    for batch in batches:
        caches.merge_geocode_batch(batch, root)
    assert rows_of(caches.read_geocode_cache(spark, root)) == want
    caches.merge_geocode_batch(batches[0], root)
    assert rows_of(caches.read_geocode_cache(spark, root)) == want
    other = os.path.join(scratch, "cache2")
    halves = responses.randomSplit([0.5, 0.5], seed=7)
    for batch in reversed(halves):
        caches.merge_geocode_batch(batch, other)
    assert rows_of(caches.read_geocode_cache(spark, other)) == want


def test_route_cache_matches_extract_routes(spark, sf001, scratch):
    responses = src.read_route_responses(spark, sf001)
    root = os.path.join(scratch, "routes")
    for batch in responses.randomSplit([0.3, 0.3, 0.4], seed=3):
        caches.merge_route_batch(batch, root)
    assert rows_of(caches.read_route_cache(spark, root)) == rows_of(replies.extract_routes(responses))


def test_route_reply_ingest(spark, sf001, scratch):
    responses = src.read_route_responses(spark, sf001)
    replies.write_route_replies(responses, scratch)
    vertices = spark.read.parquet(f"{scratch}/route_vertices")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    keys = list(replies.REQUEST_KEY)
    all_keys = responses.select(*keys).distinct().count()
    assert vertices.select(*keys).distinct().count() + quarantine.count() == all_keys
    assert vertices.select(*keys).intersect(quarantine.select(*keys)).count() == 0
    before = rows_of(vertices)
    replies.write_route_replies(responses, scratch)
    assert rows_of(spark.read.parquet(f"{scratch}/route_vertices")) == before


def test_route_check_stream_restarts_without_loss_or_repeats(spark, sf001, scratch):
    trips = src.read_trips(spark, sf001)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    parts = trips.randomSplit([0.4, 0.3, 0.3], seed=11)
    # Each part arrives as its own file; the first part arrives twice.
    for i, part in enumerate([parts[0], parts[1], parts[0], parts[2]]):
        part.coalesce(1).write.parquet(os.path.join(scratch, f"part{i}"))
    statics = (src.read_crashes(spark, sf001), src.read_geocode_responses(spark, sf001), src.read_route_responses(spark, sf001))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def deliver(i):
        folder = os.path.join(scratch, f"part{i}")
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        shutil.copy(os.path.join(folder, name), os.path.join(inbox, f"trips-{i}.parquet"))

    def drain():
        q = stream.start_route_check_stream(
            stream.trip_stream(spark, inbox, max_files=1), *statics, out_dir=out, checkpoint_dir=ckpt, available_now=True
        )
        q.awaitTermination()

    deliver(0)
    deliver(1)
    drain()
    deliver(2)
    deliver(3)
    drain()
    got = stream.read_answers(spark, out)
    assert got.count() == got.select("trip_id").distinct().count()
    want = route_check.route_check(src.read_crashes(spark, sf001), trips, *statics[1:])
    assert rows_of(got) == rows_of(want)


def test_route_check_writes_summary_hits_and_paths(spark, sf001, scratch):
    inputs = (src.read_crashes(spark, sf001), src.read_trips(spark, sf001),
              src.read_geocode_responses(spark, sf001), src.read_route_responses(spark, sf001))
    rc = route_check.route_check_tables(*inputs)
    route_check.write_route_check(rc, inputs[0], scratch)
    summary = spark.read.parquet(f"{scratch}/summary")
    hits = spark.read.parquet(f"{scratch}/hits")
    paths = spark.read.parquet(f"{scratch}/paths")
    assert summary.count() == inputs[1].select("trip_id").distinct().count()
    ok = summary.filter("status = 'ok'")
    assert paths.count() == ok.count()
    per_trip = {r.trip_id: r["count"] for r in hits.groupBy("trip_id").count().collect()}
    for r in ok.collect():
        assert per_trip.get(r.trip_id, 0) == r.deaths
    failed = summary.filter("status <> 'ok'")
    assert failed.filter("deaths IS NOT NULL OR distance_km IS NOT NULL").count() == 0


def test_supplied_route_check_and_endpoint_writers(spark, sf001, scratch):
    from crashscope.operators import trips as trip_ops
    from crashscope.plans import given_routes

    rv, trips, crashes = src.read_route_vertices(spark, sf001), src.read_trips(spark, sf001), src.read_crashes(spark, sf001)
    given_routes.write_given_route_check(rv, trips, crashes, os.path.join(scratch, "given"))
    summary = spark.read.parquet(os.path.join(scratch, "given", "summary"))
    hits = spark.read.parquet(os.path.join(scratch, "given", "hits"))
    deaths = {r.trip_id: r.deaths for r in summary.filter("status = 'ok'").collect()}
    counted = {r.trip_id: r["count"] for r in hits.groupBy("trip_id").count().collect()}
    assert all(counted.get(t, 0) == d for t, d in deaths.items())
    trip_ops.write_trip_endpoints(trips, src.read_geocode_responses(spark, sf001), os.path.join(scratch, "ends"))
    ends = spark.read.parquet(os.path.join(scratch, "ends"))
    assert ends.count() == trips.select("trip_id").distinct().count()
