"""Reply caches upserted batch by batch: the current answer per address or routing request.

Merging a batch parses its replies, keeps the chosen reply per key within the
batch, writes those rows to a folder of their own and then lists that folder in the
cache's ``merges`` table, so a merge counts whole or not at all. Reading the
cache applies the same choice (latest fetched_at, ties to the body first in
code-point order, nulls last) across all merges. The choice is an associative
minimum, so batches may come in any split and any order, merging a batch twice
changes nothing, and a merge stopped before its commit is simply run again.
Writes are proportional to the batch, never to the cache.

Compacting publishes the current replies as the cache's base, with a list of the
merges it covers. Readers take the latest base and only the merges that it doesn't
cover: those that came while it was written, or later. Folders that a base
has replaced stay on disk (``replaced_merges`` lists them for whoever cleans up).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators.replies import REQUEST_KEY, chosen_reply, parse_places, parse_route_replies
from crashscope.plans.publish import current_version, publish, read_published

PLACE_FIELDS = ("body", "fetched_at", "found", "lon", "lat")
ROUTE_FIELDS = ("status_code", "body", "fetched_at", "status", "details", "geometry")


def work_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run's state: under spark.checkpoint.dir, or a local folder in local mode."""
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return os.path.join(tempfile.mkdtemp(prefix="crashscope-"), name)
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")


def _append(rows: DataFrame, root: str) -> None:
    merge = uuid.uuid4().hex
    rows.write.parquet(f"{root}/deltas/{merge}")
    rows.sparkSession.createDataFrame([(merge,)], "merge string").coalesce(1).write.mode("append").parquet(f"{root}/merges")


def _has_base(spark: SparkSession, root: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/base/manifest/_SUCCESS")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _merges(spark: SparkSession, root: str) -> list[str]:
    """Every merge listed so far, one for each batch."""
    return [r.merge for r in spark.read.parquet(f"{root}/merges").collect()]


def replaced_merges(spark: SparkSession, root: str) -> list[str]:
    """The merges that the current base covers, whose folders under deltas are no longer read."""
    return [r.merge for r in read_published(spark, f"{root}/base", "merges").collect()] if _has_base(spark, root) else []


def _read(spark: SparkSession, root: str, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The current reply per key, from the latest base and the merges that it doesn't cover."""
    rows = []
    covered = set()
    if _has_base(spark, root):
        version = current_version(spark, f"{root}/base")
        rows.append(read_published(spark, f"{root}/base", version=version))
        covered = {r.merge for r in read_published(spark, f"{root}/base", "merges", version).collect()}
    later = [f"{root}/deltas/{m}" for m in _merges(spark, root) if m not in covered]
    if later:
        rows.append(spark.read.parquet(*later))
    return chosen_reply(reduce(DataFrame.unionByName, rows), list(keys), list(fields))


def _compact(spark: SparkSession, root: str, keys: Sequence[str], fields: Sequence[str]) -> None:
    # The merges are listed before the replies are read, so one that comes in between is read again later, not lost.
    merges = _merges(spark, root)
    publish(_read(spark, root, keys, fields), f"{root}/base", merges=lambda _: spark.createDataFrame([(m,) for m in merges], "merge string"))


def compact_geocode_cache(spark: SparkSession, root: str) -> None:
    """Fold the merges of the geocoder cache at root into one table."""
    _compact(spark, root, ["address"], PLACE_FIELDS)


def compact_route_cache(spark: SparkSession, root: str) -> None:
    """Fold the merges of the router cache at root into one table."""
    _compact(spark, root, REQUEST_KEY, ROUTE_FIELDS)


def merge_geocode_batch(batch: DataFrame, root: str) -> None:
    """Upsert one batch of geocoder replies (address, body, fetched_at) into the cache at root."""
    parsed = parse_places(batch, ["address", "body", "fetched_at"])
    _append(chosen_reply(parsed, ["address"], list(PLACE_FIELDS)), root)


def read_geocode_cache(spark: SparkSession, root: str) -> DataFrame:
    """address, found, lon, lat and fetched_at of the current reply per address."""
    return _read(spark, root, ["address"], PLACE_FIELDS).select("address", "found", "lon", "lat", "fetched_at")


def merge_route_batch(batch: DataFrame, root: str) -> None:
    """Upsert one batch of router replies into the cache at root."""
    parsed = parse_route_replies(batch, [*REQUEST_KEY, "body", "fetched_at", "status_code"])
    _append(chosen_reply(parsed, list(REQUEST_KEY), list(ROUTE_FIELDS)), root)


def read_route_cache(spark: SparkSession, root: str) -> DataFrame:
    """Request key, status, details, geometry and fetched_at of the current reply per request."""
    current = _read(spark, root, REQUEST_KEY, ROUTE_FIELDS)
    return current.select(*REQUEST_KEY, "status", "details", "geometry", "fetched_at")


def monthly_batches(replies: DataFrame) -> list[DataFrame]:
    """Split stored replies into the batches they arrived in, one per month of fetched_at.

    The newest month comes first, to show that the order of batches does not matter.
    """
    month = F.date_trunc("month", F.col("fetched_at"))
    months = [r[0] for r in replies.select(month.alias("m")).distinct().orderBy(F.col("m").desc()).collect()]
    return [replies.filter(month == F.lit(m)) for m in months]


def compact_replies(geocode_responses: DataFrame, route_responses: DataFrame) -> DataFrame:
    """The one stored reply that counts per address and per routing request.

    store is 'geocode' or 'route', columns that only the other store has are
    null, and dropped counts the key's other stored rows. The latest reply
    stays; ties go to the body first in code-point order, then to the lowest
    status_code, nulls last in both. A popular key is one row per task before the shuffle.
    """

    def kept(replies: DataFrame, store: str, keys: Sequence[str]) -> DataFrame:
        order = F.struct(
            (-F.unix_micros("fetched_at")).alias("age"),
            F.col("body").isNull().alias("no_body"),
            "body",
            F.col("status_code").isNull().alias("no_status"),
            "status_code",
        )
        best = replies.groupBy(*keys).agg(F.min(order).alias("r"), (F.count("*") - 1).alias("dropped"))
        return best.select(
            F.lit(store).alias("store"), *keys, "r.status_code", "r.body", F.timestamp_micros(-F.col("r.age")).alias("fetched_at"), "dropped"
        )

    both = kept(geocode_responses, "geocode", ["address"]).unionByName(
        kept(route_responses, "route", REQUEST_KEY), allowMissingColumns=True
    )
    return both.select("store", "address", *REQUEST_KEY, "status_code", "body", "fetched_at", "dropped")
