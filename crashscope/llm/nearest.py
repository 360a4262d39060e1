"""Nearest neighbours by an inverted-list index that abandons far vectors after a few dimensions.

Every vector belongs to the list of its nearest centroid, and a query looks only into the
lists nearest to it. Vectors are rotated at random, so the distance over
the first dimensions is a fair sample of the whole distance: within a list,
distances grow by one block of columns at a time, and a hypothesis test drops each vector
whose partial distance is already too large for it to be among the nearest. Those that
survive get their exact distance on the original vectors.

Centroids and the number of lists to look into are fitted on a bounded sample of
SAMPLE_ROWS vectors; every vector is indexed. Equal vectors are searched once. Lists are
cut into chunks and queries into blocks, so a task holds at most about CHUNK_ROWS vectors and
BLOCK_QUERIES queries at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.execution import materialize

SAMPLE_ROWS = 20_000
ROWS_PER_LIST = 1000
MOST_LISTS = 2000
CHUNK_ROWS = 4096
BLOCK_QUERIES = 4096
#: Share of true neighbours that the lists looked into must hold on the sample.
WANTED_RECALL = 0.97
COLUMN_BLOCK = 8
#: How far, in standard errors, a partial distance must exceed its limit before the vector is dropped.
CERTAINTY = 2.1


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list array of equally long float vectors as rows of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else np.empty((0, 0))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)[None, :], 0)


@dataclass(frozen=True)
class ListIndex:
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int
    anchors: np.ndarray  # a few real vectors, to bound how far a query's neighbours can be

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, neighbours: int, seed: int = 0) -> ListIndex:
        draw = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(draw.standard_normal((sample.shape[1],) * 2))
        centroids = sample[draw.choice(len(sample), min(lists, len(sample)), replace=False)]
        for _ in range(10):
            home = squared_distances(sample, centroids).argmin(1)
            sizes = np.bincount(home, minlength=len(centroids))
            sums = np.zeros_like(centroids)
            np.add.at(sums, home, sample)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        home = squared_distances(sample, centroids).argmin(1)
        queries = sample[draw.choice(len(sample), min(300, len(sample)), replace=False)]
        true = np.argsort(squared_distances(queries, sample), axis=1)[:, 1 : neighbours + 1]
        order = np.argsort(squared_distances(queries, centroids), axis=1)
        place = np.argsort(order, axis=1)
        needed = np.sort(np.take_along_axis(place, home[true], axis=1).ravel())
        probes = int(needed[int(WANTED_RECALL * (len(needed) - 1))]) + 1 if len(needed) else len(centroids)
        return cls(centroids, rotation, probes, sample[: min(len(sample), 2000)])

    def home(self, vectors: np.ndarray) -> np.ndarray:
        parts = [squared_distances(vectors[i : i + 1000], self.centroids).argmin(1) for i in range(0, len(vectors), 1000)]
        return np.concatenate([np.empty(0, int), *parts])

    def lists_to_search(self, query: np.ndarray, rows: np.ndarray, neighbours: int) -> np.ndarray:
        """The nearest lists: probes of them, or more until they hold enough rows."""
        order = np.argsort(squared_distances(query[None], self.centroids)[0])
        enough = int(np.searchsorted(np.cumsum(rows[order]), neighbours + 1)) + 1
        return order[: max(self.probes, enough)]

    def reach(self, queries: np.ndarray, neighbours: int) -> np.ndarray:
        """A squared distance within which each query surely has its neighbours and itself."""
        if len(self.anchors) <= neighbours:
            return np.full(len(queries), np.inf)
        return np.partition(squared_distances(queries, self.anchors), neighbours, axis=1)[:, neighbours]


def scan(index: ListIndex, queries: np.ndarray, vectors: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and exact distance of all pairs that may be among the nearest."""
    turned, asked = vectors @ index.rotation, queries @ index.rotation
    limit = index.reach(queries, neighbours) * (1 + 1e-9)
    dims = vectors.shape[1]
    q = np.repeat(np.arange(len(queries)), len(vectors))
    v = np.tile(np.arange(len(vectors)), len(queries))
    partial = np.zeros(len(q))
    for begin in range(0, dims, COLUMN_BLOCK):
        end = min(begin + COLUMN_BLOCK, dims)
        if begin == 0:
            partial = squared_distances(asked[:, :end], turned[:, :end]).ravel()
        else:
            partial += ((asked[q, begin:end] - turned[v, begin:end]) ** 2).sum(1)
        if end < dims:
            keep = partial * (dims / end) <= limit[q] * (1 + CERTAINTY / np.sqrt(end)) ** 2
            q, v, partial = q[keep], v[keep], partial[keep]
    return q, v, np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))


def usable(vector: str) -> Column:
    """True for vectors with a length above zero and finite components only."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score (distance) of the vectors nearest to each query row.

    Candidates are all rows but the query's own, ties go to the smaller vec_id.
    Rows take no part if their id is null or their vector is null, zero or holds a null
    or non-finite component, or has another length than most. An empty table gives an empty result.
    """
    named = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = named.filter(usable("vector") & F.col("id").isNotNull())
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = usual["n"] if usual else 0
    rows = rows.filter(F.size("vector") == dims).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))

    # One row per different vector, with the only ids of its copies that can be among a query's nearest.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id")) <= neighbours + 1
    ranked = rows.select("id", "vector").withColumn("first", first).filter("first")
    copies = materialize(ranked.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("key", F.col("ids")[0]))
    asked = materialize(rows.filter("asks").select("id", "vector").join(copies, "vector").select(F.col("id").alias("query_id"), "key"))

    total = copies.count()
    sample = copies.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    lists = min(MOST_LISTS, total // ROWS_PER_LIST + 1)
    index = ListIndex.fit(as_matrix(sample), lists, neighbours) if total else None

    @F.arrow_udf("int")
    def home(v: pa.Array) -> pa.Array:
        return pa.array(index.home(as_matrix(v)), pa.int32())

    placed = materialize(copies.select("key", "vector", home("vector").alias("list")))
    sizes = np.zeros(lists, np.int64)
    for r in placed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    chunks = -(-sizes // CHUNK_ROWS)

    @F.arrow_udf("array<struct<list:int,chunk:int>>")
    def targets(v: pa.Array) -> pa.Array:
        found = (index.lists_to_search(x, sizes, neighbours).tolist() for x in as_matrix(v))
        pairs = [[{"list": i, "chunk": c} for i in own for c in range(chunks[i])] for own in found]
        return pa.array(pairs, pa.list_(pa.struct([("list", pa.int32()), ("chunk", pa.int32())])))

    different = asked.select("key").distinct()
    blocks = different.count() // BLOCK_QUERIES + 1
    chunk_count = F.get(F.array(*map(F.lit, chunks.tolist())), F.col("list"))
    hashed = F.xxhash64("key")
    stored = placed.withColumn("chunk", F.pmod(hashed, chunk_count).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    sought = (
        different.join(copies.select("key", "vector"), "key")
        .withColumn("target", F.explode(targets("vector")))
        .select("key", "vector", "target.*", F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"))
    )

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        return best_pairs(index, queries, members, neighbours)

    place = ["list", "chunk", "block"]
    found = sought.groupBy(*place).cogroup(stored.groupBy(*place)).applyInArrow(search, "query long, key long, score double")
    near = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("score", "key"))).filter(F.col("n") <= neighbours + 1)
    spread = near.join(copies.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
    pairs = asked.join(spread, asked["key"] == spread["query"]).filter("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def best_pairs(index: ListIndex, queries: pa.Table, members: pa.Table, neighbours: int) -> pa.Table:
    """The neighbours + 1 nearest members of each query, ties to the smaller key."""
    keys, asking = members["key"].to_numpy(), queries["key"].to_numpy()
    out: list[tuple[np.ndarray, ...]] = []
    if len(keys) and len(asking):
        vectors, wanted = as_matrix(members["vector"]), as_matrix(queries["vector"])
        for part in _parts(len(asking), len(keys)):
            q, v, score = scan(index, wanted[part], vectors, neighbours)
            order = np.lexsort((keys[v], score, q))
            q, v, score = q[order], v[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) <= neighbours
            out.append((asking[part][q[best]], keys[v[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, t) for t in ("i8", "i8", "f8")]
    return pa.table(dict(zip(("query", "key", "score"), columns)))


def _parts(queries: int, members: int) -> Iterator[slice]:
    """Slices of queries small enough to hold all their pairs with members."""
    step = max(1, 500_000 // members)
    return (slice(i, i + step) for i in range(0, queries, step))
