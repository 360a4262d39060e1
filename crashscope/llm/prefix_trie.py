"""The trie of conversation prefixes: which conversations begin with the same turns, and what that saves.

A node is a distinct sequence of first turns, from the root of no turns. Its members
are the conversations that begin so.

Conversations are sorted by their turns' digests and cut into shards of about equal size, so
a shard holds all that begins alike, but for what is cut at its ends. A task packs its shard into a double array: turns get dense
numbers, node s finds its child by turn c at BASE[s] + c, and CHECK there names s. It
then walks every conversation down from the root and adds up each node's figures.

Only nodes on the first and last path of a shard can also lie in other shards. The part of a shard's first path that
the shard before has too (the seam) is counted there, so it is taken out of the sums here, and what is left adds up
over shards. Conversations that are all alike may fill many shards this way.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crashscope.operators.execution import materialize, rows_at_most, skew_join

TURNS_PER_SHARD = 500_000
_BROADCAST_NODES = 200_000
_FREE = -1


class DoubleArray:
    """A trie of sequences in two arrays; equal prefixes must be adjacent, shorter sequences first."""

    def __init__(self, sequences: list[list[bytes]]):
        self.base = array("q", [0])
        self.check = array("q", [0])
        self.codes: dict[bytes, int] = {}
        self.nodes = [0]
        self._free = 1
        todo = [(0, 0, len(sequences), 0)]
        while todo:
            node, low, high, depth = todo.pop()
            while low < high and len(sequences[low]) == depth:
                low += 1
            starts = [i for i in range(low, high) if i == low or sequences[i][depth] != sequences[i - 1][depth]]
            codes = [self.codes.setdefault(sequences[i][depth], len(self.codes)) for i in starts]
            if codes:
                self.base[node] = base = self._room_for(codes)
                for code, start, end in zip(codes, starts, [*starts[1:], high]):
                    self.check[base + code] = node
                    self.nodes.append(base + code)
                    todo.append((base + code, start, end, depth + 1))

    def _room_for(self, codes: list[int]) -> int:
        """A base that puts all codes on free places. After a few tries, they go behind all others."""
        least, span = min(codes), max(codes) - min(codes)
        while self._free < len(self.check) and self.check[self._free] != _FREE:
            self._free += 1
        place = self._free
        for _ in range(50):
            self._lengthen(place + span + 1)
            if all(self.check[place - least + c] == _FREE for c in codes):
                return place - least
            place += 1
        place = len(self.check)
        self._lengthen(place + span + 1)
        return place - least

    def _lengthen(self, size: int) -> None:
        if size > len(self.check):
            more = size - len(self.check)
            self.check.extend(array("q", [_FREE]) * more)
            self.base.extend(array("q", [0]) * more)

    def path(self, sequence: list[bytes]) -> list[int]:
        """The nodes from the root to a sequence of the trie."""
        nodes = [0]
        for item in sequence:
            node = self.base[nodes[-1]] + self.codes[item]
            if self.check[node] != nodes[-1]:
                raise KeyError(sequence)
            nodes.append(node)
        return nodes


def _shard_nodes(shard: int, ids: list, paths: list[list[bytes]], sizes: list[list[int]]) -> Iterator[dict]:
    """The figures of every node of one shard, as if it were the whole trie."""
    trie = DoubleArray(paths)
    n = len(trie.check)
    members, children, leaves, saved, size, path_size = (array("q", bytes(8 * n)) for _ in range(6))
    depth = array("l", bytes(array("l").itemsize * n))
    lowest: list = [None] * n
    key, ends = [b""] * n, {}
    for conversation, path, turn_sizes in zip(ids, paths, sizes):
        walk = trie.path(path)
        for level, node in enumerate(walk):
            if not members[node] and level:
                parent = walk[level - 1]
                key[node] = xxhash.xxh3_128_digest(key[parent] + path[level - 1])
                size[node], depth[node] = turn_sizes[level - 1], level
                path_size[node] = path_size[parent] + size[node]
            members[node] += 1
            if lowest[node] is None or conversation < lowest[node]:
                lowest[node] = conversation
        ends.setdefault(walk[-1], []).append(str(conversation))
    for node in reversed(trie.nodes):  # children come after their parents
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * size[node]
        if node:
            parent = trie.check[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    first, last = set(trie.path(paths[0])), set(trie.path(paths[-1]))
    for node in trie.nodes:
        parent = trie.check[node]
        edge = node in first or node in last
        text = ",".join(ends.get(node, ()))
        yield {
            "shard": shard,
            "node": key[node],
            "parent": key[parent] if node else None,
            "depth": depth[node],
            "conv_id": lowest[node],
            "parent_conv_id": lowest[parent] if node else None,
            "n_convs": members[node],
            "n_children": children[node],
            "n_leaves": leaves[node],
            "saved_bytes": saved[node],
            "size": size[node],
            "path_size": path_size[node],
            "on_first": node in first,
            "last_depth": len(paths[-1]) if node in last else None,
            "ends": text if edge else None,
            "ends_sha256": None if edge else hashlib.sha256(text.encode()).hexdigest(),
        }


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part, length = [], 0
    for row in rows:
        part.append(row)
        length += 300 + len(row.get("ends") or "")
        if length > 1 << 24:
            yield pa.RecordBatch.from_pylist(part, schema=schema)
            part, length = [], 0
    yield pa.RecordBatch.from_pylist(part, schema=schema)


_FIGURES = ("n_convs", "n_children", "n_leaves", "saved_bytes")


def _node_schema(conv_id: T.DataType) -> T.StructType:
    kinds = dict(shard=T.IntegerType(), node=T.BinaryType(), parent=T.BinaryType(), depth=T.LongType(), conv_id=conv_id, parent_conv_id=conv_id)
    kinds |= {name: T.LongType() for name in (*_FIGURES, "size", "path_size")}
    kinds |= dict(on_first=T.BooleanType(), last_depth=T.LongType(), ends=T.StringType(), ends_sha256=T.StringType())
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id with the digests and the UTF-8 sizes of its turns in order, stored."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    named = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("at"))
    if conversations is not None:
        named = named.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = named.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
    return materialize(ordered.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row for each node of the trie of turns (conv_id, turn, role, text).

    Columns: node and parent (16-byte names, the root's is empty and its parent null), depth; conv_id, the smallest member, and
    parent_conv_id, that of the parent; n_convs, the members; n_children; n_leaves, the childless nodes below or here;
    saved_bytes, the text that need not be stored or computed again if each node at or below this one is held once; and ends_sha256, the
    digest of the conv_ids that end here, ascending and joined by commas.

    Turns go by turn number, a null first; those that share one by role, then by digest. A null role or text counts as
    empty. Rows without a conv_id are left out. conversations may name further conversations, which have
    no turns. No conversations, no nodes. Further columns are not read. A turn takes a task some hundred bytes, its text stays outside.
    """
    paths = conversation_paths(turns, conversations)
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, -(-total // turns_per_shard))
    schema = _node_schema(paths.schema["conv_id"].dataType)
    arrow = to_arrow_schema(schema)

    def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, sequences, sizes = 0, [], [], []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for collected, column in zip((ids, sequences, sizes), columns):
                collected += column
            shard = columns[3][0] if columns[3] else shard
        if ids:
            yield from _batches(_shard_nodes(shard, ids, sequences, sizes), arrow)

    dealt = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = materialize(dealt.select("conv_id", "path", "sizes", F.spark_partition_id()).mapInArrow(shard_nodes, schema))
    return _merge_shards(nodes)


def _seams(nodes: DataFrame) -> DataFrame:
    """For every shard, the depth and size of the path it shares with the one before, and the depth shared with the next."""
    by_shard = Window.orderBy("shard")  # one row for each shard
    follows = nodes.filter("depth = 0").select("shard", F.lag("shard").over(by_shard).alias("before"))
    lasts = nodes.filter("last_depth is not null").select(F.col("shard").alias("before"), "node")
    firsts = nodes.filter("on_first").select("shard", "node", "depth", "path_size").join(F.broadcast(follows), "shard")
    shared = firsts.join(lasts, ["before", "node"]).groupBy("shard").agg(F.max("depth").alias("seam"), F.max("path_size").alias("seam_size"))
    seams = follows.join(shared, "shard", "left")
    return seams.select("shard", "seam", "seam_size", F.lead("seam").over(by_shard).alias("next_seam"))


def _merge_shards(nodes: DataFrame) -> DataFrame:
    """Nodes of one shard as they are, with those that lie in several added up."""
    repeated = F.coalesce(F.col("on_first") & (F.col("depth") <= F.col("seam")), F.lit(False))
    goes_on = F.coalesce(F.col("depth") <= F.col("next_seam"), F.lit(False)) & F.col("last_depth").isNotNull()
    ends_later = F.coalesce(F.col("last_depth") <= F.col("next_seam"), F.lit(False))
    edges = nodes.filter("ends is not null").join(F.broadcast(materialize(_seams(nodes))), "shard")
    own = edges.withColumns(
        {
            "n_children": F.col("n_children") - (repeated & (F.col("depth") < F.col("seam"))).cast("long"),
            "n_leaves": F.col("n_leaves") - ends_later.cast("long"),
            "saved_bytes": F.col("saved_bytes") + F.when(repeated, F.col("seam_size") - F.col("path_size") + F.col("size")).otherwise(0),
            "split": repeated | goes_on,
        }
    )
    own = materialize(own.select(*nodes.columns, "split"))
    merged = materialize(_add_up(own.filter("split").drop("split")))
    whole = nodes.filter("ends is null").unionByName(own.filter("not split").withColumn("ends_sha256", F.sha2("ends", 256)).drop("split"))
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *_FIGURES, "ends_sha256"]
    every = whole.select(columns).unionByName(merged.select(columns))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    if rows_at_most(parents, _BROADCAST_NODES):
        named = every.join(F.broadcast(parents), "parent", "left")
    else:
        named = skew_join(every, parents, ["parent"], "left", "node")
    return named.withColumn("parent_conv_id", F.coalesce("merged_conv_id", "parent_conv_id")).select(columns)


def _add_up(parts: DataFrame) -> DataFrame:
    """One row for each node, its parts streamed in the order of shards, as the digest of its ends needs them."""
    arrow = to_arrow_schema(parts.schema)

    def finished(node: dict, digest) -> dict:
        return node | {"ends": None, "ends_sha256": digest.hexdigest()}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        node = None
        for batch in batches:
            for part in batch.to_pylist():
                if node is None or part["node"] != node["node"]:
                    if node:
                        yield finished(node, digest)
                    node, digest, comma = part, hashlib.sha256(), ""
                else:
                    node["conv_id"] = min(node["conv_id"], part["conv_id"])
                    for name in _FIGURES:
                        node[name] += part[name]
                if part["ends"]:
                    digest.update(f"{comma}{part['ends']}".encode())
                    comma = ","
        if node:
            yield finished(node, digest)

    ordered = parts.repartition("node").sortWithinPartitions("node", "shard")
    return ordered.mapInArrow(lambda batches: _batches(sums(batches), arrow), parts.schema)
