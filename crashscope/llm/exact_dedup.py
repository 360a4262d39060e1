"""Exact duplicates of texts, through an index of live digests that grows and shrinks.

Two texts are equal if nothing but ASCII white space differs. Each text is known by
the SHA-256 digest of its other bytes. Every task keeps the digests of its share in a
cuckoo filter: 16 bits of a digest lie in one of four slots of one of two buckets,
found from the digest alone, and beside each slot stands the entry with the whole
digest. A text whose 16 bits are in neither bucket is new; if they are, the stored
digests tell copies from chance. A filter that finds no free slot is built anew with twice the
buckets from the stored digests.

Tasks first index the documents as they lie, so a text that makes up a third of the
corpus leaves each of them as one entry. The entries are then dealt by digest and
indexed again, each task holding about ENTRIES_PER_TASK of them. The result is an
ordinary table, which later batches of documents extend (index_texts) and from
which texts can be taken out (remove_texts).
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crashscope.llm.texts import WHITE_SPACE
from crashscope.operators.execution import materialize

ENTRIES_PER_TASK = 500_000
_SLOTS = 4
_MOST_MOVES = 500


class CuckooIndex:
    """Digests with the number of their copies and the best copy: the least of the ranks given."""

    def __init__(self, buckets: int = 256):
        self.digests: list[bytes] = []
        self.copies = array("q")
        self.best: list[tuple] = []
        self._open(buckets)

    def __len__(self) -> int:
        return len(self.digests)

    def _open(self, buckets: int) -> None:
        """An empty filter of a power of two of buckets."""
        self._mask = buckets - 1
        self._marks = array("H", bytes(2 * _SLOTS * buckets))
        self._entries = array("l", bytes(array("l").itemsize * _SLOTS * buckets))

    def _mark_and_bucket(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:10]) & self._mask

    def _other(self, mark: int, bucket: int) -> int:
        """The second bucket of a mark; from there, the first."""
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int:
        """The slot of a digest, or -1. A mark found is checked against the stored digest."""
        mark, bucket = self._mark_and_bucket(digest)
        for b in (bucket, self._other(mark, bucket)):
            for slot in range(_SLOTS * b, _SLOTS * b + _SLOTS):
                if self._marks[slot] == mark and self.digests[self._entries[slot]] == digest:
                    return slot
        return -1

    def __contains__(self, digest: bytes) -> bool:
        return self._slot(digest) >= 0

    def add(self, digest: bytes, copies: int, best: tuple) -> None:
        slot = self._slot(digest)
        if slot >= 0:
            entry = self._entries[slot]
            self.copies[entry] += copies
            self.best[entry] = min(self.best[entry], best)
            return
        self.digests.append(digest)
        self.copies.append(copies)
        self.best.append(best)
        if not self._place(len(self.digests) - 1):
            self._grow()

    def remove(self, digest: bytes) -> None:
        """Forget a digest with all its copies."""
        slot = self._slot(digest)
        if slot >= 0:
            self._marks[slot] = 0
            self.copies[self._entries[slot]] = 0

    def _place(self, entry: int) -> bool:
        """Put an entry into a free slot, moving others to their second buckets; False if none gets free."""
        mark, bucket = self._mark_and_bucket(self.digests[entry])
        for b in (bucket, self._other(mark, bucket)):
            if self._fill(b, mark, entry):
                return True
        for move in range(_MOST_MOVES):
            slot = _SLOTS * bucket + (move + entry) % _SLOTS
            self._marks[slot], mark = mark, self._marks[slot]
            self._entries[slot], entry = entry, self._entries[slot]
            bucket = self._other(mark, bucket)
            if self._fill(bucket, mark, entry):
                return True
        return False

    def _fill(self, bucket: int, mark: int, entry: int) -> bool:
        for slot in range(_SLOTS * bucket, _SLOTS * bucket + _SLOTS):
            if not self._marks[slot]:
                self._marks[slot], self._entries[slot] = mark, entry
                return True
        return False

    def _grow(self) -> None:
        """Double the buckets and place every live entry anew from its stored digest."""
        buckets = 2 * (self._mask + 1)
        self._open(buckets)
        while not all(self._place(e) for e in range(len(self.digests)) if self.copies[e]):
            buckets *= 2
            self._open(buckets)

    def live(self) -> Iterator[tuple[bytes, int, tuple]]:
        return ((d, n, b) for d, n, b in zip(self.digests, self.copies, self.best) if n)


def _folder(schema: pa.Schema, most_entries: int | None = None):
    """A function for mapInArrow that indexes rows of an index table; rows with no copies take their digest out.

    With most_entries, the index is handed on and begun anew whenever it is that full.
    """

    def rows(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
        live = list(index.live())
        for at in range(0, len(live), 50_000):
            part = live[at : at + 50_000]
            columns = [[d for d, _, _ in part], [n for _, n, _ in part], [-b[0] for _, _, b in part], [b[2] for _, _, b in part], [b[3] for _, _, b in part]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, copies, n_chars, doc_id, row in zip(*(c.to_pylist() for c in batch.columns)):
                if copies:
                    index.add(digest, copies, (-n_chars, doc_id is None, doc_id, row))
                else:
                    index.remove(digest)
            if most_entries and len(index) >= most_entries:
                yield from rows(index)
                index = CuckooIndex()
        yield from rows(index)

    return fold


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_chars, digest and a number for every row of docs, stored. A null text counts as empty."""

    @F.arrow_udf("binary")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t.as_py().translate(None, WHITE_SPACE)).digest() for t in texts], pa.binary())

    whole = F.coalesce(text, F.lit(""))
    return materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.char_length(whole).cast("long").alias("n_chars"),
            digests(whole.cast("binary")).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _fold_by_digest(entries: DataFrame, entries_per_task: int) -> DataFrame:
    """Entries dealt by digest and folded into one for each digest, stored; removals come after all else."""
    tasks = max(entries.sparkSession.sparkContext.defaultParallelism, -(-entries.count() // entries_per_task))
    dealt = entries.repartition(tasks, "digest").sortWithinPartitions(F.desc("copies"))
    return materialize(dealt.mapInArrow(_folder(to_arrow_schema(entries.schema)), entries.schema))


def index_texts(digests: DataFrame, index: DataFrame | None = None, entries_per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """The index of the rows of text_digests, added to an earlier index if one is given.

    One row for each distinct text: digest, copies, and of the copy that stays n_chars,
    doc_id and row. That is the one with the most characters, then the smallest doc_id (nulls
    last), then the smallest row number.
    """
    each = digests.select("digest", F.lit(1).cast("long").alias("copies"), "n_chars", "doc_id", "row")
    entries = each.mapInArrow(_folder(to_arrow_schema(each.schema), entries_per_task), each.schema)
    return _fold_by_digest(materialize(entries if index is None else entries.unionByName(index)), entries_per_task)


def remove_texts(index: DataFrame, digests: DataFrame, entries_per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """The index without the texts of digests (rows of text_digests), however many copies it has counted."""
    gone = digests.select("digest", F.lit(0).cast("long").alias("copies"), "n_chars", "doc_id", "row").dropDuplicates(["digest"])
    return _fold_by_digest(materialize(index.unionByName(gone)), entries_per_task)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", entries_per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest (binary) for every row of docs.

    keep_id is the doc_id of the copy that stays, as index_texts chooses it. Null, empty
    and blank texts are equal to each other. Of rows that agree in all, one is kept.
    Other columns of docs are not read.
    """
    rows = text_digests(docs, doc_id, text)
    index = index_texts(rows, entries_per_task=entries_per_task)
    groups = index.filter("copies > 1").select("digest", "copies", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    # Fewer than a thousand groups can each hold over a thousandth of all rows, so these are broadcast.
    large = F.col("copies") > rows.count() / 1000
    crowded = F.broadcast(groups.filter(large))
    copies = rows.join(crowded, "digest")
    others = rows.join(crowded, "digest", "left_anti").join(groups.filter(~large), "digest", "left")
    alone = F.col("copies").isNull()
    return copies.unionByName(others).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest",
    )
