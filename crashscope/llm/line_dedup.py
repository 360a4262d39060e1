"""Duplicate and near-duplicate lines across documents, of which one occurrence is kept.

Lines are normalised (ASCII letters lower-cased, white space collapsed) and equal ones
counted as one. Each different line of FUZZY_WORDS or more gets a signature over its runs of
three words, the first words following the last: the hashes of the runs are dealt into PRINTS
bins, and each bin keeps its smallest. Lines that agree in a bin meet in a bucket and are compared by
edit similarity: word insertions, deletions and replacements against the longer
line's length. To count them Spark's levenshtein works on a string with one character per word.

A bucket may hold thousands of variants of one line, or thousands of lines that share a common phrase.
Its members are first compared with a single one, its leader, which joins most variants into
one group. Large buckets often hold the same lines, so each picks a leader of its own, and a variant that is unlike one leader
is joined by another. Any two lines of a bucket that are in different groups then are compared as well, so no
similar pair of a bucket is passed over. Most of these only share a phrase: they are told apart by
their lengths and by sketches of their words, which never part similar lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.llm.texts import LOWER_ASCII, as_bytes, word_hashes
from crashscope.operators.components import connected_components
from crashscope.operators.execution import discard, materialize, skew_join

SIMILARITY = 0.8
FUZZY_WORDS = 5
#: Bins of a signature. With every fifth word changed, two lines agree in a bin in about 95 of 100 cases or more.
PRINTS = 10
PRINT_BYTES = 5
#: Longs of a sketch, each of 64 bits.
SKETCH_LONGS = 4
#: Lines of a bucket that is split by length and picks its leader at random; similar lines still meet in it.
CROWD = 64
#: Lines of a crowd that a task compares with the whole crowd at most.
CROWD_PER_TASK = 5_000
_WORDS_AT_ONCE = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def line_keys(lines: list[list[bytes]]) -> list[int]:
    """One signed 64-bit number per line, equal for equal words."""
    return np.array([xxhash.xxh64_intdigest(b" ".join(words)) for words in lines], np.uint64).view(np.int64).tolist()


def line_prints(lines: list[list[bytes]]) -> list[bytes]:
    """The signature of each line, PRINT_BYTES a bin and all ones for an empty bin; short lines have none."""
    long = [line for line in lines if len(line) >= FUZZY_WORDS]
    if not long:
        return [b""] * len(lines)
    sizes = np.array([len(line) for line in long])
    following = np.arange(1, sizes.sum() + 1)
    following[np.cumsum(sizes) - 1] -= sizes
    runs = hashes = _all_hashes(long)
    for _ in range(2):
        hashes = hashes[following]
        runs = (runs ^ (runs >> np.uint64(29))) * _FACTOR + hashes
    runs = (runs ^ (runs >> np.uint64(32))) * _FACTOR
    bins = ((runs >> np.uint64(32)) * np.uint64(PRINTS) >> np.uint64(32)).astype(np.int64)
    mixed = (runs ^ (runs >> np.uint64(32))) * _FACTOR
    least = np.full(len(long) * PRINTS, _EMPTY)
    np.minimum.at(least, np.repeat(np.arange(len(long)) * PRINTS, sizes) + bins, mixed)
    # The smallest of many hashes has few high bits left, so it is mixed again before it is cut.
    values = np.where(least == _EMPTY, _EMPTY, (least ^ (least >> np.uint64(32))) * _FACTOR >> np.uint64(8))
    packed = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2 : 2 + PRINT_BYTES].tobytes()
    width = PRINTS * PRINT_BYTES
    found = (packed[i : i + width] for i in range(0, len(packed), width))
    return [next(found) if len(line) >= FUZZY_WORDS else b"" for line in lines]


def line_codes(lines: list[list[bytes]]) -> list[str]:
    """Each line with one character for every word.

    There are 1,920 such characters, of two bytes each, so about one word in 2,000 passes for another.
    """
    points = _all_hashes(lines) % np.uint64(0x780) + np.uint64(0x80)
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    ends = np.cumsum([len(x) for x in lines]).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _all_hashes(lines: list[list[bytes]]) -> np.ndarray:
    return word_hashes([word for line in lines for word in line])


#: What can be asked of lines besides their place: the type of each field and how it follows from their words.
_FIELDS = {
    "key": ("long", line_keys),
    "print": ("binary", line_prints),
    "n_words": ("long", lambda lines: [len(x) for x in lines]),
    "code": ("string", line_codes),
}


def lines_of(text: str, *fields: str, least_words: int = 1) -> Column:
    """An array of structs, one for each line of a text with least_words or more: place and the given fields.

    place counts all lines from 0, key is equal for equal lines, print is their signature and code
    has a character for each word. A task holds the words of few lines at a time, however long the texts.
    """

    @F.arrow_udf(f"array<struct<{','.join(['place:long', *(f'{name}:{_FIELDS[name][0]}' for name in fields)])}>>")
    def found(texts: pa.Array) -> pa.Array:
        places, ends, columns = [], [0], [[] for _ in fields]
        waiting, words = [], 0
        for x in texts:
            for place, line in enumerate((x.as_py() or b"").translate(LOWER_ASCII).split(b"\n")):
                split = line.split()
                if len(split) >= least_words:
                    places.append(place)
                    waiting.append(split)
                    words += len(split)
                if words >= _WORDS_AT_ONCE:
                    _add(columns, fields, waiting)
                    waiting, words = [], 0
            ends.append(len(places))
        if waiting:
            _add(columns, fields, waiting)
        kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[_FIELDS[name][0]] for name in fields]
        arrays = [pa.array(places, pa.int64()), *map(pa.array, columns, kinds)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, names=["place", *fields]))

    return found(as_bytes(text))


def _add(columns: list[list], fields: tuple[str, ...], lines: list[list[bytes]]) -> None:
    for column, name in zip(columns, fields):
        column += _FIELDS[name][1](lines)


def _most_edits(n: str | Column, m: str | Column) -> Column:
    """How many words may differ between similar lines of n and m words."""
    return F.floor(F.greatest(n, m) * (1 - SIMILARITY) + 1e-9).cast("int")


def _fits(n: str, m: str) -> Column:
    """True if lines of n and m words can be similar."""
    return F.abs(F.col(n) - F.col(m)) <= _most_edits(n, m)


def _crowds(listed: DataFrame) -> DataFrame:
    """listed (bucket, key and n_words) with n, the lines of the bucket, and its leader; lines alone in a bucket are left out."""
    whole = Window.partitionBy("bucket")
    several = listed.withColumn("n", F.count("*").over(whole)).filter("n > 1")
    # With the smallest key as leader everywhere, lines that share several small buckets are compared once.
    order = F.when(F.col("n") > CROWD, F.xxhash64("bucket", "key")).otherwise(F.col("key"))
    return several.withColumn("leader", F.min_by(F.struct("key", "n_words"), order).over(whole))


def _buckets(lines: DataFrame) -> DataFrame:
    """bucket, key and n_words for each filled bin of the lines' signatures."""
    parts = [F.substring("print", PRINT_BYTES * i + 1, PRINT_BYTES) for i in range(PRINTS)]
    empty = F.lit(bytearray(b"\xff" * PRINT_BYTES))
    values = F.array(*(F.when(part != empty, F.xxhash64(F.lit(i), part)) for i, part in enumerate(parts)))
    n_words = F.length("code").cast("long").alias("n_words")
    return lines.filter("print <> X''").select("key", n_words, F.explode(F.array_compact(values)).alias("bucket"))


def _led_pairs(met: DataFrame) -> DataFrame:
    """Pairs (keys a and b, a smaller) of each line with the leaders of its buckets."""
    led = met.filter("key <> leader.key").selectExpr("leader.key as a", "leader.n_words as words_a", "key as b", "n_words as words_b")
    return led.filter(_fits("words_a", "words_b")).select("a", "b").distinct()


def line_sketch(code: str) -> Column:
    """SKETCH_LONGS longs for a coded line; a bit is set if an odd number of the line's words fall on it."""

    @F.arrow_udf("array<long>")
    def sketches(codes: pa.Array) -> pa.Array:
        lines = codes.to_pylist()
        points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64) % np.uint64(64 * SKETCH_LONGS)
        first = np.repeat(np.arange(len(lines)) * SKETCH_LONGS, [len(x) for x in lines])
        longs = np.zeros(len(lines) * SKETCH_LONGS, np.uint64)
        np.bitwise_xor.at(longs, first + (points >> np.uint64(6)).astype(np.int64), np.uint64(1) << (points & np.uint64(63)))
        ends = pa.array(np.arange(len(lines) + 1) * SKETCH_LONGS, pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(longs.view(np.int64)))

    return sketches(code)


def _may_be_similar() -> Column:
    """False only for lines a and b that differ in too many words.

    A replaced word changes two bits of a sketch at most, an added or missing one a single bit.
    """
    bits = sum(F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_LONGS))
    return _fits("words_a", "words_b") & (bits <= 2 * _most_edits("words_a", "words_b") - F.abs(F.col("words_a") - F.col("words_b")))


def _pairs_between_groups(met: DataFrame, groups: DataFrame, codes: DataFrame) -> DataFrame:
    """All pairs (keys a and b, a smaller) that share a bucket but no group and may be similar.

    In each bucket, the lines outside its largest group are compared with all others.
    """
    whole = Window.partitionBy("bucket")
    component = F.coalesce("component", "key")
    named = met.filter("n > 2").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", component)
    sized = named.withColumn("size", F.count("*").over(Window.partitionBy("bucket", "component")))
    largest = F.max(F.struct("size", "component")).over(whole)
    outside = sized.withColumn("outside", F.col("component") != largest["component"]).withColumn("open", F.max("outside").over(whole)).filter("open")
    # Lengths of similar lines differ by a quarter at most, so their steps differ by one at most.
    step = F.when(F.col("n") > CROWD, F.floor(F.log("n_words") / F.log(F.lit(1.26)))).otherwise(0).cast("int")
    columns = outside.select("bucket", "key", "n_words", "component", "outside", "n", step.alias("step"))
    sketches = codes.select("key", line_sketch("code").alias("sketch"))
    members = materialize(columns.join(sketches, "key"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        own = [F.col("key").alias(name), *(F.col(c).alias(f"{x}_{name}") for c, x in (("n_words", "words"), ("component", "group"), ("sketch", "sketch")))]
        return rows.select("bucket", "step", *own)

    near = F.when(F.col("n") > CROWD, F.array(*(F.col("step") + i for i in (-1, 0, 1)))).otherwise(F.array("step"))
    others = side(members.withColumn("step", F.explode(near)), "b")
    met_again = skew_join(side(members.filter("outside"), "a"), others, ["bucket", "step"], salt_from="a", rows_per_task=CROWD_PER_TASK)
    apart = met_again.filter((F.col("group_a") != F.col("group_b")) & _may_be_similar())
    return apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _similar(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Those pairs (keys a and b) whose lines are similar enough."""
    first = codes.select(F.col("key").alias("a"), F.col("code").alias("code_a"))
    second = codes.select(F.col("key").alias("b"), F.col("code").alias("code_b"))
    both = skew_join(pairs, first, ["a"], salt_from="b").join(second, "b")
    most = _most_edits(F.length("code_a"), F.length("code_b"))
    return both.withColumn("most", most).filter("levenshtein(code_a, code_b, most) >= 0").select("a", "b")


def _links(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """The similar ones of pairs, stored."""
    stored = materialize(pairs)
    links = materialize(_similar(stored, codes))
    discard(stored)
    return links


def similar_line_groups(lines: DataFrame) -> DataFrame:
    """node and component for every line that is similar to another; lines has key, print and code of each different line."""
    met = materialize(_crowds(_buckets(lines)))
    codes = lines.filter("print <> X''").select("key", "code")
    links = _links(_led_pairs(met), codes)
    groups = connected_components(links)
    more = _links(_pairs_between_groups(met, groups, codes), codes)
    discard(met)
    return connected_components(groups.selectExpr("node as a", "component as b").unionByName(more))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """row (a hash of doc_id and text) and removed, the places of lines to drop, for documents that have any.

    Of every group of similar lines, the document with the smallest doc_id keeps its first
    one. Rows with the same doc_id count as one document. Lines without words never count.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    listed = ids.select("doc_id", F.explode(lines_of("text", "key", "print", "code")).alias("line")).select("doc_id", "line.*")
    counted = listed.groupBy("key", "print", "code").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    lines = materialize(counted)
    groups = similar_line_groups(lines).withColumnRenamed("node", "key")
    repeated = lines.join(groups, "key", "left").filter("n > 1 or component is not null")
    named = materialize(repeated.select("key", "first", F.coalesce("component", "key").alias("component")))
    keepers = named.groupBy("component").agg(F.min("first").alias("keeper"))
    kept = materialize(named.join(keepers, "component").select("key", "component", "keeper"))

    places = ids.select("doc_id", row_key("doc_id", "text").alias("row"), F.explode(lines_of("text", "key")).alias("line"))
    found = places.select("doc_id", "row", "line.*").join(kept, "key")
    keeps = F.col("doc_id").eqNullSafe(F.col("keeper"))
    # Equal rows list the same places, which are then removed from each.
    per_group = found.groupBy("row", "component").agg(F.collect_set("place").alias("places"), F.first(keeps).alias("keeps"))
    dropped = F.when(F.col("keeps"), F.array_remove("places", F.array_min("places"))).otherwise(F.col("places"))
    return per_group.groupBy("row").agg(F.array_sort(F.flatten(F.collect_list(dropped))).alias("removed")).filter(F.size("removed") > 0)


def row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without repeated lines, and without the documents that had nothing else.

    Null and empty texts stay as they are.
    """
    removed = repeated_lines(docs, doc_id, text).select(F.col("row").alias("_row"), "removed")

    @F.arrow_udf("binary")
    def kept(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for x, gone in zip(texts.to_pylist(), dropped.to_pylist()):
            lines, away = x.split(b"\n"), set(gone)
            rest = [line for i, line in enumerate(lines) if i not in away]
            out.append(b"\n".join(rest) if any(map(bytes.strip, rest)) else None)
        return pa.array(out, pa.binary())

    joined = docs.withColumn("_row", row_key(doc_id, text)).join(removed.withColumnRenamed("removed", "_removed"), "_row", "left")
    same = joined.filter("_removed is null")
    cut = joined.filter("_removed is not null").withColumn(text, kept(as_bytes(text), "_removed").cast("string"))
    return same.unionByName(cut.filter(F.col(text).isNotNull())).select(*docs.columns)
