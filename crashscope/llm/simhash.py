"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it. Two fingerprints are linked if they differ in at most
MAX_BITS bits, and documents connected by links form one group.

To find all links without comparing all pairs, a fingerprint is cut into two
halves of 32 bits: if three bits differ in all, at most one differs in one of the
halves. The anchors of a half are the words of a code that covers the space with
radius 1 (the Hamming code of length 31, and a free last bit): every half has a
home anchor at most 1 bit away, and a half that differs from it in one bit lies
at most 2 bits from that anchor. So each fingerprint goes to its home anchor and,
as a visitor, to the 17 anchors or fewer within 2 bits, and visitors are compared with the
residents of each anchor. Every link is found; with 2^27 anchors to a half, few other
pairs are looked at. All of this runs on distinct fingerprints, so copies of a
text, however many, are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.llm.texts import LOWER_ASCII, as_bytes
from crashscope.operators.components import connected_components
from crashscope.operators.execution import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_HAMMING_BITS = 31


def fingerprint(data: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's lower-cased word shingles as a signed 64-bit number; zero without words."""
    words = (data or b"").translate(LOWER_ASCII).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in shingles], ">u8")
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        chunk = hashes[part : part + (1 << 16)]
        set_bits += np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return fingerprints(as_bytes(text))


def _syndrome(half: Column) -> Column:
    """The position (1 to 31) of the bit that separates a half from its home anchor, or 0."""
    out = F.lit(0)
    for j in range(5):
        mask = sum(1 << (i - 1) for i in range(1, _HAMMING_BITS + 1) if i >> j & 1)
        out = out + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << j)
    return out


def _steps_to_anchors(syndrome: int) -> list[int]:
    """The bits to flip, as masks, for each anchor within 2 bits of a half with this syndrome."""
    free = 1 << _HAMMING_BITS
    home = 1 << (syndrome - 1) if syndrome else 0
    pairs = [(i, i ^ syndrome) for i in range(1, _HAMMING_BITS + 1) if i < i ^ syndrome]
    return [home, home | free, *((1 << (i - 1)) | (1 << (j - 1)) for i, j in pairs)]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """All pairs a < b of distinct fingerprints (column fingerprint) that differ in 1 to MAX_BITS bits.

    A pair may come once or twice.
    """
    f = F.col("fingerprint")
    low = (1 << 32) - 1
    halves = F.array(F.shiftrightunsigned(f, 32), f.bitwiseAND(F.lit(low)))
    sides = prints.select("fingerprint", F.posexplode(halves).alias("half", "bits"))
    steps = F.array(*(F.array(*(F.lit(m).cast("long") for m in _steps_to_anchors(s))) for s in range(32)))
    near = F.get(steps, _syndrome(F.col("bits")))
    home = sides.select("half", F.col("bits").bitwiseXOR(near[0]).alias("anchor"), f.alias("a"))
    visits = sides.select("half", F.explode(F.transform(near, lambda m: F.col("bits").bitwiseXOR(m))).alias("anchor"), f.alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(visits, ["half", "anchor"]).filter((F.col("a") < F.col("b")) & (differing <= MAX_BITS)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id of the group, for every row of docs.

    Null and empty texts and texts of white space have fingerprint 0 and are
    grouped like any other. A row with a null doc_id belongs to its group
    without naming it; a group of such rows alone has a null component_id.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), text_fingerprint(text, shingle_words).alias("fingerprint")))
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    linked = materialize(groups.join(prints, "fingerprint"))
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    named = linked.join(lowest, "component").select("fingerprint", "lowest")
    firsts = prints.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first").alias("component_id"))
    return rows.join(firsts, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """docs with one row of each group: that with the smallest doc_id (a null comes first).

    Of rows that agree in doc_id and text, one stays.
    """
    row = F.xxhash64(doc_id, text)
    named = docs.select(F.struct(F.col(doc_id).alias("id"), row.alias("row")).alias("doc_id"), F.col(text).alias("text"))
    groups = near_duplicate_groups(named, shingle_words=shingle_words)
    goes = F.col("doc_id") != F.col("component_id")
    verdicts = groups.groupBy(F.col("doc_id.row").alias("_row")).agg(F.max(goes).alias("_goes"), F.count("*").alias("_copies"))
    joined = docs.withColumn("_row", row).join(materialize(verdicts.filter("_goes or _copies > 1")), "_row", "left")
    single = joined.filter("_goes is null")
    copies = joined.filter("not _goes").dropDuplicates(["_row"])
    return single.unionByName(copies).select(*docs.columns)
