"""Decode encoded polylines (five decimals) with Spark's higher-order functions.

An encoded polyline is a run of tokens. Each token is zero or more characters
from '_' to '~' (continuation chunks) followed by one from '?' to '^' (the last
chunk). A token's value is the sum of ((code - 63) & 31) << (5 * i) over its
characters; an odd value v means ~(v >> 1), an even one v >> 1. Values
alternate latitude and longitude steps, and their running sums divided by
100000 are degrees. The whole decode happens inside one row, so a table of
routes decodes without a shuffle and without leaving the JVM.

Spark's array functions have no running sum, and building one by appending to
an array copies the array once per vertex: quadratic in the route's length.
So the pairs are cut into blocks of BLOCK_PAIRS: running sums are built within
each block, then the block totals are summed into each block's offset, and
each vertex is its block's offset plus its sum within the block. The copying
falls to about n * BLOCK_PAIRS / 2 + (n / BLOCK_PAIRS)^2 / 2 for n vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One token: continuation chunks '_'..'~' then a final chunk '?'..'^'.
TOKEN_PATTERN = "[_-~]*[?-^]"
# A value needs at most 7 chunks of 5 bits.
MAX_TOKEN_CHARS = 7
PRECISION = "CAST(100000 AS DOUBLE)"
# (lat, lon) pairs per block of running sums.
BLOCK_PAIRS = 256


def decode_geometry(df: DataFrame, geometry: str, out: str) -> DataFrame:
    """Add column ``out``: array<struct<seq:int, lon:double, lat:double>> of the geometry.

    Null when the geometry is null or invalid: the tokens must cover the whole
    string, come in (lat, lon) pairs and be at most seven characters long. The
    tokens are extracted once into a column that the later steps read.
    """
    cols = df.columns
    tokens = df.withColumn("_tokens", F.expr(f"regexp_extract_all({geometry}, '{TOKEN_PATTERN}', 0)"))
    valid = F.expr(
        f"""{geometry} IS NOT NULL
        AND array_join(_tokens, '') = {geometry}
        AND size(_tokens) % 2 = 0
        AND forall(_tokens, t -> length(t) <= {MAX_TOKEN_CHARS})"""
    )
    steps = F.expr(
        """transform(_tokens, t ->
        aggregate(sequence(0, length(t) - 1), 0L,
                  (acc, i) -> acc | shiftleft(CAST((ascii(substr(t, i + 1, 1)) - 63) & 31 AS BIGINT), 5 * i),
                  v -> CASE WHEN v % 2 = 1 THEN -shiftright(v, 1) - 1 ELSE shiftright(v, 1) END))"""
    )
    stepped = tokens.select(*cols, F.when(valid, steps).alias("_steps"))
    # Running sums within each block of pairs, with each block's totals.
    pairs = "CAST(size(_steps) / 2 AS INT)"
    blocks = F.expr(
        f"""CASE WHEN size(_steps) >= 2 THEN transform(
            sequence(0, CAST(({pairs} + {BLOCK_PAIRS} - 1) / {BLOCK_PAIRS} AS INT) - 1),
            b -> aggregate(
                sequence(b * {BLOCK_PAIRS}, least({pairs}, (b + 1) * {BLOCK_PAIRS}) - 1),
                named_struct('lat', 0L, 'lon', 0L, 'out', CAST(array() AS array<struct<lat:bigint, lon:bigint>>)),
                (acc, k) -> named_struct(
                    'lat', acc.lat + _steps[2 * k],
                    'lon', acc.lon + _steps[2 * k + 1],
                    'out', concat(acc.out, array(named_struct(
                        'lat', acc.lat + _steps[2 * k], 'lon', acc.lon + _steps[2 * k + 1]))))))
        ELSE CAST(array() AS array<struct<lat:bigint, lon:bigint, out:array<struct<lat:bigint, lon:bigint>>>>) END"""
    )
    # Each block's offset: the sum of the totals of the blocks before it.
    offsets = F.expr(
        """aggregate(_blocks,
        named_struct('lat', 0L, 'lon', 0L, 'out', CAST(array() AS array<struct<lat:bigint, lon:bigint>>)),
        (acc, blk) -> named_struct(
            'lat', acc.lat + blk.lat,
            'lon', acc.lon + blk.lon,
            'out', concat(acc.out, array(named_struct('lat', acc.lat, 'lon', acc.lon)))),
        acc -> acc.out)"""
    )
    points = F.expr(
        f"""transform(
        CASE WHEN size(_steps) >= 2 THEN sequence(0, {pairs} - 1) ELSE CAST(array() AS array<int>) END,
        k -> named_struct(
            'seq', k,
            'lon', CAST(_offsets[CAST(k / {BLOCK_PAIRS} AS INT)].lon
                        + _blocks[CAST(k / {BLOCK_PAIRS} AS INT)].out[k % {BLOCK_PAIRS}].lon AS DOUBLE) / {PRECISION},
            'lat', CAST(_offsets[CAST(k / {BLOCK_PAIRS} AS INT)].lat
                        + _blocks[CAST(k / {BLOCK_PAIRS} AS INT)].out[k % {BLOCK_PAIRS}].lat AS DOUBLE) / {PRECISION}))"""
    )
    # One-element generators end each step, so the optimizer cannot inline a
    # step's arrays into the next step's lambdas and rebuild them per vertex.
    blocked = stepped.select(*cols, "_steps", F.explode(F.array(blocks)).alias("_blocks"))
    offset = blocked.select(*cols, "_steps", "_blocks", F.explode(F.array(offsets)).alias("_offsets"))
    return offset.select(*[c for c in cols if c != out], F.when(F.col("_steps").isNotNull(), points).alias(out))
