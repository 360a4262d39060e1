"""Mix sources to target weights by replicating documents a random number of times.

To give a source its target share of a corpus of a wanted size, each of its
documents must appear ``rate`` times on average: wanted bytes over present bytes.
The number of copies of a document is drawn from a Poisson distribution with
that mean, by inverting its distribution function at a number hashed from the seed and
the document. So each document is decided alone, the same way on every run, and
a task that is run again repeats its draw. All copies are then spread and sorted
by another hash: a global shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.operators.execution import materialize


def poisson_steps(rate: float) -> list[float]:
    """The distribution function of a Poisson variable at 0, 1, 2, ... until it differs from 1 by rounding only."""
    if rate <= 0:
        return [1.0]
    k = np.arange(int(rate + 12 * np.sqrt(rate)) + 25)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(k * np.log(rate) - rate - log_factorial)), 1.0).tolist()


def _steps(rate: str) -> Column:
    @F.arrow_udf("array<double>")
    def steps(rates: pa.Array) -> pa.Array:
        return pa.array([poisson_steps(r) for r in rates.to_pylist()], pa.list_(pa.float64()))

    return steps(rate)


def source_rates(docs: DataFrame, source: str, size: Column, total: int | None, targets: DataFrame | None, evenness: float) -> DataFrame:
    """source, rate: how many times a document of each source should appear on average.

    Without targets (columns source and weight; sources it lacks get none), a
    source weighs its size to the power 1 - evenness.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if targets is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(1 - evenness)))
    else:
        wanted = targets.select(F.col("source").alias("_wanted"), F.col("weight").cast("double"))
        weighed = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_wanted"))).drop("_wanted")
    stored = materialize(weighed.filter("size > 0 and weight > 0"))
    sums = stored.agg(F.sum("weight"), F.sum("size")).first()
    wanted_size = total if total is not None else sums[1]
    rate = F.col("weight") / F.lit(sums[0] or 1.0) * F.lit(float(wanted_size or 0)) / F.col("size")
    return stored.select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    total: int | None = None,
    targets: DataFrame | None = None,
    evenness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Copies of docs in random order, so that each source has its target share of the text bytes.

    All columns stay, and ``copy`` (int, from 1) tells copies apart; a column of that name is replaced.
    total is the wanted size in bytes, by default that of the sources used. A null
    source is a source of its own. Null and empty texts count as one byte. Sources
    of targets that docs lack change nothing.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    rates = source_rates(docs, source, size, total, targets, evenness)
    # Stored, the table has a known size, by which Spark broadcasts it or not.
    steps = materialize(rates.select(F.col("source").alias("_source"), _steps("rate").alias("_steps")))
    key = F.xxhash64(F.lit(seed), *(F.col(c) for c in docs.columns if c in ("doc_id", text)))
    drawn = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("_steps", lambda step: step <= drawn))
    chosen = docs.drop("copy").join(steps, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_copies", copies).filter("_copies > 0")
    exploded = chosen.withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_source", "_steps", "_copies")
    place = F.xxhash64(F.lit(seed + 1), key, "copy")
    return exploded.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
