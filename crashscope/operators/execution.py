"""Storing intermediate tables, checking their size and splitting hot keys.

A table that is used twice, or whose size decides how it is joined, is first
written as Parquet to the session's checkpoint folder (spark.checkpoint.dir, a
shared folder on a cluster) and read back: it is computed once, every later use
reads the same rows, and the lineage is cut so a lost executor never recomputes
it. (DataFrame.checkpoint would compute an unpersisted input twice: once for its
job and once to write the files.)
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


_stored: dict[int, tuple[weakref.ref, str]] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode a new temporary one where none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="crashscope-"))
    return context.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Store df as a Parquet table in the session's checkpoint folder and read it back.

    The table is removed by discard, or when the Python process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/crashscope-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    stored = spark.read.schema(df.schema).parquet(path)
    _stored[id(stored)] = (weakref.ref(stored), path)
    return stored


def discard(stored: DataFrame) -> None:
    """Remove a table that materialize has stored, when nothing will read it again."""
    known, path = _stored.pop(id(stored), (None, ""))
    if known and known() is stored:
        _remove(stored.sparkSession, path)


def _remove(spark: SparkSession, path: str) -> None:
    try:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)
    except Exception:  # the session's JVM is already gone; the folder stays for the cluster's own clean-up
        pass


def rows_at_most(df: DataFrame, limit: int) -> bool:
    """True when df has no more than limit rows; best asked of a stored table."""
    return df.count() <= limit


# A key with more left rows than this is split across tasks by skew_join.
SKEW_ROWS_PER_TASK = 2_000_000


def skew_join(left, right, keys, how: str = "inner", salt_from: str | None = None, rows_per_task: int = SKEW_ROWS_PER_TASK):
    """Equi-join on keys where one key may hold a large share of the left rows.

    Keys with more than rows_per_task left rows get n = ceil(rows / rows_per_task)
    salts: their left rows take salt pmod(xxhash64(salt_from), n) and their right
    rows are copied once per salt, so each salted share of a hot key is joined
    in its own task. The hot-key table has at most left rows / rows_per_task
    rows, a proven bound, so it is broadcast. Only inner and left joins.
    """
    from pyspark.sql import functions as F

    keys = list(keys)
    counts = left.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot = counts.filter(F.col("_rows") > rows_per_task).select(
        *keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )
    hot = F.broadcast(hot)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    source = F.col(salt_from) if salt_from else F.monotonically_increasing_id()
    salted_left = left.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(source), salts).cast("int")).drop("_salts")
    salted_right = right.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")


# Per-(key, partition) offset rows broadcast by number_within at most.
MAX_BROADCAST_OFFSETS = 1_000_000


# A key with more rows than this is numbered across range partitions.
NUMBER_ROWS_PER_TASK = 5_000_000


def number_rows(df, key: str, order: str, out: str = "pos", rows_per_task: int = NUMBER_ROWS_PER_TASK):
    """Number rows 1, 2, ... within each key by ascending order; (key, order) identifies a row.

    Keys with at most rows_per_task rows are numbered by a window, one task
    per key. Keys above it (found with a partial count; at most rows /
    rows_per_task of them) are numbered across range partitions by
    number_within, so no task holds more than its share of a huge key.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    heavy = counts.filter(F.col("_rows") > rows_per_task).select(key)
    by_window = F.row_number().over(Window.partitionBy(key).orderBy(order)).cast("int")
    if rows_at_most(heavy, 0):
        return df.withColumn(out, by_window)
    heavy = F.broadcast(heavy)
    light = df.join(heavy, key, "left_anti").withColumn(out, by_window)
    return light.unionByName(number_within(df.join(heavy, key, "left_semi"), key, order, out))


def number_within(df, key: str, order: str, out: str = "pos"):
    """Number rows 1, 2, ... within each key by ascending order, without one task per key.

    (key, order) must identify a row. Rows are range-partitioned on (key,
    order) and sorted within partitions, so a key spans consecutive
    partitions; each row gets its place inside its partition, and a small
    table of row counts per (key, partition) gives the offset of each
    partition's first row within the key. A key holding most of the rows is
    spread over many tasks like any other range.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranged = df.repartitionByRange(key, order).sortWithinPartitions(key, order)
    placed = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    blocks = placed.groupBy(key, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(key, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if rows_at_most(offsets, MAX_BROADCAST_OFFSETS):
        offsets = F.broadcast(offsets)
    numbered = placed.join(offsets, [key, "_part"])
    position = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.withColumn(out, position).drop("_part", "_row", "_first", "_before")
