"""Route checks answered as trip requests arrive.

Trips are read as a stream of appended Parquet files; stored replies and
crashes are static tables. The stream drops repeated trip_ids with Spark's
state store (no watermark: a request is never dropped for arriving late), and
each micro-batch runs the batch route check on its new trips and writes the
summaries and hits into a folder per batch id. A batch that is re-run after a
stop overwrites only its own folder, and the checkpoint records which batches
and which trip_ids are done, so a restart neither loses nor repeats a trip.

The set of seen trip_ids grows with the stream; on a cluster use the RocksDB
state store provider for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashscope.plans.route_check import SUMMARY_COLUMNS, route_check_tables
from crashscope.sources.tables import TRIPS_SCHEMA


def trip_stream(spark: SparkSession, trips_dir: str, file_pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Trips arriving as Parquet files in trips_dir, with repeated trip_ids dropped."""
    reader = spark.readStream.schema(TRIPS_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(trips_dir).dropDuplicates(["trip_id"])


def start_route_check_stream(
    trips: DataFrame,
    crashes: DataFrame,
    geocode_responses: DataFrame,
    route_responses: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream; summaries go to out_dir/summary and hits to out_dir/hits, by batch_id."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        rc = route_check_tables(crashes, batch, geocode_responses, route_responses)
        for name, table in (("summary", rc.summary), ("hits", rc.hit_table(crashes))):
            (
                table.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{out_dir}/{name}")
            )

    writer = trips.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every summary written so far, one row per trip_id."""
    return spark.read.parquet(f"{out_dir}/summary").select(*SUMMARY_COLUMNS)
