"""Route checks published as a whole, and brought up to date with a new crash snapshot.

The summary and the hit table share one version, so readers see the old or the new answers
of both. A refresh looks only for the crashes that changed in the trips' corridors; all other
hits are taken from the published table. A refresh that stops leaves the old answers in place, and a rerun gives the same tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.operators.execution import materialize
from crashscope.plans.publish import current_version, publish, read_published
from crashscope.plans.route_check import RouteCheck, route_check_tables, summarise


def publish_route_check(checked: RouteCheck, crashes: DataFrame, root: str) -> str:
    """Publish the summary at root with the hit table beside it, named hits."""
    return publish(checked.summary, root, hits=lambda _: checked.hit_table(crashes))


def refresh_route_check(
    root: str, changes: DataFrame, new: DataFrame, trips: DataFrame, geocode_responses: DataFrame, route_responses: DataFrame
) -> DataFrame:
    """Publish the answers for the snapshot new, and return the trips whose deaths or dominant factor changed.

    changes has the crash_id of every crash that differs between the published answers' snapshot and new. Trips and replies
    are those of the published answers; for others run the whole check.
    """
    spark = new.sparkSession
    version = current_version(spark, root)
    changed = materialize(changes.select("crash_id").distinct())
    again = route_check_tables(new.join(changed, "crash_id", "left_semi"), trips, geocode_responses, route_responses)
    before = read_published(spark, root, "hits", version).select("trip_id", "crash_id", "factor_label")
    hits = materialize(before.join(changed, "crash_id", "left_anti").unionByName(again.hits))
    refreshed = replace(again, hits=hits, summary=materialize(summarise(again.outcomes, hits)))
    publish_route_check(refreshed, new, root)
    return changed_answers(read_published(spark, root, version=version), refreshed.summary)


def changed_answers(old: DataFrame, new: DataFrame) -> DataFrame:
    """The routed trips whose deaths or dominant factor differ between two summaries, with both answers."""

    def answers(summary: DataFrame, name: str) -> DataFrame:
        columns = F.col("deaths").alias(f"{name}_deaths"), F.col("dominant_factor").alias(f"{name}_factor")
        return summary.filter("status = 'ok'").select("trip_id", *columns)

    both = answers(old, "old").join(answers(new, "new"), "trip_id")
    same = (F.col("old_deaths") == F.col("new_deaths")) & F.col("old_factor").eqNullSafe(F.col("new_factor"))
    return both.filter(~same).select("trip_id", "old_deaths", "new_deaths", "old_factor", "new_factor")
