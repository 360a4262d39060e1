"""Crash-table checks that change what the explore and route jobs show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.functions.geo import valid_point
from crashscope.operators.summaries import LEGEND

# Label starting or ending with a character of the Unicode White_Space property.
OUTER_SPACE = r"^\p{IsWhite_Space}|\p{IsWhite_Space}$"

CHECKS = (
    "repeated_rows",
    "null_state",
    "invalid_coordinates",
    "null_age",
    "fractional_age",
    "null_label",
    "label_outer_space",
    "unknown_colour",
    "empty_narrative",
)


def crash_quality_report(crashes: DataFrame) -> DataFrame:
    """One row per check with the number of crashes it affects, 0 included.

    Each row is reduced to boolean flags before the shuffle, so the
    de-duplication by crash_id moves a few bytes per row, never a narrative.
    """
    age = F.col("ped_age")
    label = F.col("factor_label")
    flags = crashes.select(
        "crash_id",
        F.col("STATENAME").isNull().alias("null_state"),
        (~F.coalesce(valid_point("LATITUDE", "LONGITUDE"), F.lit(False))).alias("invalid_coordinates"),
        (age.isNull() | F.isnan(age)).alias("null_age"),
        F.coalesce((F.abs(age) < F.lit(float("inf"))) & ((age % F.lit(1.0)) != 0), F.lit(False)).alias("fractional_age"),
        label.isNull().alias("null_label"),
        F.coalesce(label.rlike(OUTER_SPACE), F.lit(False)).alias("label_outer_space"),
        (
            F.col("factor_color").isNull() | ~F.lower(F.col("factor_color")).isin([c for c, _ in LEGEND])
        ).alias("unknown_colour"),
        (F.col("narrative").isNull() | (F.col("narrative") == "")).alias("empty_narrative"),
    )
    per_crash = flags.groupBy("crash_id").agg(
        F.count("*").alias("copies"), *[F.max(c).alias(c) for c in CHECKS if c != "repeated_rows"]
    )
    totals = per_crash.agg(
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[F.count_if(F.col(c)).alias(c) for c in CHECKS if c != "repeated_rows"],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows")) for c in CHECKS])
    return totals.select(F.explode(rows).alias("r")).select("r.check", "r.rows")
