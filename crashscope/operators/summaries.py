"""Explore summaries: counts, centre, detail level, factor frequencies and choices.

Counts are of distinct crash_ids. Grouped counts use count_distinct, which Spark
plans as a partial de-duplication on (group, crash_id) followed by a partial
count, so a label holding a third of all rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.functions.geo import NATIONAL_CENTER_LAT, NATIONAL_CENTER_LON
from crashscope.functions.text import thousands
from crashscope.operators.filters import View, apply_view, crash_count, distinct_crashes, view_rows

# A state view with more crashes than this is drawn as clusters.
MARKER_LIMIT = 5000
TOP_K = 8

# Legend of the map: colour of a factor family, its name, in display order.
LEGEND = [
    ("#c53030", "Crossing / junction context"),
    ("#dd6b20", "Road design (arterials)"),
    ("#6b46c1", "Time of day"),
    ("#2c5282", "Lighting"),
    ("#2f855a", "Weather / exposure"),
    ("#718096", "Other"),
]


def legend(spark) -> DataFrame:
    """The six legend rows: colour, family and display position."""
    return spark.createDataFrame(
        [(colour, family, pos) for pos, (colour, family) in enumerate(LEGEND, start=1)],
        "legend_color string, family string, family_order int",
    )


def not_nan(c):
    return F.when(~F.isnan(c), c)


def view_count(crashes: DataFrame, view: View = View()) -> DataFrame:
    """One row: deaths, the number of distinct crashes in the view."""
    return apply_view(crashes, view).agg(crash_count(crashes).alias("deaths"))


def view_center(crashes: DataFrame, view: View = View()) -> DataFrame:
    """One row: the mean latitude and longitude of the view; fixed for the national view.

    Null and NaN values are skipped, each coordinate on its own; sentinel codes
    take part as they are. No qualifying value gives a null centre.
    """
    if view.is_national:
        spark = crashes.sparkSession
        return spark.createDataFrame(
            [(NATIONAL_CENTER_LAT, NATIONAL_CENTER_LON)], "center_lat double, center_lon double"
        )
    rows = view_rows(crashes, view, "LATITUDE", "LONGITUDE")
    return rows.agg(
        F.avg(not_nan(F.col("LATITUDE"))).alias("center_lat"),
        F.avg(not_nan(F.col("LONGITUDE"))).alias("center_lon"),
    )


def detail_rule(deaths, is_national):
    """'clusters' for the national view or above the marker limit, else 'markers'."""
    return F.when(is_national | (deaths > F.lit(MARKER_LIMIT)), F.lit("clusters")).otherwise(F.lit("markers"))


def detail_level(crashes: DataFrame, view: View = View()) -> DataFrame:
    """One row: deaths and whether the view is drawn as clusters or markers."""
    counted = view_count(crashes, view)
    return counted.select("deaths", detail_rule(F.col("deaths"), F.lit(view.is_national)).alias("detail_level"))


def headline(deaths):
    return F.concat(thousands(deaths), F.lit(" deaths shown"))


def factor_counts(crashes: DataFrame, view: View = View()) -> DataFrame:
    """Distinct crashes per non-null label in the view; no zero rows."""
    rows = apply_view(crashes, view).filter(F.col("factor_label").isNotNull())
    return rows.groupBy("factor_label").agg(crash_count(crashes).alias("deaths"))


def rank_top(counts: DataFrame, k: int = TOP_K, partition: list[str] | None = None) -> DataFrame:
    """Keep the k largest counts, ties to the label first in code-point order, numbered from 1."""
    order = [F.col("deaths").desc(), F.col("factor_label").asc()]
    if not partition:
        top = counts.orderBy(*order).limit(k)
        return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*partition).orderBy(*order)
    return counts.withColumn("pos", F.row_number().over(w).cast("int")).filter(F.col("pos") <= k)


def top_factors(crashes: DataFrame, view: View = View(), k: int = TOP_K) -> DataFrame:
    """The k most frequent labels of the view: pos, factor_label, deaths."""
    return rank_top(factor_counts(crashes, view), k).select("pos", "factor_label", "deaths")


def distinct_states(crashes: DataFrame) -> DataFrame:
    """Sorted non-null states of the whole table, ranked from 1 by code point."""
    states = crashes.select("STATENAME").filter(F.col("STATENAME").isNotNull()).distinct()
    return states.select(
        F.row_number().over(Window.orderBy("STATENAME")).cast("int").alias("pos"), "STATENAME"
    )


def distinct_factors(crashes: DataFrame) -> DataFrame:
    """Sorted non-null labels of the whole table, ranked from 1 by code point."""
    labels = crashes.select("factor_label").filter(F.col("factor_label").isNotNull()).distinct()
    return labels.select(
        F.row_number().over(Window.orderBy("factor_label")).cast("int").alias("pos"), "factor_label"
    )


def factor_families(crashes: DataFrame) -> DataFrame:
    """Each crash's colour with its legend family, matched ignoring case; unknown gives null."""
    rows = distinct_crashes(crashes, "factor_color")
    fam = F.broadcast(legend(crashes.sparkSession))
    joined = rows.join(fam, F.lower(rows["factor_color"]) == fam["legend_color"], "left")
    return joined.select("crash_id", "factor_color", "family", "family_order")


def state_year_counts(crashes: DataFrame) -> DataFrame:
    """Distinct crashes per state (null is its own group) and year."""
    return crashes.groupBy("STATENAME", "YEAR").agg(crash_count(crashes).alias("deaths"))


def factor_counts_by_state_year(crashes: DataFrame) -> DataFrame:
    """Distinct crashes per state, year and non-null label: sums to any view's factor counts."""
    rows = crashes.filter(F.col("factor_label").isNotNull())
    return rows.groupBy("STATENAME", "YEAR", "factor_label").agg(crash_count(crashes).alias("deaths"))


def explore_summary(crashes: DataFrame, view: View = View()) -> DataFrame:
    """One row: deaths, center_lat, center_lon, detail_level and headline of a view.

    The count and the means come from one aggregation over the view's distinct
    crashes, so the filtered scan is read once.
    """
    rows = view_rows(crashes, view, "LATITUDE", "LONGITUDE")
    agg = rows.agg(
        F.count("*").alias("deaths"),
        F.avg(not_nan(F.col("LATITUDE"))).alias("lat"),
        F.avg(not_nan(F.col("LONGITUDE"))).alias("lon"),
    )
    if view.is_national:
        center_lat, center_lon = F.lit(NATIONAL_CENTER_LAT), F.lit(NATIONAL_CENTER_LON)
    else:
        center_lat, center_lon = F.col("lat"), F.col("lon")
    return agg.select(
        "deaths",
        center_lat.cast("double").alias("center_lat"),
        center_lon.cast("double").alias("center_lon"),
        detail_rule(F.col("deaths"), F.lit(view.is_national)).alias("detail_level"),
        headline(F.col("deaths")).alias("headline"),
    )
