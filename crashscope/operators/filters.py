"""Explore filters: years, factors and state, plus de-duplication by crash.

A crash snapshot can repeat a row (same crash_id, every column equal). The
filters run first, so Catalyst pushes them into the Parquet scan, and only the
surviving narrow rows are de-duplicated: the shuffle carries the few columns a
query needs, never the narratives.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.functions.geo import valid_point

# The national choice of the state selector.
NATIONAL_VIEW = "Entire U.S. (clustered)"
DEFAULT_STATE = "Alabama"
FIRST_YEAR = 2016
LAST_YEAR = 2024


@dataclass(frozen=True)
class View:
    """An explore view: one state (None for the national view), a year range and labels."""

    state: str | None = DEFAULT_STATE
    years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)
    factors: Sequence[str] = field(default_factory=tuple)

    @property
    def is_national(self) -> bool:
        return self.state is None

    @property
    def name(self) -> str:
        return NATIONAL_VIEW if self.state is None else self.state


# Field metadata on crash_id saying that the table holds each crash once, as the
# published crash table does; Parquet keeps it, so readers see it too.
UNIQUE_CRASHES = "crashscope.unique_crash_id"


def mark_unique(crashes: DataFrame) -> DataFrame:
    """Mark a table that holds each crash_id once."""
    return crashes.withColumn("crash_id", F.col("crash_id").alias("crash_id", metadata={UNIQUE_CRASHES: True}))


def is_unique(crashes: DataFrame) -> bool:
    return bool(crashes.schema["crash_id"].metadata.get(UNIQUE_CRASHES))


def distinct_crashes(crashes: DataFrame, *columns: str) -> DataFrame:
    """One row per crash_id with the given columns; repeated rows are identical copies.

    A table marked unique is only projected: no shuffle is needed.
    """
    cols = ["crash_id", *[c for c in columns if c != "crash_id"]]
    if is_unique(crashes):
        return crashes.select(*cols)
    return crashes.select(*cols).dropDuplicates(["crash_id"])


def crash_count(crashes: DataFrame) -> Column:
    """Number of distinct crashes in a group: a plain count on a table marked unique."""
    return F.count("*") if is_unique(crashes) else F.count_distinct("crash_id")


def filter_years(df: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Keep lo <= YEAR <= hi; an inverted range keeps nothing."""
    return df.filter(F.col("YEAR").between(F.lit(lo), F.lit(hi)))


def filter_factors(df: DataFrame, labels: Iterable[str] = ()) -> DataFrame:
    """Keep exact label matches; an empty choice is no filter at all."""
    chosen = list(dict.fromkeys(labels))
    if not chosen:
        return df
    return df.filter(F.col("factor_label").isin(chosen))


def filter_state(df: DataFrame, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Keep one state's crashes (exact match); None is the national view and keeps all."""
    if state is None:
        return df
    return df.filter(F.col("STATENAME") == F.lit(state))


def apply_view(crashes: DataFrame, view: View) -> DataFrame:
    """Rows of the view, repeated rows still present; filters reach the scan."""
    df = filter_years(crashes, *view.years)
    df = filter_factors(df, view.factors)
    return filter_state(df, view.state)


def view_rows(crashes: DataFrame, view: View, *columns: str) -> DataFrame:
    """Distinct crashes of a view with the given columns."""
    return distinct_crashes(apply_view(crashes, view), *columns)


def point_coordinates(crashes: DataFrame, view: View = View()) -> DataFrame:
    """Map coordinates of every crash in the view, copied as they are."""
    return view_rows(crashes, view, "LATITUDE", "LONGITUDE")


def valid_coordinates() -> Column:
    return valid_point("LATITUDE", "LONGITUDE")


def normalize_age(age: Column) -> Column:
    """Double age to a nullable whole number; a fractional age fails the query.

    NaN and null become null, whole numbers (including the codes 998 and 999
    and negative values) keep their value, and 34.5 raises instead of being
    truncated or rounded.
    """
    missing = age.isNull() | F.isnan(age)
    return (
        F.when(missing, F.lit(None).cast("bigint"))
        .when(
            (age % F.lit(1.0)) != F.lit(0.0),
            F.raise_error(F.concat(F.lit("ped_age has a fractional part: "), age.cast("string"))).cast("bigint"),
        )
        .otherwise(age.cast("bigint"))
    )
