"""Offer a known neighbour for every address that could not be located.

Addresses of one street are ordered by house number, and an address looks for the nearest known
number below and above it. A street may hold a large share of all addresses, so its numbers
are cut into blocks: windows run within a block, and a table with one row per block says what lies beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.execution import materialize
from crashscope.operators.replies import extract_places
from crashscope.operators.trips import geocode_failures

NUMBERS_PER_BLOCK = 1000
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_HOUSE = r"(?s)^([0-9]{1,9})(?![0-9])(.*)$"
_STREET = ["street", "numbered"]


def _with_street(rows: DataFrame) -> DataFrame:
    """rows with street, numbered and number; addresses are compared without case and extra white space."""
    outer = F.regexp_replace(F.lower("address"), f"^{_SPACE}+|{_SPACE}+$", "")
    plain = F.regexp_replace(outer, f"{_SPACE}+", " ")
    numbered = plain.rlike(_HOUSE)
    return rows.withColumns(
        {
            "street": F.when(numbered, F.regexp_extract(plain, _HOUSE, 2)).otherwise(plain),
            "numbered": numbered,
            "number": F.when(numbered, F.regexp_extract(plain, _HOUSE, 1)).otherwise("0").cast("long"),
        }
    )


def nearest_known_addresses(trips: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """One row per address that blocks a trip: the located address with the nearest house number on its street.

    gap is the difference of the numbers, 0 between addresses without one, which match each other only. Ties go to the
    lower number, then to the first address in code-point order. Without such an address the other columns are null.
    """
    places = extract_places(geocode_responses).filter("found")
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("lon", "lat")]
    located = _with_street(places.filter(finite[0] & finite[1]).select("address", "lon", "lat"))
    known = located.groupBy(*_STREET, "number").agg(F.min(F.struct("address", "lon", "lat")).alias("place"))
    candidate = F.struct("number", "place").alias("known")
    failed = _with_street(geocode_failures(trips, geocode_responses).select("address"))
    rows = known.select(*_STREET, "number", F.lit(None).cast("string").alias("address"), candidate).unionByName(
        failed, allowMissingColumns=True
    )
    blocked = materialize(rows.withColumn("block", F.floor(F.col("number") / NUMBERS_PER_BLOCK)))

    within = Window.partitionBy(*_STREET, "block").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = blocked.withColumns(
        {"below": _latest("known", within.orderBy("number")), "above": _latest("known", within.orderBy(F.desc("number")))}
    ).filter("address is not null")
    ends = blocked.groupBy(*_STREET, "block").agg(F.min("known").alias("lowest"), F.max("known").alias("highest"))
    outside = Window.partitionBy(*_STREET).rowsBetween(Window.unboundedPreceding, -1)
    beyond = ends.select(
        *_STREET,
        "block",
        _latest("highest", outside.orderBy("block")).alias("before"),
        _latest("lowest", outside.orderBy(F.desc("block"))).alias("after"),
    )
    options = F.array_compact(F.array("below", "above", "before", "after"))
    ranked = F.transform(options, lambda k: F.struct(F.abs(k["number"] - F.col("number")).alias("gap"), k["number"].alias("number"), k["place"].alias("place")))
    chosen = near.join(beyond, [*_STREET, "block"]).select("address", F.array_min(ranked).alias("best"))
    return chosen.select(
        "address",
        F.col("best.place.address").alias("neighbour"),
        F.col("best.gap").alias("gap"),
        F.col("best.place.lon").alias("lon"),
        F.col("best.place.lat").alias("lat"),
    )


def _latest(c: str, window) -> Column:
    return F.last(c, ignorenulls=True).over(window)
