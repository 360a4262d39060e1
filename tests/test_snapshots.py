"""Comparing crash snapshots, refreshing route checks, and the searches for a nearest state and address, on small made-up tables."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from crashscope.operators.known_addresses import nearest_known_addresses
from crashscope.operators.snapshots import DIGEST_BYTES, short_text, snapshot_changes
from crashscope.plans.route_check import route_check_tables

COLUMNS = "crash_id long, STATENAME string, LATITUDE double, LONGITUDE double, factor_label string"
NAN = float("nan")


def test_changes_name_the_columns_and_swap_with_the_snapshots(spark, scratch):
    old = spark.createDataFrame(
        [(1, "Ohio", 1.0, NAN, "Dark"), (1, "Ohio", 1.0, NAN, "Dark"), (2, "Ohio", None, 2.0, "Dark"), (3, None, 1.0, 1.0, None)], COLUMNS
    )
    new = spark.createDataFrame([(1, "Ohio", 1.0, NAN, "Dark"), (2, "Iowa", NAN, 2.0, "dark"), (4, "Utah", 1.0, 1.0, "Dark")], COLUMNS)
    found = {r.crash_id: tuple(r)[1:] for r in snapshot_changes(old, new, scratch).collect()}
    assert found == {
        2: ("changed", ["STATENAME", "LATITUDE", "factor_label"], "Dark", "dark"),
        3: ("removed", None, None, None),
        4: ("added", None, None, "Dark"),
    }
    assert {r.view for r in spark.read.parquet(f"{scratch}/views").collect()} == {"Ohio", "Iowa", "Utah"}
    assert spark.read.parquet(f"{scratch}/changes").count() == 3
    back = {r.crash_id: r.change for r in snapshot_changes(new, old).collect()}
    assert back == {2: "changed", 3: "added", 4: "removed"}
    assert snapshot_changes(old, old).count() == 0


def test_long_texts_are_compared_whole_but_kept_short(spark):
    story = "A pedestrian crossed the road. " * 100  # invented for the test
    old = spark.createDataFrame([(1, "a", story), (2, "a", story), (3, "a", None), (4, "a", "")], "crash_id long, factor_label string, narrative string")
    new = old.withColumn("narrative", F.expr("case crash_id when 2 then concat(narrative, '!') when 3 then '' else narrative end"))
    changes = snapshot_changes(old.withColumn("STATENAME", F.lit("Ohio")), new.withColumn("STATENAME", F.lit("Ohio")))
    assert {r.crash_id: r.changed_columns for r in changes.collect()} == {2: ["narrative"], 3: ["narrative"]}
    assert new.select(F.max(F.octet_length(short_text("narrative")))).first()[0] == DIGEST_BYTES


def test_nearest_house_numbers(spark):
    def reply(lon):
        return f'[{{"lon": "{lon}", "lat": "1"}}]'

    # Addresses made up for this test.
    known = ["10 Elm St", "14 elm  st", "14 ELM ST", "5200 Elm St", "Old Mill", "7b Oak Ave", "1234567890 Elm St"]
    replies = [(a, reply(i), "2024-01-01") for i, a in enumerate(known)] + [("12 Elm St", "[]", "2024-01-01"), ("9 Elm St", reply("inf"), "2024-01-01")]
    geocoded = spark.createDataFrame(replies, "address string, body string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    asked = ["12 Elm St", " 2000 elm st", "99999 ELM\tST", "OLD MILL ", "8B oak ave", "3 Oak Ave", "Elm St", "9 Elm St", "1234567890  elm st"]
    trips = spark.createDataFrame([(i, a, "10 Elm St") for i, a in enumerate(asked)], "trip_id long, origin string, destination string")
    # 9 Elm St is located, though nowhere, so it is neither asked for nor offered.
    found = {r.address: (r.neighbour, r.gap) for r in nearest_known_addresses(trips, geocoded).collect()}
    assert found == {
        "12 Elm St": ("10 Elm St", 2),
        " 2000 elm st": ("14 ELM ST", 1986),
        "99999 ELM\tST": ("5200 Elm St", 94799),
        "OLD MILL ": ("Old Mill", 0),
        "8B oak ave": ("7b Oak Ave", 1),
        "3 Oak Ave": (None, None),
        "Elm St": (None, None),
        "1234567890  elm st": ("1234567890 Elm St", 0),
    }
