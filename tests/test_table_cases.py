"""Hand-made cases for ages, filters, blanks, stored replies, rounding, markers and thresholds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashscope.functions.text import round_half_even_1
from crashscope.operators import filters, quality, replies, summaries, trips
from crashscope.operators.filters import View
from tests.test_geometry_cases import CRASH_SCHEMA

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def crash_rows(spark, rows):
    return spark.createDataFrame(rows, CRASH_SCHEMA)


def test_normalize_age(spark):
    df = spark.createDataFrame([(1, 34.0), (2, float("nan")), (3, None), (4, 999.0), (5, -3.0)], "crash_id bigint, ped_age double")
    got = {r.crash_id: r.a for r in df.select("crash_id", filters.normalize_age(F.col("ped_age")).alias("a")).collect()}
    assert got == {1: 34, 2: None, 3: None, 4: 999, 5: -3}
    bad = spark.createDataFrame([(1, 34.5)], "crash_id bigint, ped_age double")
    with pytest.raises(Exception):
        bad.select(filters.normalize_age(F.col("ped_age"))).collect()


def test_year_range_and_factor_choice(spark):
    rows = [(i, "Alabama", y, 33.0, -87.0, 30.0, lab, "#c53030", "t") for i, (y, lab) in enumerate(
        [(2017, "A"), (2018, "A"), (2022, None), (2023, "A ")])]
    df = crash_rows(spark, rows)
    assert sorted(r.YEAR for r in filters.filter_years(df, 2018, 2022).collect()) == [2018, 2022]
    assert filters.filter_years(df, 2022, 2018).count() == 0
    assert filters.filter_factors(df, []).count() == 4
    assert filters.filter_factors(df, ["A", "A"]).count() == 2
    assert filters.filter_state(df, None).count() == 4
    assert filters.filter_state(df, "alabama").count() == 0


def test_blank_addresses(spark):
    # Addresses made up for the test.
    rows = [
        (1, "1 Main St", "2 Main St"),
        (2, "\t ", "2 Main St"),
        (3, "1 Main St", " 　\n"),
        (4, None, "2 Main St"),
        (5, "", "2 Main St"),
        (6, "\u001f", "x"),
        (7, "  padded  ", " inside "),
        (1, "1 Main St", "2 Main St"),
    ]
    df = spark.createDataFrame(rows, "trip_id bigint, origin string, destination string")
    got = {r.trip_id: r.is_blank for r in trips.validate_trips(df).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: True, 6: True, 7: False}


def geocode_rows(spark, rows):
    return spark.createDataFrame(rows, "address string, status_code int, body string, fetched_at timestamp")


def test_geocoder_replies(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        ("ok", 200, '[{"lon": "-87.56", "lat": "33.2"}, {"lon": "1", "lat": "1"}]', T0),
        ("numbers", 200, '[{"lon": -87.5, "lat": 33}]', T0),
        ("object", 200, '{"lon": "1", "lat": "2"}', T0),
        ("bad lon", 200, '[{"lon": "x", "lat": "2"}]', T0),
        ("empty", 200, "[]", T0),
        ("oops", 200, "oops", T0),
        ("blank", 200, "", T0),
        ("null", 200, "null", T0),
        ("none", None, None, T0),
        ("escaped", 200, '[{"lon": "-1.5E-3", "lat": "+2.", "name": "Se\\u00f1ora"}]', T0),
        ("retry", 200, '[{"lon": "5", "lat": "5"}]', T0),
        ("retry", 503, "[]", later),
        ("tie", 200, '[{"lon": "2", "lat": "2"}]', T0),
        ("tie", 200, '[{"lat": "1", "lon": "1"}]', T0),
        ("tie", 200, None, T0),
    ]
    got = {r.address: (r.found, r.lon, r.lat) for r in replies.extract_places(geocode_rows(spark, rows)).collect()}
    assert got["ok"] == (True, -87.56, 33.2)
    assert got["numbers"] == (True, -87.5, 33.0)
    assert got["escaped"] == (True, -0.0015, 2.0)
    for name in ("object", "bad lon", "empty", "oops", "blank", "null", "none", "retry"):
        assert got[name] == (False, None, None), name
    # Equal times: the body first in code-point order wins ('[{"lat"' < '[{"lon"'), null bodies last.
    assert got["tie"] == (True, 1.0, 1.0)


def test_router_replies(spark):
    rows = [
        (1.0, 500, "x" * 400),
        (2.0, 200, '{"routes":[]}'),
        (3.0, 200, "{}"),
        (4.0, 200, "oops"),
        (5.0, 200, '{"routes": [{"summary": 1}]}'),
        (6.0, 200, '{"routes": false}'),
        (7.0, 200, '{"routes": "abc"}'),
        (8.0, 200, '{"routes": [{"geometry": "_ksiE~pluO?o}@?o}@"}]}'),
        (9.0, 200, ""),
        (10.0, 200, '{"routes": [{"geometry": "_ksiE~pluO?o}@?o}@'),
        (11.0, 429, None),
        (12.0, 200, '{"routes": {}}'),
        (13.0, 200, '{"routes": 0}'),
    ]
    data = [("foot-walking", k, 0.0, 1.0, 1.0, code, body, T0) for k, code, body in rows]
    df = spark.createDataFrame(
        data, "profile string, o_lon double, o_lat double, d_lon double, d_lat double, status_code int, body string, fetched_at timestamp"
    )
    got = {r.o_lon: (r.status, r.details, r.geometry) for r in replies.extract_routes(df).collect()}
    assert got[1.0] == ("routing_failed", "x" * 300, None)
    assert got[2.0] == ("no_route", None, None)
    assert got[3.0] == ("no_route", None, None)
    assert got[4.0] == ("routing_failed", "invalid route reply", None)
    assert got[5.0] == ("routing_failed", "invalid route reply", None)
    assert got[6.0] == ("no_route", None, None)
    assert got[7.0] == ("routing_failed", "invalid route reply", None)
    assert got[8.0] == ("ok", None, "_ksiE~pluO?o}@?o}@")
    assert got[9.0] == ("routing_failed", "invalid route reply", None)
    assert got[10.0] == ("routing_failed", "invalid route reply", None)
    assert got[11.0] == ("routing_failed", None, None)
    assert got[12.0] == ("no_route", None, None)
    assert got[13.0] == ("no_route", None, None)


def test_python_style_rounding(spark):
    values = [0.15, 0.25, 0.35, 0.45, 1.05, 2.25, 12345.65, 0.04999]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_half_even_1(F.col("v")).alias("r")).collect()]
    assert got == [round(v, 1) for v in values]


def test_empty_state_view(spark):
    df = crash_rows(spark, [(1, "Texas", 2020, 30.0, -97.0, 30.0, "A", "#c53030", "t")])
    row = summaries.explore_summary(df, View("Alabama")).first()
    assert (row.deaths, row.center_lat, row.detail_level, row.headline) == (0, None, "markers", "0 deaths shown")
    assert summaries.top_factors(df, View("Alabama")).count() == 0


def test_top_factor_ties_go_to_the_first_label(spark):
    rows = [(i, "Alabama", 2020, 33.0, -87.0, 30.0, lab, "#c53030", "t") for i, lab in enumerate(["b", "a", "b", "a", "c"])]
    got = [(r.pos, r.factor_label, r.deaths) for r in summaries.top_factors(crash_rows(spark, rows), View("Alabama")).orderBy("pos").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_quality_report_has_every_check(spark, data_root):
    from crashscope.sources.tables import read_table

    from tests.compare import table_folder

    odd = table_folder(data_root, "odd")
    report = {r.check: r.rows for r in quality.crash_quality_report(read_table(spark, odd, "crashes")).collect()}
    assert set(report) == set(quality.CHECKS)
    assert report["repeated_rows"] > 0


def test_trip_status_precedence(spark):
    # Addresses, replies and geometries made up for the test.
    geo = [
        ("A", '[{"lon": "1", "lat": "1"}]'),
        ("B", '[{"lon": "2", "lat": "2"}]'),
        ("C", '[{"lon": "3", "lat": "3"}]'),
        ("D", '[{"lon": "4", "lat": "4"}]'),
        ("E", '[{"lon": "5", "lat": "5"}]'),
        ("F", '[{"lon": "6", "lat": "6"}]'),
        ("G", '[{"lon": "7", "lat": "7"}]'),
        ("nowhere", "[]"),
    ]
    geocode = spark.createDataFrame([(a, 200, b, T0) for a, b in geo], "address string, status_code int, body string, fetched_at timestamp")
    good = '{"routes": [{"geometry": "_ksiE~pluO?o}@?o}@"}]}'
    routes = [
        (1.0, 2.0, 200, good),  # A -> B ok
        (1.0, 3.0, 500, "e" * 350),  # A -> C server error
        (1.0, 4.0, 200, '{"routes": []}'),  # A -> D no route
        (1.0, 5.0, 200, '{"routes": [{"geometry": "_ksiE~plu"}]}'),  # A -> E cut-off geometry
        (1.0, 6.0, 200, '{"routes": [{"geometry": "_ksiE~pluO"}]}'),  # A -> F one vertex
    ]
    replies_df = spark.createDataFrame(
        [("foot-walking", o, o, d, d, code, body, T0) for o, d, code, body in routes],
        "profile string, o_lon double, o_lat double, d_lon double, d_lat double, status_code int, body string, fetched_at timestamp",
    )
    trip_rows = [
        (1, "A", "B"), (2, " ", "B"), (3, "nowhere", "B"), (4, "A", "unknown"), (5, "A", "C"),
        (6, "A", "D"), (7, "A", "E"), (8, "A", "F"), (9, "A", "G"), (1, "A", "B"),
    ]
    trips_df = spark.createDataFrame(
        [(t, o, d, "foot-walking", 100) for t, o, d in trip_rows], "trip_id bigint, origin string, destination string, profile string, buffer_m int"
    )
    got = {r.trip_id: (r.status, r.error, r.details) for r in trips.trip_status(trips_df, geocode, replies_df).collect()}
    assert got == {
        1: ("ok", None, None),
        2: ("blank_input", "Please enter both locations.", None),
        3: ("origin_not_found", "Could not find location: nowhere", None),
        4: ("destination_not_found", "Could not find location: unknown", None),
        5: ("routing_failed", "Routing failed.", "e" * 300),
        6: ("no_route", "No route found.", None),
        7: ("routing_failed", "Routing failed.", "invalid route reply"),
        8: ("routing_failed", "Routing failed.", "invalid route reply"),
        9: ("no_route", "No route found.", None),
    }
