"""Stored geocoder and router replies turned into places, route outcomes and vertices.

The live services are replaced by tables of their stored replies. For each
address (or routing request) the chosen reply is the latest one; among replies
fetched at the same instant the body first in code-point order wins, null
bodies last. The choice is a minimum, which Spark combines
partially before the shuffle, so an address fetched many times costs one row
per task. Bodies are parsed with try_parse_json into VARIANT values, so
malformed text gives a clean "not found" or "routing failed" instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.functions.polyline import decode_geometry

REQUEST_KEY = ("profile", "o_lon", "o_lat", "d_lon", "d_lat")
# Text of a decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent. Single underscores may stand between digits.
_DIGITS = "[0-9](_?[0-9])*"
DECIMAL_TEXT = rf"\A[+-]?({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?\z"
NOT_FINITE_TEXT = r"(?i)\A[+-]?(nan|inf|infinity)\z"
OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
INVALID_ROUTE_REPLY = "invalid route reply"
DETAILS_CHARS = 300


def chosen_reply(replies: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the latest reply; ties to the body first in code-point order, nulls last."""
    order = F.struct(
        (-F.unix_micros(F.col("fetched_at"))).alias("age"),
        F.col("body").isNull().alias("no_body"),
        F.col("body").alias("body"),
        *[F.col(c).alias(c) for c in payload if c not in ("body", "fetched_at")],
    )
    picked = replies.groupBy(*keys).agg(F.min(order).alias("r"))
    fetched_at = F.timestamp_micros(-F.col("r.age")).alias("fetched_at")
    kept = dict.fromkeys([*payload, "body", "fetched_at"])
    return picked.select(*keys, *[fetched_at if c == "fetched_at" else F.col("r")[c].alias(c) for c in kept])


def whole_json(body: str) -> Column:
    """The JSON value of a text that holds exactly one; null for anything else.

    The parser stops after the first value. As an element of an array, the text
    can only be followed by the element put behind it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(",0]")))
    alone = F.size(F.try_variant_get(pair, "$", "array<variant>")) == 2
    return F.when(alone, F.variant_get(pair, "$[0]", "variant"))


def _number_from(v: Column) -> Column:
    """What counts as a number, as a double: a JSON number, true as 1, false as 0, or a string holding a number.

    Strings may have white space around the number and may say nan, inf or infinity in any case.
    """
    kind = F.schema_of_variant(v)
    as_text = F.regexp_replace(F.try_variant_get(v, "$", "string"), OUTER_SPACE, "")
    special = F.when(F.lower(as_text).contains("nan"), float("nan")).when(as_text.startswith("-"), float("-inf")).otherwise(float("inf"))
    decimal = F.replace(as_text, F.lit("_"), F.lit("")).cast("double")
    from_text = F.when(as_text.rlike(DECIMAL_TEXT), decimal).when(as_text.rlike(NOT_FINITE_TEXT), special)
    truth = F.try_variant_get(v, "$", "boolean").cast("double")
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return F.when(kind == "STRING", from_text).when(kind == "BOOLEAN", truth).when(numeric, F.try_variant_get(v, "$", "double"))


def parse_places(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """found, lon and lat of the geocoder body column: the first element of a JSON array.

    The body is parsed once into a VARIANT column and each later step reads
    that column, so no expression re-parses the text.
    """
    parsed = df.select(*keep, whole_json("body").alias("v"))
    first = parsed.select(
        *keep,
        F.when(F.schema_of_variant("v").startswith("ARRAY"), F.variant_get("v", "$[0]", "variant")).alias("f"),
    )
    fields = first.select(
        *keep,
        F.when(F.schema_of_variant("f").startswith("OBJECT"), F.variant_get("f", "$.lon", "variant")).alias("lon_v"),
        F.when(F.schema_of_variant("f").startswith("OBJECT"), F.variant_get("f", "$.lat", "variant")).alias("lat_v"),
    )
    numbers = fields.select(*keep, _number_from(F.col("lon_v")).alias("lon"), _number_from(F.col("lat_v")).alias("lat"))
    found = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return numbers.select(*keep, found.alias("found"), F.when(found, F.col("lon")).alias("lon"), F.when(found, F.col("lat")).alias("lat"))


def extract_places(geocode_responses: DataFrame) -> DataFrame:
    """One row per exact address: found, lon, lat of its chosen reply (plus fetched_at).

    Every reply is parsed before the latest one is chosen: the parsed values
    then leave the aggregation as plain columns, so a later filter on them
    stops there instead of being rewritten into the parsing expressions.
    """
    parsed = parse_places(geocode_responses, ["address", "body", "fetched_at"])
    chosen = chosen_reply(parsed, ["address"], ["body", "fetched_at", "found", "lon", "lat"])
    return chosen.select("address", "found", "lon", "lat", "fetched_at")


def _falsy(v: Column, kind: Column) -> Column:
    """Python truthiness of a JSON value that is present: null, false, 0, '', [], {} are false."""
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return (
        (kind == "VOID")
        | ((kind == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | (numeric & (F.try_variant_get(v, "$", "double") == 0))
        | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (kind == "OBJECT<>")
        | (kind.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
    )


def parse_route_replies(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """status, details and geometry of each router reply (status_code, body); first failing check wins."""
    keep = [c for c in keep if c not in ("status_code", "body")]
    parsed = df.select(*keep, "status_code", "body", whole_json("body").alias("v"))
    shaped = parsed.select(
        *keep,
        "status_code",
        "body",
        F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.variant_get("v", "$.routes", "variant").alias("routes"),
        F.variant_get("v", "$.routes[0].geometry", "variant").alias("g"),
    )
    typed = shaped.select(
        *keep, "status_code", "body", "is_object", "routes", "g", F.schema_of_variant("routes").alias("kind")
    )
    flags = typed.select(
        *keep,
        "status_code",
        "body",
        "is_object",
        (F.col("routes").isNull() | _falsy(F.col("routes"), F.col("kind"))).alias("no_routes"),
        (
            F.col("kind").startswith("ARRAY") & F.coalesce(F.schema_of_variant("g") == "STRING", F.lit(False))
        ).alias("has_geometry"),
        "g",
    )
    failed = F.col("status_code").isNull() | (F.col("status_code") != 200)
    status = (
        F.when(failed, F.lit("routing_failed"))
        .when(~F.col("is_object"), F.lit("routing_failed"))
        .when(F.col("no_routes"), F.lit("no_route"))
        .when(~F.col("has_geometry"), F.lit("routing_failed"))
        .otherwise(F.lit("ok"))
    )
    details = (
        F.when(failed, F.substring("body", 1, DETAILS_CHARS))
        .when(~F.col("is_object"), F.lit(INVALID_ROUTE_REPLY))
        .when(F.col("no_routes"), F.lit(None).cast("string"))
        .when(~F.col("has_geometry"), F.lit(INVALID_ROUTE_REPLY))
    )
    outcome = flags.select(*keep, "status_code", "body", status.alias("status"), details.alias("details"), "g")
    return outcome.select(
        *keep,
        "status_code",
        "body",
        "status",
        "details",
        F.when(F.col("status") == "ok", F.variant_get("g", "$", "string")).alias("geometry"),
    )


def extract_routes(route_responses: DataFrame) -> DataFrame:
    """One row per routing request: status, details and geometry of its chosen reply, plus fetched_at.

    As for places, replies are parsed before the latest one is chosen.
    """
    keep = [*REQUEST_KEY, "body", "fetched_at", "status_code"]
    parsed = parse_route_replies(route_responses, keep)
    chosen = chosen_reply(parsed, list(REQUEST_KEY), ["status_code", "body", "fetched_at", "status", "details", "geometry"])
    return chosen.select(*REQUEST_KEY, "status", "details", "geometry", "fetched_at")


def with_vertices(routes: DataFrame) -> DataFrame:
    """Routes with v, the decoded vertex array of an 'ok' geometry (null otherwise or when invalid)."""
    ok_geometry = F.when(F.col("status") == "ok", F.col("geometry"))
    decoded = decode_geometry(routes.withColumn("_g", ok_geometry), "_g", "v").drop("_g")
    # Filters on v or on columns derived from it would otherwise be rewritten
    # into the decoding expressions and decode every geometry again; a
    # generator over a one-element array ends the decoding step for them.
    cols = [c for c in decoded.columns if c != "v"]
    return decoded.select(*cols, F.explode(F.array(F.col("v"))).alias("v"))


def decode_routes(routes: DataFrame) -> DataFrame:
    """One row per ok route and decoded vertex: request key, seq, lon, lat."""
    decoded = with_vertices(routes.filter(F.col("status") == "ok"))
    return decoded.select(*REQUEST_KEY, F.explode("v").alias("p")).select(
        *REQUEST_KEY, F.col("p.seq").alias("seq"), F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")
    )


def route_reply_split(route_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable vertices, quarantine) of the stored router replies.

    A request is usable when its chosen reply is 'ok' with a valid geometry of
    at least two vertices; its vertices form the first table. Every other
    request goes to the quarantine with its status and details, a bad or
    one-vertex geometry as 'routing_failed' / 'invalid route reply'.
    """
    routes = with_vertices(extract_routes(route_responses))
    usable = F.col("status") == "ok"
    enough = F.coalesce(F.size("v") >= 2, F.lit(False))
    marked = routes.select(
        *REQUEST_KEY,
        "v",
        F.when(usable & ~enough, F.lit("routing_failed")).otherwise(F.col("status")).alias("status"),
        F.when(usable & ~enough, F.lit(INVALID_ROUTE_REPLY)).otherwise(F.col("details")).alias("details"),
    )
    vertices = marked.filter(F.col("status") == "ok").select(*REQUEST_KEY, F.explode("v").alias("p")).select(
        *REQUEST_KEY, "p.seq", "p.lon", "p.lat"
    )
    quarantine = marked.filter(F.col("status") != "ok").select(*REQUEST_KEY, "status", "details")
    return vertices, quarantine


def write_route_replies(route_responses: DataFrame, out_dir: str) -> None:
    """Write the usable vertex table and the quarantine; a rerun rewrites both identically."""
    vertices, quarantine = route_reply_split(route_responses)
    vertices.write.mode("overwrite").parquet(f"{out_dir}/route_vertices")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
