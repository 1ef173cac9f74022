"""Decoding jobs: raw lines or Kafka record values to typed tables.

Each decoder returns a :class:`Decoded` pair.  ``valid`` holds one typed row
per input row that parses; ``rejected`` holds every other row with its key,
its raw text and the reason it was refused, so that valid plus rejected rows
always equal the input.  Both come from one tagged DataFrame; a sink that
needs both writes the tagged form once (see ``tidewater.sinks``).

Decoding is done with native column expressions only (``split``,
``from_json``, regular-expression checks and ``try_cast``), so it stays inside
whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.functions.numbers import INTEGER_TEXT, java_float, number_or_null, strict_int, strict_long
from tidewater.functions.text import WHITESPACE_RUN, java_split
from tidewater.functions.time import epoch_millis_to_ts, iso_local_to_ts

REASON = "reason"


@dataclass(frozen=True)
class Decoded:
    """Typed rows and quarantined rows of one decoding pass."""

    tagged: DataFrame
    valid_columns: tuple[str, ...]
    key_columns: tuple[str, ...]
    raw_column: str

    @property
    def valid(self) -> DataFrame:
        return self.tagged.where(F.col(REASON).isNull()).select(*self.valid_columns)

    @property
    def strict(self) -> DataFrame:
        """The typed rows of a load that fails on the first refused row it meets, naming its key and the reason."""
        named = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in self.key_columns])
        passes = F.when(F.col(REASON).isNull(), True).otherwise(
            F.raise_error(F.concat(F.lit("refused record "), named, F.lit(": "), F.col(REASON))).cast("boolean"))
        return self.tagged.where(passes).select(*self.valid_columns)

    @property
    def rejected(self) -> DataFrame:
        return self.tagged.where(F.col(REASON).isNotNull()).select(
            *self.key_columns, F.col(self.raw_column).alias("raw"), REASON)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or NULL when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


# ---------------------------------------------------------------------------
# Delimited lines
# ---------------------------------------------------------------------------

LINE_KEYS = ("seq",)


def decode_sensor_lines(lines: DataFrame) -> Decoded:
    """``id,ts,vc`` lines to (id string, ts bigint, vc int).

    Fields are split at every comma without quoting, trailing empty fields are
    dropped, further fields are ignored.  ``ts`` and ``vc`` must be an optional
    sign and ASCII digits within range.
    """
    parts = java_split(F.col("line"), ",")
    f_id, f_ts, f_vc = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ts, vc = strict_long(f_ts), strict_int(f_vc)
    tagged = lines.select(
        "seq", "arrival_ts", "line",
        f_id.alias("id"), ts.alias("ts"), vc.alias("vc"),
        _first_failure([
            (F.size(parts) < 3, "fewer than three fields"),
            (~f_ts.rlike(INTEGER_TEXT), "ts is not an integer"),
            (ts.isNull(), "ts out of 64-bit range"),
            (~f_vc.rlike(INTEGER_TEXT), "vc is not an integer"),
            (vc.isNull(), "vc out of 32-bit range"),
        ]).alias(REASON),
    )
    return Decoded(tagged, ("seq", "arrival_ts", "id", "ts", "vc"), LINE_KEYS, "line")


def decode_temperature_lines(lines: DataFrame) -> Decoded:
    """``city,temperature,timestamp`` lines to (city string, temperature float, timestamp bigint)."""
    parts = java_split(F.col("line"), ",")
    f_city, f_temp, f_ts = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    temp, ts = java_float(f_temp), strict_long(f_ts)
    tagged = lines.select(
        "seq", "arrival_ts", "line",
        f_city.alias("city"), temp.alias("temperature"), ts.alias("timestamp"),
        _first_failure([
            (F.size(parts) < 3, "fewer than three fields"),
            (temp.isNull(), "temperature is not a number"),
            (~f_ts.rlike(INTEGER_TEXT), "timestamp is not an integer"),
            (ts.isNull(), "timestamp out of 64-bit range"),
        ]).alias(REASON),
    )
    return Decoded(tagged, ("seq", "arrival_ts", "city", "temperature", "timestamp"), LINE_KEYS, "line")


def decode_key_value_lines(lines: DataFrame) -> Decoded:
    """``key value`` lines split at runs of white space to (key string, value bigint).

    A leading run of white space yields an empty first token, so such a line's
    second token is the key and the line is refused.
    """
    parts = java_split(F.col("line"), WHITESPACE_RUN)
    f_key, f_value = F.get(parts, 0), F.get(parts, 1)
    value = strict_long(f_value)
    tagged = lines.select(
        "seq", "arrival_ts", "line",
        f_key.alias("key"), value.alias("value"),
        _first_failure([
            (F.size(parts) < 2, "fewer than two tokens"),
            (~f_value.rlike(INTEGER_TEXT), "value is not an integer"),
            (value.isNull(), "value out of 64-bit range"),
        ]).alias(REASON),
    )
    return Decoded(tagged, ("seq", "arrival_ts", "key", "value"), LINE_KEYS, "line")


# ---------------------------------------------------------------------------
# JSON
# ---------------------------------------------------------------------------

def _with_json_fields(df: DataFrame, raw: str, names: list[str], carried: list[str]) -> DataFrame:
    """Parse ``raw`` once: each named field as text (numbers and nested values keep their JSON text).

    ``json_tuple`` is a generator, so the parse runs once per row and filters
    on the fields stay above it instead of re-parsing inside a pushed filter.
    ``_keys`` (the object's field names) is NULL exactly when the text is not
    one JSON object.
    """
    return df.select(*carried, raw, F.json_object_keys(raw).alias("_keys"),
                     F.json_tuple(F.col(raw), *names).alias(*[f"_f_{n}" for n in names]))


def _field(name: str) -> Column:
    return F.col(f"_f_{name}")


def _not_an_object(raw: Column, keys: Column) -> Column:
    """True when ``raw`` is NULL, empty, not JSON, or JSON that is not exactly one object.

    Spark's JSON functions stop after the first object and accept single
    quotes.  Inside brackets, trailing text or a second object breaks the
    array; a single quote outside double-quoted strings is looked for where
    the text has one at all.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1, F.lit(False))
    single_quoted = raw.contains("'") & F.regexp_replace(raw, r'"(?:[^"\\]|\\.)*+"', "").contains("'")
    return raw.isNull() | keys.isNull() | ~alone | single_quoted


# Order JSON: field names as produced.
ORDER_FIELDS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_time"]


def decode_order_lines(lines: DataFrame) -> Decoded:
    """Order JSON lines to typed orders.

    All six fields must be present; unknown fields are ignored.  JSON null
    becomes ``'unknown'`` for ids, ``0`` for quantity and ``0.0`` for price.
    Quantity is a number or numeric text truncated toward zero, price a number
    or numeric text as a double; other text gives the default.  The order time
    must be an ISO local date-time, read as UTC.
    """
    parsed = _with_json_fields(lines, "line", ORDER_FIELDS, ["seq", "arrival_ts"])
    raw, keys = F.col("line"), F.col("_keys")
    q_num = number_or_null(_field("quantity"))
    quantity = F.coalesce(q_num.try_cast("int"), F.lit(0))
    price = F.coalesce(number_or_null(_field("price")), F.lit(0.0))
    order_text = F.coalesce(_field("order_time"), F.lit("unknown"))
    order_time = iso_local_to_ts(order_text)
    missing = F.size(F.array_except(F.array(*[F.lit(n) for n in ORDER_FIELDS]), F.coalesce(keys, F.array().cast("array<string>")))) > 0
    tagged = parsed.select(
        "seq", "arrival_ts", "line",
        F.coalesce(_field("order_id"), F.lit("unknown")).alias("order_id"),
        F.coalesce(_field("customer_id"), F.lit("unknown")).alias("customer_id"),
        F.coalesce(_field("product_id"), F.lit("unknown")).alias("product_id"),
        quantity.alias("quantity"),
        price.alias("price"),
        order_time.alias("order_time"),
        _first_failure([
            (_not_an_object(raw, keys), "not a JSON object"),
            (missing, "a field is absent"),
            (order_time.isNull(), "order_time is not an ISO local date-time"),
        ]).alias(REASON),
    )
    return Decoded(tagged, ("seq", "arrival_ts") + tuple(ORDER_FIELDS), LINE_KEYS, "line")


KAFKA_KEYS = ("kafka_partition", "kafka_offset")

# Behaviour JSON: the record's field names, matched exactly.
BEHAVIOR_FIELDS = ["userId", "itemId", "categoryId", "behavior", "timestamp"]


def decode_behavior_records(records: DataFrame, keep: tuple[str, ...] = ()) -> Decoded:
    """Behaviour JSON bound to a record by field name.

    Unknown fields refuse the record.  ``userId`` and ``timestamp`` must be
    present non-null 64-bit integers (text of digits counts); the other fields
    are text, NULL when absent or null.  ``keep`` names further record columns
    to carry.
    """
    carried = [*KAFKA_KEYS, *keep]
    parsed = _with_json_fields(records, "value", BEHAVIOR_FIELDS, carried)
    raw, keys = F.col("value"), F.col("_keys")
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(n) for n in BEHAVIOR_FIELDS]))) > 0
    user, ts = strict_long(_field("userId")), strict_long(_field("timestamp"))
    tagged = parsed.select(
        *carried, "value",
        user.alias("userId"), _field("itemId").alias("itemId"), _field("categoryId").alias("categoryId"),
        _field("behavior").alias("behavior"), ts.alias("timestamp"),
        _first_failure([
            (_not_an_object(raw, keys), "not a JSON object"),
            (unknown, "unknown field"),
            (_field("userId").isNull(), "userId is missing"),
            (user.isNull(), "userId is not a 64-bit integer"),
            (_field("timestamp").isNull(), "timestamp is missing"),
            (ts.isNull(), "timestamp is not a 64-bit integer"),
        ]).alias(REASON),
    )
    return Decoded(tagged, (*carried, *BEHAVIOR_FIELDS), KAFKA_KEYS, "value")


# A JSON string, or a number outside of strings.
STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'


def _text_map(name: str, text: Column) -> Column:
    """An object field as a map of texts: other values become their JSON text, nulls stay NULL.

    Parsing writes fractions and exponents anew (``1.50`` as ``1.5``).  Where
    ``text``, the field's parsed text, has any, the numbers are taken from the
    record's own value, in which they are put in quotes first.
    """
    parsed = F.from_json(text, "map<string,string>")
    mark = "\x01"  # never part of a JSON text
    marked = F.regexp_replace("value", STRING_OR_NUMBER, f"$1{mark}$2{mark}")
    written = F.from_json(F.translate(F.replace(marked, F.lit(mark * 2), F.lit("")), mark, '"'), f"`{name}` map<string,string>")[name]
    exact = F.transform_values(parsed, lambda key, v: F.when(written[key].rlike("^-?[0-9][0-9.eE+-]*$"), written[key]).otherwise(v))
    return F.when(text.rlike(r":\s*-?[0-9]+[.eE]"), exact).otherwise(parsed)


def decode_json_records(records: DataFrame, fields: list[tuple[str, str]],
                        time_field: str | None = None, time_column: str | None = None,
                        keep: tuple[str, ...] = ()) -> Decoded:
    """Typed table over a JSON topic, as a declared JSON table reads it.

    ``fields`` lists (name, kind) with kind ``long``, ``int``, ``string`` or
    ``map`` (an object of text values).  Absent or null fields give NULL,
    unknown fields are ignored, integers may be quoted.  A value that is NULL,
    empty, not one JSON object, or whose integer field holds anything but an
    integer is refused.  ``time_field`` (epoch milliseconds) becomes the
    instant ``time_column``.  ``keep`` names further record columns to carry.
    """
    names = [n for n, _ in fields]
    carried = list(KAFKA_KEYS) + [c for c in keep if c not in KAFKA_KEYS and c != "value"]
    parsed = _with_json_fields(records, "value", names, carried)
    cols, checks = [], [(_not_an_object(F.col("value"), F.col("_keys")), "not a JSON object")]
    for name, kind in fields:
        text = _field(name)
        if kind == "long":
            v = strict_long(text)
            checks.append((text.isNotNull() & v.isNull(), f"{name} is not a 64-bit integer"))
        elif kind == "int":
            v = strict_int(text)
            checks.append((text.isNotNull() & v.isNull(), f"{name} is not a 32-bit integer"))
        elif kind == "map":
            v = _text_map(name, text)
            checks.append((text.isNotNull() & ~text.startswith("{"), f"{name} is not an object"))
            checks.append((text.isNotNull() & v.isNull(), f"{name} is not an object"))
        else:
            v = text
        cols.append(v.alias(name))
    tagged = parsed.select(*carried, "value", *cols, _first_failure(checks).alias(REASON))
    out = carried + (["value"] if "value" in keep else []) + [n for n, _ in fields]
    if time_field:
        tagged = tagged.withColumn(time_column, epoch_millis_to_ts(time_field))
        out.append(time_column)
    return Decoded(tagged, tuple(out), KAFKA_KEYS, "value")


TRAFFIC_FIELDS = [("user_id", "long"), ("session_id", "string"), ("event_id", "string"), ("event_time", "long")]
USER_LOG_FIELDS = [("uid", "long"), ("event_id", "string"), ("properties", "map"), ("action_time", "long")]
FACE_CHECK_FIELDS = [("uid", "long"), ("face_status", "int"), ("ts", "long")]


def decode_traffic_records(records: DataFrame, keep: tuple[str, ...] = ()) -> Decoded:
    """Traffic log: user_id, session_id, event_id (the event type), event_time and ``row_time``."""
    return decode_json_records(records, TRAFFIC_FIELDS, "event_time", "row_time", keep)


def decode_user_log_records(records: DataFrame, keep: tuple[str, ...] = ()) -> Decoded:
    """User log: uid, event_id, properties map, action_time and ``rt``."""
    return decode_json_records(records, USER_LOG_FIELDS, "action_time", "rt", keep)


def decode_face_check_records(records: DataFrame, keep: tuple[str, ...] = ()) -> Decoded:
    """Face checks: uid, face_status, ts and ``rt``."""
    return decode_json_records(records, FACE_CHECK_FIELDS, "ts", "rt", keep)
