"""Column expressions that read exchange responses.

A response body is JSON text. A good body is an array of daily candles,
newest first; each candle is an object with ``opening_price``, ``high_price``,
``low_price``, ``trade_price``, ``candle_acc_trade_volume`` and
``candle_date_time_kst``. Numbers may arrive as JSON numbers or as quoted
decimal strings, and extra fields are ignored.

Bodies are parsed once into a VARIANT (``try_parse_json``), which validates
the whole text; fields are read from the variant with ``try_variant_get`` as
text and cast, so a quoted number and a bare number give the same double and
anything else gives null. Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewatch.sources.schemas import FEED_DAY_FIELD, FEED_FIELDS

# Response classes, in the order they are tested.
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
NOT_ARRAY = "not_array"
EMPTY = "empty"
BAD_CANDLE = "bad_candle"
OK = "ok"
CLASSES = (OK, NO_RESPONSE, HTTP_ERROR, INVALID_JSON, NOT_ARRAY, EMPTY, BAD_CANDLE)
FIELD_NAMES = (*FEED_FIELDS, "trade_date")

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent. NaN, Infinity and other words do not match.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TEXTS = f"struct<{', '.join(f'{field}: string' for field in (*FEED_FIELDS.values(), FEED_DAY_FIELD))}>"


def enclosed_value(body: Column, end: Column) -> Column:
    """The body parsed as the first entry of an array that ends with the text ``end``; null
    when that is not valid JSON. ``only_value`` takes the body out again."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')))


def only_value(enclosed: Column, end: Column) -> Column:
    """The first entry of an ``enclosed_value`` if ``end`` follows it directly, else null."""
    return F.when(F.try_variant_get(enclosed, "$[1]", "string") == end,
                  F.try_variant_get(enclosed, "$[0]", "variant"))


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; null when it is null or not valid JSON.

    The parser stops after the first value, so the body is read as the first entry of an
    array that ends with the body's own hash. That entry is second only if the body is one
    whole value: a body cannot hold its own hash, so nothing in it can stand for the end.

    ``ingest.parse_once`` takes the same steps one by one, which parses each body only once.
    """
    end = F.md5(body)
    return only_value(enclosed_value(body, end), end)


def body_array(variant: Column) -> Column:
    """The parsed body as ``array<variant>``; null when it is not a JSON array."""
    return variant.try_cast("array<variant>")


def _field_text(elem: Column, field: str) -> Column:
    return F.try_variant_get(elem, f"$.{field}", "string")


def decimal_value(text: Column) -> Column:
    """A decimal number written as text, as a double; null for anything else."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when it is a finite double, else null."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def feed_number(elem: Column, field: str) -> Column:
    """A numeric candle field: a JSON number or decimal string with a finite value."""
    return finite(decimal_value(_field_text(elem, field)))


def day_text(elem: Column) -> Column:
    """``candle_date_time_kst`` as text; null when missing or not a JSON string."""
    sub = F.try_variant_get(elem, f"$.{FEED_DAY_FIELD}", "variant")
    return F.when(F.schema_of_variant(sub) == F.lit("STRING"), _field_text(elem, FEED_DAY_FIELD))


def day_key(text: Column) -> Column:
    """The trading day written by the first 10 characters (``yyyy-MM-dd``).

    The day is taken as written (a KST calendar day); it is never derived
    from a clock or converted between zones.
    """
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_DATE_TEXT), head.try_cast("date"))


def candle_fields(elem: Column) -> dict[str, Column]:
    """Typed stored-candle columns read from one candle element."""
    fields = {name: feed_number(elem, feed) for name, feed in FEED_FIELDS.items()}
    fields["trade_date"] = day_key(_field_text(elem, FEED_DAY_FIELD))
    return fields


def candle_texts(elem: Column) -> Column:
    """The raw text of each candle field under its feed name, as one struct (stage one of
    typed reading). One cast reads all fields, where a path each would search six times."""
    return elem.try_cast(_TEXTS)


def typed_from_texts(texts: str) -> tuple[dict[str, Column], dict[str, Column]]:
    """Stages two and three of typed reading, over the column ``texts`` that
    ``candle_texts`` gave: the parsed values, then the finite check."""
    parsed = {name: decimal_value(F.col(f"{texts}.{feed}")) for name, feed in FEED_FIELDS.items()}
    parsed["trade_date"] = day_key(F.col(f"{texts}.{FEED_DAY_FIELD}"))
    checked = {name: finite(F.col(name)) for name in FEED_FIELDS}
    checked["trade_date"] = F.col("trade_date")
    return parsed, checked
