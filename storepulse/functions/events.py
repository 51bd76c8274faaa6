"""Decoding of raw event lines into typed columns.

An event line is one compact JSON object. Collectors deliver it verbatim, so
lines can be blank, cut off, single-quoted, followed by stray text, or not an
object at all. The rules applied here:

* a line is an event only when the whole line (white space around allowed) is
  exactly one JSON object; anything else decodes to null;
* when a key repeats, the last value wins;
* every field is read as text: strings are their decoded value, other JSON
  values (numbers, booleans, nested objects and arrays) are their JSON text;
* a key that is absent or explicitly ``null`` reads as null.

Spark's JSON reader accepts text after the closing brace of a top-level
value, so the line is parsed inside a two-element array whose second element
is an end marker. The array only parses, and only has the marker second, when
the line itself is one complete JSON value; a single parse then both
validates the line and extracts the fields on the JVM side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven keys of the event contract, in contract order.
EVENT_FIELDS: tuple[str, ...] = (
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "session_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "order_id",
    "shipping_status",
)

# Event types of the contract; the first three are the engagement types the
# live trend job counts.
ENGAGEMENT_TYPES: tuple[str, ...] = ("click", "add_to_cart", "purchase")
EVENT_TYPES: tuple[str, ...] = ENGAGEMENT_TYPES + ("shipment_update",)

# Shipping statuses the contract suggests.
SHIPPING_STATUSES: tuple[str, ...] = ("processing", "shipped", "in_transit", "delivered", "delayed")

# The contract fields that are numbers.
NUMERIC_FIELDS: tuple[str, ...] = ("quantity", "unit_price")

# ISO-8601 instant accepted for event_time: date, 'T', time, optional
# fraction, and 'Z' or a +HH:MM / -HH:MM offset. '\z' anchors at the very end
# ('$' would also accept a trailing newline).
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

_END_KEY = "\u0000eol"
_END_ELEMENT = ',{"\\u0000eol":true}]'

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}


def _wrapped_schema(fields: Sequence[str]) -> T.ArrayType:
    texts = [T.StructField(f, T.StringType()) for f in fields]
    return T.ArrayType(T.StructType([*texts, T.StructField(_END_KEY, T.BooleanType())]))


def parse_wrapped(line: Column, fields: Sequence[str]) -> Column:
    """The raw parse: an array whose first element holds ``fields`` and whose
    second is the end marker when ``line`` is exactly one JSON value."""
    schema = _wrapped_schema(fields)
    return F.from_json(F.concat(F.lit("["), line, F.lit(_END_ELEMENT)), schema, _JSON_OPTIONS)


def wrapped_is_object(parsed: Column) -> Column:
    """True when a :func:`parse_wrapped` result comes from one JSON object."""
    return F.coalesce(
        (F.size(parsed) == 2) & parsed[1][_END_KEY] & parsed[0].isNotNull(), F.lit(False)
    )


# A string, or else a number where a value ends, as the grammar writes them.
_STRING_OR_NUMBER = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)
#: Begins the text of a number; no character of any script.
NUMBER_MARK = "\ufdd0"


def quote_numbers(line: Column, fields: Sequence[str]) -> Column:
    """The line with its numbers as strings that begin with ``NUMBER_MARK``, if one of ``fields`` may be a number.

    Spark re-prints numbers (``1e3`` becomes ``1000.0``) but keeps strings. A
    replacement can't tell what it replaces, so both kinds of token get two
    control characters behind or around them, which no JSON line may hold; the
    pairs behind strings then go.
    """
    begin, end = "\u0001", "\u0002"
    marked = F.regexp_replace(line, _STRING_OR_NUMBER, f"$1{begin}$2{end}")
    quoted = F.replace(F.replace(F.replace(marked, F.lit(begin + end), F.lit("")), F.lit(begin), F.lit(f'"{NUMBER_MARK}')), F.lit(end), F.lit('"'))
    has_number = line.rlike('"(?:' + "|".join(fields) + r')"\s*:\s*[-0-9\[{]') & ~line.rlike(f"[{begin}{end}{NUMBER_MARK}]")
    return F.when(has_number, quoted).otherwise(line)


def as_written(text: Column) -> Column:
    """A field's text without the marks of :func:`quote_numbers`: numbers, also nested ones, as the line has them."""
    nested = F.regexp_replace(text, f'"{NUMBER_MARK}([^"]*)"', "$1")
    return F.when(text.contains(NUMBER_MARK), F.replace(nested, F.lit(NUMBER_MARK), F.lit(""))).otherwise(text)


def decode_lines(
    df: DataFrame,
    line_col: str = "line",
    fields: Sequence[str] = EVENT_FIELDS,
    keep: Sequence[str] = (),
    only_events: bool = True,
    numbers_as_written: bool | Sequence[str] = False,
    marked: Sequence[str] = (),
) -> DataFrame:
    """Decode the lines of ``df``: ``keep`` columns plus one text column per field.

    With ``only_events=False`` every line is kept and ``is_event`` tells which
    lines are one JSON object. ``numbers_as_written`` (all fields or the named
    ones) keeps numbers as the line has them; those in ``marked`` fields then
    begin with ``NUMBER_MARK``, which tells them from strings.

    The parse is computed once in a projection and its fields are unpacked
    by a generator (``inline`` of a one-element array). Filters and
    projections are not pushed through a generator, so the optimizer cannot
    copy the parse into every later reference of a field.
    """
    exact = fields if numbers_as_written is True else numbers_as_written
    line = quote_numbers(F.col(line_col), exact) if exact else F.col(line_col)
    parsed = df.select(*keep, parse_wrapped(line, fields).alias("_parsed"))
    members = [wrapped_is_object(F.col("_parsed")).alias("is_event"), *(F.col("_parsed")[0][f].alias(f) for f in fields)]
    unpacked = parsed.select(*keep, F.inline(F.array(F.struct(*members))))
    if exact:
        plain = [f for f in fields if f not in marked]
        unpacked = unpacked.select(*[as_written(F.col(c)).alias(c) if c in plain else F.col(c) for c in unpacked.columns])
    if only_events:
        return unpacked.where(F.col("is_event")).drop("is_event")
    return unpacked


def with_events(
    df: DataFrame,
    line_col: str = "line",
    fields: Sequence[str] = EVENT_FIELDS,
    keep: Sequence[str] = (),
    numbers_as_written: bool | Sequence[str] = False,
) -> DataFrame:
    """Keep the lines of ``df`` that are events, with one text column per field."""
    return decode_lines(df, line_col, fields, keep, numbers_as_written=numbers_as_written)


def is_event(line: Column) -> Column:
    """True when the line is exactly one JSON object (no fields extracted)."""
    return wrapped_is_object(parse_wrapped(line, fields=()))


def parse_event_time(text: Column) -> Column:
    """ISO-8601 instant text to a UTC timestamp truncated to milliseconds.

    Null when the text does not have the contract shape or names no real
    instant (for example a 30th of February or an hour of 24).
    """
    instant = F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))
    return F.timestamp_millis(F.unix_millis(instant))


def engagement_filter(product_id: Column, event_type: Column) -> Column:
    """The live job's filter: a product is named and the type is an engagement type.

    Matching is exact: 'Purchase', 'CLICK' or 'click ' do not match.
    """
    return product_id.isNotNull() & event_type.isin(*ENGAGEMENT_TYPES)


def encode_event(fields: Sequence[Column] | None = None) -> Column:
    """Canonical compact JSON line of an event, keys in contract order, nulls kept.

    ``fields`` defaults to the typed contract columns of the frame: the nine
    text fields as strings, ``quantity`` as BIGINT and ``unit_price`` as DOUBLE.
    """
    cols = fields if fields is not None else [F.col(f) for f in EVENT_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
