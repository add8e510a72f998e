"""Encoding and decoding of running-bus messages.

On the wire a message value is the UTF-8 text of a JSON *string literal*
whose content is the JSON object ``{"c", "cl", "qv"}``: the producer encodes
the object once as JSON and then once more as a JSON string.  Some producers
send the object encoded once.  Decoding accepts both and flags anything else
as invalid instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.schemas import RUNNING_MESSAGE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid UTF-8 gives null."""
    return F.try_validate_utf8(_col(value).cast("string"))


JSON_SPACE = " \t\n\r"


def first_character(text: Column) -> Column:
    """The character with which a JSON text starts, behind white space."""
    return F.substring(F.ltrim(text, F.lit(JSON_SPACE)), 1, 1)


def is_single_value(text: Column) -> Column:
    """True when ``text`` is one JSON value with nothing behind it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a JSON object (``{}`` included) with nothing behind it."""
    return (first_character(text) == "{") & is_single_value(text)


def message_payload(value: Column | str) -> Column:
    """The JSON text a message value carries.

    A JSON string literal yields its content; a JSON object or array is kept
    as it is; anything else (null, JSON null, empty, cut off, invalid UTF-8)
    gives null.  The text is parsed once here (``get_json_object`` over the
    whole document); callers that need more should materialise this column
    first so the parse is not repeated.
    """
    text = utf8_text(value)
    whole = F.get_json_object(text, "$")
    head = first_character(text)
    return (F.when(whole.isNull() | ~is_single_value(text), F.lit(None).cast("string"))
            .when(head == '"', whole)
            .when(head.isin("{", "["), text))


def parse_payload(payload: Column | str) -> Column:
    """Struct ``(c string, cl int, qv int, is_valid boolean)`` of a decoded payload.

    ``is_valid`` is true when the payload is a JSON object, even with fields
    missing or mistyped; fields that do not fit their type are null (a number
    given for ``c`` keeps its digits, text or fractions for ``cl``/``qv`` do not).
    """
    p = _col(payload)
    valid = is_json_object(p)
    parsed = F.from_json(p, RUNNING_MESSAGE)
    return F.struct(
        F.when(valid, parsed["c"]).alias("c"),
        F.when(valid, parsed["cl"]).alias("cl"),
        F.when(valid, parsed["qv"]).alias("qv"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def parse_running_message(value: Column | str) -> Column:
    """Decode and parse a message value in one expression (see ``parse_payload``)."""
    return parse_payload(message_payload(value))


def with_parsed_message(df, value: str = "value", name: str = "m"):
    """``df`` with the decoded payload materialised once and parsed into struct ``name``."""
    decoded = df.withColumn("_payload", message_payload(value))
    return decoded.withColumn(name, parse_payload("_payload")).drop("_payload")


def json_string_literal(text: Column) -> Column:
    """Encode text as a JSON string literal (quotes and escapes included)."""
    wrapped = F.to_json(F.array(text))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def encode_twice(obj: Column) -> Column:
    """A struct as message value bytes: JSON text, then a JSON string of it, in UTF-8."""
    inner = F.to_json(obj, {"ignoreNullFields": "false"})
    return F.encode(json_string_literal(inner), "UTF-8")


def encode_running_message(c: Column, cl: Column, qv: Column) -> Column:
    return encode_twice(F.struct(c.alias("c"), cl.alias("cl"), qv.alias("qv")))


def ordinal_key(pos: Column) -> Column:
    """A record key: its 0-based position as UTF-8 text."""
    return F.encode(pos.cast("string"), "UTF-8")
