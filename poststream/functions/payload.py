"""Decoding of message keys and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from poststream import schemas

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_text(c: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(c: Column) -> Column:
    return F.is_valid_utf8(c.cast("string"))


def object_struct(text: Column, fields: str) -> Column:
    """Raw parse of a text that must be a single JSON object; read it with ``whole_object``.

    Spark ignores what follows a JSON value.  So the text is read as the first item of
    a list, before an item that bears its hash: anything after the object moves that item from its place.
    """
    mark = F.xxhash64(text).cast("string")
    items = F.concat(F.lit("["), text, F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    return F.struct(F.from_json(items, f"array<struct<{fields}, _mark: string>>", _STRICT).alias("items"), mark.alias("mark"))


def whole_object(p: Column) -> Column:
    """The object that ``object_struct`` parsed, or null if the text is anything else."""
    items = p["items"]
    return F.when((F.size(items) == 2) & (F.get(items, F.lit(1))["_mark"] == p["mark"]), F.get(items, F.lit(0)))


def payload_struct(text: Column) -> Column:
    """Raw parse of a message payload, for ``payload_fields``."""
    return object_struct(text, schemas.PAYLOAD)


def payload_fields(p: Column) -> Column:
    """``struct<text, timestamp, ok>`` from a parsed payload column.

    Field names match exactly.  A JSON string is taken as is; numbers,
    booleans, objects and arrays keep their compact JSON text.  Invalid JSON or
    a payload that is not an object gives null fields and ``ok`` false.
    """
    found = whole_object(p)
    return F.struct(found["text"].alias("text"), found["timestamp"].alias("timestamp"), found.isNotNull().alias("ok"))


def encode_payload(text: Column, timestamp: Column) -> Column:
    """UTF-8 JSON object with exactly the fields text and timestamp, nulls kept."""
    doc = F.to_json(F.struct(text.alias("text"), timestamp.alias("timestamp")), {"ignoreNullFields": "false"})
    return F.encode(doc, "UTF-8")
