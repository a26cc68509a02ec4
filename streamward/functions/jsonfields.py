"""Strict typing of JSON message fields.

Spark's ``from_json`` with a typed schema is lenient in one direction that
matters here: a string field receives the text of a number or an object. To
type fields exactly, messages are parsed with every field declared as
``variant``, which keeps the JSON type of each value (``BIGINT`` for an integer
literal, ``DECIMAL``/``DOUBLE`` for other numbers, ``STRING``, ``OBJECT``...),
and each field is then narrowed by its declared type:

* ``double``: any JSON number; NaN becomes null
* ``int``:    only an integer literal that fits in 32 bits (``1.0`` gives null)
* ``string``: only a JSON string, kept exactly as sent

The parser accepts bare ``NaN`` and ``Infinity`` tokens. A value that is not a
JSON object lands in the corrupt-record column, which marks the message as
rejected. Everything stays inside the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
#: Marks the end of a text; no sender can know it.
END = f"end_{uuid.uuid4().hex}"
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse_strict(value: Column, fields: str) -> Column:
    """Parse a JSON text into a struct of ``fields`` (null unless all of it is one valid value)."""
    # Read as the first of two array elements: whatever follows the object, brackets included, then hides the second.
    both = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{END}":1}}]')),
                       f"array<struct<{fields}, {CORRUPT}: string, {END}: int>>",
                       {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.transform(F.array(both), lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1))[END] == 1), a[0]))[0]


def parse_object(value: Column, fields: list[tuple[str, str]]) -> Column:
    """Parse a JSON text into a struct of variant fields (null unless it is one valid value)."""
    return parse_strict(value, ", ".join(f"`{name}`: variant" for name, _ in fields))


def is_object(parsed: Column) -> Column:
    """True when the parsed value was a JSON object."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def typed_field(v: Column, kind: str) -> Column:
    """Narrow one variant value to its declared type, or null."""
    t = F.schema_of_variant(v)
    if kind == "double":
        d = F.try_variant_get(v, "$", "double")
        numeric = t.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES) | t.startswith("DECIMAL")
        return F.when(numeric & ~F.isnan(d), d)
    if kind == "int":
        return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))
    if kind == "string":
        return F.when(t == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
    raise ValueError(f"unknown field type {kind!r}")


def typed_columns(parsed: Column, fields: list[tuple[str, str]]) -> list[Column]:
    """All declared fields of a parsed message as typed, named columns."""
    return [typed_field(parsed.getField(name), kind).alias(name) for name, kind in fields]
