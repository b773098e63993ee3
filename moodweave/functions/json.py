"""Strict reading of JSON text: exactly one object, and strings only where strings are expected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodweave.functions.plan import let

# Appended to a text before it is parsed: only if the text is one complete JSON value does it come second.
END_MARK = ',{"end":1}]'


def json_object(text: Column, fields: str = "") -> Column:
    """The fields of a JSON object, given as ``name:type,``, or null for anything else, such as text that goes on after the object."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(END_MARK)), f"array<struct<{fields}end:int>>", {"allowSingleQuotes": "false"})
    return let(parsed, lambda found: F.when((F.size(found) == 2) & (found[1]["end"] == 1), found[0]))


def json_string(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), value.cast("string"))
