"""Typed access to JSON text with the strictness of a real JSON reader.

Spark's ``from_json`` turns a number into text for a string field and accepts partial
documents. These helpers parse into a VARIANT first, so the JSON type of every field is known:
a field is taken only when it has the expected JSON type, and a document only when it is a
complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST = "last element of the list"
# Strings and other text up to a number, then the number. Every match starts outside strings.
_NUMBER = r'((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """The text as a VARIANT, or null when it is not one valid JSON value.

    The parser stops after the first value, so the text is read as an element of a list that has
    to reach its own last element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text.cast("string"), F.lit(f',"{_LAST}"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == _LAST, F.try_variant_get(listed, "$[0]", "variant"))


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _type(doc: Column, name: str) -> Column:
    return F.schema_of_variant(_field(doc, name))


def string_field(doc: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_type(doc, name) == "STRING", F.try_variant_get(doc, f"$.{name}", "string"))


def int_field(doc: Column, name: str) -> Column:
    """The field when it is a JSON integer that fits 32 bits, else null."""
    return F.when(_type(doc, name).isin(*_INTEGER_TYPES),
                  F.try_variant_get(doc, f"$.{name}", "int"))


def field_text(text: Column, doc: Column, name: str) -> Column:
    """The field as text: a string's content, other values as their JSON text; null for JSON null.

    ``doc`` is the parsed form of ``text``; the field is only read from complete objects. A number
    stays as it is written (``1.10``): it is read from the text with its numbers in quotes.
    """
    t, path = _type(doc, name), f"$.{name}"
    number = t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return F.when(is_object(doc) & t.isNotNull() & (t != "VOID"),
                  F.when(number, F.get_json_object(F.regexp_replace(text, _NUMBER, '$1"$2"'), path))
                  .otherwise(F.get_json_object(text, path)))
