"""Text splitting and trimming with the semantics of the line-oriented jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Leading or trailing characters with code points up to U+0020 (controls and space).
_EDGE_CONTROLS = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_single_space(c: str | Column) -> Column:
    """Split at every single space (U+0020), removing trailing empty pieces.

    An empty string gives ``[""]``, a string of only spaces gives ``[]``, and leading or doubled
    spaces give empty pieces. Tabs, carriage returns and non-ASCII spaces stay inside pieces.
    """
    c = _col(c)
    body = F.rtrim(c)  # removes trailing U+0020 only
    return (F.when(c == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def split_ascii_whitespace(c: str | Column) -> Column:
    """Split at every single ASCII whitespace character, keeping empty pieces (drop them after)."""
    return F.split(_col(c), ASCII_WHITESPACE_CLASS, -1)


def strip_controls(c: str | Column) -> Column:
    """Remove leading and trailing characters with code points up to U+0020 (spaces, tabs, CR)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def decode_utf8(c: str | Column) -> Column:
    """Decode UTF-8 bytes to text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def bind(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    Catalyst pushes a filter below the projection that defines the columns it tests and inlines
    their definitions, so an expensive expression used by a filter and by later columns would run
    several times. Producing the columns with a one-row generator stops that: filters on them
    stay above it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
