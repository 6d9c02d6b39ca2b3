"""Rendering records as text: the ``Student(...)`` form, labelled print lines, JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STUDENT_FIELDS = ("id", "name", "age", "gender")


def text_or_null(c: str | Column) -> Column:
    """The value as text, with a null written as ``null``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("null"))


def record_text(type_name: str, fields: Sequence[str]) -> Column:
    """``Type(f1,f2,...)`` with each field as text and nulls written as ``null``."""
    parts: list[Column] = [F.lit(type_name + "(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(text_or_null(f))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def student_text() -> Column:
    """``Student(id,name,age,gender)``."""
    return record_text("Student", STUDENT_FIELDS)


def labelled(label: str, value: Column) -> Column:
    """A print line with a label: ``label> value``."""
    return F.concat(F.lit(label + "> "), value)


def json_object(fields: Sequence[str], keep_nulls: bool = True) -> Column:
    """A JSON object of the named columns; nulls are written as JSON null when ``keep_nulls``."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(f) for f in fields]), options)
