"""Hive-style delimited text: fields separated by U+0001, with a backslash as the escape character."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    replace,
    split,
    transform,
    when,
)

FIELD_SEPARATOR = "\x01"
NULL_MARKER = "\\N"

# Escape sequences for a Hive text table that is ESCAPED BY a backslash and has serialization.escape.crlf set.
_ESCAPES = {
    "\\": "\\\\",
    FIELD_SEPARATOR: "\\" + FIELD_SEPARATOR,
    "\n": "\\n",
    "\r": "\\r",
}

# Escaped backslashes and separators become placeholders before splitting, so each remaining separator ends a field.
_ESCAPES_TO_PLACEHOLDERS = {"\\\\": "\\b", "\\" + FIELD_SEPARATOR: "\\s"}
_PLACEHOLDERS_TO_CHARS = {"\\s": FIELD_SEPARATOR, "\\n": "\n", "\\r": "\r", "\\b": "\\"}


def join_fields(values: Iterable[Column]) -> Column:
    """Escape ``values`` and join them into one delimited line."""
    fields = (
        coalesce(_replace_all(value.cast("string"), _ESCAPES), lit(NULL_MARKER))
        for value in values
    )
    return concat_ws(FIELD_SEPARATOR, *fields)


def split_fields(line: Column) -> Column:
    """Split a delimited line into an array of unescaped strings. Inverse of ``join_fields``."""

    def unescape(field: Column) -> Column:
        return when(~field.contains("\\"), field).when(
            field != NULL_MARKER, _replace_all(field, _PLACEHOLDERS_TO_CHARS)
        )

    return transform(
        split(_replace_all(line, _ESCAPES_TO_PLACEHOLDERS), FIELD_SEPARATOR, -1),
        unescape,
    )


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
