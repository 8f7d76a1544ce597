"""Strict parsing of CDC messages, ``{"data": [row, ...], "type": ...}``, with ``from_json``.

On its own, ``from_json`` accepts trailing text after the closing brace, rejects a whole array when one
element is not an object, and converts decimals through a double. These expressions work around those
limitations while still parsing a typical message only once.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

STRING_MARKER = " "
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Numeric literals that may not round-trip through the parser: those with a fraction or exponent, and negative zero.
_INEXACT_NUMBER = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?|-0)(?=\s*+[,\]}])"
)
_UP_TO_INEXACT_NUMBER = rf'\G((?:[^"\d-]++|{JSON_STRING}|(?!{_INEXACT_NUMBER})[-+.\deE]++)*+)({_INEXACT_NUMBER})'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_message(text: Column, row_type: str, marked: bool = False) -> Column:
    """Parse ``text`` into ``struct<data: array<row_type>, type: string>``.

    The struct is null unless the whole text is one JSON object, ``data`` is null unless it is an
    array, and an element is null unless it is an object. Numeric literals are preserved exactly.

    ``"1"`` and ``1`` are indistinguishable in a string column. Set ``marked`` to tell them apart: every JSON
    string, including field names, is then prefixed with ``STRING_MARKER``, which ``unmark`` removes.
    """
    if marked:
        return _parse_with_fallback(_mark_strings(text), row_type, STRING_MARKER)
    # Quote inexact numbers between sentinel tags. The tags include the text's hash to avoid colliding with its content.
    has_inexact_number = text.rlike(rf"[:,\[]\s*+{_INEXACT_NUMBER}")
    open_tag = concat(lit("<"), md5(text))
    close_tag = concat(md5(text), lit(">"))
    replacement = concat(lit('$1"'), open_tag, lit("$2"), close_tag, lit('"'))
    quoted_text = regexp_replace(text, lit(_UP_TO_INEXACT_NUMBER), replacement)

    def strip_tags(message: Column) -> Column:
        json_text = to_json(message)
        for tag in (
            concat(lit('\\"'), open_tag),
            concat(close_tag, lit('\\"')),
            open_tag,
            close_tag,
        ):
            json_text = replace(json_text, tag)
        return from_json(json_text, f"data array<{row_type}>, type string")

    def parse(tagged_text: Column) -> Column:
        message = _parse_with_fallback(coalesce(tagged_text, text), row_type, "")
        return _let(
            message,
            lambda parsed: when(tagged_text.isNull(), parsed).otherwise(
                strip_tags(parsed)
            ),
        )

    return _let(when(has_inexact_number, quoted_text), parse)


def unmark(string: Column) -> Column:
    """Restore the original value of a string parsed with ``marked=True``."""
    return replace(substr(string, lit(2)), lit(f'"{STRING_MARKER}'), lit('"'))


def _parse_with_fallback(text: Column, row_type: str, marker: str) -> Column:
    return coalesce(
        _parse_single_object(text, f"array<{row_type}>", marker),
        _parse_irregular(text, row_type, marker),
    )


def _mark_strings(text: Column) -> Column:
    """Insert a space after every double quote. The parser ignores the space after a closing quote."""
    return replace(text, lit('"'), lit(f'"{STRING_MARKER}'))


def _parse_irregular(text: Column, row_type: str, marker: str) -> Column:
    """Parse a message whose ``data`` is not an array of objects (slow path)."""

    def extract_field(json_text: Column, name: str, data_type: str) -> Column:
        return from_json(json_text, f"`{name}` {data_type}", _STRICT_JSON_OPTIONS)[name]

    def parse_row(element: Column, marked_element: Column) -> Column:
        return when(
            marked_element.startswith("{"),
            from_json(element, row_type, _STRICT_JSON_OPTIONS),
        )

    elements = extract_field(text, f"{marker}data", "array<string>")
    marked_elements = extract_field(
        _mark_strings(text), f"{STRING_MARKER}{marker}data", "array<string>"
    )
    rows = zip_with(elements, marked_elements, parse_row)
    return _let(
        _parse_single_object(text, "string", marker),
        lambda message: message.withField("data", rows),
    )


def _parse_single_object(text: Column, data_type: str, marker: str) -> Column:
    """Parse ``data`` and ``type``. Return null on a schema mismatch or if ``text`` is not exactly one object.

    The text is wrapped in an array, followed by a sentinel element. The parser reaches the sentinel only if
    there is no trailing content, and the input cannot forge it because it contains the input's hash.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_text = concat(
        lit('{"frame":['), text, lit(',{"_end":"'), sentinel, lit('"}]}')
    )
    schema = f"frame array<struct<`{marker}data` {data_type}, `{marker}type` string, _end string>>, _corrupt string"

    def unwrap_message(parsed: Column) -> Column:
        elements = parsed["frame"]
        message = get(elements, 0)
        is_valid = (
            parsed["_corrupt"].isNull()
            & (size(elements) == 2)
            & (get(elements, 1)["_end"] == sentinel)
        )
        fields = struct(
            *(message[marker + name].alias(name) for name in ("data", "type"))
        )
        return when(is_valid & message.isNotNull(), fields)

    return _let(from_json(wrapped_text, schema, _STRICT_JSON_OPTIONS), unwrap_message)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
