"""Decode log records into typed events.

The ``fields`` argument lists the event fields that the caller needs; the parser skips the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    posexplode_outer,
    size,
    when,
)

from footfall.functions.messages import parse_message
from footfall.functions.times import parse_time
from footfall.schemas import EVENT_FIELDS, RECORD_FIELDS, TIME_FIELDS


def classify_records(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the ``fields`` of each record's first row, and a rejection ``reason`` if it has no such row."""
    first_rows = _parse_records(records, fields).withColumn("row", get("rows", 0))
    return _flatten_and_cast(first_rows, records.columns, fields)


def filter_accepted(classified: DataFrame) -> DataFrame:
    """Return the classified records that were decoded into an event."""
    return classified.filter(col("reason").isNull()).drop("reason")


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the rejected records in their original form, with the rejection ``reason``."""
    return classified.filter(col("reason").isNotNull()).select(*RECORD_FIELDS, "reason")


def decode_first(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Decode one event per valid record from the first row of its message, regardless of message type."""
    return filter_accepted(classify_records(records, fields))


def decode_elements(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Explode each message's ``data`` into one row per element, keeping one row for each record without elements.

    Adds ``change_type``, ``element_no``, the ``fields`` and, for rows without an event, the rejection ``reason``.
    """
    elements = _parse_records(records, fields).select(
        "*", posexplode_outer("rows").alias("element_no", "row")
    )
    return _flatten_and_cast(
        elements, [*records.columns, "element_no", "change_type"], fields
    )


def _parse_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the message's ``rows`` and ``change_type``, and an error code in ``fault`` if it has no rows.

    Parsing is wrapped in a single-element ``explode`` because the optimizer inlines an ordinary
    column's expression into every filter on it, which would parse the text again for each filter.
    """
    row_type = f"struct<{', '.join(f'{name} string' for name in fields)}>"
    message = explode(array(parse_message(col("record_value"), row_type))).alias(
        "message"
    )
    rows = col("message.data")
    error_code = (
        when(col("record_value").isNull(), "null_value")
        .when(col("message").isNull(), "bad_json")
        .when(rows.isNull(), "no_data")
        .when(size(rows) == 0, "empty_data")
    )
    parsed = records.select("*", message)
    return parsed.withColumns(
        {"rows": rows, "change_type": col("message.type"), "fault": error_code}
    )


def _flatten_and_cast(
    parsed: DataFrame, passthrough_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Flatten the ``row`` struct into typed columns, placed after ``passthrough_columns`` and ``reason``."""
    reason = coalesce("fault", when(col("row").isNull(), "bad_element"))
    events = parsed.select(*passthrough_columns, reason.alias("reason"), "row.*")
    return events.withColumns(
        {name: parse_time(col(name)) for name in TIME_FIELDS if name in fields}
    )
