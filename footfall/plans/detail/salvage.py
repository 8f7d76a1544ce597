"""Event recovery from quarantined messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    struct,
    substr,
    translate,
    when,
)

from footfall.functions.messages import JSON_STRING
from footfall.operators.decode import classify_records, decode_elements, filter_rejected
from footfall.schemas import EVENT_FIELDS, RECORD_KEY
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_messages

# Matches up to and including the next bracket or comma outside a string. Matching stops at any non-JSON text.
_JSON_SEGMENT_PATTERN = (
    rf"\G(?:{JSON_STRING}|true|false|null|[-+.\deE:\s]++)*+[\[\]{{}},]"
)

# Nesting depth of a row's fields: message object > row array > row object.
_ROW_DEPTH = 3


def salvage_records(quarantined: DataFrame) -> DataFrame:
    """Recover rows with a non-null id from ``quarantined`` records, with the rejection reason as ``damage``.

    A truncated message is closed after its last complete field. Any lost fields, including
    ``change_type``, are null. If a message's first element is not a row, the rows after it are
    still recovered.
    """
    payload = col("record_value")
    repaired = quarantined.select(
        *RECORD_KEY,
        col("reason").alias("damage"),
        when(col("reason") == "bad_json", _repair_truncated_json(payload))
        .otherwise(payload)
        .alias("record_value"),
    )
    recovered = decode_elements(repaired).filter(col("id").isNotNull())
    return recovered.select(
        *RECORD_KEY, "element_no", "damage", "change_type", *EVENT_FIELDS
    )


def _repair_truncated_json(payload: Column) -> Column:
    """Trim the JSON to the last complete message-level or row-level field and close any open brackets.

    A field is complete only if a delimiter follows it; otherwise a number could be missing digits.
    """

    def scan_segment(state: Column, segment: Column) -> Column:
        delimiter = right(segment, lit(1))
        depth = state["depth"]
        offset = state["read"] + length(segment)
        is_opening = delimiter.isin("{", "[")
        within_row_depth = depth <= _ROW_DEPTH
        closing_brackets = (
            when(
                is_opening & (depth < _ROW_DEPTH),
                concat(translate(delimiter, "{[", "}]"), state["pending"]),
            )
            .when(
                delimiter.isin("}", "]") & within_row_depth,
                substr(state["pending"], lit(2)),
            )
            .otherwise(state["pending"])
        )
        trim_point = struct(
            (offset - 1).alias("length"), state["pending"].alias("closing")
        )
        next_state = struct(
            offset.alias("read"),
            (depth + when(is_opening, 1).when(delimiter == ",", 0).otherwise(-1)).alias(
                "depth"
            ),
            closing_brackets.alias("pending"),
            when(~is_opening & within_row_depth, trim_point)
            .otherwise(state["cut"])
            .alias("cut"),
        )
        return when((depth > 0) | (state["read"] == 0), next_state).otherwise(state)

    initial_state = expr(
        "struct(0 AS read, 0 AS depth, '' AS pending, struct(0 AS length, '' AS closing) AS cut)"
    )
    return aggregate(
        regexp_extract_all(payload, lit(_JSON_SEGMENT_PATTERN), 0),
        initial_state,
        scan_segment,
        lambda state: concat(
            left(payload, state["cut"]["length"]), state["cut"]["closing"]
        ),
    )


def bad_message_salvage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the events that can be recovered from truncated or otherwise malformed messages."""
    quarantined = filter_rejected(
        classify_records(read_messages(spark, data_dir), ["id"])
    )
    return replace_table(salvage_records(quarantined), output_dir, "t_event_salvaged")
