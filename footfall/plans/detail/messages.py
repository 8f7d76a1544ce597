"""Decoding and data quality checks for change data capture (CDC) messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    col,
    count,
    count_if,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    octet_length,
    sha2,
    substr,
    transform,
    unhex,
    when,
)

from footfall.functions.messages import STRING_MARKER, parse_message, unmark
from footfall.functions.times import MICROS_PER_SECOND, micros_between, parse_time
from footfall.operators.decode import (
    filter_accepted,
    classify_records,
    decode_elements,
    filter_rejected,
)
from footfall.schemas import EVENT_FIELDS, RECORD_KEY, TIME_FIELDS
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_messages, read_table


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count message rows that violate the event schema per day, field and ``issue``, with the first-seen time.

    The issue is one of ``unknown``, ``missing``, ``not_text`` (neither string nor null) or ``bad_time``.
    """
    expected = lit(list(EVENT_FIELDS))
    present = transform("present", unmark)
    fields_by_issue = {
        "unknown": array_except(present, expected),
        "missing": array_except(expected, present),
        "not_text": array_intersect(expected, transform("not_text", unmark)),
        "bad_time": array_compact("bad_time"),
    }
    issues = map_from_arrays(
        lit(list(fields_by_issue)), array(*fields_by_issue.values())
    )
    return (
        _count_row_shapes(records)
        .select("*", explode(issues).alias("issue", "fields"))
        .withColumn("field_name", explode("fields"))
        .groupBy("record_date", "field_name", "issue")
        .agg(
            F.sum("elements").alias("elements"), F.min("first_seen").alias("first_seen")
        )
    )


def _count_row_shapes(records: DataFrame) -> DataFrame:
    """Count message rows per day and shape, given by the ``present``, ``not_text`` and ``bad_time`` field lists.

    Producers send few distinct shapes, so pre-aggregating leaves few rows to compare with the schema.
    """
    row = col("row")

    def name_if_invalid_time(name: str) -> Column:
        value = row[STRING_MARKER + name]
        return when(
            value.startswith(STRING_MARKER)
            & parse_time(substr(value, lit(2))).isNull(),
            name,
        )

    rows = parse_message(col("record_value"), "map<string, string>", marked=True)[
        "data"
    ]
    return (
        records.select("record_time", explode(rows).alias("row"))
        .filter(row.isNotNull())
        .groupBy(
            col("record_time").cast("date").alias("record_date"),
            map_keys(row).alias("present"),
            map_keys(
                map_filter(row, lambda _, value: ~value.startswith(STRING_MARKER))
            ).alias("not_text"),
            array(*map(name_if_invalid_time, TIME_FIELDS)).alias("bad_time"),
        )
        .agg(count("*").alias("elements"), F.min("record_time").alias("first_seen"))
    )


def count_resent_messages(records: DataFrame) -> DataFrame:
    """Count distinct messages and their duplicates per topic and date first sent.

    Messages are grouped by hash to avoid shuffling their payloads.
    """
    payload = col("record_value")
    duplicate_count = col("copies") - 1
    max_resend_seconds = (
        F.max(micros_between(col("first_time"), col("last_time"))) / MICROS_PER_SECOND
    )
    return (
        records.filter(payload != "")
        .groupBy(
            "topic", unhex(sha2(payload, 256)), octet_length(payload).alias("bytes")
        )
        .agg(
            count("*").alias("copies"),
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
        )
        .groupBy("topic", col("first_time").cast("date").alias("record_date"))
        .agg(
            count("*").alias("messages"),
            count_if(duplicate_count > 0).alias("resent_messages"),
            F.sum(duplicate_count).alias("extra_records"),
            F.sum(duplicate_count * col("bytes")).alias("extra_bytes"),
            max_resend_seconds.alias("longest_resend_seconds"),
        )
    )


def decode_all_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every row of each CDC message, not just the first, with its record key and index in the message."""
    elements = filter_accepted(decode_elements(read_messages(spark, data_dir)))
    return elements.select(*RECORD_KEY, "element_no", "change_type", *EVENT_FIELDS)


def bad_message_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that yield no event, unmodified and with the rejection reason, for repair and replay."""
    classified = classify_records(read_messages(spark, data_dir), ["id"])
    return replace_table(filter_rejected(classified), output_dir, "t_bad_message")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift in message rows, which decoding would turn into nulls."""
    return detect_schema_drift(read_messages(spark, data_dir))


def resent_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often producers resend identical messages and with what delay, to size a deduplication window."""
    return count_resent_messages(read_table(spark, data_dir, "event_messages"))
