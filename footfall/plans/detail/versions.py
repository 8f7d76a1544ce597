"""Change feed analysis: row version history, sequence anomalies and event count reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from footfall.functions.times import period_index
from footfall.operators.changes import (
    CHANGE_ORDER,
    CHANGE_TYPES,
    decode_changes,
    is_valid_change,
    is_delete,
    last_changes,
)
from footfall.operators.decode import filter_accepted, decode_elements
from footfall.operators.ordered import with_next
from footfall.operators.totals import COUNT_KEY, EVENT_COUNTS, count_events
from footfall.schemas import EVENT_FIELDS
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_messages, read_table
from footfall.storage import materialize


def build_row_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: each insert or update is valid from its record time until the id's next change, if any.

    If an id has several changes with the same timestamp, only the last is kept. Validity intervals are
    computed from ids and timestamps alone, so the wide rows are shuffled once and bypass window functions.
    """
    key = ["id", "record_time"]
    timestamps = materialize(
        decode_changes(records, ["id"]).select(*key).distinct(), "change-times"
    )
    intervals = with_next(
        timestamps,
        ["id"],
        ["record_time"],
        period_index(col("record_time"), timedelta(minutes=30)),
    )
    return (
        last_changes(decode_changes(records), key)
        .filter(~is_delete())
        .join(intervals.filter(col("next").isNotNull()), key, "left")
        .withColumns(
            {"valid_from": col("record_time"), "valid_until": col("next.record_time")}
        )
        .select("valid_from", "valid_until", "change_type", *EVENT_FIELDS)
    )


def audit_sequence(history: DataFrame, records: DataFrame) -> DataFrame:
    """Count ids by the date of their first change, along with how many have an inconsistent change sequence.

    ``replayed_ids`` were created, in ``history`` or by inserts, more often than their deletes account for.
    ``orphan_ids`` are not in ``history`` and start with an update or delete, which suggests a lost insert.
    ``revived_ids`` were updated after their last delete without being reinserted.
    """
    stored_ids = history.select("id", lit(True).alias("is_stored")).dropna()
    change = struct(*CHANGE_ORDER, "change_type")
    inserts, updates, deletes = (
        when(col("change_type") == name, change) for name in CHANGE_TYPES
    )
    earliest = F.min(coalesce(inserts, updates, deletes))
    is_stored = count("is_stored") > 0
    checks = {
        "replayed_ids": is_stored.cast("int") + count(inserts) > count(deletes) + 1,
        "orphan_ids": ~is_stored & (earliest["change_type"] != "INSERT"),
        "revived_ids": (F.max(updates) > F.max(deletes))
        & (F.max(coalesce(inserts, deletes)) == F.max(deletes)),
    }
    return (
        decode_changes(records, ["id"])
        .unionByName(stored_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            earliest["record_time"].cast("date").alias("record_date"),
            *(c.alias(name) for name, c in checks.items())
        )
        .filter(col("record_date").isNotNull())
        .groupBy("record_date")
        .agg(count("*").alias("ids"), *(count_if(name).alias(name) for name in checks))
    )


def compute_net_counts(records: DataFrame) -> DataFrame:
    """Reconcile the event job's ``counted`` total with the feed's net ``live_rows`` per day, theme and event type.

    The job counts the first row of every message, so it treats updates and deletes as new events
    and misses any additional rows in a message. ``overcount`` is ``counted`` minus ``live_rows``.
    """
    fields = ["id", *EVENT_COUNTS.fields]
    elements = filter_accepted(decode_elements(records, fields)).select(
        *CHANGE_ORDER, "change_type", *fields
    )
    elements = materialize(elements, "elements")
    job_counts = count_events(
        elements.filter(col("element_no") == 0)
    ).withColumnRenamed("count", "counted")
    live_counts = count_events(
        last_changes(elements.filter(is_valid_change())).filter(~is_delete())
    )
    return (
        job_counts.unionByName(
            live_counts.withColumnRenamed("count", "live_rows"),
            allowMissingColumns=True,
        )
        .groupBy(*COUNT_KEY)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("counted", "live_rows")
            )
        )
        .withColumn("overcount", col("counted") - col("live_rows"))
    )


def event_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every row version in the change feed to support point-in-time queries."""
    return replace_table(
        build_row_versions(read_messages(spark, data_dir)),
        output_dir,
        "t_event_version",
    )


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids per day whose changes indicate a replay, a lost insert or an update after a delete."""
    return audit_sequence(
        read_table(spark, data_dir, "event_history"), read_messages(spark, data_dir)
    )


def net_event_count_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily streaming counts with net counts that account for updates, deletes and multi-row messages."""
    return compute_net_counts(read_messages(spark, data_dir))
