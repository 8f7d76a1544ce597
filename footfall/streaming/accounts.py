"""Streaming jobs that count an account's events in a time range around each of its anchor events.

Spark's stream-stream join would emit every pair, and requires a watermark that drops late events.
These jobs store events in a history table instead. Each batch recomputes and writes only the results
whose range contains one of its events. New events can only increase a count or make a first event time
earlier, so entries for the same result are merged by taking the maximum count and minimum time.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from footfall.functions.events import (
    ACCOUNT_FIELDS,
    is_non_empty,
    has_event_time,
    is_failed_login,
    is_login,
    is_sign_up,
)
from footfall.functions.times import MICROSECOND, period_index
from footfall.operators.decode import decode_first
from footfall.operators.joins import join_lookup
from footfall.operators.ranges import summarize_ranges
from footfall.sinks.ledger import Ledger, sum_by_key
from footfall.sinks.live_tables import KeyedTable, partition_by_date, ledger_folder
from footfall.sources.tables import stream_messages
from footfall.streaming.history import read_nearby_entries, hour_index
from footfall.streaming.runner import Batch, StreamJob, checkpoint_folder, job_folder

ALERT_FAILURE_THRESHOLD = 5
ALERT_WINDOW = timedelta(minutes=10)

HISTORY_KEY = ("event_subject", "event_time")
HISTORY_SCHEMA = (
    "event_subject string, event_time timestamp_ntz, anchors bigint, events bigint"
)


@dataclass(frozen=True)
class RangeCount:
    """A table definition with one row per anchor event that has ``at_least`` counted events in its range.

    The range is ``[anchor - before, anchor + after]``, inclusive. The table contains ``event_subject``,
    the anchor time, the event count and the time of the first counted event.
    """

    name: str
    time_column: str
    count_column: str
    first_column: str
    is_anchor: Column
    is_counted: Column
    before: timedelta = timedelta(0)
    after: timedelta = timedelta(0)
    at_least: int = 0

    def job(self, records: DataFrame, output_dir: str | None) -> StreamJob:
        spark = records.sparkSession
        output_dir = job_folder(records, output_dir, self.name)
        schema = (
            f"event_subject string, {self.time_column} timestamp_ntz, "
            f"{self.count_column} bigint, {self.first_column} timestamp_ntz"
        )
        results = KeyedTable(
            spark,
            output_dir,
            self.name,
            schema,
            self._extremes,
            partition_by_date(self.time_column),
        )
        path = ledger_folder(output_dir, f"{self.name}_history")
        index = hour_index("event_time", "event_time")
        history = Ledger(spark, path, HISTORY_SCHEMA, sum_by_key(HISTORY_KEY), index)

        def write_batch(batch: Batch) -> None:
            history.write(history.fold(batch.rows), batch.number)
            new_df = history.batch(batch.number)
            nearby_df = self._nearby(
                read_nearby_entries(history, batch.number, new_df, self._reach), new_df
            )
            results.write(self._changed_results(nearby_df, new_df), batch.number)

        stream_df = (
            decode_first(records, [*HISTORY_KEY, *ACCOUNT_FIELDS])
            .filter(
                has_event_time()
                & is_non_empty("event_subject")
                & (self.is_anchor | self.is_counted)
            )
            .select(
                *HISTORY_KEY,
                self.is_anchor.cast("bigint"),
                self.is_counted.cast("bigint"),
            )
            .toDF(*HISTORY_KEY, "anchors", "events")
        )
        tables = {self.name: results, f"{self.name}_history": history}
        return StreamJob(
            stream_df, write_batch, tables, checkpoint_folder(output_dir, self.name)
        )

    @property
    def _reach(self) -> timedelta:
        return self.before + self.after + MICROSECOND

    def _nearby(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return each account's stored events in range-sized time buckets that contain or adjoin its new events."""
        period = period_index(col("event_time"), self._reach)
        keys_df = new_df.select(
            "event_subject", explode(sequence(period - 1, period + 1)).alias("period")
        )
        stored_df = stored_df.withColumn("period", period)
        return join_lookup(
            stored_df, keys_df.distinct(), keys_df.columns, "left_semi"
        ).drop("period")

    def _changed_results(self, nearby_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Compute results for new anchors and for existing anchors with a new event in range."""
        tagged_df = new_df.withColumns(
            {"new_anchors": col("anchors"), "new_events": col("events")}
        )
        history_df = sum_by_key(HISTORY_KEY)(
            tagged_df.unionByName(nearby_df, allowMissingColumns=True)
        )
        is_new = (col("new_anchors") == col("anchors")).alias("is_new")
        anchors_df = history_df.filter(col("anchors") > 0).select(*HISTORY_KEY, is_new)
        weight_columns = ("events", "new_events")
        events_df = history_df.filter(col("events") > 0).select(
            *HISTORY_KEY, *weight_columns
        )
        return (
            summarize_ranges(
                anchors_df,
                events_df,
                ["event_subject"],
                self.before,
                self.after,
                weight_columns,
            )
            .filter(
                (col("is_new") | (col("new_events") > 0))
                & (col("events") >= self.at_least)
            )
            .select(*HISTORY_KEY, "events", "first.event_time")
            .toDF(
                "event_subject", self.time_column, self.count_column, self.first_column
            )
        )

    def _extremes(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("event_subject", self.time_column).agg(
            F.max(self.count_column).alias(self.count_column),
            F.min(self.first_column).alias(self.first_column),
        )


def alerts_job(
    records: DataFrame,
    output_dir: str | None = None,
    failures: int = ALERT_FAILURE_THRESHOLD,
    within: timedelta = ALERT_WINDOW,
) -> StreamJob:
    """Build a job that alerts on each failed login when the account has at least ``failures`` in under ``within``."""
    alerts = RangeCount(
        name="t_login_alert",
        time_column="alert_time",
        count_column="failures",
        first_column="first_failure_time",
        is_anchor=is_failed_login(),
        is_counted=is_failed_login(),
        before=within - MICROSECOND,
        at_least=failures,
    )
    return alerts.job(records, output_dir)


def matches_job(
    records: DataFrame,
    output_dir: str | None = None,
    within: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Build a job that counts an account's logins up to ``within`` after each sign-up, in any arrival order."""
    matches = RangeCount(
        name="t_signup_login",
        time_column="signup_time",
        count_column="logins",
        first_column="first_login_time",
        is_anchor=is_sign_up(),
        is_counted=is_login(),
        after=within,
    )
    return matches.job(records, output_dir)


def stream_failed_login_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    failures: int = ALERT_FAILURE_THRESHOLD,
    within: timedelta = ALERT_WINDOW,
) -> DataFrame:
    """Return an alert for each time an account meets the failed login threshold (default: five in ten minutes)."""
    return (
        alerts_job(stream_messages(spark, data_dir), output_dir, failures, within)
        .catch_up()
        .result()
    )


def stream_signup_login_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each streamed sign-up with the account's login count and first login time in the next 24 hours."""
    return matches_job(stream_messages(spark, data_dir), output_dir).catch_up().result()
