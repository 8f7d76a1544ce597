"""Additive streaming counts: each batch is aggregated independently and added to a table.

The table is the only state, so no watermark is needed and late events are counted normally.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    explode,
    lit,
    rtrim,
    split,
    window,
)

from footfall.functions.events import event_date, is_non_empty, has_event_time
from footfall.functions.times import period_index, floor_time
from footfall.operators.bounded import content_digest
from footfall.operators.decode import decode_first
from footfall.operators.joins import prevent_broadcast
from footfall.schemas import TEAM_KEY
from footfall.sinks.ledger import sum_by_key
from footfall.sinks.live_tables import KeyedTable, partition_by_date
from footfall.sources.logs import filter_by_topics
from footfall.sources.tables import read_table, stream_messages, stream_table
from footfall.sources.text import parse_team_members
from footfall.streaming.offset_jobs import OFFSET_TRACKER_INTERVAL, OFFSET_TRACKER_TOPIC
from footfall.streaming.runner import (
    Batch,
    StreamJob,
    checkpoint_folder,
    job_folder,
    table_job,
)

TEAM_TABLE = "t_team_event_count"


def sliding_counts_job(
    records: DataFrame,
    output_dir: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamJob:
    """Maintain event counts per theme over sliding event-time windows."""
    keys = ["window_start", "window_end", "event_theme"]

    def count_by_window(events: DataFrame) -> DataFrame:
        counts = events.groupBy(
            window("event_time", length, slide), "event_theme"
        ).count()
        return counts.select("window.start", "window.end", "event_theme", "count").toDF(
            *keys, "events"
        )

    fields = ["event_time", "event_theme"]
    events = decode_first(records, fields).filter(has_event_time()).select(*fields)
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, event_theme string, events bigint"
    return table_job(
        events,
        output_dir,
        "t_theme_window",
        schema,
        sum_by_key(keys),
        count_by_window,
        partition_by_date("window_start"),
    )


def word_count_job(
    records: DataFrame,
    output_dir: str | None = None,
    period: timedelta = OFFSET_TRACKER_INTERVAL,
) -> StreamJob:
    """Maintain word counts over tumbling record-time windows of length ``period``.

    Values are split on each space, so leading and consecutive spaces produce empty tokens. Trailing
    spaces are ignored, but an empty value counts as one empty token.
    """
    value = col("record_value")
    stream = records.filter((value == "") | (rtrim(value) != "")).select(
        floor_time(col("record_time"), period).alias("batch_start"),
        rtrim(value).alias("text"),
    )

    def count_words(texts: DataFrame) -> DataFrame:
        words = texts.select("batch_start", explode(split("text", " ")).alias("word"))
        return words.groupBy("batch_start", "word").agg(count("*").alias("word_count"))

    schema = "batch_start timestamp_ntz, word string, word_count bigint"
    # Daily partitions would be too large to rewrite on every batch, so each partition holds 120 periods.
    partitioning = ("stretch", period_index(col("batch_start"), 120 * period))
    return table_job(
        stream,
        output_dir,
        "t_word_count",
        schema,
        sum_by_key(["batch_start", "word"]),
        count_words,
        partitioning,
    )


class _TeamCounts(KeyedTable):
    """Stores counts per employee and exposes a per-team view, so totals reflect membership changes."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        load_member_lines: Callable[[], DataFrame],
    ):
        schema = "event_date date, employee_id string, events bigint"
        merge_fn = sum_by_key(["event_date", "employee_id"])
        super().__init__(
            spark,
            output_dir,
            TEAM_TABLE,
            schema,
            merge_fn,
            partition_by_date(),
            view=self._per_team,
        )
        self._member_lines = load_member_lines
        self._published_members = None

    def publish(self, full_refresh: bool = False) -> None:
        members_digest = content_digest(self._member_lines())
        super().publish(full_refresh or members_digest != self._published_members)
        self._published_members = members_digest

    def _per_team(self, employee_counts: DataFrame) -> DataFrame:
        return (
            employee_counts.withColumn(
                "year_month", date_format("event_date", "yyyyMM")
            )
            .join(
                prevent_broadcast(parse_team_members(self._member_lines())),
                ["employee_id", "year_month"],
                "left",
            )
            .groupBy("event_date", *TEAM_KEY)
            .agg(F.sum("events").alias("events"))
        )


def team_counts_job(
    events: DataFrame,
    load_member_lines: Callable[[], DataFrame],
    output_dir: str | None = None,
) -> StreamJob:
    """Maintain daily consultation counts per team, based on the advising employee's teams that month.

    Events for an employee with no team that month are counted under a null team. ``load_member_lines``
    is called for every batch, so late-arriving memberships are applied retroactively.
    """
    output_dir = job_folder(events, output_dir, "team-counts")
    table = _TeamCounts(events.sparkSession, output_dir, load_member_lines)

    def write_batch(batch: Batch) -> None:
        table.write(table.fold(batch.rows), batch.number)

    consultations = events.filter(has_event_time() & is_non_empty("extend1"))
    stream = consultations.select(
        event_date(), col("extend1").alias("employee_id"), lit(1).alias("events")
    )
    return StreamJob(
        stream,
        write_batch,
        {TEAM_TABLE: table},
        checkpoint_folder(output_dir, TEAM_TABLE),
    )


def stream_sliding_theme_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events per theme in one-hour windows sliding every 15 minutes, for a live dashboard."""
    return (
        sliding_counts_job(stream_messages(spark, data_dir), output_dir)
        .catch_up()
        .result()
    )


def batch_word_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = OFFSET_TRACKER_TOPIC,
) -> DataFrame:
    """Count words in a plain-text topic over five-second record-time windows."""
    records = filter_by_topics(stream_table(spark, data_dir, "text_messages"), [topic])
    return word_count_job(records, output_dir).catch_up().result()


def stream_team_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count streamed consultation events per day, attributed to the advising employee's teams that month."""
    events = stream_table(spark, data_dir, "event_history")
    job = team_counts_job(
        events, lambda: read_table(spark, data_dir, "group_detail_lines"), output_dir
    )
    return job.catch_up().result()
