"""Correct consumers' daily totals for skipped and reprocessed offset ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, stack

from footfall.functions.events import event_date, has_event_time
from footfall.operators.decode import decode_first
from footfall.operators.joins import prevent_broadcast
from footfall.operators.offsets import offset_block
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.plans.offsets.commits import CONSUMER_KEY
from footfall.schemas import EVENT_FIELDS, PARTITION_KEY, RECORD_KEY
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_table
from footfall.storage import materialize, new_folder


def find_miscounted_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return ``groupid``, the record key and ``countings`` for records a group skipped or counted more than once.

    Only records within the span of the group's commits can be lost. To avoid a range join, the range
    boundaries are interleaved with the record offsets, and a running sum counts the open ranges.
    """
    start = col("from_offset")
    until = col("until_offset")
    offset = col("record_offset")
    spans = commits.groupBy(*CONSUMER_KEY).agg(
        F.min(start).alias("from_offset"), F.max(until).alias("until_offset")
    )
    in_span = (
        records.select(*RECORD_KEY)
        .join(spans, list(PARTITION_KEY))
        .filter((start <= offset) & (offset < until))
    )
    boundaries = commits.filter(start < until).select(
        *CONSUMER_KEY,
        stack(lit(2), start, lit(1), until, lit(-1)).alias("record_offset", "step")
    )
    offset_deltas = boundaries.groupBy(*CONSUMER_KEY, offset).agg(
        F.sum("step").alias("step")
    )
    sweep_points = offset_deltas.unionByName(
        in_span.select(*CONSUMER_KEY, offset), allowMissingColumns=True
    )
    counted = with_running_aggregates(
        sweep_points.withColumn("is_record", col("step").isNull()),
        CONSUMER_KEY,
        ["record_offset", "is_record"],
        offset_block(),
        countings=RunningAggregate(F.sum, coalesce("step", lit(0))),
    )
    return counted.filter(col("is_record") & (col("countings") != 1)).select(
        "groupid", *RECORD_KEY, "countings"
    )


def compute_count_corrections(miscounted_events: DataFrame) -> DataFrame:
    """Compute ``lost_events``, ``surplus_counts`` and the ``correction`` to add per group, day, theme and event ID."""
    times_counted = col("countings")
    return (
        miscounted_events.filter(has_event_time())
        .groupBy("groupid", event_date(), "event_theme", "event_id")
        .agg(
            count_if(times_counted == 0).alias("lost_events"),
            F.sum(greatest(times_counted - 1, lit(0))).alias("surplus_counts"),
            F.sum(1 - times_counted).alias("correction"),
        )
    )


def lost_batch_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover the events that consumers skipped, and return the corrections for their daily totals.

    Overwrites the tables ``t_lost_event`` and ``t_count_correction``. Only miscounted records are parsed.
    """
    output_dir = output_dir or new_folder(spark, "repair")
    records = read_table(spark, data_dir, "event_messages")
    miscounted = find_miscounted_records(
        records, read_table(spark, data_dir, "offset_commits")
    )
    events = decode_first(records.join(prevent_broadcast(miscounted), list(RECORD_KEY)))
    events = materialize(
        events.select("groupid", "countings", *EVENT_FIELDS), "miscounted"
    )
    replace_table(
        events.filter("countings = 0").drop("countings"), output_dir, "t_lost_event"
    )
    return replace_table(
        compute_count_corrections(events), output_dir, "t_count_correction"
    )
