"""Tests for scan pushdown and for parallelism when data is skewed toward one key or file."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, rank, spark_partition_id

from footfall.operators.bounded import create_local_dataframe
from footfall.operators.offsets import value_bytes, assign_batch_steps
from footfall.operators.sessions import with_next_in_session
from footfall.operators.totals import count_events
from footfall.plans.models.recommendations import recommend
from footfall.plans.offsets.partitions import find_gaps
from footfall.plans.sketches.audiences import estimate_audience_overlap
from footfall.plans.totals.dashboard import rank_targets
from footfall.sinks.database import Database
from footfall.sinks.ledger import Ledger
from footfall.sources.logs import FileLog
from footfall.sources.tables import read_messages, read_table
from footfall.storage import checkpoint_dataframe, materialize, shared_folder
from footfall.streaming.history import (
    read_nearby_entries,
    hour_index,
    group_into_ranges,
)
from tests.compare import assert_same_rows, assert_scalable_plan, get_physical_plan
from tests.samples import append_file, at, records


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small shuffle partitions stay separate like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(3)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(unscalable_df)


def test_daily_count_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(count_events(read_table(spark, odd_dir, "event_history")))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert (
        "ReadSchema: struct<event_theme:string,event_id:string,event_time:timestamp_ntz>"
        in plan
    )


def test_events_of_single_device_are_sorted_in_parallel(uncoalesced):
    events = uncoalesced.range(50_000).selectExpr(
        "'hot' AS device_id",
        "timestamp_ntz '2024-03-01 00:00:00' + id * interval 20 seconds AS event_time",
    )
    transitions = with_next_in_session(events, "device_id", []).filter(
        "next is not null"
    )
    assert transitions.count() == 49_999 and largest_task_share(transitions) < 0.25


@pytest.mark.parametrize("pause", ["0.001", "0"], ids=["burst", "stuck clock"])
def test_burst_of_distinct_events_within_one_minute_is_sorted_in_parallel(
    uncoalesced, pause
):
    events = uncoalesced.range(50_000).selectExpr(
        "'hot' AS device_id",
        f"timestamp_ntz '2024-03-01 00:00:00' + id * interval {pause} seconds AS event_time",
        "id",
    )
    transitions = with_next_in_session(events, "device_id", ["id"]).filter(
        "next.id = id + 1"
    )
    assert transitions.count() == 49_999 and largest_task_share(transitions) < 0.25


def test_audience_overlap_pairs_themes_across_blocks_without_collect_list_or_subquery(
    spark,
):
    events = spark.range(12).selectExpr(
        "string(id) AS event_theme", "string(id % 2) AS event_subject"
    )
    pairs = estimate_audience_overlap(events, themes_per_block=3)
    overlaps = {
        (str(a), str(b)): int(a % 2 == b % 2)
        for a in range(12)
        for b in range(12)
        if str(a) < str(b)
    }
    assert_same_rows(
        pairs, [(*themes, 2 - overlap, overlap) for themes, overlap in overlaps.items()]
    )
    assert not re.search("collect_list|[Ss]ubquery", get_physical_plan(pairs))


def test_gap_detection_runs_in_parallel_within_one_log_partition(uncoalesced):
    log = uncoalesced.range(50_000).selectExpr(
        "'t' AS topic",
        "0 AS partition_id",
        "id * 200 AS record_offset",
        "timestamp_ntz '2024-03-01' AS record_time",
    )
    gaps = find_gaps(log)
    assert gaps.count() == 49_999 and largest_task_share(gaps) < 0.25


@pytest.mark.parametrize(
    "record_bytes", [2**10, 2**16], ids=["many records", "large records"]
)
def test_backlog_batching_keeps_tasks_small_with_few_shuffle_partitions(
    spark, record_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    backlog_bytes, step_bytes = 2**28, 2**25
    # Record values are synthetic padding.
    log = session.range(backlog_bytes // record_bytes).selectExpr(
        "'t' AS topic",
        "0 AS partition_id",
        "id AS record_offset",
        f"rpad(id, {record_bytes}, 'x') AS record_value",
    )
    has_wrong_step = col("step") != floor(
        col("record_offset") * record_bytes / step_bytes
    )
    by_task = assign_batch_steps(log, 2 * step_bytes, 10**6).groupBy(
        spark_partition_id()
    )
    _, task_bytes, mismatch_counts = zip(
        *by_task.agg(F.sum(value_bytes()), count_if(has_wrong_step)).collect()
    )
    assert sum(task_bytes) == backlog_bytes and not any(mismatch_counts)
    assert max(task_bytes) < 0.3 * backlog_bytes


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    events = read_table(spark, odd_dir, "event_history")
    for top_n in (rank_targets(events, 10), recommend(events, 10)):
        assert re.search(r"WindowGroupLimit .* 10, Partial", get_physical_plan(top_n))


def test_messages_are_repartitioned_only_when_scan_underutilizes_cores(spark, tmp_path):
    def is_shuffled():
        return "Exchange" in get_physical_plan(read_messages(spark, str(tmp_path)))

    cores = spark.sparkContext.defaultParallelism
    append_file(tmp_path / "event_messages.parquet", records("a"))
    assert is_shuffled() == (cores > 2)
    for offset in range(1, cores):
        append_file(tmp_path / "event_messages.parquet", records("a", offset))
    assert not is_shuffled()


def test_resumed_file_log_pushes_offset_filter_down_to_scan(spark, tmp_path, capsys):
    append_file(tmp_path / "log", records("abcd") + records("x", partition=1))
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    stream = FileLog(str(tmp_path / "log")).stream(session, {("t", 0): 3})
    writer = (
        stream.writeStream.format("memory")
        .queryName("resumed")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    query.explain()
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(record_offset,3\)",
        capsys.readouterr().out,
    )
    assert sorted(row.record_value for row in session.table("resumed").collect()) == [
        "d",
        "x",
    ]


def test_history_scan_skips_entries_outside_batch_time_range(spark, tmp_path):
    def make_event_df(day):
        return create_local_dataframe(
            spark, [(at(days=day),)], "event_time timestamp_ntz"
        )

    history = Ledger(
        spark,
        str(tmp_path),
        "event_time timestamp_ntz",
        index=hour_index("event_time", "event_time"),
    )
    for batch_no in range(3):
        history.write(make_event_df(batch_no), batch_no)
    nearby_entries = read_nearby_entries(
        history, 3, make_event_df(1), timedelta(minutes=10)
    )
    assert_same_rows(nearby_entries, [(at(days=1),)])
    scan = nearby_entries._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_group_into_ranges_covers_all_values_and_splits_at_largest_gaps():
    numbers = [-9, 1, 2, 3, 5, 100]
    assert group_into_ranges(numbers) == [(-9, -9), (1, 3), (5, 5), (100, 100)]
    assert group_into_ranges(numbers, at_most=2) == [(-9, 5), (100, 100)]
    assert group_into_ranges([]) == []


def test_materialize_and_checkpoint_use_configured_shared_directory(spark):
    df = spark.range(3)
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(df, "test").inputFiles())
    assert (
        "ReliableCheckpointRDD" in checkpoint_dataframe(df).rdd.toDebugString().decode()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    with pytest.raises(ValueError, match="spark.footfall.jdbc.url"):
        Database.embedded(cluster_session)
