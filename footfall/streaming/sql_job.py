"""Run user-defined SQL statements on each micro-batch of events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.operators.decode import decode_first
from footfall.schemas import EVENT_FIELDS, event_schema
from footfall.sinks.ledger import Ledger, sum_by_key
from footfall.sinks.live_tables import AppendOnlyTable, KeyedTable, partition_by_date
from footfall.sources.tables import stream_messages
from footfall.streaming.runner import (
    Batch,
    StreamJob,
    cached,
    checkpoint_folder,
    job_folder,
    write_concurrently,
)

HOURLY_TRAFFIC_SQL = """
    SELECT event_time - make_dt_interval(0, 0, minute(event_time), extract(SECOND FROM event_time)) AS event_hour,
        biz_sys, terminal, count(*) AS events, count_if(coalesce(event_subject, '') = '') AS anonymous_events
    FROM event
    GROUP BY ALL
"""


@dataclass(frozen=True)
class Statement:
    """A query over the ``event`` view. Results are appended to ``table``, or summed into it by ``keys`` if given."""

    table: str
    sql: str
    keys: Sequence[str] = ()


def sql_job(
    records: DataFrame, statements: Sequence[Statement], output_dir: str | None = None
) -> StreamJob:
    """Build a job that decodes each batch once into the ``event`` view, runs ``statements`` and writes the results.

    Invalid records are skipped. Each table is partitioned by the date of its first date or timestamp column, if any;
    for keyed tables only key columns are considered. A statement that does not compile fails before the job starts.
    """
    if not statements or len({statement.table for statement in statements}) < len(
        statements
    ):
        raise ValueError("give at least one statement, and each a table of its own")
    output_dir = job_folder(records, output_dir, "sql-job")
    tables = {
        statement.table: _table(records.sparkSession, output_dir, statement)
        for statement in statements
    }

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as events:
            # Each streaming query has its own SparkSession, so this temp view is not visible to other queries.
            events.createOrReplaceTempView("event")
            write_concurrently(
                batch,
                {
                    tables[stmt.table]: events.sparkSession.sql(stmt.sql)
                    for stmt in statements
                },
            )

    stream = decode_first(records).select(*EVENT_FIELDS)
    return StreamJob(
        stream, write_batch, tables, checkpoint_folder(output_dir, "sql-job")
    )


def _table(spark: SparkSession, output_dir: str, statement: Statement) -> Ledger:
    empty_events_sql = (
        f"SELECT inline(CAST(array() AS array<struct<{event_schema()}>>))"
    )
    result_df = spark.sql(
        f"WITH event AS ({empty_events_sql}) SELECT * FROM ({statement.sql.strip().rstrip(';')}\n)"
    )
    time_columns = [
        name
        for name, dtype in result_df.select(*statement.keys or "*").dtypes
        if dtype.startswith(("date", "timestamp"))
    ]
    partitioning = (
        partition_by_date(time_columns[0], "partition_date") if time_columns else None
    )
    if statement.keys:
        reducer = sum_by_key(statement.keys)
        schema = (
            reducer(result_df).select(*result_df.columns).schema.toNullable().toDDL()
        )
        return KeyedTable(
            spark,
            output_dir,
            statement.table,
            schema,
            reducer,
            partitioning or ("bucket", lit(0)),
        )
    return AppendOnlyTable(
        spark,
        output_dir,
        statement.table,
        result_df.schema.toNullable().toDDL(),
        partitioning,
    )


def stream_sql_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total and anonymous events per hour, system and terminal by running SQL on each micro-batch."""
    hourly_traffic = Statement(
        "t_hourly_traffic", HOURLY_TRAFFIC_SQL, ("event_hour", "biz_sys", "terminal")
    )
    return (
        sql_job(stream_messages(spark, data_dir), [hourly_traffic], output_dir)
        .catch_up()
        .result()
    )
