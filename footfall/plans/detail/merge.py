"""CDC merge: apply the change feed's inserts, updates and deletes to the detail table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from footfall.functions.events import event_date
from footfall.operators.changes import (
    CHANGE_ORDER,
    CHANGE_TYPES,
    is_valid_change,
    is_delete,
    last_changes,
)
from footfall.operators.decode import decode_elements
from footfall.schemas import EVENT_FIELDS, RECORD_FIELDS, event_schema
from footfall.sinks.files import (
    partition_name,
    collect_partition_names,
    replace_table,
    rewrite_partitions,
)
from footfall.sources.tables import read_messages, read_table
from footfall.storage import Folder, materialize, new_folder

CURRENT_TABLE = "t_event_detail_current"


def parse_change_feed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the feed once into valid changes and malformed or unmergeable records (one row per record and ``reason``).

    Well-formed messages of other types, such as heartbeats, are not changes and are excluded from both.
    """
    reason = coalesce("reason", when(col("id").isNull(), "no_id"))
    is_candidate = col("reason").isin("null_value", "bad_json") | col(
        "change_type"
    ).isin(*CHANGE_TYPES)
    elements = (
        decode_elements(records).filter(is_candidate).withColumn("reason", reason)
    )
    is_invalid = col("reason").isNotNull()
    parsed = materialize(
        elements.withColumn("record_value", when(is_invalid, col("record_value"))),
        "feed",
    )
    changes = parsed.filter(is_valid_change()).select(
        *CHANGE_ORDER, "change_type", *EVENT_FIELDS
    )
    return (
        changes,
        parsed.filter(is_invalid).select(*RECORD_FIELDS, "reason").distinct(),
    )


def merge_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's latest change, or its latest stored row if it has none. Deleted ids are dropped.

    Ids with a change or multiple stored rows are found from the id columns alone, and only their
    rows are ranked. Stored rows have no log position, so they sort before every change.
    """
    precedence_cols = [
        "update_time",
        *(name for name in EVENT_FIELDS if name != "update_time"),
    ]
    stored = history.filter(col("id").isNotNull()).select(*precedence_cols)
    duplicate_ids = stored.groupBy("id").count().filter("count > 1").select("id")
    affected_ids = materialize(
        duplicate_ids.union(changes.select("id")).distinct(), "contested-ids"
    )
    versions = stored.join(affected_ids, "id", "left_semi").unionByName(
        changes, allowMissingColumns=True
    )
    latest_versions = last_changes(versions).filter(~is_delete()).select(*EVENT_FIELDS)
    return latest_versions.unionByName(stored.join(affected_ids, "id", "left_anti"))


class CurrentTable:
    """The merged detail table in a job's output directory: one row per id, partitioned by event date."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output = Folder(spark, output_dir)
        for marker in self._output.matching("_rewrites/*/_dates"):
            self._finish(f"_rewrites/{marker.split('/')[-2]}")

    def exists(self) -> bool:
        return self._output.has(f"{CURRENT_TABLE}/_SUCCESS")

    def read(self) -> DataFrame:
        return self._load(CURRENT_TABLE)

    def create(self, rows: DataFrame) -> None:
        rebalanced = rows.select(*EVENT_FIELDS, event_date()).hint(
            "rebalance", "event_date"
        )
        replace_table(rebalanced, self._output.path, CURRENT_TABLE, "event_date")

    def apply(self, changes: DataFrame) -> None:
        """Apply upserts and deletes, rewriting only the affected date partitions.

        The new partition data is staged first, so that the next run can complete an interrupted rewrite.
        """
        latest = materialize(last_changes(changes), "last-changes")
        current = self.read()
        upserts = latest.filter(~is_delete()).select(*EVENT_FIELDS, event_date())
        dates = collect_partition_names(
            current.join(latest, "id", "left_semi").unionByName(upserts), "event_date"
        )
        unchanged = current.filter(partition_name("event_date").isin(*dates)).join(
            latest, "id", "left_anti"
        )
        staging_dir = f"_rewrites/{uuid.uuid4().hex}"
        unchanged.unionByName(upserts).write.parquet(self._output.child(staging_dir))
        self._output.write_text(f"{staging_dir}/_dates", " ".join(dates) + "\n")
        self._finish(staging_dir)
        self._output.remove(staging_dir)

    def _finish(self, staging_dir: str) -> None:
        """Commit a staged rewrite, unless its ``_dates`` marker is incomplete or was cleared by an earlier commit."""
        if (dates := self._output.read_text(f"{staging_dir}/_dates")).endswith("\n"):
            rewrite_partitions(
                self._load(staging_dir),
                self._output.child(CURRENT_TABLE),
                "event_date",
                dates.split(),
            )
            self._output.write_text(f"{staging_dir}/_dates", "")

    def _load(self, name: str) -> DataFrame:
        return self._spark.read.schema(f"{event_schema()}, event_date date").parquet(
            self._output.child(name)
        )


def change_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the detail table with the change feed merged in; quarantine unmergeable records.

    Unmergeable messages go to ``t_change_quarantine``, and stored rows without an id to ``t_event_without_id``.
    The first run in an output directory bootstraps the table from the history; later runs update it incrementally.
    """
    output_dir = output_dir or new_folder(spark, "change-merge")
    changes, unmergeable = parse_change_feed(read_messages(spark, data_dir))
    replace_table(unmergeable, output_dir, "t_change_quarantine")
    table = CurrentTable(spark, output_dir)
    if table.exists():
        table.apply(changes)
    else:
        history = read_table(spark, data_dir, "event_history")
        replace_table(
            history.filter(col("id").isNull()).hint("rebalance"),
            output_dir,
            "t_event_without_id",
        )
        table.create(merge_changes(history, changes))
    return table.read().select(*EVENT_FIELDS)
