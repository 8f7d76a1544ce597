"""The ``t_offset`` table, which stores the next offset to read per consumer group and topic partition."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, lit, struct
from pyspark.sql.types import StructType

from footfall.operators.bounded import create_local_dataframe
from footfall.schemas import POSITION_KEY, POSITION_SCHEMA
from footfall.sinks.database import Database
from footfall.sinks.ledger import Ledger
from footfall.sinks.upserts import Change
from footfall.sources.logs import Positions, collect_positions

OFFSET_TABLE = "t_offset"

# ``last_commit_id`` identifies the reported offset commit that set the position, if any.
STORE_SCHEMA = f"{POSITION_SCHEMA}, last_commit_id bigint"

_DATABASE_COLUMN_MAPPING = {"partition": "partition_id", "offset": "next_offset"}


class OffsetStore(ABC):
    """Consumer positions keyed by topic, partition and group. The last write wins, even if it rewinds an offset."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows, with the columns of ``STORE_SCHEMA``."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Atomically upsert ``df``, which must have one row per key."""

    def load(self, group_id: str, topics: Sequence[str] = ()) -> Positions:
        """Return the group's positions for ``topics`` (default: all). A null offset means the beginning."""
        group_df = self.read().filter(_exact_match_filter("groupid", [group_id]))
        group_df = (
            group_df.filter(_exact_match_filter("topic", topics))
            if topics
            else group_df
        )
        return collect_positions(group_df, coalesce("next_offset", lit(0)))

    def save(self, group_id: str, positions: Positions) -> None:
        rows = [
            (*topic_partition, group_id, offset, None)
            for topic_partition, offset in positions.items()
        ]
        self.replace(create_local_dataframe(self.spark, rows, STORE_SCHEMA).coalesce(1))


class FolderOffsetStore(OffsetStore):
    """An offset store backed by a Parquet table in ``folder``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._ledger = Ledger(
            spark,
            f"{folder}/{OFFSET_TABLE}",
            f"{STORE_SCHEMA}, write_no bigint",
            _get_latest_positions,
        )

    def seed(self, positions_df: DataFrame) -> "FolderOffsetStore":
        """Initialize the store from ``positions_df``, unless it has already been written to."""
        self._ledger.seed(
            positions_df.withColumns({"last_commit_id": lit(None), "write_no": lit(-1)})
        )
        return self

    def read(self) -> DataFrame:
        return self._ledger.read().drop("write_no")

    def replace(self, df: DataFrame) -> None:
        write_no = self._ledger.next_batch_no()
        if not self._ledger.write(df.withColumn("write_no", lit(write_no)), write_no):
            raise RuntimeError("another job is writing to this offset store")


class DatabaseOffsetStore(OffsetStore):
    """An offset store backed by a database table that multiple consumer groups can share.

    The table uses the conventional Kafka consumer columns (``topic``, ``partition``, ``groupid``
    and ``offset``), so an existing table can be reused. Commit IDs are not stored.
    """

    def __init__(self, database: Database):
        self.spark = database.spark
        self._database = database
        if not database.has_table(OFFSET_TABLE):
            self.replace(create_local_dataframe(self.spark, [], STORE_SCHEMA))

    def read(self) -> DataFrame:
        df = self._database.read(OFFSET_TABLE).withColumnsRenamed(
            _DATABASE_COLUMN_MAPPING
        )
        return df.to(StructType.fromDDL(STORE_SCHEMA))

    def replace(self, df: DataFrame) -> None:
        df = df.drop("last_commit_id").withColumnsRenamed(
            {name: db_name for db_name, name in _DATABASE_COLUMN_MAPPING.items()}
        )
        key_types = {"topic": "VARCHAR(255)", "groupid": "VARCHAR(255)"}
        self._database.deliver(
            [
                Change(
                    OFFSET_TABLE,
                    df,
                    ("topic", "partition", "groupid"),
                    column_types=key_types,
                )
            ]
        )


def _exact_match_filter(column_name: str, values: Sequence[str]) -> Column:
    """Build a predicate that matches any of ``values`` exactly.

    The first condition is pushed down to the database, which may ignore case and trailing spaces.
    Spark evaluates the second to enforce an exact match.
    """
    return col(column_name).isin(*values) & array_contains(
        lit(list(values)), col(column_name)
    )


def _get_latest_positions(entries: DataFrame) -> DataFrame:
    latest_write = F.max(struct("write_no", "next_offset", "last_commit_id")).alias(
        "last"
    )
    return (
        entries.groupBy(*POSITION_KEY).agg(latest_write).select(*POSITION_KEY, "last.*")
    )
