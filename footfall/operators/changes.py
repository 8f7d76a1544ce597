"""Read messages as a change data capture (CDC) feed of inserts, updates and deletes keyed by ``id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from footfall.operators.decode import decode_elements
from footfall.schemas import EVENT_FIELDS, RECORD_KEY

CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")

# Sort key for applying changes. It is unique per change, so there are no ties.
CHANGE_ORDER = ("record_time", *RECORD_KEY, "element_no")
CHANGE_SCHEMA = (
    "record_time timestamp_ntz, topic string, partition_id bigint, record_offset bigint, "
    "element_no int, change_type string"
)


def is_valid_change() -> Column:
    """Check that a decoded element has a supported change type and a non-null ``id``."""
    return col("change_type").isin(*CHANGE_TYPES) & col("id").isNotNull()


def is_delete() -> Column:
    return col("change_type").eqNullSafe("DELETE")


def decode_changes(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return one row per valid change, with the ``CHANGE_SCHEMA`` columns and ``fields``, which must include ``id``."""
    return (
        decode_elements(records, fields)
        .filter(is_valid_change())
        .select(*CHANGE_ORDER, "change_type", *fields)
    )


def last_changes(changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest change per key, including deletes. The remaining columns break ties, left to right."""
    sort_columns = [
        name
        for name in dict.fromkeys([*CHANGE_ORDER, *changes.columns])
        if name not in keys
    ]
    return (
        changes.groupBy(*keys)
        .agg(F.max(struct(*sort_columns)).alias("last"))
        .select(*keys, "last.*")
    )
