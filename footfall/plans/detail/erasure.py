"""Apply user erasure requests to the detail table.

Each run writes a new version of the table and leaves the old one unmodified. An interrupted run
therefore loses no data, but erasure is complete only once the table's owner deletes the old directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    every,
    explode,
    lit,
    struct,
    when,
    zip_with,
)

from footfall.functions.events import PLACEHOLDER_DEVICE, is_non_empty, null_if_empty
from footfall.functions.messages import STRING_MARKER, parse_message
from footfall.operators.joins import MAX_BROADCAST_ROWS, join_lookup, prevent_broadcast
from footfall.operators.totals import DETAIL_TABLE
from footfall.sources.tables import read_messages, read_table
from footfall.storage import Folder, materialize, new_folder


def extract_erasure_requests(records: DataFrame) -> DataFrame:
    """Extract the ``event_subject`` of each row in a DELETE message, if it is a non-empty JSON string."""
    payload = col("record_value")
    marked_field = f"{STRING_MARKER}event_subject"

    def get_subject_if_string(row: Column, marked_row: Column) -> Column:
        return when(
            marked_row[marked_field].startswith(STRING_MARKER), row["event_subject"]
        )

    message = explode(
        array(parse_message(payload, "struct<event_subject string>"))
    ).alias("message")
    deletes = records.select(payload, message).filter(col("message.type") == "DELETE")
    marked_rows = parse_message(
        payload, f"struct<`{marked_field}` string>", marked=True
    )["data"]
    users = explode(zip_with("message.data", marked_rows, get_subject_if_string)).alias(
        "event_subject"
    )
    return deletes.select(users).filter(is_non_empty("event_subject"))


def erase_users(
    detail: DataFrame, requests: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Remove the requested users' rows from ``detail``, along with anonymous rows from devices only they used.

    Null, empty, duplicate and unknown requests have no effect. The user and device keys are broadcast
    if there are at most ``max_broadcast_rows``, to avoid shuffling the wide detail rows.
    """
    users = (
        requests.filter(is_non_empty("event_subject"))
        .select("event_subject")
        .distinct()
    )
    users = materialize(users, "erasure-users")
    owners = users.unionByName(
        _find_exclusive_devices(detail, users), allowMissingColumns=True
    )
    owners = materialize(owners.select(_owner_key().alias("owner")), "erasure-owners")
    hinted_owners = (
        broadcast(owners)
        if owners.count() <= max_broadcast_rows
        else prevent_broadcast(owners)
    )
    return detail.join(hinted_owners, _owner_key() == owners["owner"], "left_anti")


def write_erased_detail(
    detail: DataFrame,
    requests: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Write the result of ``erase_users`` as the next numbered version of the detail table, and return its path."""
    output = Folder(detail.sparkSession, output_dir)
    suffixes = (
        path.rpartition("_v")[2] for path in output.matching(f"{DETAIL_TABLE}_v*")
    )
    latest_version = max(
        (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
    )
    path = output.child(f"{DETAIL_TABLE}_v{latest_version + 1}")
    erase_users(detail, requests).write.partitionBy(*partition_by).parquet(path)
    return path


def user_erasure_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the detail table after erasing the users in DELETE messages and their exclusive devices."""
    detail = read_table(spark, data_dir, "event_history")
    requests = extract_erasure_requests(read_messages(spark, data_dir))
    path = write_erased_detail(
        detail, requests, output_dir or new_folder(spark, "erasure")
    )
    return spark.read.schema(detail.schema).parquet(path)


def _find_exclusive_devices(detail: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ``device_id`` of each device that has known users, all of whom are in ``users``."""
    has_device = is_non_empty("device_id") & (col("device_id") != PLACEHOLDER_DEVICE)
    user_devices = (
        detail.filter(has_device & is_non_empty("event_subject"))
        .select("device_id", "event_subject")
        .distinct()
    )
    user_devices = join_lookup(
        user_devices, users.withColumn("asked", lit(True)), ["event_subject"]
    )
    devices = user_devices.groupBy("device_id").agg(
        every(col("asked").isNotNull()).alias("all_asked")
    )
    return devices.filter("all_asked").select("device_id")


def _owner_key() -> Column:
    """Build the erasure join key: the row's user, or its device if the row is anonymous."""
    user = null_if_empty("event_subject")
    return struct(
        user.alias("user"), when(user.isNull(), col("device_id")).alias("device")
    )
