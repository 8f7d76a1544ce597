"""Identity resolution: link accounts and devices that are transitively connected by shared use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from footfall.functions.events import PLACEHOLDER_DEVICE, null_if_empty
from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe, materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Return each user and device with its identity id (the minimum user id) and the identity's size.

    Each device is represented by its minimum user id, so the connected components graph links only users
    who share a device. The placeholder device id is ignored; a device without users has a null identity.
    """
    user, device = col("user"), col("device")
    valid_device = when(
        col("device_id") != PLACEHOLDER_DEVICE, null_if_empty("device_id")
    )
    user_devices = events.select(
        null_if_empty("event_subject").alias("user"), valid_device.alias("device")
    )
    user_devices = materialize(user_devices.distinct(), "device-uses")
    devices = (
        user_devices.filter(device.isNotNull())
        .groupBy("device")
        .agg(F.min(user).alias("owner"))
    )
    edges = join_lookup(user_devices.dropna(), devices, ["device"]).select(
        "user", "owner"
    )
    components = connected_components(edges).toDF("user", "component")

    user_members = (
        user_devices.filter(user.isNotNull())
        .select(lit("user"), user.alias("member"), user)
        .distinct()
    )
    members = user_members.union(devices.select(lit("device"), device, "owner")).toDF(
        "kind", "member_id", "user"
    )
    members = join_lookup(members, components, ["user"])
    members = checkpoint_dataframe(
        members.withColumn("component", coalesce("component", user))
    )
    identities = (
        members.filter(user.isNotNull())
        .groupBy("component")
        .agg(
            F.min(user).alias("identity_id"),
            count_if(col("kind") == "user").alias("users"),
            count_if(col("kind") == "device").alias("devices"),
        )
    )
    stitched = join_lookup(members, identities, ["component"]).fillna(
        {"users": 0, "devices": 1}
    )
    return stitched.select("kind", "member_id", "identity_id", "users", "devices")


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts and devices into identities so that each person or household is counted once."""
    return stitch_identities(read_table(spark, data_dir, "event_history"))
