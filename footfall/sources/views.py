"""Temporary SQL views over the tables in a data directory, for ad-hoc queries."""

from pyspark.sql import SparkSession

from footfall.operators.decode import decode_first
from footfall.schemas import EVENT_FIELDS, GROUP_FIELDS, TABLE_SCHEMAS
from footfall.sources.tables import read_table
from footfall.sources.text import parse_group_lines
from footfall.storage import Folder


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in ``data_dir`` as a temporary view of the same name, and return all view names.

    The raw tables also get parsed views: ``event`` for the change messages, and ``group_status``
    and ``group_detail`` for the text lines.
    """
    folder = Folder(spark, data_dir)
    views = {
        name: read_table(spark, data_dir, name)
        for name in TABLE_SCHEMAS
        if folder.has(f"{name}.parquet")
    }
    if "event_messages" in views:
        views["event"] = decode_first(views["event_messages"]).select(*EVENT_FIELDS)
    for name in ("group_status", "group_detail"):
        if f"{name}_lines" in views:
            views[name] = parse_group_lines(views[f"{name}_lines"]).select(
                *GROUP_FIELDS
            )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
