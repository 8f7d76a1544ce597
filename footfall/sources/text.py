"""Readers for warehouse text tables: directories of text files with U+0001-delimited fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split
from pyspark.sql.types import StructType

from footfall.functions.delimited import FIELD_SEPARATOR, split_fields
from footfall.operators.bounded import create_local_dataframe
from footfall.schemas import GROUP_FIELDS, TEAM_KEY
from footfall.storage import Folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in ``path`` into a ``line_text`` column, one row per line."""
    return spark.read.text(path).toDF("line_text")


def read_text_table(
    spark: SparkSession, path: str, schema: str, partition_schema: str
) -> DataFrame:
    """Read a partitioned table of escaped text written by ``sinks.files.replace_text_table``."""
    if not Folder(spark, path).matching("*=*"):
        return create_local_dataframe(spark, [], f"{schema}, {partition_schema}")
    lines_df = spark.read.schema(f"value string, {partition_schema}").text(path)
    fields = [
        get("fields", index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(StructType.fromDDL(schema))
    ]
    return lines_df.withColumn("fields", split_fields(col("value"))).select(
        *fields, *lines_df.columns[1:]
    )


def parse_group_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the seven parsed group fields and ``field_count``.

    Missing fields become null and extra fields are dropped. Empty strings and the warehouse's
    null marker are preserved as literal strings, so they still match in joins.
    """
    fields = split("line_text", FIELD_SEPARATOR, -1)
    group_columns = {
        name: get(fields, index) for index, name in enumerate(GROUP_FIELDS)
    }
    return lines_df.withColumns({**group_columns, "field_count": size(fields)}).drop(
        "line_text"
    )


def parse_team_members(member_lines_df: DataFrame) -> DataFrame:
    """Return the distinct teams for each ``employee_id`` and ``year_month``."""
    return (
        parse_group_lines(member_lines_df)
        .select("employee_id", "year_month", *TEAM_KEY)
        .distinct()
    )
