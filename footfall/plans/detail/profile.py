"""String column profiling, used to size database columns and find which spare fields are in use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from footfall.functions.aggregates import most_frequent
from footfall.operators.bounded import create_local_dataframe
from footfall.schemas import TEXT_FIELDS
from footfall.sources.tables import read_table


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, empty and distinct counts, maximum length and most frequent value.

    All statistics are derived from one frequency table, so the input is scanned once.
    """
    value, count = col("value"), col("count")
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholders give every column a profile even if the input is empty.
    placeholder_rows = [(name, None, 0) for name in columns]
    placeholders = create_local_dataframe(
        df.sparkSession,
        placeholder_rows,
        "column_name string, value string, count bigint",
    )
    return (
        frequencies.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_rows"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_rows"),
        )
    )


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the event detail table."""
    return profile_columns(read_table(spark, data_dir, "event_history"), TEXT_FIELDS)
