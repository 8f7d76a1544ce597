"""File sinks for batch jobs. Each table is written to a fixed subdirectory of the job's output directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
)

from footfall.functions.delimited import join_fields
from footfall.storage import new_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_TEXT_FILES = 100_000
BYTE_ORDER_MARK = "\ufeff"


def replace_table(
    df: DataFrame, output_dir: str | None, table_name: str, *partition_by: str
) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and return the written table.

    If ``output_dir`` is not set, write to a new directory under the cluster's shared directory.
    """
    return _write(
        df,
        f"{output_dir or new_folder(df.sparkSession, table_name)}/{table_name}",
        partition_by,
        "static",
    )


def replace_partitions(
    df: DataFrame, output_dir: str, table_name: str, *partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    return _write(df, f"{output_dir}/{table_name}", partition_by, "dynamic")


def partition_name(partition_col: str) -> Column:
    """Format a date or numeric partition value as it appears in the partition directory name."""
    return coalesce(col(partition_col).cast("string"), lit(NULL_PARTITION))


def collect_partition_names(df: DataFrame, partition_col: str) -> set[str]:
    return {
        name
        for (name,) in df.select(partition_name(partition_col)).distinct().collect()
    }


def rewrite_partitions(
    df: DataFrame, path: str, partition_col: str, extra_partitions: Collection[str] = ()
) -> None:
    """Overwrite and compact the partitions in ``df``, and clear any ``extra_partitions`` absent from it."""
    writer = (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(partition_col).parquet(path)
    for empty_partition in (
        set(extra_partitions) - collect_partition_names(df, partition_col)
        if extra_partitions
        else ()
    ):
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={empty_partition}"
        )


def replace_text_table(
    df: DataFrame, output_dir: str, table_name: str, partition_by: str
) -> str:
    """Overwrite a partitioned table with ``df`` in the warehouse's escaped text format; return its path."""
    path = f"{output_dir}/{table_name}"
    line = join_fields(df[column] for column in df.columns if column != partition_by)
    writer = df.select(line.alias("line_text"), partition_by).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").partitionBy(partition_by).text(path)
    return path


def write_dated_text(
    lines_df: DataFrame, output_dir: str, run_date: date | None = None
) -> str:
    """Write the ``line_text`` column to the directory for ``run_date`` (default today); return its path."""
    path = f"{output_dir}/{(run_date or date.today()).isoformat()}"
    # Readers strip a file's leading byte order mark (BOM), so prepend another if the first line starts with one.
    line = col("line_text")
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    bom_prefix = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    output_df = lines_df.coalesce(MAX_TEXT_FILES).select(concat(bom_prefix, line))
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return path


def _write(
    df: DataFrame, path: str, partition_by: tuple[str, ...], overwrite_mode: str
) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
