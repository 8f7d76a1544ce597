"""Load and archive the warehouse's text lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.schemas import GROUP_FIELDS
from footfall.sinks.files import replace_table, write_dated_text
from footfall.sources.tables import read_table
from footfall.sources.text import parse_group_lines, read_lines
from footfall.storage import new_folder

# Date of the warehouse extract in the data folder.
EXTRACT_DATE = date(2024, 5, 10)


def load_lines(lines: DataFrame, source: str, output_dir: str) -> DataFrame:
    """Parse ``lines`` into the table ``t_group_<source>``. Lines missing fields are kept, with ``complete`` false."""
    parsed = parse_group_lines(lines).withColumn(
        "complete", col("field_count") >= len(GROUP_FIELDS)
    )
    return replace_table(parsed, output_dir, f"t_group_{source}").select(
        lit(source).alias("source"), "*"
    )


def archive_lines(
    lines: DataFrame, output_dir: str, run_date: date | None = None
) -> DataFrame:
    """Write ``lines`` unchanged to the folder for ``run_date`` (default today), and return its contents."""
    folder = write_dated_text(lines, output_dir, run_date)
    folder_name = lit(folder.rpartition("/")[2]).alias("folder_name")
    return read_lines(lines.sparkSession, folder).select(folder_name, "line_text")


def group_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both warehouse text tables into tables with named columns, and return their union."""
    output_dir = output_dir or new_folder(spark, "group-tables")
    status = load_lines(
        read_table(spark, data_dir, "group_status_lines"), "status", output_dir
    )
    detail = load_lines(
        read_table(spark, data_dir, "group_detail_lines"), "detail", output_dir
    )
    return status.union(detail)


def dated_text_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Archive the raw group status lines in a folder named for the run date, by default today."""
    lines = read_table(spark, data_dir, "group_status_lines")
    return archive_lines(
        lines, output_dir or new_folder(spark, "status-archive"), run_date
    )


def extract_text_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Backfill the archive of raw group status lines under their extract date."""
    return dated_text_export(spark, data_dir, output_dir, extract_date)
