"""Helpers for moving small amounts of metadata, such as log positions, between the Python driver and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_at_most(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect ``df`` to the driver. Above ``max_rows``, raise rather than fetch everything or silently truncate."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {', '.join(df.columns)}")
    return rows


def bounded_sample(df: DataFrame, size: int, sample_key: Column) -> DataFrame:
    """Sample at most ``size`` rows with the lowest ``sample_key``, which must be uniformly distributed from 0 to 1.

    A plain top-k would gather ``size`` rows from every partition, so the rows are pre-filtered.
    """
    candidates = df.withColumn("_lot", sample_key).where(
        col("_lot") < 2 * size / max(df.count(), 1)
    )
    return candidates.orderBy("_lot").limit(size).drop("_lot")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value from 0 to 1, for use as a ``bounded_sample`` key."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def content_digest(df: DataFrame) -> str:
    """Return a fingerprint of the table's contents that is independent of row order, file layout and path."""
    columns = [df[name] for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return "-".join(
        map(str, df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
