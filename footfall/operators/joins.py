"""Skew-tolerant joins that stay parallel when a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

MAX_BROADCAST_ROWS = 500_000
SALT_BUCKETS = 256


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. The join is null-safe.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
    an aggregate on the join keys does not. Joining on a struct of the keys forces a separate shuffle for
    that side, so a hot key is split across tasks, or the join becomes a broadcast join if that side
    turns out to be small. A left join never broadcasts ``df``, regardless of its estimated size.
    """
    join_key = struct(*keys)
    joined = df.withColumn("_key", join_key).join(
        lookup.withColumn("_key", join_key).drop(*keys), "_key", how
    )
    return joined.drop("_key")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the data is not broadcast.

    Spark estimates sizes from the compressed files, so it can estimate millions of rows at a few megabytes.
    """
    return df.hint("merge")


def join_low_cardinality(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join on low-cardinality ``keys``, where a plain shuffle would leave most tasks idle.

    A ``lookup`` of at most ``max_broadcast_rows`` rows is broadcast. A larger one is replicated across
    the salt buckets, and each row of ``df`` is salted with a hash of ``spread_by``.
    """
    if lookup.offset(max_broadcast_rows).isEmpty():
        return df.join(broadcast(lookup), list(keys), how)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def repeat_rows(
    df: DataFrame, count_column: str, chunk_sizes: Sequence[int] = (10**9, 10**4)
) -> DataFrame:
    """Repeat each row by the positive count in ``count_column``, then drop that column.

    The counts are split into progressively smaller chunks and repartitioned across all tasks, so that
    no single task has to explode a very large count.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = col(count_column)
    for size in chunk_sizes:
        starts = sequence(lit(0).cast("bigint"), count - 1, lit(size))
        chunks = df.withColumn("_start", explode(starts))
        df = chunks.withColumn(
            count_column, least(lit(size), count - col("_start"))
        ).drop("_start")
        df = df.repartition(n_partitions)
    return df.withColumn(
        count_column, explode(sequence(lit(1), count.cast("int")))
    ).drop(count_column)
