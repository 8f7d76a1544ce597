"""Sharding with a k-d tree over metadata, using only built-in Spark functions.

Shards are balanced by bytes and clustered by metadata, so a reader filtering on one language or source
can skip most of them. Each node is split along its widest dimension at the byte-weighted median, or at
the corresponding quantile if it covers an odd number of shards. All nodes in a level are split together.

Medians are exact and need no sort: each pass builds a histogram per node and narrows the search to the
bin containing the median. This does not shuffle the input rows, and collects one row per node.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    log,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from footfall.llm.corpus import nested_literal
from footfall.operators.joins import join_lookup
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.storage import materialize

RECORD_OVERHEAD = 8
MAX_SHARDS = 2**18
BINS = 4096

# A point's key in each dimension is its coordinate followed by a tie-breaking hash, so equal values can be split.
COORDINATE_BITS, TIE_BITS = 20, 42


@dataclass(frozen=True)
class _Node:
    """A tree node covering ``shards`` shards starting at ``first``. Keys >= ``cut`` on ``axis`` go to the right child."""

    first: int
    shards: int
    axis: int = 0
    cut: int = 0

    def children(self) -> tuple["_Node", "_Node"]:
        left_shards = self.shards // 2
        return _Node(self.first, left_shards), _Node(
            self.first + left_shards, self.shards - left_shards
        )


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a split on ``axis``, which lies ``wanted`` bytes into the key range ``low`` to ``high``."""

    axis: int
    low: int
    high: int
    wanted: int


def record_size(text: Column | str = "text") -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a length field."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    target_bytes: int = 2**30,
    shards: int | None = None,
    dimensions: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a ``slot``, the consecutive zero-based row number within the shard.

    The tree is split until its leaves reach ``target_bytes``, or into exactly ``shards`` leaves if given.
    ``dimensions`` defaults to language, source and log size. Numeric values keep their order, other
    values are hashed, and each dimension is normalized by its range over the whole table.

    Identical texts share a shard unless their total size exceeds half a shard. A split deviates from its
    target by at most half the document or group at the boundary. Small inputs may leave some shards empty.

    Null metadata is treated as a regular value, null text as empty, and ids may be null. Duplicate rows share
    a shard and get separate slots. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    dimensions = (
        ("lang", "source", log(record_size())) if dimensions is None else dimensions
    )
    text = coalesce("text", lit(""))
    # Alias the input columns to avoid name collisions. Spark prunes any that are unused downstream.
    input_aliases = {
        f"column_{index}": name
        for index, name in enumerate(docs.drop("shard", "slot").columns)
    }
    enriched = docs.select(
        *(
            docs[f"`{name.replace('`', '``')}`"].alias(alias)
            for alias, name in input_aliases.items()
        ),
        col("doc_id"),
        record_size().alias("bytes"),
        xxhash64(text).alias("digest"),
        _to_coordinates(docs, dimensions).alias("values"),
    )
    metadata = materialize(enriched.drop(*input_aliases), "shard-sizes")
    table_stats = metadata.agg(
        F.sum("bytes").alias("bytes"), *_bounding_box("values", len(dimensions))
    ).first()
    total_bytes = table_stats.bytes or 0
    shards = max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not within 1 to {MAX_SHARDS}")

    duplicate_groups = materialize(
        _find_duplicate_groups(metadata, len(dimensions), total_bytes / shards / 2),
        "shard-groups",
    )
    points = materialize(
        _add_dimension_keys(metadata, duplicate_groups, table_stats).select(
            "bytes", "keys"
        ),
        "shard-points",
    )
    levels = _build_kd_tree(points, shards, len(dimensions))
    shard_by_leaf = nested_literal([node.first for node in levels[-1]], "array<int>")
    sharded = _assign_nodes(
        _add_dimension_keys(enriched, duplicate_groups, table_stats), levels[:-1]
    ).select(
        *input_aliases,
        "doc_id",
        "digest",
        shard_by_leaf[col("node")].alias("shard"),
        xxhash64("doc_id", "digest").alias("lot"),
    )
    order_by = ["lot", "doc_id", "digest"]
    bucket = shiftright("lot", 54)
    numbered = with_running_aggregates(
        sharded, ["shard"], order_by, bucket, number=RunningAggregate(F.sum, lit(1))
    )
    original_columns = (col(alias).alias(name) for alias, name in input_aliases.items())
    return numbered.select(
        *original_columns, "shard", (col("number") - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and ordered by slot across files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _to_coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    """Convert the dimensions to an array of doubles, with null for missing or non-finite numbers."""
    coordinates = []
    for dimension, field in zip(
        dimensions, docs.select(*dimensions).schema, strict=True
    ):
        value = col(dimension) if isinstance(dimension, str) else dimension
        coordinate = (
            value if isinstance(field.dataType, NumericType) else xxhash64(value)
        ).cast("double")
        coordinates.append(when(F.abs(coordinate) < math.inf, coordinate))
    return array(*coordinates)


def _bounding_box(array_col: str, n_axes: int) -> tuple[Column, Column]:
    axes = [col(array_col)[axis] for axis in range(n_axes)]
    return array(*map(F.min, axes)).alias("lows"), array(*map(F.max, axes)).alias(
        "highs"
    )


def _find_duplicate_groups(
    metadata: DataFrame, n_axes: int, max_bytes: float
) -> DataFrame:
    """Return the ``digest`` and shared coordinates (``lows``) of each duplicate group small enough to co-locate."""
    lows, _ = _bounding_box("values", n_axes)
    groups = metadata.groupBy("digest").agg(
        lows, count("*").alias("copies"), F.sum("bytes").alias("bytes")
    )
    return groups.filter((col("copies") > 1) & (col("bytes") <= max_bytes)).select(
        "digest", "lows"
    )


def _add_dimension_keys(
    df: DataFrame, duplicate_groups: DataFrame, table_stats: Row
) -> DataFrame:
    """Add a ``keys`` array with the row's split key for each dimension."""
    tie_breaker = when(col("lows").isNull(), xxhash64("digest", "doc_id")).otherwise(
        col("digest")
    )
    keys = []
    for axis, (low, high) in enumerate(
        zip(table_stats.lows, table_stats.highs, strict=True)
    ):
        normalized = (
            (coalesce("lows", "values")[axis] - low) / (high - low)
            if low != high
            else lit(0.0)
        )
        coordinate = floor(coalesce(normalized, lit(0.0)) * (2**COORDINATE_BITS - 1))
        keys.append(
            shiftleft(coordinate, TIE_BITS)
            + shiftrightunsigned(tie_breaker, 64 - TIE_BITS)
        )
    return join_lookup(df, duplicate_groups, ["digest"]).withColumn(
        "keys", array(*keys)
    )


def _build_kd_tree(points: DataFrame, shards: int, n_axes: int) -> list[list[_Node]]:
    """Build the tree's levels, leaves last. The children of node i are nodes 2i and 2i + 1 of the next level."""
    levels, nodes = [], [_Node(0, shards)]
    while any(node.shards > 1 for node in nodes):
        levels.append(_split_level(_assign_nodes(points, levels), nodes, n_axes))
        nodes = [child for node in nodes for child in node.children()]
    return [*levels, nodes]


def _assign_nodes(points: DataFrame, levels: Sequence[Sequence[_Node]]) -> DataFrame:
    """Traverse ``levels`` and add ``node``, each point's node index in the next level."""
    points = points.withColumn("node", lit(0))
    for level in levels:
        node = nested_literal(
            list(map(asdict, level)), "array<struct<axis: int, cut: bigint>>"
        )[col("node")]
        goes_right = col("keys")[node["axis"]] >= node["cut"]
        points = points.withColumn("node", 2 * col("node") + goes_right.cast("int"))
    return points


def _split_level(points: DataFrame, nodes: Sequence[_Node], n_axes: int) -> list[_Node]:
    """Return ``nodes`` with their split axes and keys set. Leaves keep ``cut=0``, which sends all points right."""
    nodes, searches = list(nodes), {}
    for stats in (
        points.groupBy("node")
        .agg(F.sum("bytes").alias("bytes"), *_bounding_box("keys", n_axes))
        .collect()
    ):
        shards = nodes[stats.node].shards
        if shards > 1:
            widths = [
                (high >> TIE_BITS) - (low >> TIE_BITS)
                for low, high in zip(stats.lows, stats.highs)
            ]
            axis = widths.index(max(widths))
            searches[stats.node] = _SplitSearch(
                axis,
                stats.lows[axis],
                stats.highs[axis],
                stats.bytes * (shards // 2) // shards,
            )

    while searches:
        for median_bin in _find_median_bins(
            points, [searches.get(index) for index in range(len(nodes))]
        ):
            axis = searches.pop(median_bin.node).axis
            if median_bin.low < median_bin.high:
                searches[median_bin.node] = _SplitSearch(
                    axis, median_bin.low, median_bin.high, median_bin.wanted
                )
            else:
                goes_left = 2 * median_bin.wanted >= median_bin.bytes
                nodes[median_bin.node] = replace(
                    nodes[median_bin.node], axis=axis, cut=median_bin.low + goes_left
                )
    return nodes


def _find_median_bins(
    points: DataFrame, searches: Sequence[_SplitSearch | None]
) -> list[Row]:
    """Return the bin containing each searched ``node``'s split: keys ``low`` to ``high``, ``bytes`` and ``wanted``."""
    schema = "array<struct<axis: int, low: bigint, high: bigint, wanted: bigint>>"
    search = nested_literal([search and asdict(search) for search in searches], schema)[
        col("node")
    ]
    key = col("key")
    bin_width = call_function("div", search["high"] - search["low"], lit(BINS)) + 1
    # Put out-of-range keys in a null bin. Filter pushdown would evaluate the tree traversal again.
    offset = when(key.between(search["low"], search["high"]), key - search["low"])
    valid_bin = when(col("bin").isNotNull(), struct("low", "high", "bytes"))
    histograms = (
        points.withColumn("key", col("keys")[search["axis"]])
        .groupBy("node", call_function("div", offset, bin_width).alias("bin"))
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("bytes").alias("bytes"),
        )
        .groupBy("node")
        .agg(sort_array(collect_list(valid_bin)).alias("bins"))
        .filter(size("bins") > 0)
    )

    def advance_bin(current_bin: Column, next_bin: Column) -> Column:
        remaining_bytes = current_bin["wanted"] - current_bin["bytes"]
        return when(
            remaining_bytes >= 0, next_bin.withField("wanted", remaining_bytes)
        ).otherwise(current_bin)

    first_bin = col("bins")[0].withField("wanted", search["wanted"])
    median_bin = aggregate(F.slice("bins", 2, BINS), first_bin, advance_bin)
    return (
        histograms.select("node", median_bin.alias("median"))
        .select("node", "median.*")
        .collect()
    )
