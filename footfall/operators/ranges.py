"""As-of and time-range joins of points to anchors, without materializing anchor-point pairs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, struct, when

from footfall.functions.times import period_index
from footfall.operators.ordered import RunningAggregate, with_running_aggregates

BLOCK_DURATION = timedelta(minutes=30)

# Tie-breaker for equal timestamps: range start, then points, then range end, so both bounds are inclusive.
_OPEN, _POINT, _CLOSE = range(3)


def as_of_join(anchors: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``latest`` to each anchor: its key's last point at or before its ``event_time``, or null.

    ``points`` must have one row per key and ``event_time``; ``latest`` is a struct of that timestamp
    and the point's other non-key columns.
    """
    markers = anchors.withColumns({"_at": col("event_time"), "_side": lit(_CLOSE)})
    return _scan(
        markers, points, keys, latest=RunningAggregate(F.max, col("_point"))
    ).select(*anchors.columns, "latest")


def summarize_ranges(
    anchors: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    sum_cols: Sequence[str] = ("events",),
) -> DataFrame:
    """For each anchor, aggregate its key's points in ``[event_time - before, event_time + after]``.

    Both inputs must have one row per key and ``event_time``. The result has the anchor's columns, the
    sum of each of the points' ``sum_cols``, and ``first`` and ``last``: the earliest and the latest point
    as structs, null if the range is empty.

    Range bounds are interleaved with the points in time order. Each total is the difference between the
    running sums at the two bounds, so the work is linear regardless of how many points a range contains.
    """
    event_time = col("event_time")
    side = col("_side")
    range_start = event_time - lit(before)
    range_end = event_time + lit(after)
    bounds = explode(create_map(lit(_OPEN), range_start, lit(_CLOSE), range_end)).alias(
        "_side", "_at"
    )
    scanned = _scan(
        anchors.select("*", bounds),
        points,
        keys,
        last=RunningAggregate(F.max, col("_point")),
        first=RunningAggregate(F.min, col("_point"), backward=True),
        **{
            name: RunningAggregate(F.sum, coalesce(col("_point")[name], lit(0)))
            for name in sum_cols
        },
    )
    ranges = scanned.groupBy(*anchors.columns).agg(
        *(
            F.sum(when(side == _CLOSE, col(name)).otherwise(-col(name))).alias(name)
            for name in sum_cols
        ),
        F.max(when(side == _OPEN, col("first"))).alias("first"),
        F.max(when(side == _CLOSE, col("last"))).alias("last"),
    )
    has_points = col("last.event_time") >= range_start
    return ranges.withColumns(
        {name: when(has_points, col(name)) for name in ("first", "last")}
    )


def _scan(
    markers: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    **measures: RunningAggregate
) -> DataFrame:
    """Return ``markers`` with running ``measures`` over each key's ``_point`` structs, sorted by ``_at``, ``_side``."""
    value_cols = [name for name in points.columns if name not in (*keys, "event_time")]
    point_structs = points.select(
        *keys,
        col("event_time").alias("_at"),
        lit(_POINT).alias("_side"),
        struct("event_time", *value_cols).alias("_point"),
    )
    timeline = markers.unionByName(point_structs, allowMissingColumns=True)
    scanned = with_running_aggregates(
        timeline,
        keys,
        ["_at", "_side"],
        period_index(col("_at"), BLOCK_DURATION),
        **measures,
    )
    return scanned.filter(col("_side") != _POINT)
