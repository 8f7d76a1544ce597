"""Data skipping for a job's stored history: read only the rows that a batch can affect.

Spark cannot push ``timestamp_ntz`` filters down to Parquet, so history tables are indexed by each
row's start and end hour, stored as integers.
"""

import math
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence

from footfall.functions.times import period_index
from footfall.sinks.ledger import Ledger

HOUR = timedelta(hours=1)

# A batch that exceeds these limits falls back to wider ranges or a full scan of the history.
MAX_RANGES = 32
MAX_HOURS = 20_000


def hour_index(start_col: str, end_col: str) -> dict[str, Column]:
    """Return the hour index columns for a table whose rows span ``start_col`` to ``end_col``."""
    return {
        "first_hour": period_index(col(start_col), HOUR),
        "last_hour": period_index(col(end_col), HOUR),
    }


def read_nearby_entries(
    table: Ledger, batch_no: int, new_entries: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Read entries from earlier batches within ``max_gap`` of any of ``new_entries``. May return a superset."""
    history = table.entries(before=batch_no)
    if not history.inputFiles():
        return history
    margin_hours = math.ceil(max_gap / HOUR)
    affected_hours = sequence(
        table.index["first_hour"] - margin_hours,
        table.index["last_hour"] + margin_hours,
    )
    hours = sorted(
        hour
        for (hour,) in new_entries.select(explode(affected_hours))
        .distinct()
        .take(MAX_HOURS + 1)
    )
    if len(hours) > MAX_HOURS:
        return history
    predicate = " OR ".join(
        f"last_hour >= {first} AND first_hour <= {last}"
        for first, last in group_into_ranges(hours)
    )
    return table.entries(before=batch_no, where=predicate or "false")


def group_into_ranges(
    numbers: list[int], at_most: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Group sorted ``numbers`` into up to ``at_most`` inclusive ranges, splitting at the largest gaps."""
    gaps = [(lower, upper) for lower, upper in pairwise(numbers) if upper > lower + 1]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: at_most - 1]
    bounds = sorted(
        numbers[:1] + [bound for gap in largest_gaps for bound in gap] + numbers[-1:]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))
