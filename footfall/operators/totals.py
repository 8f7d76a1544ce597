"""Daily event and login aggregates, shared by backfills, streams and database loads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from footfall.functions.events import (
    ACCOUNT_FIELDS,
    event_date,
    has_event_time,
    is_login,
    is_sign_up,
)

COUNT_KEY = ("event_date", "event_theme", "event_id")


def count_events(events: DataFrame) -> DataFrame:
    """Count events per date, theme and event type, excluding events without a timestamp."""
    return (
        events.filter(has_event_time())
        .groupBy(event_date(), "event_theme", "event_id")
        .count()
    )


def count_logins(events: DataFrame, *by: str) -> DataFrame:
    """Count ``login_on`` and ``sign_up`` per date and ``by`` columns. Events without a timestamp get a null date."""
    return events.groupBy(*by, event_date()).agg(
        count_if(is_login()).alias("login_on"), count_if(is_sign_up()).alias("sign_up")
    )


@dataclass(frozen=True)
class RunningTotals:
    """A table of running totals, updated incrementally by each batch of events.

    ``keys`` maps the key columns to their types, ``measures`` names the bigint totals, and
    ``aggregate`` computes both, in that order. ``fields`` lists the event columns it requires.
    """

    name: str
    keys: Mapping[str, str]
    measures: tuple[str, ...]
    fields: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.measures)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {self.keys.get(name, 'bigint')}" for name in self.columns
        )

    def of(self, events: DataFrame) -> DataFrame:
        """Aggregate ``events`` into increments for this table, using its column names."""
        return self.aggregate(events).toDF(*self.columns)


EVENT_COUNTS = RunningTotals(
    name="t_event_detail_event_count_day",
    keys={"event_date": "date", "event_theme": "string", "event_id": "string"},
    measures=("count",),
    fields=("event_time", "event_theme", "event_id"),
    aggregate=count_events,
)
LOGIN_COUNTS = RunningTotals(
    name="user_login_on_sign_up_day",
    keys={"event_date": "date"},
    measures=("login_on_num", "sign_up_num"),
    fields=("event_time", *ACCOUNT_FIELDS),
    aggregate=count_logins,
)
DETAIL_TABLE = "t_event_detail"


def reconcile_daily_totals(
    detail_counts: DataFrame, event_counts: DataFrame, login_counts: DataFrame
) -> DataFrame:
    """Combine the detail row counts and both aggregate tables into one row per date for reconciliation.

    ``detail_counts`` has ``event_date`` and the row count ``detail_rows``. Missing values default to 0.
    """
    event_metrics = event_counts.select(
        "event_date", lit(1).alias("count_keys"), col("count").alias("counted_events")
    )
    metric_cols = (
        "detail_rows",
        "count_keys",
        "counted_events",
        *LOGIN_COUNTS.measures,
    )
    return (
        detail_counts.unionByName(event_metrics, allowMissingColumns=True)
        .unionByName(login_counts, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols))
    )
