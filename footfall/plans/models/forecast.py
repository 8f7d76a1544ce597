"""Daily event count forecasting by theme and event type."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    median,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from footfall.operators.totals import count_events
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe

# Start and end dates, both inclusive.
Period = tuple[date, date]

TRAINING_PERIOD = (date(2024, 3, 1), date(2024, 4, 4))
HORIZON = (date(2024, 4, 5), date(2024, 4, 11))
HALF_LIFE = timedelta(days=14)


def forecast_counts(
    events: DataFrame,
    training: Period,
    horizon: Period,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts over the ``horizon`` for each series seen in ``training``.

    All series share one weekly seasonal baseline: the median total for each weekday. A series' level is
    its weighted median share of that baseline over all training days, with weights that halve every
    ``half_life``. Medians make the forecast robust to outliers such as campaign days or outages.
    """
    day = col("event_date")
    event_day = col("event_time").cast("date")
    counts = checkpoint_dataframe(
        count_events(
            events.filter(event_day.between(*training) | event_day.between(*horizon))
        )
    )
    weekday_medians = (
        counts.filter(day.between(*training))
        .groupBy(day)
        .agg(F.sum("count").alias("total"))
        .groupBy(weekday(day).alias("weekday"))
        .agg(median("total").alias("usual"))
    )
    seasonality = weekday_medians.agg(
        map_from_entries(collect_list(struct("weekday", "usual")))
    ).scalar()

    def get_count(date_col: Column) -> Column:
        return coalesce(try_element_at("counts", date_col), lit(0))

    def get_baseline(date_col: Column) -> Column:
        return try_element_at("rhythm", weekday(date_col))

    def compute_weighted_share(date_col: Column) -> Column:
        weight = F.pow(
            0.5, datediff(lit(training[1]), date_col) / (half_life / timedelta(days=1))
        )
        share = get_count(date_col) / get_baseline(date_col)
        return when(
            share.isNotNull(), struct(share.alias("value"), weight.alias("weight"))
        )

    shares = transform(_date_range(training), compute_weighted_share)
    return (
        counts.groupBy("event_theme", "event_id")
        .agg(
            map_from_entries(collect_list(struct(day, "count"))).alias("counts"),
            bool_or(day.between(*training)).alias("is_known"),
        )
        .filter("is_known")
        .withColumn("rhythm", seasonality)
        .withColumn("shares", sort_array(array_compact(shares)))
        .withColumn("level", _weighted_median(col("shares")))
        .withColumn("event_date", explode(_date_range(horizon)))
        .select(
            "event_theme",
            "event_id",
            day,
            get_count(day).alias("actual"),
            coalesce(col("level") * get_baseline(day), lit(0.0)).alias("forecast"),
        )
    )


def _date_range(period: Period) -> Column:
    start, end = period
    return transform(
        sequence(lit(0), lit((end - start).days)),
        lambda offset: date_add(lit(start), offset),
    )


def _weighted_median(sorted_points: Column) -> Column:
    """Return the weighted median of a sorted array of (``value``, ``weight``) structs, or null if it is empty."""

    def accumulate(acc: Column, point: Column) -> Column:
        updated = struct(
            (acc["ahead"] - point["weight"]).alias("ahead"),
            point["value"].alias("value"),
        )
        return when(acc["ahead"] > 0, updated).otherwise(acc)

    half_weight = aggregate(
        sorted_points["weight"], lit(0.0), lambda acc, weight: acc + weight / 2
    )
    initial = struct(
        half_weight.alias("ahead"), lit(None).cast("double").alias("value")
    )
    return aggregate(sorted_points, initial, accumulate)["value"]


def event_count_forecast(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    horizon: Period = HORIZON,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Return daily forecast and actual counts per theme and event type, over one week by default."""
    return forecast_counts(
        read_table(spark, data_dir, "event_history"), training, horizon, half_life
    )
