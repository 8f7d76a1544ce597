"""Recommend targets that a user has not interacted with, based on their peers' clicks.

A user's peers are the users with the same favourite target. A target's score is the share of peers
who interacted with it, smoothed towards its share among all users. Smaller peer groups are smoothed more.

This avoids pairwise user comparisons and a user-target cross join. For a user who has seen n targets,
the top ten are always within the first n + 10 of the peer ranking and of the global ranking, so the
result is exact while the cost grows only with the number of clicks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
)

from footfall.functions.events import is_non_empty
from footfall.operators.joins import join_lookup
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe

TRAINING_CUTOFF = date(2024, 4, 1)

# Smoothing weight of the global prior, expressed as a number of peers.
PRIOR_PEERS = 20

# Candidate ranks are looked up in chunks of this size to limit skew from very active users.
RANKS_PER_PIECE = 10_000


def recommend(events: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` unseen targets for each user in ``events``, with ``place`` and ``score``."""
    valid_events = events.filter(
        is_non_empty("event_subject") & is_non_empty("event_target")
    )
    clicks = valid_events.groupBy("event_subject", "event_target").agg(
        count("*").alias("clicks")
    )
    targets = valid_events.groupBy("event_target").agg(
        count_distinct("event_subject").alias("audience")
    )
    clicks = checkpoint_dataframe(join_lookup(clicks, targets, ["event_target"]))
    users = checkpoint_dataframe(
        clicks.groupBy("event_subject").agg(
            count("*").alias("touched"),
            F.max(struct("clicks", "audience", "event_target"))["event_target"].alias(
                "favourite"
            ),
        )
    )
    peer_counts = users.groupBy("favourite").agg(count("*").alias("peers"))
    candidate_ranks = _candidate_ranks(
        join_lookup(users, peer_counts, ["favourite"]), places
    )
    user_target_key = ["event_subject", "event_target"]
    score = col("support") / (col("peers") + PRIOR_PEERS)
    is_candidate = F.max("score").isNotNull() & F.max("clicks").isNull()
    score_window = Window.partitionBy("event_subject").orderBy(
        desc("score"), "event_target"
    )
    return (
        join_lookup(
            candidate_ranks, _build_rankings(clicks, users), ["ranking", "rank"]
        )
        .select(*user_target_key, score.alias("score"))
        .unionByName(clicks, allowMissingColumns=True)
        .groupBy(*user_target_key)
        .agg(F.max("score").alias("score"), is_candidate.alias("is_candidate"))
        .filter("is_candidate")
        .select(
            "event_subject",
            row_number().over(score_window).alias("place"),
            "event_target",
            "score",
        )
        .filter(col("place") <= places)
    )


def _build_rankings(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each target's ``support`` and ``rank`` per ``ranking`` (a favourite target, or null for global)."""
    global_share = F.max("audience") / users.agg(count("*")).scalar()
    target_support = (
        join_lookup(clicks, users, ["event_subject"])
        .withColumn("ranking", explode(array("favourite", lit(None))))
        .groupBy("ranking", "event_target")
        .agg((count("ranking") + global_share * PRIOR_PEERS).alias("support"))
        .withColumns({"descending": -col("support"), "lot": F.hash("event_target")})
    )
    # Break ties by hash so that the long tail of targets with equal support can be split into blocks.
    block = struct("descending", shiftright("lot", 24))
    order_by = ["descending", "lot", "event_target"]
    return with_running_aggregates(
        target_support,
        ["ranking"],
        order_by,
        block,
        rank=RunningAggregate(F.sum, lit(1)),
    )


def _candidate_ranks(users: DataFrame, places: int) -> DataFrame:
    """Explode each user into one row per candidate ``rank`` in their peer ranking and the global ranking."""
    first = col("first_rank")
    last = col("touched") + places
    return (
        users.withColumn(
            "first_rank", explode(sequence(lit(1), last, lit(RANKS_PER_PIECE)))
        )
        .repartition("event_subject", "first_rank")
        .withColumn(
            "rank", explode(sequence(first, least(last, first + RANKS_PER_PIECE - 1)))
        )
        .withColumn("ranking", explode(array("favourite", lit(None))))
    )


def target_recommendations(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = TRAINING_CUTOFF,
    places: int = 10,
) -> DataFrame:
    """Recommend unseen targets (ten by default) to each user, based on what similar users clicked."""
    events = read_table(spark, data_dir, "event_history")
    return recommend(
        events.filter(col("event_time").cast("date") < learn_before), places
    )
