"""Page graph analysis: transitions, PageRank and sign-up probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, when

from footfall.functions.events import is_non_empty, has_event_time, is_sign_up
from footfall.functions.times import MICROS_PER_SECOND, micros_between
from footfall.functions.urls import strip_query_and_fragment
from footfall.operators.fixed_point import solve_fixed_point
from footfall.operators.joins import join_lookup
from footfall.operators.sessions import with_next_in_session
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe

# Relative error tolerance for all scores and probabilities.
TOLERANCE = 0.001


def compute_transitions(events: DataFrame) -> DataFrame:
    """Count in-session page transitions, with their share and mean duration; a null ``to_page`` is an exit."""
    page_views = events.filter(
        has_event_time() & is_non_empty("device_id") & is_non_empty("page_id")
    )
    duration_micros = micros_between(col("event_time"), col("next.event_time")).cast(
        "double"
    )
    transitions = checkpoint_dataframe(
        with_next_in_session(page_views, "device_id", ["id", "page_id"])
        .groupBy(
            col("page_id").alias("from_page"), col("next.page_id").alias("to_page")
        )
        .agg(
            F.sum("events").alias("moves"),
            F.sum(duration_micros * col("events")).alias("micros"),
        )
    )
    totals = transitions.groupBy("from_page").agg(F.sum("moves").alias("all_moves"))
    return join_lookup(transitions, totals, ["from_page"]).select(
        "from_page",
        "to_page",
        "moves",
        (col("moves") / col("all_moves")).alias("share"),
        (col("micros") / col("moves") / MICROS_PER_SECOND).alias("mean_seconds"),
    )


def compute_sign_up_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching a sign-up from each page, using a Markov chain of observed transitions.

    Self-loops only delay the outcome. Excluding them leaves the probabilities unchanged
    and prevents repeated page reloads from slowing convergence.
    """
    steps = events.withColumn("signs_up", is_sign_up()).filter(
        has_event_time()
        & is_non_empty("device_id")
        & (col("signs_up") | is_non_empty("page_id"))
    )
    converts = col("next.signs_up")
    transitions = checkpoint_dataframe(
        with_next_in_session(steps, "device_id", ["id", "page_id", "signs_up"])
        .filter(~col("signs_up"))
        .groupBy(
            "page_id",
            converts.alias("succeeds"),
            when(~converts, col("next.page_id")).alias("to_page"),
        )
        .agg(F.sum("events").alias("count"))
    )
    leaves_page = ~col("to_page").eqNullSafe(col("page_id"))
    count = col("count")
    pages = transitions.groupBy("page_id").agg(
        F.sum(count).alias("moves"),
        F.sum(when(leaves_page, count)).alias("departures"),
        F.sum(when(col("succeeds"), count).otherwise(0)).alias("successes"),
    )
    nodes = pages.select("page_id", col("successes") / col("departures")).toDF(
        "node", "base"
    )
    outgoing = join_lookup(
        transitions.filter(col("to_page") != col("page_id")), pages, ["page_id"]
    )
    edges = outgoing.select("to_page", "page_id", count / col("departures")).toDF(
        "source", "target", "weight"
    )
    probabilities = solve_fixed_point(nodes, edges, TOLERANCE).toDF("page_id", "chance")
    capped_probability = least("chance", lit(1.0)).alias("probability")
    return pages.join(probabilities, "page_id").select(
        "page_id", "moves", capped_probability
    )


def rank_pages(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank and ``in_links`` count of each URL in the referral graph.

    Teleportation, including from dangling nodes, is uniform over all pages. It only scales the
    solution, so it is omitted and the scores are normalised at the end.
    """
    links = checkpoint_dataframe(
        events.groupBy(
            strip_query_and_fragment(col("referrer")).alias("source"),
            strip_query_and_fragment(col("page_url")).alias("target"),
        )
        .count()
        .filter(
            is_non_empty("source")
            & is_non_empty("target")
            & (col("source") != col("target"))
        )
    )
    pages = (
        links.withColumn("url", explode(array("source", "target")))
        .groupBy("url")
        .agg(
            F.sum(when(col("url") == col("target"), col("count")).otherwise(0)).alias(
                "in_links"
            )
        )
    )
    out_links = links.groupBy("source").agg(F.sum("count").alias("out_links"))
    weight = (col("count") / col("out_links") * damping).alias("weight")
    edges = join_lookup(links, out_links, ["source"]).select("source", "target", weight)
    nodes = pages.select(col("url").alias("node"), lit(1.0).alias("base"))
    # Tighten the tolerance: the sum can have the same relative error as a single value, in the opposite direction.
    raw_scores = solve_fixed_point(nodes, edges, TOLERANCE / (2 + TOLERANCE)).toDF(
        "url", "visits"
    )
    score = col("visits") / raw_scores.agg(F.sum("visits")).scalar()
    return pages.join(raw_scores, "url").select("url", score.alias("score"), "in_links")


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean duration of page-to-page transitions made within 30 minutes."""
    return compute_transitions(read_table(spark, data_dir, "event_history"))


def page_signup_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session reaches a sign-up from each page."""
    return compute_sign_up_probabilities(read_table(spark, data_dir, "event_history"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank, their steady-state share of visits given the observed referrals."""
    return rank_pages(read_table(spark, data_dir, "event_history"))
