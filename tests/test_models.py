"""Tests that check the models against simple baselines on held-out data and small cases with known results."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from footfall.functions.events import PLACEHOLDER_DEVICE
from footfall.plans.audience.automation import count_human_and_bot_events, score_devices
from footfall.plans.audience.loyalty import compute_weekly_lifecycle
from footfall.plans.journeys.pages import compute_sign_up_probabilities
from footfall.plans.models import propensity, recommendations
from footfall.plans.models.forecast import event_count_forecast, forecast_counts
from footfall.plans.models.segments import segment_users
from footfall.sources.tables import read_table
from tests.compare import assert_same_rows, query_duckdb
from tests.samples import SIGN_UP, START, at, events_frame


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    ground_truth = query_duckdb(
        large_dir,
        "SELECT event_theme, event_id, event_date, count(*) FROM history GROUP BY ALL",
    )
    counts = Counter({row[:3]: row[3] for row in ground_truth if row[2]})
    training_keys = {
        (theme, event_id)
        for theme, event_id, day in counts
        if date(2024, 3, 1) <= day <= date(2024, 4, 4)
    }
    rows = event_count_forecast(spark, large_dir).collect()
    assert Counter(row[:2] for row in rows) == dict.fromkeys(training_keys, 7)
    assert all(row.actual == counts[row[:3]] and row.forecast >= 0 for row in rows)
    baseline_error = sum(
        abs(row.actual - counts[(*row[:2], row.event_date - timedelta(days=7))])
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    seasonal_counts = {day: 5 if day % 7 == 0 else 2 for day in range(28)}
    observed_counts = {**seasonal_counts, 17: 300, 22: 50}
    events = [
        {"event_time": at(days=day)}
        for day, count in observed_counts.items()
        for _ in range(count)
    ]
    events += [{"event_time": at(days=23), "event_id": "new"}, {}]
    training_period = (START.date(), at(days=20).date())
    horizon = (at(days=21).date(), at(days=27).date())
    assert_same_rows(
        forecast_counts(events_frame(spark, events), training_period, horizon),
        [
            (
                None,
                None,
                at(days=day).date(),
                observed_counts[day],
                float(seasonal_counts[day]),
            )
            for day in range(21, 28)
        ],
    )


def test_forecast_weights_all_training_days_by_half_life(spark):
    counts = {"a": [9] * 42 + [1] * 21, "b": [1] * 42 + [9] * 21}
    events = [
        {"event_time": at(days=day), "event_id": event_id}
        for event_id in counts
        for day in range(63)
        for _ in range(counts[event_id][day])
    ]
    periods = (START.date(), at(days=62).date()), (
        at(days=63).date(),
        at(days=63).date(),
    )
    for half_life, expected in (
        (timedelta(days=365), [("a", 9.0), ("b", 1.0)]),
        (timedelta(days=7), [("a", 1.0), ("b", 9.0)]),
    ):
        forecast_df = forecast_counts(events_frame(spark, events), *periods, half_life)
        assert_same_rows(forecast_df.select("event_id", "forecast"), expected)


@pytest.mark.parametrize("pages, laps", [(12, 100), (20, 50)])
def test_cyclic_session_ending_in_sign_up_has_probability_one(spark, pages, laps):
    steps = [{"page_id": f"p{step % pages}"} for step in range(pages * laps)] + [
        SIGN_UP
    ]
    events = [
        {"device_id": "d", "event_time": at(seconds=second), **step}
        for second, step in enumerate(steps)
    ]
    probabilities = [
        row.probability
        for row in compute_sign_up_probabilities(events_frame(spark, events)).collect()
    ]
    assert probabilities == pytest.approx([1] * pages, rel=1e-3)


def test_lifecycle_includes_week_when_all_users_churned(spark):
    events_df = events_frame(
        spark, [{"event_subject": "u", "event_time": at(days=day)} for day in (1, 15)]
    )
    expected = [
        (at(days=1).date(), 1, 1, 0, 0, 0),
        (at(days=8).date(), 0, 0, 0, 0, 1),
        (at(days=15).date(), 1, 0, 0, 1, 0),
    ]
    assert_same_rows(compute_weekly_lifecycle(events_df), expected)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_propensity_generalizes_to_holdout_and_saved_model_reproduces_scores(
    spark, large_dir, tmp_path
):
    ground_truth = query_duckdb(
        large_dir,
        """
        SELECT device_id, first_time < '2024-03-22', (signup_time <= first_time + INTERVAL 7 DAY) IS TRUE,
            coalesce(min(download_channel), '?')
        FROM (
            SELECT *, min(event_time) OVER own AS first_time,
                min(event_time) FILTER (is_sign_up) OVER own AS signup_time
            FROM history WHERE device_id <> '' WINDOW own AS (PARTITION BY device_id)
        )
        WHERE event_time = first_time
        GROUP BY device_id, first_time, signup_time
        HAVING count(nullif(event_subject, '')) = 0
        """,
    )
    scored_df = propensity.signup_propensity_model(spark, large_dir, str(tmp_path))
    assert_same_rows(
        scored_df.drop("score"),
        [(row[0], "train" if row[1] else "test", row[2]) for row in ground_truth],
    )
    devices_pdf = pd.DataFrame(
        ground_truth, columns=["device_id", "is_train", "outcome", "channel"]
    ).merge(scored_df.toPandas())
    train_pdf = devices_pdf[devices_pdf.is_train]
    test_pdf = devices_pdf[~devices_pdf.is_train]
    baseline_scores = test_pdf.channel.map(
        train_pdf.groupby("channel").outcome.mean()
    ).fillna(0)
    assert devices_pdf.score.between(0, 1).all()
    assert (
        area_under_curve(test_pdf.score, test_pdf.outcome)
        >= area_under_curve(baseline_scores, test_pdf.outcome) - 0.02
    )

    loaded_model = PipelineModel.load(f"{tmp_path}/{propensity.MODEL_FOLDER}")
    rescored_df = propensity.score_contacts(
        loaded_model,
        propensity.extract_first_contacts(
            read_table(spark, large_dir, "event_history")
        ),
    )
    assert_same_rows(
        rescored_df.select("device_id", "score"),
        scored_df.select("device_id", "score").collect(),
    )


def test_first_contacts_are_anonymous_and_use_seven_day_conversion_window(spark):
    events = [
        {"device_id": "known", "event_time": START, "download_channel": "a"},
        {"device_id": "known", "event_time": START, "event_subject": "u"},
        {"device_id": "in time", "event_time": START, "event_subject": ""},
        {
            "device_id": "in time",
            "event_time": at(days=7),
            "event_subject": "u",
            **SIGN_UP,
        },
        {"device_id": "too late", "event_time": START},
        {"device_id": "too late", "event_time": at(days=7, microseconds=1), **SIGN_UP},
        {"device_id": "", "event_time": START},
        {"device_id": "untimed"},
    ]
    contacts_df = propensity.extract_first_contacts(events_frame(spark, events))
    assert_same_rows(
        contacts_df.select("device_id", "signed_up"),
        [("in time", True), ("too late", False)],
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    train_targets = defaultdict(set)
    test_targets = defaultdict(set)
    query = "SELECT event_subject, event_target, event_time FROM history WHERE event_time IS NOT NULL"
    for user, target, event_time in query_duckdb(
        large_dir, f"{query} AND event_subject <> '' AND event_target <> ''"
    ):
        (train_targets if event_time < datetime(2024, 4, 1) else test_targets)[
            user
        ].add(target)
    audience_sizes = Counter(
        target for targets in train_targets.values() for target in targets
    )
    popular_targets = sorted(
        audience_sizes, key=lambda target: (-audience_sizes[target], target)
    )
    baseline_hits = sum(
        not test_targets[user].isdisjoint(
            [t for t in popular_targets if t not in train_targets[user]][:10]
        )
        for user in train_targets
    )
    rows = recommendations.target_recommendations(spark, large_dir).collect()
    assert Counter(row.event_subject for row in rows) == dict.fromkeys(
        train_targets, 10
    )
    assert (
        len(
            {
                row.event_subject
                for row in rows
                if row.event_target in test_targets[row.event_subject]
            }
        )
        > baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_PIECE", 4)
    rng = random.Random(0)
    clicks = Counter(
        (f"u{rng.randrange(40)}", f"t{int(25 * rng.random() ** 2)}") for _ in range(250)
    )
    clicks.update(
        (f"nearly all {num_skipped}", f"t{target}")
        for num_skipped in (0, 3)
        for target in range(num_skipped, 25)
    )
    audience_sizes = Counter(target for _, target in clicks)
    user_targets = defaultdict(set)
    for user, target in clicks:
        user_targets[user].add(target)
    top_targets = {
        user: max((clicks[user, t], audience_sizes[t], t) for t in user_targets[user])[
            2
        ]
        for user in user_targets
    }
    events = [
        {"event_subject": user, "event_target": target}
        for user, target in clicks.elements()
    ]
    events += [
        {"event_subject": "", "event_target": "anonymous"},
        {"event_subject": "idle"},
    ]
    rows = sorted(recommendations.recommend(events_frame(spark, events), 10).collect())
    prior = recommendations.PRIOR_PEERS
    for user in user_targets:
        peers = [
            user_targets[other]
            for other in user_targets
            if top_targets[other] == top_targets[user]
        ]
        expected_scores = {
            target: (
                sum(target in peer_targets for peer_targets in peers)
                + prior * audience_size / len(user_targets)
            )
            / (len(peers) + prior)
            for target, audience_size in audience_sizes.items()
            if target not in user_targets[user]
        }
        user_rows = [row for row in rows if row.event_subject == user]
        assert [row.place for row in user_rows] == list(
            range(1, len({row.event_target for row in user_rows}) + 1)
        )
        assert [row.score for row in user_rows] == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:10]
        )
        assert [row.score for row in user_rows] == pytest.approx(
            [expected_scores[row.event_target] for row in user_rows]
        )
    assert {row.event_subject for row in rows} <= user_targets.keys()


def assert_valid_segments(events_df):
    valid_pdf = (
        events_df.where("event_subject <> '' and event_theme <> ''")
        .select("event_subject", "event_theme")
        .toPandas()
    )
    counts = pd.crosstab(valid_pdf.event_subject, valid_pdf.event_theme)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    users_pdf = (
        segment_users(events_df, 5).toPandas().set_index("event_subject").sort_index()
    )
    assert users_pdf.events.to_dict() == counts.sum(axis=1).to_dict()
    num_distinct_profiles = len(profiles.drop_duplicates())
    assert set(users_pdf.segment) == set(range(min(5, num_distinct_profiles)))
    assert (
        len(profiles.assign(segment=users_pdf.segment).drop_duplicates())
        == num_distinct_profiles
    )
    centroids = profiles.groupby(users_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        users_pdf.distance,
        distances[range(len(users_pdf)), users_pdf.segment],
        atol=1e-9,
    )
    assert (users_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95


def test_segmentation_on_typical_and_edge_case_data(spark, large_dir, odd_dir):
    for data_dir in (large_dir, odd_dir):
        assert_valid_segments(read_table(spark, data_dir, "event_history"))


@pytest.mark.parametrize(
    "histories",
    [
        ["a", "aa"],
        ["a", "ab", "aabb", "b"],
        ["a"] * 500 + ["a" * 50 + "b", "a" * 51 + "b", "b", "c"],
        [
            [f"rare{user}", f"rare{user + 1}"] + [f"common{user % 5}"] * 4
            for user in range(400)
        ],
        [[f"common{theme}" for theme in range(128)]] * 12
        + [[f"rare{group}"] for group in range(6)] * 10,
    ],
    ids=[
        "one profile",
        "three profiles",
        "one dominant profile",
        "hundreds of themes",
        "groups on rare themes",
    ],
)
def test_segmentation_on_skewed_data(spark, histories):
    events = [
        {"event_subject": f"u{user}", "event_theme": t}
        for user, themes in enumerate(histories)
        for t in themes
    ]
    assert_valid_segments(events_frame(spark, events))


def test_flags_bots_but_not_humans(spark):
    rng = random.Random(0)
    human_gaps = {
        f"person {num_gaps}": [rng.expovariate(1 / 40) for _ in range(num_gaps)]
        for num_gaps in range(80)
    }
    human_gaps |= {
        "double click": [1, 1, 1],
        "resender": [0] * 90,
        PLACEHOLDER_DEVICE: [1] * 200,
    }
    bot_gaps = {
        "fast": [1] * 50,
        "jittery": [rng.uniform(3, 5) for _ in range(50)],
        "fast but erratic": [rng.uniform(0.1, 2) for _ in range(100)],
        "slow": [300] * 100,
        "daily": ([2] * 10 + [86_400]) * 5,
    }
    events_df = events_frame(
        spark,
        [{"event_time": START}]
        + [
            {"device_id": device, "event_time": at(seconds=second)}
            for device, gaps in (human_gaps | bot_gaps).items()
            for second in accumulate(gaps, initial=0)
        ],
    )
    scores_df = score_devices(events_df)
    rows = scores_df.collect()
    assert {row.device_id: row.events for row in rows} == {
        d: len(gaps) + 1 for d, gaps in (human_gaps | bot_gaps).items()
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.device_id for row in rows if row.is_automated} == bot_gaps.keys()
    bot_event_count = sum(len(gaps) + 1 for gaps in bot_gaps.values())
    totals_df = (
        count_human_and_bot_events(events_df, scores_df)
        .groupBy()
        .sum("human_events", "automated_events")
    )
    assert_same_rows(
        totals_df, [(events_df.count() - bot_event_count, bot_event_count)]
    )


def test_counts_bot_events_separately_by_date_theme_and_event_id(spark):
    bot_events = [
        {
            "device_id": "s",
            "event_time": at(seconds=second),
            "event_id": "ab"[second % 2],
        }
        for second in range(60)
    ]
    human_events = [
        {"device_id": "p", "event_time": START, "event_id": "a"},
        {"event_time": at(days=1), "event_theme": "t"},
        {},
    ]
    events_df = events_frame(spark, bot_events + human_events)
    assert_same_rows(
        count_human_and_bot_events(events_df, score_devices(events_df)),
        [
            (START.date(), None, "a", 1, 30),
            (START.date(), None, "b", 0, 30),
            (at(days=1).date(), "t", None, 1, 0),
        ],
    )
