"""Tests that sketches and iterative algorithms stay within their documented error bounds."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from footfall.plans.journeys.pages import page_importance, page_signup_probability
from footfall.plans.sketches.audiences import (
    approx_distinct_devices,
    approx_theme_audience_overlap,
)
from footfall.plans.sketches.traffic import (
    approx_delay_percentiles,
    approx_heavy_addresses,
)
from footfall.schemas import RECORD_SCHEMA
from tests.compare import query_duckdb
from tests.samples import events_frame, write_parquet


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset whose cardinality exceeds every sketch's capacity, with addresses near the heavy-hitter threshold."""
    data_dir = tmp_path_factory.mktemp("crowded")
    spark.range(300_000).selectExpr(
        "timestamp_ntz '2024-03-09 00:00:00' + id * interval 1 second AS create_time",
        "create_time - pmod(hash(id), 100000) * interval '0.001' second AS event_time",
        "string(id % 3) AS event_theme",
        "string(pmod(hash(id, 1), 120000)) AS event_subject",
        "string(pmod(hash(id, 2), 200000)) AS device_id",
        "CASE WHEN id % 200 = 0 THEN 'just-in' WHEN id % 1001 < 4 THEN 'just-out' "
        "WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS net_addr",
    ).unionByName(events_frame(spark, []), allowMissingColumns=True).write.parquet(
        f"{data_dir}/event_history.parquet"
    )
    write_parquet(data_dir / "event_messages.parquet", RECORD_SCHEMA, [])
    return str(data_dir)


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd", "typical"])
def graph_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def test_distinct_devices(spark, sketched_dir):
    expected = query_duckdb(
        sketched_dir,
        """
        SELECT grain, period_start, event_theme, count(*), count(DISTINCT device_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([event_date, CAST(date_trunc('week', event_date) AS DATE), NULL]) AS period_start
            FROM history WHERE event_time IS NOT NULL AND device_id <> ''
        )
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:3]: row for row in approx_distinct_devices(spark, sketched_dir).collect()
    }
    assert len(estimates) == len(expected)
    for *key, event_count, device_count in expected:
        assert estimates[tuple(key)][3:] == (
            event_count,
            pytest.approx(device_count, rel=0.05, abs=2),
        )


def test_audience_overlap(spark, sketched_dir):
    query = "SELECT event_theme, list(event_subject) FROM history WHERE event_theme <> '' AND event_subject <> ''"
    audiences = {
        theme: set(users)
        for theme, users in query_duckdb(sketched_dir, f"{query} GROUP BY ALL")
    }
    rows = sorted(approx_theme_audience_overlap(spark, sketched_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for theme_a, theme_b, union_size, intersection_size in rows:
        expected = len(audiences[theme_a] | audiences[theme_b]), len(
            audiences[theme_a] & audiences[theme_b]
        )
        assert 0 <= intersection_size <= union_size and (
            union_size,
            intersection_size,
        ) == pytest.approx(expected, abs=max(2, 0.05 * expected[0]))


def test_delay_percentiles(spark, sketched_dir):
    expected = query_duckdb(
        sketched_dir,
        """
        SELECT CAST(create_time AS DATE), terminal, list((epoch_us(create_time) - epoch_us(event_time)) / 1e6)
        FROM history WHERE event_time IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row for row in approx_delay_percentiles(spark, sketched_dir).collect()
    }
    assert len(estimates) == len(expected)
    for day, terminal, delays in expected:
        row, ranks = estimates[day, terminal], np.arange(1, len(delays) + 1)
        assert row.events == len(delays) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (
                estimate
                in np.sort(delays)[
                    abs(ranks - quantile * len(delays)) <= 0.005 * len(delays) + 1
                ]
            )


def test_heavy_hitter_addresses(spark, sketched_dir):
    exact_counts = dict(
        query_duckdb(
            sketched_dir,
            "SELECT net_addr, count(*) FROM history WHERE net_addr <> '' GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    rows = approx_heavy_addresses(spark, sketched_dir).collect()
    assert {row.net_addr for row in rows} >= {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    }
    for address, estimated_count, total_events in rows:
        assert total_events == total and exact_counts[address] >= 0.004 * total
        assert abs(estimated_count - exact_counts[address]) <= 0.001 * total


def test_page_importance(spark, graph_dir):
    links = query_duckdb(
        graph_dir,
        """
        SELECT regexp_extract(referrer, '^[^?#]*') AS source, regexp_extract(page_url, '^[^?#]*') AS target
        FROM history WHERE source <> '' AND target <> '' AND source <> target
        """,
    )
    urls = sorted({url for link in links for url in link})
    adjacency = np.zeros((len(urls), len(urls)))
    for source, target in links:
        adjacency[urls.index(target), urls.index(source)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.matrix_power(
        0.85 * adjacency / adjacency.sum(axis=0) + 0.15 / len(urls), 512
    )[:, 0]
    in_degrees = Counter(target for _, target in links)
    expected = [
        (url, pytest.approx(score, rel=1e-3), in_degrees[url])
        for url, score in zip(urls, scores)
    ]
    rows = sorted(page_importance(spark, graph_dir).collect())
    assert rows == expected and sum(row.score for row in rows) == pytest.approx(1)


def test_sign_up_probability(spark, graph_dir):
    transitions = query_duckdb(
        graph_dir,
        """
        SELECT page_id, lead(event_time) OVER later <= event_time + INTERVAL 30 MINUTE,
            lead(is_sign_up) OVER later, lead(page_id) OVER later
        FROM history
        WHERE event_time IS NOT NULL AND device_id <> '' AND (is_sign_up OR page_id <> '')
        WINDOW later AS (PARTITION BY device_id ORDER BY event_time, id NULLS FIRST, page_id NULLS FIRST, is_sign_up)
        QUALIFY NOT is_sign_up
        """,
    )
    counts = Counter(page for page, *_ in transitions)
    pages = sorted(counts)
    coefficients = np.diag([float(counts[page]) for page in pages])
    sign_up_counts = np.zeros(len(pages))
    for page, same_session, next_is_sign_up, next_page in transitions:
        if same_session and next_is_sign_up:
            sign_up_counts[pages.index(page)] += 1
        elif same_session:
            coefficients[pages.index(page), pages.index(next_page)] -= 1
    probabilities = np.linalg.solve(coefficients, sign_up_counts)
    expected = [
        (page, counts[page], pytest.approx(probability, rel=1e-3))
        for page, probability in zip(pages, probabilities)
    ]
    assert sorted(page_signup_probability(spark, graph_dir).collect()) == expected
