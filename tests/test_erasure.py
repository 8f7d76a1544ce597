"""Tests for user erasure: extracting requests, deleting the right rows and leaving the source table unchanged."""

import pytest

from footfall import cli
from footfall.functions.events import PLACEHOLDER_DEVICE
from footfall.operators.bounded import create_local_dataframe
from footfall.plans.detail.erasure import extract_erasure_requests, erase_users
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import BROKEN_MESSAGES, message, records_frame

SCHEMA = "event_subject string, device_id string, owner bigint"
ERASED_ROWS = [
    ("ann", "own", 1),
    ("bo", "own", 1),
    (None, "own", 2),
    ("", "own", 2),
    ("ann", "shared", 1),
    ("ann", PLACEHOLDER_DEVICE, 1),
    ("ann", "", 1),
    ("ann", None, 1),
]
RETAINED_ROWS = [
    ("Ann", "shared", 1),
    (None, "shared", 2),
    (None, "shared", 2),
    (None, "anonymous", 2),
    (None, "ann", 2),
    (None, PLACEHOLDER_DEVICE, 2),
    ("", "", 2),
    (None, None, None),
]


@pytest.fixture
def detail(spark):
    return create_local_dataframe(spark, ERASED_ROWS + RETAINED_ROWS, SCHEMA)


@pytest.fixture
def requests(spark):
    return create_local_dataframe(
        spark,
        [("ann",), ("ann",), ("bo",), ("unknown",), ("",), (None,)],
        "event_subject string",
    )


def test_extracts_requests_only_from_string_subjects_in_delete_messages(spark):
    rows = [
        {"event_subject": value}
        for value in ('a" b', "7", 8, 1.50, True, {"x": "y"}, "", None)
    ]
    values = [
        message(None, *rows, kind="DELETE"),
        message({"event_subject": "c"}, kind="delete"),
        *BROKEN_MESSAGES,
    ]
    assert_same_rows(
        extract_erasure_requests(records_frame(spark, values)), [('a" b',), ("7",)]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_erases_users_and_anonymous_rows_on_their_exclusive_devices(
    detail, requests, broadcast_rows
):
    retained_df = erase_users(detail, requests, broadcast_rows)
    assert_same_rows(retained_df, RETAINED_ROWS)
    assert ("BroadcastHashJoin" in get_physical_plan(retained_df)) == bool(
        broadcast_rows
    )


def test_erasure_recovers_from_interrupted_run_and_is_idempotent(
    spark, detail, requests, tmp_path, capsys
):
    def run_erasure(table_path):
        path_args = [
            "--detail",
            table_path,
            "--requests",
            f"{tmp_path}/requests",
            "--output",
            f"{tmp_path}/out",
        ]
        cli.main(["erase-users", *path_args, "--partition-by", "owner"])
        return capsys.readouterr().out.strip()

    detail.write.partitionBy("owner").parquet(f"{tmp_path}/detail")
    requests.write.parquet(f"{tmp_path}/requests")
    (tmp_path / "out" / "t_event_detail_v1" / "_temporary").mkdir(parents=True)
    first_output_path = run_erasure(f"{tmp_path}/detail")
    assert first_output_path.endswith("t_event_detail_v2")
    assert_same_rows(spark.read.parquet(first_output_path), RETAINED_ROWS)
    assert_same_rows(spark.read.parquet(run_erasure(first_output_path)), RETAINED_ROWS)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/detail"), ERASED_ROWS + RETAINED_ROWS
    )
