"""Tests for text table round trips and record salvage from malformed messages. All test data is synthetic."""

import json
from itertools import product

from footfall.operators.bounded import create_local_dataframe
from footfall.operators.decode import classify_records, filter_rejected
from footfall.plans.detail.salvage import salvage_records
from footfall.plans.teams.join import join_group_folders
from footfall.sinks.files import replace_text_table
from footfall.sources.text import read_text_table
from tests.compare import assert_same_rows
from tests.samples import BROKEN_MESSAGES, message, records_frame


def salvaged(spark, values, *columns):
    return salvage_records(
        filter_rejected(classify_records(records_frame(spark, values), ["id"]))
    ).select(*columns)


def test_text_table_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(5)
            for chars in product("\\\x01\n\rNnbs", repeat=size)
        ),
    ]
    rows = [(text, text, len(text or "")) for text in texts]
    path = replace_text_table(
        create_local_dataframe(spark, rows, "a string, b string, size int"),
        str(tmp_path),
        "t",
        "size",
    )
    assert_same_rows(
        read_text_table(spark, path, "a string, b string", "size int"), rows
    )


def test_group_join_handles_lines_with_missing_or_extra_fields(spark, tmp_path):
    def write_text_folder(name, *lines):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_text("\n".join(lines).replace("|", "\x01"))
        return str(tmp_path / name)

    status_dir = write_text_folder(
        "status",
        "01|art|f|r|t|g|e",
        "02|art|f|\\N|t||",
        "03|art|f|r",
        "",
        "04|law|f|r|t|g|e",
    )
    detail_dir = write_text_folder(
        "detail",
        "05|art|f|r|t|g|e|more",
        "05|art|f|r|t",
        "05|art|f|\\N|t|g|e",
        "05|art|f|r",
    )
    expected = [("01", "art"), ("01", "art"), ("02", "art"), ("03", None)]
    assert_same_rows(join_group_folders(spark, status_dir, detail_dir, "art"), expected)


def test_salvage_recovers_only_complete_fields_at_every_truncation_point(spark):
    rows = [
        {"id": 120, "uuid": 'a",}\\', "extend5": {"k": "}"}},
        {"uuid": None, "id": "7", "extend5": -1.5},
    ]
    payload = message(*rows)

    def iter_complete_fields(element_no, cutoff):
        for name, value in rows[element_no].items():
            field_json = json.dumps({name: value})[1:-1]
            if (
                value is not None
                and payload.index(field_json) + len(field_json) < cutoff
            ):
                yield name, (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, separators=",:")
                )

    expected = [
        (cutoff, element_no, fields["id"], fields.get("uuid"), fields.get("extend5"))
        for cutoff, element_no in product(range(len(payload)), range(len(rows)))
        if "id" in (fields := dict(iter_complete_fields(element_no, cutoff)))
    ]
    truncated_payloads = [payload[:cutoff] for cutoff in range(len(payload))]
    assert_same_rows(
        salvaged(
            spark,
            truncated_payloads,
            "record_offset",
            "element_no",
            "id",
            "uuid",
            "extend5",
        ),
        expected,
    )


def test_salvage_handles_nested_values_and_change_type_in_any_position(spark):
    values = [
        '{"data":[{"extend5":[1],"id":"1","extend4":{"a":{"b":[{}]}}},{"id":"2","extend5":[3,',
        '{"type":"DELETE","old":[{"id":"0"}],"data":[{"id":"3","extend5":"x',
        '{"data":[{"id":"4"}],"type":"UPDATE","old":[{"id":"5",',
    ]
    assert_same_rows(
        salvaged(spark, values, "id", "change_type", "extend5", "extend4"),
        [
            ("1", None, "[1]", '{"a":{"b":[{}]}}'),
            ("2", None, None, None),
            ("3", "DELETE", None, None),
            ("4", "UPDATE", None, None),
        ],
    )


def test_salvage_skips_valid_messages_and_rows_without_id(spark):
    values = [
        *BROKEN_MESSAGES,
        message({"id": "good"}),
        message(None, {"uuid": "no id"}),
    ]
    expected = [
        ("bad_json", "1"),
        ("bad_json", "1"),
        ("bad_element", "2"),
        ("bad_element", "5"),
    ]
    assert_same_rows(salvaged(spark, values, "damage", "id"), expected)


def test_salvage_recovers_all_rows_from_large_truncated_message(spark):
    rows = [
        {"id": str(i), "target_content": '"\\' * (50_000 if i == 0 else 1)}
        for i in range(3000)
    ]
    assert_same_rows(
        salvaged(spark, [message(*rows)[:-5]], "id", "target_content"),
        map(dict.values, rows),
    )
