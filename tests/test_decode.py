"""Tests for decoding CDC messages. All messages, including the malformed ones, are synthetic."""

import json
from datetime import datetime

from footfall.operators.decode import (
    filter_accepted,
    classify_records,
    decode_elements,
    decode_first,
)
from footfall.plans.detail.merge import parse_change_feed
from footfall.plans.detail.messages import detect_schema_drift
from footfall.schemas import EVENT_FIELDS
from tests.compare import assert_same_rows
from tests.samples import message, records_frame


def decoded(spark, values, column, fields):
    return dict(
        classify_records(records_frame(spark, values), fields)
        .select("record_value", column)
        .collect()
    )


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "null_value",
        "": "bad_json",
        "  ": "bad_json",
        "null": "bad_json",
        '""': "bad_json",
        '[{"data":[{}]}]': "bad_json",
        '{"data":[{}],"ts":1': "bad_json",
        '{"data":[{}]}}': "bad_json",
        '{"data":[{}]}]}': "bad_json",
        '{"data":[{}]},{}': "bad_json",
        '{"data":[{}]}{"data":[{}]}': "bad_json",
        '{"data":[{"id":"1"}]},{"_end":""}]} junk': "bad_json",
        '{"data":[{1.5:2.5}]}': "bad_json",
        '{"data":[{}],}': "bad_json",
        "{'data':[{}]}": "bad_json",
        '{"data":[{"other":NaN}]}': "bad_json",
        '{"data":[{"other":"\\q"}]}': "bad_json",
        '{"data":[{"other":"line\nbreak"}]}': "bad_json",
        '{"data":[1],"ts":': "bad_json",
        "{}": "no_data",
        '{"DATA":[{}]}': "no_data",
        '{"data":null}': "no_data",
        '{"data":""}': "no_data",
        '{"data":"[{}]"}': "no_data",
        '{"data":{"id":"1"}}': "no_data",
        '{"old":{"data":[{}]}}': "no_data",
        '{"data":[ ]}': "empty_data",
        '{"data":[null,{}]}': "bad_element",
        '{"data":["{}"]}': "bad_element",
        '{"data":[[{}]]}': "bad_element",
        '{"data":[{}]}': None,
        ' {"type":[],"data" : [{}, 1, "x"]}\n': None,
        '{"_corrupt":1,"_end":1,"data":[{}]}': None,
    }
    assert decoded(spark, expected_reasons, "reason", ["id"]) == expected_reasons


def generate_mutations(text):
    """Return variants of ``text`` that are truncated or have one character deleted, inserted or replaced."""
    splits = [
        (text[:index], text[index + num_deleted :])
        for index in range(len(text) + 1)
        for num_deleted in (0, 1, len(text))
    ]
    return {
        prefix + inserted + suffix
        for prefix, suffix in splits
        for inserted in ["", *'{}[]",:\\ \t0x-\x00\ufeff\xa0']
    }


def parse_with_python(text):
    """Return the rejection reason, if any, for the first element and the indices of elements that are JSON objects."""
    try:
        data = json.loads(text).get("data")
    except (ValueError, AttributeError):
        return "bad_json", []
    if not isinstance(data, list):
        return "no_data", []
    object_indices = [
        index for index, element in enumerate(data) if isinstance(element, dict)
    ]
    return (
        "empty_data" if not data else None if 0 in object_indices else "bad_element"
    ), object_indices


def test_mutated_message_classification_matches_strict_json_parser(spark):
    originals = [
        '{"old":[{"a":"\\""}],"data":[{"id":"1","b":[1.5]},{}],"type":"U"}',
        '{"data":["{}",[],"",{"id":2},null]}',
        '{"data":"","ts":{}}',
    ]
    expected = {
        text: parse_with_python(text)
        for original in originals
        for text in generate_mutations(original)
    }
    assert decoded(spark, expected, "reason", ["id"]) == {
        text: reason for text, (reason, _) in expected.items()
    }
    messages_df = records_frame(spark, expected)
    expected_elements = [
        (text, index) for text, (_, indices) in expected.items() for index in indices
    ]
    assert_same_rows(
        filter_accepted(decode_elements(messages_df, ["id"])).select(
            "record_value", "element_no"
        ),
        expected_elements,
    )
    assert_same_rows(
        detect_schema_drift(messages_df)
        .filter("field_name = 'page_id'")
        .select("elements"),
        [(len(expected_elements),)],
    )


def test_decodes_json_values_as_strings(spark):
    cases = {
        '"\\u4e2d \\"a\\" "': '中 "a" ',
        '""': "",
        "null": None,
        "10000060308": "10000060308",
        "-1.25": "-1.25",
        "true": "true",
        '{"z": 1, "a": ["b"]}': '{"z":1,"a":["b"]}',
        '{"p": 1.50, "q": ["[1.50]", -0, "\\"", 2E+3 ]}': '{"p":1.50,"q":["[1.50]",-0,"\\"",2E+3]}',
        '"a:1.50,"': "a:1.50,",
    }
    cases |= {
        number: number
        for number in (
            "199.00",
            "12345678.5",
            "0.0001",
            "1234567890123456789.25",
            "1e999",
            "-0",
        )
    }
    for suffix in ("", ", 0"):
        expected = {
            f'{{"data":[{{"ID":"x","id":{value}}}{suffix}]}}': text
            for value, text in cases.items()
        }
        assert decoded(spark, expected, "id", ["id"]) == expected


def test_parses_timestamps_without_timezone_conversion_and_nulls_invalid_values(spark):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59.1234567Z": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "2023-02-29 00:00:00": None,
        "0000-01-01 00:00:00": None,
        "2024-03-10 24:00:00": None,
        "2024-03-10 02:30:00+08:00": None,
        "2024-03-10 02:30": None,
        "2024-3-10 02:30:00": None,
        " 2024-03-10 02:30:00": None,
        "Apr 20, 2024 3:04:05 PM": None,
        1713600000000: None,
    }
    expected = {
        message({"event_time": raw_value}): timestamp
        for raw_value, timestamp in cases.items()
    }
    assert decoded(spark, expected, "event_time", ["event_time"]) == expected


def test_preserves_element_indices_when_skipping_non_objects(spark):
    value = (
        '{"type":"UPDATE","data":[null,{"id":1},"{\\"id\\":2}",[{"id":3}],{"id":4}]}'
    )
    elements_df = filter_accepted(
        decode_elements(records_frame(spark, [value]), ["id"])
    )
    assert_same_rows(
        elements_df.select("element_no", "change_type", "id"),
        [(1, "UPDATE", "1"), (4, "UPDATE", "4")],
    )


def test_slow_parse_path_preserves_long_strings(spark):
    text = '"\\\n😀 ' * 40_000
    events_df = decode_first(
        records_frame(spark, [message({"target_content": text}, 0)])
    )
    assert events_df.first().target_content == text


def test_filters_do_not_reparse_json(spark):
    def count_from_json_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    classified_df = classify_records(records_frame(spark, ["{}"]), ["id", "event_time"])
    assert count_from_json_calls(
        filter_accepted(classified_df).filter("id > '1' and event_time is not null")
    ) == count_from_json_calls(classified_df)


def test_schema_drift_distinguishes_issue_types(spark):
    row = dict.fromkeys(EVENT_FIELDS)
    del row["page_id"]
    row |= {
        "pageId": "a",
        "id": 1,
        "uuid": "1",
        "extend1": {"id": "~"},
        "event_time": "soon",
        "create_time": 5,
    }
    row |= {
        "referrer": '{"a": "b"}',
        'odd" :': "c",
        "update_time": "2024-01-01T00:00:00.5Z",
    }
    drift_df = detect_schema_drift(records_frame(spark, [message(row, None, row)]))
    assert_same_rows(
        drift_df.select("field_name", "issue", "elements"),
        [
            ("page_id", "missing", 2),
            ("pageId", "unknown", 2),
            ('odd" :', "unknown", 2),
            ("id", "not_text", 2),
            ("extend1", "not_text", 2),
            ("create_time", "not_text", 2),
            ("event_time", "bad_time", 2),
        ],
    )


def test_merge_quarantines_invalid_change_records(spark):
    values = [
        "ping",
        '{"type":"HEARTBEAT"}',
        '{"type":"DELETE"}',
        message({"id": "1"}, {}, {"id": None}),
        message({"id": "1"}),
        message({}, kind="ALTER"),
    ]
    quarantined_df = parse_change_feed(records_frame(spark, values))[1].select(
        "record_offset", "reason"
    )
    assert_same_rows(quarantined_df, [(0, "bad_json"), (2, "no_data"), (3, "no_id")])
