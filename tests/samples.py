"""Helpers for building small input tables. All data, including the malformed messages, is synthetic."""

import json
import os
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.operators.bounded import create_local_dataframe
from footfall.schemas import EVENT_FIELDS, RECORD_SCHEMA, TABLE_SCHEMAS, event_schema

# One hour before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 1, 0)

LOGIN = {"event_id": "ztxx_dl", "extend7": "SUCCESS"}
FAILED_LOGIN = {"event_id": "ztxx_dl", "extend7": "FAIL"}
SIGN_UP = {"event_id": "ztxx_zc", "event_target_spare1": "SUCCESS"}

BROKEN_MESSAGES = [
    None,
    "",
    "ping",
    "null",
    "{}",
    '[{"data":[{"id":"1"}]}]',
    '{"data":[{"id":"1"}],"type":"INS',
    '{"data":[{"id":"1"}],"type":"INSERT"} and more',
    '{"data":null,"type":"ALTER"}',
    '{"data":"[{}]","type":"INSERT"}',
    '{"data":{"id":"1"},"type":"INSERT"}',
    '{"Data":[{"id":"1"}]}',
    '{"data":[],"type":"INSERT"}',
    '{"data":[null,{"id":"2"}],"type":"DELETE"}',
    '{"data":["{\\"id\\":\\"3\\"}",[{"id":"4"}],7,{"id":"5"}],"type":"UPDATE"}',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**delta: float) -> datetime:
    return START + timedelta(**delta)


def events_frame(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Create an events DataFrame, filling unspecified fields with null."""
    return create_local_dataframe(spark, map(event_row, events), event_schema())


def event_row(event: Mapping) -> list:
    return [event.get(name) for name in EVENT_FIELDS]


def message(*events: Mapping, kind: str = "INSERT") -> str:
    return json.dumps({"data": events, "type": kind}, default=str)


def records(
    values: Iterable[str | None],
    first_offset: int = 0,
    partition: int = 0,
    topic: str = "t",
) -> list:
    return [
        (topic, partition, first_offset + i, START, None, value)
        for i, value in enumerate(values)
    ]


def records_frame(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(spark, records(values), RECORD_SCHEMA)


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def append_file(
    folder: Path, rows: Iterable[Sequence], schema: str = RECORD_SCHEMA
) -> None:
    """Add a Parquet file that a file stream on ``folder`` will read after all existing files."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    staging_path = folder / f"_part-{file_index}"
    write_parquet(staging_path, schema, rows)
    os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
    staging_path.rename(folder / f"part-{file_index}.parquet")


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    return write_tables(folder, **odd_tables(seed))


def odd_tables(seed: int = 0) -> dict[str, list]:
    """Generate tables from low-cardinality values so that ties, duplicates and boundary cases are common."""
    rng = random.Random(seed)
    history = [event_row(_random_event(rng)) for _ in range(900)]
    events = [_random_event(rng) for _ in range(700)]
    values = [_random_message(rng, event) for event in events] + BROKEN_MESSAGES * 2
    texts = [
        None,
        "",
        " ",
        "   ",
        "a",
        " a",
        "a  b ",
        "A a\ta",
        "é e\u0301",
        "a\u3000b \t",
        "a a a",
    ]
    event_log = _random_log_records(
        rng, ["event_detail", "event_mirror"], values + values[:1] * 200
    )
    text_log = _random_log_records(rng, ["test", "notes"], rng.choices(texts, k=200))
    log = event_log + text_log + [("retired", 0, 5)]
    consumer_offsets = {
        (topic, partition, group): rng.choice(
            [offset, offset + 1, offset, None, 1, 2**40]
        )
        for group in ("SparkKafkaDemo", "commerce-consumer-group", "sparkkafkademo")
        for topic, partition, offset, *_ in rng.sample(event_log, 7)
        + rng.sample(text_log, 7)
        + log[-1:]
    }
    commits = [
        (i * 5000, rng.choice("gh"), topic, partition, offset + rng.choice([-1, 0, 1]))
        + (offset + rng.choice([-3, 0, 1, 1, 5, 20_000, 90_000]), START)
        for i, (topic, partition, offset, *_) in enumerate(
            rng.choices(log[::25], k=150) + log[-1:]
        )
    ]
    days = [START.date(), START.date() + timedelta(days=7), date(2020, 2, 29)]
    return {
        "event_history": history
        + history[:1] * 450
        + rng.sample(history, 60)
        + _random_sales(random.Random(seed)),
        "event_messages": event_log,
        "text_messages": text_log,
        "consumer_offsets": [
            (*key, offset) for key, offset in consumer_offsets.items()
        ],
        "offset_commits": commits,
        "group_status_lines": _random_lines(rng, 120),
        "group_detail_lines": _random_lines(rng, 400),
        "stored_event_counts": [
            (day, theme, event_type, rng.randrange(4))
            for day in days
            for theme in (None, "", "null", "home", "home ", "o'k")
            for event_type in (None, "view")
        ],
        "stored_login_counts": [
            (day, rng.randrange(9), rng.randrange(9)) for day in days
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice(
        [0, 0, 0, 0, 0, 0, 1, 2, 6, 7, 8, 22, 29, 30, 31, -19_792, -19_793]
    )
    return at(
        days=days,
        minutes=rng.choice([0, 0, 5, 10, 30, 60, 90, 120]),
        microseconds=rng.choice([0, 0, 1, -1]),
    )


def _random_event(rng: random.Random) -> dict:
    def random_text(*values: str) -> str | None:
        return rng.choice([None, "", *values, *values])

    def random_url() -> str | None:
        page = rng.choice(
            [
                "https://a.example/",
                "HTTP://İB.Example:80/x",
                "x://",
                "page",
                "a://b://c",
            ]
        )
        query = rng.choice(
            [
                "",
                "?utm_campaign=",
                "?a=?&utm_campaign=B%20&utm_campaign=c#d",
                "#?utm_campaign=e",
            ]
        )
        return random_text(page + query, page + "?xutm_campaign=f&utm_campaign")

    user_id = rng.choice([0, 0, 0, 1, 2, rng.randrange(60)])
    return {
        "id": random_text(str(rng.randrange(400)), str(rng.randrange(400))),
        "uuid": random_text(f"e{rng.randrange(30)}", f"e{rng.randrange(900)}"),
        "event_time": rng.choice([None, *[_random_timestamp(rng)] * 15]),
        "create_time": rng.choice(
            [None, _random_timestamp(rng), at(seconds=rng.random())]
        ),
        "update_time": rng.choice([None, START, _random_timestamp(rng)]),
        "biz_sys": random_text("portal"),
        "terminal": random_text("ios", "pc"),
        "net_addr": random_text("192.0.2.1", f"2001:db8::{rng.randrange(300)}"),
        "event_theme": random_text("home", "home ", "Home", "null", "o'k", "直播"),
        "event_id": random_text("ztxx_dl", "ztxx_dl", "ztxx_zc", "view", "play"),
        "event_subject": random_text(*[f"u{user_id}"] * 2),
        "device_id": random_text(
            f"d{user_id}", f"d{user_id + 1}", f"u{user_id}", "0000000000000000"
        ),
        "event_target": random_text(f"t{rng.randrange(30)}", "\uff5e", "\U0001f600"),
        "event_target_spare1": random_text("SUCCESS", "注册成功", "success"),
        "event_target_spare2": random_text("SUCCESS", "注册成功", "FAIL"),
        "extend1": random_text("E1", "E2", "\\N", "nobody"),
        "extend7": random_text("SUCCESS", "FAIL"),
        "target_content": random_text('it\'s "quoted"\n\\ {\U0001f600}'),
        "user_source": random_text("mail", "ad", "Ad"),
        "user_location": random_text("\uff5e", "\U0001f600"),
        "page_id": random_text("home", "list", f"post{rng.randrange(20)}"),
        "page_url": random_url(),
        "referrer": random_url(),
        "app_version": random_text("1.0", "2.0"),
        "download_channel": random_text("store", "site"),
    }


def _random_sales(rng: random.Random) -> list:
    def random_sale() -> dict:
        return _random_event(rng) | {
            "event_id": rng.choice(
                ["course_view", "cart_add", "order_submit", "order_pay", "order_pay"]
            ),
            "extend3": rng.choice(
                [
                    None,
                    "",
                    "799.00",
                    "799",
                    "0.125",
                    "12345678901",
                    "-1",
                    "1e3",
                    " 5",
                    "free",
                    "9" * 30,
                ]
            ),
            "extend7": rng.choice([None, "FAIL", "SUCCESS", "SUCCESS"]),
        }

    sales = [event_row(random_sale()) for _ in range(400)]
    return sales + sales[:40]


def _random_message(rng: random.Random, event: dict) -> str:
    event_time_str = str(event["event_time"])
    dirty_fields = [
        {"event_time": event_time_str.replace(" ", "T") + "Z"},
        {
            "event_time": rng.choice(
                [
                    "",
                    "n/a",
                    "2024-02-30 01:00:00",
                    "2024-03-10",
                    f"{START}+02:00",
                    f"{START}\n",
                ]
            )
        },
        {"create_time": 1713600000000},
        {"id": 17, "extend4": True, "extend5": {"z": 1, "a": ["b"]}},
        {"pageId": "home", "trace": {"event_id": "relay"}},
    ]
    row = {
        name: value
        for name, value in event.items()
        if value is not None or rng.random() < 0.5
    }
    rows = [
        {**row, **rng.choice(dirty_fields + [{}] * 20)},
        *rng.choice([[], [], [], [_random_event(rng)], [0, {"id": "9"}]]),
    ]
    return message(
        *rows, kind=rng.choice(["INSERT", "INSERT", "UPDATE", "DELETE", "insert"])
    )


def _random_log_records(
    rng: random.Random, topics: Sequence[str], values: Sequence[str | None]
) -> list:
    end_offsets = {
        (topic, partition): [0, 16_380, 2**32][partition]
        for topic in topics
        for partition in range(3)
    }
    log = []
    for value in values:
        partition = rng.choice(list(end_offsets))
        timestamp = at(
            days=rng.choice([0] * 20 + [1]),
            minutes=len(log) // 3,
            seconds=rng.choice([-70, 0, 4.999, 5]),
        )
        log.append(
            (
                *partition,
                end_offsets[partition],
                timestamp,
                rng.choice([None, "", "k", "K", "k"]),
                value,
            )
        )
        end_offsets[partition] += rng.choice([1] * 12 + [2, 7, 16_384, 40_000])
    rng.shuffle(log)
    return log


def _random_lines(rng: random.Random, count: int) -> list:
    def random_line() -> str:
        fields = [
            rng.choice(
                [
                    "202311",
                    "202312",
                    "202401",
                    "202403",
                    "202404",
                    "202413",
                    "2024-03",
                    "\\N",
                    "",
                ]
            ),
            rng.choice(["设计学院", "设计学院", "设计学院 ", "\\N"]),
            "paid",
            rng.choice(["north", ""]),
            rng.choice(["a", "a", "\\N", f"team{rng.randrange(90)}"]),
            '"g',
            rng.choice(["E1", "E2", f"E{rng.randrange(40)}", "", "\\N"]),
            "extra",
        ]
        return "\x01".join(fields[: rng.choice([7] * 12 + [0, 2, 4, 5, 8])])

    return [(f"part-{i % 3}", i // 3 + 1, random_line()) for i in range(count)]
