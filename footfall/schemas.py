"""Explicit schemas for the input tables. No schema is inferred at runtime."""

from collections.abc import Iterable

# Columns of the behaviour table, in table order. CDC messages use the same field names.
EVENT_FIELDS = (
    "id",
    "biz_sys",
    "terminal",
    "net_addr",
    "net_addr_spare1",
    "net_addr_spare2",
    "event_theme",
    "event_id",
    "event_time",
    "event_subject",
    "event_subject_spare1",
    "event_subject_spare2",
    "event_target",
    "event_target_spare1",
    "event_target_spare2",
    "event_target_spare3",
    "event_target_spare4",
    "extend1",
    "extend2",
    "extend3",
    "extend4",
    "extend5",
    "create_time",
    "update_time",
    "target_content",
    "uuid",
    "user_source",
    "user_location",
    "page_url",
    "net_type",
    "phone_model",
    "page_id",
    "app_version",
    "extend6",
    "extend7",
    "referrer",
    "user_agent",
    "device_id",
    "download_channel",
)
TIME_FIELDS = ("event_time", "create_time", "update_time")
TEXT_FIELDS = tuple(name for name in EVENT_FIELDS if name not in TIME_FIELDS)

# Fields of the warehouse's advisory group tables, in the order they appear in each delimited line.
GROUP_FIELDS = (
    "year_month",
    "college",
    "org_flow_type",
    "region",
    "team",
    "group_a",
    "employee_id",
)
TEAM_KEY = ("college", "region", "team")

PARTITION_KEY = ("topic", "partition_id")
RECORD_KEY = (*PARTITION_KEY, "record_offset")
RECORD_FIELDS = (*RECORD_KEY, "record_time", "record_key", "record_value")
POSITION_KEY = (*PARTITION_KEY, "groupid")


def event_schema(fields: Iterable[str] = EVENT_FIELDS) -> str:
    """Return the DDL schema string for the given event columns."""
    return ", ".join(
        f"{name} {'timestamp_ntz' if name in TIME_FIELDS else 'string'}"
        for name in fields
    )


RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, "
    "record_time timestamp_ntz, record_key string, record_value string"
)
POSITION_SCHEMA = (
    "topic string, partition_id bigint, groupid string, next_offset bigint"
)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "event_messages": RECORD_SCHEMA,
    "text_messages": RECORD_SCHEMA,
    "event_history": event_schema(),
    "consumer_offsets": POSITION_SCHEMA,
    "offset_commits": (
        "commit_id bigint, groupid string, topic string, partition_id bigint, "
        "from_offset bigint, until_offset bigint, batch_time timestamp_ntz"
    ),
    "group_status_lines": LINE_SCHEMA,
    "group_detail_lines": LINE_SCHEMA,
    "stored_event_counts": "event_date date, event_theme string, event_id string, event_count bigint",
    "stored_login_counts": "event_date date, login_on_num bigint, sign_up_num bigint",
}
