"""Explicit schemas for the input tables. Schemas are never inferred from data."""

from collections.abc import Iterable

# Tracker hit fields, in the order they are stored in the text archive.
TRACKER_FIELDS = (
    "servertime",
    "fronttime",
    "ip",
    "guid",
    "userid",
    "platform",
    "biztype",
    "logtype",
    "referurl",
    "curpageurl",
    "pagelevelid",
    "viewid",
    "viewparam",
    "clickid",
    "clickparam",
    "os",
    "display",
    "downchann",
    "appversion",
    "devicetype",
    "nettype",
    "coordinate",
    "hserecomkey",
    "hseextend",
    "hseepread",
    "searchengine",
    "keyword",
    "chansource",
    "search",
    "platformid",
    "appid",
)

# The archive is partitioned by day, hour and ten-minute slot.
ARCHIVE_PARTITION_COLUMNS = ("days", "hours", "ten_min")
ARCHIVE_COLUMNS = TRACKER_FIELDS + ARCHIVE_PARTITION_COLUMNS

MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")
ARRIVAL_ORDER_COLUMNS = ("arrived_at", *MESSAGE_ID_COLUMNS)
MESSAGE_COLUMNS = (*MESSAGE_ID_COLUMNS, "arrived_at", "payload")

# Member profile: advisor, phone number, member and user tiers, photo, child's age in months,
# loyalty points, home store and nickname.
PROFILE_COLUMNS = (
    "userid",
    "fmanager",
    "phonenumber",
    "fmemberlevel",
    "fuserlevel",
    "fphoto",
    "fsbabyage",
    "fcostscoreaccountpoints",
    "storeid",
    "fnickname",
)


def string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema that declares every given column as a string."""
    return ", ".join(f"{name} string" for name in names)


def column_names(schema: str) -> list[str]:
    """Extract the column names from a DDL schema. Only simple types are supported."""
    return [column.split()[0] for column in schema.split(",")]


MESSAGES = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp, payload string"
)
DECODED_MESSAGES = f"{MESSAGES}, is_event boolean, {string_columns_ddl(TRACKER_FIELDS)}"
LINES = "line_id bigint, arrived_at timestamp, line string"
ARCHIVE = string_columns_ddl(ARCHIVE_COLUMNS)
ARCHIVE_LINES = string_columns_ddl(("line", *ARCHIVE_PARTITION_COLUMNS))
PROFILES = string_columns_ddl(PROFILE_COLUMNS)
PROFILE_UPDATES = f"update_id bigint, updated_at timestamp, removed boolean, {PROFILES}"
STORES = "storeid string, latitude string, longitude string"
VERDICTS = "ip string, abusive int, holdout boolean"

# One row per online member per day (dt): profile, last-seen time (time), in-store flag (isornot)
# and age band (usertyper).
PRESENCE = (
    "userid string, fmanager string, phonenumber string, fmemberlevel string, fphoto string, "
    "fcostscoreaccountpoints string, storeid string, time string, isornot int, state int, "
    "usertyper string, fuserlevel string, dt string, fnickname string"
)

TABLES = {
    "tracker_messages": MESSAGES,
    "tracker_archive": ARCHIVE,
    "archive_lines": ARCHIVE_LINES,
    "member_profiles": PROFILES,
    "profile_updates": PROFILE_UPDATES,
    "store_locations": STORES,
    "presence_details": PRESENCE,
    "ip_verdicts": VERDICTS,
    "sensor_lines": LINES,
    "text_lines": LINES,
}
