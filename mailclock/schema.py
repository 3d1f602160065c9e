"""Schemas of the library's input and output tables."""

from __future__ import annotations

FEATURES = ("x1", "x2", "x3")

TRAIN, TEST = SPLITS = ("train", "test")

# Maximum e-mails per customer in the wide history; slot j has send time ts<j> and open time to<j>.
MAX_SLOTS = 15
SLOTS = range(1, MAX_SLOTS + 1)
CLOCK_COLUMNS = tuple(f"{prefix}{slot}" for prefix in ("ts", "to") for slot in SLOTS)

# CSV export column types, excluding the clock columns TS<j> and TO<j>.
EXPORT_TYPES = {"X1": "DOUBLE", "X2": "DOUBLE", "X3": "INT", "M": "INT"}

# Schema of the train and test tables, which have one row per e-mail.
PREPARED_TYPES = {
    "customer_id": "BIGINT",
    "x1": "DOUBLE",
    "x2": "DOUBLE",
    "x3": "INT",
    "open_minute": "INT",
    "open_hour": "INT",
    "delay": "INT",
    "open_block": "INT",
    "fast_responder": "INT",
    "n_sent": "INT",
}
PREPARED_COLUMNS = tuple(PREPARED_TYPES)

# The prepared columns plus slot, which forms a composite key with customer_id.
KEYED_EMAIL_COLUMNS = ("customer_id", "slot", *PREPARED_COLUMNS[1:])

_FEATURES_DDL = "x1 DOUBLE, x2 DOUBLE, x3 INT"
_CLOCKS_DDL = ", ".join(f"{name} STRING" for name in CLOCK_COLUMNS)
_LOG_TIMES_DDL = "logged_at TIMESTAMP, received_at TIMESTAMP"

TABLE_SCHEMAS = {
    "mail_history": f"customer_id BIGINT, {_FEATURES_DDL}, m INT, {_CLOCKS_DDL}",
    "export_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "labelled_emails": (
        f"customer_id BIGINT, split STRING, {_FEATURES_DDL}, n_sent INT,"
        " open_minute INT, open_block INT, fast_responder INT"
    ),
    "recipients": f"customer_id BIGINT, {_FEATURES_DDL}",
    "mail_sends": f"customer_id BIGINT, slot BIGINT, sent_clock STRING, {_LOG_TIMES_DDL}",
    "mail_opens": f"customer_id BIGINT, slot BIGINT, open_clock STRING, {_LOG_TIMES_DDL}",
    "send_plans": (
        "plan_id BIGINT, customer_id BIGINT, policy STRING, prediction DOUBLE, planned_at TIMESTAMP"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as ``"id BIGINT, name STRING"``."""
    return [column.split()[0] for column in schema.split(",")]
