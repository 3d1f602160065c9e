"""Generators for small edge-case tables with many invalid values, ties and hot keys.

All data, including the malformed times and lines, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mailclock.schema import MAX_SLOTS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_START_TIME = datetime(2024, 1, 30, 23, tzinfo=UTC)
_SHARED_MAILBOX_ID = 7

EDGE_CASE_CLOCKS = [
    *(
        "-1:30",
        "-9:-9",
        "-0:10",
        "00:-5",
        "24:05",
        "99:99",
        "12:65",
        "06:75",
        "-1:99",
        "+7:+5",
    ),
    *(
        " 9:05",
        "9 : 5",
        "09.05",
        "09:05:33",
        "09:5",
        "09:5 ",
        "21：51",
        "08😀15",
        "08\n15",
    ),
    *(
        "9:05",
        " 09:05",
        "12:",
        "12",
        "",
        " ",
        "  :  ",
        "\t9:05",
        "09:5\n",
        "1.:05",
        "--:--",
    ),
    *("٠٩:٠٥", "früh", "1e:10", "10:3x", "10:30" + "x" * 3000, None),
]
_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]


def _format_clock(minute: int) -> str:
    return f"{minute % 1440 // 60:02d}:{minute % 60:02d}"


def _maybe_corrupt(
    rng: random.Random, value, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_clock_pair(
    rng: random.Random, is_fast_responder: bool
) -> list[str | None]:
    sent_minute = rng.randrange(1440)
    delay = (
        rng.choice([0, 1, 14, 15, 30, 59, 60, 61])
        if is_fast_responder
        else rng.randrange(1440)
    )
    return [
        _maybe_corrupt(rng, _format_clock(minute), EDGE_CASE_CLOCKS)
        for minute in (sent_minute, sent_minute + delay)
    ]


def _generate_features(rng: random.Random, invalid_rate: float) -> tuple:
    x1 = _maybe_corrupt(rng, rng.gauss(0, 1), [0.0, -0.0, 9.5], 0.2)
    x2 = _maybe_corrupt(rng, rng.gauss(0, 1), [0.15], 0.4)
    x3 = _maybe_corrupt(rng, rng.randrange(4), [-1, 9, 2**31 - 1], 0.03)
    return (
        _maybe_corrupt(rng, x1, _INVALID_NUMBERS, invalid_rate),
        _maybe_corrupt(rng, x2, _INVALID_NUMBERS, invalid_rate),
        _maybe_corrupt(rng, x3, [None], invalid_rate),
    )


def _generate_history(rng: random.Random) -> list[tuple]:
    rows = []
    for customer_id in [-(2**63), 2**63 - 1, *range(-20, 700, 3)]:
        n_emails, is_fast_responder = rng.randint(0, MAX_SLOTS), rng.random() < 0.4
        pairs = [_generate_clock_pair(rng, is_fast_responder) for _ in range(n_emails)]
        sends, opens = zip(*pairs, *[(None, None)] * (MAX_SLOTS - n_emails))
        m = _maybe_corrupt(rng, n_emails, [None, -3, 0, 1, 16, 64, 2**31 - 1])
        rows.append((customer_id, *_generate_features(rng, 0.05), m, *sends, *opens))
    return rows


def _generate_exports(rng: random.Random) -> list[tuple]:
    def build_header(slots) -> list[str]:
        return [
            "X1",
            "X2",
            "X3",
            "M",
            *(f"{prefix}{j}" for j in slots for prefix in ("TS", "TO")),
        ]

    edge_case_numbers = [
        *(
            "",
            "NaN",
            "nan",
            "+3",
            "-0",
            "007",
            "1.",
            ".5",
            "-1.5E+2",
            "1e999",
            "1e-999",
            " 1",
        ),
        *(
            "1 ",
            "Infinity",
            "0x1F",
            "1d",
            "1_0",
            "１",
            ".",
            "-",
            "1e",
            "2147483648",
            "-2147483648",
        ),
    ]
    headers = {
        "plain.csv": build_header(range(1, 16)),
        "Zero based.csv": build_header(range(3)),
        "sparse+é%20.csv": rng.sample(build_header([99, 10, 2]), 10),
        "header_only.csv": build_header([1]),
        "too_many.csv": build_header(range(16)),
        "no_slots.csv": build_header([]),
        "lower.csv": [name.lower() for name in build_header([1])],
        "unpaired.csv": [*build_header([1]), "TS2", "TO3"],
        "twice.csv": [*build_header([1]), "TS1", "TO1"],
        "no_x2.csv": ["X1", *build_header([1])[:1], *build_header([1])[2:]],
        "padded.csv": [*build_header([1]), "TS02", "TO02", "TS100", "TO100"],
        "trailing_comma.csv": [*build_header([1]), ""],
    }
    rows = [("null_header.csv", 1, None), ("null_header.csv", 2, "1,1,1,1,09:00,09:10")]
    rows += [("blank.csv", 1, ""), ("no_header.csv", 5, "1,1,1,1,09:00,09:10")]
    edge_case_clocks = [
        "NaN",
        *(clock or "" for clock in EDGE_CASE_CLOCKS if "\n" not in (clock or "")),
    ]
    for file_name, columns in headers.items():
        rows.append((file_name, 1, ",".join(columns)))
        for line_no in range(
            2, {"plain.csv": 400, "header_only.csv": 2}.get(file_name, 60), 2
        ):
            fields = [
                (
                    _maybe_corrupt(
                        rng, _format_clock(rng.randrange(1440)), edge_case_clocks
                    )
                    if column.startswith("T")
                    else _maybe_corrupt(
                        rng, str(rng.randrange(4)), edge_case_numbers, 0.15
                    )
                )
                for column in columns
            ]
            line = ",".join(fields)
            malformed_lines = [
                None,
                "",
                line[:9],
                f"{line},",
                line + line,
                ",".join(columns),
            ]
            rows.append(
                (file_name, line_no, _maybe_corrupt(rng, line, malformed_lines))
            )
    return rows


def _generate_labelled_emails(rng: random.Random) -> list[tuple]:
    rows = []
    for customer_index in range(300):
        features = _generate_features(rng, 0)
        fast_responder = int(
            features[0] + rng.gauss(0, 2) + (features[2] in (0, 3)) > 1
        )
        split = "train" if rng.random() < 0.7 else "test"
        for _ in range(rng.randint(1, 9)):
            minute = _maybe_corrupt(
                rng, rng.randrange(1440), [-1500, -60, 0, 1439, 1440, 2000]
            )
            day_part = 1 if 420 <= minute < 780 else 2 if 780 <= minute < 1440 else 0
            row = (
                customer_index % 280,
                split,
                *features,
                9,
                minute,
                day_part,
                fast_responder,
            )
            rows += [row] * _maybe_corrupt(rng, 1, [2, 3])
    return (
        rows
        + [(1000, split, 0.0, 0.15, 1, 9, 540, 1, 0) for split in ("train", "test")]
        * 400
    )


def _generate_logs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    sends, opens = [], []
    for customer_id in range(80):
        is_fast_responder = rng.random() < 0.5
        n_emails = 400 if customer_id == _SHARED_MAILBOX_ID else rng.randint(0, 19)
        for slot in rng.sample([*range(-2, 600), 2**40], n_emails):
            base_time = _START_TIME + timedelta(days=rng.randrange(40))
            for _ in range(_maybe_corrupt(rng, 1, [2, 3], 0.3)):
                for log, clock in zip(
                    (sends, opens), _generate_clock_pair(rng, is_fast_responder)
                ):
                    logged_at = base_time + timedelta(hours=rng.randrange(2))
                    key = (customer_id, slot)
                    if log is opens:
                        key = tuple(
                            _maybe_corrupt(rng, part, [None], 0.04) for part in key
                        )
                    for _ in range(_maybe_corrupt(rng, 1, [0, 2], 0.3)):
                        arrival_delay = timedelta(
                            days=_maybe_corrupt(rng, 0, [3, 35], 0.3)
                        )
                        log.append((*key, clock, logged_at, logged_at + arrival_delay))
    return sends, opens


def _generate_plans(rng: random.Random) -> list[tuple]:
    rows = []
    for plan_id in range(700):
        policy = rng.choice(["early", "early", "Early", "early ", "soirée", ""])
        base_prediction = rng.choice([495.0, 555.0, round(rng.uniform(-50, 1500), 1)])
        prediction = _maybe_corrupt(
            rng, base_prediction, [*_INVALID_NUMBERS, 0.0, 9000.0], 0.2
        )
        customer_id = _maybe_corrupt(rng, rng.randrange(90), [_SHARED_MAILBOX_ID], 0.33)
        planned_at = _START_TIME + timedelta(days=rng.randrange(3))
        rows += [
            (plan_id, customer_id, policy, prediction, planned_at)
        ] * _maybe_corrupt(rng, 1, [2])
    tied_policy_rows = [
        (1000 + 2 * c + i, c, f"twin {i}", 810.0, _START_TIME)
        for c in range(30)
        for i in (0, 1)
    ]
    return [*rows, *tied_policy_rows, (5000, 1, "withdrawn", None, _START_TIME)]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table in random order, keyed by table name."""
    rng = random.Random(seed)
    sends, opens = _generate_logs(rng)
    recipients = [
        (c, *_generate_features(rng, 0.08)) for c in range(100) if c % 11 and c != 7
    ]
    tables = {
        "mail_history": _generate_history(rng),
        "export_lines": _generate_exports(rng),
        "labelled_emails": _generate_labelled_emails(rng),
        "recipients": [*recipients, (_SHARED_MAILBOX_ID, 0.5, -0.5, 3)],
        "mail_sends": sends,
        "mail_opens": opens,
        "send_plans": _generate_plans(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the declared schema of table ``name``."""
    fields = dict(column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)


def append_table_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as a new part file in the table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(to_arrow_table(name, rows), table_dir / f"part-{part_index}.parquet")


def write(data_dir: Path, tables: dict[str, list[tuple]], n_files: int = 3) -> str:
    """Write each table as a directory of ``n_files`` Parquet files and return ``data_dir``."""
    for name, rows in tables.items():
        for part_index in range(n_files):
            append_table_file(data_dir, name, rows[part_index::n_files])
    return str(data_dir)
