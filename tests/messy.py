"""Generate a small, fully synthetic random dataset dominated by edge cases.

Key cardinality is low, so records collide across tenants and move between orders. Timestamps lie
on a coarse grid, or one millisecond off it, to produce ties and hit every report boundary.
"""

from datetime import date, datetime, timedelta
from itertools import count
from random import Random

from tests.support import LOG_NAMES, Data, Row, to_epoch_millis, order, parse_utc

TENANTS = ["A"] * 8 + ["a", "a", "007", "", "é/b=c %", "unlisted", "bad zone"]
MRNS = [
    "p1",
    "p1",
    "p2",
    "P1",
    " p1 ",
    "",
    "000",
    "p|2",
    'q,"3"',
    "line\r\nend",
    "\\",
    "𝒫",
    "ｚ",
]
REGIMENS = [
    *[
        "MRI",
        "MRI",
        "mri ",
        "PET CT",
        "éct",
        "CT_HEAD",
        "胸部CT",
        "NM SPECT/CT",
        "us\nknee",
    ],
    *[
        "X Ray",
        "xray follow-up\n",
        "MRI|p",
        "",
        "\xa0",
        "mammo",
        "mamo",
        "MRı",
        "x" * 3000 + " ct",
    ],
]
ASSIGNEES = ["Ann", " ann\t", "Bö", "Intake Bot", "Unassigned\xa0", "", "\u3000"]
STATUSES = [
    *[
        "new",
        "pending",
        "pending",
        "Pending\r\n",
        "in_review",
        "authorized",
        " AUTHORIZED",
    ],
    *[
        "no_auth_required",
        "denied",
        "denied\u2003",
        "rejected",
        "cancelled",
        "refusé",
        "",
    ],
]
COMMENT_TYPES = ["denial", "denial", " Denial\t", "note", "payer_denial", ""]
CHANGE_TYPES = (
    ["INSERT"] * 3 + ["UPDATE"] * 6 + ["DELETE", "DELETE", "delete", "UPDATE-DELETE"]
)
DAYS = "02-27 03-01 03-31 04-30 05-13 05-31 06-01 06-05 06-06 06-22 06-28 06-29 06-30".split()
DAYS += "07-01 07-02 07-03 07-04 07-05 07-06 07-07".split()
TIMES_OF_DAY = ["00:00", "03:30", "05:00", "05:30", "05:30", "06:00", "16:30", "18:30"]
DELAY_HOURS = [0, 0, 0, 0, 0, 0.5, 1, -1, 24, 48, 29 * 24, 30 * 24]

SETTINGS = [
    {
        "org_id": "A",
        "time_zone": "America/New_York",
        "lookback_days": 1,
        "rolling_days": 140,
    },
    {
        "org_id": "a",
        "tab_suffix": "täglich/ü",
        "skip_weekends": False,
        "require_cases": False,
        "lookback_days": -3,
        "authorized_statuses": ["AUTHORIZED", "denied", None, "denied"],
        "nar_statuses": [],
        "pending_statuses": [" pending", "", "Denied"],
        "denied_statuses": ["REFUSÉ", "denied"],
        "denial_comment_types": ["payer_denial", None],
        "unassigned_labels": ["Intake Bot", "ann\xa0"],
    },
    {"org_id": "007", "time_zone": "Pacific/Honolulu", "rolling_days": 0},
    {"org_id": "", "time_zone": "Pacific/Kiritimati", "unassigned_labels": [None]},
    {"org_id": "é/b=c %", "time_zone": "+05:30"},
    {"org_id": "bad zone", "time_zone": "asia/kolkata", "require_cases": False},
    {"org_id": "no orders", "require_cases": False, "rolling_days": 5},
]
RATE_CARDS = {
    "A": [
        (r"\bCT\b", None),
        (r"follow-up$", "i"),
        (r"^us\b|\Bct", "gi"),
        (r"mr[\w]", "i"),
    ],
    "a": [("PET", ""), (".*", "")],
    "unlisted": [(r"\bm?ri\b", "i")],
}
DATE_CELLS = [
    *[
        "2026-07-01",
        " 2026-07-03\xa0",
        "7/2/2026",
        "06/30/2026",
        "46204",
        "46204.9",
        "046174",
    ],
    *[
        "30000",
        "2026-02-30",
        "13/1/2026",
        "2026-7-1",
        "7/1/26",
        "4.6e4",
        "Total",
        "",
        "٤٦٢٠٤",
    ],
]
METRIC_CELLS = [
    "0",
    "1",
    " 12\t",
    "7.5",
    "-3",
    "$1,200",
    "9" * 18,
    "9" * 19,
    "1.",
    "n/a",
    "",
]
TIME_CELLS = [
    "2026-07-01T05:30:00.123Z",
    "2026-02-30T05:30:00.000Z",
    "2026-07-01T05:30:00Z",
]
ARGUMENTS = [
    "2026-07-01",
    "2026-06-06",
    "2026-05-30",
    "2026-02-30",
    "2026-07-01\n",
    "6/1/2026",
]
ARGUMENTS += ["", "0", "3", "0045", "10000", " 7", "Rolling", None]


def generate_messy_data(seed: int, orders: int = 250) -> Data:
    """Generate all eight tables. The feed's only guarantee holds: rows with equal version columns are duplicates."""
    rng = Random(seed)
    uuid_counter = count()

    def choice_or_null(values: list) -> object:
        return None if rng.random() < 0.07 else rng.choice(values)

    def random_timestamp() -> datetime:
        return parse_utc(f"2026-{rng.choice(DAYS)} {rng.choice(TIMES_OF_DAY)}")

    def add_random_offset(timestamp: datetime) -> datetime:
        jitter_ms = rng.choice([0, 0, 0, 0, 1, -1])
        return timestamp + timedelta(
            hours=rng.choice(DELAY_HOURS), milliseconds=jitter_ms
        )

    order_defaults = {
        f"o{number}": (rng.choice(TENANTS), random_timestamp())
        for number in range(orders + 15)
    }
    order_ids = list(order_defaults)

    def make_change_log(records: list[Row], make_payload) -> list[Row]:
        rows_by_version = {}
        for record in records:
            tenant, base_time = order_defaults[record["order_id"]]
            values = record | make_payload(base_time)
            for _ in range(rng.choice([1, 1, 2, 3, 4, 9])):
                updates = make_payload(base_time)
                values = values | {
                    name: updates[name] for name in updates if rng.random() < 0.4
                }
                if "id" in record and rng.random() < 0.15:
                    values["order_id"] = choice_or_null(order_ids)
                event_time = add_random_offset(base_time)
                version = {
                    "source_timestamp": choice_or_null([to_epoch_millis(event_time)]),
                    "change_sequence_number": choice_or_null([1, 2]),
                    "uuid": choice_or_null(
                        [f"{rng.random():.3f}-{next(uuid_counter)}"]
                    ),
                    "change_type": choice_or_null(CHANGE_TYPES),
                }
                org_id = tenant if rng.random() < 0.9 else rng.choice([None, "A", "a"])
                ingestion_metadata = {
                    "org_id": org_id,
                    "ingested_at": add_random_offset(event_time),
                }
                rows_by_version[tuple(version.values())] = (
                    values | version | ingestion_metadata
                )
        log_rows = list(rows_by_version.values())
        log_rows += rng.choices(log_rows, k=len(log_rows) // 8)
        rng.shuffle(log_rows)
        return log_rows

    def make_order_payload(base_time: datetime) -> Row:
        return {
            "created_at": choice_or_null(
                [base_time] * 12
                + [
                    random_timestamp(),
                    add_random_offset(base_time),
                    parse_utc("1969-12-30 20:00"),
                ]
            ),
            "patient_id": choice_or_null(MRNS[:3] if rng.random() < 0.5 else MRNS),
            "regimen_name": choice_or_null(
                REGIMENS[:2] if rng.random() < 0.5 else REGIMENS
            ),
            "date_of_service": choice_or_null(
                [date(2026, 7, day) for day in (5, 6, 6, 6, 6, 6, 19, 20)]
            ),
            "assigned_to_name": choice_or_null(ASSIGNEES),
        }

    def make_child_records(prefix: str, num_records: int) -> list[Row]:
        return [
            {"id": f"{prefix}{n}", "order_id": rng.choice(order_ids)}
            for n in range(num_records)
        ]

    def make_sheet_cells() -> list:
        row = [
            choice_or_null(DATE_CELLS),
            *(choice_or_null(METRIC_CELLS) for _ in range(11)),
            choice_or_null(TIME_CELLS),
        ]
        return row[: rng.choice([0, 1, 5, 13, 13, 13, 13])]

    def make_sync_args() -> list:
        mode = rng.choice([[], ["rolling"], ["backfill"]])
        arguments = rng.choice([ARGUMENTS, ARGUMENTS[:3]])
        return mode + rng.choices(arguments, k=rng.randrange(4))

    return {
        "order_log": make_change_log(
            [{"order_id": key} for key in order_ids[:orders]], make_order_payload
        ),
        "status_log": make_change_log(
            [{"order_id": key} for key in order_ids[20:] * 2],
            lambda _: {"master_auth_status": choice_or_null(STATUSES)},
        ),
        "demographics_log": make_change_log(
            make_child_records("d", orders),
            lambda _: {"patient_id": choice_or_null(MRNS)},
        ),
        "comment_log": make_change_log(
            make_child_records("c", orders),
            lambda _: {
                "comment_type": choice_or_null(COMMENT_TYPES),
                "comment_text": choice_or_null(REGIMENS),
            },
        ),
        "tenant_settings": SETTINGS,
        "rate_rules": [
            {
                "org_id": tenant,
                "rule_no": 10 * rule_index - 5,
                "pattern": pattern,
                "flags": flags,
                "value_usd": 70 * rule_index,
            }
            for tenant, rate_card in RATE_CARDS.items()
            for rule_index, (pattern, flags) in reversed(list(enumerate(rate_card)))
        ],
        "sheet_rows": [
            {
                "org_id": tenant,
                "tab_name": tab,
                "row_no": row_no,
                "cells": make_sheet_cells(),
            }
            for tenant in ("A", "", "no orders")
            for tab in ("2026-06_summary", "2026-07_summary", "2026-07_Summary")
            for row_no in rng.sample(range(1, 30), 22)
        ],
        "sync_requests": [
            {
                "request_id": request_id,
                "org_id": rng.choice(TENANTS),
                "requested_at": random_timestamp(),
                "args": make_sync_args(),
            }
            for request_id in range(120)
        ],
    }


def with_hot_keys(data: Data) -> Data:
    """Add key skew: assign a third of each log to one order and another third of orders to one case."""
    hot_order_key = {"org_id": "A", "order_id": "hot"}
    hot_case_key = {
        "org_id": "A",
        "patient_id": "p1",
        "regimen_name": "MRI",
        "date_of_service": None,
    }

    def skew_row(row: Row) -> Row:
        # Seed from the row's contents so that duplicate rows remain identical.
        return row | Random(repr(row)).choice([hot_order_key, hot_case_key, {}])

    latest_live_version = order("hot", at="2026-12-01 00:00", assigned_to_name=None)
    logs = {name: list(map(skew_row, data[name])) for name in LOG_NAMES}
    return {**data, **logs, "order_log": [*logs["order_log"], latest_live_version]}
