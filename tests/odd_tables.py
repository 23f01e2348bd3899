"""Edge-case rows for every input table. All IDs, names and malformed values are synthetic."""

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shiftsignal.schemas import CSV_SCHEMA, INPUT_SCHEMAS
from tests.builders import (
    make_arrow_table,
    make_date_range,
    day,
    make_punch,
    make_setting,
)

# Edge-case settings for clients whose IDs are nearly identical or need escaping in paths and SQL.
CLIENT_SETTINGS = {
    "odd": {
        "calendar_work_threshold_pct": " +40 ",
        "workload_w_bonus": "-1.5e0",
        "integrity_w_odd": "1.",
        "pto_min_block_days": "4",
        "sick_max_block_days": "two",
        "fraud_risk_min_peer_group_size": "2",
        "flight_risk_w_absence_increase": "-20",
        "burnout_risk_threshold_medium": "5",
        "flight_risk_threshold_medium": "3",
    },
    "ODD": {
        "calendar_work_threshold_pct": "0",
        "baseline_start": "2025-3-1",
        "baseline_end": "2025-12-31",
        "recent_start": "2025-01-15",
        "recent_end": " 2025-04-30 ",
        "flight_scale_min_recent_days": "200",
        "fraud_risk_min_peer_group_size": "1",
        "fraud_risk_multi_factor_threshold_percentile": "0",
        "fraud_risk_percentile_slope": "-70",
        "fraud_risk_percentile_z_5": "0.8",
        "fraud_risk_percentile_value_5": "140",
        "fraud_risk_percentile_base": "much",
    },
    "odd ": {
        "calendar_work_threshold_pct": "101",
        "recent_start": "2025-05-01",
        "recent_end": "2025-02-01",
        "flight_scale_min_recent_days": "0",
    },
    "o'dd/..\\=%": {
        "calendar_work_threshold_pct": "37.5",
        "dept_holiday_threshold_pct": "99999999999",
        "recent_end": "2025-02-30",
        "baseline_months": "2",
        "recent_months": "1",
        "flight_w_drop": "1e999",
        "flight_w_short": "\t1",
        "fraud_risk_session_length_negative_threshold": "0.3",
        "burnout_risk_w_hours_increase": "-60",
    },
    "": {
        "calendar_work_threshold_pct": "20",
        "recent_months": "-1",
        "flight_risk_min_recent_days": "0",
        "fraud_risk_min_days_analyzed": "0",
    },
}

EMPLOYEES = ["a", "A", "a ", "", "Ａ", "😀", "b", "c", "d"]
DEPARTMENTS = ["Lab", "Lab", "Lab", "lab", " Lab", "", "  ", "Ｌａｂ", "🍳"]
DOORS = ["main"] * 12 + ["Main", "side", "", None, "vpn-ReMoTe"]

DATE_TEXTS = (
    "2025-1-5|02/03/2025|13/02/2025|31.12.2024|31-12-2024|"
    "2025-02-30|2024-02-29|29.02.2023| 2025-01-06 |"
    "0000-01-01|25-01-05|2025/01/05|2025-01-05 x|\t2025-01-05|٢٠٢٥-01-05|2025-001-05|00/10/2025|"
).split("|")
TIME_TEXTS = (
    "9:5|09:05:07|23:59:59.5|08:00:00.4999999|08:00:00.12345678|"
    "12:00 AM|12:30pm|1:02:03.5 Pm|0:30 AM|"
    "13:00 PM|24:00|9:60|9:00:60|9|9:00  AM|9:00.5|9:00:|11:59:59.9 PM| 7:00 |"
).split("|")
SOURCE_TEXTS = [None, "", " 7 ", "+3", "-32768", "32768", "1.0", "x", "0" * 30 + "1"]

VALID_CSV_LINE = "other,e1,2025-01-06,08:00,North,Lab,Clerk,b1,main"
CSV_LINES = [
    "\ufeff" + VALID_CSV_LINE,
    VALID_CSV_LINE + "\r",
    VALID_CSV_LINE + "\r",
    VALID_CSV_LINE + "\r\r",
    VALID_CSV_LINE.replace("North", "No\rrth"),
    VALID_CSV_LINE + ",surplus,,",
    VALID_CSV_LINE + ',"unclosed',
    VALID_CSV_LINE.replace("Lab", '"Lab, ""wet"""'),
    VALID_CSV_LINE.replace("Lab", 'Lab "B"'),
    VALID_CSV_LINE.replace("Lab", ' "Lab"'),
    VALID_CSV_LINE.replace("e1", "é" * 50),
    VALID_CSV_LINE.replace("e1", "😀" * 51),
    VALID_CSV_LINE.replace("main", '"' + 'x""' * 3000 + '"'),
    '"","e2","2025-01-07","9:00","","","","",""',
    ",,,,,,,,",
    ",,,,,,,",
    "",
    "\r",
    " ",
]

# Each tuple is (client_id, entry_point, csv_path, batch_id, has_header, date_hint).
LOAD_REQUESTS = [
    ("file-1", "v1", "odd.csv", None, False, None),
    ("file-2", "v2", "odd.csv", None, False, "yyyy-mm-dd"),
    ("file-3", "upload", "odd.csv", None, False, "auto"),
    ("file-3", "upload", "odd.csv", None, None, "auto"),
    ("file-4", "v2", "odd.csv", None, True, "AUTO"),
    ("odd", "v1", "odd.csv", None, True, None),
    ("odd", "upload", "", None, True, None),
    ("ODD", "v2", None, "batch", True, "dd/mm/yyyy"),
    ("ODD", "v2", None, "batch", True, None),
    ("odd ", "v1", None, "batch", True, None),
    ("odd ", "v2", None, "batch", True, None),
    ("stranger", "v2", None, "batch", True, None),
    ("  ", "v2", None, "batch", True, None),
    (None, "v1", "odd.csv", None, True, None),
    ("odd", "V1", "odd.csv", None, True, None),
    ("odd", "v2", "odd.csv", "batch", True, None),
    ("odd", "v2", None, None, True, None),
    ("odd", "v2", "missing.csv", None, True, None),
]

FIRST_ID = 10**9


def _generate_attendance_rows(rng: random.Random) -> Iterator[dict]:
    for client_id in CLIENT_SETTINGS:
        for emp_index, emp_id in enumerate(EMPLOYEES):
            emp_fields = {
                "client_id": client_id,
                "site_name": None if emp_index == 1 else "North",
            }
            emp_fields["department"] = DEPARTMENTS[emp_index]
            start_date = "2024-12-31" if emp_index == 4 else "2024-04-01"
            end_date = "2025-03-31" if emp_index == 5 else "2025-05-31"
            drift = rng.choice([-5400, -1800, 0, 3600]) if emp_index > 2 else 0
            for event_date in make_date_range(start_date, end_date, range(7)):
                is_recent = event_date > day("2025-03-01")
                attendance_prob = (
                    0.97 - 0.08 * emp_index * is_recent
                    if event_date.weekday() < 5
                    else 0.1
                )
                if rng.random() > attendance_prob:
                    continue
                jitter = rng.randrange(2 + 600 * (emp_index > 3))
                start_time = 30_000 + 8 * emp_index + drift * is_recent + jitter
                times = [
                    start_time,
                    start_time + 30_000 - 2 * drift * is_recent + rng.randrange(3600),
                ]
                times += rng.choice(
                    [[], [], [], times, range(start_time + 999, start_time + 5000, 900)]
                )
                for event_time in times:
                    yield make_punch(
                        emp_id,
                        event_date,
                        event_time,
                        **emp_fields,
                        door_id=rng.choice(DOORS),
                    )
            for department in rng.sample(DEPARTMENTS, 2) if emp_index > 5 else []:
                yield make_punch(
                    emp_id,
                    end_date,
                    86_399,
                    **emp_fields | {"department": department},
                    emp_role=" ",
                )
    yield make_punch("a", "2021-01-01", 0, client_id="odd")
    yield make_punch("a", "2025-03-09", "02:30", client_id="odd")
    yield make_punch(
        "once", "1969-12-31", 59, client_id="single", door_id=None, site_name=None
    )


def _generate_staging_rows() -> Iterator[dict]:
    valid_row = dict(zip(CSV_SCHEMA.names, VALID_CSV_LINE.split(","), strict=True))
    overrides = [{"t3": text} for text in [*DATE_TEXTS, None, "2025-01-05\n"]]
    overrides += [{"t4": text} for text in [*TIME_TEXTS, None, "9:00\n"]]
    overrides += [{"t10": text} for text in SOURCE_TEXTS]
    overrides += [
        {"t2": None},
        {"t2": "  "},
        {"t2": "\u00a0"},
        {"t5": None},
        {"t9": "x" * 201},
    ]
    overrides += [{"t9": f" {'x' * 200} "}]
    row_numbers = count(FIRST_ID)
    for client_id in ("ODD", "odd ", "  ", "never called"):
        for override in overrides:
            metadata = {
                "row_no": next(row_numbers),
                "client_id": client_id,
                "batch_id": "batch",
            }
            yield valid_row | override | metadata
    for text in ("0001-01-01", "10/10/1582", "31.12.9999"):
        yield valid_row | {
            "row_no": next(row_numbers),
            "client_id": "odd",
            "batch_id": "old",
            "t3": text,
        }


def _generate_request_rows() -> Iterator[dict]:
    columns = (
        "client_id",
        "entry_point",
        "csv_path",
        "batch_id",
        "has_header",
        "date_hint",
    )
    for index, request in enumerate(LOAD_REQUESTS):
        overrides = {
            "calendar_work_threshold_pct": f" {index}",
            "flight_w_drop": None if index % 2 else "",
        }
        row = dict(zip(columns, request, strict=True))
        yield row | {"request_id": FIRST_ID + index, "overrides": overrides}


def _generate_absence_rows(rng: random.Random) -> Iterator[dict]:
    for client_id in [*CLIENT_SETTINGS, "no punches"]:
        for emp_id in [*EMPLOYEES, "never punched"] * 3:
            start = datetime(2025, 1, 1, 13) + timedelta(rng.randrange(-60, 170))
            end = start + timedelta(rng.choice([-3, 0, 0, 4, 30, 27_000]), hours=-2)
            yield {
                "client_id": client_id,
                "emp_id": emp_id,
                "from_date": start,
                "to_date": end,
                "client_absence_code": rng.randrange(4),
            }


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    employee_keys = [
        {"client_id": c, "emp_id": e} for c in CLIENT_SETTINGS for e in EMPLOYEES
    ]
    start_dates = [
        datetime(1900, 1, 1),
        datetime(2025, 1, 30, 23, 59),
        datetime(2030, 1, 1),
    ]
    blank_attributes = {"site_name": "", "department": "", "emp_role": ""}
    flags = [0, 1, None]
    return {
        "attendance": list(_generate_attendance_rows(rng)),
        "attendance_staging": list(_generate_staging_rows()),
        "load_requests": list(_generate_request_rows()),
        "absence": list(_generate_absence_rows(rng)),
        "csv_lines": [
            {"line_id": FIRST_ID + 7 * n, "csv_path": "odd.csv", "line_text": line}
            for n, line in reversed(list(enumerate(CSV_LINES)))
        ]
        + [{"line_id": -1, "csv_path": "", "line_text": "only a header"}],
        "risk_config": [
            make_setting(client_id, key, value)
            for client_id, client_settings in CLIENT_SETTINGS.items()
            for key, value in client_settings.items()
        ],
        "employees": [
            employee_key | blank_attributes | {"work_start": rng.choice(start_dates)}
            for employee_key in rng.choices(employee_keys, k=14)
        ],
        "client_absence_type": [
            {
                "client_id": "odd",
                "client_absence_code": client_code,
                "absence_code": standard_code,
            }
            for client_code, standard_code in [(0, 2), (0, 2), (1, 6), (1, 3), (2, 404)]
        ],
        "emp_outcomes": [
            employee_key
            | {"left_company": rng.choice(flags), "burnout_case": rng.choice(flags)}
            for employee_key in rng.choices(employee_keys, k=60)
        ],
    }


def write(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables from ``source_dir`` to ``target_dir``, adding the edge-case rows."""
    edge_case_rows = generate_edge_case_rows()
    for name in INPUT_SCHEMAS:
        edge_case_table = make_arrow_table(name, edge_case_rows.get(name, []))
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target_dir / f"{name}.parquet",
        )
