"""Input table schemas and the shared grouping and join keys."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CLIENT_KEY = ["client_id"]
EMPLOYEE_KEY = ["client_id", "emp_id"]
EMPLOYEE_DAY_KEY = ["client_id", "emp_id", "work_day"]
BATCH_KEY = ["client_id", "batch_id"]
SETTING_KEY = ["client_id", "config_key"]

ATTRIBUTE_COLUMNS = ["department", "emp_role", "site_name"]
WINDOW_BOUND_COLUMNS = ["baseline_start", "baseline_end", "recent_start", "recent_end"]

# Each measure has one column per window. Maps the column suffix to the window name.
WINDOW_NAMES_BY_PREFIX = {"b": "baseline", "r": "recent"}

# The settings that a load request may override for its client.
OVERRIDABLE_KEYS = (
    "calendar_work_threshold_pct",
    "window_baseline_pct",
    "short_session_minutes",
    "odd_min_minutes",
    "odd_max_minutes",
    "long_day_minutes",
    "late_start_hhmm",
    "flight_w_drop",
    "flight_w_short",
    "flight_w_streak",
    "flight_scale_min_recent_days",
    "integrity_w_odd",
    "integrity_w_door",
    "integrity_w_ping",
    "workload_w_long",
    "workload_w_late",
    "workload_bonus_points",
    "workload_bonus_delta_pct",
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE, _MOMENT = DateType(), TimestampNTZType()


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Punch CSV columns: client, employee, date, time, site, department, role, badge and door.
CSV_SCHEMA = _build_schema(**{f"t{position}": _TEXT for position in range(1, 10)})

INPUT_SCHEMAS = {
    "attendance": _build_schema(
        client_id=_TEXT,
        emp_id=_TEXT,
        event_date=_DATE,
        event_time=_INT,
        site_name=_TEXT,
        department=_TEXT,
        emp_role=_TEXT,
        badge_id=_TEXT,
        door_id=_TEXT,
        source_type=ShortType(),
    ),
    "load_requests": _build_schema(
        request_id=_LONG,
        client_id=_TEXT,
        entry_point=_TEXT,
        csv_path=_TEXT,
        batch_id=_TEXT,
        has_header=BooleanType(),
        date_hint=_TEXT,
        overrides=_build_schema(**dict.fromkeys(OVERRIDABLE_KEYS, _TEXT)),
        requested_at=_MOMENT,
    ),
    "csv_lines": _build_schema(line_id=_LONG, csv_path=_TEXT, line_text=_TEXT),
    "attendance_staging": _build_schema(
        row_no=_LONG,
        batch_id=_TEXT,
        client_id=_TEXT,
        **dict.fromkeys(CSV_SCHEMA.names, _TEXT),
        t10=_TEXT,
    ),
    "employees": _build_schema(
        client_id=_TEXT,
        emp_id=_TEXT,
        site_name=_TEXT,
        department=_TEXT,
        emp_role=_TEXT,
        work_start=_MOMENT,
    ),
    "risk_config": _build_schema(client_id=_TEXT, config_key=_TEXT, config_value=_TEXT),
    "interventions": _build_schema(
        intervention_id=_LONG, short_text=_TEXT, long_description=_TEXT, is_active=_INT
    ),
    "risk_interventions": _build_schema(
        risk_type=_TEXT,
        min_score=_INT,
        max_score=_INT,
        intervention_id=_LONG,
        priority=_INT,
        is_active=_INT,
    ),
    "absence": _build_schema(
        client_id=_TEXT,
        emp_id=_TEXT,
        from_date=_MOMENT,
        to_date=_MOMENT,
        client_absence_code=_LONG,
    ),
    "client_absence_type": _build_schema(
        client_id=_TEXT,
        client_absence_code=_LONG,
        description=_TEXT,
        absence_code=_LONG,
    ),
    "absence_type": _build_schema(absence_code=_LONG, description=_TEXT),
    "emp_outcomes": _build_schema(
        client_id=_TEXT,
        emp_id=_TEXT,
        reviewed_on=_DATE,
        left_company=_INT,
        burnout_case=_INT,
    ),
    "client_industries": _build_schema(client_id=_TEXT, industry=_TEXT),
}
INPUT_SCHEMAS["seasonal_attendance"] = INPUT_SCHEMAS["attendance"]
