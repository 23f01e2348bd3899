"""Case evidence for employees flagged by the fraud model: suspicious days and peer comparisons."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import case_when
from shiftsignal.functions.dates import in_window
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    explode_variants,
    project,
)
from shiftsignal.functions.joins import join_by_employee, lookup_join, merge_join
from shiftsignal.functions.text import literal
from shiftsignal.operators.peers import PEER_LEVELS
from shiftsignal.operators.scoring import LEVELS
from shiftsignal.schemas import CLIENT_KEY, EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import checkpoint, materialize

SHORT_DAY_MINUTES = 60
LONG_DAY_MINUTES = 720

FINDING_CONDITIONS = {
    "door_mismatch": "door_mismatch_day = 1",
    "pingpong": "pingpong_day = 1",
    "remote": "any_remote_day = 1",
    "short_day": f"minutes_sum < {SHORT_DAY_MINUTES}",
    "long_day": f"minutes_sum > {LONG_DAY_MINUTES}",
    "shared_arrival": "with_partner IS NOT NULL",
}

_GROUP_DAY_KEY = ["client_id", "peer_group", "work_day"]
_DISPLAY_COLUMNS = [
    "risk_score",
    "risk_type",
    "sessions_cnt",
    "minutes_sum",
    "punch_times",
]


def build_case_evidence(
    scores: DataFrame, days: DataFrame, shared_arrivals: DataFrame, punches: DataFrame
) -> DataFrame:
    """Return one row per flagged employee, day in their recent period and applicable finding.

    ``scores`` holds the stored fraud scores and periods of all employees, and ``days`` comes from
    ``paired_session_days``. Peers are aggregated by group and day, avoiding a pairwise join.
    """
    is_case = f"risk_type != {literal(LEVELS[0])}"
    period_filter = _make_case_period_filter(scores.where(is_case))
    shared_arrival_days = project(
        shared_arrivals, *EMPLOYEE_DAY_KEY, with_partner="true"
    )
    day_findings = with_columns(
        merge_join(period_filter(days), shared_arrival_days, EMPLOYEE_DAY_KEY, "left"),
        **FINDING_CONDITIONS,
    )
    profile_columns = (
        "department",
        "emp_role",
        "peer_group_type",
        "risk_score",
        "risk_type",
    )
    employees = scores.select(
        *EMPLOYEE_KEY, *profile_columns, "recent_start", "recent_end"
    )
    is_case_day = f"{is_case} AND {in_window('work_day', 'recent')}"
    employee_days = materialize(
        project(
            join_by_employee(day_findings, employees),
            *(
                *EMPLOYEE_DAY_KEY,
                *profile_columns,
                *FINDING_CONDITIONS,
                "sessions_cnt",
                "minutes_sum",
            ),
            suspicious=f"{is_case_day} AND ({' OR '.join(FINDING_CONDITIONS)})",
        )
    )

    group_keys = {
        level: _group_key_expr(columns) for level, columns in PEER_LEVELS.items()
    }
    peer_counts = aggregate(
        with_columns(
            employee_days,
            peer_group=f"explode(array({', '.join(group_keys.values())}))",
        ),
        _GROUP_DAY_KEY,
        present="count(*)",
        **{
            f"{finding}_count": f"count_if({finding})" for finding in FINDING_CONDITIONS
        },
    )
    peer_group_expr = case_when(
        (f"peer_group_type = {literal(level)}", key)
        for level, key in group_keys.items()
    )
    cases = with_columns(employee_days.where("suspicious"), peer_group=peer_group_expr)
    punch_times = period_filter(
        project(punches, *EMPLOYEE_KEY, "event_time", work_day="event_date")
    )
    cases_with_times = _format_punch_times(punch_times, cases)
    findings = (
        {
            "finding": literal(name),
            "applies": name,
            "peers_alike": f"int({name}_count - 1)",
        }
        for name in FINDING_CONDITIONS
    )
    evidence = explode_variants(
        merge_join(cases_with_times, peer_counts, _GROUP_DAY_KEY), ["*"], findings
    ).where("applies")
    return evidence.selectExpr(
        *EMPLOYEE_DAY_KEY,
        "finding",
        *_DISPLAY_COLUMNS,
        "int(present - 1) AS peers_present",
        "peers_alike",
    )


def _make_case_period_filter(
    flagged_scores: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter for dates relevant to a case or its peers, to apply before any shuffle."""
    bounds = {"review_start": "min(recent_start)", "review_end": "max(recent_end)"}
    periods = checkpoint(aggregate(flagged_scores, CLIENT_KEY, **bounds))
    client_count = periods.count()

    def filter_to_review_period(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, periods, spread_by="emp_id, work_day", lookup_rows=client_count
        )
        return joined.where(in_window("work_day", "review")).select(*df.columns)

    return filter_to_review_period


def _group_key_expr(columns: tuple[str, ...]) -> str:
    return f"CAST(array({', '.join(columns)}) AS array<string>)"


def _format_punch_times(punch_times: DataFrame, days: DataFrame) -> DataFrame:
    """Add each employee day's distinct punch times as a sorted, comma-separated string.

    The size of the collected set is bounded by the number of seconds in a day.
    """
    daily_times = aggregate(
        punch_times, EMPLOYEE_DAY_KEY, times="collect_set(event_time)"
    )
    time_expr = (
        "format_string('%02d:%02d:%02d', time DIV 3600, time DIV 60 % 60, time % 60)"
    )
    time_list_expr = (
        f"array_join(transform(sort_array(times), time -> {time_expr}), ',')"
    )
    return project(
        merge_join(days, daily_times, EMPLOYEE_DAY_KEY),
        *days.columns,
        punch_times=time_list_expr,
    )
