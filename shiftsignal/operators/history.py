"""Point-in-time monthly snapshots, risk score trends and alerts."""

from pyspark.sql import DataFrame

from shiftsignal.functions.dates import months_before
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    with_pushdown_barrier,
    project,
)
from shiftsignal.functions.joins import lookup_join
from shiftsignal.functions.text import is_in
from shiftsignal.operators import calendars, employees, periods, scoring
from shiftsignal.operators.day_sets import compute_daily_headcounts, last_day_until_expr
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import CLIENT_KEY, EMPLOYEE_KEY

MONTHS_OF_HISTORY = 6

SNAPSHOT_KEY = ["client_id", "months_back", "as_of"]
HISTORY_COLUMNS = [
    *EMPLOYEE_KEY,
    "model",
    "months_back",
    "as_of",
    "risk_score",
    "risk_type",
]


def build_monthly_snapshots(
    clients: DataFrame, months: int = MONTHS_OF_HISTORY
) -> DataFrame:
    """Build monthly ``as_of`` dates back from each end date in ``compute_client_spans`` output."""
    month_offsets = with_columns(
        clients, months_back=f"explode(sequence(0, {months - 1}))"
    )
    return project(
        month_offsets,
        "client_id",
        "months_back",
        as_of=months_before("calendar_end", "months_back"),
    )


def compute_snapshot_period_metrics(
    sessions: DataFrame,
    day_sets: DataFrame,
    roster: DataFrame,
    snapshots: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute point-in-time period metrics for each snapshot, ignoring punches after ``as_of``.

    Headcount, calendar, eligibility and periods all vary by snapshot. Sessions are not replicated
    per snapshot: they join an employee's snapshots after the shuffle, within the aggregation stage.
    """
    employee_snapshots = lookup_join(day_sets, snapshots).where("first_day <= as_of")
    snapshot_spans = with_pushdown_barrier(
        project(
            employee_snapshots,
            *SNAPSHOT_KEY,
            "emp_id",
            "first_day",
            last_day=last_day_until_expr("as_of"),
        )
    )
    headcounts = compute_daily_headcounts(day_sets, CLIENT_KEY, "present_emp")
    client_spans = employees.compute_client_spans(snapshot_spans, SNAPSHOT_KEY)
    workdays = calendars.build_workday_index(
        calendars.packed_calendars(headcounts, client_spans, settings)
    )
    employee_periods = periods.build_employee_periods(
        snapshot_spans, roster, workdays, settings, SNAPSHOT_KEY
    )
    return periods.period_metrics(sessions, employee_periods, SNAPSHOT_KEY)


def compute_risk_trend(history: DataFrame) -> DataFrame:
    """Compare each current score with last month's; the trend is ``new`` if there was none."""
    pivoted_df = aggregate(
        history,
        [*EMPLOYEE_KEY, "model"],
        risk_score="max(if(months_back = 0, risk_score, NULL))",
        previous_score="max(if(months_back = 1, risk_score, NULL))",
    )
    current_scores = pivoted_df.where("risk_score IS NOT NULL")
    return with_trend(
        with_columns(
            current_scores, score_change="try_subtract(risk_score, previous_score)"
        )
    )


def with_trend(scores: DataFrame) -> DataFrame:
    """Add the ``trend`` from ``previous_score`` to ``risk_score``."""
    return with_columns(
        scores,
        trend="""CASE WHEN previous_score IS NULL THEN 'new'
                      WHEN risk_score > previous_score THEN 'increasing'
                      WHEN risk_score < previous_score THEN 'decreasing'
                      ELSE 'stable' END""",
    )


def detect_level_alerts(
    history: DataFrame, months: int = MONTHS_OF_HISTORY
) -> DataFrame:
    """Return the scores that rose to a high or critical level since the previous month.

    The oldest of the ``months`` never triggers an alert because its previous month is unknown.
    """
    prev_month_window = """OVER (PARTITION BY client_id, emp_id, model ORDER BY months_back
                            RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"""
    return with_columns(
        history, previous_type=f"max(risk_type) {prev_month_window}"
    ).where(
        f"""
        months_back < {months - 1}
        AND {is_in("risk_type", scoring.ALERT_LEVELS)}
        AND {scoring.level_rank_expr("risk_type")} > coalesce({scoring.level_rank_expr("previous_type")}, 0)
    """
    )
