"""Infer absences and their type from gaps in punch data, whether or not leave was filed.

A day is missed if it falls after the employee's first punch, no later than the client's last punch,
and on a weekday the employee usually works. It is a holiday if client-wide attendance is very low,
and a personal day otherwise. All missed days between two worked days form one spell, regardless of
length. The same rules apply to clients of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftsignal import parameters
from shiftsignal.functions.arithmetic import double, case_when, safe_percent
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import lookup_join, merge_join
from shiftsignal.operators.calendars import is_usual_weekday, with_weekday_presence
from shiftsignal.operators.day_sets import contains_day
from shiftsignal.operators.leave import LEAVE_DAY_KEY
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import EMPLOYEE_KEY

# A weekday is usual if worked at least this fraction as often as the employee's most frequent one.
# Unlike a fraction of calendar days, this does not depend on when they joined or left.
USUAL_WEEKDAY_SHARE = 0.5

# ``habit`` is the fraction of an employee's days lost to spells shorter than a week. The confidence
# of an n-day spell is halved when it reaches HABIT_TOLERANCE_PER_DAY * (n - HABIT_TOLERANCE_OFFSET):
# someone who often misses single days may well miss two in a row by chance, but rarely ten.
WORKDAYS_PER_WEEK = 5
HABIT_TOLERANCE_PER_DAY = 0.065
HABIT_TOLERANCE_OFFSET = 0.6

MAX_CONFIDENCE = 0.9

# Confidence half-life of an open-ended spell, in personal days, since the employee may have left.
OPEN_ENDED_HALF_LIFE = 15

# A gap after the first worked day, or a closure, longer than this is attributed to a clock reset.
CLOCK_RESET_DAYS = 365
CLOCK_RESET_CONFIDENCE = 0.05

MIN_EXCUSED_CONFIDENCE = 0.6

SPELL_COLUMNS = [
    *EMPLOYEE_KEY,
    "spell_start",
    "spell_end",
    "holiday_days",
    "personal_days",
    "open_ended",
    "spell_type",
    "confidence",
]

_THRESHOLD_COLUMNS = ("sick_max_block_days", "pto_min_block_days")


def absence_spells(
    day_sets: DataFrame, calendars: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per absence spell, with ``SPELL_COLUMNS`` and its ``missed`` days.

    ``calendars`` is the output of ``packed_calendars``. Spells are computed within each employee's
    row, so a task never holds the days of many employees at once.
    """
    personal_day_count = "size(filter(gap, day -> NOT day.holiday))"
    with_gap_lengths = with_columns(
        _with_attendance_gaps(day_sets, calendars, settings),
        lengths=f"transform(gaps, gap -> {personal_day_count})",
    )
    short_spell_days = f"aggregate(lengths, 0L, (total, days) -> total + if(days < {WORKDAYS_PER_WEEK}, days, 0))"
    expected_days = "aggregate(lengths, 0L, (total, days) -> total + 1 + days)"
    with_habit = with_columns(
        with_gap_lengths,
        habit=f"{short_spell_days} / {expected_days}",
        gap_count="size(gaps)",
    )
    # Use an outer explode: otherwise Spark recomputes the gaps to check that the array is non-empty.
    gaps = with_habit.selectExpr(
        *(
            *EMPLOYEE_KEY,
            *_THRESHOLD_COLUMNS,
            "habit",
            "gap_count",
            "active_emp AS headcount",
        ),
        "posexplode_outer(gaps) AS (gap_number, missed)",
    )
    spells = with_columns(
        gaps.where("size(missed) > 0"),
        spell_start="missed[0].leave_date",
        spell_end="element_at(missed, -1).leave_date",
        holiday_days="size(filter(missed, day -> day.holiday))",
        personal_days="size(filter(missed, day -> NOT day.holiday))",
        days_worked="gap_number + 1",
        open_ended="gap_number + 1 = gap_count",
    )
    spell_type_cases = [
        ("personal_days = 0", "'holiday'"),
        ("personal_days <= sick_max_block_days", "'sick'"),
        ("personal_days >= pto_min_block_days", "'leave_block'"),
    ]
    return with_columns(
        spells,
        spell_type=case_when(spell_type_cases, "'unclear'"),
        confidence=f"round({_confidence_expr()}, 4)",
    ).select(*SPELL_COLUMNS, "missed")


def _with_attendance_gaps(
    day_sets: DataFrame, calendars: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``gaps``: for each day an employee worked, the days missed before the next worked day."""
    is_usual = f"days >= {double(USUAL_WEEKDAY_SHARE)} * array_max(days_by_weekday)"
    work_patterns = with_columns(
        with_weekday_presence(day_sets),
        usual_weekdays=f"transform(days_by_weekday, days -> {is_usual})",
    )
    is_holiday = (
        f"{safe_percent('present', 'active_emp')} < holiday_coverage_threshold_pct"
    )
    holiday_calendars = project(
        settings.attach(calendars, parameters.ABSENCE_DETECTION),
        *(
            "client_id",
            "calendar_start",
            "calendar_end",
            "active_emp",
            *_THRESHOLD_COLUMNS,
        ),
        holiday_flags=f"transform(present_by_day, present -> {is_holiday})",
    )
    employees = with_columns(
        lookup_join(work_patterns, holiday_calendars).repartition(*EMPLOYEE_KEY),
        worked=f"filter(sequence(first_day, last_day), day -> {contains_day('day')})",
    )
    gap_end = "coalesce(get(worked, i + 1) - 1, calendar_end)"
    gap_days = f"if({gap_end} > came, sequence(came + 1, {gap_end}), array())"
    day_struct = "struct(day AS leave_date, holiday_flags[datediff(day, calendar_start)] AS holiday)"
    missed_days = f"transform(filter({gap_days}, day -> {is_usual_weekday('day')}), day -> {day_struct})"
    return with_columns(
        employees, gaps=f"transform(worked, (came, i) -> {missed_days})"
    )


def _confidence_expr() -> str:
    is_isolated_first_day = (
        f"days_worked = 1 AND datediff(spell_end, spell_start) > {CLOCK_RESET_DAYS}"
    )
    habit_tolerance = f"{double(HABIT_TOLERANCE_PER_DAY)} * (personal_days - {double(HABIT_TOLERANCE_OFFSET)})"
    open_ended_decay = (
        f"pow(0.5, if(open_ended, personal_days / {OPEN_ENDED_HALF_LIFE}, 0))"
    )
    max_confidence = double(MAX_CONFIDENCE)
    cases = [
        (
            f"holiday_days > {CLOCK_RESET_DAYS} OR {is_isolated_first_day}",
            double(CLOCK_RESET_CONFIDENCE),
        ),
        # Each additional absent employee halves the uncertainty that the client was closed.
        ("personal_days = 0", f"{max_confidence} * (1 - pow(0.5, headcount))"),
    ]
    return case_when(
        cases,
        f"{max_confidence} * {open_ended_decay} / (1 + pow(habit / ({habit_tolerance}), 2))",
    )


def absence_days(spells: DataFrame) -> DataFrame:
    """Explode ``absence_spells`` into one row per missed day, with the spell's type and confidence."""
    spell_cols = ("spell_start", "open_ended", "spell_type", "confidence")
    return spells.selectExpr(*EMPLOYEE_KEY, "inline(missed)", *spell_cols)


def filter_excused_days(
    days: DataFrame, min_confidence: float = MIN_EXCUSED_CONFIDENCE
) -> DataFrame:
    """Return the days from ``absence_days`` with enough confidence to count as excused."""
    return days.where(f"confidence >= {double(min_confidence)}").select(*LEAVE_DAY_KEY)


def evaluate_against_filed_leave(days: DataFrame, filed_days: DataFrame) -> DataFrame:
    """Return one row with the precision and recall of excused days against ``explode_leave_days``.

    Only personal days in spells that have ended are evaluated.
    """
    evaluated_days = days.where("NOT holiday AND NOT open_ended")
    joined = merge_join(
        evaluated_days,
        project(filed_days, *LEAVE_DAY_KEY, on_file="true"),
        LEAVE_DAY_KEY,
        "left",
    )
    is_excused = f"confidence >= {double(MIN_EXCUSED_CONFIDENCE)}"
    return aggregate(
        joined,
        [],
        personal_days="count(*)",
        filed_days="count(on_file)",
        recall=f"try_divide(count_if({is_excused} AND on_file), count(on_file))",
        precision=f"try_divide(count_if({is_excused} AND on_file), count_if({is_excused}))",
    )


def find_unfiled_spells(spells: DataFrame, filed_leave: DataFrame) -> DataFrame:
    """Return spells with personal days that do not overlap any date range in the ``absence`` table."""
    filed_ranges = project(
        filed_leave.where("date(from_date) <= date(to_date)"),
        filed_client="client_id",
        filed_emp="emp_id",
        filed_start="date(from_date)",
        filed_end="date(to_date)",
    )
    overlaps = F.expr("""client_id = filed_client AND emp_id = filed_emp
        AND filed_start <= spell_end AND filed_end >= spell_start""")
    personal_spells = spells.where("personal_days > 0").select(*SPELL_COLUMNS)
    return personal_spells.join(
        filed_ranges.distinct().hint("shuffle_hash"), overlaps, "anti"
    )
