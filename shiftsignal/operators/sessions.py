"""Aggregate punches to one row per employee and day.

This is the only step whose shuffle size grows with the number of punches. Partial aggregation runs
before the shuffle, so a shared badge with millions of punches emits at most one row per day from
each task.
"""

from functools import partial

from pyspark.sql import DataFrame

from shiftsignal.functions.dates import to_minute_timestamp, minute_of_day
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import lookup_join
from shiftsignal.functions.text import is_remote
from shiftsignal.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import checkpoint

# Session columns shown in reports.
SESSION_COLUMNS = [
    "session_start",
    "session_end",
    "minutes_worked",
    "in_door",
    "out_door",
    "any_remote",
]

# Columns needed for metrics. Unlike doors, times can be aggregated without sorting the punches.
TIME_COLUMNS = ["first_time", "last_time", "punches"]
DOOR_COLUMNS = ["in_door", "out_door", "any_remote"]

# Columns produced by pairing a day's punches into sessions.
PAIRED_COLUMNS = [
    "sessions_cnt",
    "minutes_sum",
    "any_remote_day",
    "door_mismatch_day",
    "pingpong_day",
]

ARRIVAL_MINUTE = minute_of_day("first_time")
DEPARTURE_MINUTE = minute_of_day("last_time")
MINUTES_WORKED = f"({DEPARTURE_MINUTE} - {ARRIVAL_MINUTE})"

# Columns derived from a session's date, times and doors.
RESTATED_COLUMNS = {
    "session_start": to_minute_timestamp("work_day", "first_time"),
    "session_end": to_minute_timestamp("work_day", "last_time"),
    "minutes_worked": MINUTES_WORKED,
    "any_remote": f"int({is_remote('in_door')} OR {is_remote('out_door')})",
}

PINGPONG_SESSIONS = 3

# Badges with more punches than this, such as a shared visitor badge, are treated as skewed keys.
SKEWED_BADGE_PUNCHES = 100_000

# Maximum number of distinct door IDs, across all clients, to rank and broadcast.
RANKED_DOORS = 100_000


def door_ranks(punches: DataFrame) -> DataFrame | None:
    """Return each distinct ``door_id`` with its 1-based ``rank``; None if too many to broadcast."""
    doors = punches.select("door_id").where("door_id IS NOT NULL").distinct()
    sorted_doors = aggregate(
        doors.limit(RANKED_DOORS + 1), [], doors="sort_array(collect_list(door_id))"
    )
    ranks = project(
        sorted_doors.selectExpr("posexplode(doors)"), door_id="col", rank="pos + 1L"
    )
    ranks = checkpoint(ranks)
    return ranks if ranks.count() <= RANKED_DOORS else None


def _aggregate_days_by_door_id(punches: DataFrame, count: str) -> DataFrame:
    """Aggregate punches per day. Min/max over door strings forces Spark to sort all punches."""
    return aggregate(
        punches,
        EMPLOYEE_DAY_KEY,
        first_time="min(event_time)",
        last_time="max(event_time)",
        in_door="min(struct(event_time, door_id)).door_id",
        out_door="max(struct(event_time, door_id)).door_id",
        punches=count,
    )


def _aggregate_days_by_door_rank(
    punches: DataFrame, ranks: DataFrame, count: str
) -> DataFrame:
    """Aggregate punches per day, packing time and door rank into a bigint for hash aggregation."""
    left_join = partial(lookup_join, how="left", lookup_rows=RANKED_DOORS)
    packed_key = "shiftleft(bigint(event_time), 32) + coalesce(rank, 0)"
    days = aggregate(
        left_join(punches, ranks, ["door_id"]),
        EMPLOYEE_DAY_KEY,
        first_time=f"int(shiftright(min({packed_key}), 32))",
        last_time=f"int(shiftright(max({packed_key}), 32))",
        in_rank=f"min({packed_key}) & {2**32 - 1}",
        out_rank=f"max({packed_key}) & {2**32 - 1}",
        punches=count,
    )
    for direction in ("in", "out"):
        days = left_join(
            days,
            ranks.toDF(f"{direction}_door", f"{direction}_rank"),
            [f"{direction}_rank"],
        )
    return days.select(
        *EMPLOYEE_DAY_KEY, "first_time", "last_time", "in_door", "out_door", "punches"
    )


def daily_sessions(
    punches: DataFrame, ranks: DataFrame | None = None, count: str = "count(*)"
) -> DataFrame:
    """Build one session per employee and date, from first to last punch. Supports streaming input.

    The result includes ``TIME_COLUMNS`` and ``SESSION_COLUMNS``. Ties within a second are broken by
    door, so the result is independent of row order. Passing ``ranks`` from ``door_ranks`` gives the
    same result but avoids sorting the punches when door columns are used. ``count`` is the
    aggregate expression that counts a day's punches; override it for pre-aggregated input.
    """
    df = punches.withColumnRenamed("event_date", "work_day")
    if ranks is None:
        days = _aggregate_days_by_door_id(df, count)
    else:
        days = _aggregate_days_by_door_rank(df, ranks, count)
    return with_columns(days, **RESTATED_COLUMNS)


def to_paired_session_schema(sessions: DataFrame) -> DataFrame:
    """Convert daily sessions to the ``paired_session_days`` schema, assuming no breaks in a day."""
    return project(
        sessions,
        *EMPLOYEE_DAY_KEY,
        sessions_cnt="1",
        minutes_sum=MINUTES_WORKED,
        first_in=f"{ARRIVAL_MINUTE} * 60",
        any_remote_day="any_remote",
        door_mismatch_day="if(in_door != out_door, 1, 0)",
        pingpong_day="0",
    )


def _deduplicate_skewed_punches(punches: DataFrame, busy_punches: int) -> DataFrame:
    """Deduplicate punches from skewed badges to one per second, bounding the rows per day.

    Other badges are skipped: it would reshuffle nearly every punch and remove very few rows.
    """
    counts = aggregate(punches, EMPLOYEE_KEY, punches="count(*)")
    skewed_keys = checkpoint(counts.where(f"punches > {busy_punches}").drop("punches"))
    skewed_count = skewed_keys.count()
    if skewed_count == 0:
        return punches
    skewed_punches, other_punches = (
        lookup_join(
            punches,
            skewed_keys,
            EMPLOYEE_KEY,
            how,
            spread_by="event_time",
            lookup_rows=skewed_count,
        )
        for how in ("semi", "anti")
    )
    deduplicated = aggregate(
        skewed_punches, ["event_time", "work_day", *EMPLOYEE_KEY], door="min(door)"
    )
    return other_punches.unionByName(deduplicated)


def paired_session_days(
    punches: DataFrame,
    pingpong_sessions: int = PINGPONG_SESSIONS,
    busy_punches: int = SKEWED_BADGE_PUNCHES,
    laid_out: bool = False,
) -> DataFrame:
    """Pair each day's distinct punch times into entry/exit sessions and aggregate them per day.

    Punches with the same time use the minimum door ID. ``busy_punches`` is the skew threshold and
    never affects the result. Set ``laid_out`` if the punches are already partitioned so that each
    employee-day is small and contained in one partition.
    """
    df = project(
        punches, *EMPLOYEE_KEY, "event_time", work_day="event_date", door="door_id"
    )
    if not laid_out:
        df = _deduplicate_skewed_punches(df, busy_punches).repartition(
            *EMPLOYEE_DAY_KEY
        )
    # A leading hash key speeds up the sort, and storing it as a column lets both windows share it.
    day_key = ", ".join(EMPLOYEE_DAY_KEY)
    df = with_columns(df, day_hash=f"xxhash64({day_key})")
    over_clause = (
        f"OVER (PARTITION BY day_hash, {day_key} ORDER BY event_time, door NULLS LAST)"
    )
    flagged = with_columns(df, repeated=f"event_time <=> lag(event_time) {over_clause}")
    paired = with_columns(
        flagged.where("NOT repeated"),
        is_exit=f"row_number() {over_clause} % 2 = 0",
        entry_time=f"lag(event_time) {over_clause}",
        entry_door=f"lag(door) {over_clause}",
    )
    session_minutes = f"{minute_of_day('event_time')} - {minute_of_day('entry_time')}"
    return aggregate(
        paired,
        EMPLOYEE_DAY_KEY,
        sessions_cnt="int(count_if(NOT is_exit))",
        minutes_sum=f"int(sum(if(is_exit, {session_minutes}, 0)))",
        first_in=f"{minute_of_day('min(event_time)')} * 60",
        any_remote_day=f"max(int({is_remote('door')}))",
        door_mismatch_day="max(if(is_exit AND door != entry_door, 1, 0))",
        pingpong_day=f"int(count_if(NOT is_exit) >= {pingpong_sessions})",
    )
