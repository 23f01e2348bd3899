"""Attendance bitmaps that store the days each employee was present in a single row.

Calendars and most first-generation logic only need to know whether an employee was present. A
``day_set`` maps each 64-day block to a bitmask with one bit per day, so a year takes about six
entries. Blocks are partially aggregated before the shuffle, which moves roughly 30 times fewer
rows than shuffling one row per employee and day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.schemas import EMPLOYEE_KEY

# Mask of bits 0, 7, ... 63 as a signed long. These days of a block fall on the same weekday.
_WEEKDAY_BITMASK = sum(1 << bit for bit in range(0, 64, 7)) - (1 << 64)


def _block_index_expr(day: str) -> str:
    return f"shiftright(unix_date({day}), 6)"


def _bit_index_expr(day: str) -> str:
    return f"(unix_date({day}) & 63)"


def build_day_blocks(sessions: DataFrame) -> DataFrame:
    """Return one row per employee and non-empty ``block``, with its days encoded in ``bits``."""
    return aggregate(
        with_columns(sessions, block=_block_index_expr("work_day")),
        [*EMPLOYEE_KEY, "block"],
        bits=f"bit_or(shiftleft(1L, {_bit_index_expr('work_day')}))",
        first_day="min(work_day)",
        last_day="max(work_day)",
    )


def day_sets(sessions: DataFrame) -> DataFrame:
    """Build each employee's ``day_set``, along with its ``first_day`` and ``last_day``."""
    return aggregate(
        build_day_blocks(sessions),
        EMPLOYEE_KEY,
        day_set="map_from_entries(collect_list(struct(block, bits)))",
        first_day="min(first_day)",
        last_day="max(last_day)",
    )


def contains_day(day: str) -> str:
    """Return a SQL predicate for whether ``day`` is in ``day_set``; false if the set is null."""
    return f"coalesce(bit_get(day_set[{_block_index_expr(day)}], {_bit_index_expr(day)}) = 1, false)"


def days_by_weekday() -> str:
    """Return a SQL expression that counts the days in ``day_set`` per weekday, Monday to Sunday."""
    # The Unix epoch was a Thursday, and each block starts one weekday later than the previous one.
    first_bit = "pmod(nth - 3 - entry.key, 7)"
    days_in_block = (
        f"bit_count(entry.value & shiftleft({_WEEKDAY_BITMASK}L, {first_bit}))"
    )
    total_days = f"aggregate(map_entries(day_set), 0L, (total, entry) -> total + {days_in_block})"
    return f"transform(sequence(0, 6), nth -> {total_days})"


def last_day_until_expr(cutoff: str) -> str:
    """Return a SQL expression for the latest day in ``day_set`` on or before ``cutoff``.

    The expression is null if there is no such day.
    """
    cutoff_mask = f"shiftrightunsigned(-1L, 63 - {_bit_index_expr(cutoff)})"
    masked_bits = f"(entry.value & if(entry.key = {_block_index_expr(cutoff)}, {cutoff_mask}, -1L))"
    last_day_in_block = f"entry.key * 64 + length(bin({masked_bits})) - 1"
    candidate_day = f"if(entry.key <= {_block_index_expr(cutoff)} AND {masked_bits} != 0, {last_day_in_block}, NULL)"
    return f"date_from_unix_date(array_max(transform(map_entries(day_set), entry -> {candidate_day})))"


def explode_day_blocks(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode day blocks into one row per employee and ``work_day``, keeping ``extra_columns``."""
    days = with_columns(blocks, bit="explode(sequence(0, 63))").where(
        "bit_get(bits, bit) = 1"
    )
    return project(
        days,
        *EMPLOYEE_KEY,
        *extra_columns,
        work_day="date_from_unix_date(block * 64 + bit)",
    )


def explode_day_sets(day_sets_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode day sets into one row per employee and ``work_day``, keeping ``extra_columns``."""
    blocks = project(
        day_sets_df, *EMPLOYEE_KEY, *extra_columns, "explode(day_set) AS (block, bits)"
    )
    return explode_day_blocks(blocks, *extra_columns)


def compute_block_headcounts(
    day_sets_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return one row per group and ``block``, with a ``counts`` array of daily headcounts."""
    blocks = project(day_sets_df, *group_by, "explode(day_set) AS (block, bits)")
    bit_sums = ", ".join(f"int(sum(bit_get(bits, {bit})))" for bit in range(64))
    return aggregate(blocks, [*group_by, "block"], counts=f"array({bit_sums})")


def explode_block_headcounts(blocks: DataFrame, count_column: str) -> DataFrame:
    """Explode block headcounts into one row per group and ``work_day`` with a nonzero count."""
    other_columns = blocks.drop("block", "counts").columns
    days = project(
        blocks, *other_columns, "block", f"posexplode(counts) AS (bit, {count_column})"
    )
    work_day = "date_from_unix_date(block * 64 + bit) AS work_day"
    return project(
        days.where(f"{count_column} > 0"), *other_columns, work_day, count_column
    )


def compute_daily_headcounts(
    day_sets_df: DataFrame, group_by: Sequence[str], count_column: str
) -> DataFrame:
    """Count present employees per group and ``work_day``, omitting days with no attendance.

    Blocks are aggregated before exploding, so no task holds or shuffles a row per employee and day.
    """
    return explode_block_headcounts(
        compute_block_headcounts(day_sets_df, group_by), count_column
    )
