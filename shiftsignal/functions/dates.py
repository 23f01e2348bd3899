"""Date and time SQL expressions. Times of day are represented as int seconds since midnight."""

# Dates are 32-bit day counts, so subtracting dates more than this many months away can overflow.
_MAX_MONTHS = 2**30 // 31


def in_window(day: str, window: str) -> str:
    """Check whether ``day`` is in the row's ``baseline`` or ``recent`` window, bounds inclusive."""
    return f"({day} >= {window}_start AND {day} <= {window}_end)"


def weekday_count(weekday: str | int, start_date: str, end_date: str) -> str:
    """Count the occurrences of ``weekday`` (Monday is 0) in an inclusive date range."""
    offset_days = f"pmod({weekday} - weekday({start_date}), 7)"
    return (
        f"greatest((datediff({end_date}, {start_date}) - {offset_days} + 7) DIV 7, 0)"
    )


def months_before(day: str, months: str | int) -> str:
    """Subtract ``months`` from ``day``, clamping to month end if the target month is shorter."""
    return f"add_months({day}, -int(least(greatest({months}, -{_MAX_MONTHS}), {_MAX_MONTHS})))"


def month_index(day: str) -> str:
    """Return a sequential calendar month number, ignoring the day of the month."""
    return f"(year({day}) * 12 + month({day}))"


def minute_of_day(seconds: str) -> str:
    """Convert seconds since midnight to whole minutes since midnight."""
    return f"int({seconds} DIV 60)"


def to_minute_timestamp(day: str, seconds: str) -> str:
    """Combine a date and time of day into a timezone-naive timestamp, truncated to the minute."""
    return (
        f"timestampadd(MINUTE, {minute_of_day(seconds)}, CAST({day} AS timestamp_ntz))"
    )
