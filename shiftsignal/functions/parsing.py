"""Strict parsers for dates, times and numbers. Invalid input yields null instead of an error.

Spark's casts are too lenient (``2025-01-05 junk``, ``NaN``, tab padding), so each parser first
validates the full string against a regex. Callers must trim spaces beforehand.
"""

from shiftsignal.functions.text import literal

_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "([0-9]{1,2})"

# Maps each format hint to its regex and ISO date replacement string, in auto-detection order.
DATE_FORMATS = {
    "yyyy-mm-dd": (f"{_YEAR}-{_MONTH}-{_DAY}", "$1-$2-$3"),
    "mm/dd/yyyy": (f"{_MONTH}/{_DAY}/{_YEAR}", "$3-$1-$2"),
    "dd/mm/yyyy": (f"{_DAY}/{_MONTH}/{_YEAR}", "$3-$2-$1"),
    "dd.mm.yyyy": (f"{_DAY}[.]{_MONTH}[.]{_YEAR}", "$3-$2-$1"),
    "dd-mm-yyyy": (f"{_DAY}-{_MONTH}-{_YEAR}", "$3-$2-$1"),
}

_MINUTES_SECONDS_PATTERN = ":[0-5]?[0-9](?::[0-5]?[0-9](?:[.][0-9]{1,7})?)?"
_TIME_24H_PATTERN = f"(?:[01]?[0-9]|2[0-3]){_MINUTES_SECONDS_PATTERN}"
_TIME_12H_PATTERN = f"(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} ?[AaPp][Mm]"

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = "[+-]?(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regular expression."""
    return f"{text} RLIKE {_anchor_pattern(pattern)}"


def parse_date_as(text: str, date_format: str) -> str:
    """Parse ``text`` as a valid calendar date in the given ``DATE_FORMATS`` format."""
    pattern, iso_replacement = DATE_FORMATS[date_format]
    iso_text = (
        f"regexp_replace({text}, {_anchor_pattern(pattern)}, '{iso_replacement}')"
    )
    return f"if({matches_pattern(text, pattern)}, try_cast({iso_text} AS date), NULL)"


def parse_date(text: str, hint: str = "'auto'") -> str:
    """Parse ``text`` as a date in the format named by the SQL expression ``hint``.

    A null or ``auto`` hint uses the first format that parses; an unknown hint yields null.
    """
    candidates = (
        f"if(coalesce({hint}, 'auto') IN ('auto', '{name}'), {parse_date_as(text, name)}, NULL)"
        for name in DATE_FORMATS
    )
    return f"coalesce({', '.join(candidates)})"


def parse_time(text: str) -> str:
    """Parse a 24-hour or AM/PM time into seconds since midnight.

    Fractional seconds are rounded half up, and the result is capped at 23:59:59.
    """
    has_am_pm = f"(endswith({text}, 'M') OR endswith({text}, 'm'))"
    time_part = f"if({has_am_pm}, rtrim(left({text}, length({text}) - 2)), {text})"
    hour = f"substring_index({text}, ':', 1)"
    hour_minute = f"substring_index({time_part}, ':', 2)"
    minute = f"substring_index({hour_minute}, ':', -1)"
    second = f"substring({time_part}, length({hour_minute}) + 2)"
    hour_modulus = f"if({has_am_pm}, 12, 24)"
    pm_offset = f"if(contains({text}, 'P') OR contains({text}, 'p'), 12, 0)"
    total_seconds = f"""(int({hour}) % {hour_modulus} + {pm_offset}) * 3600
        + int({minute}) * 60 + int(double(concat('0', {second})) + 0.5D)"""
    return f"if({matches_pattern(text, f'{_TIME_24H_PATTERN}|{_TIME_12H_PATTERN}')}, least({total_seconds}, 86399), NULL)"


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse an optionally signed integer within the range of ``sql_type``."""
    return (
        f"if({matches_pattern(text, _INTEGER)}, try_cast({text} AS {sql_type}), NULL)"
    )


def parse_decimal(text: str) -> str:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = f"try_cast({text} AS double)"
    return f"if({matches_pattern(text, _DECIMAL)} AND abs({number}) < double('inf'), {number}, NULL)"
