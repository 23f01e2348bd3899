"""Numeric expressions. They compute in doubles and raise no error, whatever a client sets."""

from collections.abc import Iterable

_INT_RANGE = (-(2**31), 2**31 - 1)

# Abramowitz and Stegun, formula 26.2.17: the normal tail to within 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def double(value: float | None) -> str:
    """A literal of type double; a bare ``0.7`` would be a decimal."""
    return "double(NULL)" if value is None else f"{float(value)!r}D"


def safe_divide(part: str, whole: str) -> str:
    """``part / whole``, or 0 where that is undefined."""
    return f"coalesce(try_divide({part}, {whole}), 0D)"


def safe_percent(part: str, whole: str) -> str:
    """``part * 100 / whole``, or 0 where that is undefined."""
    return safe_divide(f"({part}) * 100D", whole)


def clamp(value: str, low: float = 0, high: float = 1) -> str:
    """``value`` limited to the range from ``low`` to ``high``."""
    return f"least({double(high)}, greatest({double(low)}, {value}))"


def floor_hundredths(value: str) -> str:
    """``value`` rounded down to two decimals."""
    return f"floor(({value}) * 100) / 100"


def truncate_to_int(value: str) -> str:
    """``value`` without its fraction, as an int that saturates instead of overflowing."""
    return f"int({clamp(value, *_INT_RANGE)})"


def round_to_int(value: str) -> str:
    """The nearest int, with halves rounded away from zero."""
    return truncate_to_int(f"round({value})")


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """The result of the first (condition, result) pair whose condition holds."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def count_true(conditions: Iterable[str]) -> str:
    """How many of the conditions hold."""
    return "(" + " + ".join(f"if({condition}, 1, 0)" for condition in conditions) + ")"


def normal_cdf(z: str) -> str:
    """The standard normal probability of a value at or below ``z``; exactly 0.5 at 0."""
    t = f"(1 / (1 + {double(_TAIL_SCALE)} * abs({z})))"
    series = "0D"
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        series = f"{t} * ({double(coefficient)} + {series})"
    tail = f"exp(-0.5D * ({z}) * ({z})) / sqrt(2 * pi()) * {series}"
    return f"(0.5D + signum({z}) * (0.5D - {tail}))"
