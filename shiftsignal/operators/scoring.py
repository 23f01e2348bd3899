"""Shared scoring logic for the second-generation flight, burnout and fraud models.

Each model takes a DataFrame with its settings attached as columns (``Settings.attach_model``),
preserves the input columns, and adds ``<factor>_pts`` for each factor, ``factor_count``,
``bonus_pts``, ``risk_score``, ``risk_type`` and ``score_explanation``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import case_when, truncate_to_int
from shiftsignal.functions.frames import with_columns, with_pushdown_barrier, project
from shiftsignal.functions.text import literal, format_template
from shiftsignal.schemas import ATTRIBUTE_COLUMNS, EMPLOYEE_KEY

LEVELS = ("Low Risk", "Medium Risk", "High Risk", "Critical Risk")
ALERT_LEVELS = LEVELS[2:]
TIERS = ("critical", "high", "moderate")

# Size of change at which a factor reaches its full weight.
SHIFT_SATURATION_MINUTES = 60
EXTRA_DAYS_SATURATION = 5

MIN_WORKDAYS_CONDITION = (
    "workdays_b >= min_baseline_days AND workdays_r >= min_recent_days"
)

REPORT_COLUMNS = [
    *EMPLOYEE_KEY,
    *ATTRIBUTE_COLUMNS,
    "risk_score",
    "risk_type",
    "score_explanation",
]


def tier_multiplier_expr(
    factor: str, comparison: str, tiers: Sequence[str] = TIERS
) -> str:
    """Return SQL for the factor's multiplier at the first matching tier, defaulting to 1.

    ``comparison`` is the left operand and operator of the threshold check, e.g. ``"x >"``.
    """
    return case_when(
        (
            (f"{comparison} {factor}_threshold_{tier}", f"{factor}_mult_{tier}")
            for tier in tiers
        ),
        "1D",
    )


def multi_factor_bonus_expr(counts: Iterable[int]) -> str:
    """Return SQL for the bonus at the highest of ``counts`` that ``factor_count`` reaches, else 0."""
    return case_when(
        (
            (f"factor_count >= {n}", f"multi_factor_bonus_{n}")
            for n in sorted(counts, reverse=True)
        ),
        "0D",
    )


def total_points_expr(factors: Iterable[str]) -> str:
    """Return SQL that sums the factor points in the given order, then adds the bonus."""
    return " + ".join([*(f"{factor}_pts" for factor in factors), "bonus_pts"])


def risk_level_expr(points: str) -> str:
    """Return SQL that maps ``points`` to a risk level.

    Each threshold is the lower bound of the next level up: ``threshold_low`` starts Medium Risk.
    """
    low, medium, high, critical = map(literal, LEVELS)
    return f"""CASE WHEN {points} >= threshold_high THEN {critical}
                    WHEN {points} >= threshold_medium THEN {high}
                    WHEN {points} >= threshold_low THEN {medium}
                    ELSE {low} END"""


def level_rank_expr(level: str) -> str:
    """Return SQL for the 1-based position of ``level`` in ``LEVELS``; null if ``level`` is null."""
    return f"array_position(array({', '.join(map(literal, LEVELS))}), {level})"


def score_against_baseline(points: DataFrame, factors: Mapping[str, str]) -> DataFrame:
    """Sum flight or burnout points into a risk score. ``factors`` maps factor names to labels."""
    df = with_columns(points, bonus_pts=multi_factor_bonus_expr((2, 3, 4)))
    totals = with_columns(df, total_pts=total_points_expr(factors))
    labels = {**factors, "bonus": "Multi-factor bonus"}
    breakdown = "; ".join(
        f"{label}: {{{name}_pts:1}}pts" for name, label in labels.items()
    )
    return with_columns(
        with_pushdown_barrier(
            totals, free=[column for column in totals.columns if column != "total_pts"]
        ),
        risk_score=f"least({truncate_to_int('total_pts')}, 100)",
        risk_type=risk_level_expr("total_pts"),
        score_explanation=format_template(breakdown),
    )


def select_report_columns(scores: DataFrame) -> DataFrame:
    """Project scores with employee attributes to the report schema.

    The intervention columns are null because these models do not suggest interventions.
    """
    return project(
        scores,
        *REPORT_COLUMNS[:-1],
        intervention_id="bigint(NULL)",
        intervention_short="string(NULL)",
        intervention_detail="string(NULL)",
        priority="int(NULL)",
        score_explanation="score_explanation",
    )
