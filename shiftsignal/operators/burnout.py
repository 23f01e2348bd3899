"""Burnout risk model: score each employee's overwork relative to their own baseline."""

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import clamp, count_true, double, case_when
from shiftsignal.functions.frames import with_columns
from shiftsignal.operators import scoring
from shiftsignal.operators.periods import with_changes
from shiftsignal.operators.settings import Settings
from shiftsignal.parameters import BURNOUT_MODEL

# Factors in weight order, mapped to the labels used in explanations.
FACTORS = {
    "hours": "Hours",
    "arrival": "Arrival",
    "departure": "Departure",
    "non_workday": "Non-workday",
    "sustained": "Sustained presence",
    "sick": "Working while sick",
}

# Fraction of the factor's weight awarded at each tier.
SUSTAINED_SHARES = {"critical": 1.0, "high": 0.7, "moderate": 0.4}
SICK_SHARES = {"high": 1.0, "moderate": 0.6}

# Partial SQL predicates (metric and operator) for each overwork signal; callers append a threshold.
_HOURS_INCREASE_TEST = "hours_change >"
_EARLIER_ARRIVAL_TEST = "-arrival_change >="
_LATER_DEPARTURE_TEST = "departure_change >"
_EXTRA_DAYS_TEST = "non_workday_change >="

_SUSTAINED_PRESENCE_CONDITION = (
    "presence_pct_r >= presence_threshold_moderate AND presence_pct_r >= presence_pct_b"
)


def _tiered_points_expr(
    factor: str, strength: str, weight: str, comparison: str
) -> str:
    return f"{clamp(strength)} * {weight} * {scoring.tier_multiplier_expr(factor, comparison)}"


def _shift_points_expr(factor: str, minutes: str, weight: str, comparison: str) -> str:
    """Score a change in arrival or departure time. Small changes are treated as noise and score 0."""
    points = _tiered_points_expr(
        factor, f"{minutes} / {scoring.SHIFT_SATURATION_MINUTES}", weight, comparison
    )
    return f"if({comparison} {factor}_threshold_moderate, {points}, 0D)"


def _sustained_points_expr() -> str:
    """Score very high presence that has not dropped below baseline, as it leaves no recovery time."""
    share = case_when(
        (f"presence_pct_r >= presence_threshold_{tier}", double(share))
        for tier, share in SUSTAINED_SHARES.items()
    )
    return f"if({_SUSTAINED_PRESENCE_CONDITION}, w_sustained_presence * {share}, 0D)"


def _sick_points_expr() -> str:
    """Score fewer absences combined with longer hours, which suggests working while sick."""
    tier_cases = (
        (
            f"""absence_pct_b > 0
                AND -absence_change > working_sick_absence_threshold_{tier}
                AND hours_change > working_sick_hours_threshold_{tier}""",
            f"w_working_while_sick * {double(share)}",
        )
        for tier, share in SICK_SHARES.items()
    )
    return case_when(tier_cases, "0D")


def burnout_risk(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Compute burnout risk from period metrics for employees with enough workdays in their periods."""
    eligible = settings.attach_model(metrics, BURNOUT_MODEL).where(
        scoring.MIN_WORKDAYS_CONDITION
    )
    overwork_conditions = (
        f"{_HOURS_INCREASE_TEST} multi_factor_threshold_hours_pct",
        f"{_EARLIER_ARRIVAL_TEST} multi_factor_threshold_arrival_min",
        f"{_LATER_DEPARTURE_TEST} multi_factor_threshold_departure_min",
        "non_workday_change > multi_factor_threshold_non_workday",
        _SUSTAINED_PRESENCE_CONDITION,
    )
    extra_days_strength = f"non_workday_change / {scoring.EXTRA_DAYS_SATURATION}"
    points = with_columns(
        with_changes(eligible),
        hours_pts=_tiered_points_expr(
            "hours", "hours_change", "w_hours_increase", _HOURS_INCREASE_TEST
        ),
        arrival_pts=_shift_points_expr(
            "arrival", "-arrival_change", "w_arrival_earlier", _EARLIER_ARRIVAL_TEST
        ),
        departure_pts=_shift_points_expr(
            "departure", "departure_change", "w_departure_later", _LATER_DEPARTURE_TEST
        ),
        non_workday_pts=_tiered_points_expr(
            "non_workday",
            extra_days_strength,
            "w_non_workday_increase",
            _EXTRA_DAYS_TEST,
        ),
        sustained_pts=_sustained_points_expr(),
        sick_pts=_sick_points_expr(),
        factor_count=count_true(overwork_conditions),
    )
    return scoring.score_against_baseline(points, FACTORS)
