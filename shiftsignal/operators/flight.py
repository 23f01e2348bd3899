"""Flight risk model: scores each employee's disengagement relative to their own baseline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import clamp, count_true, double, case_when
from shiftsignal.functions.frames import aggregate, with_columns
from shiftsignal.functions.text import literal
from shiftsignal.operators import scoring
from shiftsignal.operators.periods import with_changes
from shiftsignal.operators.settings import Settings, normalize_weights
from shiftsignal.parameters import FLIGHT_MODEL, get_weight_settings

# Maps each factor to its label in explanations, in the same order as the weight settings.
FACTORS = {
    "attendance": "Attendance",
    "absence": "Absence",
    "hours": "Hours",
    "arrival": "Arrival",
    "departure": "Departure",
    "non_workday": "Non-workday",
}

# Strength of each disengagement signal, from 0 to 1.
SIGNALS = {
    "attendance": clamp("-presence_change"),
    "absence": clamp("absence_change"),
    "hours": clamp("-hours_change"),
    "arrival": clamp(f"arrival_change / {scoring.SHIFT_SATURATION_MINUTES}"),
    "departure": clamp(f"-departure_change / {scoring.SHIFT_SATURATION_MINUTES}"),
    "non_workday": clamp(f"non_workday_change / {scoring.EXTRA_DAYS_SATURATION}"),
}

# Recommended tuning scenarios and the settings that each one overrides.
SCENARIOS = {
    "more_sensitive": {
        "threshold_low": 15,
        "attendance_threshold_moderate": 0.05,
        "multi_factor_threshold_pct": 0.03,
    },
    "less_sensitive": {
        "threshold_low": 30,
        "attendance_threshold_moderate": 0.15,
        "multi_factor_threshold_pct": 0.08,
    },
    "more_attendance": {"w_attendance_decline": 40},
    "more_absence": {"w_absence_increase": 25},
    "less_time": {"w_arrival_change": 5, "w_departure_change": 5},
}


def flight_risk(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Score flight risk for every employee whose periods meet the minimum workday count."""
    return apply_model(settings.attach_model(metrics, FLIGHT_MODEL))


def apply_model(df: DataFrame) -> DataFrame:
    """Score period metrics that have the model's settings attached. The output can be rescored."""
    point_exprs = {
        f"{factor}_pts": f"{signal} * {weight.name}"
        for (factor, signal), weight in zip(
            SIGNALS.items(), get_weight_settings(FLIGHT_MODEL), strict=True
        )
    }
    point_exprs["attendance_pts"] += " * " + scoring.tier_multiplier_expr(
        "attendance", "-presence_change >"
    )
    point_exprs["absence_pts"] += " * " + scoring.tier_multiplier_expr(
        "absence", "absence_change >", tiers=("critical", "high")
    )
    decline_conditions = (
        "-presence_change > multi_factor_threshold_pct",
        "-hours_change > multi_factor_threshold_pct",
        "arrival_change > multi_factor_threshold_arrival_min",
        "-departure_change > multi_factor_threshold_departure_min",
    )
    changes = with_changes(df.where(scoring.MIN_WORKDAYS_CONDITION))
    return scoring.score_against_baseline(
        with_columns(
            changes, **point_exprs, factor_count=count_true(decline_conditions)
        ),
        FACTORS,
    )


def compare_scenarios(
    metrics: DataFrame,
    settings: Settings,
    scenarios: Mapping[str, Mapping[str, float]] = SCENARIOS,
) -> DataFrame:
    """Count each client's employees by risk level under its ``current`` settings and each scenario.

    All scenarios are scored in one pass, and stored settings are not modified.
    """
    scenario_names = ", ".join(map(literal, ["current", *scenarios]))
    scenario_metrics = with_columns(
        settings.attach(metrics, FLIGHT_MODEL),
        scenario=f"explode(array({scenario_names}))",
    )
    branches_by_setting: dict[str, list[tuple[str, str]]] = {}
    for scenario, overrides in scenarios.items():
        for name, value in overrides.items():
            branches_by_setting.setdefault(name, []).append(
                (f"scenario = {literal(scenario)}", double(value))
            )
    with_overrides = with_columns(
        scenario_metrics,
        **{
            name: case_when(branches, name)
            for name, branches in branches_by_setting.items()
        },
    )
    scored = with_columns(
        apply_model(normalize_weights(with_overrides, FLIGHT_MODEL)),
        current_type="""max(if(scenario = 'current', risk_type, NULL))
            OVER (PARTITION BY client_id, emp_id)""",
    )
    level_counts = {
        f"{level.split()[0].lower()}_count": f"count_if(risk_type = {literal(level)})"
        for level in scoring.LEVELS
    }
    return aggregate(
        scored,
        ["client_id", "scenario"],
        **level_counts,
        avg_score="avg(risk_score)",
        changed_level="count_if(risk_type != current_type)",
    )
