"""Definitions of all ``risk_config`` settings, with their types, defaults and fallback policies."""

from dataclasses import dataclass
from enum import Enum


class Policy(str, Enum):
    """Fallback policy for a client-level value that is missing or cannot be parsed."""

    CHAIN = "chain"
    """Use the first value that parses: the client's, then the global one, then the default."""

    ORDERED = "ordered"
    """Use the client's row if it exists, else the global row; use the default if parsing fails."""

    CLIENT_ONLY = "client_only"
    """Use the client's value if it parses, else the default."""


@dataclass(frozen=True)
class Setting:
    """A setting stored under ``prefix + name`` and read into a column called ``name``.

    The type is inferred from the default: int, float, or None for a date that is derived if unset.
    """

    name: str
    default: int | float | None
    policy: Policy = Policy.CHAIN
    prefix: str = ""

    @property
    def key(self) -> str:
        """The ``config_key`` of the setting."""
        return self.prefix + self.name

    @property
    def sql_type(self) -> str:
        """The SQL type that the stored string is parsed as."""
        return {int: "int", float: "double", type(None): "date"}[type(self.default)]


def declare_settings(
    policy: Policy = Policy.CHAIN, prefix: str = "", **defaults: int | float | None
) -> tuple[Setting, ...]:
    """Create settings with a shared policy and prefix from ``name=default`` pairs."""
    return tuple(
        Setting(name, default, policy, prefix) for name, default in defaults.items()
    )


def get_weight_settings(model_settings: tuple[Setting, ...]) -> list[Setting]:
    """Return a model's factor weight settings, in the order in which they are summed."""
    return [setting for setting in model_settings if setting.name.startswith("w_")]


# Calendars: the minimum percentage of employees, or of dates, for a day to count as a working day.
ORG_CALENDAR = declare_settings(calendar_work_threshold_pct=50)
DEPT_CALENDAR = declare_settings(Policy.ORDERED, dept_holiday_threshold_pct=25)
WEEKDAY_PATTERN = declare_settings(Policy.ORDERED, calendar_work_threshold_pct=50.0)

# Comparison windows: fixed dates in the first generation, lengths in months in the second.
ANALYSIS_WINDOWS = declare_settings(
    Policy.ORDERED,
    baseline_start=None,
    baseline_end=None,
    recent_start=None,
    recent_end=None,
)
PERIODS = declare_settings(Policy.ORDERED, baseline_months=9, recent_months=3)

# Absence detection: the attendance rate below which a day is a holiday, and spell length limits.
ABSENCE_DETECTION = declare_settings(
    holiday_coverage_threshold_pct=15, pto_min_block_days=5, sick_max_block_days=3
)

# First-generation scores: weights (``_w_``) and the minimum score that triggers an intervention.
FLIGHT_SCORE = declare_settings(
    flight_w_drop=0.7,
    flight_w_short=0.1,
    flight_w_streak=0.2,
    flight_scale_min_recent_days=10,
    flight_intervention_min_score=15,
)
INTEGRITY_SCORE = declare_settings(
    Policy.CLIENT_ONLY,
    integrity_w_odd=0.5,
    integrity_w_door=0.3,
    integrity_w_ping=0.2,
    integrity_intervention_min_score=10,
)
WORKLOAD_SCORE = declare_settings(
    Policy.CLIENT_ONLY,
    workload_w_long=0.6,
    workload_w_late=0.4,
    workload_w_bonus=0.0,
    workload_intervention_min_score=10,
)

# Second-generation models. Weights (``w_``) are normalized to sum to 100. A factor that crosses a
# threshold, given as a fraction or in minutes or days, is multiplied by the ``mult`` of that tier.
# ``threshold_low``, ``_medium`` and ``_high`` are the upper score bounds of those risk levels.
FLIGHT_MODEL = declare_settings(
    prefix="flight_risk_",
    w_attendance_decline=35.0,
    w_absence_increase=20.0,
    w_hours_decline=15.0,
    w_arrival_change=10.0,
    w_departure_change=10.0,
    w_non_workday_change=5.0,
    attendance_threshold_critical=0.3,
    attendance_threshold_high=0.2,
    attendance_threshold_moderate=0.1,
    attendance_mult_critical=1.5,
    attendance_mult_high=1.3,
    attendance_mult_moderate=1.1,
    absence_threshold_critical=0.25,
    absence_threshold_high=0.15,
    absence_mult_critical=1.4,
    absence_mult_high=1.2,
    multi_factor_threshold_pct=0.05,
    multi_factor_threshold_arrival_min=15,
    multi_factor_threshold_departure_min=15,
    multi_factor_bonus_4=5.0,
    multi_factor_bonus_3=3.0,
    multi_factor_bonus_2=1.0,
    threshold_low=25,
    threshold_medium=50,
    threshold_high=75,
    min_baseline_days=14,
    min_recent_days=7,
)

BURNOUT_MODEL = declare_settings(
    prefix="burnout_risk_",
    w_hours_increase=40.0,
    w_arrival_earlier=15.0,
    w_departure_later=15.0,
    w_non_workday_increase=15.0,
    w_sustained_presence=10.0,
    w_working_while_sick=5.0,
    hours_threshold_critical=0.3,
    hours_threshold_high=0.2,
    hours_threshold_moderate=0.1,
    hours_mult_critical=1.5,
    hours_mult_high=1.3,
    hours_mult_moderate=1.1,
    arrival_threshold_critical=90,
    arrival_threshold_high=60,
    arrival_threshold_moderate=30,
    arrival_mult_critical=1.5,
    arrival_mult_high=1.3,
    arrival_mult_moderate=1.1,
    departure_threshold_critical=90,
    departure_threshold_high=60,
    departure_threshold_moderate=30,
    departure_mult_critical=1.5,
    departure_mult_high=1.3,
    departure_mult_moderate=1.1,
    non_workday_threshold_critical=6,
    non_workday_threshold_high=4,
    non_workday_threshold_moderate=2,
    non_workday_mult_critical=1.5,
    non_workday_mult_high=1.3,
    non_workday_mult_moderate=1.1,
    presence_threshold_critical=0.98,
    presence_threshold_high=0.95,
    presence_threshold_moderate=0.9,
    working_sick_absence_threshold_high=0.2,
    working_sick_absence_threshold_moderate=0.1,
    working_sick_hours_threshold_high=0.1,
    working_sick_hours_threshold_moderate=0.05,
    multi_factor_threshold_hours_pct=0.1,
    multi_factor_threshold_arrival_min=30,
    multi_factor_threshold_departure_min=30,
    multi_factor_threshold_non_workday=1,
    multi_factor_bonus_4=10.0,
    multi_factor_bonus_3=6.0,
    multi_factor_bonus_2=3.0,
    threshold_low=30,
    threshold_medium=50,
    threshold_high=70,
    min_baseline_days=14,
    min_recent_days=7,
)

FRAUD_MODEL = declare_settings(
    prefix="fraud_risk_",
    w_door_mismatch=35.0,
    w_pingpong=25.0,
    w_odd_hours=15.0,
    w_session_length=10.0,
    w_sessions_per_day=10.0,
    multi_factor_threshold_percentile=90.0,
    multi_factor_bonus_3=5.0,
    multi_factor_bonus_2=3.0,
    session_length_negative_threshold=-2.0,
    min_peer_group_size=5,
    min_days_analyzed=5,
    threshold_low=40,
    threshold_medium=60,
    threshold_high=80,
)

# Z-score to percentile conversion: a linear function, plus a step table keyed by minimum z-score.
PERCENTILE_STEPS = {0.5: 69.1, 1.0: 84.1, 1.5: 93.3, 2.0: 97.7, 2.5: 99.4, 3.0: 100.0}
FRAUD_CONVERSION = declare_settings(
    prefix="fraud_risk_percentile_",
    base=50.0,
    slope=20.0,
    **{f"z_{step}": z for step, z in enumerate(PERCENTILE_STEPS, 1)},
    **{
        f"value_{step}": value
        for step, value in enumerate(PERCENTILE_STEPS.values(), 1)
    },
)

# Settings grouped by reader. A key may have several readers, each with its own type and policy.
READERS = {
    "company calendar": ORG_CALENDAR,
    "department calendar": DEPT_CALENDAR,
    "weekday pattern": WEEKDAY_PATTERN,
    "analysis windows": ANALYSIS_WINDOWS,
    "periods": PERIODS,
    "absence detection": ABSENCE_DETECTION,
    "flight score": FLIGHT_SCORE,
    "integrity score": INTEGRITY_SCORE,
    "workload score": WORKLOAD_SCORE,
    "flight model": FLIGHT_MODEL,
    "burnout model": BURNOUT_MODEL,
    "fraud model": FRAUD_MODEL,
    "fraud conversions": FRAUD_CONVERSION,
}

# Lookup by config key. For shared keys, the first reader's definition takes precedence.
SETTINGS_BY_KEY = {
    setting.key: setting for group in reversed(READERS.values()) for setting in group
}
