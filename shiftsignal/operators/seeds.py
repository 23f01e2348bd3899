"""Seed data for a new installation: global settings, interventions and their score bands."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shiftsignal import parameters
from shiftsignal.functions.frames import create_literal_df
from shiftsignal.functions.text import literal

# Seed values for the general settings, as stored strings. Some differ from the defaults in
# ``parameters``, which apply only when no value is stored.
GENERAL_SETTINGS = {
    "calendar_work_threshold_pct": "30",
    "short_session_minutes": "180",
    "odd_min_minutes": "10",
    "odd_max_minutes": "60",
    "long_day_minutes": "600",
    "late_start_hhmm": "10:00",
    "flight_w_drop": "0.70",
    "flight_w_short": "0.10",
    "flight_w_streak": "0.20",
    "flight_scale_min_recent_days": "10",
    "flight_intervention_min_score": "15",
    "integrity_w_odd": "0.50",
    "integrity_w_door": "0.30",
    "integrity_w_ping": "0.20",
    "workload_w_long": "0.60",
    "workload_w_late": "0.40",
    "workload_bonus_points": "5",
    "workload_bonus_delta_pct": "10",
    "integrity_intervention_min_score": "15",
    "workload_intervention_min_score": "15",
    "window_baseline_pct": "70",
    "recent_min_days": "20",
    "recent_max_days": "45",
    "holiday_coverage_threshold_pct": "15",
    "dept_holiday_threshold_pct": "25",
    "pto_min_block_days": "5",
    "sick_max_block_days": "3",
    "baseline_months": "9",
    "recent_months": "3",
    "baseline_min_days": "15",
}

# Seed values for the three risk models. The bonus weights are informational only and record each
# bonus's maximum. The threshold for very short sessions is not seeded.
MODEL_SETTINGS = {
    setting.key: str(setting.default)
    for setting in parameters.FLIGHT_MODEL
    + parameters.BURNOUT_MODEL
    + parameters.FRAUD_MODEL
    if setting.name != "session_length_negative_threshold"
} | {
    "flight_risk_w_multi_factor_bonus": "5.0",
    "burnout_risk_w_multi_factor_bonus": "10.0",
    "fraud_risk_w_multi_factor_bonus": "5.0",
}

# Default interventions in ID order, mapping the name shown in reports to its description.
INTERVENTIONS = {
    "1:1 Manager Check-in": "Meet in private, ask how things are going, and agree on next steps.",
    "Career Path Discussion": "Lay out ways to grow here and plan the next three months together.",
    "Pulse Survey / Stay Interview": "Ask what keeps the employee here and what might not.",
    "Recognition Boost": "Thank the employee, soon and visibly, for something they did.",
    "Compensation Review": "Compare pay and benefits with the market, and close any gap.",
    "Flexible Work Arrangement": "Offer more say over where and when the work is done.",
    "Role/Project Realignment": "Move the employee to work that suits their strengths better.",
    "Workload Rebalancing": "Hand over tasks, move deadlines or bring in help.",
    "Wellbeing Resources": "Point to counselling and rest days, and help to protect time off.",
    "Coaching & Mentoring": "Find an experienced colleague to give regular feedback.",
    "Skills Training": "Book training for what the role now demands.",
    "Team Capacity Review": "Check whether the team is large enough for what it is asked to do.",
    "Policy Refresher": "Go over the rules for recording time and what follows a breach.",
    "Compliance Review": "Have HR and security look into the anomalies in confidence.",
    "Pattern Escalation": "Put a recurring pattern on record with HR.",
    "Badge/Access Audit": "Compare the badge's use with door and location logs.",
    "Performance Check-in": "Restate the goals, remove obstacles and meet again soon.",
    "HRBP Partnership": "Ask the HR business partner to coordinate several measures.",
    "Peer Buddy Program": "Name a colleague as an everyday point of contact.",
    "Escalation to HRBP": "Hand the case to the HR business partner.",
    "No Intervention Needed": "Nothing to do beyond the usual reviews.",
}

# Default score bands, mapping (risk type, min score, max score) to interventions in priority order.
BANDS = {
    ("flight", 0, 39): ("1:1 Manager Check-in", "Wellbeing Resources"),
    ("flight", 40, 59): (
        "Career Path Discussion",
        "Recognition Boost",
        "Role/Project Realignment",
    ),
    ("flight", 60, 79): (
        "Career Path Discussion",
        "Compensation Review",
        "Flexible Work Arrangement",
        "Team Capacity Review",
    ),
    ("flight", 80, 100): (
        "Career Path Discussion",
        "Compensation Review",
        "Flexible Work Arrangement",
        "Escalation to HRBP",
    ),
    ("workload", 0, 39): ("1:1 Manager Check-in", "Wellbeing Resources"),
    ("workload", 40, 59): (
        "Workload Rebalancing",
        "Wellbeing Resources",
        "Team Capacity Review",
    ),
    ("workload", 60, 79): (
        "Workload Rebalancing",
        "Performance Check-in",
        "Coaching & Mentoring",
        "Skills Training",
    ),
    ("workload", 80, 100): (
        "Workload Rebalancing",
        "Performance Check-in",
        "HRBP Partnership",
        "Escalation to HRBP",
    ),
    ("integrity", 0, 39): ("1:1 Manager Check-in", "Policy Refresher"),
    ("integrity", 40, 59): ("Policy Refresher", "Pattern Escalation"),
    ("integrity", 60, 79): (
        "Policy Refresher",
        "Compliance Review",
        "Badge/Access Audit",
    ),
}


def create_settings_df(spark: SparkSession, values: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame of ``config_key`` and ``config_value`` from a mapping of settings."""
    rows = (
        {"config_key": literal(k), "config_value": literal(v)}
        for k, v in values.items()
    )
    return create_literal_df(spark, rows)


def create_default_interventions(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``INTERVENTIONS`` with the ``interventions`` table schema."""
    rows = (
        {
            "intervention_id": f"{intervention_id}L",
            "short_text": literal(name),
            "long_description": literal(description),
            "is_active": "1",
        }
        for intervention_id, (name, description) in enumerate(
            INTERVENTIONS.items(), start=1
        )
    )
    return create_literal_df(spark, rows)


def create_default_bands(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``BANDS`` that references each intervention by ``short_text``."""
    rows = (
        {
            "risk_type": literal(risk_type),
            "min_score": str(min_score),
            "max_score": str(max_score),
            "priority": str(priority),
            "short_text": literal(name),
        }
        for (risk_type, min_score, max_score), names in BANDS.items()
        for priority, name in enumerate(names, start=1)
    )
    return create_literal_df(spark, rows)
