"""First-generation flight, integrity and workload scores, computed from window metrics.

Each scoring function preserves its input columns and adds intermediate columns, ``risk_type``,
``risk_score``, ``score_explanation`` and ``min_score_to_act``. The scores are not capped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shiftsignal import parameters
from shiftsignal.functions.arithmetic import safe_percent, safe_divide, round_to_int
from shiftsignal.functions.frames import with_columns
from shiftsignal.functions.joins import with_group_totals
from shiftsignal.functions.text import format_template
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import CLIENT_KEY, WINDOW_NAMES_BY_PREFIX

POINTS_PER_SHORT_GAP = 5
STREAK_DAYS = 3
STREAK_POINTS = 10
MAX_EXPLANATION_LENGTH = 600


def _build_windows_template(details: str = "") -> str:
    """Build the explanation template for both windows.

    In ``details``, ``#`` is replaced with the column suffix and ``@`` with the window name.
    """
    template = "@[{@_start}→{@_end}, workdays={@_days}" + details + "]"
    return " ".join(
        template.replace("@", name).replace("#", suffix)
        for suffix, name in WINDOW_NAMES_BY_PREFIX.items()
    )


def flight_scores(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Score the drop in presence, short gaps and long absences, scaled down for few recent days.

    Presence is measured against the company's workdays (``with_workday_counts``). If the metrics
    include excused absences, those days are excluded from workdays, gaps and streaks. An employee
    excused for the entire recent window has a presence drop of zero.
    """
    df = settings.attach(metrics, parameters.FLIGHT_SCORE)
    net_workdays = {
        suffix: f"greatest(workdays_{suffix} - coalesce(excused_days_{suffix}, 0), 0)"
        for suffix in WINDOW_NAMES_BY_PREFIX
    }
    leave_days = (
        "leave_r" if "leave_r" in metrics.columns else "coalesce(excused_days_r, 0)"
    )
    scored_days = f"(recent_days - {leave_days})"
    df = with_columns(
        df,
        **{
            f"workdays_{suffix}": net_workdays[suffix]
            for suffix in WINDOW_NAMES_BY_PREFIX
        },
        **{
            f"present_{suffix}": f"worked_days_{suffix}"
            for suffix in WINDOW_NAMES_BY_PREFIX
        },
        **{
            f"pct_{suffix}": safe_percent(f"worked_days_{suffix}", net_workdays[suffix])
            for suffix in WINDOW_NAMES_BY_PREFIX
        },
        short_gaps="coalesce(short_gap_count_r_adj, short_gap_count_r)",
        streak="coalesce(max_off_run_adj, max_off_run)",
        adjusted="if(excused_days_r IS NULL, 'N', 'Y')",
        damping=f"""if({scored_days} >= flight_scale_min_recent_days, 1D,
                       {safe_divide(scored_days, "flight_scale_min_recent_days")})""",
    )
    is_fully_excused = f"{leave_days} > 0 AND least(workdays_r, {scored_days}) <= 0"
    presence_drop = f"if({is_fully_excused}, 0D, greatest(0D, pct_b - pct_r))"
    points = f"""flight_w_drop * {presence_drop}
        + flight_w_short * ({POINTS_PER_SHORT_GAP} * short_gaps)
        + flight_w_streak * if(streak >= {STREAK_DAYS}, {STREAK_POINTS}, 0)"""
    explanation = (
        _build_windows_template(
            ", adj_workdays={workdays_#}, present={present_#}, pres={pct_#:2}%"
        )
        + "; drop={presence_drop:2}; short_gaps={short_gaps}; streak={streak}"
        + "; scaled={raw_score}×{damping:4}; adj={adjusted}"
    )
    return with_columns(
        with_columns(df, presence_drop=presence_drop, raw_score=round_to_int(points)),
        risk_type="'flight'",
        risk_score=round_to_int("raw_score * damping"),
        score_explanation=format_template(explanation),
        min_score_to_act="flight_intervention_min_score",
    )


def _rescale_to_percent(metrics: DataFrame, rates: Mapping[str, str]) -> DataFrame:
    """Add rates as percentages, treating a client's rates as fractions if none exceeds 1."""
    scale = f"if(max(greatest({', '.join(rates.values())})) > 1, 1, 100)"
    df = with_group_totals(metrics, [(CLIENT_KEY, {"rate_scale": scale})])
    return with_columns(
        df, **{name: f"{rate} * rate_scale" for name, rate in rates.items()}
    )


def compute_integrity_scores(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Score remote, door-mismatch and ping-pong days. ``metrics`` is read twice."""
    rates = {
        "odd_pct": "odd_pct_r",
        "door_pct": "door_mis_pct_r",
        "ping_pct": "pingpong_pct_r",
    }
    df = settings.attach(
        _rescale_to_percent(metrics, rates), parameters.INTEGRITY_SCORE
    )
    points = "odd_pct * integrity_w_odd + door_pct * integrity_w_door + ping_pct * integrity_w_ping"
    explanation = (
        _build_windows_template(
            ", adj_workdays={@_days}, present={pres_#}, pres={pres_#_norm:2}%"
        )
        + " ; odd={odd_pct:2}% ×{integrity_w_odd}; doors={door_pct:2}% ×{integrity_w_door}"
        + "; ping={ping_pct:2}% ×{integrity_w_ping}; total={risk_score}"
    )
    return with_columns(
        with_columns(df, risk_score=round_to_int(points)),
        risk_type="'integrity'",
        score_explanation=f"left({format_template(explanation)}, {MAX_EXPLANATION_LENGTH})",
        min_score_to_act="integrity_intervention_min_score",
    )


def compute_workload_scores(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Score long days, late starts and the change in hours. ``metrics`` is read twice."""
    df = with_columns(
        _rescale_to_percent(metrics, {"long_pct": "long_r", "late_pct": "late_r"}),
        hours_change_pct=safe_percent("avg_min_r - avg_min_b", "avg_min_b"),
    )
    points = """long_pct * workload_w_long + late_pct * workload_w_late
        + hours_change_pct * workload_w_bonus"""
    rates_explanation = format_template(
        _build_windows_template()
        + " ; long={long_pct:2}% ×{workload_w_long}; late={late_pct:2}% ×{workload_w_late}; "
    )
    bonus_explanation = f"""if(workload_w_bonus = 0 OR avg_min_b IS NULL OR avg_min_r IS NULL,
        'Δavg=0% → bonus=0', {format_template("Δavg={hours_change_pct:2}% ×{workload_w_bonus}")})"""
    return with_columns(
        settings.attach(df, parameters.WORKLOAD_SCORE),
        risk_type="'workload'",
        risk_score=round_to_int(points),
        score_explanation=f"left(concat({rates_explanation}, {bonus_explanation}), {MAX_EXPLANATION_LENGTH})",
        min_score_to_act="workload_intervention_min_score",
    )
