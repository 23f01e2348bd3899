"""Manager dashboards: employee rankings, risk factors, distributions and model comparisons."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftsignal.functions.arithmetic import safe_percent, truncate_to_int
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    explode_variants,
    project,
    union_all,
)
from shiftsignal.functions.joins import join_by_employee, lookup_join
from shiftsignal.functions.ranks import with_group_positions
from shiftsignal.functions.text import literal, is_in, format_template
from shiftsignal.operators import burnout, flight, fraud, scoring
from shiftsignal.operators.sessions import SESSION_COLUMNS
from shiftsignal.schemas import ATTRIBUTE_COLUMNS, CLIENT_KEY, EMPLOYEE_KEY

TOP_EMPLOYEE_COUNT = 20

FILTER_COLUMNS = ("client_id", "model", *ATTRIBUTE_COLUMNS, "risk_type", "trend")

FACTORS = {
    "flight": flight.FACTORS,
    "burnout": burnout.FACTORS,
    "fraud": fraud.MEASURES,
}


def build_session_listing(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the sessions report: daily sessions with the employee's department, role and site."""
    return project(
        join_by_employee(sessions, profiles),
        "'Sessions' AS report_name",
        "client_id",
        "work_day",
        "emp_id",
        *ATTRIBUTE_COLUMNS,
        *SESSION_COLUMNS,
    )


def build_window_listing(metrics: DataFrame) -> DataFrame:
    """Build the window report: each employee's baseline and recent windows and working days."""
    return project(
        metrics,
        "'Window' AS report_name",
        *EMPLOYEE_KEY,
        *ATTRIBUTE_COLUMNS,
        *(
            f"{window}_{suffix}"
            for window in ("baseline", "recent")
            for suffix in ("start", "end", "days")
        ),
    )


def build_flight_listing(report: DataFrame, windows: DataFrame) -> DataFrame:
    """Format the flight risk report for applications, as of the end of the recent window.

    ``windows`` may have one row per client or one row per employee.
    """
    join_fn = join_by_employee if "emp_id" in windows.columns else lookup_join
    return project(
        join_fn(report, windows),
        report_name="'Flight Risk'",
        client_id="client_id",
        asof_date="recent_end",
        emp_id="emp_id",
        department="department",
        role="emp_role",
        flight_score="risk_score",
        reasons="score_explanation",
        intervention="intervention_short",
        baseline_range=format_template("{baseline_start} to {baseline_end}"),
        recent_range=format_template("{recent_start} to {recent_end}"),
    )


def union_model_scores(
    scores: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of each model's scores, adding a ``model`` column."""
    return union_all(
        project(df, *columns, model=literal(name)) for name, df in scores.items()
    )


def _select_score_and_level(
    model: str, scores: DataFrame, *extra_columns: str
) -> DataFrame:
    aliases = {f"{model}_score": "risk_score", f"{model}_level": "risk_type"}
    return project(scores, *EMPLOYEE_KEY, *extra_columns, **aliases)


def join_model_scores(
    employees: DataFrame, scores: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join ``<model>_score`` and ``<model>_level``, which are null for unscored employees."""
    for model, df in scores.items():
        employees = join_by_employee(
            employees, _select_score_and_level(model, df), "left"
        )
    return employees


def get_top_employees(
    model_scores: DataFrame, count: int = TOP_EMPLOYEE_COUNT
) -> DataFrame:
    """Return the highest-scoring employees per client and model, with their ``risk_rank``.

    Spark applies the limit in every task before the shuffle, so no single partition receives all
    of a large client's rows.
    """
    rank = "row_number() OVER (PARTITION BY client_id, model ORDER BY risk_score DESC, emp_id)"
    return with_columns(model_scores, risk_rank=rank).where(f"risk_rank <= {count}")


def build_filtered_listings(
    dashboard: DataFrame, named_filters: Mapping[str, Mapping[str, Collection[str]]]
) -> DataFrame:
    """Return the dashboard rows that match all filters of each ``listing``, with a ``list_rank``.

    A filter maps one of ``FILTER_COLUMNS`` to the exact values it accepts. Rows are ranked within
    each listing, client and model, by descending score and then employee ID. All listings are
    ranked together in evenly sized range partitions, so tied scores do not cause skew.
    """
    listing_exprs = []
    for name, filters in named_filters.items():
        if unknown := filters.keys() - FILTER_COLUMNS:
            raise ValueError(
                f"The dashboard cannot be filtered by {', '.join(sorted(unknown))}."
            )
        predicates = [is_in(column, values) for column, values in filters.items()]
        listing_exprs.append(
            f"if({' AND '.join(predicates) or 'true'}, {literal(name)}, NULL)"
        )
    listings = with_columns(
        dashboard, listing=f"explode(array_compact(array({', '.join(listing_exprs)})))"
    )

    order_by = [F.desc("risk_score"), "emp_id"]
    return with_group_positions(
        listings, ["client_id", "listing", "model"], order_by
    ).selectExpr(
        *("listing", "client_id", "model", "emp_id", "int(place + 1) AS list_rank"),
        *(*ATTRIBUTE_COLUMNS, "risk_score", "risk_type", "previous_score", "trend"),
    )


def compute_level_distribution(model_scores: DataFrame) -> DataFrame:
    """Count employees per risk level by department, role and site, and for the whole client."""
    dimensions = [
        {"dimension": literal(name), "dimension_value": name}
        for name in ATTRIBUTE_COLUMNS
    ]
    dimensions.append({"dimension": "'all'", "dimension_value": "string(NULL)"})
    group_key = ["client_id", "model", "dimension", "dimension_value"]
    level_stats = aggregate(
        explode_variants(
            model_scores, ["client_id", "model", "risk_type", "risk_score"], dimensions
        ),
        [*group_key, "risk_type"],
        employees="count(*)",
        avg_score="avg(risk_score)",
        max_score="max(risk_score)",
    )
    share = safe_percent(
        "employees", f"sum(employees) OVER (PARTITION BY {', '.join(group_key)})"
    )
    return project(
        level_stats,
        *group_key,
        "risk_type",
        "employees",
        f"{share} AS share_pct",
        "avg_score",
        "max_score",
    )


def rank_factors(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Rank the factors that add points to each score, largest first, with their share of the total.

    Each score has few factors, so they are sorted in an array column to avoid a shuffle.
    """
    ranked_dfs = []
    for model, df in scores.items():
        factor_structs = ", ".join(
            f"struct(round({name}_pts, 9) AS points, {-index} AS precedence, '{name}' AS factor)"
            for index, name in enumerate(FACTORS[model])
        )
        ranked_expr = f"sort_array(filter(array({factor_structs}), entry -> entry.points > 0), false)"
        ranked_dfs.append(
            project(df, *EMPLOYEE_KEY, model=literal(model), ranked=ranked_expr)
        )
    with_totals = with_columns(
        union_all(ranked_dfs), total="aggregate(ranked.points, 0D, (a, b) -> a + b)"
    )
    return project(
        with_totals.selectExpr("*", "posexplode(ranked) AS (place, entry)"),
        *EMPLOYEE_KEY,
        "model",
        factor="entry.factor",
        points="entry.points",
        points_share="entry.points / total",
        driver_rank="place + 1",
    )


def flight_burnout_overlap(
    flight_scores: DataFrame, burnout_scores: DataFrame
) -> DataFrame:
    """Return employees at high or critical risk in both models, a sign of late-stage burnout."""
    is_alert_level = is_in("risk_type", scoring.ALERT_LEVELS)
    change_columns = ["presence_change", "hours_change"]
    overlap = join_by_employee(
        _select_score_and_level(
            "flight", flight_scores.where(is_alert_level), "department", *change_columns
        ),
        _select_score_and_level("burnout", burnout_scores.where(is_alert_level)),
    )
    risk_columns = [
        f"{model}_{suffix}"
        for model in ("flight", "burnout")
        for suffix in ("score", "level")
    ]
    return project(overlap, *EMPLOYEE_KEY, "department", *risk_columns, *change_columns)


def compare_generations(v1_scores: DataFrame, v2_scores: DataFrame) -> DataFrame:
    """Measure agreement between first- and second-generation flight scores for each client."""
    pairs = join_by_employee(
        project(v1_scores, *EMPLOYEE_KEY, v1="double(risk_score)"),
        project(v2_scores, *EMPLOYEE_KEY, v2="double(risk_score)"),
        "left",
    )
    both_have_variance = "min(v1) < max(v1) AND min(v2) < max(v2)"
    pearson = "try_divide(covar_pop(v1, v2), stddev_pop(v1) * stddev_pop(v2))"
    return aggregate(
        with_columns(pairs, v1="if(v2 IS NULL, NULL, v1)"),
        CLIENT_KEY,
        v1_employees="count(*)",
        compared="count(v2)",
        mean_v1="avg(v1)",
        mean_v2="avg(v2)",
        mean_abs_diff="avg(abs(v1 - v2))",
        max_abs_diff=f"if(count(v2) > 0, {truncate_to_int('max(abs(v1 - v2))')}, NULL)",
        correlation=f"if({both_have_variance}, round({pearson}, 9), NULL)",
    )
