"""Evaluate risk scores against the outcomes recorded in follow-up reviews."""

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, explode_variants
from shiftsignal.functions.joins import join_by_employee
from shiftsignal.functions.text import literal
from shiftsignal.operators.scoring import LEVELS, level_rank_expr
from shiftsignal.schemas import EMPLOYEE_KEY

# The outcome column that each model predicts.
OUTCOMES = {"flight": "left_company", "burnout": "burnout_case"}

# ROC AUC as an aggregate expression over ``score_histogram``: the fraction of positive-negative
# pairs that the score ranks correctly, with ties counting as half.
AUC = """try_divide(
    sum(positives * (negatives_below + 0.5D * negatives_level)),
    double(sum(positives)) * sum(negatives))"""


def with_label(
    scores_df: DataFrame, outcomes_df: DataFrame, outcome_col: str
) -> DataFrame:
    """Add ``label``: 1 if any review found the outcome, 0 if none did, null if unknown."""
    return join_by_employee(
        scores_df,
        aggregate(outcomes_df, EMPLOYEE_KEY, label=f"max({outcome_col})"),
        "left",
    )


def score_histogram(
    labelled_df: DataFrame, score_col: str, *group_cols: str
) -> DataFrame:
    """Count positives and negatives per score, plus the negatives with a lower or tied score.

    Grouping by score avoids comparing all pairs. The running totals are computed in a single
    partition, so ``score_col`` must have low cardinality.
    """
    counts_df = aggregate(
        labelled_df.where("label IS NOT NULL"),
        [score_col, *group_cols],
        positives="count_if(label = 1)",
        negatives="count_if(label != 1)",
    )
    tied_expr = f"sum(negatives) OVER (ORDER BY {score_col} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    return with_columns(
        counts_df,
        negatives_level=tied_expr,
        negatives_below=f"sum(negatives) OVER (ORDER BY {score_col}) - {tied_expr}",
    )


def evaluate_risk_levels(labelled_df: DataFrame) -> DataFrame:
    """Compute hit rate, recall and AUC across all clients for each minimum flagged risk level."""
    ranks = {level: rank for rank, level in enumerate(LEVELS, start=1) if rank > 1}
    count_exprs = {
        "labelled": "sum(positives + negatives)",
        "positives": "sum(positives)",
    }
    for rank in ranks.values():
        is_flagged = f"{level_rank_expr('risk_type')} >= {rank}"
        count_exprs[f"flagged_{rank}"] = (
            f"sum(if({is_flagged}, positives + negatives, 0))"
        )
        count_exprs[f"hits_{rank}"] = f"sum(if({is_flagged}, positives, 0))"
    totals_df = aggregate(
        score_histogram(labelled_df, "risk_score", "risk_type"),
        [],
        **{name: f"coalesce({expr}, 0)" for name, expr in count_exprs.items()},
        auc=AUC,
    )
    metric_rows = (
        {
            "min_level": literal(level),
            "labelled": "labelled",
            "positives": "positives",
            "flagged": f"flagged_{rank}",
            "hits": f"hits_{rank}",
            "hit_rate": f"try_divide(hits_{rank}, flagged_{rank})",
            "recall": f"try_divide(hits_{rank}, positives)",
            "auc": "auc",
        }
        for level, rank in ranks.items()
    )
    return explode_variants(totals_df, [], metric_rows)
