"""Risk score evaluation against actual outcomes, and ML models. Data is pooled across clients."""

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import project, union_all
from shiftsignal.functions.text import literal
from shiftsignal.learning import anomalies, classifiers, weights
from shiftsignal.learning.outcomes import OUTCOMES, evaluate_risk_levels, with_label
from shiftsignal.operators import burnout, dashboards, flight, periods
from shiftsignal.queries.common import (
    FolderWorkforce,
    load_workforce,
    scratch_warehouse,
)
from shiftsignal.schemas import EMPLOYEE_KEY
from shiftsignal.sources.scratch import checkpoint

_RULE_BASED_SCORERS = {"flight": flight.flight_risk, "burnout": burnout.burnout_risk}


def _build_labelled_scores(workforce: FolderWorkforce, model: str) -> DataFrame:
    scores = _RULE_BASED_SCORERS[model](workforce.period_metrics, workforce.settings)
    return with_label(scores, workforce.tables["emp_outcomes"], OUTCOMES[model])


def validate_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, recall and AUC of rule-based scores against departures and burnout cases."""
    workforce = load_workforce(spark, data_dir)
    workforce.period_metrics = checkpoint(workforce.period_metrics)
    results = {
        model: evaluate_risk_levels(_build_labelled_scores(workforce, model))
        for model in OUTCOMES
    }
    return union_all(
        project(df, f"{literal(model)} AS model", "*") for model, df in results.items()
    )


def refine_flight_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit flight risk weights to actual departures, as proposed values for the global settings."""
    workforce = load_workforce(spark, data_dir)
    return weights.refine_flight_weights(_build_labelled_scores(workforce, "flight"))


def _train_and_predict(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    labelled_df = _build_labelled_scores(load_workforce(spark, data_dir), model)
    feature_columns = (*periods.MEASURES, *periods.CHANGES)
    features_df = project(
        labelled_df, *EMPLOYEE_KEY, *feature_columns, "risk_score", "label"
    )
    predictions = classifiers.train(scratch_warehouse(spark), model, features_df)
    return project(
        predictions,
        *EMPLOYEE_KEY,
        "risk_score AS rule_score",
        "label",
        "held_out",
        "probability",
    )


def turnover_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and apply a logistic regression model that predicts turnover probability."""
    return _train_and_predict(spark, data_dir, "flight")


def burnout_case_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and apply a random forest that predicts burnout probability."""
    return _train_and_predict(spark, data_dir, "burnout")


def behaviour_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores for behaviour changes, alongside the rule-based scores."""
    workforce = load_workforce(spark, data_dir)
    metrics = checkpoint(workforce.period_metrics)
    changes = project(periods.with_changes(metrics), *EMPLOYEE_KEY, *periods.CHANGES)
    return dashboards.join_model_scores(
        anomalies.anomaly_scores(changes),
        {
            model: scorer(metrics, workforce.settings)
            for model, scorer in _RULE_BASED_SCORERS.items()
        },
    )
