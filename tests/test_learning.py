"""Tests for weight fitting, classifier training and anomaly scoring."""

import zlib

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shiftsignal.functions.frames import with_columns
from shiftsignal.learning import anomalies, classifiers, weights
from shiftsignal.queries import learning
from shiftsignal.queries.expected import prepend_dependency_ctes
from tests.builders import make_df_from_dicts, values

SIGNAL_VALUES = st.sampled_from([0, 0.3, 1])


def compute_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def employees(spark, count, label_fn=lambda row, rng: 0, extra=()):
    """Generate synthetic behaviour changes with positively correlated arrival and departure times."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(count):
        time_offset = rng.normal(0, 40)
        row = {
            "client_id": "acme",
            "emp_id": f"e{i}",
            "presence_change": rng.normal(0, 0.2),
            "absence_change": rng.normal(0, 0.5),
            "hours_change": rng.normal(0, 0.2),
            "arrival_change": int(time_offset + rng.normal(0, 3)),
            "departure_change": int(time_offset + rng.normal(0, 3)),
            "non_workday_change": 0,
            "non_workday_presence_r": 0,
        }
        row |= dict.fromkeys(["presence_pct_b", "presence_pct_r"], 0.9)
        row |= dict.fromkeys(["avg_minutes_b", "avg_minutes_r"], 480.0)
        rows.append(row | {"label": int(label_fn(row, rng))})
    base_row = rows[0] | dict.fromkeys(anomalies.MIN_STDDEVS, 0)
    return make_df_from_dicts(
        spark, *rows, *(base_row | overrides for overrides in extra)
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(arrays(float, st.tuples(st.integers(1, 12), st.just(7)), elements=SIGNAL_VALUES))
def test_simplex_weights_satisfy_optimality_conditions(rows):
    moments = rows.T @ rows / len(rows)
    fitted_weights = weights.fit_simplex_weights(moments)
    gradient = 2 * (moments[:-1, :-1] @ fitted_weights - moments[:-1, -1])
    assert fitted_weights.min() >= 0 and fitted_weights.sum() == pytest.approx(1)
    assert gradient @ fitted_weights - gradient.min() < 1e-6


def test_refined_weights_match_reported_loss_and_beat_random_weights(
    spark, odd_dir, odd_database
):
    labelled_sql = """
        SELECT -presence_change, absence_change, -hours_change, arrival_change / 60,
               -departure_change / 60, non_workday_change / 5, label
        FROM behaviour_changes
        SEMI JOIN flight_factor_points USING (client_id, emp_id)
        JOIN (SELECT client_id, emp_id, max(left_company) AS label FROM emp_outcomes GROUP BY ALL)
            USING (client_id, emp_id)
        WHERE label IS NOT NULL"""
    rows = np.array(
        odd_database.sql(prepend_dependency_ctes(labelled_sql)).fetchall()
    ).clip(0, 1)

    def compute_mse(candidate_weights):
        return np.mean((rows[:, :-1] @ candidate_weights - rows[:, -1]) ** 2)

    result = learning.refine_flight_weights(spark, odd_dir).collect()
    fitted_weights = np.array([row.weight for row in result]) / 100
    assert result[0].labelled == len(rows)
    assert result[0].fitted_loss == pytest.approx(compute_mse(fitted_weights))
    assert result[0].default_loss == pytest.approx(
        compute_mse(np.array([35, 20, 15, 10, 10, 5]) / 95)
    )
    random_weights = np.random.default_rng(0).dirichlet([0.3] * 6, 5000)
    assert compute_mse(fitted_weights) <= min(map(compute_mse, random_weights))


def test_unlabelled_input_returns_no_weights(spark):
    unlabelled = with_columns(employees(spark, 5), label="int(NULL)")
    assert weights.refine_flight_weights(unlabelled).count() == 0


@pytest.mark.parametrize(
    ("model", "label"),
    [
        (
            "flight",
            lambda row, rng: row["presence_change"] + rng.normal(0, 0.05) < -0.1,
        ),
        (
            "burnout",
            lambda row, rng: row["hours_change"] > 0.05 and row["absence_change"] < 0,
        ),
    ],
)
def test_models_are_accurate_on_holdout_set_and_can_be_reloaded(
    warehouse, model, label
):
    labelled = employees(warehouse.spark, 1200, label)
    # Training must work in a Spark session that has already used an Observation, as rebuilds do.
    labelled.observe(Observation(), F.count("*")).count()
    predictions = classifiers.train(warehouse, model, labelled)
    pdf = predictions.toPandas()
    holdout = pdf[pdf.held_out]
    training = pdf[~pdf.held_out]

    auc = compute_auc(holdout.probability, holdout.label)
    assert auc > 0.93
    assert abs(training.probability.mean() - training.label.mean()) < 0.02
    assert values(warehouse.read("model_quality"), "labelled", "auc") == [
        (len(holdout), pytest.approx(auc, abs=1e-3))
    ]
    reloaded_predictions = classifiers.predict(
        classifiers.load_model(warehouse, model), labelled.drop("label")
    )
    assert values(reloaded_predictions, "emp_id", "probability") == values(
        predictions, "emp_id", "probability"
    )


def test_training_is_independent_of_holdout_labels_and_row_order(warehouse):
    labelled = employees(warehouse.spark, 200, lambda row, rng: row["hours_change"] > 0)
    flipped = with_columns(
        labelled, label=f"if({classifiers.IS_HOLDOUT}, 1 - label, label)"
    ).repartition(5)
    first, second = (
        classifiers.train(warehouse, "burnout", df) for df in (labelled, flipped)
    )
    assert values(first, "emp_id", "probability") == values(
        second, "emp_id", "probability"
    )


@pytest.mark.parametrize(
    ("label", "probability"), [("1", 1), ("0", 0), ("int(NULL)", 0)]
)
def test_single_class_or_unlabelled_input_predicts_a_constant(
    warehouse, label, probability
):
    df = with_columns(employees(warehouse.spark, 20), label=label)
    classifiers.train(warehouse, "flight", df)
    predictions = classifiers.predict(classifiers.load_model(warehouse, "flight"), df)
    assert values(predictions, "probability") == [(probability,)] * 20


def test_flags_univariate_and_multivariate_outliers(spark):
    outliers = [
        {"emp_id": "extreme", "hours_change": 1.5},
        {"emp_id": "at odds", "arrival_change": 70, "departure_change": -70},
    ]
    flagged = anomalies.anomaly_scores(employees(spark, 500, extra=outliers)).where(
        "is_anomaly"
    )
    main_change_by_emp = dict(values(flagged, "emp_id", "main_change"))
    assert main_change_by_emp.keys() == {"extreme", "at odds"}
    assert main_change_by_emp["extreme"] == "hours_change"


@pytest.mark.parametrize("count", [0, 1])
def test_anomaly_score_is_zero_with_too_few_employees(spark, count):
    scores = anomalies.anomaly_scores(employees(spark, 1).limit(count))
    assert values(scores, "anomaly_score") == [(0,)] * count


def test_every_eligible_employee_gets_a_finite_anomaly_score(
    spark, odd_dir, odd_database
):
    scores = learning.behaviour_anomaly_scores(spark, odd_dir).toPandas()
    assert len(scores) == len(
        odd_database.sql(prepend_dependency_ctes("FROM behaviour_changes"))
    )
    assert np.isfinite(scores.anomaly_score).all()


@pytest.mark.parametrize(
    "query", [learning.turnover_probability_model, learning.burnout_case_model]
)
def test_models_on_sample_data_are_calibrated_and_comparable_to_rule_baseline(
    spark, data_root, query
):
    pdf = query(spark, str(data_root / "sf0.1")).where("label IS NOT NULL").toPandas()
    holdout = pdf[pdf.held_out]
    training = pdf[~pdf.held_out]
    assert (
        compute_auc(holdout.probability, holdout.label)
        >= compute_auc(holdout.rule_score, holdout.label) - 0.1
    )
    assert training.probability.mean() == pytest.approx(training.label.mean(), abs=0.03)
