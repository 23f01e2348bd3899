"""Spark ML classifiers for attrition and burnout probability, trained on reviewed cases.

Each model is shared by all clients. Features are behavioural only: no ids, review dates or outcomes.
"""

import logging
from uuid import uuid4

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftsignal.functions.arithmetic import clamp, double
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    project,
)
from shiftsignal.functions.text import literal
from shiftsignal.learning.outcomes import AUC, score_histogram
from shiftsignal.operators.flight import SIGNALS
from shiftsignal.plans.parallel import parallel_actions
from shiftsignal.schemas import EMPLOYEE_KEY
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Deterministic 20% holdout split, based only on a hash of the employee key.
IS_HOLDOUT = "crc32(binary(concat(client_id, '|', emp_id))) % 5 = 0"

# Disengagement and overwork are separate features. All are bounded so that no outlier dominates.
FEATURES = [
    *SIGNALS.values(),
    clamp("presence_change"),
    clamp("-absence_change"),
    clamp("hours_change"),
    clamp("-arrival_change / 120"),
    clamp("departure_change / 120"),
    clamp("non_workday_presence_r / 10"),
    "presence_pct_b",
    "presence_pct_r",
    "avg_minutes_b / 1440",
    "avg_minutes_r / 1440",
]

TRAINING_ROWS_PER_TASK = 250_000


def build_estimator(model_name: str) -> Estimator:
    """Return a logistic regression for flight risk, or a random forest for burnout.

    Disengagement signals are additive, whereas burnout depends on interactions between features.
    """
    if model_name == "flight":
        return LogisticRegression(probabilityCol="chances", regParam=0.02, tol=1e-4)
    return RandomForestClassifier(
        probabilityCol="chances",
        numTrees=40,
        maxDepth=5,
        minInstancesPerNode=10,
        seed=1,
    )


def _with_features(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    )


def fit(training_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit the estimator to labelled scores.

    Falls back to a constant model that predicts the only class present, or 0 for empty input.
    """
    row_count, positive_count = aggregate(
        training_df, [], n="count(*)", ones="count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        constant_sql = (
            f"SELECT *, {double(positive_count > 0)} AS probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    # The estimator's sampling depends on partitioning and row order; fix both for reproducibility.
    num_partitions = row_count // TRAINING_ROWS_PER_TASK + 1
    partitioned_df = training_df.repartition(
        num_partitions, *EMPLOYEE_KEY
    ).sortWithinPartitions(*EMPLOYEE_KEY)
    features_df = checkpoint(_with_features(partitioned_df).select("features", "label"))
    return PipelineModel([estimator.fit(features_df)])


def predict(model: PipelineModel, scores_df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the outcome to flight or burnout scores."""
    predictions_df = model.transform(_with_features(scores_df))
    if "chances" in predictions_df.columns:
        predictions_df = predictions_df.withColumn(
            "probability", vector_to_array(F.col("chances"))[1]
        )
    return predictions_df.drop("features", "chances", "rawPrediction", "prediction")


def evaluate_holdout(predictions_df: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: label counts, AUC and Brier score.

    Probabilities are first binned to four decimal places.
    """
    binned_df = with_columns(
        predictions_df.where("held_out"), chance="round(probability, 4)"
    )
    squared_errors = "positives * pow(1 - chance, 2) + negatives * pow(chance, 2)"
    return aggregate(
        score_histogram(binned_df, "chance"),
        [],
        labelled="coalesce(sum(positives + negatives), 0)",
        positives="coalesce(sum(positives), 0)",
        auc=AUC,
        brier=f"sum({squared_errors}) / sum(positives + negatives)",
    )


def train(warehouse: Warehouse, model_name: str, labelled_df: DataFrame) -> DataFrame:
    """Train the ``flight`` or ``burnout`` model, and return predictions for all of ``labelled_df``.

    Saves the model for ``load_model``, and appends its holdout metrics to ``model_quality``.
    """
    split_df = checkpoint(with_columns(labelled_df, held_out=IS_HOLDOUT))
    model = fit(
        split_df.where("label IS NOT NULL AND NOT held_out"),
        build_estimator(model_name),
    )
    model_dir = f"models/{model_name}/{uuid4().hex}"
    model.write().session(warehouse.spark).save(warehouse.root / model_dir)
    # A freshly fitted model references the SparkSession through its training summary, and a session
    # cannot be serialized to executors once it has observed a write. Reloading drops the summary.
    predictions_df = predict(PipelineModel.load(warehouse.root / model_dir), split_df)
    with warehouse.run(f"train-{model_name}") as run, parallel_actions(
        warehouse.spark
    ) as submit:
        entry_df = create_literal_df(
            run.spark, [{"model": literal(model_name), "folder": literal(model_dir)}]
        )
        submit(run.upsert, "current_models", entry_df, ["model"])
        metrics_df = project(
            evaluate_holdout(predictions_df), f"{literal(model_name)} AS model", "*"
        )
        appended_df = run.append("model_quality", run.stamped(metrics_df))
        if log.isEnabledFor(logging.INFO):
            log.info("Held-out quality: %s", appended_df.first().asDict())
    return predictions_df


def load_model(warehouse: Warehouse, model_name: str) -> PipelineModel:
    """Load the most recently trained ``flight`` or ``burnout`` model, for use with ``predict``."""
    saved_models = (
        warehouse.read("current_models").collect()
        if warehouse.has("current_models")
        else []
    )
    if model_name not in dict(saved_models):
        raise LookupError(f"No {model_name} model has been trained yet.")
    return PipelineModel.load(warehouse.root / dict(saved_models)[model_name])
