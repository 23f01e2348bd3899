"""Semi-supervised document quality classification using co-training.

One classifier uses content features and the other uses metadata features (Blum and Mitchell, 1998).
In each round, each classifier pseudo-labels the unlabelled documents it is confident about, and the
other is refitted with those labels. The final score is a logistic blend of the two calibrated views.

Both classifiers use regularised linear discriminant analysis (LDA). Their sufficient statistics are
sums, so a round is a single pass over materialised features that uses every label and pseudo-label
without sampling. A fraction of the labelled documents is held out for calibration.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftsignal.llm.arrays import to_matrix, to_struct_array
from shiftsignal.llm.fitting import (
    binary_labels,
    fit_logistic_regression,
    count_distinct_rows,
    sigmoid,
    sum_batches,
)
from shiftsignal.llm.joins import join_by_id
from shiftsignal.llm.quality_views import VIEW_SLICES, FEATURE_WIDTH, extract_features
from shiftsignal.llm.texts import iter_text_slices
from shiftsignal.sources.scratch import materialize

# Margins are scaled so the bad and good class means are -1 and 1, then clipped to this magnitude.
_MAX_MARGIN = 3

# Defaults when there is no calibration data: each view's slope and intercept, and the blend weights.
_DEFAULT_CALIBRATION = np.array([3.0, 0.0])
_DEFAULT_BLEND = np.array([1.0, 0.25, 0.0])

_SCORES_SCHEMA = "score double, content_score double, metadata_score double"


@dataclass(frozen=True)
class QualitySettings:
    """Co-training hyperparameters.

    Attributes:
        categories: Categorical columns used by the metadata view, in addition to size and layout.
        exchanges: Number of rounds in which the views exchange pseudo-labels.
        confidence: Minimum calibrated probability for a view to assign a pseudo-label.
        shrinkage: Regularisation added to each feature's variance, with features scaled to [0, 1].
        calibration_share: One in this many labelled texts is held out for calibration.
    """

    categories: tuple[str, ...] = ("source", "lang")
    exchanges: int = 3
    confidence: float = 0.98
    shrinkage: float = 1e-3
    calibration_share: int = 4


@dataclass(frozen=True)
class QualityModel:
    """Fitted content and metadata classifiers, with their calibration and blend weights.

    Attributes:
        discriminants: Per-view feature weights, followed by the intercept.
        calibrations: Per-view slope and intercept that convert a margin to log-odds.
        blend: Weights that combine the two views' log-odds, followed by the intercept.
        fitted_on: Per-view count of labelled and pseudo-labelled training documents.
    """

    settings: QualitySettings
    discriminants: np.ndarray
    calibrations: np.ndarray
    blend: np.ndarray
    fitted_on: tuple[int, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``keep``, ``content_score`` and ``metadata_score`` per row.

        Scores are probabilities of good quality, and ``keep`` is true when ``score >= 0.5``. Null
        or blank texts score 0. A null category is treated as its own category. Duplicate rows get
        identical scores, and empty input returns no rows.
        """
        return _listed(docs, self._scores())

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that score at least 0.5, unchanged."""
        return docs.where(self._scores()["score"] >= 0.5)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated margin for each document and view."""
        margins = features @ self.discriminants[:, :-1].T + self.discriminants[:, -1]
        return np.clip(margins, -_MAX_MARGIN, _MAX_MARGIN)

    def log_odds(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds for each document and view."""
        return margins * self.calibrations[:, 0] + self.calibrations[:, 1]

    def _scores(self) -> Column:
        return _apply_feature_udf(self._probabilities, _SCORES_SCHEMA, self.settings)

    def _probabilities(self, features: np.ndarray, has_words: np.ndarray) -> pa.Array:
        log_odds = self.log_odds(self.margins(features))
        score = sigmoid(log_odds @ self.blend[:-1] + self.blend[-1]) * has_words
        content, metadata = sigmoid(log_odds.T) * has_words
        return to_struct_array(
            score=score, content_score=content, metadata_score=metadata
        )


def train(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on all documents, given ``labels`` with a ``quality`` of 0 or 1 for a subset of them.

    Null labels, conflicting labels and texts without words are ignored. Unless both classes have
    labels, the model cannot discriminate and keeps every text that has words.
    """
    return _co_train(_store_features(docs, labels, settings), settings)


def train_and_score(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Equivalent to ``train(docs, labels).score(docs)``, but reads and featurises each text once."""
    features_df = _store_features(docs, labels, settings)
    model = _co_train(features_df, settings)

    def predict_probabilities(features: pa.Array) -> pa.Array:
        has_words = features.is_valid().to_numpy(zero_copy_only=False)
        return model._probabilities(
            _unpack_features(features.fill_null(bytes(FEATURE_WIDTH))), has_words
        )

    return _listed(
        features_df, F.arrow_udf(predict_probabilities, _SCORES_SCHEMA)("features")
    )


def _listed(df: DataFrame, scores: Column) -> DataFrame:
    scored_df = df.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")
    keep = (F.col("score") >= 0.5).alias("keep")
    return scored_df.select("doc_id", "score", keep, "content_score", "metadata_score")


def _store_features(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Materialise each row's ``label`` and packed ``features`` (null for texts without words)."""

    def pack_features(features: np.ndarray, has_words: np.ndarray) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in features], pa.binary(), mask=~has_words
        )

    features_df = docs.select(
        "doc_id",
        _apply_feature_udf(pack_features, "binary", settings).alias("features"),
        # Split by text hash so duplicates of training texts cannot leak into the calibration set.
        F.expr(f"pmod(xxhash64(text), {settings.calibration_share}) = 0 AS set_aside"),
    )
    labels_df = materialize(binary_labels(labels, "quality"))
    return materialize(join_by_id(features_df, labels_df, "left"))


def _co_train(features_df: DataFrame, settings: QualitySettings) -> QualityModel:
    valid_df = features_df.where("features IS NOT NULL")
    is_holdout = F.expr("set_aside AND label IS NOT NULL")
    train_df, calibration_df = (
        valid_df.where(condition).select("features", "label")
        for condition in (~is_holdout, is_holdout)
    )

    calibrations = np.array([_DEFAULT_CALIBRATION] * len(VIEW_SLICES))
    initial_weights = np.zeros((len(VIEW_SLICES), FEATURE_WIDTH + 1))
    model = QualityModel(
        settings, initial_weights, calibrations, _DEFAULT_BLEND, (0, 0)
    )
    # The zero-weight model assigns no pseudo-labels, so the first pass fits on true labels only.
    for _ in range(1 + settings.exchanges):
        shape = (len(VIEW_SLICES), FEATURE_WIDTH + 2, FEATURE_WIDTH + 2)
        moments = sum_batches(train_df, shape, partial(_add_moments, model))
        class_sizes = moments[:, [-2, -1], [-2, -1]]
        if not class_sizes.all():
            break
        discriminants = [
            _fit_discriminant(*view_args, settings.shrinkage)
            for view_args in zip(moments, VIEW_SLICES)
        ]
        train_counts = tuple(int(size) for size in class_sizes.sum(axis=1))
        model = replace(
            model, discriminants=np.array(discriminants), fitted_on=train_counts
        )
        model = _calibrate_model(model, calibration_df)
    return model


def _apply_feature_udf(
    compute: Callable[[np.ndarray, np.ndarray], pa.Array],
    return_type: str,
    settings: QualitySettings,
) -> Column:
    """Return an Arrow UDF column that applies ``compute`` to the output of ``extract_features``."""

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_column, categories in batches:
            for row_slice, texts in iter_text_slices(text_column):
                yield compute(
                    *extract_features(texts, to_matrix(categories[row_slice]))
                )

    category_hashes = F.array(
        *(F.xxhash64(F.lit(name), name) for name in settings.categories)
    )
    return F.arrow_udf(process_batches, return_type)(
        "text", category_hashes.cast("array<long>")
    )


def _unpack_features(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.uint8).reshape(
        -1, FEATURE_WIDTH
    )


def _add_moments(
    model: QualityModel, moments: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Accumulate each view's Gram matrix of its features plus "bad" and "good" indicator columns.

    For an unlabelled document, a view uses the other view's pseudo-label unless it confidently
    predicts the opposite class.
    """
    features = _unpack_features(batch["features"])
    labels = batch["label"].fill_null(-1).to_numpy()
    log_odds = model.log_odds(model.margins(features))
    pseudo_labels = np.sign(log_odds) * (
        sigmoid(np.abs(log_odds)) >= model.settings.confidence
    )
    for view_moments, view, view_preds, other_preds in zip(
        moments, VIEW_SLICES, pseudo_labels.T, pseudo_labels.T[::-1]
    ):
        targets = np.where(
            labels < 0, other_preds * (view_preds != -other_preds), 2 * labels - 1
        )
        rows = np.column_stack([features[:, view], targets < 0, targets > 0])[
            targets != 0
        ].astype(float)
        indices = np.r_[view, FEATURE_WIDTH, FEATURE_WIDTH + 1]
        view_moments[np.ix_(indices, indices)] += rows.T @ rows


def _fit_discriminant(moments: np.ndarray, view: slice, shrinkage: float) -> np.ndarray:
    """Fit Fisher's discriminant for one view, scaled and shifted so the class means are -1 and 1."""
    class_sizes = moments.diagonal()[-2:]
    means = moments[-2:, view] / class_sizes[:, None]
    covariance = (
        moments[view, view] - (means.T * class_sizes) @ means
    ) / class_sizes.sum()
    covariance += shrinkage * 255**2 * np.eye(len(covariance))
    direction = np.linalg.solve(covariance, means[1] - means[0])
    separation = direction @ (means[1] - means[0])
    weights = np.zeros(FEATURE_WIDTH + 1)
    if separation > 0:
        weights[view] = 2 * direction / separation
        weights[-1] = -weights[view] @ means.mean(axis=0)
    return weights


def _calibrate_model(model: QualityModel, calibration_df: DataFrame) -> QualityModel:
    """Fit per-view Platt scaling and then the blend weights on a histogram of the two margins."""

    def bin_margins(features: pa.Array) -> pa.Array:
        content, metadata = (
            np.rint(model.margins(_unpack_features(features)).T * 25) / 25
        )
        return to_struct_array(content=content, metadata=metadata)

    margins_col = F.arrow_udf(bin_margins, "content double, metadata double")(
        "features"
    )
    histogram = count_distinct_rows(
        calibration_df.select(margins_col.alias("both"), "label").select(
            "both.*", "label"
        )
    )
    margins = histogram[:, :2]
    targets = histogram[:, 2]
    counts = histogram[:, 3]

    def fit(inputs: np.ndarray, prior: np.ndarray) -> np.ndarray:
        features = np.column_stack([inputs, np.ones(len(inputs))])
        return fit_logistic_regression(features, targets, counts, prior, pull=1.0)

    calibrations = np.array([fit(margin, _DEFAULT_CALIBRATION) for margin in margins.T])
    model = replace(model, calibrations=calibrations)
    return replace(model, blend=fit(model.log_odds(margins), _DEFAULT_BLEND))
