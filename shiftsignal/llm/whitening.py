"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Vectors are first quantized to integers, so all sums are exact and the result is independent of
both the partitioning and the magnitude of the mean.

The covariance matrix is derived from variances alone, using the polarization identity
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. Tasks compute the sum of squares of the centered
values for every dimension and every pairwise sum of dimensions. In floating point the subtraction
would cause catastrophic cancellation; in integer arithmetic it is exact.

Vectors are never shuffled. Fitting scans them twice and collects only the sums to the driver, so
the amount collected depends on the dimensionality.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import aggregate, project
from shiftsignal.llm.arrays import to_list_array
from shiftsignal.llm.fitting import sum_batches

# Quantized values are clipped to this magnitude so that the difference of two still fits in a long.
_MAX_QUANTIZED_VALUE = 1 << 61

# At this block size, summing the squared pairwise sums of values below the limit cannot overflow.
_BLOCK_ROWS = 1 << 10
_SMALL_VALUE_LIMIT = 1 << 25

# Arbitrary-precision sums are shuffled as digits of this width; a long can sum two billion of them.
_DIGIT_BITS = 32

_WHITENED_SCHEMA = "vec_id long, whitened array<double>, deviation long"


@dataclass(frozen=True)
class WhiteningSettings:
    """Settings for quantization and component selection.

    Attributes:
        components: Maximum number of components to keep, largest variance first.
        scale: An element ``c`` is quantized to the integer ``floor(scale * c) + offset``.
        offset: Shifts the quantized values and their mean. Does not affect the whitened values.
    """

    components: int = 32
    scale: float = 65536.0
    offset: int = 0


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model, as returned by ``fit``. All statistics are in quantized units.

    Attributes:
        count: Number of training vectors.
        sums: Exact per-dimension sums of the training vectors.
        variances: Eigenvalues of the population covariance matrix, in descending order.
        axes: Unit eigenvectors, as columns. The largest-magnitude element of each is positive.
        total_variance: Trace of the covariance matrix.
    """

    settings: WhiteningSettings
    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Whiten each valid vector, returning ``vec_id``, ``whitened`` and ``deviation``.

        The deviation is the exact squared distance from the mean times ``count`` squared, or null
        if that overflows a long. Vectors that ``fit`` would exclude are dropped. Rows are processed
        independently regardless of their id, and other columns are ignored.
        """

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, centered in _iter_centered_blocks(
                    batch, self.settings, self.count, self.sums
                ):
                    whitened = to_list_array(self._project(centered))
                    yield pa.record_batch(
                        [ids, whitened, self._deviations(centered)],
                        ["vec_id", "whitened", "deviation"],
                    )

        return _select_input_columns(vectors).mapInArrow(whiten, _WHITENED_SCHEMA)

    def restore(self, whitened: DataFrame) -> DataFrame:
        """Apply the inverse transform to the ``whitened`` column, returning ``vec_id`` and ``embedding``.

        With all components this recovers the original to within half a quantization step; with
        fewer, its projection onto the retained components. This allows a centroid computed in the
        whitened space to be compared with raw embeddings. The embedding is null if the vector is
        null, does not have one element per component, or contains a null or non-finite element.
        Returns one row per input row, and other columns are ignored.
        """
        num_components = len(self.variances)
        settings = self.settings
        mean = np.array(
            [(total - settings.offset * self.count) / self.count for total in self.sums]
        )

        def unwhiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid = (
                    pc.list_value_length(batch["whitened"]).fill_null(-1).to_numpy()
                    == num_components
                )
                values = (
                    batch["whitened"]
                    .filter(is_valid)
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                )
                values = values.reshape(is_valid.sum(), num_components)
                is_finite = np.isfinite(values).all(axis=1)
                is_valid[is_valid] = is_finite
                points = (
                    values[is_finite] * np.sqrt(self.variances) @ self.axes.T + mean
                )
                indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
                restored = to_list_array((points + 0.5) / settings.scale).take(indices)
                yield pa.record_batch(
                    [batch["vec_id"], restored], ["vec_id", "embedding"]
                )

        input_df = project(
            whitened, vec_id="bigint(vec_id)", whitened="whitened::array<double>"
        )
        return input_df.mapInArrow(unwhiten, "vec_id long, embedding array<double>")

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the max absolute difference between the whitened covariance and the identity matrix.

        On the training vectors this is rounding error; on other data it measures drift. Returns 0
        if there are no valid vectors or no components.
        """
        num_components = len(self.variances)

        def accumulate_gram_matrix(gram: np.ndarray, batch: pa.RecordBatch) -> None:
            for _, centered in _iter_centered_blocks(
                batch, self.settings, self.count, self.sums
            ):
                augmented = np.c_[self._project(centered), np.ones(len(centered))]
                gram += augmented.T @ augmented

        gram = sum_batches(
            _select_input_columns(vectors),
            (num_components + 1, num_components + 1),
            accumulate_gram_matrix,
        )
        if not gram[num_components, num_components]:
            return 0.0
        moments = gram / gram[num_components, num_components]
        means = moments[num_components, :num_components]
        covariance = moments[:num_components, :num_components] - np.outer(means, means)
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later vectors can be mapped to the same space."""
        model_json = json.dumps(asdict(self), default=np.ndarray.tolist)
        spark.createDataFrame(pa.table({"value": [model_json]})).write.text(path)

    def _project(self, centered: np.ndarray) -> np.ndarray:
        _, remainders = _compute_center(self.count, self.sums)
        return (
            (centered - remainders / self.count) @ self.axes / np.sqrt(self.variances)
        )

    def _deviations(self, centered: np.ndarray) -> pa.Array:
        """Compute exact deviations, using a floating-point estimate to null out int64 overflows."""
        _, remainders = _compute_center(self.count, self.sums)
        wrapped = np.square(self.count * centered - remainders).sum(axis=1)
        estimate = np.square(float(self.count) * centered - remainders).sum(axis=1)
        return pa.array(wrapped, mask=(estimate > 1.5 * 2**63) | (wrapped < 0))


def fit(
    vectors: DataFrame, settings: WhiteningSettings = WhiteningSettings()
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors in the ``embedding`` column.

    A vector is excluded if it is null or empty, contains a null or non-finite element, or does not
    have the most common length (ties go to the longest). Duplicate rows each count. Zero-variance
    directions cannot be scaled and are dropped, so an empty table or identical vectors yield no
    components. Components with equal variance are ordered arbitrarily but deterministically.
    """
    input_df = _select_input_columns(vectors)
    count, sums = _compute_count_and_sums(input_df, settings)
    if not count:
        return WhiteningModel(settings, 0, (), np.empty(0), np.empty((0, 0)), 0.0)
    covariance = compute_covariance(input_df, settings, count, sums)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances[-1] * len(sums) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][: settings.components]
    axes = axes[:, top_indices]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return WhiteningModel(
        settings,
        count,
        sums,
        variances[top_indices],
        axes * signs,
        float(covariance.trace()),
    )


def load(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``WhiteningModel.save``. The round trip is lossless."""
    fields = json.loads(spark.read.text(path).first().value)
    arrays = {name: np.array(fields[name], float) for name in ("variances", "axes")}
    arrays["axes"] = arrays["axes"].reshape(
        len(fields["sums"]), len(fields["variances"])
    )
    typed_fields = {
        "settings": WhiteningSettings(**fields["settings"]),
        "sums": tuple(fields["sums"]),
    }
    return WhiteningModel(**fields | arrays | typed_fields)


def compute_covariance(
    vectors: DataFrame, settings: WhiteningSettings, count: int, sums: tuple[int, ...]
) -> np.ndarray:
    """Compute the covariance matrix given the vectors' ``count`` and per-dimension ``sums``.

    Values are centered on the rounded mean before squaring, and the remainder of the mean is then
    subtracted from the sums exactly. Each matrix element is rounded only once.
    """
    dim = len(sums)

    def iter_square_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for _, centered in _iter_centered_blocks(batch, settings, count, sums):
            is_small = np.abs(centered).max(axis=1) < _SMALL_VALUE_LIMIT
            yield from _iter_pairwise_square_sums(centered[is_small])
            if not is_small.all():
                yield from _iter_pairwise_square_sums(
                    centered[~is_small].astype(object)
                )

    square_sums = _aggregate_exact_sums(vectors, iter_square_sums)
    remainders = _compute_center(count, sums)[1].tolist()
    # Variances are scaled by ``count`` squared so that they stay integers.
    scaled_vars = [count * square_sums[i, 0] - remainders[i] ** 2 for i in range(dim)]
    covariance = np.diag([scaled_var / count**2 for scaled_var in scaled_vars])
    for i, j in combinations(range(dim), 2):
        scaled_var_of_sum = (
            count * square_sums[i, j - i] - (remainders[i] + remainders[j]) ** 2
        )
        covariance[i, j] = covariance[j, i] = (
            scaled_var_of_sum - scaled_vars[i] - scaled_vars[j]
        ) / (2 * count**2)
    return covariance


def _select_input_columns(vectors: DataFrame) -> DataFrame:
    return project(vectors, vec_id="bigint(vec_id)", embedding="embedding")


def _compute_count_and_sums(
    vectors: DataFrame, settings: WhiteningSettings
) -> tuple[int, tuple[int, ...]]:
    """Return the count and per-dimension sums of the valid vectors with the most common length."""

    def iter_block_totals(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for _, quantized in _iter_quantized_blocks(batch, settings):
            high, low = (
                part.sum(axis=0).astype(object)
                for part in np.divmod(quantized, 1 << 32)
            )
            yield quantized.shape[1], np.append((high << 32) + low, len(quantized))

    totals = _aggregate_exact_sums(vectors, iter_block_totals)
    counts = [(total, dim) for (dim, index), total in totals.items() if index == dim]
    count, dim = max(counts, default=(0, 0))
    return count, tuple(totals[dim, index] for index in range(dim))


def _iter_quantized_blocks(
    batch: pa.RecordBatch, settings: WhiteningSettings
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ids and quantized values of a batch's valid vectors, in blocks grouped by length."""
    dims = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        group = batch.filter(dims == dim)
        for start in range(0, len(group), _BLOCK_ROWS):
            block = group.slice(start, _BLOCK_ROWS)
            values = block["embedding"].flatten().to_numpy(zero_copy_only=False)
            values = values.astype(np.float64).reshape(-1, dim)
            is_finite = np.isfinite(values).all(axis=1)
            with np.errstate(over="ignore"):
                quantized = np.floor(settings.scale * values[is_finite]).clip(
                    -_MAX_QUANTIZED_VALUE, _MAX_QUANTIZED_VALUE
                )
            yield block["vec_id"].filter(is_finite), quantized.astype(
                np.int64
            ) + settings.offset


def _compute_center(count: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean rounded to integers, and the per-dimension sums of residuals from it."""
    center = [(total + count // 2) // count for total in sums]
    return np.array(center), np.array(
        [total - count * coord for total, coord in zip(sums, center)]
    )


def _iter_centered_blocks(
    batch: pa.RecordBatch,
    settings: WhiteningSettings,
    count: int,
    sums: tuple[int, ...],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ids and quantized blocks of the fitted length, centered on the rounded mean."""
    for ids, quantized in _iter_quantized_blocks(batch, settings):
        if quantized.shape[1] == len(sums):
            yield ids, quantized - _compute_center(count, sums)[0]


def _iter_pairwise_square_sums(
    centered: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each dimension ``i`` with the sums of squares of ``x_i``, then of ``x_i + x_j`` for j > i."""
    columns = np.ascontiguousarray(centered.T)
    for i, values in enumerate(columns):
        pair_sums = columns[i:] + values
        pair_sums[0] = values
        yield i, np.einsum("ij,ij->i", pair_sums, pair_sums)


def _aggregate_exact_sums(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> Counter:
    """Sum the integer arrays that ``map_batch`` yields, by key and index, without overflow."""
    group_cols = ["key", "cell", "shift"]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for key, values in map_batch(batch):
                totals[key] += values.astype(object)
        for key, values in totals.items():
            signs = np.sign(values)
            remaining = np.abs(values)
            shift = 0
            while len(indices := np.flatnonzero(remaining)):
                digits = (signs * (remaining % (1 << _DIGIT_BITS)))[indices].astype(
                    np.int64
                )
                keys = np.full_like(indices, key)
                shifts = np.full_like(indices, shift)
                yield pa.record_batch(
                    [keys, indices, shifts, digits], [*group_cols, "digit"]
                )
                remaining = remaining >> _DIGIT_BITS
                shift = shift + _DIGIT_BITS

    digits = df.mapInArrow(sum_partition, "key long, cell long, shift long, digit long")
    table = aggregate(digits, group_cols, digit="sum(digit)").toArrow()
    totals = Counter()
    for key, index, shift, digit in zip(*table.to_pydict().values()):
        totals[key, index] += digit << shift
    return totals
