"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as the L2-normalized TF-IDF vector of its hashed within-word n-grams of one
to three characters. Document frequencies are computed over all labelled texts. The weights are
fitted on a bounded sample with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013), whose
L1 penalty leaves most of them zero, then calibrated by temperature scaling on a held-out split of
that sample. The sample is augmented with short excerpts, because full texts are too easy to
classify for the model to learn how to handle short ones.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shiftsignal.functions.frames import aggregate, with_columns
from shiftsignal.llm.arrays import to_struct_array
from shiftsignal.llm.fitting import sum_batches
from shiftsignal.llm.texts import Characters, iter_text_slices, text_udf

UNDETERMINED = "und"

# A feature index and its text's index within a slice are packed into 32 bits.
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS

# With more distinct labels, the column can't be languages and the weight matrix would be too large.
_MAX_LANGUAGES = 1000

_EXCERPT_WORDS = (2, 4, 8, 32)
_LOW_RESOURCE_TEXT_COUNT = 32
_CALIBRATION_SHARE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters for the language classifier.

    Attributes:
        sample_chars: Character budget for the sample, split evenly across languages. Each language
            may exceed its share by one text, and a text counts as at least 200 characters.
        epochs: Number of passes over the sample.
        rate: Base learning rate. Each weight's step size is rate / (smoothing + its gradients' norm).
        l1: L1 regularization strength, which makes the model sparse.
        l2: L2 regularization strength.
        seed: Random seed for the sample, the excerpts and the training order.
    """

    sample_chars: int = 8_000_000
    epochs: int = 2
    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    seed: int = 0


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout; the entries for text ``i`` start at ``bounds[i]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per text, given one scalar or one row for each of its features."""
        sums = np.zeros((len(self.bounds) - 1, *terms.shape[1:]))
        non_empty = np.flatnonzero(np.diff(self.bounds))
        sums[non_empty] = np.add.reduceat(terms, self.bounds[non_empty])
        return sums


class _Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    language: int


@dataclass(frozen=True)
class LanguageModel:
    """Calibrated language classifier. ``weights`` has one row per ``active`` feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each row's ``text``; return ``doc_id``, ``lang_pred`` and probability ``score``.

        The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if the
        model has no languages. Ties go to the language that sorts first.
        """
        prediction = text_udf(lambda: self._guess, "lang_pred string, score double")(
            "text"
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def _guess(self, texts: list[str]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = _tf_idf(texts, self.idf)
            weight_rows = np.full(_NUM_FEATURES, len(self.active), np.int32)
            weight_rows[self.active] = np.arange(len(self.active))
            weight_rows = weight_rows.take(vectors.features)
            logits = [
                vectors.sums(
                    np.append(lang_weights, 0).take(weight_rows) * vectors.values
                )
                for lang_weights in self.weights.T
            ]
            probs = _softmax(np.transpose(logits) / self.temperature + self.intercepts)
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            labels[has_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)[has_letters]
            ]
            scores[has_letters] = probs.max(axis=1)[has_letters]
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def train(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows where either is null.

    ``doc_id`` is only used for sampling, and duplicate rows carry more weight. The sample includes
    at least one text per language, however few or long its texts are. More than 1,000 languages
    raise a ``ValueError``. A model trained on empty input predicts ``und`` for every text.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "lang", "text"
    )
    sample_key = f"pmod(xxhash64({settings.seed}, doc_id, text), {1 << 52}) / {1 << 52}"
    labelled = with_columns(
        labelled, chars="greatest(length(text), 200)", draw=sample_key
    )
    lang_stats_df = aggregate(
        labelled, ["lang"], texts="count(*)", chars="sum(chars)", first_draw="min(draw)"
    )
    lang_stats = sorted(lang_stats_df.limit(_MAX_LANGUAGES + 1).collect())
    if len(lang_stats) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values.")
    if not lang_stats:
        empty = np.empty(0)
        return LanguageModel((), empty, empty, empty, empty, 1.0)
    languages, text_counts, *_ = zip(*lang_stats)

    frequencies = sum_batches(
        labelled.select("text"), (_NUM_FEATURES,), _add_document_frequencies
    )
    idf = (np.log((1 + sum(text_counts)) / (1 + frequencies)) + 1).astype(np.float32)

    sample = _sample_texts(labelled, lang_stats, settings)
    train_rows = []
    holdout_rows = []
    seen_counts = Counter()
    for _, lang, text in sample:
        seen_counts[lang] += 1
        split = train_rows if seen_counts[lang] % _CALIBRATION_SHARE else holdout_rows
        split.append((text, languages.index(lang)))

    rng = np.random.default_rng(settings.seed)
    weights = _fit_ftrl(
        _build_examples(train_rows, idf, rng), len(languages), settings, rng
    )
    temperature = _fit_temperature(_build_examples(holdout_rows, idf, rng), weights)
    # The sample is class-balanced, so the intercepts restore the true class priors.
    train_counts = np.bincount(
        [language for _, language in train_rows], minlength=len(languages)
    )
    intercepts = np.log(np.divide(text_counts, train_counts + 1))
    active = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages, idf, active, weights[active], intercepts, temperature
    )


def _term_counts(texts: Sequence[str]) -> _SparseVectors:
    """Count hashed features per text. Each letter yields a unigram, a bigram and a trigram."""
    characters = Characters([text.lower() for text in texts])
    # Treat all non-ASCII except whitespace as word characters, as many scripts use combining marks.
    is_word_char = characters.where(
        lambda c: np.strings.isalpha(c) | ((c > "\x7f") & ~np.strings.isspace(c))
    )
    codes = characters.codes * is_word_char
    unigrams = codes * 0x9E3779B1
    bigrams = (unigrams ^ unigrams >> 15) * 0x85EBCA6B + np.roll(unigrams, 1)
    trigrams = (bigrams ^ bigrams >> 15) * 0xC2B2AE35 + np.roll(unigrams, -1)

    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(text_prefixes[:-1], np.diff(characters.bounds))
    keys = np.concatenate(
        [
            (key_prefixes | ngrams >> (32 - _FEATURE_BITS))[is_word_char]
            for ngrams in (unigrams, bigrams, trigrams)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return _SparseVectors(
        keys & (_NUM_FEATURES - 1), counts, np.searchsorted(keys, text_prefixes)
    )


def _tf_idf(texts: Sequence[str], idf: np.ndarray) -> _SparseVectors:
    counts = _term_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.features)
    values /= np.repeat(np.sqrt(counts.sums(values**2)), np.diff(counts.bounds))
    return counts._replace(values=values)


def _add_document_frequencies(frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
    for _, texts in iter_text_slices(batch["text"]):
        frequencies += np.bincount(
            _term_counts(texts).features, minlength=_NUM_FEATURES
        )


def _sample_texts(
    labelled: DataFrame, lang_stats: list[Row], settings: LanguageSettings
) -> list[tuple]:
    """Collect a stratified sample of (draw, lang, text) rows, sorted by the random ``draw`` key."""
    budget = settings.sample_chars / len(lang_stats)
    # Prefilter to about twice the budget, so the window below sorts a bounded amount of data.
    fractions = {
        row.lang: max(2 * budget / row.chars, row.first_draw) for row in lang_stats
    }
    fraction_map = F.create_map(
        *(F.lit(x) for entry in fractions.items() for x in entry)
    )
    prefiltered = labelled.where(F.col("draw") <= fraction_map[F.col("lang")])
    preceding_chars = "sum(chars) OVER (PARTITION BY lang ORDER BY draw ROWS UNBOUNDED PRECEDING) - chars"
    within_budget = with_columns(prefiltered, before=preceding_chars).where(
        f"before < {budget}"
    )
    return sorted(within_budget.select("draw", "lang", "text").collect())


def _build_examples(
    rows: list[tuple[str, int]], idf: np.ndarray, rng: np.random.Generator
) -> list[_Example]:
    """Vectorize each text and a few random excerpts. Low-resource languages get more excerpts."""
    examples = []
    text_counts = Counter(language for _, language in rows)
    for text, language in rows:
        words = text.split()
        sizes = [size for size in _EXCERPT_WORDS if size < len(words)]
        sizes *= max(_LOW_RESOURCE_TEXT_COUNT // text_counts[language], 1)
        starts = [rng.integers(len(words) - size + 1) for size in sizes]
        excerpts = [
            " ".join(words[start : start + size]) for start, size in zip(starts, sizes)
        ]
        features, values, bounds = _tf_idf([text, *excerpts], idf)
        examples += [
            _Example(features[start:stop], values[start:stop], language)
            for start, stop in pairwise(bounds)
            if start < stop
        ]
    return examples


def _fit_ftrl(
    examples: list[_Example],
    num_classes: int,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a feature-by-language weight matrix from sums of adjusted and squared gradients."""
    adjusted_grad_sums = np.zeros((_NUM_FEATURES, num_classes), np.float32)
    squared_grad_sums = np.zeros_like(adjusted_grad_sums)

    def compute_weights(sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(sums, -settings.l1, settings.l1) - sums
        return soft_thresholded / (
            (settings.smoothing + norms) / settings.rate + settings.l2
        )

    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            features, values, language = examples[index]
            sums, squares = adjusted_grad_sums.take(
                features, axis=0
            ), squared_grad_sums.take(features, axis=0)
            norms = np.sqrt(squares)
            weights = compute_weights(sums, norms)
            errors = _softmax(values @ weights)
            errors[language] -= 1
            gradients = np.outer(values, errors)
            squares += gradients**2
            sigma = (np.sqrt(squares) - norms) / settings.rate
            adjusted_grad_sums[features] = sums + gradients - sigma * weights
            squared_grad_sums[features] = squares
    return compute_weights(adjusted_grad_sums, np.sqrt(squared_grad_sums))


def _fit_temperature(examples: list[_Example], weights: np.ndarray) -> float:
    """Find the temperature that minimizes log loss. Label smoothing keeps it away from zero."""
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[features] for features, values, _ in examples], np.float64
    )
    targets = np.full(logits.shape, 1 / logits.size)
    targets[np.arange(len(examples)), [example.language for example in examples]] += 1
    losses = [
        -np.sum(targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)))
        for scaled in (logits / temperature for temperature in _TEMPERATURES)
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
