"""Toxicity scoring by the likelihood ratio of two Kneser-Ney bigram models, toxic and ordinary.

For class c, the probability of word w given the previous word h is

    P_c(w | h) = kept_c(h, w) / count_c(h) + backoff_c(h) * P_c(w)
    P_c(w)     = kept_c(w) / continuations_c + backoff_c * P_shared(w)

``kept`` is the discounted count. As usual for Kneser-Ney, the second line uses continuation counts:
the number of distinct words that precede w. The unigram mass discounted from both classes is pooled
in ``P_shared``, so an n-gram too rare to discriminate between the classes is equally likely in both.

Each discount has a fixed term and a term proportional to the other class's count of the same n-gram.
A class therefore retains only n-grams that it uses several times as often as the other. Otherwise,
chance differences in the classes' language or topic mix would outweigh the few informative words.

The log-ratio of the two models is a per-word constant plus a sparse weight table, like the backoff
form of an n-gram model. All labelled texts are counted, so the table grows with the training set.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import lookup_join
from shiftsignal.llm.arrays import lengths_to_offsets, find_in_sorted, to_struct_array
from shiftsignal.llm.fitting import (
    binary_labels,
    fit_logistic_regression,
    count_distinct_rows,
)
from shiftsignal.llm.joins import join_by_id
from shiftsignal.llm.texts import (
    Hashes,
    hash_alphanumeric_words,
    iter_text_slices,
    text_udf,
)
from shiftsignal.sources.scratch import materialize

# A bigram is packed into one long: the word's hash in the high 32 bits and the previous word's hash
# in the low 32 bits. Two hash values are reserved.
_ANY_WORD = 0
_BOUNDARY_TOKEN = 1
_WORD_MASK = -(1 << 32)

# A task flushes its partial counts after buffering this many bigrams.
_MAX_BUFFERED_BIGRAMS = 1 << 21

# Size of the Bloom filter (16 MB) sent to tasks when the weight table is too large to broadcast.
_BLOOM_FILTER_BITS = 1 << 27

# Per-word log-ratios are heavy-tailed, so the calibration input is linear only up to about 0.01.
_SCALED_EVIDENCE = "asinh(evidence / 0.01)"

# Slope and intercept when there are no calibration rows: 0.5 at about one toxic word in 150.
_DEFAULT_CALIBRATION = np.array([2.0, -4.0])

_OPPOSITE_CLASS = {"ordinary": "toxic", "toxic": "ordinary"}


@dataclass(frozen=True)
class ToxicitySettings:
    """Smoothing, calibration and scoring settings for the toxicity model.

    Attributes:
        bigram_discount: Fixed discount on a bigram's document frequency. It is high so that a few
            duplicates of one text do not make all of its phrases indicative of a class.
        word_discount: Fixed discount on a word's continuation count.
        tolerance: Largest between-class frequency ratio of an n-gram that is attributed to chance.
        calibration_share: One in this many labelled texts is held out from counting for calibration.
        broadcast_weights: Maximum row count for broadcasting the weights; larger tables are joined.
    """

    bigram_discount: float = 8.0
    word_discount: float = 0.75
    tolerance: float = 5.0
    calibration_share: int = 8
    broadcast_weights: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratio weights of the two language models, with calibration parameters."""

    weights: DataFrame
    ratio_per_word: float
    slope: float
    intercept: float
    settings: ToxicitySettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and per-word ``log_ratio`` per row.

        The score depends only on ``text``. Null is treated as empty; like a text of
        out-of-vocabulary words, it provides no evidence and scores low. Duplicate rows get the same
        score, a score of exactly 0.5 predicts 1, and empty input returns no rows.
        """
        scored = project(
            _compute_evidence(
                docs.select("doc_id", "text"), self.weights, self.settings
            ),
            "doc_id",
            score=f"1 / (1 + exp(-({self.slope}D * {_SCALED_EVIDENCE} + {self.intercept}D)))",
            log_ratio=f"evidence + {self.ratio_per_word}D",
        )
        return with_columns(scored, predicted="int(score >= 0.5)")


def train(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null and conflicting labels are ignored. Unless both classes have labels, the weight table is
    empty and all texts get the same score.
    """
    valid_labels = materialize(binary_labels(labels, "toxic"))
    labelled_docs = join_by_id(docs.select("doc_id", "text"), valid_labels)
    # Split by text hash so that duplicates of training texts cannot leak into the calibration set.
    is_calibration = F.expr(f"pmod(xxhash64(text), {settings.calibration_share}) = 0")
    counts = materialize(_count_ngrams(labelled_docs.where(~is_calibration), settings))
    weights, ratio_per_word = _log_ratios(counts, settings)
    weights = materialize(weights)

    evidence = _compute_evidence(labelled_docs.where(is_calibration), weights, settings)
    ratios, targets, row_counts = count_distinct_rows(
        evidence.selectExpr(f"round({_SCALED_EVIDENCE}, 2) x", "label")
    ).T
    features = np.column_stack([ratios, np.ones_like(ratios)])
    slope, intercept = fit_logistic_regression(
        features, targets, row_counts, _DEFAULT_CALIBRATION, pull=1.0
    )
    return ToxicityModel(
        weights, ratio_per_word, float(slope), float(intercept), settings
    )


def _hash_bigrams(texts: list[str]) -> Hashes:
    """Hash each text's bigrams, with a boundary token before the first word and after the last."""
    words = hash_alphanumeric_words(texts)
    hashes = np.maximum(words.values >> 32, _BOUNDARY_TOKEN + 1)
    padded = np.insert(hashes, words.bounds[1:], _BOUNDARY_TOKEN)
    bigrams = (padded << 32 | np.roll(padded, 1)).view(np.int64)
    return Hashes(bigrams, words.bounds + np.arange(len(words.bounds)))


def _count_partition_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by bigram and label; a text counts once per bigram."""
    buffers: tuple[list[np.ndarray], ...] = ([], [])

    def flush() -> Iterator[pa.RecordBatch]:
        for label, buffer in enumerate(buffers):
            if buffer:
                bigrams, doc_counts = np.unique(
                    np.concatenate(buffer), return_counts=True
                )
                buffer.clear()
                labels = np.full(len(bigrams), label, np.int32)
                yield pa.record_batch(
                    {"bigram": bigrams, "label": labels, "documents": doc_counts}
                )

    num_buffered = 0
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            bigrams = _hash_bigrams(texts)
            for text_index, label in enumerate(batch["label"][row_slice].to_pylist()):
                buffers[label].append(
                    np.unique(bigrams.of(text_index), return_counts=True)[0]
                )
            num_buffered += len(bigrams.values)
            if num_buffered >= _MAX_BUFFERED_BIGRAMS:
                num_buffered = 0
                yield from flush()
    yield from flush()


def _count_ngrams(labelled_docs: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return per-class counts for all words and for bigrams that exceed the fixed discount.

    Bigrams are partitioned by word, so continuation counts are mostly aggregated after one shuffle.
    Each word is salted across an eighth of the partitions to limit skew from the most common words.
    """
    num_salts = max(
        int(labelled_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8, 1
    )
    partial_counts = labelled_docs.select("text", "label").mapInArrow(
        _count_partition_bigrams, "bigram long, label int, documents long"
    )
    salted_key = F.expr(f"(bigram & {_WORD_MASK}) + pmod(hash(bigram), {num_salts})")
    bigrams = (
        partial_counts.repartition(salted_key)
        .groupBy(salted_key, "bigram")
        .agg(
            F.expr("sum(documents * (1 - label)) AS ordinary"),
            F.expr("sum(documents * label) AS toxic"),
        )
    )
    word_expr = f"bigram & {_WORD_MASK}"
    is_frequent = f"greatest(ordinary, toxic) > {settings.bigram_discount}"
    features = with_columns(
        bigrams,
        feature=f"explode(if({is_frequent}, array({word_expr}, bigram), array({word_expr})))",
    )
    return aggregate(
        features,
        ["feature"],
        **{name: f"sum({name})" for name in _OPPOSITE_CLASS},
        **{f"{name}_follows": f"count_if({name} > 0)" for name in _OPPOSITE_CLASS},
    )


def _log_ratios(
    counts: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, float]:
    """Decompose the log-likelihood ratio into word and bigram weights plus a per-word constant."""
    words = counts.where(f"feature & {~_WORD_MASK} = {_ANY_WORD}")
    totals = _sum_columns(words, words.columns[1:])

    def discount_counts(suffix: str, discount: float) -> dict[str, str]:
        scale = {
            c: totals[c + suffix] / totals[other + suffix]
            for c, other in _OPPOSITE_CLASS.items()
        }
        return {
            f"{c}_kept": f"greatest({c}{suffix} - {discount}D"
            f" - {settings.tolerance * scale[c]}D * ({other}{suffix} + 1), 0)"
            for c, other in _OPPOSITE_CLASS.items()
        }

    words = with_columns(words, **discount_counts("_follows", settings.word_discount))
    words = with_columns(
        words, shared=" + ".join(f"{c}_follows - {c}_kept" for c in _OPPOSITE_CLASS)
    )
    totals |= _sum_columns(words, ["shared", "ordinary_kept", "toxic_kept"], start=0)
    backoff = {
        c: 1 - totals[f"{c}_kept"] / totals[f"{c}_follows"] for c in _OPPOSITE_CLASS
    }
    ratio_per_word = math.log(backoff["toxic"] / backoff["ordinary"])
    # Reserve one extra shared count for out-of-vocabulary words.
    words = with_columns(
        words,
        **{
            f"{c}_alone": f"{c}_kept / {totals[f'{c}_follows']}"
            f" + {backoff[c]}D * shared / {totals['shared'] + 1}D"
            for c in _OPPOSITE_CLASS
        },
    )
    word_weights = project(
        words.where("ordinary_kept + toxic_kept > 0"),
        "feature",
        weight=f"ln(toxic_alone / ordinary_alone) - {ratio_per_word}D",
    )

    bigrams = project(
        counts.where(f"feature & {~_WORD_MASK} != {_ANY_WORD}"),
        "feature",
        word=f"feature & {_WORD_MASK}",
        before="shiftleft(feature, 32)",
        **discount_counts("", settings.bigram_discount),
    ).where("ordinary_kept + toxic_kept > 0")
    weight_terms = word_weights.unionByName(
        _bigram_weights(materialize(bigrams), words)
    )
    return aggregate(weight_terms, ["feature"], weight="sum(weight)"), ratio_per_word


def _bigram_weights(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    """Return each context word's backoff log-ratio and each retained bigram's additional weight."""
    bigram_words = bigrams.selectExpr(
        "before AS feature", "ordinary_kept", "toxic_kept"
    ).unionByName(bigrams.selectExpr("word AS feature"), allowMissingColumns=True)
    discounted_sums = {f"{c}_spent": f"nvl(sum({c}_kept), 0)" for c in _OPPOSITE_CLASS}
    # A text counts once per bigram, so a word may start a few more bigrams than it ends.
    word_stats = materialize(
        project(
            words.join(
                aggregate(bigram_words, ["feature"], **discounted_sums), "feature"
            ),
            "feature",
            *(
                f"{c}_{suffix}"
                for c in _OPPOSITE_CLASS
                for suffix in ("alone", "spent")
            ),
            **{f"{c}_count": f"greatest({c}, {c}_spent) + 1" for c in _OPPOSITE_CLASS},
        )
    )
    num_words = word_stats.count()
    contexts = project(
        word_stats,
        "feature AS before",
        *(f"{c}_count" for c in _OPPOSITE_CLASS),
        **{f"{c}_backoff": f"1 - {c}_spent / {c}_count" for c in _OPPOSITE_CLASS},
    )
    unigram_probs = word_stats.selectExpr(
        "feature AS word", "ordinary_alone", "toxic_alone"
    )
    bigrams = lookup_join(
        bigrams, contexts, ["before"], spread_by="word", lookup_rows=num_words
    )
    bigrams = lookup_join(
        bigrams, unigram_probs, ["word"], spread_by="before", lookup_rows=num_words
    )
    gain = {
        c: f"log1p({c}_kept / {c}_count / ({c}_backoff * {c}_alone))"
        for c in _OPPOSITE_CLASS
    }
    return project(
        bigrams, "feature", weight=f"{gain['toxic']} - {gain['ordinary']}"
    ).unionByName(
        project(
            contexts, feature="before", weight="ln(toxic_backoff / ordinary_backoff)"
        )
    )


def _sum_columns(df: DataFrame, columns: list[str], start: int = 1) -> dict[str, float]:
    """Sum each column from ``start``. The default of 1 avoids division by zero for an empty class."""
    sum_exprs = {column: f"{start} + nvl(sum({column}), 0)" for column in columns}
    return aggregate(df, [], **sum_exprs).first().asDict()


def _compute_evidence(
    docs: DataFrame, weights: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Replace the ``text`` column with ``evidence``, the text's mean weight per word."""
    if weights.count() <= settings.broadcast_weights:
        return _evidence_by_lookup(docs, weights)
    return _evidence_by_join(docs, weights)


def _evidence_by_lookup(docs: DataFrame, weights: DataFrame) -> DataFrame:
    table = weights.toArrow().sort_by("feature")
    features = table["feature"].to_numpy()
    values = table["weight"].to_numpy()

    def compute_mean_weights(texts: list[str]) -> pa.Array:
        bigrams = _hash_bigrams(texts)
        text_indices = bigrams.owners
        sums = np.zeros(len(texts))
        for lookup_keys in (bigrams.values & _WORD_MASK, bigrams.values):
            matched, weight_indices = find_in_sorted(features, lookup_keys)
            sums += np.bincount(
                text_indices[matched], values[weight_indices], len(texts)
            )
        return pa.array(sums / bigrams.lengths)

    evidence = text_udf(lambda: compute_mean_weights, "double")("text")
    return docs.withColumn("evidence", evidence).drop("text")


def _build_bloom_filter(weights: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size Bloom filter of the weighted features and return its membership test."""
    slots = project(
        weights,
        slot=f"((shiftright(feature, 32) * 3) ^ feature) & {_BLOOM_FILTER_BITS - 1}",
    )
    cells = with_columns(slots, cell="shiftright(slot, 6)")
    nonzero_cells = aggregate(
        cells, ["cell"], bits="bit_or(shiftleft(1L, int(slot & 63)))"
    ).toArrow()
    bitmap = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def might_contain(features: np.ndarray) -> np.ndarray:
        slot = ((features >> 32) * 3 ^ features) & (_BLOOM_FILTER_BITS - 1)
        return (bitmap[slot >> 6] >> (slot & 63)) & 1 == 1

    return might_contain


def _evidence_by_join(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute evidence with a join, using a Bloom filter to prune features before the shuffle.

    Each remaining feature is shuffled once per text, with its relative frequency in that text.
    """
    might_contain = _build_bloom_filter(weights)
    end_of_text = _BOUNDARY_TOKEN << 32

    def extract_candidate_features(texts: list[str]) -> pa.Array:
        bigrams = _hash_bigrams(texts)
        features, frequencies = [], []
        for text_bigrams in map(bigrams.of, range(len(texts))):
            ngrams = np.concatenate([text_bigrams & _WORD_MASK, text_bigrams])
            candidates = ngrams[might_contain(ngrams) | (ngrams == end_of_text)]
            distinct, counts = np.unique(candidates, return_counts=True)
            features.append(distinct)
            frequencies.append(counts / len(text_bigrams))
        entries = to_struct_array(
            feature=np.concatenate(features), share=np.concatenate(frequencies)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, features)]).astype(np.int32), entries
        )

    passthrough_columns = [name for name in docs.columns if name != "text"]
    feature_array = text_udf(
        lambda: extract_candidate_features,
        "array<struct<feature: long, share: double>>",
    )("text")
    features = docs.select(
        *passthrough_columns,
        F.xxhash64("text").alias("text_hash"),
        F.inline_outer(feature_array),
    )
    weighted = lookup_join(
        features, weights, ["feature"], "left", spread_by="doc_id, text_hash"
    )
    # Each row emits one end-of-text feature, so its count is the number of duplicate rows summed.
    text_totals = aggregate(
        weighted,
        [*passthrough_columns, "text_hash"],
        total="nvl(sum(weight * share), 0)",
        repeats=f"int(count_if(feature = {end_of_text}))",
    )
    return project(
        text_totals,
        *passthrough_columns,
        evidence="explode(array_repeat(total / repeats, repeats))",
    )
