"""Weakly supervised PII detection and redaction, using only built-in DataFrame functions.

Patterns generate candidate spans, and three labelers (regex, gazetteer and context) vote on each.
Expectation-maximisation estimates each labeler's reliability per PII kind from their agreement
(Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). The resulting soft labels train a
logistic regression on the votes and context features, which makes the final prediction. No
ground-truth labels are used.

Email addresses, IP addresses, card numbers and international phone numbers are *base* kinds: they
are accepted if and only if they pass validation, regardless of the classifier.

The corpus is scanned twice and never shuffled. The first scan counts the candidates' feature
combinations, which have bounded cardinality, and both models are fitted on those counts. The second
scan runs inference row by row.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shiftsignal.functions.frames import with_columns, project
from shiftsignal.functions.text import literal
from shiftsignal.llm.fitting import (
    fit_logistic_regression,
    count_distinct_rows,
    sigmoid,
)
from shiftsignal.llm.lambdas import let, prefix_scan, named_struct
from shiftsignal.llm.pii_kinds import PII_KINDS, PiiKind

LABELERS = ("regex", "gazetteer", "context")

_CONTEXT_CHARS = 48

# Each labeler's prior is 17 correct votes out of 20. Reliability is clipped to stay above chance.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 20, 0.85
_RELIABILITY_RANGE = (0.55, 0.99)
_EM_STEPS = 100

# Soft label for candidates on which all labelers abstain.
_UNSUPPORTED_SPAN_PROBABILITY = 0.05

# Additional categorical features of a candidate, each encoded as 0, 1 or 2.
_CONTEXT_FEATURES = {
    "extent": "int(length(value) > 12) + int(length(value) > 24)",
    "opening": r"if(before RLIKE '(^|[.!?] |\n)$', 0, if(endswith(before, ' '), 1, 2))",
    "closing": r"if(after RLIKE '^($|[.,;!?\n])', 0, if(startswith(after, ' '), 1, 2))",
}

_FEATURES = ("kind", *LABELERS, *_CONTEXT_FEATURES)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and classifier weights for each PII kind."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self) -> str:
        """Return a SQL expression for the probability that a candidate is PII."""
        indicators = [
            f"int({name} = {value})" for name in _CONTEXT_FEATURES for value in (1, 2)
        ]
        logit_exprs = (
            " + ".join(
                f"{weight}D * {term}"
                for weight, term in zip(row, ["1", *LABELERS, *indicators])
            )
            for row in self.weights.tolist()
        )
        return f"1 / (1 + exp(-{_case_by_kind(logit_exprs)}))"


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans sorted by start and then kind.

    A span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``,
    ``base`` and ``probability``. Spans of different kinds may overlap. Null and empty texts have no
    spans. Rows with null or duplicate IDs get the spans of their own text. Only ``doc_id`` and
    ``text`` are read. If ``model`` is omitted, one is fitted on ``docs``; if it is provided,
    ``docs`` may be a streaming DataFrame. Empty input returns no rows.
    """
    return project(
        docs,
        "doc_id",
        spans=_accepted_spans_expr(model or fit_span_model(find_candidate_spans(docs))),
    )


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null texts stay null.
    """
    # UTF-32 allows constant-time offset lookups; UTF-8 would need a rescan for every span.
    # Prepend a byte-order mark so the decoder does not strip one that belongs to the text.
    slice_template = (
        "decode(X'0000FEFF' || substring(wide, 4 * {0} + 1, 4 * ({1} - {0})), 'UTF-32')"
    )
    segment_expr = f"{slice_template.format('covered[i]', 'span.start')} || '[' || upper(span.kind) || ']'"
    segments_expr = f"transform(spans, (span, i) -> if(span.start < covered[i], '', {segment_expr}))"
    redacted_expr = let(
        f"array_join({segments_expr}, '') || {slice_template.format('covered[size(spans)]', 'length(text)')}",
        wide="encode(text, 'UTF-32')",
        covered=prefix_scan("greatest({}, {})", "array(0) || spans.end"),
    )
    spans_expr = _accepted_spans_expr(
        model or fit_span_model(find_candidate_spans(docs))
    )
    return with_columns(
        docs, text=let(f"if(size(spans) = 0, text, {redacted_expr})", spans=spans_expr)
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return candidate spans with their ``kind`` index, validation result, votes and features."""
    # With plain inline, Spark would add an empty-array filter and so search each text twice.
    return docs.selectExpr("doc_id", f"inline_outer({_candidates_expr()})").where(
        "kind IS NOT NULL"
    )


def fit_span_model(candidates_df: DataFrame) -> SpanModel:
    """Fit labeler reliabilities and a soft-label classifier on ``find_candidate_spans`` output."""
    feature_counts = count_distinct_rows(candidates_df.select(*_FEATURES))
    reliabilities, weights = [], []
    for kind_index in range(len(PII_KINDS)):
        kind_rows = feature_counts[feature_counts[:, 0] == kind_index, 1:]
        (votes, context_features), counts = (
            np.hsplit(kind_rows[:, :-1], [len(LABELERS)]),
            kind_rows[:, -1],
        )
        reliability = _estimate_reliabilities(votes, counts)
        posterior = sigmoid(votes @ _logit(reliability))
        soft_labels = np.where(
            votes.any(axis=1), posterior, _UNSUPPORTED_SPAN_PROBABILITY
        )

        indicators = [
            column == value for column in context_features.T for value in (1, 2)
        ]
        features = np.column_stack([np.ones(len(votes)), votes, *indicators])
        # With little data, the prior accepts one unopposed yes vote and rejects spans with no votes.
        prior = np.array([-2.0, *(2 + _logit(reliability)), *[0.0] * len(indicators)])
        reliabilities.append(reliability)
        weights.append(
            fit_logistic_regression(features, soft_labels, counts, prior, pull=1.0)
        )
    return SpanModel(np.array(reliabilities), np.array(weights))


def _estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using EM and assuming independent errors."""
    reliability = np.full(len(LABELERS), _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posterior = sigmoid(votes @ _logit(reliability))[:, None]
        correct_votes = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        total_votes = counts @ np.abs(votes)
        estimate = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            total_votes + _PRIOR_VOTES
        )
        reliability = np.clip(estimate, *_RELIABILITY_RANGE)
    return reliability


def _accepted_spans_expr(model: SpanModel) -> str:
    """Build a SQL expression for the sorted array of accepted spans in ``text``."""
    probability_expr = let(
        model.probability(), **{name: f"found.{name}" for name in _FEATURES}
    )
    span_fields = {
        "start": "found.start",
        "end": "found.end",
        "kind": f"array({', '.join(map(literal, PII_KINDS))})[found.kind]",
        "base": "found.checked IS NOT NULL",
        "probability": "chance",
    }
    span_or_null_expr = let(
        f"if(coalesce(found.checked, chance >= 0.5), {named_struct(span_fields)}, NULL)",
        chance=probability_expr,
    )
    return f"array_compact(transform(sort_array({_candidates_expr()}), found -> {span_or_null_expr}))"


def _candidates_expr() -> str:
    """Build a SQL expression for the candidates in ``text``, as structs sortable by start and kind."""
    kind_exprs = ", ".join(
        _kind_candidates_expr(*indexed_kind)
        for indexed_kind in enumerate(PII_KINDS.values())
    )
    return let(f"concat({kind_exprs})", has_digit="text RLIKE '[0-9]'")


def _kind_candidates_expr(kind_index: int, kind: PiiKind) -> str:
    rules = {labeler: getattr(kind, labeler) for labeler in LABELERS}
    fields = {
        "start": "ends[i] - length(value)",
        "kind": str(kind_index),
        "end": "ends[i]",
        "checked": kind.checked or "boolean(NULL)",
        **{
            labeler: f"CASE WHEN {rule.no} THEN -1 WHEN {rule.yes} THEN 1 ELSE 0 END"
            for labeler, rule in rules.items()
        },
        **_CONTEXT_FEATURES,
    }
    # The gaps between matches provide each match's context and, via cumulative lengths, its offset.
    struct_expr = let(
        named_struct(fields),
        before=f"right(gaps[i], {_CONTEXT_CHARS})",
        after=f"left(gaps[i + 1], {_CONTEXT_CHARS})",
    )
    spans_expr = let(
        f"transform(matches, (value, i) -> {struct_expr})",
        gaps=f"split(text, {literal(kind.pattern)})",
        ends=prefix_scan(
            "{} + {}", "transform(matches, (own, i) -> length(gaps[i]) + length(own))"
        ),
    )
    matches_expr = f"if({kind.possible}, regexp_extract_all(text, {literal(kind.pattern)}, 0), array())"
    return f"flatten(transform(filter(array({matches_expr}), own -> size(own) > 0), matches -> {spans_expr}))"


def _case_by_kind(expressions: Iterable[str]) -> str:
    cases = " ".join(
        f"WHEN {kind_index} THEN {expr}" for kind_index, expr in enumerate(expressions)
    )
    return f"CASE kind {cases} END"


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
