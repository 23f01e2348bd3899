"""Test PII detection and redaction against reference regexes and injected PII spans.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import random
import re
from math import prod

import numpy as np

from shiftsignal.llm import pii, queries
from shiftsignal.llm.pii_kinds import PII_KINDS
from tests.builders import make_df, values
from tests.llm.corpus import (
    generate_prose,
    uses_python_workers,
    make_text_df,
    add_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(BASE_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"@@...  --+()_a0\n\U0001f600", "1.2", "255", "256", "0000"]
    fragments += ["4111", "b.c", "+49 30 1234"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    results = (
        pii.find_personal_data(make_text_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    spans = [[(s.kind, s.start, s.end) for s in row.spans if s.base] for row in results]
    assert spans == list(map(base_spans, texts))
    assert {
        kind for doc_spans in spans for kind, _, _ in doc_spans
    } == BASE_PII_RULES.keys()


def test_classifier_detects_additional_spans_without_false_positives(spark):
    cases = {
        "Ask Maria Lindqvist about it.": "[NAME] about it.",
        "We met Dr. Zbigniew Nowak there.": "We met Dr. [NAME] there.",
        "Please call (212) 555-0142 today.": "Please call [LOCAL_PHONE] today.",
        "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
        "He lives at 12 Elm Street now.": "He lives at [ADDRESS] now.",
        'Set token = "0123456789abcdef0123" first.': 'Set token = "[SECRET]" first.',
        "\ufeff\U0001f600 a@b.co\ufeff 9.9.9.9": "\ufeff\U0001f600 [EMAIL]\ufeff [IP]",
        "Write to 1.2.3.4@mail.example.org!": "Write to [EMAIL]!",
        "Under the General Public License, in Northern Ireland.": "",
        "See commit 0123456789abcdef0123 of 2024-05-17, order 123456789.": "",
    }
    redacted_df = pii.redact(make_text_df(spark, enumerate(cases)))
    assert values(redacted_df) == [
        (n, expected or text) for n, (text, expected) in enumerate(cases.items())
    ]
    assert not uses_python_workers(redacted_df) and not uses_python_workers(
        pii.find_candidate_spans(redacted_df)
    )


def test_recovers_labeler_reliabilities_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.62])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 3)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random((20_000, 3)) < 0.7
    kind_index = list(PII_KINDS).index("name")
    votes_df = make_df(
        spark, "regex int, gazetteer int, context int", map(tuple, votes.tolist())
    ).selectExpr(
        "*", f"{kind_index} AS kind", "0 AS extent", "0 AS opening", "0 AS closing"
    )
    model = pii.fit_span_model(votes_df)
    assert np.allclose(model.reliabilities[kind_index], reliabilities, atol=0.04)
    conflicting_df = votes_df.where("regex = 1 AND gazetteer = 0 AND context = -1")
    assert conflicting_df.selectExpr(model.probability()).first()[0] > 0.5


def test_reliabilities_match_per_candidate_em_reference():
    votes = np.random.default_rng(1).choice([-1, 0, 1], (150, 3), p=[0.1, 0.3, 0.6])
    reliabilities = [0.85] * 3
    for _ in range(100):
        correct_counts, vote_counts = [17.0] * 3, [20] * 3
        for row in votes.tolist():
            likelihood = {
                label: prod(
                    r if vote == label else 1 - r
                    for vote, r in zip(row, reliabilities)
                    if vote
                )
                for label in (-1, 1)
            }
            for labeler, vote in enumerate(row):
                correct_counts[labeler] += likelihood.get(vote, 0) / sum(
                    likelihood.values()
                )
                vote_counts[labeler] += abs(vote)
        reliabilities = [
            min(max(correct / total, 0.55), 0.99)
            for correct, total in zip(correct_counts, vote_counts)
        ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert np.allclose(pii._estimate_reliabilities(patterns, counts), reliabilities)


def test_personal_data_query_counts_emails_per_document(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    email_pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    rows = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, len(re.findall(email_pattern, text))) for doc_id, text in rows]
    assert any(count for _, count in expected)
    assert (
        values(queries.personal_data(spark, data_dir), "doc_id", "n_email") == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    pathological_text = (
        f"{'1' * 200_000} x {'a' * 200_000} {'1 ' * 100_000}x a@{'b.' * 50_000}c"
    )
    rows = [
        (None, "a@b.co"),
        (1, None),
        (2, ""),
        (3, "x a@b.co"),
        (3, "x a@b.co"),
        (3, "y"),
    ]
    rows += [
        (4, pathological_text),
        (5, "\u00e9 a@b.co " * 20_000),
        (6, generate_prose(1, 100_000)),
    ]
    docs = add_conflicting_columns(
        make_text_df(spark, rows), "spans", "kind", "row", "text_hash", "value"
    )
    expected = [
        (doc_id, text and re.sub(r"a@[b.]+co?", "[EMAIL]", text), *["own"] * 5)
        for doc_id, text in rows
    ]
    redacted_df = pii.redact(docs)
    assert redacted_df.columns == docs.columns
    assert values(redacted_df) == expected
    assert values(pii.find_personal_data(make_text_df(spark, []))) == []


def test_fitted_model_redacts_stream_without_shuffle(spark, tmp_path):
    docs = make_text_df(
        spark, [(1, "We met Dr. Zbigniew Nowak, z@example.org"), (2, "Nothing here.")]
    )
    model = pii.fit_span_model(pii.find_candidate_spans(docs))
    landing_path = str(tmp_path / "landing")
    output_path = str(tmp_path / "output")
    docs.write.parquet(landing_path)
    plan = (
        pii.redact(spark.read.parquet(landing_path), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()

    writer = pii.redact(
        spark.readStream.schema(docs.schema).parquet(landing_path), model
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(output_path, format="parquet").awaitTermination()
    expected = [(1, "We met Dr. [NAME], [EMAIL]"), (2, "Nothing here.")]
    assert values(spark.read.parquet(output_path)) == expected
