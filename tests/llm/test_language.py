"""Test language identification on held-out texts in synthetic languages."""

from collections import defaultdict
from dataclasses import replace
from math import copysign, exp, sqrt

import numpy as np
import pytest

from shiftsignal.functions.frames import with_columns
from shiftsignal.llm import language, queries
from shiftsignal.llm.language import LanguageSettings
from tests.builders import make_df, values
from tests.llm.corpus import (
    SYLLABLES,
    generate_prose,
    make_text_df,
    add_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)


def labelled(spark, rows):
    return make_df(spark, "doc_id long, text string, lang string", rows)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_prose(n, 20 + n % 80, LANGUAGES[n % 4]), LANGUAGES[n % 4])
        for n in range(800)
    ]
    edge_cases = [
        rows[0],
        (None, "th er", "aa"),
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "th", None),
    ]
    return add_conflicting_columns(labelled(spark, rows + edge_cases), "chars", "draw")


@pytest.fixture(scope="module")
def model(docs):
    return language.train(docs, LanguageSettings(sample_chars=120_000))


@pytest.mark.parametrize("size, least_accuracy", [(1, 0.85), (3, 0.98), (40, 1.0)])
def test_held_out_accuracy_and_calibration(spark, model, size, least_accuracy):
    rows = [(n, generate_prose(f"new{n}", size, LANGUAGES[n % 4])) for n in range(800)]
    predictions = model.predict(make_text_df(spark, rows)).collect()
    accuracy = sum(
        row.lang_pred == LANGUAGES[row.doc_id % 4] for row in predictions
    ) / len(rows)
    assert accuracy >= least_accuracy
    assert sum(row.score for row in predictions) / len(rows) == pytest.approx(
        accuracy, abs=0.08
    )


def test_training_is_independent_of_partitioning(docs, model):
    retrained = language.train(
        docs.repartition(5), LanguageSettings(sample_chars=120_000)
    )
    assert (
        retrained.weights == model.weights
    ).all() and retrained.temperature == model.temperature


def test_stronger_l1_penalty_increases_sparsity(docs, model):
    sparse_model = language.train(docs, LanguageSettings(sample_chars=120_000, l1=2.0))
    assert 0 < len(sparse_model.active) < len(model.active) / 2


def test_learns_language_from_single_long_text(spark):
    rows = [(n, generate_prose(n, 60), "aa") for n in range(200)] + [
        (200, generate_prose(0, 300_000, "dd"), "dd")
    ]
    model = language.train(labelled(spark, rows), LanguageSettings(sample_chars=6_000))
    unseen_df = make_text_df(
        spark, [(1, generate_prose("new", 40)), (2, generate_prose("new", 40, "dd"))]
    )
    assert values(model.predict(unseen_df), "doc_id", "lang_pred") == [
        (1, "aa"),
        (2, "dd"),
    ]


def test_ftrl_weights_match_scalar_reference_implementation():
    settings = LanguageSettings()
    rng = np.random.default_rng(0)
    examples = [
        language._Example(rng.choice(12, 4, replace=False), rng.random(4), n % 3)
        for n in range(30)
    ]
    z = defaultdict(float)
    grad_sq_sum = defaultdict(float)

    def compute_weight(key):
        denominator = (
            settings.smoothing + sqrt(grad_sq_sum[key])
        ) / settings.rate + settings.l2
        return -copysign(max(abs(z[key]) - settings.l1, 0), z[key]) / denominator

    shuffle_rng = np.random.default_rng(1)
    for index in [
        n for _ in range(settings.epochs) for n in shuffle_rng.permutation(30)
    ]:
        features, feature_values, label = examples[index]
        exp_logits = [
            exp(
                sum(
                    x * compute_weight((f, c)) for f, x in zip(features, feature_values)
                )
            )
            for c in range(3)
        ]
        for feature, value in zip(features, feature_values):
            for key in ((feature, c) for c in range(3)):
                gradient = value * (
                    exp_logits[key[1]] / sum(exp_logits) - (key[1] == label)
                )
                sigma = (
                    sqrt(grad_sq_sum[key] + gradient**2) - sqrt(grad_sq_sum[key])
                ) / settings.rate
                z[key] += gradient - sigma * compute_weight(key)
                grad_sq_sum[key] += gradient**2

    actual = language._fit_ftrl(examples, 3, settings, np.random.default_rng(1))[:12]
    assert np.allclose(
        actual,
        [[compute_weight((f, c)) for c in range(3)] for f in range(12)],
        atol=1e-4,
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    source_df = queries.read_table(spark, data_dir, "documents")
    mislabelled_df = with_columns(
        source_df, lang="if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)"
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = values(queries.language_guesses(spark, data_dir))
    assert predictions == values(queries.language_guesses(spark, str(tmp_path)))
    true_labels = dict(values(source_df, "doc_id", "lang"))
    assert (
        np.mean(
            [
                true_labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in predictions
                if held_out
            ]
        )
        > 0.95
    )


def test_predict_handles_edge_case_rows(spark, model):
    # The last text starts in "aa", so it is only classified as "cc" if read past that prefix.
    texts = [
        None,
        "",
        "12 + 3 \u20ac!",
        generate_prose(1, 50, "aa") + generate_prose(2, 200_000, "cc"),
    ]
    rows = [*enumerate(texts), *[(None, generate_prose(3, 9, "dd"))] * 2]
    predictions_df = model.predict(
        add_conflicting_columns(make_text_df(spark, rows), "lang", "score", "guess")
    )
    assert values(predictions_df, "doc_id", "lang_pred", "score > 0") == [
        *[(None, "dd", True)] * 2,
        *[(n, "und", False) for n in range(3)],
        (3, "cc", True),
    ]


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0.0)), ([(1, "one text", "aa")], ("aa", 1.0))]
)
def test_handles_insufficient_training_data(spark, rows, guess):
    model = language.train(labelled(spark, rows))
    assert values(model.predict(make_text_df(spark, [(1, "other")]))) == [(1, *guess)]
    assert values(model.predict(make_text_df(spark, []))) == []


def test_ties_are_broken_by_language_sort_order(spark, model):
    zeroed_model = replace(
        model, weights=0 * model.weights, intercepts=0 * model.intercepts
    )
    assert values(
        zeroed_model.predict(make_text_df(spark, [(1, generate_prose(1, 20, "dd"))]))
    ) == [(1, "aa", 0.25)]
