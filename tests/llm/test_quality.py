"""Test the co-trained quality classifier on synthetic prose and deliberately corrupted text."""

import numpy as np
import pytest

from shiftsignal.llm import quality, queries
from shiftsignal.llm.quality import QualitySettings
from shiftsignal.llm.quality_views import VIEW_SLICES, extract_features
from tests.builders import make_df, values
from tests.llm.corpus import generate_prose, add_conflicting_columns, generate_words

JUNK_GENERATORS = (
    " | ".join,
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[::15] for _ in range(15)),
)


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id long, text string, source string, lang string", rows)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def is_high_quality(n):
    return n % 5 > 0


def document(n):
    num_words = 30 + n * 37 % 300
    text = (
        generate_prose(n, num_words)
        if is_high_quality(n)
        else JUNK_GENERATORS[n % 3](generate_words(n, num_words))
    )
    return n, text, "farm" if n % 10 == 0 else f"site{n % 7}", "aa"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(is_high_quality(n))) for n in range(200)]
    edge_cases = [
        (1, 1),
        (None, 0),
        (300, None),
        (301, 0),
        (301, 1),
        (302, 7),
        (99_999, 0),
    ]
    return quality.train(
        make_documents_df(spark, map(document, range(1500))),
        make_labels_df(spark, labels + edge_cases),
    )


def test_held_out_accuracy_and_calibration(spark, model):
    scored = model.score(
        make_documents_df(spark, map(document, range(2000, 2500)))
    ).collect()
    assert all(row.keep == is_high_quality(row.doc_id) for row in scored)
    for score_col, max_brier_score in (
        ("score", 0.01),
        ("content_score", 0.01),
        ("metadata_score", 0.05),
    ):
        assert (
            sum((row[score_col] - is_high_quality(row.doc_id)) ** 2 for row in scored)
            / len(scored)
            < max_brier_score
        )


def test_both_views_learn_from_pseudo_labels(model):
    assert min(model.fitted_on) > 400


def test_handles_edge_case_rows(spark, model):
    good_rows = [
        (None, generate_prose(1, 80), None, None),
        (2, generate_prose(2, 300), "new", "zz"),
    ] * 2
    bad_rows = [
        (3, None, None, None),
        (4, "", "site1", "aa"),
        (5, " \n", "site1", "aa"),
    ]
    bad_rows += [(6, JUNK_GENERATORS[0](generate_words(1, 200_000)), "site1", "aa")]
    docs = add_conflicting_columns(
        make_documents_df(spark, good_rows + bad_rows),
        "score",
        "scores",
        "label",
        "features",
    )
    assert values(model.drop_rejected(docs)) == values(
        docs.where("doc_id IS NULL OR doc_id = 2")
    )
    assert (
        values(model.score(docs).where("doc_id IN (3, 4, 5)"), "score") == [(0.0,)] * 3
    )


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_keeps_all_documents_when_labels_lack_a_class(spark, known):
    docs = add_conflicting_columns(
        make_documents_df(spark, map(document, range(10))),
        "label",
        "features",
        "quality",
    )
    assert (
        quality.train(docs, make_labels_df(spark, known)).drop_rejected(docs).count()
        == 10
    )


def test_empty_input_returns_no_scores(spark):
    docs = make_documents_df(spark, [])
    assert (
        values(quality.train(docs, make_labels_df(spark, [(1, 1)])).score(docs)) == []
    )


def test_co_training_round_matches_fitting_each_view_on_other_views_pseudo_labels(
    spark,
):
    docs = make_documents_df(spark, map(document, range(400))).coalesce(2)
    labels_df = make_labels_df(
        spark, [(n, int(is_high_quality(n))) for n in range(120)]
    )
    before, after = (
        quality.train(docs, labels_df, QualitySettings(exchanges=n)) for n in (0, 1)
    )
    settings = before.settings
    hash_exprs = ", ".join(
        f"xxhash64('{name}', {name})" for name in settings.categories
    )
    train_df = docs.where(
        f"doc_id >= 120 OR pmod(xxhash64(text), {settings.calibration_share}) > 0"
    )
    ids, texts, categories = zip(
        *values(train_df, "doc_id", "text", f"array({hash_exprs})")
    )
    features = extract_features(list(texts), np.array(categories))[0].astype(float)
    probabilities = 1 / (1 + np.exp(-before.log_odds(before.margins(features))))
    confident = {
        True: probabilities >= settings.confidence,
        False: 1 - probabilities >= settings.confidence,
    }

    for view_index, view_slice in enumerate(VIEW_SLICES):
        negatives, positives = (
            features[:, view_slice][
                [
                    (
                        is_high_quality(n) == label
                        if n < 120
                        else confident[label][row, 1 - view_index]
                        and not confident[not label][row, view_index]
                    )
                    for row, n in enumerate(ids)
                ]
            ]
            for label in (False, True)
        )
        pooled_cov = np.cov(
            np.vstack([negatives - negatives.mean(0), positives - positives.mean(0)]).T,
            bias=True,
        )
        pooled_cov += settings.shrinkage * 255**2 * np.eye(len(pooled_cov))
        mean_diff = positives.mean(0) - negatives.mean(0)
        direction = np.linalg.solve(pooled_cov, mean_diff)
        assert (
            after.fitted_on[view_index]
            == len(negatives) + len(positives)
            > before.fitted_on[view_index]
        )
        assert np.allclose(
            after.discriminants[view_index, view_slice],
            2 * direction / (direction @ mean_diff),
        )


def test_quality_scores_query_agrees_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_df = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id")
    assert scored_df.selectExpr("avg(int(int(keep) = quality))").first()[0] > 0.95


def test_scoring_stored_features_matches_scoring_raw_texts(spark):
    edge_cases = [
        (None, generate_prose(1, 80), None, None),
        (3, None, None, None),
        (4, " ", "site1", "aa"),
    ] * 2
    docs = add_conflicting_columns(
        make_documents_df(spark, [*map(document, range(200)), *edge_cases]),
        "features",
        "label",
    )
    labels_df = make_labels_df(
        spark, [(n, int(is_high_quality(n))) for n in range(100)] * 2
    )
    columns = (
        "doc_id",
        "keep",
        *(f"round({prefix}score, 9)" for prefix in ("", "content_")),
    )
    actual = values(quality.train_and_score(docs, labels_df), *columns)
    assert len(actual) == 206 and actual == values(
        quality.train(docs, labels_df).score(docs), *columns
    )
    assert (
        values(quality.train_and_score(make_documents_df(spark, []), labels_df)) == []
    )
