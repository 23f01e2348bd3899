"""Test the toxicity model against reference probabilities and held-out synthetic documents."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from shiftsignal.functions.frames import with_columns
from shiftsignal.llm import queries, toxicity
from tests.builders import make_df, values
from tests.llm.corpus import (
    generate_prose,
    make_text_df,
    add_conflicting_columns,
    generate_words,
)

# Synthetic insults. The last is toxic only as a bigram; its individual words are benign.
INSULTS = ["grokface", "snarfhead", "blurgh", "wet sock"]


def is_toxic(doc_id):
    return doc_id % 6 == 0


def text(n):
    rng = random.Random(n)
    words = generate_words(n, 60 + n % 90, "bb" if n % 5 == 0 else "aa")
    for word in (
        rng.choices(INSULTS, k=3) if is_toxic(n) else [rng.choice(["wet", "sock"])]
    ):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(
        make_text_df(spark, [(n, text(n)) for n in range(900)]), "label", "toxic"
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_case_labels = [(0, 1), (None, 1), (5000, None)]
    return toxicity.train(
        docs,
        make_labels_df(
            spark, [(n, int(is_toxic(n))) for n in range(900)] + edge_case_labels
        ),
    )


def extract_bigrams(doc_text):
    return list(pairwise(["", *re.findall(r"\w+", doc_text), ""]))


def fit_reference_models(rows, settings):
    """Fit a bigram model per class in pure Python; return P(word | previous) and the vocabulary."""
    bigram_counts = [Counter(), Counter()]
    for doc_id, doc_text in rows:
        bigram_counts[is_toxic(doc_id)].update(set(extract_bigrams(doc_text)))
    continuation_counts = [
        Counter(word for _, word in counter) for counter in bigram_counts
    ]

    def discount_counts(counts, label, discount):
        scale = (
            settings.tolerance
            * (counts[label].total() + 1)
            / (counts[1 - label].total() + 1)
        )
        return +Counter(
            {
                k: n - discount - scale * (counts[1 - label][k] + 1)
                for k, n in counts[label].items()
            }
        )

    discounted_words = [
        discount_counts(continuation_counts, label, settings.word_discount)
        for label in (0, 1)
    ]
    discounted_bigrams = [
        discount_counts(bigram_counts, label, settings.bigram_discount)
        for label in (0, 1)
    ]
    shared_counts = (
        continuation_counts[0]
        + continuation_counts[1]
        - discounted_words[0]
        - discounted_words[1]
    )
    word_counts = [
        Counter(word for _, word in counter.elements()) for counter in bigram_counts
    ]
    shared_total = shared_counts.total() + 1
    totals = [counter.total() + 1 for counter in continuation_counts]

    def probability(label, prev_word, word):
        backoff = 1 - discounted_words[label].total() / totals[label]
        unigram_prob = (
            discounted_words[label][word] / totals[label]
            + backoff * shared_counts.get(word, 1) / shared_total
        )
        bigram_mass = sum(
            n
            for (first, _), n in discounted_bigrams[label].items()
            if first == prev_word
        )
        context_count = max(word_counts[label][prev_word], bigram_mass) + 1
        return (
            discounted_bigrams[label][prev_word, word] / context_count
            + (1 - bigram_mass / context_count) * unigram_prob
        )

    return probability, [*shared_counts, "unknown"]


def test_log_ratios_match_normalized_reference_models(spark, docs, model):
    train_df = docs.where(
        f"pmod(xxhash64(text), {model.settings.calibration_share}) != 0"
    )
    probability, vocabulary = fit_reference_models(
        values(train_df, "doc_id", "text"), model.settings
    )
    for label in (0, 1):
        assert sum(
            probability(label, "wet", word) for word in vocabulary
        ) == pytest.approx(1)

    texts = [text(n) for n in range(1000, 1013)] + ["wet sock", "sock wet unheard", ""]
    scores = values(
        model.score(make_text_df(spark, enumerate(texts))), "doc_id", "log_ratio"
    )
    for (_, actual), doc_text in zip(scores, texts, strict=True):
        ratios = [
            math.log(probability(1, *bigram) / probability(0, *bigram))
            for bigram in extract_bigrams(doc_text)
        ]
        assert actual == pytest.approx(sum(ratios) / len(ratios))


def test_classifies_held_out_documents(spark, model):
    rows = [(n, text(n)) for n in range(1000, 1600)]
    predictions = values(model.score(make_text_df(spark, rows)), "doc_id", "predicted")
    assert sum(predicted != is_toxic(n) for n, predicted in predictions) <= 3


def test_broadcast_lookup_and_join_agree_on_edge_cases(spark, model):
    rows = [
        (None, "Blurgh!"),
        (1, None),
        (2, ""),
        (3, text(6)),
        (3, text(6)),
        (3, text(7)),
    ]
    rows += [(4, generate_prose(1, 100_000)), (5, "a wet sock"), (6, "a sock, wet")]
    edge_case_df = add_conflicting_columns(
        make_text_df(spark, rows), "score", "evidence", "feature"
    )
    join_model = replace(model, settings=replace(model.settings, broadcast_weights=0))
    columns = ("doc_id", "predicted", "round(score, 9)")
    scores = values(model.score(edge_case_df), *columns)
    assert values(join_model.score(edge_case_df), *columns) == scores
    assert [row[1] for row in scores] == [1, 0, 0, 0, 1, 1, 0, 1, 0]
    assert all(0 <= row[2] <= 1 for row in scores)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(model):
    might_contain = toxicity._build_bloom_filter(model.weights)
    features = model.weights.toArrow()["feature"].to_numpy()
    unseen_features = np.setdiff1d(
        toxicity._hash_bigrams([generate_prose(2, 20_000)]).values, features
    )
    assert len(features) and might_contain(features).all()
    assert might_contain(unseen_features).mean() < 0.001


def test_predicts_non_toxic_without_positive_labels(spark, docs):
    model = toxicity.train(docs, make_labels_df(spark, [(n, 0) for n in range(1, 6)]))
    assert values(model.score(docs).select("predicted").distinct()) == [(0,)]


def test_empty_input_returns_no_scores(spark):
    empty_df = make_text_df(spark, [])
    assert (
        values(toxicity.train(empty_df, make_labels_df(spark, [])).score(empty_df))
        == []
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels_df = queries.read_table(spark, str(data_dir), "labels")
    flipped_df = with_columns(
        labels_df, toxic="if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    original_scores, flipped_scores = (
        values(
            queries.toxicity_scores(spark, str(path)), "doc_id", "score", "predicted"
        )
        for path in (data_dir, tmp_path)
    )
    assert np.allclose(original_scores, flipped_scores, rtol=0, atol=1e-9)
    assert {(score >= 0.5, predicted) for _, score, predicted in original_scores} == {
        (False, 0),
        (True, 1),
    }


def test_score_at_threshold_predicts_toxic(spark, model):
    scored_df = replace(model, slope=0.0, intercept=0.0).score(
        make_text_df(spark, [(1, text(1)), (2, None)])
    )
    assert values(scored_df, "score", "predicted") == [(0.5, 1)] * 2
