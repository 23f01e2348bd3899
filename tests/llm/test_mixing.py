"""Test water-filling source mixing against hand-computed, pure-Python and SQL references."""

from collections import Counter
from math import inf, nan
from random import Random

import duckdb
import pytest

from shiftsignal.functions import joins
from shiftsignal.llm import mixing, queries
from shiftsignal.llm.mixing import MixSettings
from tests.builders import make_df, values
from tests.compare import assert_same_rows
from tests.llm.corpus import uses_python_workers, add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def make_corpus_df(spark, sizes_by_source):
    """Build a documents DataFrame from a mapping of source to per-document word counts."""
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_df(spark, DOCUMENT_SCHEMA, [(n, *row) for n, row in enumerate(rows)])


def make_weights_df(spark, *pairs):
    return make_df(spark, "source string, weight double", pairs)


def test_redistributes_excess_until_no_source_exceeds_capacity(spark):
    docs = make_corpus_df(
        spark, {"tiny": [10], "small": [40, 60], "mid": [10] * 30, "big": [10] * 59}
    )
    weights = make_weights_df(
        spark, ("tiny", 3.0), ("small", 2.0), ("mid", 2.0), ("big", 1.0)
    )
    mix = mixing.plan_mix(docs, weights)
    # "small" exceeds its 300-word capacity only after the excess from "tiny" is redistributed.
    assert values(mix.recipe, "source", "round(target, 2)", "clamped", "whole") == [
        ("big", 223.33, False, 0),
        ("mid", 446.67, False, 1),
        ("small", 300, True, 3),
        ("tiny", 30, True, 3),
    ]
    sampled_words = values(mix.shares().groupBy("source").sum("taken"))
    assert sampled_words == [("big", 220), ("mid", 450), ("small", 300), ("tiny", 30)]
    assert not uses_python_workers(mix.shares()) and not uses_python_workers(
        mix.repeat(docs)
    )


def test_water_level_matches_iterative_clamping(spark):
    rng = Random(1)
    sources = [(rng.uniform(0.1, 5), float(2 ** rng.randrange(20))) for _ in range(200)]
    budget = remaining = 0.8 * sum(capacity for _, capacity in sources)
    unclamped = sorted(sources, key=lambda source: source[1] / source[0])
    while True:
        level = remaining / sum(weight for weight, _ in unclamped)
        weight, capacity = unclamped.pop(0)
        if level * weight <= capacity:
            break
        remaining -= capacity
    sources_df = make_df(spark, "weight double, capacity double", sources).coalesce(1)
    assert mixing.solve_water_filling(sources_df, budget) == pytest.approx(level)


def test_meets_targets_within_half_a_document_regardless_of_seed_or_query_plan(
    spark, monkeypatch
):
    rng = Random(2)
    sizes = {"hot": [rng.randint(1, 40) for _ in range(3000)], "cold": [7] * 2000}
    docs = make_corpus_df(spark, sizes)
    weights = make_weights_df(spark, ("hot", 1.0), ("cold", 1.0))
    seed0_df, seed1_df = (
        mixing.plan_mix(docs, weights, MixSettings(seed=s)).shares() for s in (0, 1)
    )
    for shares_df in (seed0_df, seed1_df):
        totals = values(shares_df.groupBy("source", "target").sum("taken"))
        assert all(
            abs(sampled - target) <= max(sizes[source]) / 2
            for source, target, sampled in totals
        )
    assert values(seed0_df) != values(seed1_df)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert values(mixing.plan_mix(docs.repartition(5), weights).shares()) == values(
        seed0_df
    )


def test_repeat_emits_one_row_per_copy_with_all_columns(spark):
    docs = make_corpus_df(
        spark, {"a": [3] * 4, None: [2] * 20, "unweighted": [5], "wordless": [0]}
    )
    docs = add_conflicting_columns(
        docs, "size", "draw", "whole", "source_key", "weight"
    )
    weights = [("a", 1.0), ("a", 1.0), (None, 2.0), ("wordless", 1.0), ("absent", 9.0)]
    weights += [("unweighted", value) for value in (None, nan, inf, -1.0)]
    mix = mixing.plan_mix(
        docs, make_weights_df(spark, *weights), MixSettings(max_epochs=1.5)
    )
    assert values(mix.recipe, "source", "target") == [
        (None, 39),
        ("a", 18),
        ("unweighted", 0),
        ("wordless", 0),
    ]
    copies = dict(values(mix.shares(), "doc_id", "copies"))
    assert Counter(copies.values()) == {0: 3, 1: 21, 2: 2}
    expected = [
        (*row, epoch + 1) for row in values(docs) for epoch in range(copies[row[0]])
    ]
    assert values(mix.repeat(docs)) == expected


def test_budget_is_capped_at_total_capacity_and_empty_input_gives_empty_mix(spark):
    weights = make_weights_df(spark, ("a", 1.0), ("b", 5.0))
    mix = mixing.plan_mix(
        make_corpus_df(spark, {"a": [4], "b": [6]}), weights, MixSettings(budget=50)
    )
    assert values(mix.shares(), "taken") == [(12,), (18,)]
    assert values(mixing.plan_mix(make_corpus_df(spark, {}), weights).shares()) == []
    with pytest.raises(ValueError):
        MixSettings(max_epochs=0)


def test_source_mix_query_matches_reference_sql_on_edge_cases(
    spark, data_root, tmp_path
):
    edge_cases = [
        (None, None, None),
        (None, None, "no id"),
        (-1, "", ""),
        (-2, "\U0001f600", " \t\n"),
    ]
    edge_cases += [(-3, "\uffff", "a\xa0b\x0bc\x1fd"), (-4, "src1", "long " * 100_000)]
    edge_cases += [(-5, "src2", "a repeated row")] * 40
    base_df = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    docs = base_df.select("doc_id", "source", "text").unionByName(
        make_df(spark, DOCUMENT_SCHEMA, edge_cases)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        expected = conn.sql(queries.SOURCE_MIX_SQL).to_arrow_table()
    assert_same_rows(queries.source_mix(spark, str(tmp_path)).toArrow(), expected)


def test_report_summarizes_mix_per_source(spark):
    docs = make_corpus_df(
        spark, {"tiny": [10], None: [10] * 9, "blank": [0], "unweighted": [10]}
    )
    mix = mixing.plan_mix(
        docs, make_weights_df(spark, ("tiny", 5.0), (None, 1.0), ("blank", 1.0))
    )
    report = mix.report()
    assert values(
        report, "source", "taken", "copies", "left_out", "round(epochs, 2)"
    ) == [
        (None, 80, 8, 1, 0.89),
        ("blank", 0, 0, 1, None),
        ("tiny", 30, 3, 0, 3),
        ("unweighted", 0, 0, 1, 0),
    ]
    assert mix.repeat(docs).count() == 11 and not uses_python_workers(report)
