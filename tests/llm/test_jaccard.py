"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from sys import intern

import duckdb
import pytest

from shiftsignal.llm import jaccard, joins, queries
from shiftsignal.llm.components import connected_components
from shiftsignal.llm.jaccard import JaccardSettings, drop_near_duplicates, jaccard_join
from tests.builders import make_df, values
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    replace_random_words,
    make_text_df,
    add_conflicting_columns,
    generate_words,
)


def cluster_brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        starts = range(max(len(words) - 4, 1))
        shingles[doc_id] = {intern(" ".join(words[i : i + 5])) for i in starts} - {""}
    degrees = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if shingles[a] and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def test_link_counts_and_clusters_match_brute_force_with_tiling(spark):
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    shared_prefix = generate_words(3, 60)
    long_doc = generate_words(4, 60_000)
    word_lists = [replace_random_words(base_words, n, n % 5) for n in range(60)]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    word_lists += [shared_prefix + generate_words(f"tail{n}", 5 + n) for n in range(30)]
    # Sharing 36 of 45 5-grams is exactly at the threshold; 36 of 46 is just below it.
    word_lists += [
        generate_words(5, 40),
        generate_words(5, 49),
        generate_words(6, 40),
        generate_words(6, 50),
        long_doc,
        replace_random_words(long_doc, 0, 300),
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, None, "", " \n", "Two words", "two\tWORDS ", "two words more"]
    texts += ["a " * 9, "a " * 5]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))

    result_df = jaccard_join(make_text_df(spark, rows), JaccardSettings(block_texts=16))
    assert values(result_df) == cluster_brute_force(rows)


def test_document_clusters_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
        expected = conn.sql(queries.NEAR_COPY_CLASSES_SQL).to_arrow_table()
    assert any(expected["n_links"].to_pylist())
    assert_same_rows(queries.jaccard_join(spark, str(data_dir)).toArrow(), expected)


def test_texts_that_only_share_boilerplate_are_not_paired(spark, monkeypatch):
    boilerplate = generate_words("boilerplate", 100)
    word_lists = [boilerplate + generate_words(n, 30) for n in range(300)] + [
        boilerplate + generate_words(0, 31),
        boilerplate,
    ]
    rows = list(enumerate(map(" ".join, word_lists)))
    tile_dfs, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )

    assert values(
        jaccard_join(make_text_df(spark, rows), JaccardSettings(block_texts=8))
    ) == cluster_brute_force(rows)
    assert tile_dfs[0].count() < len(rows)


@pytest.mark.parametrize("count_links", [True, False])
def test_large_near_duplicate_cluster_avoids_tiled_self_join(
    spark, monkeypatch, count_links
):
    original = generate_words("original", 400)
    max_edits = 3 if count_links else 7
    word_lists = [
        original,
        *(replace_random_words(original, n, 1 + n % max_edits) for n in range(400)),
    ]
    # The first of these matches only a few cluster members; the second matches only the first.
    word_lists += [
        word_lists[1] + generate_words("tail", 99),
        word_lists[1] + generate_words("tail", 150),
        word_lists[2],
    ]
    rows = list(enumerate(map(" ".join, word_lists)))
    tile_dfs, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )

    docs = make_text_df(spark, rows)
    settings = JaccardSettings(block_texts=8)
    expected = cluster_brute_force(rows)
    if count_links:
        assert values(jaccard_join(docs, settings)) == expected
    else:
        representatives = [
            (doc_id,) for doc_id, cluster_id, _ in expected if doc_id == cluster_id
        ]
        assert (
            values(drop_near_duplicates(docs, settings), "doc_id")
            == representatives
            == [(0,)]
        )
    # A tiled self-join of the cluster would produce 50 rows per text.
    assert tile_dfs[0].count() < 6 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_IDS", 0)
    original, near_duplicate, unrelated = (
        " ".join(w)
        for w in (generate_words(1, 99), generate_words(1, 100), generate_words(2, 50))
    )
    rows = [
        (3, original),
        (3, original),
        (7, near_duplicate),
        (8, original),
        (9, unrelated),
        (10, None),
        (None, unrelated),
    ]
    docs = add_conflicting_columns(
        make_text_df(spark, rows),
        "class_id",
        "node",
        "row",
        "text_hash",
        "a.b",
        "`" * 2,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, unrelated), (3, original), (9, unrelated), (10, None)]
    assert values(deduplicated_df) == [row + ("own",) * 6 for row in expected]


def test_empty_input_returns_no_clusters(spark):
    assert values(jaccard_join(make_text_df(spark, []))) == []


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.99999), (0.5, 0.99), (1.0, 0.9)])
def test_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows_per_band = JaccardSettings(threshold=threshold, recall=recall).banding()
    assert bands * rows_per_band <= 256
    assert 1 - (1 - threshold**rows_per_band) ** bands >= recall


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        JaccardSettings(threshold=0.01, max_hashes=8).banding()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ]
    components_df = connected_components(make_df(spark, "node long, other long", edges))
    expected = [(n, 0) for n in range(100)] + [
        (n, 200) for n in (*range(200, 300), 500)
    ]
    assert values(components_df, "node", "component") == expected
