"""Test SimHash windows and the Hamming index against brute force, and injected leak detection."""

import re
from collections import Counter
from math import floor, log2
from random import Random

import numpy as np
import pytest

from shiftsignal.llm import queries
from shiftsignal.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from shiftsignal.llm.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    HammingIndex,
    window_fingerprints,
)
from tests.builders import make_df, values
from tests.llm.corpus import (
    replace_random_words,
    generate_prose,
    make_text_df,
    add_conflicting_columns,
    generate_words,
)

BENCHMARK_ITEMS = {n: generate_words(f"item{n}", 8 + 3 * n) for n in range(30)}


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


def find_leaks_brute_force(docs, items, settings):
    """Find leaks in tokenized documents by comparing every passage with every benchmark item."""

    def count_shingles(words):
        size = settings.shingle_words
        return Counter(
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        )

    item_freqs = Counter(shingle for item in items for shingle in count_shingles(item))
    idf_weights = {
        s: min(1 + floor(log2(len(items) / n)), 8)
        for s, n in item_freqs.items()
        if n > 1
    }

    def sum_weights(counts):
        return sum(
            idf_weights.get(shingle, 8) * count for shingle, count in counts.items()
        )

    leaks = []
    for item_id, item in enumerate(items):
        item_shingles = count_shingles(item)
        for doc_id, doc in enumerate(docs):
            passages = (
                count_shingles(doc[start : start + len(item)])
                for start in range(len(doc))
            )
            scores = [
                sum_weights(passage & item_shingles)
                / sum_weights(passage | item_shingles)
                for passage in passages
            ]
            if len(item) >= settings.min_words and max(scores) >= settings.threshold:
                leaks.append((doc_id, item_id, scores.index(max(scores)), max(scores)))
    return sorted(leaks)


def collect_leaks(spark, docs, items, settings=LeakSettings()):
    docs, items = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (docs, items)
    )
    leaks_df = find_leaks(
        make_text_df(spark, docs).coalesce(1), make_benchmark_df(spark, items), settings
    )
    return values(leaks_df, "doc_id", "inline(leaks)")


@pytest.fixture
def items(spark):
    edge_cases = [
        (0, " ".join(BENCHMARK_ITEMS[0])),
        (50, None),
        (51, ""),
        (52, "th"),
        (None, generate_prose("no id", 20)),
    ]
    return make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in BENCHMARK_ITEMS.items()] + edge_cases
    )


def test_window_fingerprints_match_naive_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, len(hashes))
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    sizes = [1, 17, MAX_WINDOW]
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, weights, sizes)):
        assert len(fingerprints) == len(hashes) - size + 1
        for start in (0, 9_000, len(fingerprints) - 1):
            assert fingerprints[start] == np.packbits(
                votes[start : start + size].sum(0) > 0
            ).view(np.uint64)


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 12, False)) for n in range(4000)
    ]
    probes = rng.choice(indexed, 4000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).near(probes))) == set(zip(*expected))


def test_detects_verbatim_items_regardless_of_offset_and_sharding(spark, items):
    offsets = {n: (0, 11, 4090, 30_000)[n % 4] for n in BENCHMARK_ITEMS}
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_words(n, offsets[n]),
                    ",\n".join(item).upper(),
                    *generate_words(-n, n % 3 * 20),
                ]
            ),
        )
        for n, item in BENCHMARK_ITEMS.items()
    ]
    # An item split across the end of one document and the start of the next is not a leak.
    rows += [
        (100, " ".join(generate_words(1, 70) + BENCHMARK_ITEMS[20][:34])),
        (101, " ".join(BENCHMARK_ITEMS[20][34:] + generate_words(2, 70))),
    ]
    rows += [(200 + n, generate_prose(f"clean{n}", 500)) for n in range(100)]
    expected = [(n, n, offsets[n], 1.0) for n in BENCHMARK_ITEMS]
    for settings in (LeakSettings(), LeakSettings(shard_chars=3000)):
        leaks_df = find_leaks(make_text_df(spark, rows).coalesce(1), items, settings)
        assert values(leaks_df, "doc_id", "inline(leaks)") == expected


def test_detects_most_items_with_one_word_changed(spark, items):
    rows = [
        (
            n,
            " ".join(
                generate_words(n, 40)
                + replace_random_words(BENCHMARK_ITEMS[n], n, 1)
                + generate_words(-n, 9)
            ),
        )
        for n in range(8, 30)
    ]
    leaks = values(
        find_leaks(make_text_df(spark, rows).coalesce(1), items),
        "doc_id",
        "inline(leaks)",
    )
    assert len(leaks) >= 20
    assert all(
        doc_id == item_id and 0.5 <= similarity < 1
        for doc_id, item_id, _, similarity in leaks
    )


def test_matches_brute_force_on_edited_and_truncated_items(spark):
    benchmark = [BENCHMARK_ITEMS[n] for n in range(12)]
    docs = [
        generate_words(n, 7) + variant + generate_words(-n, n % 3 * 5)
        for n, item in enumerate(benchmark)
        for variant in (
            replace_random_words(item, n, 1),
            replace_random_words(item, n, 2),
            item[: len(item) * 4 // 5],
            item[:4] + item[5:],
            [*item[:4], "added", *item[4:]],
        )
    ]
    expected = find_leaks_brute_force(docs, benchmark, LeakSettings())
    assert len(expected) > 40
    assert collect_leaks(spark, docs, benchmark) == expected


@pytest.mark.parametrize(
    "settings",
    [
        LeakSettings(),
        LeakSettings(threshold=0.3, min_words=1),
        LeakSettings(shingle_words=1),
    ],
)
def test_matches_brute_force_on_repeated_and_shared_shingles(spark, settings):
    rng = Random(0)
    benchmark = [rng.choices("abc", k=length) for length in range(1, 21)]
    docs = [rng.choices("abc", k=length) for length in range(1, 90, 2)]
    expected = find_leaks_brute_force(docs, benchmark, settings)
    assert expected
    assert collect_leaks(spark, docs, benchmark, settings) == expected


def test_detects_document_covering_most_of_an_item(spark):
    item = generate_words("long item", 51)
    docs = [item[:50], item[1:], item[9:43], item[5:32], item[5:31]]
    expected = [
        (n, 0, 0, num_shingles / 49) for n, num_shingles in enumerate([48, 48, 32, 25])
    ]
    assert collect_leaks(spark, docs, [item]) == expected


def test_detects_long_items_with_few_words_but_ignores_trivial_items(spark):
    # Synthetic questions and answers written for this test.
    chinese = "一列火车每小时行驶八十公里，五小时后它一共行驶了多少公里？"
    japanese = "日本で一番高い山は何ですか"
    thai = "แม่น้ำสายใดยาวที่สุดในประเทศไทย"
    english = "Define electroencephalographic hypersynchrony"
    benchmark = [chinese, japanese, thai, english, "以上都不对", "none of these"]
    docs = [
        f"请问{chinese}答案是四百",
        f"请问{chinese.replace('八', '九')}答案是四百五十",
        f"では{japanese}と聞いた",
        f"ถาม{thai}ตอบ",
        f"First: {english}. Then rest.",
        "以上都不对, none of these",
    ]
    leaks = collect_leaks(
        spark, [[doc] for doc in docs], [[item] for item in benchmark]
    )
    assert [
        (doc_id, item_id, similarity == 1) for doc_id, item_id, _, similarity in leaks
    ] == [(0, 0, True), (1, 0, False), (2, 1, True), (3, 2, True), (4, 3, True)]


def test_ignores_instruction_shared_by_all_items(spark):
    instruction = " ".join(generate_words("instruction", 40))
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{instruction} {generate_prose(n, 12, 'bb')}") for n in range(200)]
    )
    rows = [
        (1, f"{instruction} {generate_prose('other', 12, 'bb')}"),
        (2, f"{instruction} {generate_prose(7, 12, 'bb')}"),
    ]
    leaks_df = find_leaks(make_text_df(spark, rows), benchmark_df)
    assert values(leaks_df, "doc_id", "leaks.item_id") == [(1, []), (2, [7])]


@pytest.mark.parametrize("settings", [LeakSettings(), LeakSettings(shard_chars=10)])
def test_reports_short_items_separately_without_requiring_doc_id(spark, settings):
    # Synthetic questions written for this test.
    benchmark_df = make_benchmark_df(
        spark, [(1, "Who wrote Moby Dick?"), (2, "yes"), (3, "?!")]
    )
    texts = [
        "So who wrote Moby Dick",
        "Who wrote Moby Duck?",
        "Yes. Who wrote 'Moby Dick'? Yes",
    ]
    docs_df = make_df(spark, "text string", [(text,) for text in texts])
    assert values(find_leaks(docs_df, benchmark_df, settings)) == [
        (texts[0], [], [1]),
        (texts[1], [], []),
        (texts[2], [], [1, 2]),
    ]
    assert values(drop_contaminated(docs_df, benchmark_df, short_items_count=True)) == [
        (texts[1],)
    ]


def test_simhash_windows_have_high_recall_regardless_of_sharding(spark, data_root):
    benchmark_df = queries.read_table(spark, str(data_root / "sf0.1"), "benchmark")
    benchmark = [text.split() for _, text in values(benchmark_df, "item_id", "text")]
    docs = [item[: len(item) * 7 // 10] for item in benchmark]
    for n, item in enumerate(benchmark):
        variants = (
            replace_random_words(item, n, 2),
            replace_random_words(item, n, len(item) // 9),
            item[len(item) // 5 :],
        )
        docs += [
            generate_words(n, 30) + variant + generate_words(-n, 30)
            for variant in variants
        ]
    leaks = collect_leaks(spark, docs, benchmark)
    all_leaks = collect_leaks(spark, docs, benchmark, LeakSettings(radius=None))
    assert set(leaks) <= set(all_leaks) and len(leaks) >= 0.98 * len(all_leaks) > 700
    assert collect_leaks(spark, docs, benchmark, LeakSettings(shard_chars=500)) == leaks


def test_benchmark_leaks_query_flags_documents_containing_an_item(spark, data_root):
    data_dir = str(data_root / "sf0.01")

    def read_normalized(name):
        rows = queries.read_table(spark, data_dir, name).collect()
        return [
            (row[0], re.sub(r"[\W_]+", " ", f" {row.text.lower()} ")) for row in rows
        ]

    docs = read_normalized("documents")
    benchmark = read_normalized("benchmark")
    expected = sorted(
        (doc_id,) for doc_id, text in docs if any(item in text for _, item in benchmark)
    )
    flagged_df = queries.benchmark_leaks(spark, data_dir).where("contaminated")
    assert values(flagged_df, "doc_id") == expected != []


def test_handles_edge_case_rows_and_empty_inputs(spark, items):
    leaked_text = " ".join(BENCHMARK_ITEMS[3])
    clean_rows = [(None, "th th"), (1, None), (2, ""), (3, "?!"), (3, "?!")]
    rows = [
        *clean_rows,
        (None, leaked_text),
        (4, leaked_text),
        (4, leaked_text),
        (5, generate_prose("no id", 20)),
    ]
    docs_df = add_conflicting_columns(
        make_text_df(spark, rows).coalesce(1), "leaks", "item_id"
    )
    for settings in (LeakSettings(), LeakSettings(shard_chars=3000)):
        clean_df = drop_contaminated(docs_df, items, settings)
        assert values(clean_df) == [(*row, "own", "own") for row in clean_rows]
    assert values(drop_contaminated(docs_df, make_benchmark_df(spark, []))) == values(
        docs_df
    )
    assert values(find_leaks(make_text_df(spark, []), items)) == []
