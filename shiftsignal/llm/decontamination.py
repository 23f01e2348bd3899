"""Detect benchmark items that appear in documents, verbatim or lightly edited.

A passage can start at any word of a document and has as many words as the item, unless the document
ends first. It is compared with the item by the weighted Jaccard similarity of their word shingles.
Shingles that many items share, such as instructions, get a lower weight. Case, punctuation and
whitespace are ignored. In scripts without spaces, such as Chinese, each letter counts as a word.

SimHash windows select the candidate passages; see ``passages``. This module matches items to
documents with one of two strategies, which give the same result:

- A benchmark of up to ``shard_chars`` is sent to every task, and the documents are scanned once.
- A larger benchmark stays distributed. The first scan emits the document shingles that pass a Bloom
  filter of the benchmark's shingles, and a join finds candidate text-item pairs with enough overlap
  in one window. A second scan fetches only the candidate texts, and a third joins the matches back
  to the documents. Three scans suffice for a benchmark of any size.
"""

import math
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import lookup_join, merge_join
from shiftsignal.llm.arrays import lengths_to_offsets, to_struct_array
from shiftsignal.llm.joins import with_totals
from shiftsignal.llm.passages import (
    MATCHES_SCHEMA,
    UNINDEXED_SHARE,
    LeakSettings,
    PassageMatcher,
    IdfWeights,
)
from shiftsignal.llm.simhash import MAX_WEIGHT
from shiftsignal.llm.texts import iter_text_slices, hash_script_aware_words, text_udf
from shiftsignal.sources.scratch import materialize

# Temporary columns for joining matches to documents. The random suffix avoids name collisions.
_KEY, _FOUND = (f"{name}_{uuid4().hex}" for name in ("key", "found"))

_TEXT_KEY = "unhex(md5(text))"

# The Bloom filter uses about one long per indexed shingle, capped at 16 MB.
_BLOOM_FILTER_LONGS = 1 << 21


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add or replace ``leaks`` and ``short_items`` with the benchmark matches found in ``text``.

    ``benchmark_df`` must have ``item_id`` and ``text``. A leak is an item's best-matching passage:
    a struct of ``item_id``, ``first_word`` (zero-based) and ``similarity``. Ties go to the earliest
    passage. ``short_items`` lists the ids of short items that occur verbatim, which may be
    coincidental. Both arrays are sorted by item id.

    Each row is searched independently and in full, and null or empty texts have no matches.
    Items are deduplicated, those without an id are reported with a null id, and those without a
    letter or digit never match. Either DataFrame may be empty.
    """
    searched_df, matches = _search_benchmark(docs_df, benchmark_df, settings)
    long_matches = F.filter(matches, lambda match: ~match["short"])
    result_cols = {
        "leaks": F.array_sort(
            F.transform(long_matches, lambda match: match.dropFields("short"))
        ),
        "short_items": F.array_sort(F.filter(matches, lambda match: match["short"]))[
            "item_id"
        ],
    }
    return searched_df.withColumns(result_cols).drop(_KEY, _FOUND)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakSettings = LeakSettings(),
    short_items_count: bool = False,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a leak or, if ``short_items_count``, a short item."""
    searched_df, matches = _search_benchmark(docs_df, benchmark_df, settings)
    is_contaminated = F.exists(
        matches, lambda match: ~match["short"] | F.lit(short_items_count)
    )
    return searched_df.where(~is_contaminated).drop(_KEY, _FOUND)


def _search_benchmark(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings
) -> tuple[DataFrame, Column]:
    """Return the documents and a column expression for their matches (``MATCHES_SCHEMA``)."""
    items_df = (
        benchmark_df.where("text IS NOT NULL")
        .selectExpr("bigint(item_id)", "text")
        .distinct()
    )
    item_count, total_chars = items_df.selectExpr(
        "count(*)", "sum(length(text) + 1)"
    ).first()
    idf = _fit_idf_weights(items_df, item_count, settings.shingle_words)
    num_shards = math.ceil((total_chars or 1) / settings.shard_chars)
    if num_shards == 1:
        make_matcher = partial(
            PassageMatcher, [tuple(row) for row in items_df.collect()], idf, settings
        )
        return docs_df, text_udf(make_matcher, MATCHES_SCHEMA)("text")

    items_df = materialize(with_columns(items_df, item="monotonically_increasing_id()"))
    texts_df = project(docs_df, "text", key=_TEXT_KEY)
    candidates_df = materialize(
        _find_candidates(
            texts_df, materialize(_build_inverted_index(items_df, idf, settings))
        )
    )
    matches_df = materialize(
        _verify_candidates(texts_df, candidates_df, items_df, num_shards, idf, settings)
    )
    keyed_df = with_columns(docs_df, **{_KEY: _TEXT_KEY})
    lookup_df = matches_df.toDF(_KEY, _FOUND)
    joined_df = lookup_join(
        keyed_df,
        lookup_df,
        [_KEY],
        "left",
        spread_by=None,
        lookup_rows=matches_df.count(),
    )
    return joined_df, F.coalesce(_FOUND, F.array())


def _fit_idf_weights(
    items_df: DataFrame, item_count: int, shingle_words: int
) -> IdfWeights:
    """Fit IDF weights: 1 for a feature in every item, plus 1 for each halving of its frequency.

    Only features that occur in at least 1 in 128 items weigh less than the maximum and are
    collected. That is at most 128 times the words and shingles of an average item, regardless of
    the benchmark's size.
    """

    def extract_features(texts: list[str]) -> pa.Array:
        words = hash_script_aware_words(texts)
        shingles = words.shingles(shingle_words)
        features = (np.union1d(words.of(i), shingles.of(i)) for i in range(len(texts)))
        return pa.array(
            [hashes.view(np.int64) for hashes in features], pa.list_(pa.int64())
        )

    feature_col = F.explode(
        text_udf(lambda: extract_features, "array<long>")("text")
    ).alias("feature")
    counts_df = (
        items_df.select(feature_col).groupBy("feature").count().where("count > 1")
    )
    weights_df = counts_df.selectExpr(
        "feature", f"1 + floor(log2({item_count} / count)) AS weight"
    )
    common_features = (
        weights_df.where(f"weight < {MAX_WEIGHT}").toArrow().sort_by("feature")
    )
    return IdfWeights(
        common_features["feature"].to_numpy(), common_features["weight"].to_numpy()
    )


def _build_inverted_index(
    items_df: DataFrame, idf: IdfWeights, settings: LeakSettings
) -> DataFrame:
    """Index each ``item`` by shingle, with the shingle ``weight`` and the total a leak requires.

    An item's most common shingles are assumed to match. They are left out of the index, and their
    weight is subtracted from the required total, ``needed``.
    """

    def extract_shingles(texts: list[str]) -> pa.Array:
        sizes = [size for _, size, _ in settings.shingling(texts)]
        by_size = {
            size: hash_script_aware_words(texts).shingles(size) for size in set(sizes)
        }
        shingles = [by_size[size].of(i) for i, size in enumerate(sizes)]
        return to_struct_array(
            size=sizes,
            shingle=pa.array(
                [hashes.view(np.int64) for hashes in shingles], pa.list_(pa.int64())
            ),
            weight=pa.array([idf(hashes) for hashes in shingles], pa.list_(pa.int64())),
        )

    shingle_udf = text_udf(
        lambda: extract_shingles, "size long, shingle array<long>, weight array<long>"
    )
    shingles_df = items_df.select("item", shingle_udf("text").alias("cut")).select(
        "item", "cut.*"
    )
    shingles_df = shingles_df.selectExpr(
        "item", "size", "size(shingle) AS length", "inline(arrays_zip(shingle, weight))"
    )
    stats_df = with_columns(
        with_totals(
            materialize(shingles_df), ["shingle"], spread_by="item", holders="count(*)"
        ),
        least=f"floor({settings.threshold}D * sum(weight) OVER (PARTITION BY item))",
        so_far="sum(weight) OVER (PARTITION BY item ORDER BY holders DESC, shingle)",
    )
    is_unindexed = f"(holders > 1 AND so_far <= {UNINDEXED_SHARE} * least)"
    required_weight = (
        f"least - sum(if({is_unindexed}, weight, 0)) OVER (PARTITION BY item)"
    )
    index_df = with_columns(stats_df, needed=required_weight).where(
        f"NOT {is_unindexed}"
    )
    return index_df.select(
        "shingle", "item", "size", "length", "weight", "needed"
    ).distinct()


def _find_candidates(texts_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the (``key``, ``item``) pairs with enough shingle overlap to be a possible leak."""
    sizes, num_entries = index_df.selectExpr("collect_set(size)", "count(*)").first()
    bloom_filter = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index_df, num_entries)
    )

    def filter_shingles(texts: list[str]) -> pa.Array:
        words = hash_script_aware_words(texts)
        hits = [np.empty((3, 0), np.int64)]
        for shingles in map(words.shingles, sizes):
            indices = np.flatnonzero(
                _might_contain(bloom_filter.value, shingles.values)
            )
            text_ids = shingles.owners[indices]
            hashes = shingles.values[indices].view(np.int64)
            hits.append(
                np.stack([text_ids, hashes, indices - shingles.bounds[text_ids]])
            )
        hits = np.concatenate(hits, axis=1)
        text_ids, hashes, positions = hits[:, np.argsort(hits[0], kind="stable")]
        offsets = lengths_to_offsets(
            np.bincount(text_ids, minlength=len(texts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, to_struct_array(shingle=hashes, place=positions)
        )

    filter_udf = text_udf(
        lambda: filter_shingles, "array<struct<shingle: long, place: long>>"
    )
    hits_df = texts_df.select("key", F.inline(filter_udf("text")))
    joined_df = lookup_join(
        hits_df, index_df, ["shingle"], spread_by="key, place", lookup_rows=num_entries
    )
    # Windows are twice the item's length and overlap by half, so every passage fits within one.
    windowed_df = with_columns(
        joined_df, stretch="explode(array(place DIV length, place DIV length + 1))"
    )
    overlap_df = aggregate(
        windowed_df, ["key", "item", "stretch"], enough="sum(weight) >= max(needed)"
    )
    return overlap_df.where("enough").select("key", "item").distinct()


def _build_bloom_filter(index_df: DataFrame, num_entries: int) -> np.ndarray:
    """Build a Bloom filter of the indexed shingles, where each sets two bits in a single long."""
    bloom_filter = np.zeros(
        min(1 << num_entries.bit_length(), _BLOOM_FILTER_LONGS), np.int64
    )
    bitmasks_df = project(
        index_df,
        slot=f"shiftright(shingle, 12) & {len(bloom_filter) - 1}",
        bits="shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63))",
    )
    slot_masks = aggregate(bitmasks_df, ["slot"], bits="bit_or(bits)").toArrow()
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    bits = bloom_filter[(shingles >> 12) & (len(bloom_filter) - 1)]
    return (bits >> (shingles & 63)) & (bits >> ((shingles >> 6) & 63)) & 1


def _verify_candidates(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    items_df: DataFrame,
    num_shards: int,
    idf: IdfWeights,
    settings: LeakSettings,
) -> DataFrame:
    """Return the ``matches`` per ``key``, checking a text's candidate items one shard at a time."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                matches = [
                    PassageMatcher(
                        [tuple(item.values()) for item in items], idf, settings
                    )([text])
                    for items, text in zip(batch["items"][row_slice].to_pylist(), texts)
                ]
                yield pa.record_batch(
                    {"key": batch["key"][row_slice], "found": pa.concat_arrays(matches)}
                )

    keys_df = candidates_df.select("key")
    num_candidates = candidates_df.count()
    candidate_texts_df = lookup_join(
        texts_df, keys_df, ["key"], "semi", spread_by=None, lookup_rows=num_candidates
    )
    sharded_df = with_columns(
        merge_join(candidates_df, items_df, ["item"]),
        shard=f"pmod(xxhash64(item), {num_shards})",
    )
    grouped_df = aggregate(
        sharded_df, ["key", "shard"], items="collect_list(struct(item_id, text))"
    )
    joined_df = merge_join(
        grouped_df, candidate_texts_df.dropDuplicates(["key"]), ["key"]
    )
    matches_df = joined_df.mapInArrow(
        match_batches, f"key binary, found {MATCHES_SCHEMA}"
    ).where("size(found) > 0")
    return aggregate(matches_df, ["key"], matches="flatten(collect_list(found))")
