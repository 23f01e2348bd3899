"""Task-local fuzzy search for text passages that are near-duplicates of benchmark items.

Each item's window size is the length of the shortest text that could still reach the similarity
threshold against it. SimHash fingerprints are computed for a few windows of each item and for every
window of the texts. Multi-index hashing finds all pairs within the Hamming radius, and the passages
around those candidate windows are then verified with an exact similarity check.

SimHash is unreliable on only a few words, so items with very small windows use an inverted shingle
index instead, which has no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from unicodedata import east_asian_width

import numpy as np
import pyarrow as pa

from shiftsignal.llm.arrays import lengths_to_offsets, find_in_sorted, concat_ranges
from shiftsignal.llm.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    HammingIndex,
    window_fingerprints,
)
from shiftsignal.llm.texts import (
    Hashes,
    hash_alphanumeric_words,
    hash_script_aware_words,
)

MATCHES_SCHEMA = (
    "array<struct<item_id: long, first_word: long, similarity: double, short: boolean>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    dict(
        item_id=pa.int64(),
        first_word=pa.int64(),
        similarity=pa.float64(),
        short=pa.bool_(),
    )
)

# Window sizes are rounded down to these buckets to limit how many sizes must be fingerprinted.
_WINDOW_SIZES = np.geomspace(8, MAX_WINDOW, 29).round().astype(int).tolist()

# Number of item windows that start within one window length (stride = size / overlap).
_WINDOW_OVERLAP = 4

# Maximum fraction of a leak's required weight that may be left unindexed and assumed to match.
# Random hits rarely add up to the remainder.
UNINDEXED_SHARE = 0.75


@dataclass(frozen=True)
class LeakSettings:
    """Matching criteria and search parameters for benchmark leak detection.

    Attributes:
        shingle_words: Number of words per shingle when comparing passages.
        threshold: Minimum weighted Jaccard similarity for a leak. Must be greater than 0.
        min_words: An item can count as leaked if it has at least this many alphanumeric words.
        min_letters: Alternative minimum in letters and digits, where an East Asian syllable counts
            as three. Items below both minimums, such as "yes", are *short* and may match by chance.
        radius: Maximum Hamming distance between a candidate's fingerprint and one of the item's. A
            threshold of 0.5 allows every ninth word to change, which flips about ten bits. If None,
            all items use the shingle index and there are no false negatives.
        shard_chars: Maximum number of benchmark characters a task processes at a time.
    """

    shingle_words: int = 3
    threshold: float = 0.5
    min_words: int = 5
    min_letters: int = 20
    radius: int | None = 11
    shard_chars: int = 150_000

    def shingling(self, items: Sequence[str]) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(word_count, shingle_size, is_short)`` for each item.

        Short items and items with too few words form a single shingle, so they only match exactly.
        """
        lengths = zip(
            hash_alphanumeric_words(items).lengths.tolist(),
            hash_script_aware_words(items).lengths.tolist(),
        )
        for item, (alnum_word_count, word_count) in zip(items, lengths):
            is_short = (
                alnum_word_count < self.min_words
                and _weighted_letter_count(item) < self.min_letters
            )
            yield word_count, (
                word_count if is_short else min(word_count, self.shingle_words)
            ), is_short

    def window(self, word_count: int, shingle_size: int) -> int:
        """Return an item's window size, or 0 if it should use the shingle index."""
        min_leak_words = (
            ceil(self.threshold * (word_count - shingle_size + 1)) + shingle_size - 1
        )
        valid_sizes = [
            size for size in _WINDOW_SIZES if size <= min(min_leak_words, word_count)
        ]
        return valid_sizes[-1] if valid_sizes and self.radius is not None else 0


@dataclass(frozen=True)
class IdfWeights:
    """IDF weights of common words and shingles, sorted by hash. Others default to ``MAX_WEIGHT``."""

    hashes: np.ndarray
    values: np.ndarray

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        weights = np.full(len(hashes), MAX_WEIGHT)
        matched, lookup_indices = find_in_sorted(self.hashes, hashes.view(np.int64))
        weights[matched] = self.values[lookup_indices]
        return weights


class PassageMatcher:
    """Index of ``(id, text)`` items. Call it with texts to get matches in ``MATCHES_SCHEMA``."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        idf_weights: IdfWeights,
        settings: LeakSettings,
    ):
        self._weigh = idf_weights
        self._threshold = settings.threshold
        grouped_items = defaultdict(list)
        for item, (words, size, is_short) in zip(
            items, settings.shingling([t for _, t in items])
        ):
            if words:
                window = settings.window(words, size)
                grouped_items[size, is_short, window > 0].append((*item, window))
        self._groups = []
        for (size, is_short, is_windowed), members in grouped_items.items():
            item_ids, texts, windows = zip(*members)
            words = hash_script_aware_words(texts)
            item_shingles = words.shingles(size)
            if is_windowed:
                index = _WindowIndex(
                    words, np.array(windows), idf_weights, settings.radius
                )
            else:
                index = _ShingleIndex(item_shingles, idf_weights, settings.threshold)
            self._groups.append((size, is_short, item_ids, item_shingles, index))

    def __call__(self, texts: list[str]) -> pa.Array:
        words = hash_script_aware_words(texts)
        shingles_by_size = {
            size: words.shingles(size) for size in {group[0] for group in self._groups}
        }
        matches: list[list[tuple]] = [[] for _ in texts]
        for size, is_short, item_ids, item_shingles, index in self._groups:
            candidates = _candidate_start_ranges(
                *index.suspects(words, shingles_by_size[size]), item_shingles.lengths
            )
            for (text_idx, item_idx), passage in self._best(
                candidates, shingles_by_size[size], item_shingles
            ).items():
                matches[text_idx].append((item_ids[item_idx], *passage, is_short))
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _best(
        self,
        candidates: Iterator[tuple[int, int, int, int]],
        shingles: Hashes,
        items: Hashes,
    ) -> dict[tuple[int, int], tuple[int, float]]:
        """Map each matching (text, item) to its best (start, similarity); ties go to the first."""
        best = {}
        for text_idx, item_idx, first_start, last_start in candidates:
            item_shingles = items.of(item_idx)
            segment = shingles.of(text_idx)[
                first_start : last_start + len(item_shingles)
            ]
            similarities = _weighted_jaccard(
                segment, item_shingles, last_start - first_start + 1, self._weigh
            )
            start = first_start + int(similarities.argmax())
            similarity = float(similarities.max())
            if (
                similarity >= self._threshold
                and similarity > best.get((text_idx, item_idx), (0, 0))[1]
            ):
                best[text_idx, item_idx] = (start, similarity)
        return best


class _WindowIndex:
    """SimHash fingerprints of sampled item windows, with one Hamming index per window size."""

    def __init__(
        self, items: Hashes, windows: np.ndarray, idf_weights: IdfWeights, radius: int
    ):
        self._weigh = idf_weights
        self._sizes = np.unique(windows).tolist()
        starts = [
            np.linspace(
                start,
                end - size,
                ceil(_WINDOW_OVERLAP * (end - size - start) / size) + 1,
            )
            for (start, end), size in zip(pairwise(items.bounds), windows)
        ]
        item_indices = np.repeat(
            np.arange(len(starts)), [len(item_starts) for item_starts in starts]
        )
        starts = np.concatenate(starts).round().astype(int)
        self._indexes = []
        for size, fingerprints in self._fingerprints(items):
            size_mask = windows[item_indices] == size
            self._indexes.append(
                (
                    item_indices[size_mask],
                    HammingIndex(fingerprints[starts[size_mask]], radius),
                )
            )

    def suspects(self, words: Hashes, shingles: Hashes) -> tuple[np.ndarray, ...]:
        """Return sorted (item, text, position) arrays for both ends of each candidate window."""
        hits = []
        for (size, fingerprints), (item_indices, index) in zip(
            self._fingerprints(words), self._indexes
        ):
            starts, neighbors = index.near(fingerprints)
            texts = np.searchsorted(words.bounds, starts, "right") - 1
            positions = starts - words.bounds[texts]
            in_bounds = positions + size <= words.lengths[texts]
            for endpoint in (
                positions,
                np.minimum(positions + size, shingles.lengths[texts]) - 1,
            ):
                hits.append(
                    np.stack([item_indices[neighbors], texts, endpoint])[:, in_bounds]
                )
        hits = np.concatenate(hits, axis=1)
        return tuple(hits[:, np.lexsort(hits[::-1])])

    def _fingerprints(self, words: Hashes) -> Iterator[tuple[int, np.ndarray]]:
        weights = self._weigh(words.values)
        return zip(self._sizes, window_fingerprints(words.values, weights, self._sizes))


class _ShingleIndex:
    """Inverted index from shingles to items, used to find passages with enough matching weight.

    An item's most widely shared shingles are not indexed, so that a common instruction does not
    match every item. Every passage is assumed to contain them, which can only add candidates.
    """

    def __init__(self, items: Hashes, idf_weights: IdfWeights, threshold: float):
        self._lengths = items.lengths
        item_indices = items.owners
        item_count = len(items.lengths)
        self._keys, key_ids, counts = np.unique(
            items.values, return_inverse=True, return_counts=True
        )
        self._key_weights = idf_weights(self._keys)

        key_ids = key_ids[np.lexsort((-counts[key_ids], item_indices))]
        prefix_sums = lengths_to_offsets(self._key_weights[key_ids])
        min_weights = np.floor(threshold * np.diff(prefix_sums[items.bounds]))
        running_weights = prefix_sums[1:] - prefix_sums[items.bounds[item_indices]]
        unindexed = (counts[key_ids] > 1) & (
            running_weights <= UNINDEXED_SHARE * min_weights[item_indices]
        )
        self._needed = min_weights - np.bincount(
            item_indices, self._key_weights[key_ids] * unindexed
        )

        postings = np.unique((key_ids * item_count + item_indices)[~unindexed])
        self._listed = postings % item_count
        self._bounds = lengths_to_offsets(
            np.bincount(postings // item_count, minlength=len(self._keys))
        )

    def suspects(self, _: Hashes, shingles: Hashes) -> tuple[np.ndarray, ...]:
        """Return sorted (item, text, position) arrays; every leak contains one of the positions."""
        positions, key_ids = find_in_sorted(self._keys, shingles.values)
        counts = self._bounds[key_ids + 1] - self._bounds[key_ids]
        items = self._listed[concat_ranges(self._bounds[key_ids], counts)]
        order = np.argsort(items, kind="stable")
        items = items[order]
        positions = positions.repeat(counts)[order]
        key_ids = key_ids.repeat(counts)[order]
        texts = np.searchsorted(shingles.bounds, positions, "right") - 1
        sizes = self._lengths[items]

        # A composite (item, position) sort key makes each passage's hits contiguous.
        sort_keys = items * len(shingles.values) + positions
        ends = np.searchsorted(
            sort_keys,
            sort_keys + np.minimum(sizes, shingles.bounds[texts + 1] - positions),
        )
        prefix_sums = lengths_to_offsets(self._key_weights[key_ids])
        is_candidate = prefix_sums[ends] - prefix_sums[:-1] >= self._needed[items]
        return (
            items[is_candidate],
            texts[is_candidate],
            (positions - shingles.bounds[texts])[is_candidate],
        )


def _weighted_letter_count(text: str) -> int:
    """Count letters and digits. A wide character is a whole syllable, so it counts as three."""
    return sum(
        3 if east_asian_width(char) == "W" else 1 for char in text if char.isalnum()
    )


def _candidate_start_ranges(
    items: np.ndarray, texts: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Merge hit positions into ``(text, item, first_start, last_start)`` passage start ranges."""
    sizes = lengths[items]
    is_new_range = (np.diff(texts, prepend=-1) != 0) | (np.diff(items, prepend=-1) != 0)
    is_new_range |= np.diff(positions, prepend=0) > sizes
    first_starts = np.maximum(positions - sizes + 1, 0)[is_new_range]
    last_starts = positions[np.roll(is_new_range, -1)]
    return zip(
        *(
            column.tolist()
            for column in (
                texts[is_new_range],
                items[is_new_range],
                first_starts,
                last_starts,
            )
        )
    )


def _weighted_jaccard(
    segment: np.ndarray, item: np.ndarray, passage_count: int, idf_weights: IdfWeights
) -> np.ndarray:
    """Return the item's weighted Jaccard similarity to the first ``passage_count`` passages.

    Passages are sliding windows over ``segment``. The intersection is a multiset intersection: a
    shingle that occurs n times in the item matches at most n times. An occurrence therefore counts
    only for passages that contain it and start too late to contain n earlier occurrences.
    """
    order = np.argsort(segment, kind="stable")
    sorted_segment = segment[order]
    sorted_item = np.sort(item)
    item_counts = np.searchsorted(
        sorted_item, sorted_segment, "right"
    ) - np.searchsorted(sorted_item, sorted_segment)
    lag_indices = np.arange(len(order)) - item_counts
    is_excess = lag_indices >= np.searchsorted(sorted_segment, sorted_segment)
    min_starts = np.maximum(
        order - len(item) + 1, (order[np.maximum(lag_indices, 0)] + 1) * is_excess
    )

    weights = idf_weights(segment)
    added_weights = np.bincount(min_starts, weights[order], len(segment))
    prefix_sums = lengths_to_offsets(weights)
    starts = np.arange(passage_count)
    intersection = np.cumsum(added_weights)[starts] - prefix_sums[starts]
    passage_weights = (
        prefix_sums[np.minimum(starts + len(item), len(segment))] - prefix_sums[starts]
    )
    return intersection / (passage_weights + idf_weights(item).sum() - intersection)
