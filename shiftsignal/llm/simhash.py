"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from collections.abc import Sequence

import numpy as np

from shiftsignal.llm.arrays import lengths_to_offsets, concat_ranges

MAX_WEIGHT = 8

# Largest window size whose per-bit vote total still fits in 16 bits.
MAX_WINDOW = 0xFFFF // (2 * MAX_WEIGHT)

# Windows fingerprinted per chunk, sized so that the prefix sums stay in the CPU cache.
_CHUNK_WORDS = 2048

# (bit offset, width) of each fingerprint block.
_BLOCKS = ((0, 16), (16, 16), (32, 16), (48, 16))


def _build_vote_table() -> np.ndarray:
    """Build a lookup table from (weight, byte) to eight bit votes of ``MAX_WEIGHT +/- weight``."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int16
    )
    votes = MAX_WEIGHT + np.arange(MAX_WEIGHT + 1)[:, None, None] * (2 * bits - 1)
    return votes.astype(np.uint16).reshape(-1, 8).view(np.uint64)


_VOTES = _build_vote_table()


def window_fingerprints(
    word_hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the weighted 64-bit SimHash of every sliding window, for each window size.

    A window's votes are the difference of two prefix sums, so its cost is independent of its size.
    Four 16-bit sums are packed into each uint64; carries between them cancel in the subtraction.
    """
    results = [
        np.empty(max(len(word_hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    ]
    max_size = max(window_sizes)
    chunk_size = max(_CHUNK_WORDS, max_size)
    vote_indices = (np.repeat(weights * 256, 8) + word_hashes.view(np.uint8)).reshape(
        -1, 8
    )
    prefix_sums = np.zeros(
        (min(chunk_size + max_size, len(word_hashes) + 1), 16), np.uint64
    )
    for start in range(0, len(word_hashes), chunk_size):
        votes = _VOTES.take(
            vote_indices[start : start + len(prefix_sums) - 1], axis=0
        ).reshape(-1, 16)
        np.cumsum(votes, axis=0, out=prefix_sums[1 : len(votes) + 1])
        for size, fingerprints in zip(window_sizes, results):
            chunk = fingerprints[start : start + chunk_size]
            totals = (
                prefix_sums[size : size + len(chunk)] - prefix_sums[: len(chunk)]
            ).view(np.uint16)
            chunk[:] = np.packbits(totals > size * MAX_WEIGHT).view(np.uint64)
    return results


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over 64-bit fingerprints.

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4`` bits in at
    least one of four blocks. Each block table indexes a fingerprint under every value within that
    distance of its block, so four lookups are guaranteed to find all of a query's neighbours.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = [
            _BlockTable(fingerprints, *block, radius // len(_BLOCKS))
            for block in _BLOCKS
        ]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius. Pairs may repeat."""
        query_indices, candidate_indices = map(
            np.concatenate, zip(*(table.listed(queries) for table in self._tables))
        )
        within_radius = (
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[candidate_indices]
            )
            <= self._radius
        )
        return query_indices[within_radius], candidate_indices[within_radius]


class _BlockTable:
    """Index of fingerprints by every value within ``max_flips`` bits of one of their blocks.

    A small bitmap of the indexed keys rejects most queries. The rest probe a hash table with about
    one entry per slot.
    """

    def __init__(
        self, fingerprints: np.ndarray, shift: int, width: int, max_flips: int
    ):
        self._shift = shift
        masks = _bit_flip_masks(width, max_flips)
        keys = (
            ((fingerprints >> shift).view(np.int64) % (1 << width))[:, None] ^ masks
        ).ravel()
        self._bitmap = np.zeros(1 << (width - 3), np.uint8)
        np.bitwise_or.at(self._bitmap, keys >> 3, (128 >> (keys & 7)).astype(np.uint8))
        self._slots = 1 << min(len(keys).bit_length(), width)
        slots = keys & (self._slots - 1)
        self._bounds = lengths_to_offsets(
            np.bincount(slots, minlength=self._slots)
        ).astype(np.int32)
        indices_by_slot = (
            np.sort(slots << 32 | np.arange(len(fingerprints)).repeat(len(masks)))
            & 0xFFFFFFFF
        )
        self._entries = indices_by_slot.astype(np.min_scalar_type(len(fingerprints)))

    def listed(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, fingerprint) index pairs: a superset of the block matches."""
        keys = (queries >> self._shift).view(np.int64)
        bitmap_bytes = self._bitmap.take((keys >> 3) & (len(self._bitmap) - 1))
        hits = np.flatnonzero(
            ((bitmap_bytes << (keys.astype(np.uint32) & 7)) & 128) > 0
        )
        slots = keys[hits] & (self._slots - 1)
        counts = self._bounds[slots + 1] - self._bounds[slots]
        return (
            np.repeat(hits, counts),
            self._entries[concat_ranges(self._bounds[slots], counts)],
        )


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    masks = np.zeros(1, np.int64)
    for _ in range(max_flips):
        masks = np.union1d(masks, masks[:, None] | 1 << np.arange(width))
    return masks
