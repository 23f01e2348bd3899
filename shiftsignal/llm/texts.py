"""Vectorized character, word and n-gram processing for batches of texts, using NumPy.

Tasks process texts in slices that fit in the CPU cache. A text is never split across slices, so a
task's memory usage scales with its longest text rather than with its partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftsignal.llm.arrays import lengths_to_offsets, splitmix64

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 12

# Base of the polynomial hash. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

# Sorted [start, stop) code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    *(0x0E00, 0x0F00),  # Thai and Lao
    *(0x1000, 0x10A0),  # Myanmar
    *(0x1780, 0x1800),  # Khmer
    *(0x3000, 0x3130),  # Kana and Bopomofo
    *(0x31A0, 0xA4D0),  # Kana and Bopomofo extensions, Han and Yi
    *(0xF900, 0xFB00),  # Han compatibility forms
    *(0xFF66, 0xFFA0),  # Half-width kana
    *(0x20000, 0x40000),  # Rare Han
)


def iter_text_slices(column: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield consecutive row slices with their decoded texts.

    Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    raw = column.cast(pa.large_binary())
    sizes = pc.binary_length(raw).fill_null(0).to_numpy() + SLICE_BYTES // SLICE_ROWS
    slice_ids = lengths_to_offsets(sizes)[:-1] // SLICE_BYTES
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(raw)]
    ):
        texts = raw[start:stop].to_pylist()
        yield slice(start, stop), [
            (text or b"").decode(errors="replace") for text in texts
        ]


def text_udf(
    make_processor: Callable[[], Callable[[list[str]], pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column.

    Each task calls ``make_processor`` once and applies the returned function to every slice.
    """

    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = make_processor()
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield process_slice(texts)

    return F.arrow_udf(apply_to_texts, return_type)


class Characters:
    """Concatenated code points of a batch of texts, with a newline appended to each text."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join([*texts, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(joined, np.uint32)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    def where(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return a mask of the characters matching a predicate, e.g. ``numpy.strings.isalpha``."""
        alphabet = np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32)
        return predicate(alphabet.view("U1")).take(self.codes)

    def runs(
        self, token_mask: np.ndarray, singleton_mask: np.ndarray | None = None
    ) -> "Hashes":
        """Hash each contiguous run of characters in ``token_mask``, which must exclude newlines.

        A character that is also in ``singleton_mask`` forms a run of its own.
        """
        num_chars = len(self.codes)
        is_boundary = np.diff(token_mask, prepend=False)
        if singleton_mask is not None:
            is_boundary |= singleton_mask | np.roll(singleton_mask, 1)
        starts = np.flatnonzero(is_boundary & token_mask)
        powers = np.cumprod(np.full(num_chars, _HASH_BASE, np.uint64))
        sums = np.add.reduceat((self.codes + 1) * token_mask * powers, starts)
        normalized = (
            sums * powers[num_chars - 1 - starts] * pow(_HASH_BASE, -num_chars, 1 << 64)
        )
        return Hashes(splitmix64(normalized), np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Hashes:
    """Ragged array of 64-bit hashes, one sequence per text; text ``i`` starts at ``bounds[i]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of the text at ``text_index``."""
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    def shingles(self, size: int) -> "Hashes":
        """Hash every n-gram of ``size`` hashes. A shorter, non-empty text yields one shingle."""
        positions = np.arange(len(self.values))
        remaining = np.repeat(self.bounds[1:], self.lengths) - positions
        combined = self.values.copy()
        for offset in range(1, size):
            combined *= _HASH_BASE
            combined[:-offset] += self.values[offset:] * (remaining[:-offset] > offset)
        is_complete = remaining >= np.repeat(
            np.minimum(self.lengths, size), self.lengths
        )
        return Hashes(
            splitmix64(combined[is_complete]),
            np.searchsorted(positions[is_complete], self.bounds),
        )


def hash_whitespace_words(texts: Sequence[str]) -> Hashes:
    """Lowercase the texts and hash each whitespace-delimited token."""
    characters = Characters([text.lower() for text in texts])
    return characters.runs(~characters.where(np.strings.isspace))


def hash_alphanumeric_words(texts: Sequence[str]) -> Hashes:
    """Lowercase the texts and hash each alphanumeric token, treating punctuation as a delimiter."""
    characters = Characters([text.lower() for text in texts])
    return characters.runs(characters.where(np.strings.isalnum))


def hash_script_aware_words(texts: Sequence[str]) -> Hashes:
    """Like ``hash_alphanumeric_words``, but split unspaced scripts (e.g. Chinese) by character."""

    def is_unspaced_script(alphabet: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(_UNSPACED_SCRIPT_RANGES, alphabet.view(np.uint32), "right")
            % 2
            == 1
        )

    characters = Characters([text.lower() for text in texts])
    return characters.runs(
        characters.where(np.strings.isalnum), characters.where(is_unspaced_script)
    )
