"""Feature extraction for the two document views used to train the quality classifiers.

The *content* view covers the text itself: characters, words and repetition. The *metadata* view
ignores the wording and covers only the page's origin, length and layout. Every feature is quantized
to uint8, so sums over any number of documents are exact and independent of order.
"""

import numpy as np

from shiftsignal.llm.texts import Characters, Hashes

_CHARACTER_BUCKETS = 96
_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 48

# Knots for piecewise linear encoding, which lets a linear model change slope at each knot.
_SHARE_KNOTS = np.array([0, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.5, 1])
_SIZE_KNOTS = 4.0 ** np.arange(1, 10)
_WORD_LENGTH_KNOTS = np.array([2, 4, 5, 6, 7, 8, 9, 12, 20])

_CONTENT_WIDTH = _CHARACTER_BUCKETS + _WORD_BUCKETS + 6 * (len(_SHARE_KNOTS) - 1)
_METADATA_WIDTH = (
    _CATEGORY_BUCKETS + 3 * (len(_SIZE_KNOTS) - 1) + len(_WORD_LENGTH_KNOTS) - 1
)
FEATURE_WIDTH = _CONTENT_WIDTH + _METADATA_WIDTH

# Column slices of the feature matrix for the content view and the metadata view.
VIEW_SLICES = (slice(0, _CONTENT_WIDTH), slice(_CONTENT_WIDTH, FEATURE_WIDTH))


def extract_features(
    texts: list[str], category_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and a mask of the texts that contain at least one word.

    Both ``category_hashes`` and the feature matrix have one row per text.
    """
    characters = Characters(texts)
    is_space = characters.where(np.strings.isspace)
    words = characters.runs(~is_space)
    features = [
        *_content_features(characters, is_space, words),
        *_metadata_features(characters, words, category_hashes),
    ]
    return np.rint(255 * np.hstack(features)).astype(np.uint8), words.lengths > 0


def _content_features(
    characters: Characters, is_space: np.ndarray, words: Hashes
) -> list[np.ndarray]:
    num_texts = len(words.lengths)
    word_counts = np.maximum(words.lengths, 1)
    text_indices = words.owners
    non_space_counts = np.maximum(_count_per_text(characters, ~is_space), 1)
    is_symbol = ~(is_space | characters.where(np.strings.isalnum))
    # Punctuation follows a letter or digit; a symbol after a space or another symbol is decorative.
    is_decorative = is_symbol & np.roll(is_symbol | is_space, 1)

    is_repeated_word = (words.values[1:] == words.values[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigrams = words.shingles(3)
    trigram_keys = np.sort(
        trigrams.owners << 40 | (trigrams.values >> 24).view(np.int64)
    )
    duplicate_text_indices = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40
    )
    ratios = (
        _count_per_text(characters, characters.where(np.strings.isupper))
        / non_space_counts,
        _count_per_text(characters, characters.where(np.strings.isdigit))
        / non_space_counts,
        _count_per_text(characters, is_symbol) / non_space_counts,
        _count_per_text(characters, is_decorative) / word_counts,
        np.bincount(text_indices[1:][is_repeated_word], minlength=num_texts)
        / word_counts,
        np.bincount(duplicate_text_indices, minlength=num_texts) / word_counts,
    )
    return [
        _hashed_bag_features(
            Hashes(characters.codes, characters.bounds), _CHARACTER_BUCKETS
        ),
        _hashed_bag_features(words, _WORD_BUCKETS),
        *(_piecewise_linear_features(ratio, _SHARE_KNOTS) for ratio in ratios),
    ]


def _metadata_features(
    characters: Characters, words: Hashes, category_hashes: np.ndarray
) -> list[np.ndarray]:
    char_counts = np.diff(characters.bounds)
    line_counts = _count_per_text(characters, characters.codes == ord("\n"))
    sentence_counts = 1 + _count_per_text(characters, characters.codes == ord("."))
    multi_hot = np.zeros((len(char_counts), _CATEGORY_BUCKETS))
    np.put_along_axis(multi_hot, category_hashes % _CATEGORY_BUCKETS, 1, axis=1)
    return [
        multi_hot,
        *(
            _piecewise_linear_features(size, _SIZE_KNOTS)
            for size in (
                char_counts,
                char_counts / line_counts,
                char_counts / sentence_counts,
            )
        ),
        _piecewise_linear_features(
            char_counts / np.maximum(words.lengths, 1), _WORD_LENGTH_KNOTS
        ),
    ]


def _count_per_text(characters: Characters, mask: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mask, characters.bounds[:-1], dtype=np.int32)


def _hashed_bag_features(hashes: Hashes, num_buckets: int) -> np.ndarray:
    """Return the square root of each hash bucket's relative frequency, giving unit L2 norm."""
    flat_indices = hashes.owners * num_buckets + (hashes.values % num_buckets).astype(
        np.int64
    )
    counts = np.bincount(
        flat_indices, minlength=len(hashes.lengths) * num_buckets
    ).reshape(-1, num_buckets)
    return np.sqrt(counts / np.maximum(hashes.lengths, 1)[:, None])


def _piecewise_linear_features(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.clip((values[:, None] - knots[:-1]) / np.diff(knots), 0, 1)
