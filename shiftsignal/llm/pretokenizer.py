"""Text normalisation and pre-tokenization, configured by a ``tokenizers`` JSON file."""

import re
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import groupby

import regex
from tokenizers import Tokenizer

# Default word-splitting regex of the ``ByteLevel`` pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Space and non-printable bytes use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    remapped = {chr(256 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


class Pretokenizer:
    """Callable that normalises a text and splits it into words.

    The Python implementation is several times faster than the tokenizer's native pipeline, but uses
    a different Unicode version. Texts with characters that may differ between the versions fall
    back to the native pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, spec: dict):
        self._own_normalizer = tokenizer.normalizer
        self._own_splitter = tokenizer.pre_tokenizer
        self._normalizers = [
            _build_normalizer(s) for s in _get_steps(spec["normalizer"], "normalizers")
        ]
        self._words = regex.compile(
            _word_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        self._unsettled = _unstable_unicode_pattern()
        self._byte_of = byte_alphabet()

    def __call__(self, text: str) -> list[str]:
        if self._unsettled.search(text):
            return self._by_own_steps(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._words.findall(text, concurrent=False)

    def _by_own_steps(self, text: str) -> list[str]:
        if self._own_normalizer is not None:
            text = self._own_normalizer.normalize_str(text)
        words = self._own_splitter.pre_tokenize_str(text)
        return [bytes(map(self._byte_of.get, word)).decode() for word, _ in words]


def _get_steps(spec: dict | None, sequence_key: str) -> list[dict]:
    return spec.get(sequence_key, [spec]) if spec else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizer lowercases per character, so bypass Python's word-final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Skip single spaces, which would be most of the matches and need no replacement.
            return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    raise ValueError(f"This normalizer is not supported: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"This pre-tokenizer is not supported: {steps}")


def _unstable_unicode_pattern() -> re.Pattern:
    """Compile a regex matching characters that may differ between Unicode versions.

    Characters whose category is unchanged since Unicode 3.2 are treated as stable, as are newer
    punctuation and symbols with no decomposition.
    """

    def is_stable(character: str) -> bool:
        category = unicodedata.category(character)
        if category == unicodedata.ucd_3_2_0.category(character):
            return category not in ("Cn", "Cs")
        return category[0] in "PS" and not unicodedata.decomposition(character)

    runs = (
        list(run)
        for stable, run in groupby(map(chr, range(0x20000)), is_stable)
        if stable
    )
    stable_ranges = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
    return re.compile(f"[^{stable_ranges}]")
