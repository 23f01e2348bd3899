"""Encode text to token ids with a byte-level BPE vocabulary, and decode the ids back to text.

The vocabulary is loaded from a ``tokenizers`` JSON file, and the results match that library's.
Words are encoded by ``BacktrackingEncoder``, and ids are decoded through an offset table. No
shuffle is required.
"""

import json
import re
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftsignal.llm.arrays import lengths_to_offsets, to_struct_array
from shiftsignal.llm.backtracking import BacktrackingEncoder
from shiftsignal.llm.memo import BoundedCache
from shiftsignal.llm.pretokenizer import Pretokenizer, byte_alphabet
from shiftsignal.llm.texts import text_udf

# Maximum number of encoded words cached per task, at about 150 bytes each.
_WORD_CACHE_SIZE = 500_000

# The encoder represents each byte as a character. This offset is added to the last byte of a word
# if the vocabulary has an end-of-word suffix.
_WORD_END = 256


class Codec:
    """A BPE codec that can be serialized to executors. Its size scales with the tokenizer file."""

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        spec = json.loads(tokenizer.to_str())
        _validate_bpe_spec(spec)
        self._words = Pretokenizer(tokenizer, spec)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        char_to_byte = byte_alphabet()
        self._word_end = _WORD_END if suffix else 0
        alphabet = {chr(byte): vocab[c] for c, byte in char_to_byte.items()}
        if suffix:
            alphabet |= {
                chr(_WORD_END + b): vocab[c + suffix] for c, b in char_to_byte.items()
            }
        self._encoder = BacktrackingEncoder(
            alphabet,
            (
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in spec["model"]["merges"]
            ),
        )

        # The offset table ends with an extra empty entry, which all unknown ids map to.
        token_to_id = vocab | self._added
        self._separator = b"" if spec["decoder"] else b" "
        entries = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_byte_level = spec["decoder"] and char_to_byte.keys() >= set(token)
            token_bytes = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
            entries[token_id] = token_bytes + self._separator
        self._spellings = b"".join(entries)
        self._offsets = lengths_to_offsets([len(entry) for entry in entries])

    def text_encoder(self) -> Callable[[list[str]], pa.Array]:
        """Return a function that encodes texts to lists of token ids, with its own word cache."""
        encode_word = BoundedCache(self._packed_word, _WORD_CACHE_SIZE).__getitem__

        def encode_text(text: str) -> bytes:
            parts = self._added_pattern.split(text)
            parts[1::2] = [array("i", [self._added[token]]) for token in parts[1::2]]
            parts[::2] = [
                b"".join(map(encode_word, self._words(part))) for part in parts[::2]
            ]
            return b"".join(parts)

        def encode_texts(texts: list[str]) -> pa.Array:
            ids = [np.frombuffer(encode_text(text), np.int32) for text in texts]
            return pa.array(ids, pa.list_(pa.int32()))

        return encode_texts

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        unknown_id = len(self._offsets) - 2
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._spellings)]
        tokens = pa.Array.from_buffers(pa.large_binary(), unknown_id + 1, buffers).take(
            ids
        )
        _, token_offsets, token_bytes = tokens.buffers()
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        text_offsets = np.frombuffer(token_offsets, np.int64, len(tokens) + 1)[
            list_offsets
        ]
        texts = (
            token_bytes[start:stop].to_pybytes()
            for start, stop in pairwise(text_offsets)
        )
        decoded = [
            text.removesuffix(self._separator).decode(errors="replace")
            for text in texts
        ]
        return pa.array(decoded, pa.string())

    def _packed_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        chars = word_bytes[:-1].decode("latin-1") + chr(word_bytes[-1] + self._word_end)
        return array("i", self._encoder.encode(chars)).tobytes()


def encode(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    Rows are encoded independently, and null text is treated as empty. No special tokens are added,
    but any that appear in the text are encoded to their ids. Empty input returns no rows.
    """
    return docs_df.withColumn("ids", text_udf(codec.text_encoder, "array<int>")("text"))


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return encoded_df.withColumn("decoded", F.arrow_udf(decode_ids, "string")("ids"))


def round_trip(
    docs_df: DataFrame, codec: Codec, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in a single UDF, returning ``keep_cols``, ``ids`` and ``decoded``."""

    def make_batch_fn() -> Callable[[list[str]], pa.Array]:
        encode_texts = codec.text_encoder()

        def encode_and_decode(texts: list[str]) -> pa.Array:
            ids = encode_texts(texts)
            return to_struct_array(ids=ids, decoded=codec.decode(ids))

        return encode_and_decode

    round_trip_udf = text_udf(make_batch_fn, "ids array<int>, decoded string")
    return docs_df.select(*keep_cols, round_trip_udf("text").alias("both")).select(
        *keep_cols, "both.*"
    )


def _validate_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = spec["decoder"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip")
    feature_checks = {
        "a model other than BPE": model["type"] != "BPE",
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
        "normalised added tokens": spec["normalizer"]
        and any(t["normalized"] for t in added_tokens),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token[option] for token in added_tokens)
            for option in token_options
        },
    }
    if unsupported := [
        feature for feature, is_used in feature_checks.items() if is_used
    ]:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}."
        )
