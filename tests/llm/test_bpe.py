"""Test the BPE codec against the tokenizers library, and the encoder against naive pair merging."""

import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftsignal.llm import bpe, queries
from shiftsignal.llm.backtracking import BacktrackingEncoder
from tests.builders import make_df, values
from tests.llm.corpus import generate_prose, make_text_df, add_conflicting_columns

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's 12,345.6 -- WE'LL see'S  \n\n  x ",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|></w>",
    "\u039f\u0394\u039f\u03a3 \u0130stanbul \u1e9e e\u0301 \ufb01 \u00b2\u00bd",
    "a\x1cb\x85c\xa0 d\u200be\u180ef\ufeffg\x00h\u2028",
    "\u65e5\u672c\u8a9e \U0001f469\u200d\U0001f680 \u1112\u1161\u11ab \u1c89\ua7cb \U00010d50",
    "a" * 3001 + " " + "ab" * 2000 + " " + "!" * 999,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Codec(path), Tokenizer.from_file(str(path))


def round_trip_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_library(pair, texts):
    codec, tokenizer = pair
    ids = codec.text_encoder()(texts)
    for text, *actual in zip(
        texts, ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True
    ):
        assert tuple(actual) == round_trip_with_library(tokenizer, text), ascii(text)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab'st 1\n.\u0301\u03a3"), max_size=3))
def test_codec_matches_library_on_arbitrary_text(pair, texts):
    assert_matches_library(pair, texts)


def test_codec_matches_library_across_code_points(pair):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    assert_matches_library(
        pair, [f"a{chr(code)}. {chr(code)}\u0301" for code in code_points]
    )


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_naive_pair_merging(seed):
    rng = random.Random(seed)
    vocab, merges = ["a", "b", "c"], {}
    while len(merges) < 25:
        left, right = rng.choices(vocab, k=2)
        if left + right not in vocab and len(left + right) < 8:
            merges[left, right] = len(merges)
            vocab.append(left + right)
    token_to_id = vocab.index
    encoder = BacktrackingEncoder(
        {letter: token_to_id(letter) for letter in "abc"},
        [
            (token_to_id(left), token_to_id(right), token_to_id(left + right))
            for left, right in merges
        ],
    )
    for _ in range(100):
        word = "".join(rng.choices(vocab, k=rng.randint(1, 8)))
        parts = list(word)
        while candidates := [
            (merges[bigram], i)
            for i, bigram in enumerate(pairwise(parts))
            if bigram in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert [vocab[token] for token in encoder.encode(word)] == parts


def test_encodes_and_decodes_dataframes(spark, pair):
    codec, tokenizer = pair
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, generate_prose(1, 200_000)]),
        (2, EDGE_CASE_TEXTS[2]),
        (None, "no id"),
    ]
    docs_df = add_conflicting_columns(
        make_text_df(spark, rows), "ids", "decoded", "both"
    )
    actual = bpe.decode(bpe.encode(docs_df, codec), codec).collect()
    assert [(row.doc_id, row.ids, row.decoded) for row in actual] == [
        (doc_id, *round_trip_with_library(tokenizer, text)) for doc_id, text in rows
    ]
    if tokenizer.decoder:
        assert [row.decoded for row in actual] == [text or "" for _, text in rows]
    assert bpe.round_trip(make_text_df(spark, []), codec).collect() == []


def test_decode_skips_unknown_ids(spark, pair):
    codec, tokenizer = pair
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([-1, 70, None, 10**6, 160],)]
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, codec).collect()]
    assert decoded == ["", "", tokenizer.decode([70, 160])]


def test_round_trip_query_digests_match_library(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids, decoded = round_trip_with_library(tokenizer, text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.bpe_round_trip(spark, data_dir)) == expected
