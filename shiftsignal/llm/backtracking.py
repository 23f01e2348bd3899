"""Linear-time byte-pair encoding of a single word, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*,
meaning that the pair's concatenated text encodes to the same two tokens (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore takes the longest token at each
position, tries shorter ones until one is compatible with the previous token, and backtracks from
dead ends, visiting each only once.
"""

import math
from collections.abc import Iterable, Mapping

import ahocorasick

from shiftsignal.llm.memo import BoundedCache

_NO_TOKEN = -1

# Maximum number of cached pair compatibility results. A full table would have billions of entries.
_PAIR_CACHE_SIZE = 250_000


class BacktrackingEncoder:
    """BPE encoder for strings over an alphabet of single characters.

    ``alphabet`` maps each character to its token id. ``merges`` lists (left, right, merged) token
    ids in rank order.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ):
        token_to_text = {token: char for char, token in alphabet.items()}
        # The merge rank of each pair, and the (rank, left, right) merge that produced each token.
        self._pair_ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(token_to_text, (_NO_TOKEN, _NO_TOKEN, _NO_TOKEN))
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable merges, whose tokens can never be adjacent.
            if (
                left in token_to_text
                and right in token_to_text
                and self._stay_apart((left, right))
            ):
                token_to_text[merged] = token_to_text[left] + token_to_text[right]
                self._pair_ranks[left, right] = rank
                self._origins[merged] = (rank, left, right)

        vocab = {text: token for token, text in token_to_text.items()}
        self._lengths = [
            len(token_to_text.get(token, "")) for token in range(max(token_to_text) + 1)
        ]
        self._shorter = [_NO_TOKEN] * len(self._lengths)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in vocab.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (vocab[p] for p in prefixes if p in vocab), _NO_TOKEN
            )
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()
        self._compatible = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two tokens are compatible.

        Undo their merges, latest first, and check that no merge across the token boundary would
        have been applied earlier.
        """
        (left, right), rank_limit = pair, math.inf
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank != _NO_TOKEN:
                # Merges of equal rank apply left to right, so the boundary merge would win a tie.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word. All of its characters must be in the alphabet."""
        lengths = self._lengths
        shorter = self._shorter
        compatible = self._compatible
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for end_index, token in self._automaton.iter(word):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        dead_ends = set()
        pos, token = 0, longest_match[0]
        while pos < len(word):
            if token == _NO_TOKEN:
                dead_ends.add(pos)
                prev_token = tokens.pop()
                pos = pos - lengths[prev_token]
                token = shorter[prev_token]
            elif (tokens and not compatible[tokens[-1], token]) or pos + lengths[
                token
            ] in dead_ends:
                token = shorter[token]
            else:
                tokens.append(token)
                pos += lengths[token]
                token = longest_match[pos]
        return tokens
