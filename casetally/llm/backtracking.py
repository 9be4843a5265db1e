"""Byte-pair encoding of one word in linear time, without replaying the merges.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
text. The encoder therefore takes the longest matching token that is compatible with the previous
one, and backtracks at a dead end. Each prefix has only one valid encoding, so a dead end never
needs to be revisited. See van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

_NONE = -1
_COMPATIBILITY_TABLE_ENTRIES = 1 << 17


class BacktrackingEncoder:
    """BPE encoder for strings over an alphabet of single characters.

    ``alphabet`` maps each character to its token. ``merges`` lists ``(left, right, merged)`` token
    triples in priority order, each using only tokens from the alphabet or from earlier merges.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self._merge_rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._rank = dict.fromkeys(alphabet.values(), _NONE)
        self._halves: dict[int, tuple[int, int]] = {}
        token_to_text = {token: symbol for symbol, token in alphabet.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip merges that an earlier merge always preempts, as their tokens are unreachable.
            if (
                left in token_to_text
                and right in token_to_text
                and self._stay_apart(left, right, rank)
            ):
                token_to_text[merged] = token_to_text[left] + token_to_text[right]
                self._rank[merged], self._halves[merged] = rank, (left, right)

        self._length = {token: len(text) for token, text in token_to_text.items()}
        self._shorter = _find_longest_proper_prefixes(token_to_text)
        # Matching reversed tokens against a reversed word groups the matches by start position.
        self._automaton = ahocorasick.Automaton()
        for token, text in token_to_text.items():
            self._automaton.add_word(text[::-1], token)
        self._automaton.make_automaton()
        # There are billions of possible pairs, so cache only those that occur.
        self._compatible = lru_cache(_COMPATIBILITY_TABLE_ENTRIES)(
            lambda left, right: self._stay_apart(left, right, len(merges))
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes their merges in reverse order, checking at each step whether the two tokens at the
        boundary would have merged first. Ties in rank go to the leftmost merge.
        """
        while self._merge_rank.get((left, right), rank_limit) >= rank_limit:
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank != _NONE:
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        token_length = self._length
        longest_prefix = self._shorter
        is_compatible = self._compatible
        # Positions index the reversed word, so -1 is past its end. Longer matches come first.
        longest_match = dict(reversed(list(self._automaton.iter(word[::-1]))))
        tokens: list[int] = []
        dead_ends: set[int] = set()
        pos = len(word) - 1
        token = longest_match.get(pos)
        while pos >= 0:
            if token == _NONE:
                dead_ends.add(pos)
                token = tokens.pop()
                pos += token_length[token]
            elif pos - token_length[token] not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos -= token_length[token]
                token = longest_match.get(pos)
                continue
            token = longest_prefix[token]
        return tokens


def _find_longest_proper_prefixes(token_to_text: Mapping[int, str]) -> dict[int, int]:
    """Map each token to its longest proper prefix token, the next candidate when backtracking."""
    text_to_token = {text: token for token, text in token_to_text.items()}

    def find_longest_prefix(text: str) -> int:
        prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
        return next(
            (text_to_token[prefix] for prefix in prefixes if prefix in text_to_token),
            _NONE,
        )

    return {token: find_longest_prefix(text) for token, text in token_to_text.items()}
