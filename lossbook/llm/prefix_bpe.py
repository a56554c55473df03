"""Byte-pair encoding by dynamic programming over word prefixes, without applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's text on its own yields the same two tokens. The last token of each prefix is
therefore the only token that ends there and is compatible with the last token of the prefix that
precedes it.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

_START = -1
_NO_MERGE_RANK = 2**62
# Automaton transitions and compatibility checks are computed lazily and cached. The caches are
# cleared once they exceed this many entries.
_MAX_REMEMBERED = 1_000_000


class _State(NamedTuple):
    """Automaton state: the longest suffix of the input so far that is a prefix of some token."""

    spelling: str
    transitions: dict[str, "_State"]
    # (token, length, left-token compatibility cache) for each token ending here, longest first.
    matches: list[tuple[int, int, dict[int, bool]]]


class PrefixEncoder:
    """BPE encoder for symbol strings, where ``chr(n)`` represents token n for n < ``alphabet``.

    The merge with rank r combines two earlier tokens into token ``alphabet + r``, so token ids
    also give the merge order.
    """

    def __init__(self, alphabet: int, merges: Iterable[tuple[int, int]]) -> None:
        self._alphabet = alphabet
        self._parts = [(symbol, symbol) for symbol in range(alphabet)]
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {symbol: chr(symbol) for symbol in range(alphabet)}
        for token, (left, right) in enumerate(merges, start=alphabet):
            self._parts.append((left, right))
            # Skip unreachable merges, which an earlier merge always preempts.
            if left in vocab and right in vocab and self.compatible(left, right):
                vocab[token] = vocab[left] + vocab[right]
                self._merged[self._parts[token]] = token
        self._tokens = {text: token for token, text in vocab.items()}
        self._beginnings = {
            text[:n] for text in self._tokens for n in range(len(text) + 1)
        }
        self._forget()

    def encode_all(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word, in time linear in the word's length.

        The DP table is reused for the prefix shared with the previous word, so sorted input is
        encoded fastest.
        """
        states = [self._state("")]
        last_tokens = [_START]
        backpointers = [0]
        prev_word = ""
        for word in words:
            common_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                common_len += 1
            del (
                states[common_len + 1 :],
                last_tokens[common_len + 1 :],
                backpointers[common_len + 1 :],
            )
            state, prev_word = states[-1], word
            for end, symbol in enumerate(word[common_len:], start=common_len + 1):
                state = state.transitions.get(symbol) or self._transition(state, symbol)
                for token, length, cache in state.matches:
                    is_compatible = cache.get(last_tokens[end - length])
                    if is_compatible or (
                        is_compatible is None
                        and self._test(last_tokens[end - length], token, cache)
                    ):
                        break
                states.append(state)
                last_tokens.append(token)
                backpointers.append(end - length)
            tokens, position = [], len(word)
            while position:
                tokens.append(last_tokens[position])
                position = backpointers[position]
            yield tokens[::-1]
            if self._remembered > _MAX_REMEMBERED:
                self._forget()
                states, prev_word = [self._state("")], ""

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge would cross the boundary between the two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have
        a merge that precedes the one just undone. Merges of equal rank apply left to right.
        """
        rank_limit = _NO_MERGE_RANK
        while self._merged.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if left < self._alphabet and right < self._alphabet:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _forget(self) -> None:
        self._states: dict[str, _State] = {}
        self._neighbours: dict[int, dict[int, bool]] = {}
        self._remembered = 0

    def _test(self, left: int, right: int, cache: dict[int, bool]) -> bool:
        self._remembered += 1
        cache[left] = left == _START or self.compatible(left, right)
        return cache[left]

    def _transition(self, state: _State, symbol: str) -> _State:
        suffix = state.spelling + symbol
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        self._remembered += 1
        state.transitions[symbol] = self._state(suffix)
        return state.transitions[symbol]

    def _state(self, suffix: str) -> _State:
        if suffix not in self._states:
            matches = [
                (token, len(suffix) - n, self._neighbours.setdefault(token, {}))
                for n in range(len(suffix))
                if (token := self._tokens.get(suffix[n:])) is not None
            ]
            self._states[suffix] = _State(suffix, {}, matches)
        return self._states[suffix]
