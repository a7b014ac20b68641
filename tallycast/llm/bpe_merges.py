"""Linear-time byte-pair encoding of a single word, without replaying merges.

Any prefix of a valid encoding is itself valid, so each prefix of a word has a unique last token. Of the
tokens that end at that position, it is the only one *compatible* with the preceding token, meaning that
their concatenation encodes to the same two tokens (van Antwerpen and Neubeck 2024).
"""

from collections.abc import Callable
from functools import lru_cache, partial

import ahocorasick

PAIR_CACHE_SIZE = 1 << 17


class Merges:
    """A BPE merge table. Tokens are numbered by rank: base symbols first, then one token per merge."""

    def __init__(
        self,
        n_symbols: int,
        pairs: list[tuple[int, int]],
        automaton: ahocorasick.Automaton | None = None,
    ):
        """Build the merge table, and the `automaton` if none is given.

        Symbol `i` is represented as `chr(i)`. Each pair may only reference earlier tokens.
        """
        self.n_symbols = n_symbols
        self.n_tokens = n_symbols + len(pairs)
        self._lefts = [*range(n_symbols), *(left for left, _ in pairs)]
        self._rights = [*range(n_symbols), *(right for _, right in pairs)]
        self._merged = {
            left * self.n_tokens + right: token
            for token, (left, right) in enumerate(pairs, n_symbols)
        }
        self._lengths = [1] * n_symbols
        for left, right in pairs:
            self._lengths.append(self._lengths[left] + self._lengths[right])
        self.automaton = automaton or self._build_automaton(pairs)

    def _build_automaton(self, pairs: list[tuple[int, int]]) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton of the tokens that encode to themselves; all others are unreachable."""
        token_strings = {symbol: chr(symbol) for symbol in range(self.n_symbols)}
        for token, (left, right) in enumerate(pairs, self.n_symbols):
            if (
                left in token_strings
                and right in token_strings
                and self.compatible(left, right, token)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_string in token_strings.items():
            automaton.add_word(token_string, token)
        automaton.make_automaton()
        return automaton

    def compatible(self, left: int, right: int, deadline: int) -> bool:
        """Return True if no merge with a rank below `deadline` would cross the boundary between two tokens.

        Merges are undone at the boundary, highest rank first. The adjacent sub-tokens can merge only if
        that merge precedes the one that consumes either of them; ties go to the leftmost merge.
        """
        merge_ranks = self._merged
        n_tokens = self.n_tokens
        n_symbols = self.n_symbols
        while merge_ranks.get(left * n_tokens + right, deadline) >= deadline:
            if left > right:
                if left < n_symbols:
                    return True
                deadline, left = left, self._rights[left]
            elif right < n_symbols:
                return True
            else:
                deadline, right = right + 1, self._lefts[right]
        return False

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a word to tokens, with its own LRU cache of compatibility checks."""
        return partial(
            self._encode,
            lru_cache(PAIR_CACHE_SIZE)(
                partial(self.compatible, deadline=self.n_tokens)
            ),
        )

    def _encode(
        self, is_compatible: Callable[[int, int], bool], word: str
    ) -> list[int]:
        """Find the last token of every prefix, then backtrack from the end of the word."""
        lengths = self._lengths
        last_tokens = []
        prefix_end = -1
        for end, token in self.automaton.iter(word):
            if end > prefix_end and (
                end < lengths[token]
                or is_compatible(last_tokens[end - lengths[token]], token)
            ):
                last_tokens.append(token)
                prefix_end = end
        tokens = []
        while prefix_end >= 0:
            tokens.append(last_tokens[prefix_end])
            prefix_end -= lengths[last_tokens[prefix_end]]
        return tokens[::-1]
