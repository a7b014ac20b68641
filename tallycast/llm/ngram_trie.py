"""A single shard of an Elias-Fano encoded n-gram trie (Pibiri and Venturini 2017).

Nodes in each level are sorted by parent, then by word. A level stores three sequences: monotonic
*pointers* to each parent's first child; *word ids*, offset by the last value before their sibling
group so that they are also monotonic; and a small integer *value* per node.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallycast.llm.arrays import sizes_to_offsets, run_offsets
from tallycast.llm.elias_fano import EliasFano, PackedInts, join_parts, split_parts


@dataclass(frozen=True)
class LevelNodes:
    """The sorted nodes of one trie level. `of_paths` maps each input path to its node index."""

    parents: np.ndarray
    words: np.ndarray
    of_paths: np.ndarray


def _build_level_nodes(parents: np.ndarray, words: np.ndarray) -> LevelNodes:
    radix = int(words.max(initial=0)) + 1
    node_indices, keys = pd.factorize(parents * radix + words, sort=True)
    return LevelNodes(*np.divmod(keys, radix), node_indices)


def build_trie_levels(paths: Sequence[np.ndarray]) -> Iterator[LevelNodes]:
    """Yield the trie levels for `paths`, given as one array of word ids per level."""
    parents = np.zeros(len(paths[0]), np.int64)
    for words in paths:
        nodes = _build_level_nodes(parents, words)
        yield nodes
        parents = nodes.of_paths


class _TrieLevel:
    def __init__(self, words: np.ndarray):
        pointers, shifted_words, min_value, values = split_parts(words)
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(shifted_words)
        self._lowest_value = min_value.view(np.int64)[0]
        self._values = PackedInts(values)

    @staticmethod
    def encode(nodes: LevelNodes, n_parents: int, values: np.ndarray) -> np.ndarray:
        pointers = sizes_to_offsets(np.bincount(nodes.parents, minlength=n_parents))
        gaps = np.diff(nodes.words, prepend=0)
        first_children = run_offsets(nodes.parents)[:-1]
        gaps[first_children] = nodes.words[first_children] + 1
        min_value = values.min(initial=0, keepdims=True)
        parts = [EliasFano.encode(pointers), EliasFano.encode(sizes_to_offsets(gaps))]
        return join_parts([*parts, min_value, PackedInts.encode(values - min_value)])

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Find each (parent, word) child index by successor search from the parent's base, or -1 if absent."""
        queries = _build_level_nodes(parents, words)
        parent_offsets = run_offsets(queries.parents)
        unique_parents = queries.parents[parent_offsets[:-1]]
        n_queries = np.diff(parent_offsets)
        bases = np.repeat(self._words[self._pointers[unique_parents]], n_queries)
        ends = np.repeat(self._pointers[unique_parents + 1], n_queries)
        positions, is_equal = self._words.successor(bases + queries.words + 1)
        return np.where(is_equal & (positions <= ends), positions - 1, -1)[
            queries.of_paths
        ]

    def values(self, nodes: np.ndarray) -> np.ndarray:
        return self._values[nodes] + self._lowest_value


class NgramTrie:
    """Zero-copy reader for an encoded trie, typically backed by a memory-mapped file."""

    def __init__(self, buffer):
        self._levels = [
            _TrieLevel(part) for part in split_parts(np.frombuffer(buffer, "<u8"))
        ]

    @staticmethod
    def encode(levels: Sequence[LevelNodes], values: Sequence[np.ndarray]) -> bytes:
        n_parents = [1, *(len(nodes.words) for nodes in levels)]
        return join_parts(
            [_TrieLevel.encode(*level) for level in zip(levels, n_parents, values)]
        ).tobytes()

    def longest_matches(
        self, paths: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and node value of the longest prefix match for each path."""
        n_paths = len(paths[0])
        depths = np.zeros(n_paths, np.int8)
        values = np.zeros(n_paths, np.int64)
        active_indices = np.arange(n_paths)
        nodes = np.zeros(n_paths, np.int64)
        for depth, (level, words) in enumerate(zip(self._levels, paths), start=1):
            nodes = level.children(nodes, words[active_indices])
            found = np.flatnonzero(nodes >= 0)
            active_indices = active_indices[found]
            nodes = nodes[found]
            depths[active_indices], values[active_indices] = depth, level.values(nodes)
        return depths, values
