"""Encode and decode columns with a byte-level BPE tokenizer file, matching the ids of the `tokenizers` library.

Each batch is split at spaces into *chunks*, which are deduplicated so that Python processes each distinct
word once. Chunks with non-Latin characters are normalised and pre-tokenized by `tokenizers`, because its
Unicode tables differ from Python's. All merging is done by `Merges`.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from tallycast.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    from_lists,
    to_binary,
    to_lists,
)
from tallycast.llm.bpe_merges import Merges
from tallycast.llm.frames import make_arrow_udf
from tallycast.llm.texts import TextBatch, byte_class

WORD_CACHE_SIZE = 1 << 18
# Below this code point, text is already NFC, all Unicode versions agree, and every capital has a lowercase form.
END_OF_LATIN = 0x180

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# Two preprocessing schemes are supported: lowercased words without whitespace, and words with their leading space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# Bytes that cannot begin a whitespace character. In both schemes, a space before one of them starts a new word.
_WORD_START_BYTES = byte_class(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})


def _compile_for_latin(pattern: str) -> re.Pattern:
    """Compile a pattern, expanding the Unicode classes that `re` lacks for code points below `END_OF_LATIN`."""
    latin_chars = [chr(codepoint) for codepoint in range(END_OF_LATIN)]
    for category in "LN":
        category_chars = "".join(
            char
            for char in latin_chars
            if unicodedata.category(char).startswith(category)
        )
        pattern = pattern.replace(rf"\p{{{category}}}", category_chars)
    return re.compile(pattern.replace(r"\s", r"\t-\r \x85\xa0"))


def _uses_lowercase_normalizer(spec: dict) -> bool:
    """Return whether the tokenizer uses the lowercasing scheme. Raise if its preprocessing is unsupported."""
    steps = (spec["pre_tokenizer"] or {}).get(
        "pretokenizers", [spec["pre_tokenizer"] or {}]
    )
    configs = [
        tuple(map(step.get, ("type", "pattern", "use_regex", "add_prefix_space")))
        for step in steps
    ]
    if spec["normalizer"] is None and configs == [("ByteLevel", None, True, False)]:
        return False
    splits_words = configs == [
        ("Split", {"Regex": WORD_PATTERN}, None, None),
        ("ByteLevel", None, False, False),
    ]
    if (
        splits_words
        and (spec["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
    ):
        return True
    raise ValueError(
        "The tokenizer's way of normalising and splitting text is not supported."
    )


def _read_tables(spec: dict) -> dict:
    """Build the lookup tables that tasks need, as plain containers. Symbols 256 and above are end-of-word bytes."""
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    match_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"Only BPE models without {', '.join(unsupported_options)} are supported."
        )
    if any(token[option] for token in spec["added_tokens"] for option in match_options):
        raise ValueError("Only added tokens that match literally are supported.")
    alphabet = [
        chr(codepoint)
        for codepoint in sorted(CODEPOINT_TO_BYTE, key=CODEPOINT_TO_BYTE.get)
    ]
    suffix = model.get("end_of_word_suffix")
    symbols = alphabet + [char + suffix for char in alphabet] if suffix else alphabet
    n_symbols = len(symbols)
    ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
    pairs = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in ranks or right not in ranks or left + right in ranks:
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token from earlier ones."
            )
        pairs.append((ranks[left], ranks[right]))
        ranks[left + right] = len(ranks)
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return {
        "merges": (n_symbols, pairs, Merges(n_symbols, pairs).automaton),
        "ids": [model["vocab"][token].to_bytes(4, "little") for token in ranks],
        "added": {
            content: token_id.to_bytes(4, "little")
            for content, token_id in added_tokens.items()
        },
        "lowers_words": _uses_lowercase_normalizer(spec),
        "preparation": json.dumps(
            {**spec, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}
        ),
    }


def _read_decode_table(spec: dict) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes for each token id and the separator to join tokens with."""
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    if spec["decoder"] is None:
        id_to_bytes, separator = {
            token_id: token.encode() for token_id, token in id_to_token.items()
        }, b" "
    elif spec["decoder"]["type"] == "ByteLevel":
        id_to_bytes = {
            token_id: token.translate(CODEPOINT_TO_BYTE).encode("latin-1")
            for token_id, token in id_to_token.items()
        }
        separator = b""
    else:
        raise ValueError(f"The decoder {spec['decoder']['type']} is not supported.")
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return (
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
        separator,
    )


def _make_word_encoder(merges: Merges, ids: list[bytes]) -> Callable[[str], bytes]:
    """Return a function that encodes a word to little-endian 32-bit ids, as bytes for cheap joining and caching."""
    encode_symbols = merges.encoder()
    word_end_offset = merges.n_symbols - 256

    @lru_cache(WORD_CACHE_SIZE)
    def encode(word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        return b"".join(
            [
                ids[token]
                for token in encode_symbols(
                    symbols[:-1] + chr(ord(symbols[-1]) + word_end_offset)
                )
            ]
        )

    return encode


class _Encoder:
    """Per-task encoder state. Its caches form no reference cycle with it, so they are freed when the task ends."""

    def __init__(self, tables: dict):
        self._word = _make_word_encoder(Merges(*tables["merges"]), tables["ids"])
        self._added = tables["added"]
        self._lowers = tables["lowers_words"]
        self._find_latin_words = _compile_for_latin(
            WORD_PATTERN if self._lowers else SPACED_PATTERN
        ).findall
        added_token_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_added = re.compile(f"({added_token_pattern})").split
        self._find_unusual = re.compile(
            f"[^\0-{chr(END_OF_LATIN - 1)}]|{added_token_pattern}"
        ).search
        self._preparation = Tokenizer.from_str(tables["preparation"])

    def _words(self, text: str) -> list[str]:
        text = (
            self._preparation.normalizer.normalize_str(text) if self._lowers else text
        )
        pieces = self._preparation.pre_tokenizer.pre_tokenize_str(text)
        return [
            piece.translate(CODEPOINT_TO_BYTE).encode("latin-1").decode()
            for piece, _ in pieces
        ]

    def _encode_chunk(self, chunk: str) -> bytes:
        if not self._find_unusual(chunk):
            return b"".join(
                map(
                    self._word,
                    self._find_latin_words(chunk.lower() if self._lowers else chunk),
                )
            )
        parts = self._split_added(chunk)
        return b"".join(
            [
                self._added.get(part) or b"".join(map(self._word, self._words(part)))
                for part in parts
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        batch = TextBatch(texts)
        starts_chunk = np.zeros(len(batch.data) + 1, bool)
        starts_chunk[:-2] = (
            np.frombuffer(batch.data, np.uint8)[:-1] == ord(" ")
        ) & batch.flags(_WORD_START_BYTES)[1:]
        starts_chunk[batch.bounds] = True
        chunk_offsets = np.flatnonzero(starts_chunk)
        chunks = to_binary(batch.data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        ids, id_offsets = from_binary(
            pa.array(map(self._encode_chunk, unique_chunks), pa.binary()).take(
                chunks.indices
            )
        )
        return to_lists(
            np.frombuffer(ids, "<i4"),
            id_offsets[np.searchsorted(chunk_offsets, batch.bounds)] // 4,
        )


class BytePairTokenizer:
    """A BPE tokenizer that is loaded once and broadcast. Its size depends on the vocabulary, not the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if any(" " in token["content"] for token in spec["added_tokens"]):
            raise ValueError("Added tokens that contain a space are not supported.")
        self._tables = spark.sparkContext.broadcast(_read_tables(spec))
        self._spellings = _read_decode_table(spec)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null text yields an empty array.

        Special tokens are recognised in the text but never inserted.
        """
        tables = self._tables

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Encoder(tables.value).encode, batches)

        return make_arrow_udf(encode_batches, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids as the tokenizer file's decoder would, keeping special tokens and skipping unknown ids."""
        return make_arrow_udf(_make_decoder(*self._spellings), "string")(ids)

    def with_token_ids(self, docs: DataFrame) -> DataFrame:
        """Add a `token_ids` column by encoding `text`. Does not shuffle."""
        return docs.withColumn("token_ids", self.encode("text"))


def _make_decoder(
    id_to_bytes: pa.Array, separator: bytes
) -> Callable[[pa.Array], pa.Array]:
    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(id_to_bytes))
        pieces = to_lists(
            id_to_bytes.take(ids[in_vocab].astype(np.int32)),
            sizes_to_offsets(in_vocab)[offsets],
        )
        texts = pc.binary_join(pieces, separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode
