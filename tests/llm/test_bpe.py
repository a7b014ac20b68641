import hashlib
import json
import os
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallycast.llm.bpe import BytePairTokenizer
from tallycast.llm.bpe_merges import Merges
from tallycast.llm.jobs import TOKENIZER_FILE, token_round_trip
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    row_counts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aA'sStdé9½²!.<|> \t\n\r\0\x1c\x85\xa0́ 　İΣſßǅ日😀",
    *[
        "  ",
        "'ll",
        "'RE",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "aaaa",
    ],
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def edge_case_texts() -> list[str]:
    rng = random.Random(0)
    code_points = [
        *range(0x600),
        *rng.sample(range(0x600, 0xD800), 2_000),
        *range(0x10000, 0x1F000, 31),
    ]
    return [
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3_000)),
        " ".join(f"a{chr(code)}b {chr(code)}1 !{chr(code)}" for code in code_points),
        "supercalifragilistic" * 5_000,
    ]


def reference_bpe_merge(
    word: list[int], pairs: list[tuple[int, int]], n_symbols: int
) -> list[int]:
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], n_symbols + rank, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_reference_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    pairs = []
    while len(pairs) < 25:
        pair = tuple(rng.randrange(min(2 + len(pairs), 9)) for _ in range(2))
        pairs += [pair] * (pair not in pairs)
    encode = Merges(2, pairs).encoder()
    for _ in range(200):
        word = rng.choices(range(2), k=rng.randint(1, 30))
        assert encode("".join(map(chr, word))) == reference_bpe_merge(word, pairs, 2)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    tokenizer = BytePairTokenizer(spark, tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))
    rows = edge_case_rows() + list(enumerate(edge_case_texts()))
    encoded_df = tokenizer.with_token_ids(
        with_conflicting_columns(documents(spark, rows))
    )
    results = encoded_df.select(
        "text", "token_ids", tokenizer.decode("token_ids")
    ).collect()
    assert len(results) == len(rows)
    for text, ids, decoded in results:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids, repr(
            text[:80]
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_round_trip_report_hashes_token_ids_and_decoded_text(
    spark, tiny_dir, no_docs, tmp_path
):
    reference = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    expected = Counter()
    for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            row.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert row_counts(token_round_trip(spark, tiny_dir)) == expected
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert token_round_trip(spark, str(tmp_path)).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path(TOKENIZER_FILE)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        BytePairTokenizer(spark, str(tmp_path / "other.json"))
