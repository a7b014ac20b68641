"""Small test corpora. All texts, addresses and labels are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü wa".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    anchor budget chunk component_id content copies count draw features first group held_out id_hash ids kept label
    labels node original others p_toxic payload position prediction probability rest row score size spans start
    summary target term terms text_hash token_ids weight word
    """.split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(n_words: int, seed: int) -> str:
    """Generate text from synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(1, rng.random())
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (ID, text) pairs, cycling through a few sources, including null."""
    sources = ["web", "books", None, "Zürich"]
    records = [
        (doc_id, text, "xx", sources[index % 4], text and len(text) or 0)
        for index, (doc_id, text) in enumerate(rows)
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, repetitive, non-Latin and very long texts, with null and duplicate IDs."""
    duplicate_row = (10, generate_text(120, seed=1))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (5, "one"),
        (6, "Ünïcödé ΟΔΟΣ İstanbul 日本語のテキスト 😀😀 no break é nul\0byte"),
        (7, "ab" * 700),
        (8, "again and " * 200),
        (9, "same line\nsame line\n \n \nsame line \n\n#*$ <b> & | %"),
        duplicate_row,
        duplicate_row,
        (10, generate_text(90, seed=2)),
        (None, generate_text(80, seed=3)),
        (None, None),
        (-(2**63), generate_text(70, seed=4)),
        (2**63 - 1, generate_text(100_000, seed=5)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
