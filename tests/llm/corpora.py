"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.operators.bounded import create_local_dataframe
from tests.compare import assert_scalable_plan, get_physical_plan
from tests.samples import write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
MAX_INT64 = 2**63 - 1

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id tag key doc_key row size bytes label score spans start end count copies group set token cell node keys values "
    "digest lot block shard slot tokens filled removed left counts failures n_words _key _block number"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> int:
    return MAX_INT64 if doc_id is None else doc_id


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    syllables = ("ka", "lo", "mé", "ni", "pu", "ra", "sö", "ti", "ve", "zu")
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice(
            [[new_word], [new_word, words[pos]], [] if len(words) > 1 else [new_word]]
        )
    return " ".join(words)


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty and long texts, unusual whitespace, duplicates, and null, negative or reused IDs."""
    rng = random.Random(1)
    multiline_text = "\n".join(generate_text(rng, 12) for _ in range(8))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "one"),
        (9005, "Ein Wort   İß 😀 \x00 日本語。\x1c"),
        (9006, multiline_text),
        (9006, multiline_text),
        (9006, generate_text(rng, 70)),
        (None, multiline_text),
        (None, None),
        (-5, "\n\n" + multiline_text.replace(" ", " \t").replace("\n", "\r\n") + "\n"),
        (
            2**40,
            "\n".join(generate_text(rng, 10) for _ in range(long_text_words // 10)),
        ),
        (9007, "la " * 400),
        (9008, "la " * 120 + "y" * 100_000),
    ]


def frame(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows, optionally followed by ``lang`` and ``source``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(
        partitions
    )


def write_corpus(data_dir: Path) -> str:
    """Write empty corpus tables to ``data_dir`` and return its path."""
    labels_schema = "doc_id bigint, quality bigint, toxic bigint"
    benchmark_schema = "item_id bigint, text string"
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "labels": labels_schema,
        "benchmark": benchmark_schema,
    }.items():
        write_parquet(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def assert_native_plan(df: DataFrame) -> None:
    assert_scalable_plan(df)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))
