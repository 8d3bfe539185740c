"""Synthetic test documents: text generated from random syllables, and edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.sources.scratch import create_local_table

WORD_SYLLABLES = [
    "ba",
    "ke",
    "lo",
    "mi",
    "nu",
    "ra",
    "si",
    "to",
    "ve",
    "zu",
    "än",
    "ço",
    "ñe",
    "or",
    "il",
]
STOP_WORDS = ["the", "of", "and", "a", "in"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    rank size length start piece ids offset shard slot label score keep words position hash gram values gaps path
    document metadata content node component_id n_shingles text_hash copies block weight pattern action cell host
""".split()


def generate_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(WORD_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )
    return " ".join(
        rng.choice(STOP_WORDS) if rng.random() < 0.3 else word for word in random_words
    )


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Return the text with a random fraction of its words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and extreme ids, and duplicate texts and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, generate_text(9004, 30_000)),
        (9005, "x" * 20_000),
        (
            9006,
            "Ünïcode\xa0 \u2003 İstanbul \u212a 数据 🙂\n\n  it's <|endoftext|>  tail \x00\x1f ",
        ),
        (None, generate_text(9007, 40)),
        (-(2**63), generate_text(9008, 40)),
        (2**63 - 1, generate_text(9008, 40)),
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9009, 40)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with extra columns to expose column name collisions."""
    df = create_local_table(spark, rows, StructType.fromDDL(schema)).coalesce(3)
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def generate_low_quality_text(seed: int) -> str:
    """Generate text with one of three defects, chosen by the seed: all caps, repeated words or symbol noise."""
    words = generate_text(seed, 60).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(20)),
        " ".join(f"{word}###" for word in words),
    ][seed % 3]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
