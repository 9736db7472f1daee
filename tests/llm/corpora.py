"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, Row, SparkSession

from sluicebox.operators.frames import create_small_df

SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï ÇODE 😀 a b c \x00 İ",
    "\n\n",
    "a b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words. Texts from different seeds have very little overlap."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "tan",
        "vö",
        "ne",
        "pri",
        "do",
        "gu",
        "zel",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    return make_df(spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)])


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SCHEMA
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(2)


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def reference_simhash(features: Iterable[str]) -> int:
    hashes = [xxhash.xxh64_intdigest(feature.encode(), seed=42) for feature in features]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
