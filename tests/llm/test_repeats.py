"""Tests for byte-level and passage-level deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from sluicebox.llm import queries
from sluicebox.llm.substring_dedup import remove_repeated_passages
from sluicebox.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
    split_words,
)


def cut_bytes(texts, length):
    """Remove duplicate byte spans, yielding each text's retained bytes and removed span count."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        b[pos : pos + length] for b in encoded for pos in range(len(b) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        yield bytes(b for b, flag in zip(data, removal_mask) if not flag), sum(
            flag for flag, _ in groupby(removal_mask)
        )


def remove_repeated_words(texts, length):
    """Yield each text's words after removing n-grams that occur in an earlier text."""
    first_doc_by_ngram = {}
    for doc_id, words in enumerate(map(split_words, texts)):
        removed = set()
        for pos in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[pos : pos + length]), doc_id
                )
                < doc_id
            ):
                removed.update(range(pos, pos + length))
        yield [word for pos, word in enumerate(words) if pos not in removed]


def generate_overlapping_texts(seed):
    """Generate texts that share a passage, with varying context and small edits."""
    rng = random.Random(seed)
    passage = generate_text(seed, 120).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 150,
        "x " * 70,
        "x\t" * 80,
        generate_text(1, 30_000),
        generate_text(1, 400),
    ]
    for n in range(40):
        words = passage[rng.randrange(30) : 120 - rng.randrange(30)]
        if n % 2:
            words[rng.choice([20, 55])] = rng.choice(["edit", "other"])
        texts.append(
            f"{generate_text(100 + n, n)} {rng.choice([' ', '  ']).join(words)}\n{generate_text(200 + n, 9)}"
        )
    return [*texts, texts[-1], " ".join([generate_text(2, 60)] * 2)]


def generate_two_letter_texts(seed, separator):
    rng = random.Random(seed)
    return [separator.join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]


@pytest.mark.parametrize(
    "texts, length, options",
    [
        (generate_overlapping_texts(3), 200, {}),
        (generate_overlapping_texts(4), 200, {"bucket_bytes": 4000}),
        (
            generate_two_letter_texts(5, ""),
            13,
            {"anchor_length": 4, "bucket_bytes": 300},
        ),
    ],
    ids=["plain", "overfull anchors", "dense repeats"],
)
def test_removes_all_occurrences_of_repeated_bytes(spark, texts, length, options):
    rows = collect_sorted(
        remove_repeated_bytes(documents(spark, texts), length, **options)
    )
    assert [(row.kept_bytes, len(row.removed_spans)) for row in rows] == list(
        cut_bytes(texts, length)
    )


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    texts = ["abcde", "fghij", "cdefg", "1uvwxyé", "2uvwxyè", "3klmn", "4klmn"]
    rows = collect_sorted(remove_repeated_bytes(documents(spark, texts), min_length=5))
    assert [row.text for row in rows] == [*texts[:3], "1�", "2�", *texts[5:]]


@pytest.mark.parametrize(
    "texts, length, anchor",
    [
        (generate_overlapping_texts(6), 50, 16),
        (generate_two_letter_texts(7, " "), 12, 3),
    ],
    ids=["plain", "dense repeats"],
)
def test_keeps_repeated_passage_only_in_first_document(spark, texts, length, anchor):
    rows = collect_sorted(
        remove_repeated_passages(documents(spark, texts), length, anchor)
    )
    for row, text, retained in zip(
        rows, texts, remove_repeated_words(texts, length), strict=True
    ):
        assert split_words(row.text) == retained
        assert row.n_removed == len(split_words(text)) - len(retained)
        assert row.n_removed or row.text == (text or "")


def test_handles_duplicate_rows_and_null_ids(spark):
    duplicate_text = generate_text(8, 80)
    shared_text = generate_text(9, 80)
    docs = make_df(
        spark,
        [
            (None, shared_text, None),
            (1, duplicate_text, None),
            (1, duplicate_text, None),
            (2, shared_text, None),
        ],
    )
    assert [row.text for row in collect_sorted(remove_repeated_bytes(docs))] == [
        shared_text,
        "",
        "",
        shared_text,
    ]
    assert [row.n_removed for row in remove_repeated_passages(docs).collect()] == [
        0
    ] * 4


def test_queries_match_brute_force_deduplication(spark, samples):
    data_dir = samples / "sf0.001"
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    byte_sizes = [len(text.encode()) for text in texts]
    assert [
        row[1:]
        for row in collect_sorted(queries.suffix_array_dedup(spark, str(data_dir)))
    ] == [
        (size, size - len(retained), n_spans, sha256(retained).hexdigest())
        for size, (retained, n_spans) in zip(byte_sizes, cut_bytes(texts, 200))
    ]
    word_counts = [len(split_words(text)) for text in texts]
    assert [
        row[1:] for row in collect_sorted(queries.substring_dedup(spark, str(data_dir)))
    ] == [
        (count, count - len(retained), sha256(" ".join(retained).encode()).hexdigest())
        for count, retained in zip(word_counts, remove_repeated_words(texts, 50))
    ]
