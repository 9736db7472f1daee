"""Tests for near-duplicate document and line detection against an all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import duckdb
import pytest

from sluicebox.llm import near_dedup, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    reference_simhash,
    generate_text,
    label_connected_components,
    split_words,
)


def fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    return reference_simhash(
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    )


def cluster_fingerprints(fingerprints):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return label_connected_components(len(fingerprints), edges)


def generate_near_duplicates(seed, num_words, num_variants):
    """Return shuffled texts, where each variant changes one word of a recently generated text."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).encode("ascii", "ignore").decode()]
    for n in range(num_variants):
        words = rng.choice(texts[-4:]).split()
        words[rng.randrange(num_words)] = f"edit{n}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "tile_rows, chance_bucket", [(2**15, 1024), (5, 1e-4)], ids=["plain", "tiles"]
)
def test_groups_match_brute_force_connected_components(
    spark, monkeypatch, tile_rows, chance_bucket
):
    monkeypatch.setattr(near_dedup, "_CHANCE_BUCKET_SIZE", chance_bucket)
    texts = [
        *EDGE_CASE_TEXTS,
        "A B",
        "É",
        "é",
        *generate_near_duplicates(1, 700, 60),
        "la " * 70_000,
        generate_text(2, 50),
    ]
    rows = collect_sorted(
        near_dedup.find_near_duplicate_groups(
            documents(spark, texts), tile_rows=tile_rows
        )
    )
    fingerprints = list(map(fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == cluster_fingerprints(fingerprints)
    assert len(set(cluster_fingerprints(fingerprints))) < len(set(fingerprints))


def test_keeps_one_document_per_group(spark):
    text = generate_text(3, 40)
    docs = make_df(
        spark,
        [
            (5, text, "a"),
            (5, text, "a"),
            (9, text.upper(), "b"),
            (None, text, "c"),
            (7, text, None),
        ],
    )
    retained_ids = [
        row.doc_id for row in collect_sorted(near_dedup.drop_near_duplicates(docs))
    ]
    # Case folding is ASCII-only, so the upper-case text, which has accents, is not a duplicate.
    assert retained_ids == [None, 5, 5, 9]


def test_query_formats_fingerprints_as_hex(spark, samples):
    data_dir = str(samples / "sf0.001")
    fingerprints = [
        fingerprint(row.text)
        for row in collect_sorted(queries.read_table(spark, data_dir, "documents"))
    ]
    rows = collect_sorted(queries.simhash_near_dedup(spark, data_dir))
    assert [row[1:] for row in rows] == [
        (f"{fp:016x}", group_id)
        for fp, group_id in zip(fingerprints, cluster_fingerprints(fingerprints))
    ]


def remove_similar_lines(texts, min_similarity):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    lines = [
        ((doc_id, n), " ".join(words))
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for n, line in enumerate(doc_lines)
        if (words := re.findall(r"[^\W_]+", line.lower()))
    ]

    def is_similar(first, second):
        (_, a), (_, b) = first, second
        max_distance = round((1 - min_similarity) * max(len(a), len(b)), 6)
        if abs(len(a) - len(b)) > max_distance:
            return False
        # DuckDB computes edit distance over bytes, so map each character to a unique single byte.
        byte_map = {ord(character): n for n, character in enumerate(set(a + b), 1)}
        encoded_pair = [a.translate(byte_map), b.translate(byte_map)]
        (distance,) = duckdb.execute(
            "SELECT levenshtein(?, ?)", encoded_pair
        ).fetchone()
        return distance <= max_distance

    pairs = combinations(range(len(lines)), 2)
    roots = label_connected_components(
        len(lines), (p for p in pairs if is_similar(lines[p[0]], lines[p[1]]))
    )
    removed = {lines[n][0] for n, root in enumerate(roots) if root != n}
    return [
        text
        and "\n".join(
            line for n, line in enumerate(doc_lines) if (doc_id, n) not in removed
        )
        for doc_id, (text, doc_lines) in enumerate(zip(texts, lines_by_doc))
    ]
