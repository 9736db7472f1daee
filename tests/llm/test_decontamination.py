"""Tests for benchmark contamination detection, using synthetic benchmark items."""

from __future__ import annotations

import pytest

from sluicebox.llm import queries
from sluicebox.llm.decontamination import flag_contaminated, split_items
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
PLAIN = generate_text(1, 40)
LONG = generate_text(2, 500)
QUESTION = "Which river crosses Veltmark?"
ANSWER = " The slow green Orrin river"


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 2000], ids=["one shard", "several shards"]
)
def test_flags_only_contaminated_documents(spark, shard_bytes):
    items = [
        (1, PLAIN),
        (1, PLAIN),
        (2, LONG),
        (3, QUESTION + ANSWER),
        (4, None),
        (5, "a b"),
        (None, generate_text(3, 20)),
    ]
    words = PLAIN.split()
    expected = {
        **{
            f"{generate_text(n, n)} {PLAIN} {generate_text(-n, 90)}": [1]
            for n in range(100, 230, 13)
        },
        f"{generate_text(4, 40_000)} {PLAIN}": [1],
        ",\n".join(words).upper(): [1],
        " ".join([*words[:20], "edited", *words[21:]]): [1],
        f"{LONG} {PLAIN}": [1, 2],
        f"Q: {QUESTION} A: {ANSWER}": [3],
        generate_text(3, 20): [None],
        f"{QUESTION} Nobody knows.": [],
        " ".join(sorted(words)): [],
        " ".join(words[:12]): [],
        generate_text(2, 100): [2],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    benchmark_df = split_items(make_df(spark, items, ITEM_SCHEMA))
    rows = collect_sorted(
        flag_contaminated(
            documents(spark, expected), benchmark_df, shard_bytes=shard_bytes
        )
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == list(
        expected.values()
    )
    assert [row.contaminated for row in rows] == list(map(bool, expected.values()))
    assert tuple(rows[0].leaks[0]) == (1, 1.0, 1.0, None)


def test_detects_exact_ngram_match_at_any_offset_in_long_item(spark):
    words = LONG.split()
    rows = [(1, " ".join(words[:300]), " ".join(words[300:])), (2, None, PLAIN)]
    items_df = make_df(spark, rows, "item_id long, question string, answer string")
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    texts = [f"{generate_text(7, 70)} before {excerpt} after" for excerpt in excerpts]
    texts += [PLAIN, " ".join(words[:12]), " ".join(words[12:24])]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    flagged = collect_sorted(flag_contaminated(docs, items_df))
    matched_ids = [[leak.item_id for leak in row.leaks] for row in flagged]
    assert matched_ids == [[1]] * len(excerpts) + [[2], [], []]


def test_handles_duplicate_rows_null_ids_and_empty_benchmark(spark):
    docs = make_df(spark, [(doc_id, PLAIN, None) for doc_id in (None, 1, 1)])
    for items, expected in (([(1, PLAIN)], True), ([], False)):
        rows = collect_sorted(
            flag_contaminated(docs, split_items(make_df(spark, items, ITEM_SCHEMA)))
        )
        assert [row.contaminated for row in rows] == [None, expected, expected]


def test_query_flags_documents_containing_half_of_an_item(spark, samples):
    data_dir = str(samples / "sf0.01")
    items = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = collect_sorted(queries.read_table(spark, data_dir, "documents"))
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    full_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    partial_match_ids = {
        doc.doc_id
        for doc in docs
        if any(i[:40] in doc.text or i[-40:] in doc.text for i in items)
    }
    assert full_match_ids and full_match_ids <= flagged_ids <= partial_match_ids
