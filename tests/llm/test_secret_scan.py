"""Tests for the indexed secret scan against a full regex scan of every document."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from sluicebox.llm import queries
from sluicebox.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_candidate_docs,
    find_secrets,
    build_trigram_index,
)
from sluicebox.llm.trigram_query import build_trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
)

# These are fake credentials used only for testing.
TEXTS = [
    '😀 PassWord : "hunter2hunter2" and api_key=short',
    "token=" + "0123456789abcdef" * 2,
    "AKIAEXAMPLE00000 AKIAEXAMPLE0000 akiaexample000000",
    "token: secret = madeupvalue",
    "toKen=madeupvalue " + "f" * 31,
    "-----BEGIN TEST PRIVATE KEY----- Bearer " + "madeup" * 5,
    generate_text(1, 40_000) + " APIKEY=madeupvalue",
    *EDGE_CASE_TEXTS,
]


def scanned(text, rules=DEFAULT_RULES):
    matches = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


@pytest.mark.parametrize("full_index", [False, True])
def test_indexed_scan_matches_full_scan(spark, full_index):
    docs = documents(spark, TEXTS)
    rows = collect_sorted(
        find_secrets(docs, index=build_trigram_index(docs) if full_index else None)
    )
    actual = [list(map(tuple, row.secrets)) for row in rows]
    assert actual == list(map(scanned, TEXTS))
    assert actual[:5] == [
        [("assign", 2, 28)],
        [("assign", 0, 38), ("hex", 6, 38)],
        [("access", 0, 16)],
        [],
        [],
    ]


def test_candidate_documents_contain_all_required_trigrams(spark):
    index = build_trigram_index(
        documents(spark, ["abcd", "abc", "bcd ABC", "ab", "cd"])
    )
    assert [
        row.doc_id
        for row in collect_sorted(
            find_candidate_docs(index, [build_trigram_query("abcd")])
        )
    ] == [0, 2]


@pytest.mark.parametrize("pattern", [r"\d\d\d\d", "1234"], ids=["full scan", "indexed"])
def test_scans_duplicate_rows_and_rows_with_null_ids(spark, pattern):
    docs = make_df(spark, [(doc_id, "pin 1234", None) for doc_id in (None, 1, 1)])
    rows = find_secrets(docs, [SecretRule("pin", pattern)]).collect()
    assert [tuple(secret) for row in rows for secret in row.secrets] == [
        ("pin", 4, 8)
    ] * 3


def test_query_reports_counts_and_digest_of_base_rule_matches(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = collect_sorted(queries.read_table(spark, data_dir, "documents"))
    rows = collect_sorted(queries.secret_scan(spark, data_dir))
    for row, doc in zip(rows, docs, strict=True):
        matches = scanned(doc.text, BASE_RULES)
        counts = tuple(
            sum(kind == rule.kind for kind, _, _ in matches) for rule in BASE_RULES
        )
        serialized = ",".join("{}:{}:{}".format(*secret) for secret in matches)
        assert row[1:5] == (*counts, sha256(serialized.encode()).hexdigest())
    assert any(row.spans for row in rows)
