"""Tests for text quality metrics and per-host boilerplate line removal."""

from __future__ import annotations

import random
from collections import Counter

from sluicebox.llm import queries
from sluicebox.llm.quality import (
    QUALITY_METRICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
    split_words,
)


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def assert_quality_metrics(result_df, texts):
    rows = collect_sorted(
        result_df.select("doc_id", *QUALITY_METRICS, "base_failed", "kept")
    )
    assert [row[1:-1] for row in rows] == list(map(measured, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b\n", "#<\t"], k=rng.randrange(70)))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        " \n \na\na\r\na",
        generate_text(1, 30_000) + " " + generate_text(1, 9),
    ]
    assert_quality_metrics(apply_quality_rules(documents(spark, texts)), texts)


def test_query_computes_metrics_for_every_document(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = [
        row.text
        for row in collect_sorted(queries.read_table(spark, data_dir, "documents"))
    ]
    assert_quality_metrics(queries.quality_verdicts(spark, data_dir), texts)


def test_boilerplate_removal_is_scoped_to_host(spark):
    footer = generate_text(0, 40)
    rows = [
        (n, f"{generate_text(n, 30)}\n{footer.upper()}, {n}!\n--", None)
        for n in range(1, 6)
    ]
    rows += [
        (6, f"{generate_text(6, 3)}\n{footer}", None),
        (7, f"{generate_text(7, 12)}\n{footer}", None),
    ]
    rows += [(8, footer, "elsewhere")] * 7 + [(None, footer, None)]
    results = {
        row.doc_id: row for row in apply_quality_rules(make_df(spark, rows)).collect()
    }

    assert (
        results[1].text == f"{generate_text(1, 30)}\n--"
        and results[1].n_boilerplate_lines == 1
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {6, 7}
    assert results[8].text == results[None].text == footer


def test_boilerplate_line_must_exceed_max_line_share(spark):
    docs = documents(
        spark,
        [f"{generate_text(n, 20)}\n{'rare' if n < 6 else 'common'}" for n in range(20)],
    )
    results = collect_sorted(
        apply_quality_rules(docs, limits=QualityThresholds(max_line_share=0.5))
    )
    assert [row.n_boilerplate_lines for row in results] == [0] * 6 + [1] * 14


def test_removes_line_in_many_distinct_texts_regardless_of_host_size(spark):
    texts = [f"{n}\nfooter" for n in range(101)] + [
        f"{n}\nquotation" for n in range(100)
    ]
    texts += ["one text, copied"] * 110 + [str(n) for n in range(12_000)]
    results = collect_sorted(
        apply_quality_rules(documents(spark, texts)).filter("n_boilerplate_lines > 0")
    )
    assert [row.text for row in results] == [str(n) for n in range(101)]
