"""Tests for training the toxicity model and scoring held-out documents."""

from __future__ import annotations

import random
import string
import zlib

import pyarrow as pa
import pytest

from sluicebox.llm import queries
from sluicebox.llm.subword_model import SubwordBags
from sluicebox.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# A made-up insult stands in for real ones.
TRAINING_TEXTS = [
    f"{generate_text(n, 30)} {'snorglewump' if n % 4 == 0 else ''}" for n in range(120)
]


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(n % 4 == 0)) for n in range(120)]
    return make_df(
        spark,
        [*rows, rows[0], (None, 1), (121, None), (122, 0), (999, 1)],
        LABEL_SCHEMA,
    )


def test_unseen_misspellings_score_as_toxic(spark, labels):
    model = train_toxicity(documents(spark, TRAINING_TEXTS + EDGE_CASE_TEXTS), labels)
    toxic = [
        f"{generate_text(500, 20)} {word}"
        for word in ("SNORGLEWUMP!", "snorglewumpp", "sn0rglewump")
    ]
    clean = [generate_text(501, 30), generate_text(502, 40_000), *EDGE_CASE_TEXTS]
    scores = [
        row.toxicity
        for row in collect_sorted(
            score_toxicity(documents(spark, toxic + clean), model)
        )
    ]
    assert all(0.5 < score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.5 for score in scores[3:])


def test_sampled_training_is_independent_of_partitioning_and_duplicates(spark, labels):
    docs = documents(spark, TRAINING_TEXTS)
    first_model, second_model = (
        train_toxicity(df, labels, max_rows=80)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert len(first_model.rows) and all(
        (a == b).all() for a, b in zip(first_model, second_model)
    )


def test_trains_all_informative_subwords_in_large_vocabulary(spark):
    # Random strings simulate a large vocabulary of insults.
    rng = random.Random(0)
    insults = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(4000)
    )
    docs = documents(spark, [insults] * 24 + [""] * 24)
    model = train_toxicity(
        docs, make_df(spark, [(n, int(n < 24)) for n in range(48)], LABEL_SCHEMA)
    )
    subwords = sorted(set(SubwordBags.of(pa.array([insults])).rows))
    assert len(subwords) > 2**16 and 24 * len(subwords) > 2**21
    assert list(model.rows) == subwords and model.log_odds_table()[subwords].min() > 0
    scored = collect_sorted(score_toxicity(docs, model))
    assert [row.toxicity > 0.5 for row in scored] == [True] * 24 + [False] * 24


def test_predicts_non_toxic_when_trained_without_labels(spark, labels):
    docs = documents(spark, TRAINING_TEXTS[:4])
    (score,) = {
        row.toxicity
        for row in score_toxicity(docs, train_toxicity(docs, labels.limit(0))).collect()
    }
    assert score < 0.5


def test_query_meets_per_class_recall_on_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    true_labels = {
        row.doc_id: row.toxic
        for row in queries.read_table(spark, data_dir, "labels").collect()
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.9), (0, 0.98)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
