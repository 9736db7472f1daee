"""Tests for source mixing: per-source targets, scheduling and block packing."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from sluicebox.llm import queries
from sluicebox.llm.mixing import assign_cyclic_weights, mix_sources, attach_mix_texts
from tests.llm.corpora import make_df, collect_sorted, generate_text, split_words

# Sources sort by code point as B, a, b, é and null, so their weights are 1, 2, 3, 1 and 2.
SIZES = {
    "B": [3000] + [100] * 30,
    "a": [50] * 20,
    "b": [20] * 5,
    "é": [0],
    None: [100] * 29,
}

# Of the 10,000-word budget, b is capped at 300, a at 3,000 and é at 0.
# B and null split the remainder 1:2.
TARGETS = {"B": 6700 / 3, "a": 3000, "b": 300, "é": 0, None: 2 * 6700 / 3}
BLOCK = 10


@pytest.fixture(scope="module")
def docs(spark):
    doc_specs = [(size, source) for source, sizes in SIZES.items() for size in sizes]
    rows = [
        (n, generate_text(n, size) or None, source)
        for n, (size, source) in enumerate(doc_specs)
    ]
    return make_df(spark, [*rows, rows[1], (None, "no id", "a")])


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), block_words=BLOCK, min_slots=1
    )


@pytest.fixture(scope="module")
def pieces(docs, mix):
    return sorted(
        attach_mix_texts(docs, mix.pieces).collect(),
        key=lambda p: (p.slot, p.slot_offset),
    )


def test_sampled_word_counts_approximate_capped_targets(mix):
    rows = mix.documents.collect()
    sampled_words = Counter()
    assert len(rows) == sum(map(len, SIZES.values()))
    for row in rows:
        assert row.source_size == sum(SIZES[row.source]) and row.taken <= 3 * row.size
        assert row.target == pytest.approx(TARGETS[row.source])
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(TARGETS, abs=3 * BLOCK)


def test_blocks_are_full_and_interleaved_in_target_proportions(pieces):
    slots = defaultdict(list)
    for piece in pieces:
        assert piece.slot_offset == sum(
            previous.n_words for previous in slots[piece.slot]
        )
        slots[piece.slot].append(piece)
    assert {sum(piece.n_words for piece in block) for block in slots.values()} == {
        BLOCK
    }
    for start in range(0, 900, 37):
        block_counts = Counter(
            slots[slot][0].source for slot in range(start, start + 50)
        )
        assert all(
            abs(block_counts[source] - target / 200) < 3
            for source, target in TARGETS.items()
        )


def test_pieces_reassemble_into_documents_reshuffled_each_epoch(docs, pieces):
    texts = {row.doc_id: row.text for row in docs.collect()}
    epochs = defaultdict(dict)
    for piece in pieces:
        assert len(split_words(piece.text)) == piece.n_words
        epoch_texts = epochs[piece.source, piece.epoch]
        epoch_texts[piece.doc_id] = epoch_texts.get(piece.doc_id, "") + piece.text
    assert all(
        texts[n].startswith(text)
        for epoch_texts in epochs.values()
        for n, text in epoch_texts.items()
    )
    assert epochs["a", 0] == epochs["a", 1] and list(epochs["a", 0]) != list(
        epochs["a", 1]
    )


def test_mix_is_independent_of_partitioning(docs, mix):
    repartitioned_df = docs.repartition(5, "text")
    rerun = mix_sources(
        repartitioned_df,
        assign_cyclic_weights(repartitioned_df, (1, 2, 3)),
        block_words=BLOCK,
        min_slots=1,
    )
    assert Counter(rerun.pieces.collect()) == Counter(mix.pieces.collect())


def test_excludes_sources_with_zero_or_missing_weight_even_when_under_budget(
    spark, docs
):
    weights_df = make_df(
        spark, [("b", 1.0), ("a", 0.0)], "source string, weight double"
    )
    targets = {
        row.source: row.target
        for row in mix_sources(docs, weights_df).documents.collect()
    }
    assert targets == dict.fromkeys(SIZES, 0) | {"b": 300}


def test_query_meets_all_source_targets(spark, samples):
    rows = collect_sorted(queries.source_mix(spark, str(samples / "sf0.001")))
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    targets = {row.source: row.target for row in rows}
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
