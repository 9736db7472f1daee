"""Tests for the executor-side array kernels against brute-force reference implementations."""

from __future__ import annotations

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import bwt, winnowing
from sluicebox.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    tokenize_normalized,
    tokenize_whitespace,
    encode_utf8,
)
from sluicebox.llm.bit_slices import find_pairs_within_radius
from sluicebox.llm.bm25 import Bm25Index
from sluicebox.llm.subword_model import SubwordBags
from sluicebox.llm.trigram_query import MATCH_ALL, AllOf, build_trigram_query
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
shards = st.lists(st.text("ab\x00é", max_size=40).map(str.encode), max_size=5)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab \t\né\x00", max_size=30), max_size=6))
def test_token_hashes_match_iff_tokens_are_equal(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert tokens.hashes.lengths.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = tokens.hashes.values.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_normalized_tokenizer_ignores_case_and_punctuation():
    hashes = tokenize_normalized(
        pa.array(["“Élan,” she—said (42)", "élan she said 42"])
    ).hashes
    assert hashes.row(0).tolist() == hashes.row(1).tolist()


@pytest.mark.parametrize("step", [7, 2**20])
def test_winnowing_covers_each_window_once_with_consistent_anchors(monkeypatch, step):
    monkeypatch.setattr(winnowing, "_WINDOWS_PER_STEP", step)
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(["a", "b"], size)) for size in (0, 7, 8, 300, 3, 200)
    ] + ["a" * 30]
    anchors, seen = {}, []
    for segments in winnowing.winnow(
        encode_utf8(pa.array(texts)), window=8, anchor_length=3
    ):
        for row, start, end, offset, anchor, _ in zip(*segments):
            for pos in range(start, end - 7):
                seen.append((row, pos))
                window_anchor = (anchor, start + offset - pos)
                assert (
                    anchors.setdefault(texts[row][pos : pos + 8], window_anchor)
                    == window_anchor
                )
    assert seen == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 7)
    ]


@hypothesis_settings
@given(shards, shards, shards)
def test_merged_bwt_matches_naive_suffix_sort(first, second, third):
    a, b, c = (
        bwt.transform(encode_utf8(pa.array(s, pa.binary())))
        for s in (first, second, third)
    )
    merged, lcp = bwt.merge(bwt.merge(a, b)[0], c)

    strings = first + second + third
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    assert merged.tolist() == [
        strings[n][pos - 1] + 1 if pos else 0 for _, n, pos in suffixes
    ]
    adjacent_pairs = zip(suffixes, suffixes[1:])
    assert lcp[1:].tolist() == [
        len(commonprefix([x[0], y[0]])) for x, y in adjacent_pairs
    ]
    assert list(zip(*bwt.locate(merged))) == [
        (n, len(suffix)) for suffix, n, _ in suffixes
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_matches_brute_force_hamming_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.choice(rng.integers(0, 2**64, 4, dtype=np.uint64), 300)
    for _ in range(4):
        fingerprints ^= rng.integers(0, 2, 300, dtype=np.uint64) << rng.integers(
            0, 64, 300, dtype=np.uint64
        )
    bucket_starts = np.repeat([0, 1, 70, 128], [1, 69, 58, 172])
    actual = sorted(
        pair
        for batch in find_pairs_within_radius(fingerprints, bucket_starts, radius)
        for pair in zip(*batch)
    )
    candidates = [(i, j) for i in range(300) for j in range(bucket_starts[i], i)]
    assert actual == [
        (i, j)
        for i, j in candidates
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.9])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(1, 15)) % 90 for _ in range(120)]
    query_tokens = [rng.zipf(1.3, rng.integers(0, 40)) % 100 for _ in range(50)]
    lengths = np.array([len(entry) for entry in entries])
    index = Bm25Index(
        RaggedArray(np.concatenate(entries), lengths_to_offsets(lengths)), block_size
    )
    term_ids = index.term_numbers(np.concatenate(query_tokens))
    query_ids = np.repeat(
        np.arange(len(query_tokens)), [len(query) for query in query_tokens]
    )
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)

    term_freqs = np.array([np.bincount(entry, minlength=100) for entry in entries])
    doc_freqs = (term_freqs > 0).sum(axis=0)
    length_norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None]
    weights = (
        np.log(1 + (120 - doc_freqs + 0.5) / (doc_freqs + 0.5))
        * term_freqs
        / (term_freqs + length_norm)
    )
    scores = np.array(
        [weights[:, np.unique(query)].sum(axis=1) for query in query_tokens]
    ) / weights.sum(axis=1)
    expected = {(q, e): scores[q, e] for q, e in zip(*np.nonzero(scores >= threshold))}
    assert dict(zip(zip(hits.queries, hits.entries), hits.scores)) == pytest.approx(
        expected
    )
    assert len(hits.scores) == len(expected) > 0


def matches_query(query, text: str) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


patterns = st.recursive(
    st.sampled_from(
        ["a", "bc", "abC", "é", "[ab]", "[^a]", ".", r"\d", "[a-c]", "(?i:ab)"]
    ),
    lambda inner: st.tuples(inner, inner).map("".join)
    | st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair))
    | st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{5}"])).map(
        lambda pair: "(?:{}){}".format(*pair)
    ),
    max_leaves=6,
)


@hypothesis_settings
@given(st.data(), patterns)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(
        st.from_regex(
            re.compile(pattern, re.ASCII), fullmatch=True, alphabet="abcABCé1"
        )
    )
    assert matches_query(build_trigram_query(pattern), text)


def test_trigram_query_prunes_non_matches_when_possible():
    query = build_trigram_query(r"(?i)(secret|api_?key)\s*=\d+END")
    assert matches_query(query, "ApiKey=1end") and matches_query(query, "secret end")
    assert not matches_query(query, "secret") and not matches_query(
        query, "api key end"
    )
    assert (
        build_trigram_query("[0-9a-f]{32,}")
        == build_trigram_query("abc|d")
        == MATCH_ALL
    )


def test_subword_weights_sum_to_one_per_text():
    entries = SubwordBags.of(pa.array(EDGE_CASE_TEXTS)).entries()
    totals = np.bincount(entries.texts, entries.shares, len(EDGE_CASE_TEXTS))
    assert totals == pytest.approx(
        [min(len(split_words(text)), 1) for text in EDGE_CASE_TEXTS]
    )
    # With boundary markers, "one" yields three trigrams, two 4-grams, a 5-gram and the word itself.
    assert np.count_nonzero(entries.texts == EDGE_CASE_TEXTS.index("one")) == 7
