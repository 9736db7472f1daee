"""Benchmark decontamination: find the training documents that contain a test item.

Items are indexed with BM25 and every document passage is run as a query. Candidates scoring above
a threshold are verified by their overlap with the item's question and answer. A short excerpt of a
long item gets a low score, so item n-grams are also indexed for exact matching. Documents are never
shuffled: the indexes are shipped to the executors in shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sluicebox.llm.arrays import (
    RaggedArray,
    hash_ngrams,
    lengths_to_offsets,
    tokenize_normalized,
    chunk_batches,
    expand_counts,
)
from sluicebox.llm.bm25 import Bm25Index
from sluicebox.llm.staging import join_findings
from sluicebox.llm.text import coalesce_empty
from sluicebox.operators.frames import union_all

_PASSAGES_PER_SEARCH = 2048
_LEAK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id")]
    + [(name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap")]
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage of `passage_words` words retrieves an item if it scores at least `min_score` times the
    item's self-match score. Passages overlap by half, and items are indexed in chunks of at most
    half a passage, so a copied chunk always falls entirely within some passage.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    `run_words` (or its full length, if shorter) that also occur in the document. Question overlap
    must reach `min_overlap`, and at least `min_words` words must match in total. Answer words count
    only if answer overlap also reaches `min_overlap`, so a short question is flagged only when it
    appears with its answer.

    Regardless of score and overlap, a document also matches if it contains `verbatim_words`
    consecutive words of the concatenated question and answer.
    """

    passage_words: int = 128
    min_score: float = 0.4
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    verbatim_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id, question, answer`.

    The answer is the text after the last question mark. If there is none, the whole text is the
    question.
    """
    text = coalesce_empty("text")
    answer = F.when(text.contains("?"), F.substring_index(text, "?", -1)).otherwise("")
    question = F.left(text, F.length(text) - F.length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return `doc_id, item_id, score, question_overlap, answer_overlap` per document-item match.

    `items` has an integer `item_id`, `question` and `answer`. Matching ignores case and
    punctuation. Items are hash-partitioned into shards of about `shard_bytes`, based on their total
    size. Each shard has its own term statistics and requires one pass over the documents.

    Null texts, questions and answers are treated as empty. The overlap of an empty question or
    answer is null, as is the `score` of an item found only by exact n-gram match. Items are
    deduplicated, but duplicate documents produce duplicate rows. Texts and items may have any
    length. If either input is empty, no rows are returned.
    """
    text_cols = (coalesce_empty(name).alias(name) for name in ("question", "answer"))
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = items.agg(
        F.expr("sum(8 + octet_length(question) + octet_length(answer))")
    ).first()[0]
    num_shards = (total_bytes or 0) // shard_bytes + 1
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )

    def find_shard_leaks(shard_id: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_shards)) == shard_id
        )
        return texts.mapInArrow(
            partial(_search_shard, _BenchmarkShard(shard_items.toArrow(), criteria)),
            from_arrow_schema(_LEAK_SCHEMA),
        )

    return union_all(map(find_shard_leaks, range(num_shards)))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, **options: object
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the document's `find_leaks` rows sorted by item.

    Rows with a null `doc_id` cannot be joined to their leaks, so their `contaminated` is null.
    Other columns pass through, and empty input returns no rows.
    """
    leaks = find_leaks(docs, items, **options).where("doc_id IS NOT NULL")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct(*leaks.columns[1:])))
    )
    joined, leaks_col = join_findings(docs, leaks_by_doc)
    return joined.withColumns(
        {
            "contaminated": F.when(
                F.col("doc_id").isNotNull(), F.col(leaks_col).isNotNull()
            ),
            "leaks": F.coalesce(leaks_col, F.array()),
        }
    ).drop(leaks_col)


class _NgramIndex:
    """An inverted index from n-grams of `width` words to the items that contain them."""

    def __init__(self, items: RaggedArray, width: int):
        hashes = hash_ngrams(items.values, width)
        item_indices, positions = expand_counts(
            np.maximum(items.lengths - width + 1, 0)
        )
        ngrams, ngram_ids = np.unique(
            hashes[items.offsets[item_indices] + positions], return_inverse=True
        )
        ngram_ids, item_indices = np.divmod(
            np.unique(ngram_ids << 32 | item_indices), 2**32
        )
        self.width, self.runs = width, pd.Index(ngrams)
        self.holders = RaggedArray(
            item_indices, lengths_to_offsets(np.bincount(ngram_ids))
        )

    def search(self, texts: RaggedArray) -> dict[int, set[int]]:
        """Return the items that share an n-gram with each text."""
        ngram_ids = self.runs.get_indexer(hash_ngrams(texts.values, self.width))
        starts = np.flatnonzero(ngram_ids >= 0)
        rows = texts.row_of(starts)
        in_bounds = starts + self.width <= texts.offsets[rows + 1]
        matches: dict[int, set[int]] = {}
        for row, ngram_id in set(
            zip(rows[in_bounds].tolist(), ngram_ids[starts[in_bounds]].tolist())
        ):
            matches.setdefault(row, set()).update(self.holders.row(ngram_id).tolist())
        return matches


class _BenchmarkShard:
    """A shard of benchmark items with its BM25 and n-gram indexes."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        self.criteria = criteria
        self.stride = criteria.passage_words // 2
        self.item_ids = items["item_id"].to_pylist()
        self.questions = tokenize_normalized(items["question"].combine_chunks()).hashes
        self.answers = tokenize_normalized(items["answer"].combine_chunks()).hashes

        lengths = self.questions.lengths
        chunk_counts = -(-lengths // self.stride)
        self.items, chunk_indices = expand_counts(chunk_counts)
        relative_starts = (
            lengths[self.items] * chunk_indices // chunk_counts[self.items]
        )
        chunk_starts = self.questions.offsets[self.items] + relative_starts
        self.index = Bm25Index(
            RaggedArray(self.questions.values, np.append(chunk_starts, lengths.sum()))
        )

        separator = pa.scalar(" ", items["question"].type)
        full_texts = pc.binary_join_element_wise(
            items["question"], items["answer"], separator
        )
        self.runs = _NgramIndex(
            tokenize_normalized(full_texts.combine_chunks()).hashes,
            criteria.verbatim_words,
        )

    def retrieve(self, texts: RaggedArray) -> dict[int, dict[int, float]]:
        """Return each text's candidate items, with their best BM25 score across its passages."""
        terms = self.index.term_numbers(texts.values)
        known_offsets = lengths_to_offsets(terms >= 0)
        terms = terms[terms >= 0]
        rows, passage_indices = expand_counts(
            np.maximum(-(-texts.lengths // self.stride) - 1, 1)
        )
        starts = texts.offsets[rows] + passage_indices * self.stride
        ends = np.minimum(starts + 2 * self.stride, texts.offsets[rows + 1])
        term_starts = known_offsets[starts]
        term_counts = known_offsets[ends] - known_offsets[starts]

        best_scores: dict[int, dict[int, float]] = {}
        for batch_start in range(0, len(rows), _PASSAGES_PER_SEARCH):
            queries, positions = expand_counts(
                term_counts[batch_start : batch_start + _PASSAGES_PER_SEARCH]
            )
            query_terms = terms[term_starts[batch_start + queries] + positions]
            hits = self.index.search(queries, query_terms, self.criteria.min_score)
            for row, item, score in zip(
                rows[batch_start + hits.queries], self.items[hits.entries], hits.scores
            ):
                scores = best_scores.setdefault(row, {})
                scores[item] = max(score, scores.get(item, 0.0))
        return best_scores

    def verify(
        self, text: np.ndarray, scores: dict[int, float], verbatim_matches: set[int]
    ) -> Iterator[dict]:
        """Yield a leak for each verbatim match and each candidate meeting the overlap criteria."""
        criteria, text_ngrams = self.criteria, {}

        def count_matched_words(tokens: np.ndarray) -> int:
            if not (width := min(criteria.run_words, len(tokens))):
                return 0
            if width not in text_ngrams:
                text_ngrams[width] = np.sort(hash_ngrams(text, width))
            item_ngrams = hash_ngrams(tokens, width)
            is_shared = np.searchsorted(
                text_ngrams[width], item_ngrams, "right"
            ) > np.searchsorted(text_ngrams[width], item_ngrams)
            return np.count_nonzero(np.convolve(is_shared, np.ones(width)))

        for item in sorted(scores.keys() | verbatim_matches):
            question = self.questions.row(item)
            answer = self.answers.row(item)
            question_matches = count_matched_words(question)
            answer_matches = count_matched_words(answer)
            total_matches = question_matches + (
                answer_matches
                if answer_matches >= criteria.min_overlap * len(answer)
                else 0
            )
            meets_criteria = (
                question_matches >= criteria.min_overlap * len(question)
                and total_matches >= criteria.min_words
            )
            if meets_criteria or item in verbatim_matches:
                yield {
                    "item_id": self.item_ids[item],
                    "score": round(scores[item], 6) if item in scores else None,
                    "question_overlap": (
                        question_matches / len(question) if len(question) else None
                    ),
                    "answer_overlap": (
                        answer_matches / len(answer) if len(answer) else None
                    ),
                }


def _search_shard(
    shard: _BenchmarkShard, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        texts = tokenize_normalized(batch["text"]).hashes
        scores, verbatim_matches = shard.retrieve(texts), shard.runs.search(texts)
        leaks = [
            {"doc_id": batch["doc_id"][row].as_py(), **leak}
            for row in sorted(scores.keys() | verbatim_matches.keys())
            for leak in shard.verify(
                texts.row(row), scores.get(row, {}), verbatim_matches.get(row, set())
            )
        ]
        yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)
