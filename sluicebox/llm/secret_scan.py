"""Scan for secrets, using a trigram index to run each rule only on candidate documents."""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.arrays import chunk_batches, run_starts, sorted_distinct, encode_utf8
from sluicebox.llm.staging import join_findings
from sluicebox.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)


class SecretRule(NamedTuple):
    """A Python regex (`re.ASCII`) whose `group` must match at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\b[Bb]earer [\w.~+/-]{24,}=*"),
)

_SECRETS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"
_SECRET_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` column of `kind, start, end` matches, sorted by start and then rule order.

    Offsets are in code points. Each rule yields its leftmost non-overlapping matches. Rules with
    required trigrams scan only their candidate documents; the others scan every text. Pass a saved
    result of `build_trigram_index(docs)` as `index` to reuse it; otherwise only the posting lists
    that the rules need are built.

    Null or empty texts have no matches. Duplicate rows each get their own result. Rows with a null
    `doc_id` are not indexed, so every rule scans them. Texts may be any length. Other columns pass
    through, and empty input returns no rows.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    query_trigrams = set().union(*map(trigrams_in, queries))
    index = build_trigram_index(docs, query_trigrams) if index is None else index
    joined, rules_col = join_findings(docs, find_candidate_docs(index, queries))

    full_scan_rules = _int_array_literal(
        [i for i, query in enumerate(queries) if query == MATCH_ALL]
    )
    null_id_rules = F.when(
        F.col("doc_id").isNull(), _int_array_literal(range(len(rules)))
    )
    verify_udf = F.arrow_udf(
        lambda texts, rule_ids: _verify_candidates(rules, texts, rule_ids),
        _SECRETS_SCHEMA,
    )
    secrets = verify_udf(
        F.make_valid_utf8("text"), F.coalesce(null_id_rules, rules_col, full_scan_rules)
    )
    return joined.withColumn("secrets", secrets).drop(rules_col)


def build_trigram_index(
    docs: DataFrame, only: Collection[int] | None = None
) -> DataFrame:
    """Build `trigram, doc_ids` posting lists for all trigrams, or for those in `only`.

    Posting lists are split by document batch, so frequent trigrams do not produce oversized rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    return texts.mapInArrow(
        partial(_build_postings, only), "trigram int, doc_ids array<long>"
    )


def find_candidate_docs(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return `doc_id, rules` rows listing the indices of the queries each document matches.

    Documents that match only `MATCH_ALL` queries are omitted.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    doc_trigrams = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .select("trigram", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
    )
    rule_ids = F.array(
        *(F.when(_query_to_predicate(query), i) for i, query in enumerate(queries))
    ).cast("array<int>")
    candidates = doc_trigrams.select("doc_id", F.array_compact(rule_ids).alias("rules"))
    return candidates.filter(F.size("rules") > queries.count(MATCH_ALL))


def _int_array_literal(values: Collection[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<int>")


def _query_to_predicate(query: Query) -> Column:
    if isinstance(query, int):
        return F.array_contains("trigrams", query)
    is_all_of = isinstance(query, AllOf)
    return reduce(
        operator.and_ if is_all_of else operator.or_,
        map(_query_to_predicate, query.parts),
        F.lit(is_all_of),
    )


def _build_postings(
    only: Collection[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trigram_mask = np.full(2**24, only is None)
    trigram_mask[list(only or ())] = True
    for batch in chunk_batches(batches, "text"):
        texts = encode_utf8(pc.ascii_lower(batch["text"]))
        data = texts.values.astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(trigram_mask[trigrams])
        rows = texts.row_of(positions)
        in_bounds = positions + 3 <= texts.offsets[rows + 1]
        postings = sorted_distinct(
            trigrams[positions[in_bounds]].astype(np.int64) << 32 | rows[in_bounds]
        )
        list_starts = run_starts(postings >> 32)
        offsets = np.append(list_starts, len(postings)).astype(np.int32)
        doc_ids = pa.ListArray.from_arrays(
            offsets, batch["doc_id"].take(postings & 2**32 - 1)
        )
        yield pa.record_batch(
            {
                "trigram": (postings[list_starts] >> 32).astype(np.int32),
                "doc_ids": doc_ids,
            }
        )


def _verify_candidates(
    rules: Sequence[SecretRule], texts: pa.Array, candidate_rules: pa.Array
) -> pa.Array:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_matches(text: str, rule_ids: list[int]) -> list[tuple[str, int, int]]:
        matches = sorted(
            (match.start(), rule_id, match.end())
            for rule_id in rule_ids
            for match in patterns[rule_id].finditer(text)
            if len(match[rules[rule_id].group] or "") >= rules[rule_id].min_length
        )
        return [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]

    secrets = [
        find_matches(text.as_py() or "", rule_ids)
        for text, rule_ids in zip(texts, candidate_rules.to_pylist())
    ]
    return pa.array(secrets, pa.list_(_SECRET_ARROW_TYPE))
