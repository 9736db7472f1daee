"""Column expressions over texts, words and lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split `text` into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(coalesce_empty(text), F.lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def explode_lines(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode documents with a non-null ID into `doc_id, line_no, line` rows, plus `columns`."""
    numbered_lines = F.posexplode(split_lines("text")).alias("line_no", "line")
    return docs.filter("doc_id IS NOT NULL").select("doc_id", *columns, numbered_lines)


def select_lines(text: Column | str, line_numbers: Column) -> Column:
    """Return the lines at the given zero-based line numbers."""
    return let(
        split_lines(text),
        lambda lines: F.transform(line_numbers, lambda n: F.get(lines, n)),
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`, or return it unchanged if `line_numbers` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda n: F.get(lines, n)), "\n"
        )

    return F.when(line_numbers.isNull() | text.isNull(), text).otherwise(
        let(split_lines(text), join_remaining)
    )
