"""Column expressions for slash-separated file paths relative to a root directory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_path(file_uri: Column | str, root_depth: int) -> Column:
    """Decode a `_metadata.file_path` URI and drop its scheme and first `root_depth` folders."""
    encoded_path = F.regexp_replace(
        file_uri, rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/", ""
    )
    # Escape plus signs, because `url_decode` uses form encoding and would decode them as spaces.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def url_encode_path(path: Column) -> Column:
    """Percent-encode a path for use in a URL."""
    return F.replace(F.url_encode(path), F.lit("+"), F.lit("%20"))


def top_folder(path: Column) -> Column:
    """Return the first path segment, or null for a file directly under the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def is_data_file(path: Column, size_bytes: Column) -> Column:
    """Check whether a file is non-empty and has no path segment starting with '_' or '.'."""
    return (size_bytes > 0) & ~path.rlike(r"(?:\A|/)[_.]")


def has_extension(path: Column, extension: str) -> Column:
    """Check whether the path ends in a dot followed by `extension` (case-insensitive)."""
    return path.rlike(rf"(?i)\.{extension}\z")
