"""Text helpers as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ignore_case(text: Column, needle: str) -> Column:
    """Whether ``text`` contains ``needle``, ignoring case."""
    return F.lower(text).contains(needle.lower())


def split_trim(text: Column, separator: str = ",") -> Column:
    """``text`` split at every ``separator`` (no quoting), each part trimmed."""
    return F.transform(F.split(text, _literal_pattern(separator), -1), lambda p: F.trim(p))


def _literal_pattern(separator: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
