"""Tokens of text lines, split the way a plain ``split(" ")`` splits.

A line is split on every single space U+0020 and empty tokens at the end are
dropped: '' gives one empty token, a line of only spaces none, and
' A  b  ' gives '', 'A', '', 'b'. Tabs and other white space are ordinary
characters; case and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Array of tokens of a line (null for a null line)."""
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def non_empty_tokens(line: Column) -> Column:
    return F.filter(split_tokens(line), lambda t: t != F.lit(""))
