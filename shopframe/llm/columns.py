"""Column expressions over whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def blank_separated_words(text: str | Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(text, BLANKS), ""), F.array().cast("array<string>"))


def unused_prefix(rows: DataFrame) -> str:
    """A prefix that no column of ``rows`` has, for names of further columns."""
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in rows.columns))
