"""Column expressions and small helpers that the corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; no words for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return F.array_remove(F.split(trimmed, SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged.

    Text of single-byte characters takes the fast built-in ``lower``, which
    would also change letters such as ``É`` in other text.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )
