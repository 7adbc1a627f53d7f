"""Substring search with the semantics of SQLite's ``LIKE '%term%'``.

The term is a LIKE pattern: ``%`` matches any run of characters and ``_`` any
single character, with no escape character. Only the ASCII letters A-Z compare
without case, so ``É`` and ``é`` stay different (plain ``ilike`` folds both).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def like_contains(col: Column | str, term: str) -> Column:
    """True where ``col`` contains ``term`` read as a LIKE pattern; null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    # Spark's LIKE treats backslash as its escape character; doubling it keeps it literal.
    pattern = "%" + ascii_lower(term).replace("\\", "\\\\") + "%"
    return F.translate(col, _UPPER, _LOWER).like(pattern)
