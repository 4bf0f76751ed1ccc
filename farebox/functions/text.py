"""Text expressions for stage names and table search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_stage(c: Column | str) -> Column:
    """Trims spaces (U+0020 only, tabs stay) and upper-cases a stage name."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def contains_all_words(c: Column | str, text: str | None) -> Column:
    """True when every white-space separated word of ``text`` occurs in ``c``.

    Matching ignores case and treats each word as a literal substring, as a
    browser table's column search does. Empty text matches every row.
    """
    c = F.col(c) if isinstance(c, str) else c
    words = (text or "").split()
    if not words:
        return F.lit(True)
    haystack = F.lower(c)
    return reduce(lambda a, b: a & b, [haystack.contains(F.lit(w.lower())) for w in words])
