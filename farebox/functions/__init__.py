"""Column expressions: lenient parsers and text predicates."""

from farebox.functions.parse import (
    lenient_date,
    lenient_decimal,
    lenient_double,
    lenient_int,
    valid_time,
)
from farebox.functions.text import contains_all_words, normalize_stage

__all__ = [
    "contains_all_words",
    "lenient_date",
    "lenient_decimal",
    "lenient_double",
    "lenient_int",
    "normalize_stage",
    "valid_time",
]
