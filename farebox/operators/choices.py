"""Lists a report offers for selection, and the default choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_choices(df: DataFrame, column: str = "etd_from_stage_name", name: str = "from_stage") -> DataFrame:
    """Distinct non-NULL values offered for selection (origin stages by default)."""
    return df.select(F.col(column).alias(name)).filter(F.col(name).isNotNull()).distinct()


def default_choice(choices: DataFrame, name: str = "from_stage") -> DataFrame:
    """The smallest choice by code point, one row, or no rows when there are none."""
    return choices.agg(F.min(name).alias(name)).filter(F.col(name).isNotNull())
