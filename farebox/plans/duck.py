"""DuckDB SQL building blocks that state the cleaning rules over the raw ``tickets`` view.

These are the same rules as ``farebox.operators.clean``, written as plain
SQL so that a second engine can check the Spark jobs. DuckDB's own casts
are more lenient than the rules (it reads ``'12.7'`` as 13), so every cast
is gated by the same patterns the Spark parsers use.
"""

from __future__ import annotations

from farebox.sources.schema import (
    CLEAN_INTEGER_COLUMNS,
    LONG_COLUMNS,
    MEASURE_COLUMNS,
    RAW_COLUMNS,
    STAGE_COLUMNS,
)

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL_RE = r"[+-]?(?i:nan|inf|infinity)"
INTEGER_RE = r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*"


def stripped(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def as_double(c: str) -> str:
    s = stripped(c)
    return (
        f"CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') OR regexp_full_match({s}, '{SPECIAL_RE}') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def as_int(c: str, sql_type: str = "INTEGER") -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{INTEGER_RE}') "
        f"THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS {sql_type}) END"
    )


def as_decimal(c: str) -> str:
    s = stripped(c)
    return f"CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') THEN TRY_CAST({s} AS DECIMAL(18,4)) END"


def as_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def as_time(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN {c} END"


def _clean_select() -> str:
    out = []
    for c in RAW_COLUMNS:
        if c in CLEAN_INTEGER_COLUMNS:
            out.append(f"{as_int(c, 'BIGINT' if c in LONG_COLUMNS else 'INTEGER')} AS {c}")
        elif c in MEASURE_COLUMNS:
            out.append(f"{as_decimal(c)} AS {c}")
        elif c in STAGE_COLUMNS:
            out.append(f"upper(trim({c}, ' ')) AS {c}")
        else:
            out.append(c)
    return ",\n  ".join(out)


def clean_from_view(view: str = "tickets") -> str:
    """SQL for the clean rows of a raw ticket view."""
    return f"""
SELECT
  {_clean_select()}
FROM (
  SELECT DISTINCT * FROM {view}
  WHERE etd_ticket_no IS NOT NULL AND etd_amount IS NOT NULL AND etd_kms IS NOT NULL
    AND etd_from_stage_name IS NOT NULL AND etd_to_stage_name IS NOT NULL
) d
WHERE {as_double('etd_amount')} >= 0 AND {as_double('etd_kms')} >= 0
"""


# The clean ticket table of the raw ``tickets`` view.
CLEAN_TICKETS_SQL = clean_from_view("tickets")

# The clean table over the raw ``tickets`` and ``late_tickets`` views together.
MERGED_CLEAN_TICKETS_SQL = clean_from_view(
    "(SELECT * FROM tickets UNION ALL SELECT * FROM late_tickets)"
)


def with_clean(body: str, clean_sql: str = CLEAN_TICKETS_SQL) -> str:
    """Prefixes ``body`` with a ``clean`` common table expression."""
    return f"WITH clean AS ({clean_sql})\n{body}"
