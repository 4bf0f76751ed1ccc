"""Finding secrets in text: fixed patterns, and literals assigned to sensitive names."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The patterns and least lengths that always count, in the order in which spans at one place are listed.
ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED = 8
KINDS = ("assign", "access", "hex", "named")

# Assignments in source code and configuration: a dotted name, maybe quoted or with a type, and a literal or another name.
# A name starts only where no other could reach, and nothing read is given back, so long names and lines take linear time.
_PAIR = re.compile(
    r"""(?<![\w.-])[\d.-]*+["']?([A-Za-z_][\w.-]*+)["']?(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.]*+(?=[ \t]*+=))?[ \t]*+(?::=|=>|[:=])(?![=:])[ \t]*+(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`,;(){}\[\]]+))"""
)
# Parts of names that tell how likely the name holds a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "privatekey": 1.0, "accesskey": 0.9, "authkey": 0.9, "bearer": 0.8, "key": 0.5, "auth": 0.5, "salt": 0.5, "signature": 0.4,
}
THRESHOLD = 0.6
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
_DUMMY = re.compile(r"(?i)^(?:true|false|null|none|nil|yes|no|undefined|changeme|example|placeholder|x+|\*+|<.*>|\$\{.*|%.*%|https?://.*)$")

# How private keys begin; they are secrets under any name.
_PRIVATE = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY")


def name_weight(name: str) -> float:
    """How sensitive a name is by its parts, in snake, kebab or camel case, single or two together."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def literal_weight(value: str) -> float:
    """How much a literal looks like a secret: long enough, no placeholder, many different characters."""
    if _PRIVATE.match(value):
        return 1.0
    if len(value) < LEAST_ASSIGNED or _DUMMY.match(value):
        return 0.0
    bits = -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())
    mixed = sum(any(map(test, value)) for test in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum()))
    return min(1.0, bits / 3) * (0.7 + 0.1 * mixed)


def named_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    The text is read into pairs of name and literal. A name assigned to
    another passes on its literal, so the literal counts where it stands if
    any name that it reaches is sensitive. Private keys count under any name.
    """
    literals: dict[str, tuple[int, int]] = {}
    weight: dict[tuple[int, int], float] = {}
    for pair in _PAIR.finditer(text):
        name, group = pair[1], pair.lastindex
        span = pair.span(group)
        if group == 4:
            span = literals.get(pair[4], span)
        literals[name] = span
        if found := 1.0 if _PRIVATE.match(text, span[0]) else name_weight(name):
            weight[span] = max(weight.get(span, 0.0), found)
    return sorted(s for s, w in weight.items() if w * literal_weight(text[s[0] : s[1]]) >= THRESHOLD)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans as start, number of the kind, end (exclusive), in order; places count code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = {end for _, _, end in found}
        found += [(start, 3, end) for start, end in named_secrets(text) if end not in known]
    return sorted(found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``found``, an array of ``start``, ``kind`` and ``end`` in order of place.

    Kinds ``assign``, ``access`` and ``hex`` follow fixed patterns; ``named``
    are further literals assigned to sensitive names. The whole text is read;
    null counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
        for batch in batches:
            rows = [
                [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in find_secrets(text.as_py() or "")]
                for text in batch.column("_text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(rows, pa.list_(kind))], names=["_id", "found"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .mapInArrow(scan, f"_id {id_type}, found array<struct<start: bigint, kind: string, end: bigint>>")
        .withColumnRenamed("_id", id_col)
    )
