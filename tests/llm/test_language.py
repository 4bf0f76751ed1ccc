"""Languages that few documents have."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from farebox.llm import language


def test_rare_languages_are_learned(spark):
    rng = random.Random(6)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text("abcdefgh"), "xa") for i in range(9000)]
    rows += [(9000 + i, text("qrstuvwx"), "xb") for i in range(23)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.identify_languages(docs, F.col("doc_id") < 9003).filter("doc_id >= 9003 or doc_id < 20").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: "xa" if i < 20 else "xb" for i in [*range(20), *range(9003, 9023)]}
