"""Near copies that differ by a repeated part."""

from __future__ import annotations

import random
import time

import pandas as pd

from farebox.llm import neardup


def test_copies_with_an_often_repeated_line_are_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for k in range(0, 24, 2):
        base, line = [word() for _ in range(94)], [word() for _ in range(16)]
        # 90 shingles in both, and 20 more in one of them.
        rows += [(k, " ".join(base)), (k + 1, " ".join(base + 50 * line))]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(24)}


def test_a_template_takes_time_in_proportion():
    def seconds(texts):
        shared = " ".join(f"w{i}" for i in range(150))
        members = pd.DataFrame({"_text": [f"{shared} " + " ".join(f"x{k}_{i}" for i in range(75)) for k in range(texts)], "content": range(texts), "side": 2})
        began = time.process_time()
        assert neardup.linked(members, 0.8).empty
        return time.process_time() - began

    seconds(200)
    assert seconds(4000) < 8 * seconds(1000)


def test_large_clusters_are_split_without_loss(spark, monkeypatch):
    chance = random.Random(8)
    shared, rows = [f"w{i}" for i in range(60)], []
    for k in range(0, 120, 3):
        own = shared + [f"x{k}_{i}" for i in range(60)]
        again, less = list(own), own[:-3]
        again[chance.randrange(120)] = "changed"
        rows += [(k, " ".join(own)), (k + 1, " ".join(again)), (k + 2, " ".join(less))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole = {r.doc_id: r.class_id for r in neardup.near_duplicates(docs).collect()}
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 500)
    assert {r.doc_id: r.class_id for r in neardup.near_duplicates(docs).collect()} == whole == {i: i - i % 3 for i in range(120)}
