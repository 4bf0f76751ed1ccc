"""Periodic runs against a search over every period."""

import random

import numpy as np
import pytest

from farebox.llm.periods import collapse_runs, tandem_runs


def all_runs(words, least, periods):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > begin and at + period - begin >= max(least, periods * period):
                found.setdefault((begin, at + period - begin), period)
            at += at == begin
    return sorted((begin, length, period) for (begin, length), period in found.items())


@pytest.mark.parametrize("least, periods", [(24, 3), (4, 2), (10, 2.5)])
def test_all_runs_are_found(least, periods):
    chance = random.Random(least)
    for _ in range(300):
        words = [chance.randrange(chance.choice([1, 2, 3, 5])) for _ in range(chance.randint(0, 80))]
        at, period = chance.randint(0, 40), chance.randint(1, 12)
        for i in range(at + period, min(len(words), at + 60)):
            words[i] = words[i - period]
        assert [tuple(map(int, r)) for r in tandem_runs(np.array(words, dtype=np.int64), least, periods)] == all_runs(words, least, periods)


def test_documents_with_odd_rows(spark):
    loop = "la  di\tda " * 9
    rows = [(1, f"start {loop}end"), (2, None), (3, ""), (4, loop.upper()), (4, loop.upper()), (None, "x " * 30), (5, "one two three")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == 7
    assert by_id[1]["n_words"] == 29 and by_id[1]["runs"] == [(1, 27, 3)] and by_id[1]["collapsed"] == "start la di da end"
    assert by_id[2]["collapsed"] == by_id[3]["collapsed"] == "" and by_id[2]["runs"] == []
    assert by_id[4]["collapsed"] == "LA DI DA" and by_id[None]["collapsed"] == "x" and by_id[5]["collapsed"] == "one two three"
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_very_long_text(spark):
    text = " ".join(str(i) for i in range(200_000)) + " again and" * 50_000
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row["runs"] == [(200_000, 100_000, 2)] and row["collapsed"].endswith("199999 again and")
