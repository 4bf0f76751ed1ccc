"""Documents keep their own columns, whatever these are called and hold."""

import pytest

from farebox.llm import exact, mixing, neardup

SCHEMA = "doc_id bigint, text string, source string, _key string, `meta.url` string, tags map<string, int>, _row int, digest string, keep_id int"
WORDS = "one two three four five six seven eight nine ten"


@pytest.mark.parametrize("keep", [exact.drop_exact_duplicates, neardup.drop_near_duplicates, mixing.mixed_documents], ids=lambda f: f.__name__)
def test_columns_stay_as_they_are(spark, keep):
    rows = [(i, f"{WORDS} {i // 2} {'x' * (i // 2)}", "a", f"k{i}", f"http://{i}", {"n": i}, i, "d", None) for i in range(8)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = keep(docs)
    assert found.columns == docs.columns
    left = {r["doc_id"]: tuple(r) for r in found.collect()}
    assert left and all(left[i] == rows[i] for i in left)
    if keep is exact.drop_exact_duplicates:
        assert sorted(left) == [0, 2, 4, 6]
