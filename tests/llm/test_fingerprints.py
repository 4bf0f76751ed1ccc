"""Fingerprints add up, ignore the order of paragraphs and tell how much texts share."""

from pyspark.sql import functions as F

from farebox.llm.fingerprints import added, as_text, fingerprints, likeness, removed


def test_paragraphs_add_up(spark):
    rows = [
        (1, "a b c d e f\ng h"), (2, "g h\n\na b c d e f\n"), (3, None), (4, ""), (5, "a b c d e f"), (5, "a b c d e f"), (6, "g h"),
        (7, "g h\ng h"), (8, "a b c d e g\ng h"), (None, "g h"),
    ]
    found = fingerprints(spark.createDataFrame(rows, "doc_id int, text string"))
    assert found.count() == len(rows)
    by_id = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert by_id[1] == by_id[2] != by_id[8] and by_id[3] == by_id[4] == [0] * len(by_id[4]) and by_id[None] == by_id[6]
    sums = spark.createDataFrame([(by_id[5], by_id[6], by_id[1], by_id[7])], "a array<bigint>, b array<bigint>, both array<bigint>, twice array<bigint>")
    assert sums.select(
        added(F.col("a"), F.col("b")) == F.col("both"),
        removed(F.col("both"), F.col("a")) == F.col("b"),
        removed(F.col("twice"), F.col("b")) == F.col("b"),
        F.length(as_text(F.col("a"))) == 8 * F.size("a"),
    ).first() == (True,) * 4


def test_likeness_follows_what_is_shared(spark):
    whole = [f"w{i}" for i in range(3000)]
    texts = [(share, " ".join(whole[: 30 * share] + [f"x{i}" for i in range(3000 - 30 * share)])) for share in (0, 50, 90, 100)]
    found = fingerprints(spark.createDataFrame(texts, "doc_id int, text string"))
    full = found.filter("doc_id = 100").select(F.col("fingerprint").alias("full"))
    near = {r["doc_id"]: r["near"] for r in found.crossJoin(full).select("doc_id", likeness(F.col("fingerprint"), F.col("full")).alias("near")).collect()}
    assert near[100] == 1.0 and near[0] < 0.35 and abs(near[50] - 0.5) < 0.3 and 0.8 < near[90] < 1


def test_empty_table(spark):
    assert fingerprints(spark.createDataFrame([], "doc_id int, text string")).count() == 0
