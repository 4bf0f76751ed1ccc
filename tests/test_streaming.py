"""Streamed jobs: many batches, repeats across batches, and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from farebox.operators.clean import clean_tickets
from farebox.operators.series import daily_route_totals
from farebox.sources.tables import read_raw_tickets
from farebox.streaming import tickets as st


@pytest.fixture(scope="module")
def split_export(spark, sf0001):
    """The sample export cut into five files, with a slice of rows repeated in a later file."""
    raw = read_raw_tickets(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="farebox-stream-src-")
    parts = raw.withColumn("_part", (F.xxhash64(*raw.columns) % 4 + 4) % 4)
    for i in range(4):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i}")
    raw.limit(200).coalesce(1).write.parquet(f"{folder}/part=9")
    return raw, folder


def _files(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder) if d.startswith("part="))


def test_clean_stream_equals_batch(spark, split_export):
    raw, folder = split_export
    out = tempfile.mkdtemp(prefix="farebox-stream-out-")
    stream = st.read_ticket_stream(spark, f"{folder}/part=*", files_per_batch=1)
    st.stream_clean_table(stream, f"{out}/clean", f"{out}/ck")
    got = spark.read.parquet(f"{out}/clean")
    want = clean_tickets(raw)
    assert rows_of([r.asDict() for r in got.collect()], want.columns) == rows_of(
        [r.asDict() for r in want.collect()], want.columns
    )


def test_daily_totals_resume_without_double_counting(spark, split_export):
    raw, folder = split_export
    out = tempfile.mkdtemp(prefix="farebox-stream-out-")
    src = tempfile.mkdtemp(prefix="farebox-stream-live-")
    files = _files(folder)

    def run():
        stream = st.read_ticket_stream(spark, src, files_per_batch=1)
        st.stream_partials(stream, f"{out}/partials", f"{out}/ck", st.daily_partial)

    # First run sees two files, then stops; the rest arrive and the job resumes.
    for f in files[:2]:
        spark.read.parquet(f).write.parquet(f"{src}/{os.path.basename(f)}")
    run()
    for f in files[2:]:
        spark.read.parquet(f).write.parquet(f"{src}/{os.path.basename(f)}")
    run()
    run()
    got = st.daily_final(st.read_partials(spark, f"{out}/partials", st.DAILY_PARTIAL_SCHEMA))
    want = daily_route_totals(clean_tickets(raw))
    cols = want.columns
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of([r.asDict() for r in want.collect()], cols)


def test_clean_table_resumes_after_stop(spark, split_export):
    raw, folder = split_export
    out = tempfile.mkdtemp(prefix="farebox-stream-out-")
    src = tempfile.mkdtemp(prefix="farebox-stream-live-")
    files = _files(folder)

    def run():
        stream = st.read_ticket_stream(spark, src, files_per_batch=2)
        st.stream_clean_table(stream, f"{out}/clean", f"{out}/ck")

    for f in files[:3]:
        spark.read.parquet(f).write.parquet(f"{src}/{os.path.basename(f)}")
    run()
    for f in files[3:]:
        spark.read.parquet(f).write.parquet(f"{src}/{os.path.basename(f)}")
    run()
    got = spark.read.parquet(f"{out}/clean")
    want = clean_tickets(raw)
    assert rows_of([r.asDict() for r in got.collect()], want.columns) == rows_of(
        [r.asDict() for r in want.collect()], want.columns
    )


def test_late_rows_go_to_the_side_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="farebox-stream-late-")
    tickets = read_raw_tickets(spark, sf0001)
    late = read_raw_tickets(spark, sf0001, "late_tickets")
    raw = st.read_ticket_stream(spark, f"{sf0001}/tickets.parquet").unionByName(
        st.read_ticket_stream(spark, f"{sf0001}/late_tickets.parquet")
    )
    st.stream_totals_with_lateness(raw, f"{out}/totals", f"{out}/late", f"{out}/ck")
    clean = clean_tickets(tickets.unionByName(late))
    side = spark.read.parquet(f"{out}/late")
    want_late = clean.filter(st.is_late())
    assert rows_of([r.asDict() for r in side.collect()], clean.columns) == rows_of(
        [r.asDict() for r in want_late.collect()], clean.columns
    )
    got = st.daily_final(st.read_partials(spark, f"{out}/totals", st.DAILY_PARTIAL_SCHEMA))
    want = daily_route_totals(clean.filter(~st.is_late()))
    assert rows_of([r.asDict() for r in got.collect()], want.columns) == rows_of(
        [r.asDict() for r in want.collect()], want.columns
    )


def test_compaction_keeps_totals(spark, split_export):
    raw, folder = split_export
    out = tempfile.mkdtemp(prefix="farebox-stream-out-")
    src = tempfile.mkdtemp(prefix="farebox-stream-live-")
    files = _files(folder)

    def run():
        stream = st.read_ticket_stream(spark, src, files_per_batch=1)
        st.stream_partials(stream, f"{out}/partials", f"{out}/ck", st.daily_partial)

    for f in files[:2]:
        spark.read.parquet(f).write.parquet(f"{src}/{os.path.basename(f)}")
    run()
    assert st.compact_partials(spark, f"{out}/partials", f"{out}/snap", st.DAILY_PARTIAL_SCHEMA, st.fold_daily) == 1
    for f in files[2:]:
        spark.read.parquet(f).write.parquet(f"{src}/{os.path.basename(f)}")
    run()
    st.compact_partials(spark, f"{out}/partials", f"{out}/snap", st.DAILY_PARTIAL_SCHEMA, st.fold_daily)
    parts = st.read_compacted(spark, f"{out}/partials", f"{out}/snap", st.DAILY_PARTIAL_SCHEMA)
    got = st.daily_final(parts)
    want = daily_route_totals(clean_tickets(raw))
    cols = want.columns
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of([r.asDict() for r in want.collect()], cols)
    assert parts.count() == got.count()


def test_rows_seen_are_remembered_on_disk(spark, sf0001, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    raw = st.read_ticket_stream(spark, f"{sf0001}/tickets.parquet")
    st.stream_partials(raw, str(tmp_path / "partials"), str(tmp_path / "checkpoint"), st.od_partial)
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.get(name) == before


def test_state_does_not_count_its_rows(spark):
    """Counting would look every new row up a second time."""
    seen = []

    class Writer:
        def option(self, *_):
            return self

        def trigger(self, **_):
            return self

        def start(self):
            seen.append(spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"))
            return self

        def awaitTermination(self):
            pass

    st.run_available(Writer(), "unused", spark)
    assert seen == ["false"]


@pytest.fixture
def streamed(monkeypatch):
    """The tables that streams would store, batch by batch, without running them."""
    seen = []
    monkeypatch.setattr(st, "run_available", lambda writer, *_: seen.append(writer._df))
    return seen


def test_rows_on_time_carry_only_what_is_totalled(spark, sf0001, streamed):
    raw = st.read_ticket_stream(spark, f"{sf0001}/tickets.parquet")
    st.stream_totals_with_lateness(raw, "unused", "unused", "unused")
    assert streamed[0].columns == ["_late", *st.DAILY_COLUMNS]
