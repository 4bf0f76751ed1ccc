"""Reading CSV exports and writing the clean table, the pair table and its JSON records."""

from __future__ import annotations

import json
import os
import tempfile

from conftest import rows_of
from farebox.operators.clean import clean_tickets
from farebox.operators.flows import od_pairs
from farebox.sources.schema import RAW_COLUMNS
from farebox.sources.sinks import export_od_json, write_clean_tickets, write_od_pairs
from farebox.sources.tables import read_raw_tickets, read_tickets


def test_csv_export_reads_as_text_with_csv_rules(spark):
    folder = tempfile.mkdtemp(prefix="farebox-csv-")
    path = os.path.join(folder, "export.csv")
    header = ",".join(RAW_COLUMNS)
    # Two made-up export lines: an empty field, 'NA', a lone space and padded numbers.
    first = ["DEPOT A", "10", "5", "C1", "D1", "B1", "1", "7", "12.0", "1", "", "0", "0", "08:15", "2023-06-01",
             " 23.50 ", "", "2023-06-02", "", "", "", "NA", "", "0", "3", "S", "ORD", "7 ROUTE", "RT7", " alpha ",
             "BETA", "1", "2", "4.5", "UP", "FULL", "20"]
    second = list(first)
    second[8] = "13"
    with open(path, "w") as fh:
        fh.write(header + "\n" + ",".join(first) + "\n" + ",".join(second) + "\n")
    raw = read_tickets(spark, path)
    assert raw.columns == list(RAW_COLUMNS)
    row = raw.orderBy("etd_ticket_no").first()
    assert row["etd_child"] is None and row["etd_gender"] == "NA" and row["etd_amount"] == " 23.50 "
    clean = clean_tickets(raw).orderBy("etd_ticket_no").collect()
    assert [r["etd_ticket_no"] for r in clean] == [12, 13]
    assert clean[0]["etd_from_stage_name"] == "ALPHA" and str(clean[0]["etd_amount"]) == "23.5000"


def test_clean_table_round_trips(spark, sf0001):
    clean = clean_tickets(read_raw_tickets(spark, sf0001))
    folder = tempfile.mkdtemp(prefix="farebox-out-")
    write_clean_tickets(clean, f"{folder}/pq", fmt="parquet")
    back = spark.read.parquet(f"{folder}/pq")
    assert back.schema == clean.schema
    assert rows_of([r.asDict() for r in back.collect()], clean.columns) == rows_of(
        [r.asDict() for r in clean.collect()], clean.columns
    )
    write_clean_tickets(clean, f"{folder}/csv")
    csv = spark.read.option("header", True).csv(f"{folder}/csv")
    assert csv.columns == clean.columns and csv.count() == clean.count()


def test_pair_table_and_json_records(spark, sf0001):
    pairs = od_pairs(clean_tickets(read_raw_tickets(spark, sf0001)))
    folder = tempfile.mkdtemp(prefix="farebox-pairs-")
    write_od_pairs(pairs, f"{folder}/pairs")
    export_od_json(pairs, f"{folder}/json")
    assert spark.read.parquet(f"{folder}/pairs").count() == pairs.count()
    records = [json.loads(r[0]) for r in spark.read.text(f"{folder}/json").collect()]
    assert len(records) == pairs.count()
    assert set(records[0]) == {"etd_from_stage_name", "etd_to_stage_name", "0"}
    total = sum(r["0"] for r in records)
    assert total == pairs.agg({"passenger_count": "sum"}).first()[0]


def test_clean_table_partitioned_by_date(spark, sf0001):
    clean = clean_tickets(read_raw_tickets(spark, sf0001))
    folder = tempfile.mkdtemp(prefix="farebox-out-")
    write_clean_tickets(clean, f"{folder}/by_day", fmt="parquet", partition_by="etd_ticket_date")
    back = spark.read.parquet(f"{folder}/by_day")
    assert back.count() == clean.count()
    day = clean.filter("etd_ticket_date = '2023-06-05'").count()
    assert back.filter("etd_ticket_date = '2023-06-05'").count() == day
