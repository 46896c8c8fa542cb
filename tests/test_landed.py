"""Parsing landed lines: made-up edge cases, a brute-force JSON check, and the accounting law."""

from __future__ import annotations

import json
import math
import os
import re

import pytest

from salesmart.plans import ingest
from salesmart.sources import landed

HEADER = landed.CSV_HEADER


def _lines(spark, path, texts):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], landed.LINES_SCHEMA)


def test_csv_lines_load_or_get_a_reason(spark):
    # Made-up CSV lines covering each outcome.
    texts = [
        HEADER,
        "TXN-1,2024-12-01,C1,P1,S1,10.50,2,North,0.00",
        "TXN-2,12/01/2024,,P1,S1,NaN,0, south ,",
        "",
        "   ",
        "TXN-3,2024-12-01,C1,P1,S1,10.50,2,North",
        "TXN-4,2024-12-01,C1,P1,S1,10.50,2,North,0.00,extra",
        "TXN-5,2024-12-01,C1,P1,S1,$45.00,2,North,0.00",
        "TXN-6,2024-12-01,C1,P1,S1,10.5,two,North,0.00",
        'TXN-7,2024-12-01,C1,P1,S1,"45.00",2,North,0.00',
        "TXN-8,2024-12-01,C1,P1,S1,1e2,-1,North,.5",
    ]
    parsed = {r["line_no"]: r for r in landed.parse_csv_lines(_lines(spark, "d/a.csv", texts)).collect()}
    assert 1 not in parsed
    assert parsed[2]["reason"] is None and parsed[2]["sale_amount"] == 10.5 and parsed[2]["quantity"] == 2
    third = parsed[3]
    assert third["reason"] is None and third["customer_id"] is None and third["discount"] is None
    assert math.isnan(third["sale_amount"]) and third["region"] == " south "
    assert [parsed[i]["reason"] for i in (4, 5, 6, 7, 8, 9, 10)] == [
        "blank", "blank", "field_count", "field_count", "bad_number", "bad_number", "bad_number"
    ]
    assert parsed[11]["reason"] is None and parsed[11]["sale_amount"] == 100.0 and parsed[11]["discount"] == 0.5


def test_json_lines_load_or_get_a_reason(spark):
    # Made-up JSON lines covering each outcome.
    texts = [
        '{"transaction_id":"TXN-1","sale_amount":10.5,"quantity":2,"region":"North","other":[1,2]}',
        '{"transaction_id":"TXN-2","sale_amount":NaN,"quantity":null}',
        '{"transaction_id":"TXN-3","sale_amount":"10.5","quantity":2}',
        '{"transaction_id":"TXN-4","sale_amount":10.5,"quantity":2.0}',
        '{"transaction_id":"TXN-5","sale_amount":10.5',
        '[{"transaction_id":"TXN-6"}]',
        "",
        '{"transaction_id":"TXN-7","sale_amount":"NaN"}',
        '{"transaction_id":"TXN-8"} trailing',
    ]
    parsed = {r["line_no"]: r for r in landed.parse_json_lines(_lines(spark, "d/a.json", texts)).collect()}
    assert parsed[1]["reason"] is None and parsed[1]["region"] == "North" and parsed[1]["discount"] is None
    assert parsed[2]["reason"] is None and math.isnan(parsed[2]["sale_amount"]) and parsed[2]["quantity"] is None
    assert [parsed[i]["reason"] for i in (3, 4, 5, 6, 7, 8, 9)] == [
        "bad_json", "bad_json", "bad_json", "bad_json", "blank", "bad_json", "bad_json"
    ]


def _python_json(line: str):
    """What a strict reading of one JSON line loads, or None."""
    if re.fullmatch(" *", line):
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    row = {}
    for key in landed.SALES_COLUMNS:
        v = obj.get(key)
        if key in ("sale_amount", "discount"):
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                return None
            row[key] = None if v is None else float(v)
        elif key == "quantity":
            if v is not None and (isinstance(v, bool) or not isinstance(v, int) or abs(v) >= 2**63):
                return None
            row[key] = v
        else:
            row[key] = v if v is None or isinstance(v, str) else json.dumps(v)
    return row


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_json_loader_matches_python_json(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "raw_lines.parquet")
    lines = spark.read.parquet(path)
    json_lines = ingest.json_lines(lines)
    parsed = {(r["file_path"], r["line_no"]): r for r in landed.parse_json_lines(json_lines).collect()}
    for r in json_lines.collect():
        want = _python_json(r["line"])
        got = parsed[(r["file_path"], r["line_no"])]
        if want is None:
            assert got["reason"] is not None, r["line"]
        else:
            assert got["reason"] is None, r["line"]
            assert all(_same(got[k], want[k]) for k in landed.SALES_COLUMNS), (r["line"], got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaded_plus_quarantined_lines_are_all_data_lines(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "raw_lines.parquet"))
    loaded = ingest.csv_rows(lines).unionByName(ingest.json_rows(lines)).select("file_path", "line_no")
    bad = landed.rejected_lines(landed.parse_landed_lines(lines)).select("file_path", "line_no")
    data = lines.where(
        lines.file_path.endswith(".json") | (lines.file_path.endswith(".csv") & (lines.line_no > 1))
    ).select("file_path", "line_no")
    assert loaded.join(bad, ["file_path", "line_no"]).count() == 0
    assert sorted(loaded.unionByName(bad).collect()) == sorted(data.collect())


def test_manifest_rules(spark):
    listing = spark.createDataFrame(
        [
            ("landing/sales/2024/12/01/a.csv", 10, "2024-12-02 00:00:00"),
            ("landing/sales/2024/12/01/A.CSV", 10, "2024-12-02 00:00:00"),
            ("landing/sales/2024/12/_SUCCESS", 0, "2024-12-02 00:00:00"),
            ("landing/sales/2024/12/01/.a.csv.crc", 8, "2024-12-02 00:00:00"),
            ("landing/sales/2024/12/01/_tmp.csv", 8, "2024-12-02 00:00:00"),
            ("landing/sales/2024/12/01/empty.csv", 0, "2024-12-02 00:00:00"),
            ("landing/salesx/b.csv", 10, "2024-12-02 00:00:00"),
            ("landing/sales/2024/12/01/a.json", 10, "2024-12-03 00:00:00"),
        ],
        "path string, size_bytes long, modified_at string",
    ).selectExpr("path", "size_bytes", "CAST(modified_at AS timestamp) AS modified_at")
    every = sorted(r["path"] for r in landed.file_manifest(listing, "landing/sales").collect())
    assert every == ["landing/sales/2024/12/01/A.CSV", "landing/sales/2024/12/01/a.csv", "landing/sales/2024/12/01/a.json"]
    csv = [r["path"] for r in landed.file_manifest(listing, "landing/sales/", [".csv"]).collect()]
    assert csv == ["landing/sales/2024/12/01/a.csv"]
    manifest = landed.file_manifest(listing)
    assert landed.files_modified_since(manifest, "2024-12-02 00:00:00").count() == 1
    assert landed.files_modified_between(manifest, "2024-12-02 00:00:00", "2024-12-03 00:00:00").count() == 3


def test_file_readers_split_rows_from_dead_letters(spark, scratch_dir):
    # Made-up exports: a quoted CSV with one malformed record, and JSON lines with one cut short.
    csv_path = os.path.join(scratch_dir, "drop", "a.csv")
    os.makedirs(os.path.dirname(csv_path))
    with open(csv_path, "w") as fh:
        fh.write(HEADER + '\nTXN-1,2024-12-01,C1,P1,S1,1.50,2," North, upper ",0\nTXN-2,2024-12-01,C2,P1,S1,abc,1,East,0\n')
    json_path = os.path.join(scratch_dir, "drop", "b.json")
    with open(json_path, "w") as fh:
        fh.write('{"transaction_id":"TXN-3","sale_amount":2.5,"quantity":1}\n{"transaction_id":"TXN-4","sale_amount":\n')
    rows, bad = landed.read_csv_files(spark, [csv_path, os.path.join(scratch_dir, "missing.csv")])
    got = rows.collect()
    assert [(r["transaction_id"], r["region"], r["quantity"]) for r in got] == [("TXN-1", " North, upper ", 2)]
    assert got[0]["sale_amount"] == 1.5 and got[0]["source_file"].endswith("a.csv")
    assert [r["line"].split(",")[0] for r in bad.collect()] == ["TXN-2"]
    rows, bad = landed.read_json_files(spark, [json_path])
    assert [r["transaction_id"] for r in rows.collect()] == ["TXN-3"]
    assert bad.count() == 1


def test_real_files_round_trip(spark, scratch_dir):
    # Made-up landed files written to a fresh folder.
    os.makedirs(os.path.join(scratch_dir, "sales", "d1"))
    first = os.path.join(scratch_dir, "sales", "d1", "a.csv")
    with open(first, "w") as fh:
        fh.write(HEADER + "\nTXN-1,2024-12-01,C1,P1,S1,1.00,1,North,0\n\nTXN-2,2024-12-01\n")
    with open(os.path.join(scratch_dir, "sales", "d1", "_SUCCESS"), "w") as fh:
        fh.write("")
    lines = landed.read_landed_lines(spark, [os.path.join(scratch_dir, "sales")], root=scratch_dir)
    got = sorted((r["file_path"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("sales/d1/a.csv", 1, HEADER),
        ("sales/d1/a.csv", 2, "TXN-1,2024-12-01,C1,P1,S1,1.00,1,North,0"),
        ("sales/d1/a.csv", 3, ""),
        ("sales/d1/a.csv", 4, "TXN-2,2024-12-01"),
    ]
    listing = landed.list_files(spark, os.path.join(scratch_dir, "sales"))
    assert [r["path"] for r in listing.collect()] == ["d1/a.csv"]
    missing = landed.read_landed_lines(spark, [first, os.path.join(scratch_dir, "gone.csv")], root=scratch_dir)
    assert missing.count() == 4
