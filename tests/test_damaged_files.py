"""Loads that go on past damaged files. The sales lines are made up and some files are cut or altered on purpose."""

from __future__ import annotations

import gzip
import os

from salesmart.plans.ingest import QUARANTINE_LAYER, QUARANTINE_TABLE, load_sound_files, read_bronze
from salesmart.session import Lakehouse
from salesmart.sources.landed import CSV_HEADER, read_contents, sound_lines


def _sale(i: int) -> str:
    return f"TXN-{i},2024-12-{i % 28 + 1:02d},C{i},P{i},S1,{i}.50,1,North,"


def _files(folder: str) -> None:
    text = lambda lines: "".join(x + "\n" for x in lines).encode()
    body = text([CSV_HEADER, *[_sale(i) for i in range(60_000)]])
    packed = gzip.compress(body)
    contents = {
        "good.csv.gz": gzip.compress(text([CSV_HEADER, _sale(1), "", _sale(2)])),
        "large.csv.gz": packed,
        "cut.csv.gz": packed[: len(packed) // 2],
        "altered.csv.gz": packed[:5_000] + bytes(500) + packed[5_500:],
        "two_members.csv.gz": gzip.compress(text([CSV_HEADER])) + gzip.compress(text([_sale(3)])),
        "plain.csv": text([CSV_HEADER, _sale(4)]) + _sale(5).encode(),
        "empty.csv": b"",
        "lines.json.gz": gzip.compress(b'{"transaction_id": "J1", "sale_amount": 2.5}\n'),
    }
    for name, content in contents.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)


def test_damaged_files_change_nothing_for_the_others(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.mkdir(landing)
    _files(landing)
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    report = {r[0]: tuple(r[1:]) for r in load_sound_files(read_contents(spark, [landing, landing + "/missing"], landing), lake).collect()}
    assert report == {
        "good.csv.gz": ("loaded", 2),
        "large.csv.gz": ("loaded", 60_000),
        "cut.csv.gz": ("damaged", 0),
        "altered.csv.gz": ("damaged", 0),
        "two_members.csv.gz": ("loaded", 1),
        "plain.csv": ("loaded", 2),
        "lines.json.gz": ("loaded", 1),
    }
    assert {r["transaction_id"] for r in read_bronze(lake).where("file_path = 'plain.csv'").collect()} == {"TXN-4", "TXN-5"}
    held = lake.read(QUARANTINE_LAYER, QUARANTINE_TABLE).collect()
    assert {(r["file_path"], r["line_no"]) for r in held} == {("cut.csv.gz", None), ("altered.csv.gz", None), ("good.csv.gz", 3)}
    assert all(r["reason"] == "blank" if r["line_no"] else r["reason"].startswith("damaged file: ") for r in held)


def test_lines_keep_their_numbers_across_chunks(spark, scratch_dir):
    # Lines of many lengths, so that chunks end in the middle of some.
    lines = ["x" * (i % 3_000) for i in range(3_000)]
    with open(os.path.join(scratch_dir, "a.csv.gz"), "wb") as file:
        file.write(gzip.compress("\r\n".join(lines).encode()))
    got = sorted((r["line_no"], r["line"]) for r in sound_lines(read_contents(spark, [scratch_dir])).collect())
    assert got == list(enumerate(lines, 1))
