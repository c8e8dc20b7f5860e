"""Catalog record parsing: the record rules on small files, including odd ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marquee.operators import catalog as C

RECORDS = [
    "ITEM 1\nTitle=Alpha\nListPrice=1999USD$19.99",
    "ITEM 2\nListPrice=$5.50\nTitle=E=mc2\nTitle=Second",
    "ITEM 3\nTitle=No Price",
    "ITEM 4\nTitle=Whole\nListPrice=$20",
    "ITEM 5\nTitle=Box Set\nListPrice=$1,299.00",
    "ITEM 6\nTitle=\nListPrice=$1.00 was $2.00",
    "ITEM x7\nTitle=Bad Id\nListPrice=$3.00",
    "\nITEM 8\nTitle=Extra Blank\nListPrice=$4.00",
    "ITEM 9\ntitle=lower\nListPrice=$6.00",
    "ITEM 010\nTitle=Padded\nListPrice=$7.25",
]
KEPT = [(1, "Alpha", 19.99), (2, "E=mc2", 5.5), (6, "", 1.0), (10, "Padded", 7.25)]


def lines_df(spark, files: dict[str, str]):
    rows, line_id = [], 0
    for i, (name, text) in enumerate(files.items()):
        for no, line in enumerate(text.split("\n"), start=1):
            line_id += 1
            rows.append((line_id, name, dt.datetime(2025, 3, 1 + i), no, line))
    return spark.createDataFrame(rows, "line_id long, file_name string, file_time timestamp, "
                                       "line_no int, line string")


def split_by_text(text: str) -> list[str]:
    parts = text.split("\n\n")
    return parts[:-1] if parts and parts[-1] == "" else parts


def rounded(rows):
    return sorted((r[0], r[1], round(r[2], 2)) for r in rows)


def test_record_rules(spark):
    text = "\n\n".join(RECORDS)
    lines = lines_df(spark, {"a.txt": text})
    assert rounded(C.staged_catalog(lines).collect()) == KEPT
    rejects = {r["record_no"]: r["reason"] for r in C.catalog_rejects(lines).collect()}
    assert rejects == {3: "no_price", 4: "bad_price", 5: "bad_price", 7: "no_id", 8: "no_id", 9: "no_title"}
    ids = [r["item_id"] for r in C.list_item_ids(lines).collect()]
    assert sorted(ids) == sorted(["1", "2", "3", "4", "5", "6", "x7", "8", "9", "010"])


def test_crlf_file_is_one_record(spark):
    text = "ITEM 1\r\nTitle=A\r\nListPrice=$1.00\r\n\r\nITEM 2\r\nTitle=B\r\nListPrice=$2.00\r"
    rows = C.staged_catalog(lines_df(spark, {"crlf.txt": text})).collect()
    assert [(r["movie_id"], r["Title"]) for r in rows] == [(1, "A\r")]


@pytest.mark.parametrize("seed", range(6))
def test_line_rules_equal_text_split(spark, seed):
    """Random files of records, blank-line runs and edge lines, split both ways."""
    rnd = random.Random(seed)
    pieces = ["ITEM 1", "Title=T", "ListPrice=$1.25", "", "", "x", "ITEM 22", "Title=", "ListPrice=$9.99"]
    files = {}
    for f in range(4):
        files[f"f{f}.txt"] = "\n".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 40)))
    lines = lines_df(spark, files)
    got = C.assemble_records(C.split_records(lines, block=3)).collect()
    expected = []
    for name, text in files.items():
        for rec in split_by_text(text):
            first = rec.split("\n")[0]
            expected.append((name, first))
    assert sorted((r["file_name"], r["first_line"]) for r in got) == sorted(expected)
    numbered = C.catalog_rejects(lines, block=2).collect()
    for r in numbered:
        assert split_by_text(files[r["file_name"]])[r["record_no"] - 1].split("\n")[0] == r["first_line"]


def test_latest_catalog_prefers_latest_file_then_first_record(spark):
    files = {"old.txt": "ITEM 1\nTitle=Old\nListPrice=$1.00",
             "new.txt": "ITEM 1\nTitle=New\nListPrice=$2.00\n\nITEM 1\nTitle=Later\nListPrice=$3.00"}
    rows = C.latest_catalog(lines_df(spark, files)).collect()
    assert [(r["movie_id"], r["title"], r["file_name"]) for r in rows] == [(1, "New", "new.txt")]
