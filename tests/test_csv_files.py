"""Reading extract files from disk: an exact round trip to landed lines.

File contents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from bakeline.sources.csv_files import read_extract_files

FILES = {
    # Carriage returns, a byte-order mark and a final newline.
    "fact_20240107_0123456789abcdef.csv": (
        "﻿Machine,StartDateTime,EndDateTime,Duration,TotalBiscuitsMade,GoodMadeBiscuits,OEE_Category,Product\r\n"
        "M1 ,1/1/24 6:00,1/1/24 7:00,60,100,98,RUN (Running),Oat Digestive\r\n"
        "\r\n"
        "M1 ,1/1/24 7:00,1/1/24 7:30,30,NA,,CC (Changeover Cleaning),Oat Digestive\r\n"
    ),
    # No final newline, and one line with an extra field.
    "machines_00ff.csv": "Machine Name,Machine Type\nM1 ,Baking\nM2 ,Moulding,extra",
}


def _write(folder: str) -> None:
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def _expected() -> list[tuple]:
    rows = []
    for name, text in FILES.items():
        # The reader drops a byte-order mark at the start of a file.
        text = text.removeprefix("\ufeff")
        body = text[:-1] if text.endswith("\n") else text
        rows += [(name, i + 1, line) for i, line in enumerate(body.split("\n"))]
    return sorted(rows)


def test_files_round_trip_to_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder)
    lines = read_extract_files(spark, folder)
    assert sorted(tuple(r) for r in lines.collect()) == _expected()


def test_load_from_files_into_store(spark):
    from bakeline.plans import refresh
    from bakeline.sources.store import TableStore

    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder)
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    counts = refresh.load_extract_files(spark, folder, store)
    assert counts["state_log"] == 2
    assert counts["machines"] == 0


def test_manifest_reports_missing_files(spark):
    from bakeline.plans import refresh
    from bakeline.sources.store import TableStore

    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder)
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    expected = list(FILES) + ["products_absent.csv"]
    status = {r.file_name: r.status for r in refresh.load_manifest(spark, folder, expected, store).collect()}
    assert status == {
        "fact_20240107_0123456789abcdef.csv": "loaded",
        "machines_00ff.csv": "failed",
        "products_absent.csv": "missing",
    }


def test_normalize_keys_modes(spark):
    from bakeline.operators.cleaning import normalize_keys

    df = spark.createDataFrame([(" Ab ", "X ")], "a string, b string")
    assert tuple(normalize_keys(df, ["a", "b"], "trim").first()) == ("ab", "x")
    assert tuple(normalize_keys(df, ["a", "b"], "pad").first()) == (" ab", "x")
    assert tuple(normalize_keys(df, ["a"], "exact").first()) == (" Ab ", "X ")
    twice = normalize_keys(normalize_keys(df, ["a", "b"], "pad"), ["a", "b"], "pad")
    assert twice.first() == normalize_keys(df, ["a", "b"], "pad").first()


def test_line_numbers_exact_when_files_split(spark):
    # A made-up file large enough to be read by several tasks.
    folder = tempfile.mkdtemp(prefix="csv-big-")
    header = "Machine,StartDateTime,EndDateTime,Duration,TotalBiscuitsMade,GoodMadeBiscuits,OEE_Category,Product"
    body = [f"M{i % 7} ,1/1/24 6:00,1/1/24 7:00,{i}.5,{i},{i},RUN (Running),P{i % 5}" for i in range(4000)]
    text = "\r\n".join([header] + body) + "\r\n"
    with open(os.path.join(folder, "fact_20240107_big.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    _write(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_extract_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 4
        got = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    body_lines = text[:-1].split("\n")
    expected = _expected() + [("fact_20240107_big.csv", i + 1, line) for i, line in enumerate(body_lines)]
    assert got == sorted(expected)
