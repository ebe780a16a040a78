"""Extract files from a folder to the history; their content is made up for the tests."""

import hashlib
import os

import pytest

from patronage.plans import jobs
from patronage.schema import CSV_HEADER

from helpers import lines, ts

TAIL = "7,V"


def put(folder, files):
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as out:
            out.write(content)


def test_folder_to_history(spark, out_dir):
    known = ("1", "a", "x", 1, ts("2025-02-01 10:00"), 1.0, 7, "V")
    lines(spark, [known]).write.parquet(f"{out_dir}/data/invoice_lines.parquet")
    files = {
        "one.csv": f"{CSV_HEADER}\r\n1,a,x,1,01.02.2025 10:00,1,{TAIL}\r\n2,a,x,1,01.02.2025 10:00,1,{TAIL}".encode(),
        "two.csv": f"{CSV_HEADER}\n2,a,x,1,01.02.2025 10:00,1,{TAIL}\n3,a,x,1,31.02.2025 10:00,1,{TAIL}\n".encode(),
        "changed.csv": CSV_HEADER.encode(),
    }
    put(f"{out_dir}/extracts", files)
    manifest = [(n, len(c), hashlib.sha256(c if n != "changed.csv" else b"").hexdigest(), c.count(b"\n") + (c[-1:] != b"\n")) for n, c in files.items()]
    spark.createDataFrame(manifest, "file_name string, expected_bytes bigint, expected_sha256 string, expected_lines bigint").write.parquet(
        f"{out_dir}/data/file_manifest.parquet"
    )
    for new in (1, 0):
        report = jobs.extract_history_load(spark, f"{out_dir}/data", f"{out_dir}/history", f"{out_dir}/extracts", date_format="dd.MM.yyyy HH:mm")
        assert {tuple(r) for r in report.collect()} == {
            ("one.csv", "loaded", 2, 0, new), ("two.csv", "loaded", 1, 1, 0), ("changed.csv", "changed", 0, 0, 0)
        }
    assert [r.InvoiceNo for r in spark.read.parquet(f"{out_dir}/history/added_lines").collect()] == ["2"]
    assert {n: open(f"{out_dir}/extracts/{n}", "rb").read() for n in files} == files
