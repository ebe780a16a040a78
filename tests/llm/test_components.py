"""Connected components, and what finding them leaves on disk."""

import time
from pathlib import Path

from patronage.llm.components import connected


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in disk.localDirs() for f in Path(str(folder)).rglob("shuffle_*")}


def test_rounds_leave_no_shuffle_files(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20) if k != 9], "a long, b long")
    before = shuffle_files(spark)
    found = connected(links)
    until = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert {r.node: r.component for r in found.collect()} == {k: 0 if k < 10 else 10 for k in range(21)}
