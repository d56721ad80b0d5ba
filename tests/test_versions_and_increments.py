"""Tables that grow by loads, and an audit that reads each file once."""

from __future__ import annotations

import os
import tempfile

from bakeline.sources.store import TableStore, VersionedTable
from bakeline.sources.tables import path_exists
from bakeline.streaming import audit_stream
from tests.compare import rows_of_spark


def test_versions_switch_undo_and_expire(spark):
    store = TableStore(spark, namespace="versions_test")
    table = VersionedTable(store, "grown", keep=2)

    def ids() -> list[int]:
        return sorted(r[0] for r in spark.table("versions_test.grown").collect())

    table.publish(spark.range(0, 2), "a")
    table.undo()  # nothing to go back to
    table.publish(spark.range(2, 3), "b")
    assert ids() == [0, 1, 2]
    table.undo()
    assert ids() == [0, 1]
    undone = table.versions[-1]["folders"][-1]
    table = VersionedTable(store, "grown", keep=2)  # goes on after a restart
    table.publish(spark.range(5, 6), "c")
    assert ids() == [0, 1, 5] and [v["label"] for v in table.versions] == ["b", "c"]
    dropped = table.versions[-1]["folders"][-1]
    assert path_exists(spark, undone)  # written by another object
    table.publish(spark.range(6, 7), "d")
    table.undo()
    for label in "ef":
        table.publish(spark.range(7, 8), label)
    assert ids() == [0, 1, 5, 7, 7] and path_exists(spark, dropped)
    assert [v["label"] for v in table.versions] == ["e", "f"]


def test_audit_is_the_same_however_files_arrive(spark):
    # Made-up extracts: a repeated row and an orphan that a later file lists.
    head = "Machine,StartDateTime,EndDateTime,Duration,TotalBiscuitsMade,GoodMadeBiscuits,OEE_Category,Product"
    row = "M1 ,1/1/24 6:00,1/1/24 7:00,60,100,98,RUN (Running),Oat"
    files = {
        "fact_20240107_a.csv": [head, row, "M2,1/1/24 6:00,1/1/24 5:00,0,1,2,,Oat"], "fact_20240114_b.csv": [head, row],
        "machines_c.csv": ["Machine Name,Machine Type", "M1,x", "m1 ,y", "M2,"], "machines_d.csv": ["Machine Name,Machine Type", "M1,x,y"],
    }
    lines = {f: spark.createDataFrame([(f, i, t) for i, t in enumerate(texts, 1)], "file_name string, line_no long, line string") for f, texts in files.items()}
    store, results = TableStore(spark, namespace="audit_test"), []
    for batches in ([list(files)], [["fact_20240107_a.csv"], ["machines_c.csv", "fact_20240107_a.csv"], ["machines_d.csv", "fact_20240114_b.csv"]]):
        source, folder = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="audit-")
        for batch in batches:  # each run stops when it has caught up; the next one goes on
            for name in batch:
                lines[name].coalesce(1).write.mode("append").parquet(source)
            found = audit_stream.incremental_audit(spark, os.path.join(source, "*.parquet"), folder, store)
        results.append(sorted(rows_of_spark(found), key=str))
        assert results[-1] == sorted(rows_of_spark(store.read("incremental_audit")), key=str)
    assert results[0] == results[1]
    assert ("duplicates", "state_log", None, "duplicate_groups", None, 1) in results[0]
    assert ("duplicates", "machines", "machine_name", "repeated_key", "m1", 2) in results[0]
    assert not [r for r in results[0] if r[0] == "references" and r[2] == "machine"]
