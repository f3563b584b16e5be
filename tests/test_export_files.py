"""Export text files read line by line, and a store's files joined."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import HANDMADE, export_frame, new_store
from ledgerline.plans import merge
from ledgerline.schema import EXPORT_FIELDS
from ledgerline.sources.export_files import read_export_files
from ledgerline.sources.tablestore import compact_tables


def land(files: dict[str, list[str]]) -> str:
    folder = tempfile.mkdtemp(prefix="ledgerline-files-")
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
    return folder


def lines_of(rows, fields=EXPORT_FIELDS) -> list[str]:
    return ["\t".join(fields)] + ["\t".join(row[f] for f in fields) for row in rows]


def test_files_of_two_batches_with_broken_lines(spark):
    second = lines_of(HANDMADE[2:], list(reversed(EXPORT_FIELDS)))
    second[1] = f"  {second[1]} \r"  # white space at both ends
    second.insert(2, "   ")  # blank
    second.insert(3, "too\tshort")
    second.append(second[-1] + "\textra")
    folder = land({"batch_id=20/a.txt": second, "batch_id=3/b.txt": lines_of(HANDMADE[:2])})
    found = read_export_files(spark, folder).orderBy("batch_id", "line_no").collect()
    assert [(r["batch_id"], r["line_no"]) for r in found] == [(3, 1), (3, 2), (20, 1), (20, 2), (20, 3), (20, 4)]
    whole = [r for r in found if r["OrderDate"] is not None]
    assert [{f: r[f] for f in EXPORT_FIELDS} for r in whole] == HANDMADE
    assert [r["Name"].split("\t")[0] for r in found if r["OrderDate"] is None][0] == "too"


def test_a_file_without_header_fails(spark):
    folder = land({"batch_id=1/a.txt": lines_of(HANDMADE)[1:]})
    with pytest.raises(Exception, match="no export header"):
        read_export_files(spark, folder).collect()


def test_compaction_changes_no_row_and_later_merges_go_on(spark):
    store = new_store(spark)
    for batch, line in enumerate(HANDMADE[:3], start=1):
        merge.merge_lines(export_frame(spark, [line], batch_id=batch), store)
    before = {name: sorted(map(repr, store.read(name).collect())) for name in store.tables()}
    compact_tables(store)
    assert {name: sorted(map(repr, store.read(name).collect())) for name in store.tables()} == before
    assert all(len(store.read(name).inputFiles()) == 1 for name in store.tables())
    assert merge.merge_lines(export_frame(spark, [HANDMADE[0]], batch_id=1), store).count() == 0
    added = merge.merge_lines(export_frame(spark, [HANDMADE[3]], batch_id=4), store).collect()
    ids = [r["OrderID"] for r in store.read("shop_order_details").collect()]
    assert added and len(ids) == len(set(ids)) == max(ids)


def test_highest_ids_follow_commits_and_replacements(spark):
    store = new_store(spark)
    frame = lambda *ids: spark.createDataFrame([(i,) for i in ids], "ID bigint")
    store.commit(replace={"t": frame()})
    assert store.highest({"t": "ID"}) == {"t": 0}
    store.commit(append={"t": frame(5, 9)})
    assert store.highest({"t": "ID"}) == {"t": 9}
    store.commit(append={"t": frame(7)})
    assert store.highest({"t": "ID"}) == {"t": 9}
    store.commit(replace={"t": frame(2)})
    assert store.highest({"t": "ID"}) == {"t": 2}


def test_many_batch_folders_are_listed_in_few_tasks(spark):
    context, batches = spark.sparkContext, 4 * spark.sparkContext.defaultParallelism + 8
    folder = land({f"batch_id={batch}/a.txt": lines_of(HANDMADE[:1]) for batch in range(1, batches + 1)})
    context.setJobGroup("listing", "list export folders")
    try:
        found = read_export_files(spark, folder)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) < batches
    assert found.count() == batches
