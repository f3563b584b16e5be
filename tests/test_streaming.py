"""Streaming jobs stopped and restarted: copies landing later add nothing, totals stay exact."""

from __future__ import annotations

import datetime as dt
import tempfile

from helpers import HANDMADE, export_frame
from ledgerline.schema import LIST_FIELDS
from ledgerline.session import settings
from ledgerline.sources.tablestore import TableStore
from ledgerline.streaming import export_stream

FIRST = dt.datetime(2021, 3, 1, 9, 15)
SECOND = dt.datetime(2021, 3, 1, 11, 40)


def land(frame, folder, name):
    frame.coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_with_late_copy(spark):
    work = tempfile.mkdtemp(prefix="ledgerline-stream-")
    landing = f"{work}/landing"
    first = export_frame(spark, HANDMADE[:2], batch_id=1, received_at=FIRST)
    second = export_frame(spark, HANDMADE[2:], batch_id=2, received_at=SECOND)
    land(first, landing, "a")

    def run_all():
        stream = export_stream.read_landed_export(spark, landing + "/*", files_per_trigger=1)
        totals = export_stream.stream_customer_totals(stream, f"{work}/totals", f"{work}/ck1")
        stream = export_stream.read_landed_export(spark, landing + "/*", files_per_trigger=1)
        hourly = export_stream.stream_hourly_arrivals(
            stream, TableStore(spark, f"{work}/hourly"), f"{work}/ck2")
        stream = export_stream.read_landed_export(spark, landing + "/*", files_per_trigger=1)
        lines = export_stream.stream_distinct_lines(stream, f"{work}/lines", f"{work}/ck3")
        return totals, hourly, lines

    totals, hourly, lines = run_all()
    assert {r["Name"]: r["Positions"] for r in totals.collect()} == {
        "Anabela Reis": 3, "Ana de Sousa": 2}
    land(second, landing, "b")
    land(first, landing, "c")
    totals, hourly, lines = run_all()
    assert {r["Name"]: (r["Positions"], r["Units"], r["QuotedTotal"]) for r in totals.collect()} == {
        "Anabela Reis": (3, 4, 7.5), "Ana de Sousa": (2, 2, 15.89),
        "Liam O'Neil": (1, 2, 2.5), "Bo Lund": (2, 6, 10.0)}
    assert [(r["WindowStart"].hour, r["Batches"], r["Lines"], r["Positions"])
            for r in hourly.collect()] == [(9, 1, 2, 5), (11, 1, 2, 3)]
    assert lines.count() == 4


def test_batch_in_two_triggers_and_a_very_long_line(spark):
    work = tempfile.mkdtemp(prefix="ledgerline-stream-")
    # Made up: the second half of the batch holds orders from long before its arrival.
    recent = dict(HANDMADE[3], OrderDate="20210228;20210228")
    items = 2000
    old = dict(HANDMADE[2], **{field: ";".join([HANDMADE[2][field]] * items) for field in LIST_FIELDS})
    for name, line, line_no in (("a", recent, 1), ("b", old, 2)):
        land(export_frame(spark, [dict(line, line_no=line_no)], received_at=FIRST), f"{work}/landing", name)
        stream = export_stream.read_landed_export(spark, f"{work}/landing/*")
        daily = export_stream.stream_daily_region_sales(
            stream, TableStore(spark, f"{work}/daily"), f"{work}/ck1")
    assert daily.count() == 2
    stream = export_stream.read_landed_export(spark, f"{work}/landing/*")
    totals = export_stream.stream_customer_totals(stream, f"{work}/totals", f"{work}/ck2")
    assert {r["Name"]: (r["Positions"], r["QuotedTotal"]) for r in totals.collect()} == {
        "Bo Lund": (2, 10.0), "Liam O'Neil": (items, 2.5 * items)}


def test_seen_lines_are_kept_in_as_many_partitions_as_cores(spark, tmp_path):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    land(export_frame(spark, HANDMADE), str(tmp_path / "landing"), "a")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        stream = export_stream.read_landed_export(spark, str(tmp_path / "landing/*"))
        lines = export_stream.stream_distinct_lines(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert lines.count() == len(HANDMADE)
    kept = [part for part in (tmp_path / "checkpoint/state/0").iterdir() if part.name.isdigit()]
    assert len(kept) == min(60, max(8, spark.sparkContext.defaultParallelism))


def test_first_seen_customers_keep_lines_and_names_in_as_many_partitions_as_cores(spark, tmp_path):
    land(export_frame(spark, HANDMADE, received_at=FIRST), str(tmp_path / "landing"), "a")
    with settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        stream = export_stream.read_landed_export(spark, str(tmp_path / "landing/*"))
        seen = export_stream.stream_first_seen_customers(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert {row["Name"] for row in seen.collect()} == {line["Name"] for line in HANDMADE}
    for operator in (tmp_path / "checkpoint/state").iterdir():
        kept = [part for part in operator.iterdir() if part.name.isdigit()]
        assert len(kept) == min(60, max(8, spark.sparkContext.defaultParallelism))


def test_first_seen_customers_save_little_state_and_count_a_replayed_trigger_once(spark, tmp_path):
    first = export_frame(spark, HANDMADE[:2], batch_id=1, received_at=FIRST)
    land(first, str(tmp_path / "landing"), "a")
    land(export_frame(spark, HANDMADE[:3], batch_id=2, received_at=SECOND), str(tmp_path / "landing"), "b")
    land(first, str(tmp_path / "landing"), "c")

    def run():
        stream = export_stream.read_landed_export(spark, str(tmp_path / "landing/*"), files_per_trigger=1)
        seen = export_stream.stream_first_seen_customers(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return {row["Name"]: (row["FirstBatchID"], row["Lines"]) for row in seen.collect()}

    expected = {"Anabela Reis": (1, 2), "Ana de Sousa": (1, 2), "Liam O'Neil": (2, 1)}
    assert run() == expected
    state = tmp_path / "checkpoint/state"
    assert [operator.name for operator in state.iterdir()] == ["0"]
    assert list(state.glob("0/*/*.changelog"))
    # Stopped before its last trigger that brought lines was recorded as done.
    for commit in ("1", ".1.crc", "2", ".2.crc"):
        (tmp_path / "checkpoint/commits" / commit).unlink(missing_ok=True)
    for entry in ("2", ".2.crc"):
        (tmp_path / "checkpoint/offsets" / entry).unlink(missing_ok=True)
    assert run() == expected
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() > written.distinct().count()


def test_merges_of_a_stream_adapt_their_plans(spark, tmp_path, monkeypatch):
    adaptive = []
    monkeypatch.setattr(export_stream.merge, "merge_lines", lambda lines, store: adaptive.append(
        (lines.count(), lines.sparkSession.conf.get("spark.sql.adaptive.enabled"))))
    land(export_frame(spark, HANDMADE), str(tmp_path / "landing"), "a")
    stream = export_stream.read_landed_export(spark, str(tmp_path / "landing/*"))
    export_stream.stream_merge(stream, TableStore(spark, str(tmp_path / "store")), str(tmp_path / "checkpoint"))
    assert adaptive == [(len(HANDMADE), "true")]
