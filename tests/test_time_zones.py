"""Arrival dates are UTC calendar dates whatever the session time zone is."""

from __future__ import annotations

from ledgerline import jobs


def test_late_batches_do_not_depend_on_the_session_time_zone(spark, data_dir):
    folder = f"{data_dir}/odd"
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = [(r["batch_id"], r["LatePositions"], r["Positions"], r["OldestOrderDate"])
               for r in jobs.late_export_batches(spark, folder).collect()]
        spark.conf.set(key, "Pacific/Kiritimati")
        far_east = [(r["batch_id"], r["LatePositions"], r["Positions"], r["OldestOrderDate"])
                    for r in jobs.late_export_batches(spark, folder).collect()]
    finally:
        spark.conf.set(key, before)
    assert utc and utc == far_east
