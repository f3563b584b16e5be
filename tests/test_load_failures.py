"""A load that cannot build clean tables publishes nothing; rejected lines are kept whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import  new_store
from ledgerline import jobs
from ledgerline.schema import EXPORT_FIELDS


def test_quarantine_holds_whole_unchanged_lines(spark, data_dir):
    folder = f"{data_dir}/odd"
    out = new_store(spark)
    reasons = jobs.validate_export(spark, folder, output=out.root)
    quarantine = out.read("export_quarantine")
    assert quarantine.count() == reasons.count() > 0
    raw = spark.read.parquet(f"{folder}/export_lines.parquet").dropDuplicates(
        ["batch_id", "line_no"])
    columns = ["batch_id", "line_no", *EXPORT_FIELDS]
    kept = quarantine.select(*columns)
    assert kept.exceptAll(raw.select(*columns)).count() == 0
    assert quarantine.where(F.col("Reason").isNull()).count() == 0
