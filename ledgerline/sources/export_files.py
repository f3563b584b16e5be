"""Reading landed export text files line by line, malformed lines included.

Unlike ``read_export_text``, which fails on a line with a missing field, this
reader keeps such lines for the quarantine, and a folder per batch
(``batch_id=N``) gives its files their batch ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.schema import EXPORT_FIELDS
from ledgerline.session import settings
from ledgerline.sources.export import EXPORT_COLUMNS

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ROW, _BLOCK = "_row", ["_file", "_block"]


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Export lines of headered, unquoted, tab-separated UTF-8 files, with the export's columns.

    White space at both ends of a line is dropped and blank lines are skipped.
    Fields bind by each file's own header.  A line without exactly eleven
    fields comes back with its whole text as Name and no other field, which
    validation rejects as a short line.  ``line_no`` rises through a batch's
    files in order of path; ``received_at`` is the time a file was written.
    Files outside ``batch_id=N`` folders get an ID from that time and their path.

    Lines are numbered from counts per block of a file, so they are neither
    sorted nor moved for it.
    """
    # Folders are listed by up to 10,000 tasks otherwise, of one or two batches each.
    with settings(spark, {_LISTING_TASKS: str(4 * spark.sparkContext.defaultParallelism)}):
        raw = spark.read.text(path)
    written = F.col("_metadata.file_modification_time")
    file = F.col("_metadata.file_path")
    batch = (F.col("batch_id") if "batch_id" in raw.columns else
             F.shiftleft(F.unix_millis(written), 20) + F.pmod(F.xxhash64(file), F.lit(1 << 20)))
    lines = raw.select(
        batch.cast("bigint").alias("batch_id"), written.alias("received_at"), file.alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.regexp_replace("value", r"(?U)^\s+|\s+$", "").alias("_text"),
    ).where(F.col("_text") != "").withColumn(_ROW, F.monotonically_increasing_id())

    named = F.array_sort(F.split("_text", "\t")) == F.array(*map(F.lit, sorted(EXPORT_FIELDS)))
    blocks = lines.groupBy("batch_id", *_BLOCK).agg(
        F.min(_ROW).alias("_from"), F.count(F.lit(1)).alias("_n"),
        F.get(F.collect_list(F.when(named, F.col("_text"))), F.lit(0)).alias("_own"))
    earlier = Window.partitionBy("batch_id").orderBy(*_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    header = F.first("_own").over(Window.partitionBy("_file").orderBy("_block"))
    blocks = blocks.select(
        *_BLOCK, "_from", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(header, F.raise_error(F.concat(F.lit("no export header in "), "_file")))
        .alias("_header"))

    values, names = F.split("_text", "\t"), F.split("_header", "\t")
    whole = F.size(values) == len(EXPORT_FIELDS)
    fields = {name: F.when(whole, F.element_at(values, F.array_position(names, name).cast("int")))
              for name in EXPORT_FIELDS}
    fields["Name"] = F.coalesce(fields["Name"], F.col("_text"))
    is_header = (F.col("_block") == 0) & (F.col(_ROW) == F.col("_from"))
    return lines.join(blocks, _BLOCK).where(~is_header).select(
        "batch_id", (F.col("_before") + F.col(_ROW) - F.col("_from")).alias("line_no"), "received_at",
        *[value.alias(name) for name, value in fields.items()]).select(*EXPORT_COLUMNS)
