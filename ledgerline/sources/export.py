"""Reading the landed wide export.

The export is landed either as a Parquet table (``export_lines``: batch,
line number, arrival time and the eleven text fields) or as headered,
tab-separated text files.  Both bind fields by header name, never by
position, and keep text exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordering import assign_ordered_ids
from ledgerline.schema import EXPORT_FIELDS, EXPORT_LINES

LINE_KEY = ("batch_id", "line_no")
EXPORT_COLUMNS = ("batch_id", "line_no", "received_at", *EXPORT_FIELDS)


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a landed export table (Parquet) with its fixed schema, columns bound by name."""
    return spark.read.schema(EXPORT_LINES).parquet(path)


def read_export_text(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """Scan headered, unquoted, tab-separated export text files.

    Fields bind by header name, so reordered columns read the same.  An empty
    field reads as '' (not null), a short line fails the scan, blank lines are
    skipped, each line is stripped of white space at both ends (a tab there
    is a field separator, so it makes the line malformed instead), and
    ``line_no`` is the 1-based line position inside each file (file, then
    split start, then row order within the split).
    """
    raw = (
        spark.read.options(sep="\t", header=True, quote="", escape="", mode="FAILFAST",
                           emptyValue="", nullValue="\u0000", ignoreLeadingWhiteSpace=False,
                           ignoreTrailingWhiteSpace=False, enforceSchema=False)
        .csv(path)
    )
    missing = [f for f in EXPORT_FIELDS if f not in raw.columns]
    if missing:
        raise ValueError(f"export header lacks fields: {missing}")
    # Spark reads an empty unquoted field as null; short lines already fail
    # the scan, so a null here is always an empty field and becomes ''.
    tagged = raw.select(
        *[F.coalesce(F.col(f"`{f}`"), F.lit("")).alias(f) for f in EXPORT_FIELDS],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_written"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    # Each line is stripped of white space at both ends: the leading white
    # space of the file's first column and the trailing white space (a CR
    # left by CRLF line ends included) of its last column.
    first, last = raw.columns[0], raw.columns[-1]
    if first in EXPORT_FIELDS:
        tagged = tagged.withColumn(first, F.regexp_replace(first, r"^\s+", ""))
    if last in EXPORT_FIELDS:
        tagged = tagged.withColumn(last, F.regexp_replace(last, r"\s+$", ""))
    numbered = assign_ordered_ids(tagged, ["_file", "_block", "_seq"], "_line")
    # A file's batch ID is the time it was written and a hash of its path: the
    # same in every read, in order of arrival, and never that of another file.
    file_batch = F.shiftleft(F.unix_millis("_written"), 20) + F.pmod(F.xxhash64("_file"), F.lit(1 << 20))
    first_line = numbered.groupBy("_file").agg(F.min("_line").alias("_first"))
    return (
        numbered.join(first_line, "_file")
        .select(
            (F.lit(batch_id).cast("bigint") if batch_id is not None
             else file_batch).alias("batch_id"),
            (F.col("_line") - F.col("_first") + 1).alias("line_no"),
            F.current_timestamp().alias("received_at"),
            *EXPORT_FIELDS,
        )
    )


def dedup_export_lines(lines: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): copies of a double-landed batch count once.

    Copies are exact, so which one survives does not matter; lines with equal
    content but another key all stay.
    """
    return lines.dropDuplicates(list(LINE_KEY)).select(*EXPORT_COLUMNS)


def read_wide_export(lines: DataFrame) -> DataFrame:
    """Distinct export lines with ``LineOrder`` 1..N in (batch_id, line_no) order.

    Only the narrow key columns go through the range exchange that numbers
    them; the wide lines keep the hash partitioning of the de-duplication and
    are joined to their numbers on the key.
    """
    distinct = dedup_export_lines(lines)
    numbered = assign_ordered_ids(distinct.select(*LINE_KEY), list(LINE_KEY), "LineOrder")
    return distinct.join(numbered, list(LINE_KEY)).select("LineOrder", *EXPORT_COLUMNS)
