"""Gap-free ordered numbering and ranking without a single-partition window.

A global ``row_number()`` or ``rank()`` with no PARTITION BY pulls every row
into one task.  Instead the rows are range-partitioned on the sort key (equal
keys always land in the same range), sorted inside each range and tagged with
``monotonically_increasing_id`` (range index in the upper bits, position in
the lower 33 bits).  The tagged rows are checkpointed so the sampled range
bounds are fixed once and survive executor loss, then each range's row count
becomes a running offset over at most ``spark.sql.shuffle.partitions`` rows.

Callers pass narrow frames (keys and a weight); wide rows are joined back on
their key afterwards so the range exchange moves only a few bytes per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

_TAG = "_range_tag"
_PID = "_range_id"
_LOCAL = "_range_pos"
_LOCAL_BITS = 33


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ranged(df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    # No explicit partition count: AQE may merge adjacent ranges to its
    # target size, which keeps both the order and the per-range offsets valid.
    tagged = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_TAG, F.monotonically_increasing_id())
    )
    tagged = tagged.checkpoint(eager=True)
    return (
        tagged.withColumn(_PID, F.shiftright(F.col(_TAG), _LOCAL_BITS))
        .withColumn(_LOCAL, F.col(_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop(_TAG)
    )


def _range_offsets(counts: DataFrame, value: str, out: str) -> DataFrame:
    # One row per range: bounded by the shuffle partition count, so an
    # unpartitioned window over it is a few hundred rows at most.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PID, F.coalesce(F.sum(value).over(before), F.lit(0)).alias(out))


def assign_ordered_ids(df: DataFrame, order_by: Sequence[Column | str], id_column: str,
                       start: int = 1) -> DataFrame:
    """Number rows start..start+N-1 without gaps in ``order_by`` order.

    ``order_by`` must be a total order (no two rows equal on it); then the
    numbers do not depend on how the input is partitioned.
    """
    keys = [_as_col(c) for c in order_by]
    ranged = _ranged(df, keys)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _range_offsets(counts, "_n", "_offset")
    numbered = ranged.join(F.broadcast(offsets), _PID)
    return numbered.withColumn(
        id_column, (F.col("_offset") + F.col(_LOCAL) + F.lit(start)).cast("bigint")
    ).drop(_PID, _LOCAL, "_offset")


def ordered_offsets(df: DataFrame, order_by: Sequence[Column | str], weight: str,
                    out_column: str) -> DataFrame:
    """Add ``out_column`` = the sum of ``weight`` over all rows strictly before each row.

    Used to give every list position of an export line a gap-free global
    number from line-level counts, without exploding the lines first.
    """
    keys = [_as_col(c) for c in order_by]
    ranged = _ranged(df, keys)
    totals = ranged.groupBy(_PID).agg(F.sum(weight).alias("_w"))
    offsets = _range_offsets(totals, "_w", "_offset")
    in_range = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    local_before = F.coalesce(F.sum(weight).over(in_range), F.lit(0))
    with_local = ranged.withColumn("_local_before", local_before)
    return (
        with_local.join(F.broadcast(offsets), _PID)
        .withColumn(out_column, (F.col("_offset") + F.col("_local_before")).cast("bigint"))
        .drop(_PID, _LOCAL, "_offset", "_local_before")
    )


def rank_within(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                out_column: str, descending: bool = True) -> DataFrame:
    """Competition rank (ties share, next rank skips) of rows inside each group.

    Equivalent to ``rank() OVER (PARTITION BY group ORDER BY value DESC)``,
    nulls last, but nothing forces a large group or a long run of equal
    values into one task: a hash of the row breaks ties in the range key, so
    equal values spread over several ranges.  Each row gets its 1-based
    position in its group from per-range counts; a tie then takes the
    smallest position of its run, found with a combinable ``min`` per
    (group, value) and joined back null-safely.
    """
    if descending:
        sort_vals = [F.col(c).desc_nulls_last() for c in value_cols]
    else:
        sort_vals = [F.col(c).asc_nulls_last() for c in value_cols]
    tagged = df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
    keys = [F.col(c).asc() for c in group_cols] + sort_vals + [F.col("_tie").asc()]
    ranged = _ranged(tagged, keys)
    counts = ranged.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first"))
    earlier = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy(
        _PID).rowsBetween(Window.unboundedPreceding, -1)
    prior = counts.select(_PID, *group_cols, "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prior"))
    positioned = ranged.join(prior, [_PID, *group_cols]).withColumn(
        "_pos", F.col("_prior") + F.col(_LOCAL) - F.col("_first") + 1)
    tie_keys = [*group_cols, *value_cols]
    firsts = positioned.groupBy(*tie_keys).agg(F.min("_pos").alias(out_column))
    left, right = positioned.alias("_l"), firsts.alias("_r")
    condition = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in tie_keys]
    joined = left.join(right, condition)
    return joined.select(*[F.col(f"_l.{c}") for c in df.columns],
                         F.col(f"_r.{out_column}").cast("bigint").alias(out_column))
