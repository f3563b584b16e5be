"""A join on keys of which one may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, facts: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each ``key``; nulls match.

    The rows of a key are dealt over parts by the hash of ``spread_by``, and each
    part that occurs gets its own copy of the facts, so no task needs all of
    them.  The parts are as many as the session's shuffle partitions.  ``rows``
    are read twice and should be stored.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(parts)))
    own = facts.withColumnRenamed(key, "_key")
    known = dealt.select(F.col(key).alias("_of"), F.col("_part").alias("_of_part")).distinct() \
        .join(own, F.col("_of").eqNullSafe(F.col("_key"))).drop("_key")
    return dealt.join(known, F.col(key).eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_of_part"))) \
        .drop("_part", "_of", "_of_part")
