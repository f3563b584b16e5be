"""Natural-key lookups and foreign-key resolution.

A lookup maps a natural key to one surrogate ID, the highest when the key
repeats, so joining through it never multiplies rows.  Resolution is a left
join that raises on an unknown key instead of silently dropping the row.
Join strategy is left to Catalyst and AQE, which broadcast a side only when
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_lookup(table: DataFrame, key: Column | str, key_name: str, id_column: str) -> DataFrame:
    """One row per natural key with the highest ID among rows holding it."""
    key = F.col(key) if isinstance(key, str) else key
    return table.groupBy(key.alias(key_name)).agg(F.max(id_column).alias(id_column))


def resolve_foreign_key(df: DataFrame, lookup: DataFrame, on: str, id_column: str,
                        what: str | None = None) -> DataFrame:
    """Attach ``id_column`` from ``lookup`` by ``on``; an unknown key fails the job."""
    what = what or on
    joined = df.join(lookup.select(on, id_column), on, "left")
    message = F.concat(F.lit(f"unknown {what}: "), F.coalesce(F.col(on).cast("string"), F.lit("NULL")))
    return joined.withColumn(id_column, F.coalesce(F.col(id_column), F.raise_error(message)))
