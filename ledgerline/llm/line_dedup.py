"""Lines that many documents share, such as menus and footers, kept in one document only.

Lines are compared without white space at their ends and without the case of
A to Z.  Each long enough line becomes a row of a hash, its document and its
position; documents are counted per hash, so a line that a third of all
documents hold costs one partial count per task.  Only positions travel back
to the documents, whose texts are put together again without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(bare) == F.length(bare)  # all ASCII, where lower() does the same faster
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _without(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without the lines at the given positions."""
    for text, positions in texts:
        left = []
        for own, dropped in zip(text.to_pylist(), positions.to_pylist()):
            if dropped:
                gone = set(dropped)
                own = "\n".join(line for at, line in enumerate(own.split("\n")) if at not in gone)
            left.append(own)
        yield pa.array(left, pa.string())


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS,
                        least_documents: int = LEAST_DOCUMENTS, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` with texts that lack the lines of at least ``least_documents`` documents.

    Lines whose key has ``least_chars`` code points or more count; the document
    with the largest id keeps all its lines.  Adds ``n_lines`` (before) and
    ``n_dropped``, replacing columns of those names.  A null text stays null and
    has one empty line.  Rows that share an id, or have none, are one document.
    """
    key = line_key(F.col("line"))
    lines = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
        F.posexplode(F.split(text_column, "\n", -1)).alias("at", "line"),
    ).where(F.length(key) >= least_chars).select(
        "id", "version", "at", F.xxhash64(key).alias("key"), F.hash(key).alias("key_too"))
    shared = (
        lines.groupBy("key", "key_too", "id").agg(F.lit(1).alias("one"))
        .groupBy("key", "key_too").agg(F.count("one").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
        .select(F.struct("key", "key_too").alias("shared_key"), "keeper")
    )
    # Joined on another expression than the counts are grouped by: the lines are
    # dealt out anew, and Spark splits the partition of a very common one.
    dropped = (
        lines.join(shared, F.struct("key", "key_too") == F.col("shared_key"))
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "version").agg(F.collect_set("at").alias("positions"))
    )
    held = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("own_id"),
                       F.xxhash64(text_column).alias("own_version"))
    joined = held.join(dropped, (F.col("own_version") == F.col("version"))
                       & F.col("own_id").eqNullSafe(F.col("id")), "left")
    text = F.col(f"row.`{text_column}`")
    rest = [F.col(f"row.`{name}`").alias(name) for name in docs.columns
            if name not in (text_column, "n_lines", "n_dropped")]
    return joined.select(
        *rest, F.arrow_udf(_without, "string")(text, "positions").alias(text_column),
        F.coalesce(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(1))
        .cast("bigint").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("bigint").alias("n_dropped"),
    ).select(*[name for name in docs.columns if name not in ("n_lines", "n_dropped")],
             "n_lines", "n_dropped")
