"""A training mix with target token shares by source.

Each source's target is its weight's share of the whole budget, at most
``most_epochs`` times the source's own size; what that leaves over goes to the
other sources by weight.  A source first enters whole, as often as its target
allows.  The rest of the target is filled by Efraimidis-Spirakis sampling:
documents in the order of an exponential key divided by their quality weight,
up to the token budget, the last one in part.

A source may hold most of the rows.  Its prefix sums therefore run over ranges
of about equal numbers of rows, whatever their source or quality, and each range
starts from the sum of those before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hot_keys import join_spread
from ledgerline.operators.ordering import assign_ordered_ids, ordered_offsets
from ledgerline.session import checkpoint_dir


def _measured(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """(id, source, print, size, quality): words between white space and the share of distinct ones."""
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes, quality = [], []
            for text in column:
                words = text.as_py().split() if text.is_valid else []
                sizes.append(len(words))
                quality.append(max(0.05, len(set(words)) / len(words)) if words else 1.0)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(quality, pa.float64())], ["size", "quality"])

    measured = F.arrow_udf(measure, "size bigint, quality double")
    return docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.xxhash64(F.col(text_column)).alias("print"), measured(F.col(text_column).cast("binary")).alias("m"),
    ).select("id", "source", "print", "m.size", "m.quality")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most_epochs: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources weigh ``weights`` in turn, by code point and null last.  Only sums leave the cluster.
    """
    order = [F.col("source").isNull(), F.col("source")]
    numbered = assign_ordered_ids(sources, order, "place", start=0)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("place") % len(weights) + 1).cast("int"))
    weighed = numbered.select("source", "source_size", weight.alias("weight"),
                              (F.col("source_size") * float(most_epochs)).alias("most")).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    budget, level, full = share * total, 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        now, spent, left = weighed.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("most"))),
            F.sum(F.when(~capped, F.col("weight")))).first()
        if now == full or not left:
            break
        full, level = now, (budget - (spent or 0.0)) / left
    return weighed.select("source", "source_size",
                          F.least("most", F.col("weight") * level).alias("target"))


def take_from_sources(docs: DataFrame, weights: Sequence[float], share: float, most_epochs: float,
                      id_column: str, text_column: str, source_column: str, seed: int = 0) -> DataFrame:
    """(id, source, print, rows, size, source_size, target, taken) of every different document.

    ``print`` is the text's hash.  Rows equal in id, source and text are one
    document with that many ``rows``, and ``taken`` words of each.
    """
    checkpoint_dir(docs.sparkSession)
    items = _measured(docs, id_column, text_column, source_column).groupBy("id", "source", "print").agg(
        F.count("*").alias("rows"), F.first("size").alias("size"), F.first("quality").alias("quality"))
    even = (F.pmod(F.xxhash64("id", "print", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = items.select("id", "source", "print", "rows", "size", (F.col("size") * F.col("rows")).alias("words"),
                         (-F.log(even) / F.col("quality")).alias("key"))
    placed = ordered_offsets(keyed, ["source", "key", "id", "print"], "words", "before").checkpoint()
    totals = placed.groupBy("source").agg(F.sum("words").alias("source_size"), F.min("before").alias("start"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    goals = targets.withColumn("epochs", epochs).withColumn(
        "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
    starts = totals.select(F.col("source").alias("of"), "start")
    goals = goals.join(starts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    left = F.floor((F.col("budget") - F.col("before") + F.col("start")) / F.col("rows"))
    return join_spread(placed, goals, "source", ["id", "print"]).select(
        "id", "source", "print", "rows", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("bigint").alias("taken"))


def mix_by_source(docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0,
                  most_epochs: float = 2, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source", seed: int = 0) -> DataFrame:
    """(id, size, source_size, target, taken) of every row: words it has and words the mix takes.

    Sizes count words between white space; a null text has none.  A null
    source is a source of its own.  Different texts that share an id, or have
    none, are drawn apart; rows equal in id, source and text are taken alike.
    The same rows and seed give the same mix.
    """
    taken = take_from_sources(docs, weights, share, most_epochs, id_column, text_column, source_column, seed)
    return taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0,
                    most_epochs: float = 2, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken.

    A document taken in part is cut after the words taken, with single spaces
    between them; one without words stays once.  All other columns stay as they
    are, whatever their names.
    """
    taken = take_from_sources(docs, weights, share, most_epochs, id_column, text_column, source_column, seed) \
        .select("id", "source", "print", "size", "taken")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("own_id"),
                       F.col(source_column).alias("own_source"), F.xxhash64(F.col(text_column)).alias("own_print"))
    met = (F.col("own_print") == F.col("print")) & F.col("own_id").eqNullSafe(F.col("id")) \
        & F.col("own_source").eqNullSafe(F.col("source"))
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    copies = rows.join(taken, met).select("row", F.explode(F.concat(
        F.array_repeat(F.lit(0), whole), F.array_repeat(rest, (rest > 0).cast("int")))).alias("words"))
    text = F.col("row")[text_column]
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "")
    cut = F.when(F.col("words") > 0, F.array_join(F.slice(words, 1, F.col("words")), " ")).otherwise(text)
    return copies.select(*((cut if name == text_column else F.col("row")[name]).alias(name) for name in docs.columns))
