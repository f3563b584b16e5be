"""Ordered numbering and ranking match a single-window answer under any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import assign_ordered_ids, ordered_offsets, rank_within


@pytest.fixture(scope="module", params=["coalesced", "many ranges"])
def values(spark, request):
    # Without coalescing every shuffle partition is its own range, so the
    # offsets between ranges are exercised even on small inputs.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true" if request.param == "coalesced" else "false")
    yield _values(spark)
    spark.conf.set(key, before)


def _values(spark):
    rng = random.Random(5)
    # Made-up rows: few groups, many ties, one group holding most rows.
    rows = [(i, rng.choice(["a", "a", "a", "b", "c"]), rng.randint(0, 30), rng.randint(1, 4))
            for i in range(600)]
    return spark.createDataFrame(rows, "id long, grp string, v long, w long")


def test_many_ranges_are_used(spark, values):
    from pyspark.sql.functions import spark_partition_id
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false":
        used = values.repartitionByRange("v", "id").select(spark_partition_id()).distinct().count()
        assert used > 1


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ids_are_gap_free_and_partition_independent(spark, values, parts):
    got = assign_ordered_ids(values.repartition(parts), ["v", "id"], "n").select("id", "n")
    expected = values.select("id", F.row_number().over(Window.orderBy("v", "id")).alias("n"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_offsets_are_running_sums(spark, values):
    got = ordered_offsets(values.repartition(5), ["id"], "w", "before").select("id", "before")
    upto = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = values.select("id", F.coalesce(F.sum("w").over(upto), F.lit(0)).alias("before"))
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("descending", [True, False])
def test_rank_within_groups_matches_window_rank(spark, values, descending):
    got = rank_within(values.repartition(4), ["grp"], ["v"], "r", descending=descending)
    order = F.col("v").desc() if descending else F.col("v").asc()
    expected = values.select("id", F.rank().over(Window.partitionBy("grp").orderBy(order)).alias("r"))
    assert sorted(got.select("id", "r").collect()) == sorted(expected.collect())


def test_global_rank_without_groups(spark, values):
    got = rank_within(values, [], ["v"], "r").select("id", "r")
    expected = values.select("id", F.rank().over(Window.orderBy(F.col("v").desc())).alias("r"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_rank_with_nulls_and_a_long_tie_run(spark):
    # Made-up values: most rows share one value, some are null (ranked last).
    rows = [(i, "g", 7 if i % 10 else (None if i % 20 == 0 else i)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, grp string, v long").repartition(6)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = sorted(rank_within(df, ["grp"], ["v"], "r").select("id", "r").collect())
    finally:
        spark.conf.set(key, before)
    expected = sorted(df.select("id", F.rank().over(
        Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())).alias("r")).collect())
    assert got == expected
