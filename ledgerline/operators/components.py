"""Connected components of rows linked through shared keys.

Rows sharing a key value are linked; groups are the connected sets under
any chain of links.  Instead of emitting every pair of rows that share a key
(quadratic in a popular key), each row belongs to its keys and labels flow
through them: every key takes the smallest label among its rows, every row
the smallest label among its keys.  Both steps are combinable ``min``
aggregations, so a key held by a large share of the rows costs one partial
row per task.  After as many rounds as the longest chain, no label changes
and each row's label is the smallest member ID of its component.  The
labels are checkpointed every round, so lineage stays short and a lost
executor replays one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def connected_components(membership: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) with component = the smallest node ID of its component.

    ``membership`` has one row per (node, key); nodes without keys must be
    given a key of their own (or any unique key) to appear in the result.
    """
    checkpoint_dir(membership.sparkSession)
    edges = membership.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_min, "key").groupBy("node").agg(
            F.min("key_label").alias("offer"))
        hooked = labels.join(offered, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("offer", "label")).alias("hooked"))
        # Pointer jumping: a row's new label may itself carry a smaller label.
        jumps = hooked.select(F.col("node").alias("hooked"), F.col("hooked").alias("jump"))
        updated = hooked.join(jumps, "hooked", "left").select(
            "node", F.least("hooked", F.coalesce("jump", "hooked")).alias("new_label"), "label")
        updated = updated.select(
            "node", F.col("new_label").alias("label"),
            (F.col("new_label") < F.col("label")).alias("_changed"))
        updated = updated.checkpoint(eager=True)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
