"""The stages from documents to packed sequences, each on all that the one before it kept."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import secret_scan, simhash


def test_stages_keep_columns_and_their_decisions_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    made, docs = {}, documents
    for name, stage in corpus_pipeline.STAGES:
        docs = made[name] = stage(spark, docs, folder).checkpoint()
        if name != "packing":
            assert docs.columns == documents.columns
    assert 0 < made["language ID"].count() < documents.count()
    assert made["language ID"].where("text is null").count() == 0
    single = made["near duplicates"].where("doc_id is not null")
    groups = simhash.near_duplicate_groups(single)
    assert groups.groupBy("component_id", "fingerprint").count().where("count > 1").count() == 0
    redacted = made["secret scan"]
    assert redacted.count() == made["near duplicates"].count()
    assert secret_scan.find_secrets(redacted, None).where(F.size("spans") > 0).count() == 0
    placed = collections.defaultdict(list)
    for row in made["packing"].collect():
        placed[row["sequence_id"]].append((row["offset"], row["length"]))
    assert placed
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
