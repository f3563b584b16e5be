"""The document operators applied to a folder of tables.

Each job reads whole tables (``{folder}/documents.parquet`` and, to learn from,
``{folder}/labels.parquet``) and returns one row per document or per piece of one.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    language_id, line_dedup, packing, quality_classifier, quality_rules, repeated_passages, secret_scan,
    simhash, source_mixing, token_alignment, toxicity, vector_codes, winnowing,
)

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share_of_ids(parts: int, chosen: int) -> Column:
    """Whether a document belongs to the fixed share held out from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == chosen, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its passages of 200 bytes or more that recur."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents that name one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", _share_of_ids(4, 2))
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes that weighs sources 5, 2 and 1 in turn."""
    return source_mixing.mix_by_source(
        _table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most_epochs=2)


def _labelled(spark: SparkSession, folder: str, docs: DataFrame, label: str) -> DataFrame:
    labels = _table(spark, folder, "labels").select("doc_id", label)
    return docs.where(~F.col("held_out")).join(labels, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text") \
        .withColumn("held_out", _share_of_ids(3, 1))
    weights = quality_classifier.fit_quality_model(_labelled(spark, folder, docs, "quality"))
    return quality_classifier.score_quality(docs, weights).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text") \
        .withColumn("held_out", _share_of_ids(3, 1))
    model = toxicity.fit_toxicity_model(_labelled(spark, folder, docs, "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "abusive_terms", "quoted_terms")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document: by pattern, and by how random a string looks."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_random_string_model(docs))
    counts = [secret_scan.number_of("base_spans", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(secret_scan.spans_text("base_spans"), 256).alias("base_sha256"),
                        secret_scan.spans_text("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of a version half rewritten from the next."""
    return winnowing.compare_with_next(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as definition:
        return packing.pack_documents(_table(spark, folder, "documents"), definition.read())


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether fixed and learned quality rules keep it."""
    return quality_rules.judge_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight hex-coded parts, with its error and that of all vectors of its label."""
    codes = vector_codes.compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    by_label = codes.rows.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(number) for book in codes.codebooks for number in book.ravel().tolist())
    return codes.rows.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    paths = [os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]
    with open(paths[0], encoding="utf-8") as definition, open(paths[1], "rb") as model:
        return token_alignment.align_tokens(_table(spark, folder, "documents"), definition.read(), model.read())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents share."""
    left = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
