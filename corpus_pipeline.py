"""From crawled documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the documents that go on; the last returns
the packed pieces.  ``run`` applies all stages to a folder's documents and
writes each result into the shared checkpoint folder, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language_id, packing, secret_scan, simhash, source_mixing
from ledgerline.llm.jobs import TOKENIZER_FILE
from ledgerline.sources.tablestore import scratch_folder

LEAST_LANGUAGE_SCORE = 0.5


def _recounted(changed: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their text now has."""
    return changed.withColumn("n_chars", F.length("text").cast(changed.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that no known language is likely for."""
    model = language_id.fit_language_model(docs)
    named = language_id.predict_language(docs, model, prediction="_lang", score="_score")
    known = (F.col("_lang") != language_id.UNDETERMINED) & (F.col("_score") >= LEAST_LANGUAGE_SCORE)
    return named.where(known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=3)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return _recounted(secret_scan.redact_secrets(docs, secret_scan.fit_random_string_model(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source's documents to its target share of words."""
    return _recounted(source_mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most_epochs=2))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as definition:
        return packing.pack_documents(docs, definition.read())


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_credentials),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of ``{sf_dir}/documents.parquet`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        written = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
