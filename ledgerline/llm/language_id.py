"""Language of whole texts by sparse softmax regression on TF-IDF character n-grams.

Letters are folded to lower case and everything else to a space; the features
are hashed character bigrams and trigrams, weighted by their share of the text
and their inverse document frequency.  The model is fitted with
follow-the-regularised-leader and elastic-net penalties on a bounded sample
of labelled texts in which every language has its share, a fifth of which is
held back to calibrate the scores' temperature.  Document frequencies are
counted over all labelled texts.  Scoring a text is a sum of table lookups over all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import ftrl
from ledgerline.llm.text_arrays import byte_runs, code_points, fold_letters, sums_by_row

BUCKETS = 1 << 15
FEATURES = 2 * BUCKETS
TRAINING_TEXTS = 4000
LEAST_TEXTS = 50
SCALE = 30.0
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``weights`` (features, languages) include document frequencies; raw outputs are divided by ``heat``."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    heat: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature of the bigram and of the trigram at each code point, and the row bounds in them.

    The last feature number stands for n-grams that would leave their row.
    """
    points, bounds = code_points(data, bounds)
    letters = fold_letters(points)
    near = np.append(letters, np.zeros(2, np.uint32))
    pairs = near[:-2] * np.uint32(0x9E3779B1) + near[1:-1] * np.uint32(0x85EBCA77)
    triples = (pairs ^ (pairs >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + near[2:] * np.uint32(0x27D4EB2F)
    two = ((pairs * np.uint32(0x2C1B3C6D)) >> np.uint32(17)).astype(np.int32)
    three = ((triples * np.uint32(0x297A2D39)) >> np.uint32(17)).astype(np.int32) + BUCKETS
    ends = bounds[1:][bounds[1:] > 0]
    two[ends - 1] = three[ends - 1] = FEATURES
    three[ends[ends > 1] - 2] = FEATURES
    return two, three, bounds


def _counted(texts: DataFrame) -> DataFrame:
    """(label, features, shares) of labelled texts, as bytes of 32-bit numbers."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for _, _, data, bounds in byte_runs(batch.column(1)):
                two, three, bounds = _features(data, bounds)
                for low, high in zip(bounds[:-1], bounds[1:]):
                    own = np.concatenate((two[low:high], three[low:high]))
                    counts = np.bincount(own, minlength=FEATURES + 1)[:FEATURES]
                    at = np.flatnonzero(counts)
                    found.append(at.astype(np.int32).tobytes())
                    shares.append((counts[at] / max(1, high - low)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary()),
                 pa.array(shares, pa.binary())], ["label", "features", "shares"])

    return texts.mapInArrow(counted, "label string, features binary, shares binary")


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs; the last number is that of texts with any."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(FEATURES + 1, np.int64)
        seen = np.zeros(FEATURES + 1, bool)
        for batch in batches:
            for _, _, data, bounds in byte_runs(batch.column(0)):
                two, three, bounds = _features(data, bounds)
                for low, high in zip(bounds[:-1], bounds[1:]):
                    seen[two[low:high]] = seen[three[low:high]] = True
                    seen[FEATURES] = seen[:FEATURES].any()
                    at = np.flatnonzero(seen)
                    known[at] += 1
                    seen[at] = False
        at = np.flatnonzero(known)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(known[at])], ["feature", "texts"])

    found = texts.mapInArrow(counted, "feature bigint, texts bigint") \
        .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    known = np.zeros(FEATURES + 1, np.int64)
    known[found["feature"].to_numpy(np.int64)] = found["texts"]
    return known


def fit_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "lang", training_texts: int = TRAINING_TEXTS
                       ) -> LanguageModel:
    """Learn from about ``training_texts`` labelled texts, chosen by a hash of their id.

    A language that would have fewer than about ``LEAST_TEXTS`` among them gets
    that many on top, or all it has.  Rows with a null text or label are left
    out.  Without rows the model has no languages and predicts nothing.
    """
    usable = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
        F.col(text_column).alias("text"))
    sample = ftrl.sample_of_each(usable, F.col("id"), "label", training_texts, LEAST_TEXTS)
    rows = _counted(sample.select("label", "text")).toPandas()
    rows = rows[rows["features"].map(len) > 0]
    rows = rows.assign(features=[np.frombuffer(at, np.int32) for at in rows["features"]],
                       shares=[np.frombuffer(share, np.float32) for share in rows["shares"]])
    languages = sorted(rows["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0), 1.0)
    rows = rows.iloc[np.lexsort((rows["shares"].map(sum), rows["features"].map(len), rows["label"]))]
    known = _document_frequencies(usable.select("text"))
    rarity = np.log((1 + known[FEATURES]) / (1 + known[:FEATURES])) + 1
    labels = [languages.index(label) for label in rows["label"]]
    texts = [(at, share * rarity[at] * SCALE, label)
             for at, share, label in zip(rows["features"], rows["shares"], labels)]
    places = rows.groupby("label").cumcount().to_list()
    held = [i for i, place in enumerate(places) if place % 5 == 4]
    fitted = [row for row, place in zip(texts, places) if place % 5 != 4]
    weights = ftrl.fit(fitted, FEATURES, max(3, len(languages)))[:, :len(languages)]
    raw = np.array([values @ weights[at] + weights[-1] for at, values, _ in (texts[i] for i in held)])
    heat = ftrl.temperature(raw, np.array([labels[i] for i in held]))
    scaled = np.zeros((FEATURES + 1, len(languages)), np.float32)
    scaled[:FEATURES] = weights[:FEATURES] * (rarity * SCALE)[:, None]
    return LanguageModel(languages, scaled, weights[-1], heat)


def predict_language(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                     prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the likeliest language and its calibrated probability.

    ``und`` with score 0 where the text is null or has no letter, or the model
    knows no language.  Columns of ``docs`` named like the two new ones are replaced.
    """
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [np.ascontiguousarray(model.weights[:, k]) for k in range(len(model.languages))]
        names = np.array([*model.languages, UNDETERMINED], object)
        for column in batches:
            best = np.full(len(column), len(tables))
            sure = np.zeros(len(column))
            for low, high, data, bounds in byte_runs(column) if tables else ():
                texts = column.slice(low, high - low)
                lettered = np.array([t is not None and any(map(str.isalpha, t))
                                     for t in texts.to_pylist()])
                two, three, bounds = _features(data, bounds)
                sizes = np.maximum(1, np.diff(bounds))
                raw = np.stack([sums_by_row(table[two] + table[three], bounds) / sizes + bias
                                for table, bias in zip(tables, model.bias)], axis=1) / model.heat
                raw = np.exp(raw - raw.max(1, keepdims=True))
                chances = raw / raw.sum(1, keepdims=True)
                best[low:high] = np.where(lettered, chances.argmax(1), len(tables))
                sure[low:high] = np.where(lettered, chances.max(1), 0.0)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(sure)], ["language", "score"])

    scored = F.arrow_udf(scores, "language string, score double")
    found = docs.withColumn("_language", scored(F.col(text_column)))
    return found.withColumns({prediction: F.col("_language.language"), score: F.col("_language.score")}
                             ).drop("_language")
