"""Quality of whole texts by logistic regression on hashed word n-grams.

A text is cut into words, numbers and runs of one symbol.  Its features are
hashed word unigrams and bigrams, and bigrams of each token's form: lower or
upper case, number, the symbols themselves, or a word that repeats the one
before it.  Weights are learned with follow-the-regularised-leader from a
bounded sample of labelled texts; a score is the sparse dot product of a
text's n-gram shares and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import ftrl
from ledgerline.llm.text_arrays import byte_runs, sums_by_row

BITS = 17
FEATURES = 1 << BITS
TRAINING_TEXTS = 6000
SCALE = 20.0
SPACE, LETTER, DIGIT = 0, 1, 2
LOWER, UPPER, NUMBER, REPEATED = (np.uint64(k) for k in (1, 2, 3, 4))
MIX = np.uint64(0x9E3779B97F4A7C15)


def _byte_kinds() -> np.ndarray:
    """White space, letters (every byte past ASCII counts as one), digits; each symbol is a kind."""
    kinds = np.arange(256, dtype=np.int16) + 3
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    kinds[128:] = LETTER
    kinds[ord("a"):ord("z") + 1] = kinds[ord("A"):ord("Z") + 1] = LETTER
    kinds[ord("0"):ord("9") + 1] = DIGIT
    return kinds


KINDS = _byte_kinds()
FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64), dtype=np.uint64)


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return ((hashed * MIX) >> np.uint64(64 - BITS)).astype(np.int64)


def ngram_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features (n-gram kinds, tokens), row bounds in tokens); ``FEATURES`` stands for none."""
    kinds = KINDS[data]
    changes = np.ones(len(data), bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(changes)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    hashed = FOLDED[data] * POWERS[np.minimum(place, 255)]
    words = np.add.reduceat(hashed, starts) if len(starts) else np.zeros(0, np.uint64)
    lower = (data >= ord("a")) & (data <= ord("z"))
    lowered = np.add.reduceat(lower, starts, dtype=np.int64) if len(starts) else words
    kind = kinds[starts]
    solid = kind != SPACE
    starts, words, lowered, kind = starts[solid], words[solid], lowered[solid], kind[solid]
    bounds = np.searchsorted(starts, bounds)
    forms = np.where(kind == LETTER, np.where(lowered > 0, LOWER, UPPER),
                     np.where(kind == DIGIT, NUMBER, words))
    wordy = np.flatnonzero(kind == LETTER)
    again = wordy[1:][words[wordy[1:]] == words[wordy[:-1]]]
    forms[again] = REPEATED
    after_word, after_form = np.roll(words, -1), np.roll(forms, -1)
    features = np.stack([
        _bucket(words), _bucket(words * np.uint64(31) + after_word + np.uint64(1)),
        _bucket(forms * np.uint64(0x10001) + after_form * MIX + np.uint64(2))])
    ends = bounds[1:][bounds[1:] > bounds[:-1]]
    features[1:, ends - 1] = FEATURES
    return features, bounds


def _counted(texts: DataFrame) -> DataFrame:
    """(label, features, shares) of labelled texts, as bytes of 32-bit numbers."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for _, _, data, bounds in byte_runs(batch.column(1)):
                features, bounds = ngram_features(data, bounds)
                for low, high in zip(bounds[:-1], bounds[1:]):
                    at, counts = np.unique(features[:, low:high], return_counts=True)
                    real = at < FEATURES
                    found.append(at[real].astype(np.int32).tobytes())
                    shares.append((counts[real] / max(1, high - low)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary()),
                 pa.array(shares, pa.binary())], ["label", "features", "shares"])

    return texts.mapInArrow(counted, "label int, features binary, shares binary")


def fit_quality_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", training_texts: int = TRAINING_TEXTS
                      ) -> np.ndarray:
    """Weights by feature, the bias last, from about ``training_texts`` labelled rows.

    Rows with a null label are left out; a null text is an empty one.  Without
    rows every weight is zero and every score 0.5.
    """
    usable = labelled.where(F.col(label_column).isin(0, 1))
    sample = ftrl.bounded_sample(usable, F.col(id_column), training_texts)
    rows = _counted(sample.orderBy(id_column).select(
        F.col(label_column).cast("int").alias("label"), F.col(text_column).alias("text"))).toPandas()
    texts = [(np.frombuffer(at, np.int32), np.frombuffer(share, np.float32) * SCALE, label)
             for label, at, share in rows.itertuples(index=False, name=None)]
    weights = ftrl.fit(texts, FEATURES, 2)[:, 0]
    weights[:FEATURES] *= SCALE
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text",
                  score: str = "score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that a text has label 1; empty and null texts get the bias alone.

    A column of ``docs`` named like the new one is replaced.
    """
    table, bias = np.append(weights[:FEATURES], 0.0).astype(np.float32), float(weights[-1])

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            raw = np.full(len(column), bias)
            for low, high, data, bounds in byte_runs(column):
                features, bounds = ngram_features(data, bounds)
                totals = sums_by_row(table[features].sum(0), bounds)
                raw[low:high] += totals / np.maximum(1, np.diff(bounds))
            yield pa.array(1 / (1 + np.exp(-np.clip(raw, -35, 35))))

    return docs.withColumn(score, F.arrow_udf(scores, "double")(
        F.col(text_column)))
