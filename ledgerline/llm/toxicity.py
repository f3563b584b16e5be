"""Toxic texts by a lexicon that also catches misspellings, weighed by context.

The lexicon is learned: words that labelled toxic texts use and clean ones do
not, counted once per context (the words around them), so copies of a text
add nothing.  Its trie is intersected with Levenshtein automata of the terms'
allowed distance into one table of states; every word of a text runs through
that table at once, letter by letter, and most leave it after a few.

A hit inside quotation marks within a window of words speaks about a term, one
outside uses it.  Both kinds, their density and whether they are exact are the
inputs of a small logistic regression fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import ftrl
from ledgerline.llm.text_arrays import byte_runs, code_points, fold_letters

TRAINING_TEXTS = 12_000
LEAST_CONTEXTS = 4
LEAST_SHARE = 0.001
LEAST_RATIO = 8.0
FUZZY_LETTERS = 5
WINDOW = 12
QUOTES = [ord(c) for c in '"“”„«»']
INSIDE_MARKS = [ord(c) for c in "0123456789@$*"]
FEATURES = 5


@dataclass
class Automaton:
    """``step[state, letter]`` is the next state, 0 being none; letter 0 ends a word.

    ``found[state]`` is -1, or a term's number times two, plus one if misspelled.
    """

    letters: np.ndarray
    step: np.ndarray
    found: np.ndarray


def learn_terms(labelled: DataFrame, text_column: str, label_column: str) -> list[str]:
    """Words that toxic texts use in several contexts and clean texts hardly ever.

    A term needs ``LEAST_CONTEXTS`` toxic contexts, and one for every 1,000 toxic
    texts, so the lexicon's size depends on how long texts are, not on their number.
    """
    words = F.filter(F.split(F.lower(F.col(text_column)), "[^\\p{L}]+"), lambda w: F.length(w) >= 2)
    used = labelled.select(F.col(label_column).alias("toxic"), words.alias("w")).select(
        "toxic", F.explode(F.transform("w", lambda w, i: F.struct(
            w.alias("word"),
            F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("context")))).alias("use"))
    contexts = used.groupBy("use.word", "use.context").agg(F.max("toxic").alias("toxic"),
                                                           F.min("toxic").alias("always"))
    counts = contexts.groupBy("word").agg(F.sum("always").alias("toxic"),
                                          F.sum(1 - F.col("always")).alias("clean"))
    sizes = labelled.agg(F.sum(label_column), F.count(label_column)).first()
    toxic, clean = sizes[0] or 0, (sizes[1] or 0) - (sizes[0] or 0)
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((clean + 1) / (toxic + 1))
    told = counts.where((F.col("toxic") >= max(LEAST_CONTEXTS, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO))
    return [row[0] for row in told.orderBy(F.desc("toxic"), "word").select("word").collect()]


def build_automaton(terms: Sequence[str], fuzzy_letters: int = FUZZY_LETTERS) -> Automaton:
    """The union of all terms' automata: distance 1 from ``fuzzy_letters`` letters on, else 0."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    reach = [0]  # letters of the longest term below, for the distance allowed
    for number, term in enumerate(terms):
        node = 0
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                reach.append(0)
            node = children[node][letter]
            reach[node] = max(reach[node], len(term))
        ends[node] = number
    alphabet = sorted({letter for term in terms for letter in term})

    def closed(states: set[tuple[int, int]]) -> frozenset:
        left_out = {(child, 1) for node, edits in states if not edits
                    for child in children[node].values() if reach[child] >= fuzzy_letters}
        return frozenset(states | left_out)

    def follow(states: frozenset, letter: str | None) -> frozenset:
        after = set()
        for node, edits in states:
            if letter in children[node]:
                after.add((children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in children[node].values()
                             if reach[child] >= fuzzy_letters)
        return closed({(n, e) for n, e in after if not e or n == 0 or reach[n] >= fuzzy_letters})

    def meaning(states: frozenset) -> int:
        hits = [(edits, ends[node]) for node, edits in states if node in ends
                and (not edits or len(terms[ends[node]]) >= fuzzy_letters)]
        return min(hits)[1] * 2 + min(hits)[0] if hits else -1

    start = closed({(0, 0)})
    numbers, order = {frozenset(): 0, start: 1}, [frozenset(), start]
    steps = [[0] * (len(alphabet) + 2)]
    at = 1
    while at < len(order):
        row = [0]
        for letter in [None, *alphabet]:
            after = follow(order[at], letter)
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        steps.append(row)
        at += 1
    letters = np.array([ord(letter) for letter in alphabet], np.uint32)
    return Automaton(letters, np.array(steps, np.int32), np.array([meaning(s) for s in order]))


def _hits(points: np.ndarray, bounds: np.ndarray, automaton: Automaton
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word number, start, found) of each word that the automaton accepts, and all word starts."""
    folded = fold_letters(points)
    solid = folded != 32
    marks = np.isin(points, INSIDE_MARKS)
    inner = np.zeros(len(points), bool)
    inner[1:-1] = marks[1:-1] & solid[:-2] & solid[2:]
    filled = bounds[1:] > bounds[:-1]
    inner[bounds[:-1][filled]] = inner[bounds[1:][filled] - 1] = False  # the letter beside it is another text's
    solid |= inner
    letter = np.searchsorted(automaton.letters, folded)
    known = automaton.letters[np.minimum(letter, len(automaton.letters) - 1)] == folded
    codes = np.where(solid, np.where(known, letter + 2, 1), 0)
    codes = np.append(codes, 0)
    first = np.zeros(len(points), bool)
    first[bounds[:-1][bounds[:-1] < len(points)]] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | first[1:]
    starts = np.flatnonzero(opens)
    row_end = np.zeros(len(points) + 1, bool)
    row_end[bounds[1:]] = True
    word, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
    words, found = [], []
    while len(word):
        code = codes[at]
        ended = (code == 0) | (row_end[at] & (at > starts[word]))
        meaning = automaton.found[state[ended]]
        words.append(word[ended][meaning >= 0])
        found.append(meaning[meaning >= 0])
        state = automaton.step[state[~ended], code[~ended]]
        word, at = word[~ended][state > 0], at[~ended][state > 0] + 1
        state = state[state > 0]
    words = np.concatenate(words) if words else np.zeros(0, np.int64)
    found = np.concatenate(found) if found else np.zeros(0, np.int64)
    order = np.argsort(words, kind="stable")
    return words[order], starts[words[order]], found[order], starts


def context_features(data: np.ndarray, bounds: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Per row: exact and misspelled terms used, terms quoted, most in a window, density (all damped)."""
    out = np.zeros((len(bounds) - 1, FEATURES))
    if not len(automaton.letters) or not len(data):
        return out
    points, bounds = code_points(data, bounds)
    words, places, found, starts = _hits(points, bounds, automaton)
    if not len(words):
        return out
    rows = np.searchsorted(bounds, places, "right") - 1
    marks = np.flatnonzero(np.isin(points, QUOTES))
    earlier = np.searchsorted(marks, places)
    in_row = earlier - np.searchsorted(marks, bounds[rows])
    opened = marks[np.maximum(earlier - 1, 0)] if len(marks) else places
    closed = marks[np.minimum(earlier, len(marks) - 1)] if len(marks) else places
    quoted = np.zeros(len(words), bool)
    if len(marks):
        near = (words - np.searchsorted(starts, opened) < WINDOW) & \
            (np.searchsorted(starts, closed) - words <= WINDOW)
        quoted = (in_row % 2 == 1) & (earlier < len(marks)) & (closed < bounds[rows + 1]) & near
    used = ~quoted
    np.add.at(out[:, 0], rows[used & (found % 2 == 0)], 1)
    np.add.at(out[:, 1], rows[used & (found % 2 == 1)], 1)
    np.add.at(out[:, 2], rows[quoted], 1)
    own_rows, own_words = rows[used], words[used]
    last = np.searchsorted(own_words, own_words + 4 * WINDOW)
    last = np.minimum(last, np.searchsorted(own_rows, own_rows, "right"))
    np.maximum.at(out[:, 3], own_rows, last - np.arange(len(own_words)))
    sizes = np.diff(np.searchsorted(starts, bounds))
    out[:, 4] = 100 * (out[:, 0] + out[:, 1]) / np.maximum(sizes, 20)
    return np.log1p(out)


@dataclass
class ToxicityModel:
    terms: list[str]
    automaton: Automaton
    weights: np.ndarray


def fit_toxicity_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "toxic", training_texts: int = TRAINING_TEXTS
                       ) -> ToxicityModel:
    """Lexicon, automaton and context weights from about ``training_texts`` labelled rows.

    Rows with a null text or label are left out.  Without toxic rows the lexicon is empty.
    """
    usable = labelled.where(F.col(label_column).isin(0, 1) & F.col(text_column).isNotNull())
    sample = ftrl.bounded_sample(usable, F.col(id_column), training_texts)
    terms = learn_terms(sample, text_column, label_column)
    automaton = build_automaton(terms)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [context_features(data, bounds, automaton)
                      for _, _, data, bounds in byte_runs(batch.column(1))]
            rows = np.concatenate(values) if values else np.zeros((0, FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "values"])

    rows = sample.orderBy(id_column).select(
        F.col(label_column).cast("int").alias("label"), F.col(text_column).alias("text")
    ).mapInArrow(measured, "label int, values array<double>").toPandas()
    at = np.arange(FEATURES)
    weights = ftrl.fit([(at, values, label) for label, values in rows.itertuples(index=False, name=None)],
                       FEATURES, 2, epochs=3)[:, 0]
    return ToxicityModel(terms, automaton, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                   score: str = "score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that a text is toxic, and its terms used and quoted.

    Adds ``score``, ``abusive_terms`` and ``quoted_terms``, replacing columns of
    those names.  Empty and null texts score as texts without any term.
    """
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            values = np.zeros((len(column), FEATURES))
            for low, high, data, bounds in byte_runs(column):
                values[low:high] = context_features(data, bounds, model.automaton)
            raw = values @ model.weights[:-1] + model.weights[-1]
            counts = np.rint(np.expm1(values)).astype(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(1 / (1 + np.exp(-np.clip(raw, -35, 35)))),
                 pa.array(counts[:, 0] + counts[:, 1]), pa.array(counts[:, 2])],
                ["score", "used", "quoted"])

    scored = F.arrow_udf(scores, "score double, used bigint, quoted bigint")
    return docs.withColumn("_toxicity", scored(F.col(text_column))).withColumns({
        score: F.col("_toxicity.score"), "abusive_terms": F.col("_toxicity.used"),
        "quoted_terms": F.col("_toxicity.quoted")}).drop("_toxicity")
