"""Quality rules: fixed limits and a learned decision list over text statistics.

The list is learned by sequential covering.  A rule for bad texts grows one
threshold at a time, each chosen by information gain, loses the thresholds
that do not help on rows held back, and removes the texts it covers; then the
next rule starts.  Every choice needs only counts by feature and bin, which
Spark gathers from all labelled rows.  The result is a list of plain
conditions that becomes one conditional column.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

WHITE_SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
BINS = 32
MOST_RULES = 6
MOST_CONDITIONS = 3
LEAST_COVERED = 5
LEAST_PRECISION = 0.9

FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "upper_share": "n_upper / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "word_length": "word_chars / n_words",
    "exclaimed_per_word": "n_exclaimed / n_words",
}


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper, n_exclaimed) by row.

    Words stand between white space.  ``n_dup_lines`` counts lines with a word
    that equal an earlier one, ``n_repeat_words`` the words in any window of
    three that the text holds twice.  A null text has no words.  The result is
    checkpointed: a filter pushed into these nested expressions would repeat them.
    """
    checkpoint_dir(docs.sparkSession)

    def count(kept: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{kept}]+", "")).cast("bigint")

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    split = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", F.filter(F.split("text", WHITE_SPACE), lambda word: word != "").alias("words"),
        lines.alias("lines"), F.length(F.regexp_replace("text", WHITE_SPACE, "")).cast("bigint")
        .alias("word_chars"), count(SYMBOLS).alias("n_symbols"), count("\\p{Lu}").alias("n_upper"),
        count("!").alias("n_exclaimed"))
    windows = F.slice(F.transform("words", lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2))), 1,
        F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0)))
    hashed = split.select(
        "id", "word_chars", "n_symbols", "n_upper", "n_exclaimed",
        F.size("words").cast("bigint").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("windows"))
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def equal_neighbour(window: Column, at: Column) -> Column:
        return (window["h"] == F.get("ordered", at - 1)["h"]) | (
            window["h"] == F.get("ordered", at + 1)["h"])

    places = ordered.withColumn("places", F.sort_array(F.transform(
        F.filter("ordered", equal_neighbour), lambda window: window["i"])))
    own_words = F.transform("places", lambda place, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("places", i + 1) - place, F.lit(WINDOW_WORDS))))
    repeated = F.aggregate(own_words, F.lit(0), lambda total, n: total + n)
    return places.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(repeated, F.lit(0)).cast("bigint").alias("n_repeat_words"), "n_upper", "n_exclaimed").checkpoint()


@dataclass(frozen=True)
class Condition:
    """``feature`` is at least (or, if not ``above``, below) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.coalesce(F.expr(FEATURES[self.feature]), F.lit(0.0))
        return value >= self.threshold if self.above else value < self.threshold


def rule_column(rule: list[Condition]) -> Column:
    """Whether all conditions of a rule hold."""
    met = F.lit(True)
    for condition in rule:
        met &= condition.column()
    return met


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """FOIL's information gain of narrowing a rule."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    """Conditions that narrow ``rows`` to bad ones, best first."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        binned = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"bin_{name}")
                                              .alias("bin")) for name in cuts]))
        counts = rows.where(rule_column(rule)).select("bad", binned.alias("b")).groupBy(
            "b.feature", "b.bin").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect()
        by_feature = {name: [r[1:] for r in counts if r[0] == name] for name in cuts}
        total_bad, total_good = (sum(r[k] for r in next(iter(by_feature.values()))) for k in (1, 2))
        if total_bad < LEAST_COVERED or not total_good:
            break
        best = (0.0, None)
        for name, bins in by_feature.items():
            for k, cut in enumerate(cuts[name], 1):
                for above in (True, False):
                    inside = [r for r in bins if (r[0] >= k) == above]
                    bad, good = sum(r[1] for r in inside), sum(r[2] for r in inside)
                    gain = _gain(bad, good, total_bad, total_good)
                    if bad >= LEAST_COVERED and gain > best[0] + 1e-9:
                        best = (gain, Condition(name, above, cut))
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], float]:
    """The beginning of ``rule`` that does best on rows held back, and its precision there."""
    sums = [F.sum(F.when(rule_column(rule[:k]), amount).otherwise(0))
            for k in range(1, len(rule) + 1) for amount in (F.col("bad"), 1 - F.col("bad"))]
    found = [n or 0 for n in rows.agg(*sums).first()]
    worth = [((bad - good) / (bad + good) if bad + good else 0.0, bad)
             for bad, good in zip(found[::2], found[1::2])]
    k = max(range(len(rule)), key=lambda i: (round(worth[i][0], 2), worth[i][1]))
    return rule[:k + 1], (worth[k][0] + 1) / 2


def _bin(value: str, cuts: list[float]) -> Column:
    """How many of the ascending ``cuts`` a value reaches."""
    points = F.expr(f"array({', '.join(f'{cut!r}D' for cut in cuts)})")
    return F.size(F.filter(points, lambda cut: cut <= F.coalesce(F.expr(value), F.lit(0.0))))


def learn_rules(labelled: DataFrame, id_column: str = "doc_id", label_column: str = "quality"
                ) -> list[list[Condition]]:
    """An ordered list of rules that tell texts labelled 0, from statistics with labels.

    Rows with a null label and texts that the fixed limits reject are left out.
    Without bad rows the list is empty.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.where(F.col(label_column).isin(0, 1) & ~fixed_limits()).select(
        (1 - F.col(label_column)).cast("int").alias("bad"), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaimed",
        (F.pmod(F.xxhash64(id_column), F.lit(3)) == 0).alias("held_back")).checkpoint()
    shares = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
    spread = [F.percentile_approx(F.expr(value), shares) for value in FEATURES.values()]
    ranges = rows.where("bad = 1").agg(*spread).first()
    wide = rows.agg(*spread).first()
    cuts = {name: sorted({*(ranges[i] or []), *(wide[i] or [])}) for i, name in enumerate(FEATURES)}
    binned = rows.withColumns({f"bin_{name}": _bin(FEATURES[name], own)
                               for name, own in cuts.items() if own}).checkpoint()
    cuts = {name: own for name, own in cuts.items() if own}
    rules: list[list[Condition]] = []
    while cuts and len(rules) < MOST_RULES:
        rule = _grow(binned.where(~F.col("held_back")), cuts)
        if not rule:
            break
        rule, precision = _prune(binned.where("held_back"), rule)
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        binned = binned.where(~rule_column(rule))
    return rules


def fixed_limits() -> Column:
    """Whether a text has too few words or repeats too many."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def verdict(rules: list[list[Condition]]) -> Column:
    """False where the first rule that holds says bad, else true."""
    decided = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        decided = decided.when(rule_column(rule), F.lit(False))
    return decided.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Statistics of every row of ``docs``, whether fixed limits reject it, and whether it is kept.

    Learns from ``labels`` (id, label: 1 good, 0 bad).  Other columns are ignored.
    """
    statistics = text_statistics(docs, id_column, text_column)
    rules = learn_rules(statistics.join(labels.select(id_column, label_column), id_column),
                        id_column, label_column)
    return statistics.withColumn("base_failed", fixed_limits()).select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept"))
