"""Quality filtering by learned decision lists over text statistics.

Rules are learned one after the other from labelled documents. Each is a
conjunction of thresholds that grows while it gains purity, is pruned on rows set
aside, and then takes the rows that it covers out of the training set. The list becomes an
ordered Spark conditional expression, which anyone can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.llm.expressions import let, words

SYMBOLS = "#*$%&|<>"
# Statistic: what it is divided by.
FEATURES = {"n_symbols": "n_words", "n_dup_lines": "n_lines", "n_repeat_words": "n_words", "word_chars": "n_words",
            "n_upper": "word_chars"}


@dataclass(frozen=True)
class Condition:
    """A threshold on the share of one statistic in another."""

    feature: str
    above: bool
    bound: float

    def holds(self, row: dict[str, float]) -> bool:
        return row[self.feature] >= self.bound if self.above else row[self.feature] < self.bound

    def column(self) -> Column:
        share = feature(self.feature)
        return share >= self.bound if self.above else share < self.bound


Rule = tuple[Condition, ...]


def feature(name: str) -> Column:
    """The value that rules compare: a statistic divided by its base, or 0 where the base is 0."""
    return F.coalesce(F.try_divide(F.col(name), F.col(FEATURES[name])), F.lit(0.0))


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("bigint")


def _repeated(tokens: Column) -> Column:
    """Words in three-word windows that occur at least twice: windows are sorted by hash, neighbours compared."""
    windows = F.when(F.size(tokens) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.struct(F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"),
                           i.alias("i")))).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    places = let(F.sort_array(windows), lambda s: F.sort_array(F.transform(F.filter(
        s, lambda x, k: F.get(s, k + 1)["h"].eqNullSafe(x["h"]) | F.get(s, k - 1)["h"].eqNullSafe(x["h"])),
        lambda x: x["i"])))
    return F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
                       lambda state, i: F.struct(i.alias("last"), (state["n"] + F.least(F.lit(3), i - state["last"]))
                                                 .alias("n")), lambda state: state["n"])


def text_statistics(text: Column) -> Column:
    """Counts over a whole text as one struct of integers; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    tokens = let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated(w).alias("n_repeat_words")))
    counted = let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"),
                                            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    return F.struct(tokens.alias("w"), counted.alias("l"), _count(text, f"[{SYMBOLS}]").alias("n_symbols"),
                    _count(text, r"\p{Lu}").alias("n_upper"))


def with_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per input row: ``id`` and the statistics of its text."""
    stats = docs.select(F.col(id_col).alias("id"), F.array(text_statistics(F.col(text_col))).alias("s"))
    return stats.select("id", F.inline_outer("s")).select("id", "w.*", "l.*", "n_symbols", "n_upper")


def learn_rules(rows: list[dict[str, float]], labels: list[bool], min_purity: float = 0.95,
                max_rules: int = 12) -> list[Rule]:
    """Learn an ordered list of rules that single out the rows labelled True.

    A rule's purity is counted as if it covered one more row of each kind, so a few lucky rows make no rule.
    """
    sides = [[(row, label) for i, (row, label) in enumerate(zip(rows, labels)) if (i % 3 == 2) == aside]
             for aside in (False, True)]
    learned: list[Rule] = []
    while len(learned) < max_rules:
        rule = _prune(_grow(sides[0]), sides[1])
        found = [label for side in sides for row, label in side if rule and all(c.holds(row) for c in rule)]
        if sum(found) + 1 < min_purity * (len(found) + 2):
            break
        learned.append(rule)
        sides = [[(row, label) for row, label in side if not all(c.holds(row) for c in rule)] for side in sides]
    return learned


def _grow(rows: list[tuple[dict[str, float], bool]]) -> Rule:
    """Add the condition with the largest information gain until only wanted rows are covered."""
    rule: Rule = ()
    while any(label for _, label in rows) and not all(label for _, label in rows) and len(rule) < 4:
        wanted = sum(label for _, label in rows)
        before, best, chosen = math.log2(wanted / len(rows)), 1e-9, None
        for name in FEATURES:
            ordered = sorted((row[name], label) for row, label in rows)
            below = 0
            for i, (value, label) in enumerate(ordered):
                if i and value > ordered[i - 1][0]:
                    bound = (value + ordered[i - 1][0]) / 2
                    for above, good, size in ((False, below, i), (True, wanted - below, len(rows) - i)):
                        gain = good * (math.log2(good / size) - before) if good else 0
                        if gain > best:
                            best, chosen = gain, Condition(name, above, bound)
                below += label
        if chosen is None:
            break
        rule += (chosen,)
        rows = [(row, label) for row, label in rows if chosen.holds(row)]
    return rule


def _prune(rule: Rule, rows: list[tuple[dict[str, float], bool]]) -> Rule:
    """The beginning of the rule that does best on other rows."""
    def worth(part: Rule) -> float:
        found = [label for row, label in rows if all(c.holds(row) for c in part)]
        return (2 * sum(found) - len(found)) / (len(found) + 1)
    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def train_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        quality_col: str = "quality", max_labelled: int = 6000) -> list[Rule]:
    """Learn rules for low quality (label 0) from at most ``max_labelled`` labelled documents, chosen by hash.

    Null ids and labels don't count; without labelled documents no rule results.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(quality_col).isNotNull())
              .select(F.col(id_col).alias("label_id"), (F.col(quality_col) == 0).alias("low")).distinct()
              .orderBy(F.xxhash64("label_id"), "label_id", "low").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(chosen), F.col("id") == F.col("label_id"), "left_semi")
    shares = with_statistics(labelled, "id", "text").select("id", *(feature(name).alias(name) for name in FEATURES))
    rows = sorted(shares.join(F.broadcast(chosen), F.col("id") == F.col("label_id")).collect(), key=lambda r: tuple(r))
    return learn_rules([row.asDict() for row in rows], [row.low for row in rows])


def passes(rules: list[Rule]) -> Column:
    """False where one of the rules applies, as an ordered conditional expression over the statistics."""
    verdict = None
    for rule in rules:
        applies = rule[0].column()
        for condition in rule[1:]:
            applies = applies & condition.column()
        verdict = F.when(applies, False) if verdict is None else verdict.when(applies, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def judge_quality(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, its text's statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and those with more than half of
    their words in repeated three-word windows; they are never kept. All others are judged by the rules. Null texts have
    no words; other columns are ignored.
    """
    stats = with_statistics(docs, id_col, text_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"))
