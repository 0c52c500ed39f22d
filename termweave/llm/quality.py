"""Quality rules: text statistics and a learned decision list over them.

Statistics of a text are built-in expressions over one row: nothing is exploded or
shuffled. From labelled texts, sequential covering learns rules one after another: a rule
is a conjunction of thresholds, grown while it gets purer and pruned on texts it wasn't
grown on; the texts it covers are set aside before the next one. The result is an ordered
list of Spark conditions that a person can read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.sampling import sample_per_class

BLANKS = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice; windows are compared by 64-bit hash."""
    last = F.size(words) - 3
    hashed = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def repeated(ordered: Column) -> Column:
        def twin(window: Column, k: Column) -> Column:
            same_before = F.get(ordered, k - 1)["h"] == window["h"]
            return F.coalesce(same_before, F.lit(False)) | F.coalesce(F.get(ordered, k + 1)["h"] == window["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twin), lambda window: window["i"]))

    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("total"))
    covered = F.aggregate(
        _let(F.sort_array(hashed), repeated),
        start,
        lambda held, i: F.struct(i.alias("last"), (held["total"] + F.least(F.lit(3), i - held["last"])).alias("total")),
        lambda held: held["total"],
    )
    return F.when(last >= 0, covered).otherwise(F.lit(0).cast("bigint"))


def statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the columns ``STATISTICS`` (all long; columns so named are replaced).

    ``n_words``: stretches without ASCII white space; ``word_chars``: characters in them;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an
    earlier line; ``n_repeat_words``: words in three-word windows found twice or more;
    ``n_capitals``: characters that lower-casing changes; ``n_marks``: ``!`` and ``?``. A null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit("[^\\x20\\x09-\\x0D]")))
    n_chars = F.char_length(text)
    others = [c for c in docs.columns if c not in (text_col, *STATISTICS)]
    counted = docs.select(
        *others,
        _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _repeat_words(w).alias("n_repeat_words"))).alias("w"),
        _without(text, BLANKS).cast("bigint").alias("word_chars"),
        (n_chars - _without(text, SYMBOLS)).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")).alias("n_dup_lines"),
        (n_chars - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("bigint").alias("n_capitals"),
        (n_chars - _without(text, "!?")).cast("bigint").alias("n_marks"),
    )
    return counted.select("*", "w.*").select(*others, *STATISTICS)


def measures() -> dict[str, Column]:
    """What rules test: shares that don't depend on the length of a text."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / chars,
        "marks": F.col("n_marks") / chars,
        "capitals": F.col("n_capitals") / chars,
        "repeats": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Test:
    """``measure`` at least (``above``) or at most a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return row[self.measure] >= self.threshold if self.above else row[self.measure] <= self.threshold

    def condition(self) -> Column:
        value = measures()[self.measure]
        return value >= self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Test, ...]


def _covered(rule: Rule, rows: list[dict]) -> list[dict]:
    return [row for row in rows if all(test.holds(row) for test in rule)]


def _bad(rows: list[dict]) -> int:
    return sum(row["bad"] for row in rows)


def _best_test(rows: list[dict]) -> tuple[float, Test | None]:
    """The threshold with the greatest information gain for bad texts, over all measures."""
    bad, n, best = _bad(rows), len(rows), (0.0, None)
    base = math.log2(bad / n)
    for measure in sorted(measures()):
        for above in (True, False):
            ordered = sorted(rows, key=lambda row: row[measure], reverse=above)
            hits = 0
            for k, row in enumerate(ordered, 1):
                hits += row["bad"]
                if hits and k < n and ordered[k][measure] != row[measure]:
                    gain = hits * (math.log2(hits / k) - base)
                    if gain > best[0] + 1e-9:
                        middle = (row[measure] + ordered[k][measure]) / 2
                        best = gain, Test(measure, above, middle)
    return best


def learn_rules(rows: list[dict], least_precision: float = 0.9, least_covered: int = 5, most_rules: int = 12) -> list[Rule]:
    """An ordered list of rules for bad texts; each row has the measures and ``bad`` (0 or 1).

    Two rows in three grow a rule and the others prune it. A rule counts if at least
    ``least_precision`` of what it covers is bad.
    """
    rules: list[Rule] = []
    while len(rules) < most_rules and _bad(rows):
        grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule: Rule = ()
        inside = grow
        while _bad(inside) and _bad(inside) < len(inside) and len(rule) < 4:
            _, test = _best_test(inside)
            if test is None:
                break
            rule, inside = (*rule, test), _covered((test,), inside)

        def worth(candidate: Rule) -> float:
            hit = _covered(candidate, prune)
            return (2 * _bad(hit) - len(hit)) / max(len(hit), 1) if candidate else -1.0

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        hit = _covered(rule, rows) if rule else []
        if len(hit) < least_covered or _bad(hit) < least_precision * len(hit):
            break
        rules.append(rule)
        rows = [row for row in rows if not all(test.holds(row) for test in rule)]
    return rules


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", most: int = 4000) -> list[Rule]:
    """Learns rules from at most ``most`` whole texts of each label (1 good, 0 bad; null says nothing)."""
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    chosen = sample_per_class(known, "label", id_col, most).dropDuplicates([id_col])
    rows = statistics(docs.select(id_col, "text").join(F.broadcast(chosen), id_col))
    picked = rows.select(F.xxhash64(id_col).alias("r"), (1 - F.col("label")).alias("bad"), *(v.alias(k) for k, v in measures().items()))
    return learn_rules(sorted((row.asDict() for row in picked.collect()), key=lambda row: tuple(row.values())))


def verdict(rules: list[Rule]) -> Column:
    """True for texts to keep: the first rule that holds rejects a text; without one it stays."""
    result = None
    for rule in rules:
        condition = rule[0].condition()
        for test in rule[1:]:
            condition = condition & test.condition()
        result = F.when(condition, False) if result is None else result.when(condition, False)
    return F.lit(True) if result is None else result.otherwise(True)
