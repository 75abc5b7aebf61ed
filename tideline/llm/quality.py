"""Quality rules for documents, learned as a decision list.

``text_statistics`` measures every text within its own row. ``learn_rules`` covers the poor
documents among the labelled ones step by step: a rule grows by the threshold that gains most, is
pruned on documents that it wasn't grown on, and what it covers is set aside for the next rule.
The result reads as an ordered list of plain conditions, and becomes one conditional expression.
All of it runs on Spark's own expressions.

A text that is NULL or has no word has statistics of 0. Repeated rows are judged alike, and
columns of the input with the name of a statistic are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.sources.storage import stash

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
_WINDOW = 5

#: Measures that the rules compare with thresholds; each is a share or a mean, whatever the length.
MEASURES = {
    "mean_word_chars": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "distinct_share": "n_distinct_words / n_words",
    "mark_share": "n_marks / n_words",
    "words": "n_words",
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once, whatever loops stand in ``body``."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The longest runs of characters other than ASCII white space; none for NULL."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _SPACES[1:], " " * 5)
    return F.array_remove(F.split(spaced, " "), "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _covered(keys: Column) -> Column:
    """How many words lie in windows whose key occurs more than once."""

    def places(ordered: Column) -> Column:
        same = lambda i, k: F.get(ordered, i)["key"].eqNullSafe(k)
        return F.array_sort(
            F.filter(
                F.transform(ordered, lambda x, i: F.when(same(i - 1, x["key"]) | same(i + 1, x["key"]), x["at"])),
                lambda at: at.isNotNull(),
            )
        )

    def length(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(_WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    numbered = F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at")))
    return _let(F.array_sort(numbered), lambda ordered: _let(places(ordered), length))


def _repeated_words(words: Column) -> Column:
    """Words in windows of five that are found twice or more in the text, the first included."""

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (_WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, _WINDOW))))

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_covered(keys))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), count))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, characters, symbols, lines and repeats of their texts.

    n_words, word_chars (characters in words), n_symbols, n_marks (exclamation marks), n_lines
    and n_dup_lines (lines with a word; those equal to an earlier one), n_distinct_words and
    n_repeat_words (words in windows of five words that occur twice or more in the text).
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\f\r", "    "))) > 0)
        letters = F.array_join(words, "")
        whole = lambda c: c.cast("long")
        return _let(
            F.struct(lines.alias("lines"), letters.alias("letters")),
            lambda x: F.struct(
                whole(F.size(words)).alias("n_words"),
                whole(F.length(x["letters"])).alias("word_chars"),
                whole(F.length(x["letters"]) - F.length(_without(x["letters"], SYMBOLS))).alias("n_symbols"),
                whole(F.length(x["letters"]) - F.length(F.replace(x["letters"], F.lit("!")))).alias("n_marks"),
                whole(F.size(x["lines"])).alias("n_lines"),
                whole(F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).alias("n_dup_lines"),
                whole(F.size(F.array_distinct(words))).alias("n_distinct_words"),
                whole(_repeated_words(words)).alias("n_repeat_words"),
            ),
        )

    found = _let(split_words(body), counts)
    names = ["n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines", "n_distinct_words", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in names]
    # As a generator's output the counts are computed once, also where a filter on them follows.
    return docs.select(*kept, F.inline(F.array(found)))


def _measures() -> dict[str, Column]:
    return {name: F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})") if "/" in e else F.expr(e), F.lit(0.0)).cast("double") for name, e in MEASURES.items()}


@dataclass(frozen=True)
class Condition:
    """A measure lies above a threshold, or at or below it."""

    measure: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = _measures()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.holds()
    return out


def failed_rule(rules: list[Rule]) -> Column:
    """The first rule that a document with ``text_statistics`` meets, as text; NULL if none."""
    out = None
    for rule in rules:
        said = F.lit(" and ".join(map(str, rule)))
        out = F.when(_all(rule), said) if out is None else out.when(_all(rule), said)
    return F.lit(None).cast("string") if out is None else out


def _counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Poor and good documents that meet each possible condition, counted in one grouping."""
    measures = _measures()

    def level(name: str, cuts: list[float]) -> Column:
        """The measure's name with the number of thresholds that lie below its value."""
        below = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < measures[name])
        return F.struct(F.lit(name).alias("measure"), F.size(below).alias("level"))

    levels = [level(name, cuts) for name, cuts in thresholds.items() if cuts]
    if not levels:
        return {}
    found = (
        rows.select("poor", F.explode(F.array(*levels)).alias("x"))
        .groupBy("x.measure", "x.level")
        .agg(F.sum(F.col("poor")).alias("poor"), F.sum(1 - F.col("poor")).alias("good"))
        .collect()
    )
    out = {}
    for name, cuts in thresholds.items():
        for i, cut in enumerate(cuts):
            for above in (True, False):
                own = [r for r in found if r["measure"] == name and (r["level"] > i) == above]
                out[Condition(name, above, cut)] = sum(r["poor"] for r in own), sum(r["good"] for r in own)
    return out


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], longest: int) -> Rule:
    rule: Rule = ()
    poor, good = rows.agg(F.sum("poor"), F.sum(1 - F.col("poor"))).first()
    while poor and good and len(rule) < longest:
        before = log2(poor / (poor + good))
        counts = _counts(rows.where(_all(rule)), thresholds)
        gain = {c: p * (log2(p / (p + n)) - before) for c, (p, n) in counts.items() if p}
        if not gain or max(gain.values()) <= 0:
            break
        best = max(gain, key=lambda c: (gain[c], str(c)))
        rule, (poor, good) = (*rule, best), counts[best]
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The shortest beginning of ``rule`` that separates best, its precision and poor documents."""
    sums = []
    for n in range(1, len(rule) + 1):
        sums += [F.sum(F.col("poor") * F.when(_all(rule[:n]), 1).otherwise(0)), F.sum(F.when(_all(rule[:n]), 1).otherwise(0))]
    found = [x or 0 for x in rows.agg(*sums).first()]
    best = max(range(len(rule)), key=lambda i: ((2 * found[2 * i] - found[2 * i + 1]) / (found[2 * i + 1] + 1), -i))
    poor, covered = found[2 * best], found[2 * best + 1]
    return rule[: best + 1], poor / covered if covered else 0.0, poor


def learn_rules(
    statistics: DataFrame, labels: DataFrame, most: int = 8, longest: int = 3, precision: float = 0.97, cuts: int = 40
) -> list[Rule]:
    """Rules that documents of ``quality`` 0 meet, in order.

    All labelled documents are used; two thirds grow the rules and a third prunes them. Learning
    ends with ``most`` rules or when the next would be wrong too often. Thresholds are quantiles
    of the measures. Without poor or without good documents there are no rules.
    """
    known = labels.select("doc_id", (1 - F.col("quality")).alias("poor")).dropna()
    counted = [c for c in statistics.columns if c.startswith("n_") or c == "word_chars"]
    rows = stash(statistics.select("doc_id", *counted).join(known, "doc_id"), "labelled-statistics")
    shares = [i / cuts for i in range(1, cuts)] + [0.001, 0.005, 0.01, 0.99, 0.995, 0.999]
    measures = _measures()
    quantiles = rows.agg(
        *(F.percentile_approx(F.when(F.col("poor") == y, m), shares, 1000).alias(f"{n}{y}") for n, m in measures.items() for y in (0, 1))
    ).first()
    thresholds = {n: sorted({*(quantiles[f"{n}0"] or ()), *(quantiles[f"{n}1"] or ())}) for n in measures}
    prunes = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while len(rules) < most:
        left = rows.where(failed_rule(rules).isNull())
        rule = _grow(left.where(~prunes), thresholds, longest)
        if not rule:
            break
        rule, right, poor = _prune(left.where(prunes), rule)
        if right < precision or not poor:
            break
        rules.append(rule)
    return rules
