"""Quality rules: counts of each text, and decision lists learned from labelled ones.

All counts are built-in expressions.  The learner covers the bad documents of a
labelled sample step by step: it grows a conjunction of thresholds on one part of
the sample, prunes it on the other, takes the documents it covers away and starts
anew, until no conjunction is precise enough.  The list becomes one ordered Spark
conditional.

Defined results for odd input: a NULL or empty text has counts of 0 and fails the
base rule; repeated rows get equal verdicts; without labels only the base rule
rejects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPEAT_WORDS = 8
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shares that rules may test; none depends on the length of the text alone.
SHARES = ("symbols", "upper", "marks", "repeats", "dup_lines", "word_length")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of eight words that occur twice or more in the text."""
    def positions(runs: Column) -> Column:
        def twin(run: Column, i: Column) -> Column:
            return (F.get(runs, i - 1)["hash"] == run["hash"]) | (F.get(runs, i + 1)["hash"] == run["hash"])
        return F.sort_array(F.transform(F.filter(runs, twin), lambda run: run["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(_REPEAT_WORDS), F.coalesce(
            F.get(at, i + 1) - p, F.lit(_REPEAT_WORDS))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(hashes: Column) -> Column:
        # most texts repeat nothing; plain numbers sort fast and tell so
        none = _let(F.sort_array(hashes), lambda found: ~F.exists(
            F.transform(found, lambda h, i: F.coalesce(h == F.get(found, i - 1), F.lit(False))), lambda equal: equal))
        runs = F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
        return F.when(none, F.lit(0).cast("long")).otherwise(
            _let(F.sort_array(runs), lambda found: _let(positions(found), covered)))

    starts = F.sequence(F.lit(1), F.size(words) - (_REPEAT_WORDS - 1))
    return F.when(F.size(words) < _REPEAT_WORDS, F.lit(0).cast("long")).otherwise(
        _let(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, _REPEAT_WORDS))), repeats))


def text_counts(text: Column) -> Column:
    """A struct of counts of each text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, "")).cast("long")

    size = F.length(text).cast("long")
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    # equal lines are neighbours once sorted; array_distinct compares strings pair by pair
    dup_lines = _let(F.sort_array(lines), lambda x: F.size(
        F.filter(x, lambda line, i: line == F.get(x, i - 1))).cast("long"))
    return _let(of_words, lambda w: F.struct(
        w["n_words"].alias("n_words"), without(_SPACES).alias("word_chars"),
        (size - without(_SYMBOLS)).alias("n_symbols"), dup_lines.alias("n_dup_lines"),
        w["n_repeat_words"].alias("n_repeat_words"), (size - without(_UPPER)).alias("n_upper"), (size - without("!?")).alias("n_marks")))


def base_failed(counts: Column) -> Column:
    """Texts under 20 words, or with over 30 % of their words in repeated runs."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _shares(counts: Column) -> dict[str, Column]:
    words, chars = (F.greatest(counts[c], F.lit(1)) for c in ("n_words", "word_chars"))
    return dict(zip(SHARES, (
        counts["n_symbols"] / chars, counts["n_upper"] / chars, counts["n_marks"] / words,
        counts["n_repeat_words"] / words, counts["n_dup_lines"] / words, chars / words)))


@dataclass(frozen=True)
class Threshold:
    """share >= value if `above`, else share <= value."""

    share: str
    above: bool
    value: float

    def of(self, shares):
        return shares[self.share] >= self.value if self.above else shares[self.share] <= self.value


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, shares: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([t.of(shares) for t in rule])


def _grow(shares: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the threshold with the greatest gain in information until no good document is covered."""
    rule, inside = (), np.ones(len(bad), dtype=bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        before, best, gain = np.log2(bad[inside].mean()), None, 1e-9
        for share in SHARES:
            for value in np.unique(np.quantile(shares[share][inside], np.linspace(0, 1, 65))):
                for above in (True, False):
                    term = Threshold(share, above, float(value))
                    hit = inside & term.of(shares)
                    n = np.count_nonzero(bad & hit)
                    if n and (found := n * (np.log2(n / np.count_nonzero(hit)) - before)) > gain:
                        best, gain = term, found
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.of(shares)
    return rule


def _worth(rule: Rule, shares: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, int]:
    """Smoothed precision of a rule, and the bad documents it covers."""
    hit = _covers(rule, shares)
    n = np.count_nonzero(bad & hit)
    return (n + 1) / (np.count_nonzero(hit) + 2), n


def learn_rules(labelled: DataFrame, most_terms: int = 3, most_rules: int = 12, precision: float = 0.85) -> list[Rule]:
    """Rules that reject bad documents, from a bounded sample of doc_id, text and label (1: good).

    Documents that fail the base rule take no part.  The caller bounds the sample.
    """
    counted = labelled.select("doc_id", "label", text_counts(F.col("text")).alias("counts"))
    rows = (counted.where(~base_failed(F.col("counts")))
            .select("label", (F.xxhash64("doc_id") % 3 == 0).alias("apart"),
                    *[c.alias(name) for name, c in _shares(F.col("counts")).items()]).collect())
    table = np.array([tuple(map(float, r)) for r in rows]).reshape(-1, 2 + len(SHARES))
    rules: list[Rule] = []
    while len(rules) < most_rules:
        bad, apart = table[:, 0] == 0, table[:, 1] == 1
        grow, prune = ({s: table[part, 2 + i] for i, s in enumerate(SHARES)} for part in (~apart, apart))
        rule = _grow(grow, bad[~apart], most_terms)
        if not rule:
            break
        # the shortest of the most precise beginnings of the rule
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _worth(r, prune, bad[apart])[0])
        if _worth(rule, prune, bad[apart])[0] < precision:
            break
        rules.append(rule)
        table = table[~_covers(rule, {s: table[:, 2 + i] for i, s in enumerate(SHARES)})]
    return rules


def judged(text: Column, rules: list[Rule]) -> Column:
    """A struct of each text's counts, base_failed, kept, and the number of the rule that rejected it."""
    def verdict(counts: Column) -> Column:
        shares = _shares(counts)
        chain = F.when(base_failed(counts), 0)
        for n, rule in enumerate(rules, 1):
            condition = rule[0].of(shares)
            for term in rule[1:]:
                condition &= term.of(shares)
            chain = chain.when(condition, n)
        return _let(chain, lambda n: F.struct(
            *[counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            F.coalesce(n == 0, F.lit(False)).alias("base_failed"), n.isNull().alias("kept"), n.alias("rule")))
    return _let(text_counts(text), verdict)
