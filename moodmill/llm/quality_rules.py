"""Quality filtering by weak supervision, in Spark SQL expressions only.

Each rule votes good (1), bad (-1) or abstains (0) on a text's statistics.
Expectation-maximisation over the counts of all vote patterns estimates how
often each rule is right; the posterior probability of good quality then
replaces a filter that wants every rule to pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.staging import stage

WINDOW = 5
#: A rule is (name, votes bad if, votes good if).  Passing a test for one kind of junk says little about
#: the others, so most rules only vote bad or abstain; two speak for plain, varied prose.
RULES = (
    ("length", "n_words < 10", "false"),
    ("symbols", "n_symbols > 0.1 * n_words", "false"),
    ("repeated_words", "n_repeat_words > 0.2 * n_words", "false"),
    ("repeated_lines", "n_dup_lines > 0.3 * n_lines", "false"),
    ("word_length", "word_chars > 12 * n_words or word_chars < 2.5 * n_words", "false"),
    ("shouting", "n_exclaims > 0.2 * n_words", "false"),
    ("prose", "false", "n_symbols <= 0.02 * n_words and n_exclaims <= 0.02 * n_words and n_words >= 10"),
    ("variety", "false", "n_repeat_words <= 0.05 * n_words and n_symbols <= 0.05 * n_words and n_words >= 10"),
)
ITERATIONS = 12


def _let(value: Column, body) -> Column:
    """``body`` applied to a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur more than once in the array."""
    def hashed(x, i):
        return F.xxhash64(x, *[F.get(words, i + k) for k in range(1, WINDOW)])

    windows = F.transform(F.slice(words, F.lit(1), F.size(words) - (WINDOW - 1)), hashed)

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda p: _let(
            F.sort_array(F.transform(
                F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))), lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda total, x: total + x)))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))


def text_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and the counts that the rules read, over whole texts; a null text has none.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lines`` and ``n_exclaims``.  Words are runs of
    anything but space and the control characters 9 to 13.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    counted = docs.select(
        F.col(id_col), of_words.alias("w"), of_lines.alias("l"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclaims"))
    return counted.select(id_col, "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
                          "l.n_lines", "n_exclaims")


def votes() -> list[Column]:
    return [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(name) for name, bad, good in RULES]


def posterior(right: dict[str, float]) -> Column:
    """The probability of good quality, given how often each rule's votes are right; 0.5 without votes."""
    good, bad = F.lit(1.0), F.lit(1.0)
    for name, p in right.items():
        good = good * F.when(F.col(name) == 1, p).when(F.col(name) == -1, 1 - p).otherwise(1.0)
        bad = bad * F.when(F.col(name) == -1, p).when(F.col(name) == 1, 1 - p).otherwise(1.0)
    return good / (good + bad)


def estimate_accuracies(patterns: DataFrame) -> dict[str, float]:
    """How often each rule's votes are right, by expectation-maximisation over vote patterns and their counts ``n``.

    There are at most three votes to the power of the number of rules, however
    many texts.  Every rule starts as right in 90 % of its votes and stays
    between 55 % and 99 %, so a rule can lose its say but never turn round.
    """
    names = [name for name, _, _ in RULES]
    right = dict.fromkeys(names, 0.9)
    p, n = F.col("p"), F.col("n")
    agrees = [F.sum(F.when(F.col(c) == 1, n * p).when(F.col(c) == -1, n * (1 - p)).otherwise(0)) for c in names]
    cast = [F.sum(F.when(F.col(c) != 0, n).otherwise(0)) for c in names]
    for _ in range(ITERATIONS):
        found = patterns.withColumn("p", posterior(right)).agg(*agrees, *cast).first()
        right = {c: min(max(((found[k] or 0) + 0.9) / ((found[k + len(names)] or 0) + 1), 0.55), 0.99)
                 for k, c in enumerate(names)}
    return right


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keep_from: float = 0.5) -> DataFrame:
    """The counts of every row's text, ``base_failed``, the ``quality`` posterior and ``kept``.

    ``base_failed`` marks texts of fewer than ten words or with more than 20 %
    of their words in repeated windows; they are never kept.  Others are kept
    if their posterior reaches ``keep_from``.  Null, empty and blank texts have
    no words and fail.
    """
    counted = stage(text_counts(docs, id_col, text_col), "text-counts")
    voted = counted.select("*", *votes())
    names = [name for name, _, _ in RULES]
    right = estimate_accuracies(stage(voted.groupBy(*names).agg(F.count("*").alias("n")), "vote-patterns"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (voted.withColumn("base_failed", failed).withColumn("quality", posterior(right))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)))
