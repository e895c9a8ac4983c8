"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on a bounded sample of labelled texts.  Every path
from a root to a node is a rule, a conjunction of comparisons such as
``symbol_share > 0.1 and mean_word <= 7``.  A logistic regression with an L1
penalty weighs the rules and drops most of them.  What is left is compiled
into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.sampling import sample_per_class
from moodmill.llm.staging import stage
from moodmill.llm.wordhash import text_buffer, word_hashes
from moodmill.session import bound_batches

STATISTICS = ["log_bytes", "words", "mean_word", "distinct_words", "repeated_windows", "repeated_lines",
              "words_per_line", "upper_share", "digit_share", "symbol_share", "mark_share", "other_share"]
SYMBOLS = b"#*$%&|<>=+~^@{}[]\\/_"
MARKS = b".,;:!?'\"()-"
ROWS_AT_ONCE = 1000


def _share_of_repeats(values: np.ndarray) -> float:
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def text_statistics(column: pa.Array) -> pa.Array:
    """``STATISTICS`` of every whole text; a null text has those of an empty one."""
    out = np.zeros((len(column), len(STATISTICS)))
    for first in range(0, len(column), ROWS_AT_ONCE):
        data, offsets = text_buffer(column.slice(first, ROWS_AT_ONCE))
        words, bounds = word_hashes(data, offsets)
        with np.errstate(over="ignore"):
            windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
        for k in range(len(offsets) - 1):
            text = data[offsets[k]:offsets[k + 1]]
            own = words[bounds[k]:bounds[k + 1]]
            bytes_of = np.bincount(text, minlength=256)
            length, upper = max(len(text), 1), bytes_of[65:91].sum()
            letters = max(upper + bytes_of[97:123].sum(), 1)
            spaces = bytes_of[32] + bytes_of[9:14].sum()
            lines = bytes(text).split(b"\n")
            out[first + k] = (
                np.log1p(len(text)), len(own), (len(text) - spaces) / max(len(own), 1), 1 - _share_of_repeats(own),
                _share_of_repeats(windows[bounds[k]:max(bounds[k + 1] - 2, bounds[k])]),
                1 - len(set(lines)) / len(lines), len(own) / len(lines), upper / letters,
                bytes_of[48:58].sum() / length, bytes_of[list(SYMBOLS)].sum() / length,
                bytes_of[list(MARKS)].sum() / length, bytes_of[128:].sum() / length)
    return pa.StructArray.from_arrays([pa.array(c) for c in out.T], STATISTICS)


def statistics_of(text: Column) -> Column:
    """The statistics as a struct column, computed on Arrow batches."""
    kind = ", ".join(f"{name}: double" for name in STATISTICS)
    return F.arrow_udf(text_statistics, f"struct<{kind}>")(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction: (statistic, whether it must be above, threshold)."""
    tests: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: str) -> Column:
        tests = [F.col(f"{statistics}.{name}") > value if above else F.col(f"{statistics}.{name}") <= value
                 for name, above, value in self.tests]
        both = tests[0]
        for test in tests[1:]:
            both = both & test
        return both.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        """The probability of good quality, from a struct column of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + rule.column(statistics) * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[Rule]:
    """All paths of the trees that Spark describes in text, one test per line and depth."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-0-9.E]+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        elif found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(Rule(tuple(sorted({test for _, test in path}))))
    return rules


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", per_class: int = 3000, trees: int = 12, depth: int = 3,
                  penalty: float = 0.001) -> RuleEnsemble:
    """Fit on up to ``per_class`` labelled texts of each class (1 good, 0 bad), drawn by a hash of their ids.

    Sampled rows are weighted so that both classes count as in all labels.
    With labels of fewer than two classes the ensemble has no rules and
    scores the share of good rows (0.5 without labels).
    """
    bound_batches(docs.sparkSession)
    labels = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = 0.5 if not counts else 0.99 if 1 in counts else 0.01
        return RuleEnsemble((), float(np.log(share / (1 - share))))
    chosen = sample_per_class(labels, "label", id_col, per_class)
    weight = F.when(F.col("label") == 1, counts[1] / min(counts[1], per_class)).otherwise(
        counts[0] / min(counts[0], per_class))
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        F.col(id_col).alias("id"), F.col("label").cast("double").alias("label"), weight.alias("weight"),
        statistics_of(F.col(text_col)).alias("s"))
    sample = stage(sample, "quality-sample").repartition(2, "id").sortWithinPartitions("id")
    if sample.select("label").distinct().count() < 2:
        return RuleEnsemble((), 0.0)
    plain = sample.withColumn("features", array_to_vector(F.array(*[f"s.{name}" for name in STATISTICS])))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, weightCol="weight",
                                    minInstancesPerNode=5).fit(plain)
    rules = sorted(tree_rules(forest.toDebugString), key=repr)
    fired = sample.select("label", "weight", array_to_vector(F.array(*[r.column("s") for r in rules])).alias("features"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, weightCol="weight", standardization=False,
                               maxIter=30, tol=1e-4).fit(fired.cache())
    fired.unpersist()
    weights = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleEnsemble(tuple(weights), float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; a null text scores like an empty one."""
    bound_batches(docs.sparkSession)
    name = "text statistics"
    return docs.withColumn(name, statistics_of(F.col(text_col))).withColumn(
        score_col, model.score(f"`{name}`")).drop(name)
