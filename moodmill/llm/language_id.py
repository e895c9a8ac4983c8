"""Language of whole texts by string kernels.

The kernel of two text windows is the number of character n-grams (``NGRAMS``
lengths, each counted once) that both contain, divided by the geometric mean
of their own numbers.  Landmark windows give a Nyström map of it; one ridge
regression per language against all others is fitted on the mapped windows.
A text's score for a language is the mean over all its windows.

N-grams are hashed into ``BUCKETS`` places.  A batch of windows is then a 0/1
matrix, and its scores are one product with the matrix of landmark n-grams
times the fitted weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.sampling import sample_per_class

NGRAMS = (1, 2, 3)
BUCKETS = 1 << 13
WINDOW = 1024
WINDOWS_AT_ONCE = 256
#: The regressions are fitted on so many windows at most, dealt evenly to the languages.
FIT_WINDOWS = 6000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages


def window_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each window has (windows x BUCKETS, 0/1), and each window's text number."""
    codes, owner = [], []
    for number, text in enumerate(texts):
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        count = -(-len(points) // WINDOW)
        padded = np.zeros(count * WINDOW, np.uint32)
        padded[:len(points)] = points
        codes.append(padded.reshape(count, WINDOW))
        owner.append(np.full(count, number))
    code = np.concatenate(codes)
    present = np.zeros((len(code), BUCKETS), np.uint8)
    row = np.arange(len(code))[:, None]
    rolled = np.zeros_like(code)
    for n in range(1, max(NGRAMS) + 1):
        last = code[:, n - 1:]
        rolled = (rolled[:, :last.shape[1]] + last) * np.uint32(2654435761) + np.uint32(n)
        if n in NGRAMS:
            bucket = (rolled ^ (rolled >> np.uint32(15))) & np.uint32(BUCKETS - 1)
            bucket[last == 0] = 0
            present[row, bucket] = 1
    present[:, 0] = 0  # windows are padded with n-grams that fall here
    return present, np.concatenate(owner)


def fit_language_model(texts: list[str], labels: list[str], landmarks: int = 200, ridge: float = 1e-3,
                       seed: int = 1) -> LanguageModel:
    """Kernel ridge regression of every language against the others, on landmarks drawn from all languages."""
    present, owner = window_ngrams(texts)
    names = sorted(set(labels))
    target = np.array([names.index(label) for label in labels])[owner]
    rng = np.random.default_rng(seed)
    per_language = max(landmarks // len(names), 2)
    chosen = np.concatenate([rng.permutation(np.flatnonzero(target == k))[:per_language] for k in range(len(names))])
    unit = present.astype(np.float32)
    unit /= np.sqrt(np.maximum(unit.sum(1, keepdims=True), 1))
    marks = unit[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = (unit @ marks.T).astype(np.float64) @ root
    wanted = np.eye(len(names))[target]
    share = wanted.sum(0)[target]  # every language weighs the same
    weighted = mapped / share[:, None]
    gram = weighted.T @ mapped + ridge * np.eye(mapped.shape[1])
    fitted = np.linalg.solve(gram, weighted.T @ wanted)
    return LanguageModel(names, (marks.T @ (root @ fitted)).astype(np.float32))


def language_scores(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """One row per text, one column per language: mean window scores, weighted by window length."""
    totals = np.zeros((len(texts), len(model.languages)))
    held, first, windows = [], 0, 0
    for at, text in enumerate(texts):
        held.append(text)
        windows += -(-len(text) // WINDOW)
        if windows >= WINDOWS_AT_ONCE or at == len(texts) - 1:
            present, owner = window_ngrams(held)
            size = present.sum(1, dtype=np.float32)
            scores = present.astype(np.float32) @ model.weights / np.sqrt(np.maximum(size, 1))[:, None]
            for k in range(scores.shape[1]):
                totals[first:at + 1, k] = np.bincount(owner, scores[:, k] * size, len(held))
            totals[first:at + 1] /= np.maximum(np.bincount(owner, size, len(held)), 1)[:, None]
            held, first, windows = [], at + 1, 0
    return totals


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text, with its label and their places."""
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            text = text.as_py().lower()
            places = range(0, len(text), WINDOW)
            yield pa.RecordBatch.from_arrays(
                [pa.array([text[at:at + WINDOW] for at in places], pa.string()),
                 pa.array([label.as_py()] * len(places), pa.string()), pa.array(places, pa.int64())],
                ["text", "label", "place"])


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 300) -> LanguageModel:
    """Fit on up to ``per_language`` texts of every language of ``docs``, drawn by a hash of their ids.

    The texts are cut into windows by Spark tasks.  Only the drawn windows are
    gathered on the driver: every language gives equally many until it has no
    more, so long texts of one never push out another.  Rows without a text, a language or an
    id are not learned from.
    """
    usable = docs.where(F.col(text_col).rlike(r"\p{L}"))
    chosen = sample_per_class(usable, lang_col, id_col, per_language)
    sample = usable.select(id_col, F.col(text_col).alias("text")).join(
        F.broadcast(chosen), id_col).select("text", F.col(lang_col).alias("label"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("text", "place"), "text"))
    sample = (sample.mapInArrow(_cut, "text string, label string, place long").withColumn("rank", rank)
              .orderBy("rank", "label").limit(FIT_WINDOWS).select("text", "label").toPandas())
    if sample.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    return fit_language_model(sample["text"].tolist(), sample["label"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row of ``docs``; whole texts are read.

    A null text, one without a letter, or a model that knows no language gives
    ``und`` with score 0.  Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lettered = batch.column(2).to_pylist()
            names = np.full(batch.num_rows, UNDETERMINED, object)
            best = np.zeros(batch.num_rows)
            rows = np.flatnonzero(np.array(lettered, bool)) if known.languages else np.zeros(0, int)
            if len(rows):
                scores = language_scores(known, batch.column(1).take(pa.array(rows)).to_pylist())
                names[rows] = np.array(known.languages, object)[scores.argmax(1)]
                best[rows] = np.clip(scores.max(1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(best)], ["id", "lang_pred", "score"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), lettered.alias("lettered"))
    return found.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
