"""Find benchmark items in documents, also paraphrased ones, by latent semantic retrieval.

Documents are read as overlapping passages of ``PASSAGE`` words.  A passage is
a TF-IDF vector over the words of the benchmark.  A randomised singular value
decomposition of the passages, summed up over all Spark tasks, gives a latent
space.  Items are cut into passages as well, and passages near one in that
space are candidates.  A candidate is confirmed if the longest common
subsequence of words covers most of the item, and for partial covers also only
if the answer's words are there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.staging import ROW, free_name, stage_numbered
from moodmill.llm.wordhash import text_buffer, word_hashes
from moodmill.session import bound_batches

PASSAGE = 32
HALF = PASSAGE // 2
#: Items are looked for in blocks of about so many passages; the latent space has room for all of a block.
PIECES_AT_ONCE = 250
EXTRA_DIRECTIONS = 32
ROWS_AT_ONCE = 500
PASSAGES_AT_ONCE = 256
#: Passages with less TF-IDF mass than this part of the lightest item's are not looked at.
KEPT_MASS = 0.8
LEAST_COSINE = 0.45
VERBATIM, PARAPHRASE, ANSWER = 0.9, 0.6, 0.5
#: Scripts written without spaces between words.
UNSPACED = "[" + "".join(rf"\p{{{name}}}" for name in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan", "Javanese",
    "Balinese", "Tai_Le", "New_Tai_Lue", "Tai_Tham", "Tai_Viet")) + "]"


@dataclass
class Items:
    """A block of benchmark items as word hashes, and their vocabulary."""
    ids: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray  # sorted word hashes

    def pieces(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Passages of all items: whose they are, and their words."""
        cut = [(k, words[at:at + PASSAGE]) for k, words in enumerate(self.words)
               for at in range(0, max(len(words) - HALF, 1), HALF)]
        return np.array([k for k, _ in cut]), [words for _, words in cut]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary, or -1."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and row offsets; in scripts without spaces every character is a word."""
    texts = pc.replace_substring_regex(texts.cast(pa.large_string()), f"({UNSPACED})", r" \1 ")
    return word_hashes(*text_buffer(texts), split_marks=True)


def telling_words(items: list[np.ndarray]) -> list[np.ndarray]:
    """The half of each item's words that the fewest items have."""
    each = [np.unique(words) for words in items]
    known, counts = np.unique(np.concatenate([*each, np.zeros(0, np.uint64)]), return_counts=True)
    rare = [words[np.argsort(counts[np.searchsorted(known, words)], kind="stable")] for words in each]
    return [words[:-(-len(words) // 2)] for words in rare]


def read_items(ids: list, texts: list[str | None], answers: list[str | None]) -> Items:
    """Items without a word are left out; without an answer, an item's telling words stand for it."""
    words, bounds = _words(pa.array(texts, pa.string()))
    listed = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    keys, cuts = _words(pa.array(answers, pa.string()))
    keep = [k for k, w in enumerate(listed) if len(w)]
    given = [keys[cuts[k]:cuts[k + 1]] for k in keep]
    listed = [listed[k] for k in keep]
    return Items(np.array(ids, object)[keep], listed,
                 [a if len(a) else b for a, b in zip(given, telling_words(listed))], np.unique(words))


@dataclass
class Batch:
    """Words of some texts, one after another, with their places in the vocabulary."""
    ids: pa.Array
    words: np.ndarray
    found: np.ndarray
    bounds: np.ndarray

    def passages(self, mass: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, end words and text numbers of the passages whose terms have at least this mass."""
        length = np.diff(self.bounds)
        count = np.where(length > 0, np.maximum(-(-(length - HALF) // HALF), 1), 0)
        text = np.repeat(np.arange(len(length)), count)
        rank = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        start = self.bounds[text] + rank * HALF
        end = np.minimum(start + PASSAGE, self.bounds[text + 1])
        sums = np.r_[0, np.cumsum(np.where(self.found >= 0, mass[self.found], 0))]
        keep = sums[end] - sums[start] >= least
        return start[keep], end[keep], text[keep]

    def terms(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The vocabulary places of each passage's words, padded with -1."""
        at = start[:, None] + np.arange(PASSAGE)
        return np.where(at < end[:, None], self.found[np.minimum(at, len(self.found) - 1)], -1)


def _vectors(terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the vocabulary's ``rows`` over the terms of each passage."""
    sums = np.zeros((len(terms), rows.shape[1]), np.float32)
    for column in terms.T:
        hit = np.flatnonzero(column >= 0)
        sums[hit] += rows[column[hit]]
    return sums


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with the item's words as the bits of one integer."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def _sum_blobs(blobs: DataFrame, dtype, size: int) -> np.ndarray:
    """Add up one array per task, first in a few tasks and then here."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            for blob in batch.column(0):
                total += np.frombuffer(blob.as_buffer(), dtype)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    total = np.zeros(size, dtype)
    for row in blobs.repartition(4).mapInArrow(add, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"], dtype)
    return total


def _search(texts: DataFrame, items: Items, id_type: str, item_type: str) -> DataFrame:
    spark = texts.sparkSession
    size = len(items.terms)
    shared = spark.sparkContext.broadcast(items)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        known = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                part = whole.slice(at, ROWS_AT_ONCE)
                words, bounds = _words(part.column(1))
                if len(words):
                    yield Batch(part.column(0), words, known.find(words), bounds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts each term is; the last number counts the texts."""
        total = np.zeros(size + 1, np.int64)
        for batch in read(batches):
            text = np.repeat(np.arange(len(batch.ids)), np.diff(batch.bounds))
            has = np.zeros((len(batch.ids), size), bool)
            hit = batch.found >= 0
            has[text[hit], batch.found[hit]] = True
            total[:size] += has.sum(0)
            total[size] += len(batch.ids)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    counts = _sum_blobs(texts.mapInArrow(count, "sums binary"), np.int64, size + 1)
    idf = np.log((counts[size] + 1) / (counts[:size] + 1)).astype(np.float32) + np.float32(0.01)
    whose, pieces = items.pieces()
    own = [items.find(w) for w in pieces]
    # Some passage covers any HALF + 1 words in a row: no copy of an item has less mass there than this.
    mass = idf.astype(np.float64) ** 2
    least = KEPT_MASS * min(
        max(mass[f[k:k + HALF + 1]].sum() for k in range(max(len(f) - HALF, 1))) for f in own)

    matrix = np.zeros((len(own), size), np.float32)
    for k, found in enumerate(own):
        np.add.at(matrix[k], found, idf[found])
    rng = np.random.default_rng(11)
    extra = min(EXTRA_DIRECTIONS, size)
    probe = rng.standard_normal((size, extra)).astype(np.float32) * idf[:, None]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages' matrix, transposed, times its product with random vectors."""
        total = np.zeros((size, extra), np.float32)
        for batch in read(batches):
            start, end, _ = batch.passages(mass, least)
            for at in range(0, len(start), PASSAGES_AT_ONCE):
                terms = batch.terms(start[at:at + PASSAGES_AT_ONCE], end[at:at + PASSAGES_AT_ONCE])
                row, column = np.nonzero(terms >= 0)
                counted = np.zeros((len(terms), size), np.float32)
                np.add.at(counted, (row, terms[row, column]), 1)
                total += counted.T @ _vectors(terms, probe)
        yield pa.RecordBatch.from_arrays([pa.array([(total * idf[:, None]).tobytes()], pa.binary())], ["sums"])

    corpus = _sum_blobs(texts.mapInArrow(sketch, "sums binary"), np.float32, size * extra).reshape(size, extra)
    # The items are passages too; their own directions come first, then the corpus's.
    unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    corpus /= max(np.linalg.norm(corpus, axis=0).max(), 1e-9)
    basis, values, _ = np.linalg.svd(np.concatenate([unit.T, corpus], 1), full_matrices=False)
    basis = basis[:, values > 1e-4 * values.max()]
    latent = unit @ basis
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    space = spark.sparkContext.broadcast(((basis * idf[:, None]).astype(np.float32), latent.astype(np.float32)))

    def confirm(item: int, region: np.ndarray) -> float:
        """The share of the item that the region has in order; 0 if that is too little."""
        known = shared.value
        share = common_subsequence(known.words[item], region) / len(known.words[item])
        if share >= VERBATIM:
            return share
        return share if share >= PARAPHRASE and np.isin(known.answers[item], region).mean() >= ANSWER else 0

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, targets = space.value
        for batch in read(batches):
            start, end, text = batch.passages(mass, least)
            best: dict[tuple[int, int], tuple] = {}
            for at in range(0, len(start), PASSAGES_AT_ONCE):
                some = slice(at, at + PASSAGES_AT_ONCE)
                vectors = _vectors(batch.terms(start[some], end[some]), rows)
                cosine = vectors @ targets.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for p, piece in zip(*np.nonzero(cosine >= LEAST_COSINE)):
                    doc, k = int(text[at + p]), int(whose[piece])
                    if best.get((doc, k), (0, 0))[1] >= VERBATIM:
                        continue
                    size_of = len(items.words[k])
                    begin = max(int(start[at + p]) - size_of, int(batch.bounds[doc]))
                    stop = min(int(start[at + p]) + PASSAGE + size_of, int(batch.bounds[doc + 1]))
                    share = confirm(k, batch.words[begin:stop])
                    if share > best.get((doc, k), (0, 0))[1]:
                        first = int(batch.bounds[doc])
                        best[doc, k] = (float(cosine[p, piece]), share, begin - first, stop - first)
            yield from table([(batch.ids[doc].as_py(), items.ids[k], *at) for (doc, k), at in best.items()])

    names = ["doc", "item", "cosine", "common_share", "first_word", "end_word"]
    schema = f"doc {id_type}, item {item_type}, cosine double, common_share double, first_word long, end_word long"

    def table(rows: list[tuple]) -> list[pa.RecordBatch]:
        if not rows:
            return []
        return pa.Table.from_pandas(pd.DataFrame(rows, columns=names), preserve_index=False).to_batches()

    return texts.mapInArrow(match, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            answer_col: str | None = None) -> DataFrame:
    """``id_col, item_col, cosine, common_share, first_word, end_word`` for every item that a document holds.

    ``common_share`` is the part of the item's words that the document has in
    order, between the two word places (counted from 0, end exclusive).  In
    scripts without spaces every character is a word.  Whole texts are
    searched.  Without ``answer_col``, the half of an item's words that the
    fewest items have stands for its answer.  Null and blank texts and items
    match nothing; equal items and repeated documents are all reported.  The
    benchmark is the query set: it is read in blocks of about
    ``PIECES_AT_ONCE`` passages, each of which searches all documents.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"),
                             answer.cast("string").alias("answer"))
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((texts, "doc"), (items, "item")))
    length = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    pieces = items.agg(F.sum(F.greatest(F.ceil(length / HALF) - 1, F.lit(1)))).first()[0] or 0
    blocks = max(-(-pieces // PIECES_AT_ONCE), 1)
    result = docs.sparkSession.createDataFrame(
        [], f"doc {id_type}, item {item_type}, cosine double, common_share double, first_word long, end_word long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        read = read_items(*([r[k] for r in rows] for k in range(3)))
        if len(read.ids):
            result = result.union(_search(texts, read, id_type, item_type))
    return result.withColumnsRenamed({"doc": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; ids may be null or repeated."""
    row = free_name(docs, ROW)
    rows = stage_numbered(docs, "numbered-texts", row)
    found = find_benchmark_passages(rows, benchmark, row, text_col)
    return rows.join(found.select(row).distinct(), row, "left_anti").select(*docs.columns)
