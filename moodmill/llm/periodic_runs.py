"""Periodic runs: stretches of text that repeat the same words over and over.

The suffixes of a text that start with the same words form classes.  Classes
are united from the longest common prefix (LCP) down, as Kruskal's algorithm
unites trees, and each keeps its start positions in order.  Two positions that
become neighbours ``p`` words apart at an LCP of ``p`` or more are the first
two rounds of a run of period ``p``; every run shows up once in this way.

Each text is searched where it lies, so nothing is shuffled.  Only texts in
which some window of words occurs twice are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.wordhash import mix, text_buffer, word_hashes

LEAST_WORDS = 12
ROWS_AT_ONCE = 1000
#: Texts are sorted together up to so many words; a longer text is sorted alone.
WORDS_AT_ONCE = 1 << 19
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _with_repeats(words: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """The texts in which some ``window`` words in a row occur twice."""
    count = len(words) - window + 1
    if count < 2:
        return np.zeros(0, np.int64)
    hashes = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(window):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:count] == text[window - 1:]
    bits = np.uint64(max(len(bounds) - 1, 1).bit_length())
    keys = np.sort((mix(hashes[inside]) >> bits << bits) | text[:count][inside].astype(np.uint64))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of their suffixes, and the common words of each with the next.

    ``ends`` holds the end of each word's text; suffixes of different texts
    have nothing in common.  Ranks by the first 1, 2, 4, ... words are refined
    until all differ.
    """
    size = len(words)
    order = np.lexsort((words, ends))
    fresh = np.r_[True, (words[order][1:] != words[order][:-1]) | (ends[order][1:] != ends[order][:-1])]
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    levels = [rank]
    todo = order[~(fresh & np.r_[fresh[1:], True])]
    step = 1
    while len(todo):
        after = todo + step
        key = rank[todo] * (size + 1) + np.where(after < ends[todo], rank[np.minimum(after, size - 1)] + 1, 0)
        turn = np.argsort(key, kind="stable")
        todo, key = todo[turn], key[turn]
        old = rank[todo]
        place = np.arange(len(todo))
        fresh = np.r_[True, key[1:] != key[:-1]]
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        rank = rank.copy()
        rank[todo] = old + np.maximum.accumulate(np.where(fresh, place, 0)) - group
        levels.append(rank)
        todo = todo[~(fresh & np.r_[fresh[1:], True])]
        step *= 2
    order = np.empty(size, np.int64)
    order[rank] = np.arange(size)
    left, right = order[:-1], order[1:]
    common = np.zeros(size - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = left + common, right + common
        inside = (x < ends[left]) & (y < ends[right])
        ranks = levels[level]
        common += (inside & (ranks[np.minimum(x, size - 1)] == ranks[np.minimum(y, size - 1)])) << level
    return order, common


def _seeds(order: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """Rows of first position, second position and LCP, for neighbours no further apart than their LCP."""
    edges = np.flatnonzero(common >= max(least, 1))
    edges = edges[np.argsort(-common[edges], kind="stable")]
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    for at in np.union1d(edges, edges + 1).tolist():
        parent[at] = at
        places[at] = [int(order[at])]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    seeds = []
    for edge, lcp in zip(edges.tolist(), common[edges].tolist()):
        a, b = root(edge), root(edge + 1)
        if len(places[a]) < len(places[b]):
            a, b = b, a
        parent[b] = a
        large, small = places[a], places.pop(b)
        last = -1  # the place of the last one put in: only its other neighbours are new to it
        for k, x in enumerate(small):
            at = bisect_left(large, x)
            if at and at - 1 != last and x - large[at - 1] <= lcp:
                seeds.append((large[at - 1], x, lcp))
            if at < len(large) and large[at] - x <= lcp and (k + 1 == len(small) or small[k + 1] > large[at]):
                seeds.append((x, large[at], lcp))
            large.insert(at, x)
            last = at
    return np.array(seeds, np.int64).reshape(-1, 3)


def periodic_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows of text, start, length and period, in this order, for texts of word hashes laid end to end."""
    least = -(-least_words // 2)  # two rounds of the longest possible period share so many words
    found = [np.zeros((0, 4), np.int64)]
    texts = _with_repeats(words, bounds, max(least, 1))
    sizes = np.diff(bounds)[texts]
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // WORDS_AT_ONCE)) + 1
    for group in np.split(texts, cuts):
        if not len(group):
            continue
        size = np.diff(bounds)[group]
        own = np.concatenate([words[bounds[t]:bounds[t + 1]] for t in group])
        ends = np.repeat(np.cumsum(size), size)
        first, second, lcp = _seeds(*_sorted_suffixes(own, ends), least).T
        starts = np.r_[0, np.cumsum(size)[:-1]]
        text = np.searchsorted(starts, first, side="right") - 1
        period = second - first
        # Words before both that agree belong to the run as well: it has a seed further left.
        whole = (first == starts[text]) | (own[first - 1] != own[second - 1])
        whole &= period + lcp >= least_words
        found.append(np.stack([group[text], first - starts[text], period + lcp, period], 1)[whole])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text that are in the first round of every run they belong to, joined by spaces."""
    words = text.split()
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 1] + runs[:, 3], 1)
        np.add.at(depth, runs[:, 1] + runs[:, 2], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least_words: int = LEAST_WORDS) -> DataFrame:
    """``id_col, n_words, runs, collapsed`` for every row of ``docs``.

    A run is a stretch of at least ``least_words`` words that goes through its
    smallest period twice or more and cannot be made longer.  ``runs`` is an
    array of ``start, length, period`` in words, by start and period; runs may
    overlap.  ``collapsed`` is the text with each run cut to its first period
    and white space reduced to single spaces.  A null, empty or blank text has
    no words, no runs and an empty ``collapsed``.  Repeated rows and ids give
    one row each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                data, offsets = text_buffer(batch.column(1))
                words, bounds = word_hashes(data, offsets, fold_case=False)
                runs = periodic_runs(words, bounds, least_words)
                ends = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
                texts = [_collapse(data[offsets[k]:offsets[k + 1]].tobytes(), runs[ends[k]:ends[k + 1]])
                         for k in range(batch.num_rows)]
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)],
                                                    fields=list(RUN_TYPE.value_type))
                listed = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), fields)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(bounds)), listed, pa.array(texts, pa.binary()).view(pa.string())],
                    ["id", "n_words", "runs", "collapsed"])

    found = rows.mapInArrow(search, f"id {kind}, n_words long, "
                                    "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
