"""A linear-chain conditional random field that labels words by their shapes and neighbours.

Each word has two attributes, its shape and, if the labelled table has the
word more than once, its letters.  The attributes of a word and of the two
words on either side vote for its label, and so does the label before it.
Labels are ``0`` for other words and two for each kind: its first word and the
words after that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from moodmill.llm.word_shapes import Words

#: Words whose attributes vote, counted from the labelled one.
AROUND = (-2, -1, 0, 1, 2)
UNKNOWN, OUTSIDE = 0, 1
#: Labels are found for so many words of a text at a time, with some more on both sides.
WINDOW, MARGIN = 224, 16
WINDOWS_AT_ONCE = 1024


def _places(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """2 and up for known values, else ``UNKNOWN``."""
    if not len(known):
        return np.zeros(len(values), np.int32)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at + 2, UNKNOWN).astype(np.int32)


def _votes(weights: list[np.ndarray], attributes: list[np.ndarray], length: int) -> np.ndarray:
    """Sums of weights by row, word and label; attributes have two more words on both sides."""
    total = 0
    for table, values in zip(weights, attributes):
        for k in range(len(AROUND)):
            total = total + table[k][values[:, k:k + length]]
    return total


def best_labels(votes: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most probable labels of many rows at once, by Viterbi's algorithm; 0 after a row's end."""
    rows, length, labels = votes.shape
    came = np.zeros((length, rows, labels), np.int8)
    score = votes[:, 0].copy()
    for t in range(1, length):
        best, of = score[:, :1] + moves[0], np.zeros((rows, labels), np.int8)
        for k in range(1, labels):
            other = score[:, k:k + 1] + moves[k]
            better = other > best
            best = np.where(better, other, best)
            of[better] = k
        on = (t < lengths)[:, None]
        score = np.where(on, best + votes[:, t], score)
        came[t] = np.where(on, of, np.arange(labels, dtype=np.int8))
    found = np.zeros((rows, length), np.int8)
    now = score.argmax(1)
    for t in range(length - 1, -1, -1):
        found[:, t] = np.where(t < lengths, now, 0)
        now = came[t][np.arange(rows), now]
    return found


@dataclass(frozen=True)
class WordTagger:
    kinds: tuple[str, ...]
    shapes: np.ndarray
    letters: np.ndarray
    weights: list[np.ndarray]  # for shapes and for letters: place among AROUND, attribute, label
    moves: np.ndarray

    def attributes(self, words: Words) -> list[np.ndarray]:
        return [_places(self.shapes, words.shapes), _places(self.letters, words.letters)]

    def find(self, words: Words) -> list[tuple[int, int, int, str]]:
        """Text, first word, end word and kind of everything found."""
        sizes = np.diff(words.bounds)
        count = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), count)
        first = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
        begin = np.maximum(first - MARGIN, 0)
        length = np.minimum(first + WINDOW + MARGIN, sizes[text]) - begin
        attributes = self.attributes(words)
        labels = np.zeros(len(words.starts), np.int8)
        order = np.argsort(length, kind="stable")  # windows of similar lengths go together
        for at in range(0, len(order), WINDOWS_AT_ONCE):
            some = order[at:at + WINDOWS_AT_ONCE]
            longest = int(length[some].max())
            place = begin[some][:, None] + np.arange(-2, longest + 2)
            own = (place >= 0) & (place < sizes[text[some]][:, None])
            word = np.where(own, place + words.bounds[text[some]][:, None], 0)
            votes = _votes(self.weights, [np.where(own, a[word], OUTSIDE) for a in attributes], longest)
            found = best_labels(votes, length[some], self.moves)
            place, word = place[:, 2:-2], word[:, 2:-2]
            keep = (place >= first[some][:, None]) & (place < first[some][:, None] + WINDOW) & own[:, 2:-2]
            labels[word[keep]] = found[keep]
        spans: list[tuple[int, int, int, str]] = []
        at = np.flatnonzero(labels)
        texts = np.searchsorted(words.bounds, at, side="right") - 1
        for k, t in zip(at.tolist(), texts.tolist()):
            kind = self.kinds[(labels[k] - 1) // 2]
            if labels[k] % 2 == 0 and spans and spans[-1][0] == t and spans[-1][2:] == (k, kind):
                spans[-1] = (t, spans[-1][1], k + 1, kind)
            else:
                spans.append((t, k, k + 1, kind))
        return spans


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis))


def _slopes(votes: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's label, and sums of those of each pair of neighbouring labels."""
    rows, length, labels = votes.shape
    ahead, back = votes.copy(), np.zeros_like(votes)
    for t in range(1, length):
        ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + moves, 1)
    for t in range(length - 2, -1, -1):
        step = _log_sum(moves + (votes[:, t + 1] + back[:, t + 1])[:, None], 2)
        back[:, t] = np.where((t + 1 < lengths)[:, None], step, 0)
    total = _log_sum(ahead[np.arange(rows), lengths - 1], 1)
    inside = (np.arange(length) < lengths[:, None])[:, :, None]
    single = np.where(inside, np.exp(np.minimum(ahead + back - total[:, None, None], 0)), 0)
    pairs = ahead[:, :-1, :, None] + moves + (votes + back)[:, 1:, None] - total[:, None, None, None]
    return single, np.where(inside[:, 1:, :, None], np.exp(np.minimum(pairs, 0)), 0).sum((0, 1))


def fit_tagger(words: Words, labels: np.ndarray, kinds: tuple[str, ...], steps: int = 250, penalty: float = 0.005,
               hidden: tuple[float, float] = (0.2, 0.03), doubt: float = 2.0, seed: int = 1) -> WordTagger:
    """Fit on texts with a label for every word, by gradient steps on the penalised likelihood.

    At every step some attributes count as unknown: a share ``hidden[0]`` of
    those of other words and ``hidden[1]`` of those to be found.  So an unseen
    word counts as harmless, unless its neighbours tell otherwise.  Labelled
    texts hold far more to be found than others do; ``doubt`` is the logarithm
    by which the odds of label 0 are raised for that.
    """
    letters, often = np.unique(words.letters[words.letters > 0], return_counts=True)
    sizes = np.diff(words.bounds)
    rows, length = np.flatnonzero(sizes), int(sizes.max(initial=1))
    sizes = sizes[rows]
    names = 1 + 2 * len(kinds)
    empty = WordTagger(kinds, np.unique(words.shapes), letters[often > 1], [], np.zeros((names, names)))
    place = np.arange(-2, length + 2)
    own = (place >= 0) & (place < sizes[:, None])
    word = np.where(own, place + words.bounds[rows][:, None], 0)
    attributes = [np.where(own, a[word], OUTSIDE) for a in empty.attributes(words)]
    inside = own[:, 2:-2]
    true = np.where(inside, labels[word[:, 2:-2]], 0)
    real = np.eye(names)[true] * inside[:, :, None]
    hide = np.where(np.pad(true, ((0, 0), (2, 2))) == 0, *hidden) * own
    moved = np.zeros((names, names))
    np.add.at(moved, (true[:, :-1][inside[:, 1:]], true[:, 1:][inside[:, 1:]]), 1)

    rng = np.random.default_rng(seed)
    state = [np.zeros((len(AROUND), len(known) + 2, names)) for known in (empty.shapes, empty.letters)] + [empty.moves]
    speed, spread = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    for step in range(1, steps + 1):
        seen = [np.where(rng.random(a.shape) < hide, UNKNOWN, a) for a in attributes]
        single, pairs = _slopes(_votes(state[:2], seen, length), sizes, state[2])
        slopes = [np.zeros_like(s) for s in state[:2]] + [moved - pairs]
        for slope, values in zip(slopes, seen):
            for k in range(len(AROUND)):
                np.add.at(slope[k], values[:, k:k + length][inside], (real - single)[inside])
        for k, slope in enumerate(slopes):
            slope = slope - penalty * state[k]
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope ** 2
            state[k] = state[k] + 0.1 * speed[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    state[0][AROUND.index(0), :, 0] += doubt
    return WordTagger(kinds, empty.shapes, empty.letters, [s.astype(np.float32) for s in state[:2]],
                      state[2].astype(np.float32))
