"""Shapes and letters of all words of some texts, computed with numpy from their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A word's shape and letters are taken from so many bytes at its start.
SEEN_BYTES = 24
#: Runs of digits of different lengths have different shapes up to this length.
COUNTED_DIGITS = 5
UPPER, LOWER, DIGIT = 1, 2, 3

_KIND = np.array([UPPER if 65 <= b <= 90 else LOWER if 97 <= b <= 122 or b >= 128 else DIGIT if 48 <= b <= 57 else b + 4
                  for b in range(256)], np.uint64)
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Byte places of words, the first word of each text, and hashes of shapes and of lower-case letters."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    shapes: np.ndarray
    letters: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words are runs of bytes other than space and the control characters 9 to 13.

    In a shape, letters in a row of one case count once and digits one by one.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | edge[:-1]))
    ends = np.flatnonzero(inside & (np.r_[~inside[1:], True] | edge[1:])) + 1
    size = ends - starts
    shapes, letters = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    before, run = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int8)
    left = np.arange(len(starts))
    with np.errstate(over="ignore"):
        for k in range(SEEN_BYTES):
            left = left[size[left] > k]
            if not len(left):
                break
            byte = data[starts[left] + k]
            kind = _KIND[byte]
            now = np.where(kind == before[left], run[left] + 1, 1).astype(np.int8)
            before[left], run[left] = kind, now
            new = (now == 1) | ((kind == DIGIT) & (now <= COUNTED_DIGITS))
            some = left[new]
            shapes[some] = (shapes[some] + kind[new]) * _FACTOR
            letter = kind <= LOWER
            some = left[letter]
            letters[some] = (letters[some] + _FOLDED[byte[letter]]) * _FACTOR
    return Words(starts, ends, np.searchsorted(starts, offsets), shapes, letters)
