"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Every word gets a 64-bit hash from prefix sums over the column's UTF-8 buffer,
so no Python string is made per word.  The functions run inside Spark tasks on
one Arrow batch at a time; the buffer is read in pieces of about
``PIECE_BYTES``, which bounds the scratch memory however long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _tables() -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(20260301)
    byte_code = rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    folded = byte_code.copy()
    folded[ord("A"):ord("Z") + 1] = byte_code[ord("a"):ord("z") + 1]
    separator = np.zeros(256, bool)
    separator[[32, 9, 10, 11, 12, 13]] = True
    marks = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
    size = PIECE_BYTES + 1
    with np.errstate(over="ignore"):
        power = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _ODD, np.uint64)], dtype=np.uint64)
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        unpower = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)], dtype=np.uint64)
    return byte_code, folded, separator, marks, power, unpower


_CACHE: list = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets in them; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = int(offsets[0]) if len(offsets) else 0
    last = int(offsets[-1]) if len(offsets) else 0
    return data[first:last], offsets - first


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True,
                split_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each row's words in them.

    ``fold_case`` treats A to Z as a to z; ``split_marks`` makes every ASCII
    character but letters and digits a separator.
    """
    if not _CACHE:
        _CACHE.append(_tables())
    byte_code, folded, separator, marks, power, unpower = _CACHE[0]
    codes = folded if fold_case else byte_code
    separator = marks if split_marks else separator
    total = len(data)
    row_start = np.zeros(total + 1, bool)
    row_start[offsets] = True
    sums_seen, starts_seen = [], []
    behind = np.uint64(1)  # the power for the byte after the last word
    for at in range(0, total, PIECE_BYTES):
        end = min(at + PIECE_BYTES, total)
        piece = data[at:end]
        word = ~separator[piece]
        before = np.r_[False, word[:-1]]
        fresh = row_start[at:end]
        starts = np.flatnonzero(word & (~before | fresh))
        after = np.r_[word[1:], False]
        next_fresh = row_start[at + 1:end + 1]
        ends = np.flatnonzero(word & (~after | next_fresh)) + 1
        with np.errstate(over="ignore"):
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(codes[piece] * power[:len(piece)], out=sums[1:])
            found = (sums[ends] - sums[starts]) * unpower[starts]
            lengths = ends - starts
            if at and word[0] and not fresh[0] and not separator[data[at - 1]]:  # the last word goes on
                sums_seen[-1][-1:] += found[:1] * behind
                behind = behind * power[lengths[0]]
                found, starts, lengths = found[1:], starts[1:], lengths[1:]
        if len(found):
            behind = power[lengths[-1]]
            sums_seen.append(found)
            starts_seen.append(starts + at)
    if not sums_seen:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = np.concatenate(starts_seen)
    with np.errstate(over="ignore"):
        return mix(np.concatenate(sums_seen)), np.searchsorted(starts, offsets, side="left")


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each row as sorted hashes, with row offsets.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    words, bounds = word_hashes(*text_buffer(column))
    with np.errstate(over="ignore"):
        factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
        windows = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            windows += words[k:k + len(windows)] * factors[k]
        windows = mix(windows)
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                row = np.sort(windows[a:b - size + 1])
                sets.append(row[np.r_[True, row[1:] != row[:-1]]])
            elif b > a:
                short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([short], np.uint64)))
            else:
                sets.append(words[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else words[:0]), np.r_[0, np.cumsum(sizes)]
