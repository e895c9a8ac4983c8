"""Signature trees over blocks of sets, searched in pairs with numpy.

A set of ``n`` hashes has a bitmap of at least ``8 n`` bits.  Inner nodes hold
the OR of their children's bitmaps and the range of their sizes.  From these
follows the largest overlap that any two sets below a pair of nodes can have;
pairs of nodes that cannot reach the wanted similarity are not opened.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
FRONTIER = 1 << 16


def bitmap_bytes(sizes: np.ndarray) -> np.ndarray:
    """Bytes of the bitmaps of sets of these sizes: a power of two, 8 at least."""
    return np.int64(8) << np.ceil(np.log2(np.maximum(sizes / 8, 1))).astype(np.int64)


def bitmap(hashes: np.ndarray, n_bytes: int) -> bytes:
    bits = np.zeros(n_bytes * 8, np.uint8)
    bits[(hashes & np.uint64(n_bytes * 8 - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _fold(bitmaps: np.ndarray) -> np.ndarray:
    """Bitmaps of half the width: hashes are placed by their low bits."""
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] | bitmaps[:, half:]


def _search(block: np.ndarray, size: np.ndarray, group: np.ndarray, maps: np.ndarray, percent: int):
    """Pairs of rows of one block and different groups that may be similar; rows are sorted by block."""
    bits = np.bitwise_count(maps).sum(1, dtype=np.int64)
    levels = [(block, size, size, size - bits, group, maps, None)]
    while True:
        of, lo, hi, slack, own, ored, _ = levels[-1]
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        if len(first) == len(of):
            break
        rank = np.arange(len(of)) - np.repeat(first, np.diff(np.r_[first, len(of)]))
        starts = np.flatnonzero(rank % FANOUT == 0)
        same = np.minimum.reduceat(own, starts) == np.maximum.reduceat(own, starts)
        levels.append((of[starts], np.minimum.reduceat(lo, starts), np.maximum.reduceat(hi, starts),
                       np.maximum.reduceat(slack, starts), np.where(same, own[starts], -1),
                       np.bitwise_or.reduceat(ored, starts, axis=0), np.r_[starts, len(of)]))

    def possible(level: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        _, lo, hi, slack, own, ored, _ = levels[level]
        keep = (100 * hi[x] >= percent * lo[y]) & (100 * hi[y] >= percent * lo[x])
        keep &= (own[x] != own[y]) | (own[x] < 0)
        x, y = x[keep], y[keep]
        common = np.bitwise_count(ored[x] & ored[y]).sum(1, dtype=np.int64)
        most = np.minimum(common + np.minimum(slack[x], slack[y]), np.minimum(hi[x], hi[y]))
        keep[keep] = (100 + percent) * most >= percent * (lo[x] + lo[y])
        return keep

    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        level, x, y = todo.pop()
        if len(x) > FRONTIER:
            todo += [(level, x[FRONTIER:], y[FRONTIER:])]
            x, y = x[:FRONTIER], y[:FRONTIER]
        keep = possible(level, x, y)
        x, y = x[keep], y[keep]
        if not len(x):
            continue
        if level == 0:
            yield x[x != y], y[x != y]
            continue
        child = levels[level][6]
        i, j = (k.ravel() for k in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT)))
        left, right = (child[x][:, None] + i).ravel(), (child[y][:, None] + j).ravel()
        real = (left < np.repeat(child[x + 1], len(i))) & (right < np.repeat(child[y + 1], len(i))) & (left <= right)
        todo.append((level - 1, left[real], right[real]))


def similar_pairs(block: np.ndarray, size: np.ndarray, group: np.ndarray, maps: list[bytes], percent: int):
    """Yield index pairs of rows that share a block, differ in group and may reach ``percent`` similarity.

    Sets that are similar enough have bitmaps of equal or neighbouring width,
    so each width is searched together with the next one folded to it.
    """
    width = np.array([len(m) for m in maps])
    for w in np.unique(width):
        rows = np.flatnonzero((width == w) | (width == 2 * w))
        rows = rows[np.lexsort((size[rows], group[rows], block[rows]))]
        words = np.empty((len(rows), max(w // 8, 1)), np.uint64)
        wide = width[rows] == 2 * w
        for pick, fold in ((~wide, False), (wide, True)):
            if pick.any():
                raw = np.frombuffer(b"".join([maps[r] for r in rows[pick]]), np.uint64).reshape(int(pick.sum()), -1)
                words[pick] = _fold(raw) if fold else raw
        for x, y in _search(block[rows], size[rows], group[rows], words, percent):
            own = ~(wide[x] & wide[y])  # two wide ones meet in the search of their own width
            yield rows[x[own]], rows[y[own]]
