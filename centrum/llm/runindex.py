"""A run-length index of many short texts, with matching statistics.

The texts' Burrows-Wheeler transform is kept as runs of equal bytes, with the text
position of every run's first and last row.  Another text is streamed past it from its
end to its start.  At each byte the index knows a row whose suffix has the longest
match with what was read so far; where that row is preceded by another byte, the search
jumps to the nearest run of the wanted byte above or below, whichever matches longer.
Many texts are streamed at once, one array operation for all of them.
"""

from __future__ import annotations

import numpy as np

_BITS = 21
# Bytes, and one more for each text, that an index can hold.
MOST = (1 << _BITS) - 1


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each position's rank among the keys (equal keys share it), and the positions in
    the keys' order, ties in their own."""
    packed = np.sort(keys << _BITS | np.arange(len(keys)))
    order, keys = packed & MOST, packed >> _BITS
    rank = np.zeros(len(keys), np.int64)
    rank[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return rank, order


class RunIndex:
    """An index of the texts ``data[bounds[i]:bounds[i + 1]]``, each with an owner.

    ``owners_below`` finds, for every run of ``length`` bytes of other texts, the
    smallest owner of a text that holds the same bytes.  Bytes must be below 255, as in
    UTF-8, and ``length`` at least 6.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, owners: np.ndarray,
                 length: int) -> None:
        count, sizes = len(owners), np.diff(bounds)
        n = len(data) + count
        text = np.repeat(np.arange(count), sizes + 1)
        left = (bounds[1:] + np.arange(count))[text] - np.arange(n)  # bytes to the text's end
        symbols = np.zeros(n + 8, np.int64)  # 0 ends a text
        symbols[:n][left > 0] = data.astype(np.int64) + 1
        self.length, self.n = length, n

        # Sort suffixes by their first 5, 10, 20, ... bytes; texts end them.
        keys, going = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(5):
            going &= left > k
            keys = keys << 8 | np.where(going, symbols[k:k + n], 0)
        rank, order = _rank(keys)
        width, most, group = 5, int(sizes.max(initial=1)), None
        while True:
            if 2 * width >= length > width or group is None and width >= most:
                ahead = np.minimum(np.arange(n) + max(length - width, 0), n - 1)
                group = rank << _BITS | rank[ahead]
            if width >= most:
                break
            ahead = np.minimum(np.arange(n) + width, n - 1)
            rank, order = _rank(rank << _BITS | np.where(left > width, rank[ahead] + 1, 0))
            width *= 2

        # Rows whose suffixes share their first ``length`` bytes, and their smallest owner.
        group, fits = group[order], left[order] >= length
        new = np.ones(n, bool)
        new[1:] = (group[1:] != group[:-1]) | ~fits[1:] | ~fits[:-1]
        self.groups = np.flatnonzero(new)
        self.least = np.minimum.reduceat(owners[text[order]], self.groups)

        before = np.where(order > 0, symbols[order - 1], 0)
        starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        ends = np.append(starts[1:], n)
        runs = np.lexsort((starts, before[starts]))  # by byte, then from the top
        self.heads, self.starts = before[starts][runs], starts[runs]
        self.ends = ends[runs]
        self.keys = self.heads * n + self.starts
        sizes = self.ends - self.starts
        self.moves_to = np.cumsum(sizes) - sizes  # the row that a run's first row leads to
        self.first, self.last = order[self.starts], order[self.ends - 1]
        self.top = order[0]

        self.words = np.zeros(n, np.uint64)  # eight bytes from each position
        padded = np.concatenate([symbols[:n], np.zeros(8, np.int64)]).astype(np.uint64)
        for k in range(8):
            self.words |= padded[k:k + n] << np.uint64(8 * k)

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes from positions a and b agree, up to ``most``."""
        out, going = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(going):
            at = out[going]
            x, y = a[going] + at, b[going] + at
            apart = self.words[np.minimum(x, self.n - 1)] ^ self.words[np.minimum(y, self.n - 1)]
            same = np.full(len(going), 8)
            for k in range(7, -1, -1):
                same[(apart >> np.uint64(8 * k) & np.uint64(255)) > 0] = k
            out[going] = at + same
            going = going[(same == 8) & (out[going] < most[going])
                          & (np.maximum(x, y) + 8 < self.n)]
        return np.minimum(out, most)

    def owners_below(self, data: np.ndarray, bounds: np.ndarray, nobody: int) -> np.ndarray:
        """The smallest owner for the run of bytes that starts at each byte of these
        texts; ``nobody`` where no indexed text holds it or the text ends before."""
        found = np.full(len(data), nobody, np.int64)
        order = np.argsort(-np.diff(bounds), kind="stable")
        sizes, ends = np.diff(bounds)[order], bounds[1:][order]
        row, matched = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        at = np.full(len(order), self.top)  # the text position of the row's suffix
        for step in range(int(sizes.max(initial=0))):
            m = int(np.searchsorted(-sizes, -step, side="left"))  # texts longer than ``step``
            row, at, matched = row[:m], at[:m], matched[:m]
            place = ends[:m] - 1 - step
            byte = data[place].astype(np.int64) + 1
            run = np.searchsorted(self.keys, byte * self.n + row, side="right") - 1
            up = (run >= 0) & (self.heads[run] == byte)
            away = np.flatnonzero(~(up & (row < self.ends[run])))
            if len(away):
                self._jump(away, byte, run, up, row, at, matched)
            row = self.moves_to[run] + row - self.starts[run]
            at, matched = at - 1, matched + 1
            lost = run < 0
            row[lost], at[lost], matched[lost] = 0, self.top, 0
            long = np.flatnonzero(matched >= self.length)
            group = np.searchsorted(self.groups, row[long], side="right") - 1
            found[place[long]] = self.least[group]
        return found

    def _jump(self, away, byte, run, up, row, at, matched) -> None:
        """Move the searches ``away`` to the nearest run of their byte, in place."""
        above, below = run[away], np.minimum(run[away] + 1, len(self.heads) - 1)
        has_above = up[away]
        has_below = (self.heads[below] == byte[away]) & (run[away] + 1 < len(self.heads))
        long_above = np.where(has_above, self._common(at[away], self.last[above], matched[away]), -1)
        long_below = np.where(has_below, self._common(at[away], self.first[below], matched[away]), -1)
        higher = long_above >= long_below
        run[away] = np.where(higher, above, below)
        row[away] = np.where(higher, self.ends[above] - 1, self.starts[below])
        at[away] = np.where(higher, self.last[above], self.first[below])
        matched[away] = np.maximum(long_above, long_below)
        run[away[~has_above & ~has_below]] = -1  # no indexed text has this byte
