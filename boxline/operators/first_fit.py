"""First fit with depletion over a long stretch of a book's events at once.

Of the entries that can take a request, the one with the smallest id does.
So the smallest id takes all it can, in the order of the requests, whatever
the others hold; the next id chooses from what is left, and so on.  Going
through the entries instead of the requests gives the same matches, and one
entry takes many requests in a single step.

An entry's *versions* are what was stored under its id at different times.
Each can take requests from its own post to the next one under that id.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Requests per block; blocks whose summary rules an entry out are not looked into.
WIDTH = 64
#: Blocks whose summaries are compared at first; then four times as many, and so on.
STRETCH = 256
#: Most ranges that dates are sorted into when hopeless rows are ruled out.
RANGES = 512
#: Pairs of versions and requests up to which all of them are simply compared.
FEW_PAIRS = 1 << 24
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class _Periods:
    """Ranges of start and end dates, to compare many periods with many others at once."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        most = min(RANGES, 64 + isqrt(len(starts)))
        self.edges = []
        for dates in (starts, ends):
            dates = np.unique(dates)
            if len(dates) > most:
                dates = dates[np.linspace(0, len(dates) - 1, most).astype(np.int64)]
            self.edges.append(dates)
        self.shape = tuple(len(e) + 1 for e in self.edges)

    def cells(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        first, last = (e.searchsorted(dates, "right") for e, dates in zip(self.edges, (starts, ends)))
        return first * self.shape[1] + last

    def most_offered(self, cells: np.ndarray, teu: np.ndarray) -> np.ndarray:
        """For requests in each cell, no less than the largest TEU of the entries that cover them."""
        table = np.full(self.shape, -1, np.int64)
        np.maximum.at(table.reshape(-1), cells, teu)
        table = np.maximum.accumulate(table, axis=0)
        return np.maximum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)

    def least_asked(self, cells: np.ndarray, teu: np.ndarray) -> np.ndarray:
        """For entries in each cell, no more than the smallest TEU of the requests that they cover."""
        table = np.full(self.shape, MOST, np.int64)
        np.minimum.at(table.reshape(-1), cells, teu)
        table = np.minimum.accumulate(table[::-1], axis=0)[::-1]
        return np.minimum.accumulate(table, axis=1).reshape(-1)


def _serve(teu: int, found: np.ndarray, asked: np.ndarray):
    """Let one entry serve the requests ``found`` in order; yields those it serves and the TEU left after each."""
    while len(found):
        left = teu - asked[found].cumsum()
        # Requests are taken up to the first that is too large; smaller ones behind it may still fit.
        n = int((left < 0).argmax()) if left[-1] < 0 else len(found)
        yield found[:n], left[:n]
        teu = int(left[n - 1])
        found = found[n:]
        found = found[asked[found] <= teu]


class _Requests:
    """Requests in order, in blocks; those that are taken leave their block's summary."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, teu: np.ndarray):
        blocks = -(-len(teu) // WIDTH)
        self.flat = [np.full(blocks * WIDTH, gone, np.int64) for gone in (LEAST, MOST, MOST)]
        for kept, given in zip(self.flat, (starts, ends, teu)):
            kept[: len(given)] = given
        self.starts, self.ends, self.teu = (kept.reshape(blocks, WIDTH) for kept in self.flat)
        self.latest, self.earliest, self.least = self.starts.max(axis=1), self.ends.min(axis=1), self.teu.min(axis=1)

    def _drop(self, taken: np.ndarray, blocks: np.ndarray) -> None:
        for kept, gone in zip(self.flat, (LEAST, MOST, MOST)):
            kept[taken] = gone
        self.latest[blocks] = self.starts[blocks].max(axis=1)
        self.earliest[blocks] = self.ends[blocks].min(axis=1)
        self.least[blocks] = self.teu[blocks].min(axis=1)

    def take(self, start: int, end: int, teu: int, first: int, behind: int):
        """Let one entry take what it can of the requests from ``first`` to before ``behind``.

        Yields the requests it takes and the TEU left after each.
        """
        at, last, stretch = first // WIDTH, -(-behind // WIDTH), STRETCH
        while at < last:
            part = slice(at, min(at + stretch, last))
            blocks = at + np.flatnonzero((self.least[part] <= teu) & (self.latest[part] >= start) & (self.earliest[part] <= end))
            size = 4
            while len(blocks):
                some, blocks = blocks[:size], blocks[size:]
                fits = np.flatnonzero((self.teu[some] <= teu) & (self.starts[some] >= start) & (self.ends[some] <= end))
                found = some[fits // WIDTH] * WIDTH + fits % WIDTH
                found = found[(found >= first) & (found < behind)]
                all_taken = []
                for taken, left in _serve(teu, found, self.flat[2]):
                    yield taken, left
                    teu = int(left[-1])
                    all_taken.append(taken)
                if all_taken:
                    self._drop(np.concatenate(all_taken), some)
                    blocks = blocks[self.least[blocks] <= teu]
                size *= 4
            at, stretch = at + stretch, stretch * 4


def _compare_all(
    entries: np.ndarray, first: np.ndarray, behind: np.ndarray, requests: np.ndarray, taker: np.ndarray, left: np.ndarray
) -> None:
    """Match few versions and requests; fills in ``taker`` and ``left`` and reduces the entries' TEU."""
    starts, ends, teu = entries[:, :, None]
    first, behind = first[:, None], behind[:, None]
    waiting = np.arange(requests.shape[1])
    done, size = 0, WIDTH
    while done < len(teu) and len(waiting):
        part = slice(done, done + size)
        asked_start, asked_end, asked = requests[:, waiting]
        fits = (teu[part] >= asked) & (starts[part] <= asked_start) & (ends[part] >= asked_end)
        fits &= (first[part] <= waiting) & (behind[part] > waiting)
        free = np.ones(len(waiting), bool)
        for k in np.flatnonzero(fits.any(axis=1)).tolist():
            for taken, rest in _serve(int(teu[done + k, 0]), np.flatnonzero(fits[k] & free), asked):
                free[taken] = False
                taker[waiting[taken]] = done + k
                left[waiting[taken]] = rest
                teu[done + k] = rest[-1]
        waiting = waiting[free]
        done, size = done + size, size * 2


def first_fit(
    ids: pa.Array, entries: np.ndarray, begins: np.ndarray, requests: np.ndarray, at: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Match requests with versions of entries.

    ``entries`` and ``requests`` hold starts, ends and TEU in three rows;
    ``begins`` and ``at`` say when each version was posted and each request
    came, both ascending for the same id and overall.

    Returns the order of the versions by id, which of them are their id's
    last, and their remaining TEU, all in that order; and for every request
    the place of the version that took it in that order (or -1) and the TEU
    left there.
    """
    order = pc.array_sort_indices(ids).to_numpy()
    ids = ids.take(pa.array(order))
    last = np.ones(len(ids), bool)
    if len(ids) > 1:
        last[:-1] = pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
    entries = entries[:, order]
    starts, ends, teu = entries
    taker, left = np.full(len(at), -1), np.zeros(len(at), np.int64)
    if not len(ids) or not len(at):
        return order, last, teu, taker, left

    def reach(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first request each version can take and the first behind its last."""
        first = at.searchsorted(begins[order])
        behind = np.full(len(ids), len(at))
        behind[:-1][~last[:-1]] = first[1:][~last[:-1]]
        return first, behind

    if len(ids) * len(at) <= FEW_PAIRS:
        _compare_all(entries, *reach(at), requests, taker, left)
        return order, last, teu, taker, left

    periods = _Periods(np.concatenate([starts, requests[0]]), np.concatenate([ends, requests[1]]))
    covers, asks = periods.cells(starts, ends), periods.cells(*requests[:2])
    hopeful = np.flatnonzero(periods.most_offered(covers, teu)[asks] >= requests[2])
    at, asks, pending = at[hopeful], asks[hopeful], _Requests(*requests[:, hopeful])
    first, behind = reach(at)

    done, size = 0, WIDTH
    while done < len(ids):
        waiting = np.flatnonzero(taker[hopeful] < 0)
        if not len(waiting):
            break
        part = slice(done, done + size)
        asked = periods.least_asked(asks[waiting], pending.flat[2][waiting])
        useful = (asked[covers[part]] <= teu[part]) & (first[part] < behind[part])
        for k in (done + np.flatnonzero(useful)).tolist():
            for taken, rest in pending.take(int(starts[k]), int(ends[k]), int(teu[k]), int(first[k]), int(behind[k])):
                taker[hopeful[taken]] = k
                left[hopeful[taken]] = rest
                teu[k] = rest[-1]
        done, size = done + size, min(size * 2, 8192)
    return order, last, teu, taker, left
