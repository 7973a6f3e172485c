"""Runs of words that repeat with a period, as broken generators and copied menus leave them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.util import ship_package, spread

#: A run has at least this many words ...
MIN_WORDS = 6
#: ... and at least this many periods.
MIN_PERIODS = 4
#: Texts are searched together until they have this many bytes.
BLOCK_BYTES = 8_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"


def _named(keys: np.ndarray) -> np.ndarray:
    """A number per key, the same for equal keys; -1 for keys that occur once."""
    _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count[name] > 1, name, -1)


def _joined(first: np.ndarray, second: np.ndarray, apart: int) -> np.ndarray:
    """Names of the strings that ``first`` names at each place, followed by what ``second`` names ``apart`` places on."""
    names = np.full(len(first), -1)
    at = np.flatnonzero((first[:-apart] >= 0) & (second[apart:] >= 0))
    if len(at):
        names[at] = _named(first[at] * len(first) + second[at + apart])
    return names


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(k, places, lags)``: where a string of ``k`` words stands whose next occurrence is ``lag`` words on.

    A run of period ``q`` agrees with itself, ``q`` words on, over at least
    ``max(MIN_WORDS, 4 q) - q`` words.  Periods from ``p`` to ``2 p - 1`` thus
    share a string of ``3 p`` words (5 for period 1).  It is at least as long as
    these periods, which is why the next occurrence inside a run is one period
    on and no farther pairs are needed.  Names of long strings are built from
    names of shorter ones; what occurs once is left out from then on.
    """
    names, size, period = {1: _named(words)}, 1, 1
    while 2 * period < len(words):
        while size < max(4, 2 * period):
            names[2 * size] = _joined(names[size], names[size], size)
            size *= 2
        if not (names[2 * period] >= 0).any():
            return
        k = max(MIN_WORDS - period, (MIN_PERIODS - 1) * period)
        longest = 4 if period == 1 else 2 * period
        grams = _joined(names[longest], names[k - longest], longest)
        at = np.flatnonzero(grams >= 0)
        at = at[np.argsort(grams[at], kind="stable")]
        lag = np.diff(at)
        near = (grams[at[1:]] == grams[at[:-1]]) & (lag >= period) & (lag < 2 * period)
        order = np.argsort(at[:-1][near])
        yield k, at[:-1][near][order], lag[near][order]
        names.pop(period)
        period *= 2


def _agreement(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from that ``lag`` words on."""
    size = 64
    while at + lag < len(words):
        ahead = words[at + lag : at + lag + size]
        differ = np.flatnonzero(ahead != words[at : at + len(ahead)])
        if len(differ):
            return at + int(differ[0])
        at, size = at + len(ahead), size * 2
    return at


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` in a sequence of word numbers, by start, then period.

    A run is a stretch with smallest period ``q``, of ``MIN_WORDS`` words and
    ``MIN_PERIODS`` periods at least, that neither neighbouring word extends.
    """
    runs = []
    for k, places, lags in _seeds(words):
        covered: dict[int, int] = {}
        for at, lag in zip(places.tolist(), lags.tolist()):
            # Every string of k words inside a run is a seed: the first one starts it, the others lie in what is covered.
            if at < covered.get(lag, 0):
                continue
            end = covered[lag] = _agreement(words, at + k, lag)
            if end - at + lag >= max(MIN_WORDS, MIN_PERIODS * lag):
                runs.append((at, end - at + lag, lag))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _search(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and the text without repeats."""
    split = [text.split() for text in texts]
    words = [word for own in split for word in own]
    ends = np.cumsum([len(own) for own in split])
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    # Words of different texts never count as equal, so no run leaves its text.
    ids += np.repeat(np.arange(len(split)), [len(own) for own in split]) * len(number)
    found: list[list[dict]] = [[] for _ in texts]
    for start, length, period in find_runs(np.unique(ids, return_inverse=True)[1]) if words else ():
        doc = int(np.searchsorted(ends, start, "right"))
        found[doc].append({"start": start - int(ends[doc]) + len(split[doc]), "length": length, "period": period})
    for own, runs in zip(split, found):
        if runs:
            kept = np.ones(len(own), bool)
            for r in runs:
                kept[r["start"] + r["period"] : r["start"] + r["length"]] = False
            own[:] = [own[i] for i in np.flatnonzero(kept)]
    return found, [b" ".join(own) for own in split]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find stretches of words that repeat at least four times in a row, and collapse them to one period.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start, then period; see
    ``find_runs``) and ``collapsed``, the words joined by one space without those
    that a run holds after its first period.  Words are what stands between
    ASCII white space.  Null and empty texts have no runs and collapse to an
    empty text.  Whole texts are searched, however long; rows never move.
    """
    ship_package()

    def search(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            blocks = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                runs, collapsed = _search(texts[start:end])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                columns = [batch.column(0).slice(start, end - start), pa.array(runs, kind), pa.array(collapsed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = spread(rows).mapInArrow(search, f"doc_id {kind}, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
