"""License notices in texts, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.llm.license_texts import NOTICES
from boxline.util import ship_package, spread

WORD = re.compile(r"[^\W_]+")
#: Share of a template's words that a text must have, in order, to be reported.
COVERAGE = 0.8
#: Share of a template's pairs of neighbouring words from which on a place is aligned.
PAIRS = 0.3


def words_of(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def patience_pairs(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned places ``(i, j)`` with ``a[i] == b[j]``, ascending in both.

    Words that occur once in both texts are anchors; the longest ascending
    run of anchors is kept, and the gaps between them are aligned likewise.
    What equals at a gap's two ends is aligned first, so a gap without anchors
    still contributes those.
    """
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {w: k for k, w in enumerate(b[j:j_end], j) if once_b[w] == 1}
        anchors = [(k, place[w]) for k, w in enumerate(a[i:i_end], i) if once_a[w] == 1 and w in place]
        for k, m in _longest_ascending(anchors):
            gaps.append((i, k, j, m))
            pairs.append((k, m))
            i, j = k + 1, m + 1
        if anchors:
            gaps.append((i, i_end, j, j_end))
    return sorted(pairs)


def _longest_ascending(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors whose second places ascend as their first do."""
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(anchors)
    for k, (_, m) in enumerate(anchors):
        at = bisect_left(ends, m)
        ends[at:at + 1], last[at:at + 1] = [m], [k]
        before[k] = last[at - 1] if at else -1
    run, k = [], last[-1] if last else -1
    while k >= 0:
        run.append(anchors[k])
        k = before[k]
    return run[::-1]


def _peaks(starts: np.ndarray, room: int, least: float) -> list[tuple[int, int]]:
    """First and last of the ``starts`` within ``room`` of each other where most gather, and at least ``least``.

    Pairs that a template repeats also point to shifted starts; those are fewer
    than the pairs that agree on the right one.
    """
    ends = np.searchsorted(starts, starts + room, side="right")
    sizes = ends - np.arange(len(starts))
    taken, peaks = np.zeros(len(starts), bool), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        if sizes[i] < least:
            break
        if not taken[i] and (~taken[i : ends[i]]).sum() >= least:
            taken[i : ends[i]] = True
            peaks.append((int(starts[i]), int(starts[ends[i] - 1])))
    return peaks


def marked_words(notice: str) -> tuple[list[str], list[range]]:
    """The words of a notice, and the places of each phrase that it has in braces."""
    words, phrases = [], []
    for k, part in enumerate(re.split("[{}]", notice)):
        own = words_of(part)
        if k % 2:
            phrases.append(range(len(words), len(words) + len(own)))
        words += own
    return words, phrases


def _decided(pairs: list[tuple[int, int]], phrases: list[range]) -> bool:
    """Whether every phrase is aligned in full and stands together in the text."""
    place = {k: i for i, k in pairs}
    return all(k in place and place[k] - k == place.get(own[0], -1) - own[0] for own in phrases for k in own)


class Scanner:
    """Finds the notices of a set of templates in texts."""

    def __init__(self, notices: list[tuple[str, str]], coverage: float):
        self.coverage = coverage
        self.templates = [(name, *marked_words(text)) for name, text in notices]
        known = sorted({w for _, words, _ in self.templates for w in words})
        self.number = {w: k + 1 for k, w in enumerate(known)}
        self.base = len(known) + 1
        pairs = [
            (self.number[a] * self.base + self.number[b], t, k)
            for t, (_, words, _) in enumerate(self.templates) for k, (a, b) in enumerate(zip(words, words[1:]))
        ]
        self.owners: dict[int, list[tuple[int, int]]] = {}
        for p, t, k in pairs:
            self.owners.setdefault(p, []).append((t, k))

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """``(license, coverage, first word, last word)`` of each notice, by place; no two overlap."""
        words = words_of(text or "")
        numbers = np.fromiter((self.number.get(w, 0) for w in words), np.int64, len(words))
        keys = numbers[:-1] * self.base + numbers[1:]
        hits: dict[int, list[int]] = {}
        for at in np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0)).tolist():
            for t, k in self.owners.get(int(keys[at]), ()):
                hits.setdefault(t, []).append(at - k)
        found = []
        for t, own in hits.items():
            name, template, phrases = self.templates[t]
            room = max(2, len(template) // 4)
            for low, high in _peaks(np.sort(np.array(own)), room, PAIRS * (len(template) - 1)):
                aligned = []
                # Without room first: the room may hold parts of a neighbouring notice.
                for spare in (0, room):
                    start = max(0, low - spare)
                    pairs = patience_pairs(words[start : high + len(template) + spare], template)
                    aligned.append([(start + i, k) for i, k in pairs])
                pairs = max(aligned, key=lambda p: (_decided(p, phrases), len(p)))
                if len(pairs) >= self.coverage * len(template) and _decided(pairs, phrases):
                    found.append((len(pairs), name, len(pairs) / len(template), pairs[0][0], pairs[-1][0]))
        kept: list[tuple[str, float, int, int]] = []
        for _, name, share, first, last in sorted(found, key=lambda x: (-x[0], -x[2], x[3], x[1])):
            if all(last < f or first > e for _, _, f, e in kept):
                kept.append((name, share, first, last))
        return sorted(kept, key=lambda x: x[2])


def license_notices(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, coverage: float = COVERAGE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Report the license notices in the whole text of every document.

    Returns one row per notice: ``doc_id``, ``license``, ``coverage`` (share of
    the template's words found in order), and ``first_word`` and ``last_word``
    (places from 0 among the text's words).  Case and punctuation don't count.
    The phrases that a template has in braces, such as name and version, must
    stand in the text as they are.  Of overlapping matches the one with most words is reported.  Null and
    empty texts have none; repeated rows are reported as often as they come.
    """
    ship_package()
    scanner = Scanner(notices, coverage)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
    names = [f.name for f in kind.value_type]

    @F.arrow_udf("array<struct<license: string, coverage: double, first_word: long, last_word: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, x)) for x in scanner.scan(t.as_py())] for t in texts], kind)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return spread(rows).select("doc_id", F.explode(scan("text")).alias("notice")).select("doc_id", "notice.*")
