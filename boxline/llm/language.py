"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.util import ship_package, spread

#: Characters per run: each is predicted from the four before it.
ORDER = 5
#: Absolute discount taken from every count.
DISCOUNT = 0.75
#: A character that no language has seen costs as much as one of this many.
ALPHABET = 2_000
#: Labelled documents per language that a model is learned from, about.
TRAINING_DOCS = 600
#: Further labelled documents per language that scores and limits are calibrated on, about.
CALIBRATION_DOCS = 300
#: Characters scored at a time, so that a long text needs no more memory than this.
BLOCK = 1 << 20
#: Multiplier of the polynomial hash of a run of characters.
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = ord(" ")
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Maps every code point to its lower-case letter, and all but letters to a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


def runs(text: str, table: np.ndarray) -> np.ndarray:
    """Every run of ``ORDER`` characters of a text, one per row.

    Words are lower-cased and stand between single spaces; spaces before the
    text give its first character a full context.  No letters, no runs.
    """
    codes = table[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    codes = np.append(codes, np.uint32(SPACE))
    codes = codes[(codes != SPACE) | (np.append(np.uint32(SPACE), codes[:-1]) != SPACE)]
    if not len(codes):
        return np.empty((0, ORDER), np.uint32)
    codes = np.concatenate([np.full(ORDER - 1, SPACE, np.uint32), codes])
    return np.lib.stride_tricks.sliding_window_view(codes, ORDER)


def hashes(rows: np.ndarray) -> np.ndarray:
    """One hash per row of character codes."""
    found = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        found = found * BASE + column
    return found


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stands in the sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """The models of several languages over shared, sorted hash arrays.

    ``seen[k]`` holds the hashes of the runs of k+1 characters that any
    language has; ``cost[k]`` says per run and language what its last
    character costs after the others (negative log-probability).  Where a run
    is unknown, ``fall[k]`` says what it costs to forget the first character
    of its context, whose hash is in ``contexts[k]``.
    """

    languages: list[str]
    table: np.ndarray = field(default_factory=letter_table)
    seen: list[np.ndarray] = field(default_factory=list)
    cost: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    fall: list[np.ndarray] = field(default_factory=list)
    #: Set by ``calibrate``.
    sharpness: float = 10.0
    limit: float = np.inf
    slack: float = 0.0

    def entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character under each language, and the number of characters."""
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), BLOCK):
            rows = runs(text[at : at + BLOCK], self.table)
            found = hashes(rows)
            ordered = np.sort(found)
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, int)
            distinct, counts = ordered[first], np.diff(np.append(first, len(ordered))).astype(float)
            place, known = _find(self.seen[-1], distinct)
            total += counts[known] @ self.cost[-1][place[known]]
            if not known.all():
                total += self._unseen(rows[_find(distinct[~known], found)[1]])
            n += len(rows)
        return total / max(n, 1), n

    def _unseen(self, rows: np.ndarray) -> np.ndarray:
        """What the last characters of runs cost that no language has seen."""
        total = np.zeros(len(self.languages))
        for k in reversed(range(ORDER - 1)):
            place, known = _find(self.contexts[k + 1], hashes(rows[:, :-1]))
            total += self.fall[k + 1][place[known]].sum(axis=0)
            rows = rows[:, 1:]
            place, known = _find(self.seen[k], hashes(rows))
            total += self.cost[k][place[known]].sum(axis=0)
            rows = rows[~known]
        return total + len(rows) * np.log(ALPHABET)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is rejected as none of the languages."""
        if not self.languages:
            return UNKNOWN, 0.0, not any(map(str.isalpha, text or ""))
        entropy, n = self.entropy(text or "")
        if not n:
            return UNKNOWN, 0.0, True
        best = int(np.argmin(entropy))
        score = 1 / np.exp(-self.sharpness * (entropy - entropy[best])).sum()
        return self.languages[best], float(score), bool(entropy[best] > self.limit + self.slack / np.sqrt(n))

    def calibrate(self, sample: list[tuple[int, np.ndarray, int]]) -> None:
        """Fit scores and the limit of rejection on ``(language, entropies, characters)`` of texts not learned from.

        The score's sharpness is the one under which the right languages are
        likeliest.  The limit lies above what the texts cost, by as much again
        as the costliest exceeds the median, and is wider for short texts.
        """
        if not sample:
            return
        right, entropy, n = (np.array(x) for x in zip(*sample))
        best = entropy.min(axis=1)
        gap = entropy - best[:, None]

        def loss(sharpness: float) -> float:
            return (sharpness * gap[np.arange(len(gap)), right] + np.log(np.exp(-sharpness * gap).sum(axis=1))).mean()

        self.sharpness = min((2.0**k for k in range(-2, 8)), key=loss)
        middle = float(np.median(best))
        long = n >= np.median(n)
        self.limit = middle + 2 * float(best[long].max() - middle)
        self.slack = 2 * float(np.max(np.maximum(best - self.limit, 0) * np.sqrt(n))) + 2 * middle


def learn_models(counts: dict[str, Counter]) -> LanguageModels:
    """Build the models from each language's counts of runs of ``ORDER`` characters.

    Shorter runs count by the number of different characters seen before them.
    """
    models = LanguageModels(sorted(counts))
    by_order = [[counts[language] for language in models.languages]]
    while len(by_order) < ORDER:
        by_order.insert(0, [Counter(run[1:] for run in own) for own in by_order[0]])
    shorter = [{"": 1 / ALPHABET} for _ in models.languages]
    for own_counts in by_order:
        union = sorted(set().union(*own_counts))
        heads = sorted({run[:-1] for run in union})
        chances, falls = [], []
        for own, below in zip(own_counts, shorter):
            total, kinds = Counter(), Counter()
            for run, n in own.items():
                total[run[:-1]] += n
                kinds[run[:-1]] += 1
            fall = {h: DISCOUNT * kinds[h] / total[h] if total[h] else 1.0 for h in heads}
            chances.append({r: max(own[r] - DISCOUNT, 0) / (total[r[:-1]] or 1) + fall[r[:-1]] * below[r[1:]] for r in union})
            falls.append(fall)
        for names, values, keys, costs in ((union, chances, models.seen, models.cost), (heads, falls, models.contexts, models.fall)):
            found = hashes(np.array([[ord(c) for c in name] for name in names], np.uint32).reshape(len(names), -1))
            order = np.argsort(found)
            keys.append(found[order])
            costs.append(-np.log(np.array([[own[name] for own in values] for name in names]))[order])
        shorter = chances
    return models


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Learn and calibrate the models of all languages that label documents in ``docs``.

    Rows without a label or a text are left out.  Of each language about
    ``TRAINING_DOCS`` whole documents are learned from and about
    ``CALIBRATION_DOCS`` others calibrated on, or, where it has fewer, three
    quarters and one quarter of them; a hash of the id chooses them.  Runs are
    counted on the executors; the driver gets counts of different runs only.
    Without labelled text to learn from, the models have no languages.
    """
    ship_package()
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
        (F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / (1 << 30)).alias("draw"),
    ).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([])
    wanted = TRAINING_DOCS + CALIBRATION_DOCS
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, wanted / n))])
    sample = labelled.withColumn("draw", F.col("draw") / shares[F.col("lang")]).filter("draw < 1")
    learned = F.col("draw") < TRAINING_DOCS / wanted
    table = letter_table()

    def count(batches):
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, n = np.unique(runs(text.as_py(), table), axis=0, return_counts=True)
                names = np.ascontiguousarray(rows).view(f"<U{ORDER}").ravel().tolist() if len(rows) else []
                own = counts.setdefault(lang, Counter())
                for name, k in zip(names, n.tolist()):
                    own[name] += k
        for lang, own in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(own), "run": list(own), "n": pa.array(own.values(), pa.int64())})

    counted = spread(sample.filter(learned).select("lang", "text")).mapInArrow(count, "lang string, run string, n long")
    counts: dict[str, Counter] = {}
    for batch in counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow().to_batches(max_chunksize=10_000):
        for lang, run, n in zip(*(column.to_pylist() for column in batch.columns)):
            counts.setdefault(lang, Counter())[run] = n
    if not counts:
        return LanguageModels([])
    models = learn_models(counts)
    del counts

    @F.arrow_udf("struct<entropy: array<double>, n: long>")
    def entropies(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("entropy", "n"), (e.tolist(), n))) for e, n in (models.entropy(t.as_py()) for t in texts)],
                        pa.struct([("entropy", pa.list_(pa.float64())), ("n", pa.int64())]))

    tried = spread(sample.filter(~learned).select("lang", "text")).select("lang", entropies("text").alias("x")).collect()
    place = {lang: i for i, lang in enumerate(models.languages)}
    models.calibrate([(place[r["lang"]], np.array(r.x.entropy), r.x.n) for r in tried if r["lang"] in place and r.x.n])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add a struct ``language`` with ``lang_pred``, ``score`` and ``rejected`` to the rows of ``docs``.

    The prediction is the language under which the whole text's cross-entropy
    per character is lowest (of equal ones the first by name).  A text that is
    null or has no letter is ``und`` with score 0.  ``rejected`` marks those,
    and texts that cost more than any text the limit was calibrated on: text
    in none of the languages.  Models without languages call every text
    ``und`` with score 0 and reject only those without letters.
    """
    ship_package()
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang_pred", "score", "rejected"), models.identify(t.as_py()))) for t in texts], kind)

    return docs.withColumn("language", identify(F.col(text_col).cast("string")))
