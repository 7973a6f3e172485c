"""Ordered allocation: replay keyed posts in commit order, first fit with depletion.

For each keyed request ``r``, in ``seq`` order within its market:

1. ``r`` is stored under (market, type, id), replacing any earlier entry
   whole, with its posted TEU;
2. among entries of the side ``r`` searches that can take it (see
   ``boxline.operators.matching``), the one with the smallest id in byte
   order loses ``r.teu``.

``r`` itself is never reduced, entries at 0 TEU stay and still take 0-TEU
requests, and a repost resets TEU without refunding earlier draws.

Each match changes what later requests see, so this is a sequential replay.
It splits exactly in three ways, and Spark runs the pieces in parallel:

* by market, since markets are independent books;
* by side: a request inserts into its own type's book and probes the
  opposite side, so the Supply book and the Demand book evolve
  independently.  Types other than Supply and Demand are stored but never
  searched; they only need last-write-wins (``requests.upsert``);
* by date island: entries can only compete for a request when their periods
  touch, so in large books stretches of dates that no entry bridges are
  replayed apart (see ``with_date_islands``).

Events are partitioned by book and island and sorted (stored entries first,
then by seq); an Arrow function (``mapInArrow``) streams through them,
holding only the current book and its next events, which it matches together
(see ``boxline.operators.first_fit``).  A book with more
distinct ids than ``MAX_BOOK_ENTRIES`` is replayed in id ranges (see
``replay``).  The replay's output is written to the checkpoint folder once
and every report reads it from there.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxline.operators import requests as rq
from boxline.operators.first_fit import first_fit
from boxline.util import cut_lineage, ship_package, utc_day

STORED, POST, PROBE = 0, 1, 2
SIDES = ("Supply", "Demand")

REPLAY_OUT = T.StructType(
    [
        T.StructField("market", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("teu", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("from_book", T.BooleanType()),
    ]
)


_ARROW_OUT = pa.schema(
    [
        ("market", pa.int64()),
        ("side", pa.string()),
        ("row_kind", pa.string()),
        ("seq", pa.int64()),
        ("id", pa.string()),
        ("teu", pa.int64()),
        ("version", pa.int64()),
        ("from_book", pa.bool_()),
    ]
)


class Book:
    """One (market, side) book, in id order, cut into blocks of up to ``WIDTH`` entries.

    Every block has a summary (largest TEU, earliest start, latest end).  A
    probe compares the summaries of ``STRETCH`` blocks, then of four times as
    many, and looks into the blocks that could serve it, lowest ids first; a
    post shifts the entries of one block.  Both costs hardly grow with the book.
    """

    WIDTH = 64
    STRETCH = 256

    def __init__(self):
        self.most = -1  # no entry ever had more TEU
        self.firsts: list[str] = []  # the smallest id of each block, in order
        self.rows = np.empty(0, np.int64)  # where each block is kept
        self.top, self.low, self.high = (np.empty(0, np.int64) for _ in range(3))
        self.ids: list[list[str]] = []
        self.cells = np.zeros((5, 16, self.WIDTH), np.int64)  # teu, from, to, version, stored
        self.cells[0] = -1  # an unused place serves no request

    def _summarise(self, k: int) -> None:
        row = self.rows[k]
        n = len(self.ids[row])
        self.top[k] = self.cells[0, row, :n].max()
        self.low[k] = self.cells[1, row, :n].min()
        self.high[k] = self.cells[2, row, :n].max()

    def _open(self, k: int, ids: list[str]) -> int:
        """Start the ``k``-th block; returns where it is kept."""
        row = len(self.ids)
        if row == self.cells.shape[1]:
            grown = np.zeros_like(self.cells)
            grown[0] = -1
            self.cells = np.concatenate([self.cells, grown], axis=1)
        self.ids.append(ids)
        self.firsts.insert(k, ids[0])
        self.rows = np.insert(self.rows, k, row)
        self.top, self.low, self.high = (np.insert(x, k, 0) for x in (self.top, self.low, self.high))
        return row

    def put(self, id_: str, entry: tuple[int, int, int, int, int]) -> None:
        """Store ``(teu, from, to, version, stored)`` under an id, replacing what is there."""
        teu, start, end = entry[:3]
        self.most = max(self.most, teu)
        k = max(bisect.bisect_right(self.firsts, id_) - 1, 0)
        if not self.firsts:
            self.cells[:, self._open(0, [id_]), 0] = entry
            return self._summarise(0)
        row = self.rows[k]
        ids = self.ids[row]
        at = bisect.bisect_left(ids, id_)
        if at < len(ids) and ids[at] == id_:
            self.cells[:, row, at] = entry
            return self._summarise(k)
        if len(ids) == self.WIDTH:
            half = self.WIDTH // 2
            upper = self._open(k + 1, ids[half:])
            self.cells[:, upper, : self.WIDTH - half] = self.cells[:, row, half:]
            self.cells[0, row, half:] = -1
            del ids[half:]
            self._summarise(k)
            self._summarise(k + 1)
            return self.put(id_, entry)
        if at < len(ids):
            self.cells[:, row, at + 1 : len(ids) + 1] = self.cells[:, row, at : len(ids)].copy()
        ids.insert(at, id_)
        self.firsts[k] = ids[0]
        self.cells[:, row, at] = entry
        if teu > self.top[k]:
            self.top[k] = teu
        if start < self.low[k]:
            self.low[k] = start
        if end > self.high[k]:
            self.high[k] = end

    def take(self, frm: int, to: int, teu: int) -> tuple[str, int, int, int] | None:
        """Deduct ``teu`` from the eligible entry with the smallest id.

        Returns its id, remaining TEU, version and whether it was stored.
        """
        if teu > self.most:
            return None
        # As arrays, these are not converted again for each comparison.
        need, start, end = np.array(teu), np.array(frm), np.array(to)
        first, stretch = 0, self.STRETCH
        while first < len(self.rows):
            part = slice(first, first + stretch)
            blocks = first + np.flatnonzero((self.top[part] >= need) & (self.low[part] <= start) & (self.high[part] >= end))
            at, size = 0, 16
            while at < len(blocks):
                some = self.rows[blocks[at : at + size]]
                open_teu, starts, ends = (cells.take(some, axis=0) for cells in self.cells[:3])
                fits = (open_teu >= need) & (starts <= start) & (ends >= end)
                block, slot = divmod(int(fits.argmax()), self.WIDTH)
                if fits[block, slot]:
                    k, row = blocks[at + block], some[block]
                    left = int(open_teu[block, slot]) - teu
                    self.cells[0, row, slot] = left
                    if left + teu == self.top[k]:
                        self.top[k] = self.cells[0, row].max()
                    return self.ids[row][slot], left, *self.cells[3:, row, slot].tolist()
                at, size = at + size, size * 4
            first, stretch = first + stretch, stretch * 4
        return None

    def entries(self):
        """``(id, teu, version, stored)`` of every entry, in id order."""
        for row in self.rows.tolist():
            teu, _, _, version, stored = self.cells[:, row, : len(self.ids[row])].tolist()
            yield from zip(self.ids[row], teu, version, stored)


#: Rows that leave a task together.
OUT_ROWS = 50_000
#: Events of a book that are matched together, or as many as it has entries if these are more.
STEP_EVENTS = 200_000
#: Marks an entry whose version is unknown.
NO_VERSION = np.iinfo(np.int64).min


def _ints(events: pa.Table, name: str, missing: int = 0) -> np.ndarray:
    return pc.fill_null(events.column(name), missing).to_numpy().astype(np.int64)


def _versions(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=values == NO_VERSION)


class _PartOfBook:
    """The entries of one part of a book while its events pass by."""

    def __init__(self, market: int | None, side: str):
        self.market, self.side = market, side
        self.ids = pa.array([], pa.large_string())
        self.cells = np.empty((5, 0), np.int64)  # from, to, teu, version, stored

    def _rows(self, kind: str, seq: pa.Array, ids: pa.Array, teu: pa.Array, versions: np.ndarray, stored: pa.Array):
        for at in range(0, len(ids), OUT_ROWS):
            n = min(OUT_ROWS, len(ids) - at)
            same = [pa.repeat(pa.scalar(v, t), n) for v, t in ((self.market, pa.int64()), (self.side, pa.string()), (kind, pa.string()))]
            rest = [x.slice(at, n) for x in (seq, ids, teu, _versions(versions), stored)]
            yield pa.RecordBatch.from_arrays([*same, rest[0], rest[1].cast(pa.string()), *rest[2:]], schema=_ARROW_OUT)

    def replay(self, events: pa.Table):
        """Match the next events; yields one row per probe."""
        kind = _ints(events, "kind")
        numbers = np.stack([_ints(events, name) for name in ("from_date", "to_date", "teu")])
        puts, probes = np.flatnonzero(kind != PROBE), np.flatnonzero(kind == PROBE)
        posted = events.column("id").cast(pa.large_string()).combine_chunks().take(pa.array(puts))
        ids = pa.concat_arrays([self.ids, posted])
        versions = np.stack([_ints(events, "version", NO_VERSION)[puts], kind[puts] == STORED])
        cells = np.concatenate([self.cells, np.concatenate([numbers[:, puts], versions])], axis=1)
        begins = np.concatenate([np.full(len(self.ids), -1), puts])
        order, last, teu, taker, left = first_fit(ids, cells[:3], begins, numbers[:, probes], probes)
        ids, cells = ids.take(pa.array(order)), cells[:, order]
        cells[2] = teu
        if len(probes):
            missed = taker < 0
            version, stored = np.full((2, len(probes)), NO_VERSION)
            version[~missed], stored[~missed] = cells[3:, taker[~missed]]
            seq = events.column("seq").combine_chunks().take(pa.array(probes))
            yield from self._rows(
                "probe", seq, ids.take(pa.array(taker, mask=missed)), pa.array(left, mask=missed), version,
                pa.array(stored == 1, mask=missed),
            )
        self.ids, self.cells = ids.filter(pa.array(last)), cells[:, last]

    def entries(self):
        """One row per entry."""
        _, _, teu, version, stored = self.cells
        yield from self._rows("entry", pa.nulls(len(teu), pa.int64()), self.ids, pa.array(teu), version, pa.array(stored == 1))


def _runs(events: pa.RecordBatch) -> list[tuple[int, int]]:
    """Where the rows of each part of a book begin and end."""
    ends = [pc.run_end_encode(events.column(name)).run_ends.to_numpy() for name in PART_OF_BOOK]
    ends = np.unique(np.concatenate(ends)).tolist()
    return list(zip([0, *ends], ends))


def _replayed(batches):
    """The replay's rows, in batches of any size (see ``replay_sorted``)."""
    key = part = None
    waiting: list[pa.RecordBatch] = []

    def catch_up():
        if waiting:
            yield from part.replay(pa.Table.from_batches(waiting))
            waiting.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        for start, end in _runs(batch):
            k = tuple(batch.column(name)[start].as_py() for name in PART_OF_BOOK)
            if part is None or k != key:
                if part is not None:
                    yield from catch_up()
                    yield from part.entries()
                key, part = k, _PartOfBook(*k[:2])
            waiting.append(batch.slice(start, end - start))
            if sum(x.num_rows for x in waiting) >= max(STEP_EVENTS, len(part.ids)):
                yield from catch_up()
    if part is not None:
        yield from catch_up()
        yield from part.entries()


def replay_sorted(batches):
    """Replay every part of a book in a partition sorted by (market, side, island, order).

    Events arrive in Arrow batches, stored entries first and then by seq, so
    they stream through: only the current part's entries and its next events
    are held in memory.  Each probe yields a 'probe' row (matched id and
    remaining TEU, or nulls); when a part is complete its entries are emitted
    as 'entry' rows.
    """
    rows: list[pa.RecordBatch] = []
    n = 0
    for some in _replayed(batches):
        rows.append(some)
        n += some.num_rows
        if n >= OUT_ROWS:
            yield from pa.Table.from_batches(rows).combine_chunks().to_batches()
            rows, n = [], 0
    yield from pa.Table.from_batches(rows, _ARROW_OUT).combine_chunks().to_batches()


def replay_events(posts: DataFrame, initial: DataFrame | None) -> DataFrame:
    """Events for the replay: stored entries, posts and probes per (market, side)."""
    cols = ["market", "side", "kind", "seq", "id", "from_date", "to_date", "teu", "version"]
    searched = F.col("type").isin(*SIDES)
    inserts = posts.where(searched).select(
        "market", F.col("type").alias("side"), F.lit(POST).alias("kind"), "seq", "id",
        "from_date", "to_date", "teu", F.col("seq").alias("version"),
    )
    probes = posts.select(
        "market", rq.searched_side(F.col("type")).alias("side"), F.lit(PROBE).alias("kind"),
        "seq", F.lit(None).cast("string").alias("id"), "from_date", "to_date", "teu",
        F.lit(None).cast("bigint").alias("version"),
    )
    events = inserts.unionByName(probes)
    if initial is not None:
        stored = initial.where(searched).select(
            "market", F.col("type").alias("side"), F.lit(STORED).alias("kind"),
            F.lit(None).cast("bigint").alias("seq"), "id", "from_date", "to_date", "teu",
            F.col("last_seq").alias("version"),
        )
        events = stored.unionByName(events)
    return events.select(*cols)


#: What one replay task works through in order.
PART_OF_BOOK = ["market", "side", "island"]


def with_date_islands(events: DataFrame) -> DataFrame:
    """Add ``island``, the first date of the stretch of dates an event belongs to.

    An entry serves a request only if it covers its dates; for an inverted
    request, if it touches them.  Lay out the periods of all entries, each
    spanning every version posted under its id, and of all inverted requests:
    where a period starts after all earlier ones have ended, nothing before
    and after can ever meet.  A request between two islands goes to the
    earlier one and finds nothing there.  Events without a market stay
    together.

    Periods are reduced to one row per start date before the running maximum
    is taken, so a market's work here grows with its dates, not its requests.
    """
    book = ["market", "side"]
    stored = F.col("kind") != F.lit(PROBE)
    dated = events.withColumn("start", F.least("from_date", "to_date"))
    end = F.greatest("from_date", "to_date")
    spans = dated.where(stored).groupBy(*book, "id").agg(F.min("start").alias("start"), F.max(end).alias("reach")).drop("id")
    others = dated.select(*book, "start", F.when(~stored & (F.col("from_date") > F.col("to_date")), end).alias("reach"))
    dates = spans.unionByName(others).groupBy(*book, "start").agg(F.max("reach").alias("reach"))
    upto = Window.partitionBy(*book).orderBy("start")
    before = F.max("reach").over(upto.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("reach").isNotNull() & (before.isNull() | (F.col("start") > before))
    dates = dates.select(*book, "start", F.when(opens, F.col("start")).alias("island"))
    dates = dates.select(*book, "start", F.max("island").over(upto).alias("island"))
    return dated.join(dates, [*book, "start"], "left").select(*events.columns, "island")


#: Events from which a book is cut into date islands.
LARGE_BOOK = 200_000


def book_sizes(events: DataFrame) -> DataFrame:
    """Events and stored versions of entries per (market, side), written once."""
    stored = F.count(F.when(F.col("kind") != F.lit(PROBE), 1))
    sizes = events.groupBy("market", "side").agg(F.count(F.lit(1)).alias("events"), stored.alias("stored"))
    return cut_lineage(sizes, "book-sizes")


def in_parts(events: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``island``: large books are cut into date islands, all others stay whole.

    A small book takes less time to work through than its islands take to find.
    """
    large = sizes.where(F.col("events") >= LARGE_BOOK).select("market", "side")
    whole = F.lit(0).cast("bigint").alias("island")
    if large.isEmpty():
        return events.select("*", whole)
    # There are at most as many as LARGE_BOOK goes into all events.
    large = F.broadcast(large)
    others = events.join(large, ["market", "side"], "left_anti").select(*events.columns, whole)
    return others.unionByName(with_date_islands(events.join(large, ["market", "side"], "left_semi")))


# Largest number of entries of one book that a replay task holds at once.
MAX_BOOK_ENTRIES = 4_000_000
#: Events per replay task, on average.  Their rows are small but costly, so size in bytes would make too few tasks.
TASK_EVENTS = 100_000


def _replay_pass(events: DataFrame, tasks: int) -> DataFrame:
    ordered = events.repartition(tasks, *PART_OF_BOOK).sortWithinPartitions(
        *PART_OF_BOOK, (F.col("kind") != F.lit(STORED)).alias("_late"), "seq"
    )
    return ordered.mapInArrow(replay_sorted, REPLAY_OUT)


def _id_ranges(inserts: DataFrame, max_entries: int) -> DataFrame:
    """The part of a book and id with ``part``: consecutive id ranges of at most ``max_entries`` ids.

    A distributed sort numbers the ids in byte order; ``rank_in_groups``
    turns that into ranks within each book without gathering a book in one
    task.
    """
    ids = inserts.select(*PART_OF_BOOK, "id").distinct()
    numbered = cut_lineage(
        ids.orderBy(*PART_OF_BOOK, "id").withColumn("_k", F.monotonically_increasing_id()), "book-ids"
    )
    ranked = rq.rank_in_groups(numbered, PART_OF_BOOK, "_k")
    return ranked.select(*PART_OF_BOOK, "id", F.floor(F.col("rank0") / F.lit(max_entries)).cast("int").alias("part"))


def replay(posts: DataFrame, initial: DataFrame | None = None, max_entries: int = MAX_BOOK_ENTRIES) -> DataFrame:
    """Run the replay; returns probe and entry rows (see ``replay_sorted``).

    Events are hash-partitioned by book and date island and sorted within each
    partition (Spark's sort spills to disk), so their events arrive in order
    and stream through the replay, which holds only that part of the book.

    An island with more than ``max_entries`` distinct ids is cut into id ranges
    and replayed in passes, lowest ids first: pass ``j`` holds only range
    ``j``'s entries and replays the probes that no lower range could serve.
    First fit takes the smallest eligible id, so a probe served in range
    ``j`` is exactly the one the single book would have served, and a
    range's entries change only through the probes that reach it.
    """
    ship_package()
    events = replay_events(posts, initial)
    sizes = book_sizes(events)
    events = in_parts(events, sizes)
    inserts = events.where(F.col("kind") != F.lit(PROBE))
    # Inserts per book bound the distinct ids of its islands from above and need no
    # shuffle of ids; the exact count is taken only when that bound is too large.
    bound, total = sizes.agg(F.max("stored"), F.sum("events")).first()
    tasks = (total or 0) // TASK_EVENTS + 1
    if (bound or 0) <= max_entries:
        return _replay_pass(events, tasks)
    sizes = inserts.select(*PART_OF_BOOK, "id").distinct().groupBy(*PART_OF_BOOK).count()
    largest = sizes.agg(F.max("count")).first()[0] or 0
    if largest <= max_entries:
        return _replay_pass(events, tasks)

    parts = _id_ranges(inserts, max_entries)
    n_parts = parts.groupBy("market", "side").agg((F.max("part") + 1).alias("_parts"))
    staged = cut_lineage(inserts.join(parts, [*PART_OF_BOOK, "id"]), "book-parts")
    pending = events.where(F.col("kind") == F.lit(PROBE))
    done = []
    passes = (largest + max_entries - 1) // max_entries
    for j in range(passes):
        ev = staged.where(F.col("part") == j).drop("part").unionByName(pending)
        out = cut_lineage(_replay_pass(ev, tasks), f"replay-pass-{j}")
        done.append(out.where((F.col("row_kind") == "entry") | F.col("id").isNotNull()))
        missed = out.where((F.col("row_kind") == "probe") & F.col("id").isNull())
        # A probe missed by a book's last range is final; otherwise it moves on.
        missed = missed.join(n_parts, ["market", "side"], "left")
        last = F.coalesce(F.col("_parts"), F.lit(0)) <= j + 1
        done.append(missed.where(last).drop("_parts"))
        moving = missed.where(~last).select("market", "side", "seq")
        pending = cut_lineage(
            pending.join(moving, ["market", "side", "seq"], "left_semi"), f"replay-pending-{j}"
        )
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


class LedgerRun:
    """One processing of an invocation log against a starting book.

    ``invocations``: the raw log.  ``initial``: the starting book with the
    book columns (market, type, id, vendor, from_date, to_date, teu,
    constraints, last_seq), or None for empty books; ``initial_is_table``
    says it is already a written snapshot, so it is not written again.  The
    replay runs once and is materialised; every output below reads it.
    """

    def __init__(
        self,
        invocations: DataFrame,
        initial: DataFrame | None = None,
        materialise: bool = True,
        initial_is_table: bool = False,
    ):
        if initial is not None and materialise and not initial_is_table:
            # The starting book feeds the replay, the merge and the reports;
            # decode (or read) it once.
            initial = cut_lineage(initial, "initial-book")
        self.initial = initial
        statuses = rq.statuses(invocations).select(
            "seq", "tx_id", "market", "submitter", "type", "id", "vendor", "from_date", "to_date",
            "teu", "constraints", "posted_id_empty", "reject_reason",
        )
        # The log is decoded once; statuses and posts are read from the table.
        self.statuses = cut_lineage(statuses, "statuses") if materialise else statuses
        self.posts = self.statuses.where(F.col("reject_reason").isNull()).drop("reject_reason", "submitter")
        out = replay(self.posts, initial)
        self.replayed = cut_lineage(out, "replay") if materialise else out

    @property
    def probes(self) -> DataFrame:
        return self.replayed.where(F.col("row_kind") == "probe").select(
            "seq", "market", F.col("side").alias("matched_type"),
            F.col("id").alias("matched_id"), F.col("teu").alias("remaining_teu"),
            "version", "from_book",
        )

    def allocations(self) -> DataFrame:
        """One row per keyed request: seq, market, matched_id, remaining_teu."""
        return self.probes.select("seq", "market", "matched_id", "remaining_teu")

    def outcomes(self) -> DataFrame:
        """One row per invocation with its status and match."""
        s = self.statuses.select("seq", "market", F.coalesce("reject_reason", F.lit("ok")).alias("status"))
        p = self.probes.select("seq", "matched_id", "remaining_teu")
        return s.join(p, "seq", "left").select("seq", "market", "status", "matched_id", "remaining_teu")

    def book(self) -> DataFrame:
        """The resulting book: last post per key, TEU after every draw since."""
        base = self.initial if self.initial is not None else self.posts.sparkSession.createDataFrame(
            [], "market bigint, type string, id string, vendor string, from_date bigint, "
            "to_date bigint, teu bigint, constraints string, last_seq bigint"
        )
        merged = rq.upsert(base, self.posts)
        final = self.replayed.where(F.col("row_kind") == "entry").select(
            "market", F.col("side").alias("type"), "id", F.col("teu").alias("_teu")
        )
        out = merged.join(final, rq.BOOK_KEY, "left")
        return out.select(
            *rq.BOOK_KEY, "vendor", "from_date", "to_date",
            F.coalesce("_teu", "teu").alias("teu"), "constraints", "last_seq",
        )

    def matched_pairs(self) -> DataFrame:
        m = self.probes.where(F.col("matched_id").isNotNull())
        req = self.posts.select(
            "seq", F.col("type").alias("request_type"), F.col("id").alias("request_id"),
            F.col("vendor").alias("request_vendor"), F.col("teu").alias("request_teu"),
        )
        post_vendor = self.posts.select(F.col("seq").alias("version"), F.col("vendor").alias("_pv"))
        out = m.join(req, "seq").join(post_vendor, "version", "left")
        if self.initial is not None:
            book_vendor = self.initial.select(
                "market", F.col("type").alias("matched_type"), F.col("id").alias("matched_id"),
                F.col("vendor").alias("_bv"),
            )
            out = out.join(book_vendor, ["market", "matched_type", "matched_id"], "left")
            vendor = F.when(F.col("from_book"), F.col("_bv")).otherwise(F.col("_pv"))
        else:
            vendor = F.col("_pv")
        return out.select(
            "seq", "market", "request_type", "request_id", "request_vendor", "request_teu",
            "matched_type", "matched_id", vendor.alias("matched_vendor"), "remaining_teu",
        )

    def vendor_settlement(self) -> DataFrame:
        """TEU that vendors passed to each other, per market and direction.

        The supply's vendor gives, whichever of the two was posted last.
        """
        pairs = self.matched_pairs().where(F.col("request_type").isin(*SIDES))
        asked = F.col("request_type") == F.lit("Demand")
        return pairs.groupBy(
            "market",
            F.when(asked, F.col("matched_vendor")).otherwise(F.col("request_vendor")).alias("giver"),
            F.when(asked, F.col("request_vendor")).otherwise(F.col("matched_vendor")).alias("taker"),
        ).agg(F.count(F.lit(1)).alias("matches"), F.sum("request_teu").cast("bigint").alias("teu"))

    def unmatched_demand(self) -> DataFrame:
        d = self.posts.where(F.col("type") == F.lit("Demand"))
        m = self.probes.select("seq", "matched_id")
        return d.join(m, "seq").where(F.col("matched_id").isNull()).select(
            "seq", "market", "id", "from_date", "to_date", "teu"
        )

    def entry_ledger(self) -> DataFrame:
        posts = self.posts.select(
            "market", "type", "id", "seq", F.lit("post").alias("kind"),
            F.lit(None).cast("bigint").alias("delta"), F.col("teu").alias("teu_after"),
        )
        req_teu = self.posts.select("seq", F.col("teu").alias("_rteu"))
        draws = self.probes.where(F.col("matched_id").isNotNull()).join(req_teu, "seq").select(
            "market", F.col("matched_type").alias("type"), F.col("matched_id").alias("id"), "seq",
            F.lit("draw").alias("kind"), (-F.col("_rteu")).alias("delta"),
            F.col("remaining_teu").alias("teu_after"),
        )
        return posts.unionByName(draws)

    def book_turnover(self, invocations: DataFrame) -> DataFrame:
        """Posts, reposts, matches and TEU drawn per market and ISO week of submission.

        A repost's key was in the book already: it is stored in the starting
        book or an earlier post has it.
        """
        first = self.posts.groupBy(*rq.BOOK_KEY).agg(F.min("seq").alias("_first"))
        if self.initial is not None:
            stored = self.initial.select(*rq.BOOK_KEY, F.lit(True).alias("_stored"))
            first = first.join(stored, rq.BOOK_KEY, "left")
        else:
            first = first.withColumn("_stored", F.lit(None).cast("boolean"))
        fresh = first.where(F.col("_stored").isNull()).select(F.col("_first").alias("seq"), F.lit(1).alias("_fresh"))
        day = utc_day(F.col("submitted_at"))
        monday = F.date_sub(day, F.weekday(day))
        posts = (
            self.posts.select("seq", "market", "teu")
            .join(invocations.select("seq", monday.alias("week")), "seq")
            .join(self.probes.select("seq", "matched_id"), "seq")
            .join(fresh, "seq", "left")
        )
        matched = F.col("matched_id").isNotNull()
        return posts.groupBy("market", "week").agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("_fresh").isNull(), 1)).alias("reposts"),
            F.count(F.when(matched, 1)).alias("matches"),
            F.sum(F.when(matched, F.col("teu")).otherwise(0)).cast("bigint").alias("drawn_teu"),
        )

    def double_served_demand(self) -> DataFrame:
        """Demands matched when posted and drawn on again by later supplies.

        ``version`` of a match is the seq of the post that set the entry it
        drew on, so the later supplies of a demand post are the matches that
        carry its seq.
        """
        supply = self.posts.where((F.col("type") == F.lit("Supply")) & (F.col("teu") > 0)).select("seq", "teu")
        later = (
            self.probes.where((F.col("matched_type") == F.lit("Demand")) & ~F.col("from_book"))
            .select("seq", "version").join(supply, "seq").groupBy(F.col("version").alias("seq"))
            .agg(
                F.count(F.lit(1)).alias("later_supplies"),
                F.sum("teu").cast("bigint").alias("excess_teu"),
                F.min("seq").alias("first_later_seq"),
            )
        )
        served = self.probes.where(F.col("matched_id").isNotNull()).select("seq", "matched_id")
        demand = self.posts.where(F.col("type") == F.lit("Demand")).select("seq", "market", "id", "teu")
        return demand.join(served, "seq").join(later, "seq").select(
            "seq", "market", "id", "teu", "matched_id", "later_supplies", "excess_teu", "first_later_seq"
        )

    def supply_utilisation(self, book: DataFrame | None = None) -> DataFrame:
        book = book if book is not None else self.book()
        sup = book.where(F.col("type") == F.lit("Supply"))
        posted = self.posts.select(F.col("seq").alias("last_seq"), F.col("teu").alias("_posted"))
        start = self.initial if self.initial is not None else None
        s = sup.join(posted, "last_seq", "left")
        if start is not None:
            stored = start.select("market", "type", "id", F.col("teu").alias("_stored"))
            s = s.join(stored, rq.BOOK_KEY, "left")
            posted_teu = F.when(F.col("_posted").isNotNull(), F.col("_posted")).otherwise(F.col("_stored"))
        else:
            posted_teu = F.col("_posted")
        s = cut_lineage(s.select("market", "id", "teu", "last_seq", posted_teu.alias("posted_teu")), "supply-entries")
        demand_matches = self.probes.where(F.col("matched_id").isNotNull()).join(
            self.posts.where(F.col("type") == F.lit("Demand")).select("seq"), "seq"
        ).select("seq", "market", F.col("matched_id").alias("id"))
        # Count matches after the entry's last post: join on the key, then
        # compare seq; aggregated per entry before anything is shuffled out.
        counted = demand_matches.join(s.select("market", "id", "last_seq"), ["market", "id"]).where(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        ).groupBy("market", "id").agg(F.count(F.lit(1)).alias("matches"))
        out = s.join(counted, ["market", "id"], "left")
        return out.select(
            "market", "id", "posted_teu", "teu",
            (F.col("posted_teu") - F.col("teu")).alias("drawn"),
            F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        )

    def market_summary(self, book: DataFrame | None = None) -> DataFrame:
        book = book if book is not None else self.book()
        o = self.outcomes()
        req_teu = self.posts.select("seq", F.col("teu").alias("_rteu"), F.col("type").alias("_rtype"))
        o = o.join(req_teu, "seq", "left")
        per = o.groupBy("market").agg(
            F.count(F.lit(1)).alias("invocations"),
            F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
            F.count(F.when(F.col("status") != "ok", 1)).alias("rejected"),
            F.count(F.when(F.col("matched_id").isNotNull(), 1)).alias("matches"),
            F.sum(F.when(F.col("matched_id").isNotNull(), F.col("_rteu"))).alias("matched_teu"),
            F.count(
                F.when((F.col("_rtype") == "Demand") & (F.col("status") == "ok") & F.col("matched_id").isNull(), 1)
            ).alias("unmatched_demand"),
        )
        sizes = book.groupBy("market").agg(F.count(F.lit(1)).alias("book_entries"))
        out = per.join(sizes, "market", "left")
        return out.select(
            "market", "invocations", "ok", "rejected", "matches",
            F.coalesce("matched_teu", F.lit(0)).cast("bigint").alias("matched_teu"),
            "unmatched_demand",
            F.coalesce("book_entries", F.lit(0)).cast("bigint").alias("book_entries"),
        )


def vendor_positions(book: DataFrame) -> DataFrame:
    sides = book.where(F.col("type").isin(*SIDES))
    is_s = F.col("type") == "Supply"
    is_d = F.col("type") == "Demand"
    return sides.groupBy("market", "vendor").agg(
        F.count(F.when(is_s, 1)).alias("supply_entries"),
        F.coalesce(F.sum(F.when(is_s, F.col("teu"))), F.lit(0)).cast("bigint").alias("supply_teu"),
        F.count(F.when(is_d, 1)).alias("demand_entries"),
        F.coalesce(F.sum(F.when(is_d, F.col("teu"))), F.lit(0)).cast("bigint").alias("demand_teu"),
    )


def book_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entries added or changed between two books; entries are never removed."""
    fields = ["vendor", "from_date", "to_date", "teu", "constraints"]
    b = before.select(*rq.BOOK_KEY, *[F.col(f).alias(f"_b_{f}") for f in fields], F.lit(True).alias("_in_b"))
    j = after.join(b, rq.BOOK_KEY, "left")
    differs = F.lit(False)
    for f in fields:
        differs = differs | ~F.col(f).eqNullSafe(F.col(f"_b_{f}"))
    change = F.when(F.col("_in_b").isNull(), F.lit("added")).when(differs, F.lit("updated"))
    return j.select(
        *rq.BOOK_KEY, change.alias("change"), F.col("_b_teu").alias("old_teu"), F.col("teu").alias("new_teu")
    ).where(F.col("change").isNotNull())


def running_total(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str], buckets: int = 64) -> DataFrame:
    """Add ``total_<v>``: the sum of ``v`` over rows of the group up to and including this one.

    ``order_col`` must be unique within a group.  Rows are cut into
    ``buckets`` ranges of ``order_col``; sums of earlier ranges come from a
    small per-(group, range) aggregate and a window inside each range adds
    the rest, so a hot group is still spread over many tasks.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return df.select("*", *[F.lit(None).cast("bigint").alias(f"total_{v}") for v in value_cols])
    width = float(max(1, (bounds.hi - bounds.lo) // buckets + 1))
    # In doubles: the ranges only need to be monotone, and extreme values
    # cannot overflow.
    b = df.withColumn(
        "_b", F.floor((F.col(order_col).cast("double") - F.lit(float(bounds.lo))) / F.lit(width)).cast("bigint")
    )
    per = b.groupBy(*group_cols, "_b").agg(*[F.sum(v).alias(f"_s_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per.select(
        *group_cols, "_b", *[F.coalesce(F.sum(f"_s_{v}").over(earlier), F.lit(0)).alias(f"_c_{v}") for v in value_cols]
    )
    inside = Window.partitionBy(*group_cols, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", *[F.sum(v).over(inside).alias(f"_l_{v}") for v in value_cols])
    out = local.join(carried, [*group_cols, "_b"])
    return out.select(
        *df.columns, *[(F.col(f"_c_{v}") + F.col(f"_l_{v}")).cast("bigint").alias(f"total_{v}") for v in value_cols]
    )


def capacity_timeline(book: DataFrame) -> DataFrame:
    """Open TEU and entries per market and side at each date where coverage changes.

    Entries of type exactly Supply or Demand cover the dates from
    ``from_date`` to ``to_date`` inclusive (inverted periods cover none).
    Each entry contributes +teu where it starts and -teu the day after it
    ends; per (market, side) the running total from each change date on is
    the capacity open until the next change.  Comparing the two sides shows
    where demand outruns supply.
    """
    e = book.where(F.col("type").isin(*SIDES) & (F.col("from_date") <= F.col("to_date")))
    starts = e.select("market", F.col("type").alias("side"), F.col("from_date").alias("date"),
                      F.col("teu").alias("d_teu"), F.lit(1).cast("bigint").alias("d_entries"))
    end = F.try_add(F.col("to_date"), F.lit(1))
    ends = e.where(end.isNotNull()).select(
        "market", F.col("type").alias("side"), end.alias("date"),
        (-F.col("teu")).alias("d_teu"), F.lit(-1).cast("bigint").alias("d_entries"),
    )
    changes = starts.unionByName(ends).groupBy("market", "side", "date").agg(
        F.sum("d_teu").alias("d_teu"), F.sum("d_entries").alias("d_entries")
    )
    # The running total reads the changes several times; the book behind them is worked out once.
    out = running_total(cut_lineage(changes, "capacity-changes"), ["market", "side"], "date", ["d_teu", "d_entries"])
    return out.select(
        "market", "side", "date", F.col("total_d_teu").alias("open_teu"), F.col("total_d_entries").alias("open_entries")
    )
