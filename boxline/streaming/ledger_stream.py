"""post_requests on a stream of invocations, keeping each market's book in Spark's state store.

State is keyed by market and side.  A micro-batch loads, changes and stores
only the books of markets it holds invocations for, however many others there
are.  The stored book arrives as a second stream, whole in the first
micro-batch, so a fresh start needs no step of its own.

* Both sides of a market see every invocation: the side that the request is
  stored on, and the side it searches, whose book also decides its outcome.
* A batch holding a seq not above the highest one processed for its market
  fails the query; the batch leaves no trace.
* Progress, books and outcomes commit together with each micro-batch, so a
  restart on the same checkpoint neither loses nor repeats an invocation.
  Books are never expired.

Because processing the log in pieces, each from the previous piece's book,
gives the same outcomes and book as one run, the stream's result equals the
batch job's for any split into micro-batches.  One side of one market is held
in memory while it is processed, and stored as one value of the state store,
which bounds it to 2 GB, some ten million entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxline.operators import requests as rq
from boxline.operators.allocation import SIDES, Book
from boxline.sources.tables import BOOK, INVOCATIONS, OPEN_BOOK, read_open_book
from boxline.streaming.common import table_stream
from boxline.util import run_folder, ship_package, table_path

OUTCOME_SCHEMA = "seq bigint, market bigint, status string, matched_id string, remaining_teu bigint"
STATE_SCHEMA = "book binary, high_seq bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: An entry as kept in the state, beside its market.
ENTRY = pa.schema([(f, pa.int64() if f in ("from_date", "to_date", "teu", "last_seq") else pa.string()) for f in BOOK.names[1:]])


class SeqRegression(RuntimeError):
    """A micro-batch held a seq not above its market's last processed seq."""


def _packed(entries: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, ENTRY, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
        out.write_table(entries)
    return sink.getvalue().to_pybytes()


def _unpacked(book: bytes) -> pa.Table:
    return pa.ipc.open_stream(book).read_all()


def _process(side: str, events: pd.DataFrame, entries: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Replay one side's events, in order, from its entries; returns the outcomes and the new entries.

    Entries have the fields of ``ENTRY``.  Those of types that nobody searches
    are kept by the Supply side.
    """
    book = Book()
    known = {}
    for type_, id_, vendor, start, end, teu, constraints, last in entries:
        known[type_, id_] = [type_, id_, vendor, start, end, teu, constraints, last]
        if type_ == side:
            book.put(id_, (teu, start, end, 0, 0))
    outcomes = []
    for e in events.itertuples(index=False):
        if e.status == "ok" and (e.type == side or (side == "Supply" and e.type not in SIDES)):
            known[e.type, e.id] = [e.type, e.id, e.vendor, e.from_date, e.to_date, e.teu, e.constraints, None if e.stored else e.seq]
            if e.type == side:
                book.put(e.id, (e.teu, e.from_date, e.to_date, 0, 0))
        if e.searched == side and not e.stored:
            taken = book.take(e.from_date, e.to_date, e.teu) if e.status == "ok" else None
            outcomes.append((e.seq, e.status, *(taken[:2] if taken else (None, None))))
    for id_, teu, *_ in book.entries():
        known[side, id_][5] = teu
    return outcomes, list(known.values())


def process_batch(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Apply a micro-batch's events to the book of one market and side."""
    market, side = key
    events = pd.concat(list(batches)).sort_values(["stored", "seq"], ascending=[False, True])
    book, high = state.get if state.exists else (None, None)
    posted = events.loc[~events["stored"], "seq"]
    if len(posted):
        if high is not None and posted.iloc[0] <= high:
            raise SeqRegression(f"market {market}: seq {posted.iloc[0]} arrived after seq {high} was processed")
        high = int(posted.iloc[-1])
    entries = list(zip(*(c.to_pylist() for c in _unpacked(book).columns))) if book else []
    outcomes, entries = _process(side, events, entries)
    columns = list(zip(*entries)) or [[]] * len(ENTRY)
    state.update((_packed(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ENTRY)], schema=ENTRY)), high))
    if outcomes:
        seq, status, matched, left = zip(*outcomes)
        yield pd.DataFrame({"seq": seq, "market": market, "status": status, "matched_id": matched, "remaining_teu": pd.array(left, "Int64")})


def _events(rows: DataFrame, stored: bool) -> DataFrame:
    """Each invocation or stored entry once per side of its market; pandas knows no null integers, so these become 0."""
    seq = F.lit(0).cast("bigint") if stored else F.col("seq")
    status = F.lit("ok") if stored else F.coalesce("reject_reason", F.lit("ok"))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("from_date", "to_date", "teu")]
    return rows.select(
        "market", F.explode(F.array(*map(F.lit, SIDES))).alias("side"), seq.alias("seq"), F.lit(stored).alias("stored"), status.alias("status"),
        "type", "id", "vendor", "constraints", *numbers, rq.searched_side(F.col("type")).alias("searched"),
    )


def _book_stream(spark: SparkSession, path: str) -> DataFrame:
    """The stored book, a Parquet file or folder, as a stream that is read whole at once."""
    path = path.rstrip("/")
    folder, name = path.rsplit("/", 1)
    one_file = read_open_book(spark, path).inputFiles()[0].endswith(f"/{name}")
    reader = spark.readStream.schema(OPEN_BOOK)
    return reader.option("pathGlobFilter", name).parquet(folder) if one_file else reader.parquet(path)


def start_post_requests(
    spark: SparkSession,
    source_folder: str,
    open_book_path: str,
    outcomes: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start processing arriving invocations against the stored book.

    Outcomes are appended to the Parquet folder ``outcomes``; ``latest_book``
    reads the books from ``checkpoint``.  The number of shuffle partitions at
    the first start stays that of the query for good.
    """
    ship_package()
    invocations = table_stream(spark, source_folder, "invocations", INVOCATIONS, max_files_per_trigger)
    stored = rq.stored_book(rq.decode_book(_book_stream(spark, open_book_path)))
    events = _events(rq.statuses(invocations), False).unionByName(_events(stored, True))
    rows = events.groupBy("market", "side").applyInPandasWithState(process_batch, OUTCOME_SCHEMA, STATE_SCHEMA, "append", "NoTimeout")
    writer = rows.writeStream.format("parquet").outputMode("append").queryName("post_requests")
    writer = writer.option("path", outcomes).option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"}))
    # Books of all markets would not fit the default store, which is held in memory.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes)


def latest_book(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every market's book after the last completed micro-batch."""
    ship_package()

    def unpack(batches):
        for batch in batches:
            for market, book in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                entries = _unpacked(book)
                yield from entries.add_column(0, "market", pa.array(np.full(len(entries), market, np.int64))).to_batches()

    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.market", "value.groupState.book").mapInArrow(unpack, BOOK)


def post_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Process the whole invocation log as a stream; one outcome per invocation."""
    base = run_folder(spark, "post-requests-stream")
    query = start_post_requests(
        spark, root, table_path(root, "open_book"), f"{base}/outcomes", f"{base}/checkpoint", {"availableNow": True}
    )
    query.awaitTermination()
    return read_outcomes(spark, f"{base}/outcomes")
