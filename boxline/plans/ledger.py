"""Jobs on the capacity-sharing ledger: requests, book, matching, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.operators import allocation as al
from boxline.operators import coverage
from boxline.operators import matching as mt
from boxline.operators import placement as pl
from boxline.operators import requests as rq
from boxline.sources.books import merge_posts, read_book, write_book
from boxline.sources.tables import read_invocations, read_open_book
from boxline.util import cut_lineage, run_folder, table_path


def _invocations(spark: SparkSession, root: str) -> DataFrame:
    return read_invocations(spark, table_path(root, "invocations"))


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return rq.decode_book(read_open_book(spark, table_path(root, "open_book")))


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return rq.stored_book(_decoded(spark, root))


# Requests and the stored book -------------------------------------------------


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests with a reject reason for every invocation."""
    return rq.ingest_requests(_invocations(spark, root))


def key_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with their book key, or invalid_key."""
    return rq.key_requests(rq.ingest(_invocations(spark, root)))


def decode_book(spark: SparkSession, root: str) -> DataFrame:
    """The stored book decoded, with storage keys checked against values."""
    return _decoded(spark, root)


def scan_book_side(spark: SparkSession, root: str, side: str = "Supply", market: int | None = None) -> DataFrame:
    """Stored entries of one side, for one market or all."""
    return rq.scan_book_side(_decoded(spark, root), side, market)


def export_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stored entries serialised exactly as the ledger writes them."""
    return rq.export_requests(_decoded(spark, root))


def upsert_requests(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The stored book with the log's posts merged, last write wins, no matching.

    Writes the merged book as a new snapshot and returns it.
    """
    posts = rq.keyed_posts(_invocations(spark, root))
    merged = rq.upsert(_stored(spark, root), posts)
    target = target or run_folder(spark, "book")
    write_book(merged, target)
    return read_book(spark, target)


def merge_requests(spark: SparkSession, root: str, book: str) -> DataFrame:
    """Merge the log's posts into the book written at ``book``, touching only the parts they belong to; the result."""
    merge_posts(rq.keyed_posts(_invocations(spark, root)), book)
    return read_book(spark, book)


def request_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests that match by the rules but look wrong."""
    return rq.request_anomalies(rq.key(rq.ingest(_invocations(spark, root))))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected invocations per submitter and reason."""
    return rq.reject_report(rq.statuses(_invocations(spark, root)))


def repost_history(spark: SparkSession, root: str) -> DataFrame:
    """Book keys posted more than once."""
    return rq.repost_history(rq.keyed_posts(_invocations(spark, root)), _decoded(spark, root))


def book_side_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored book summarised per market and type."""
    return rq.book_side_totals(_decoded(spark, root))


def resent_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Invocations resending a payload already posted to the same market."""
    return rq.resent_payloads(_invocations(spark, root))


def approx_teu_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of requested TEU."""
    return rq.approx_teu_quantiles(rq.keyed_posts(_invocations(spark, root)))


# Matching against the stored book, nothing consumed ---------------------------


def _probe_inputs(spark: SparkSession, root: str):
    """Keyed posts and the stored book, decoded once and materialised.

    The candidate join reads each of them in several branches; reading the
    written tables keeps the payload decoding to one pass.
    """
    posts = rq.keyed_posts(_invocations(spark, root)).select(
        "seq", "market", "type", "id", "from_date", "to_date", "teu"
    )
    book = mt.keyed_book(_stored(spark, root).select("market", "type", "id", "from_date", "to_date", "teu"))
    return cut_lineage(posts, "keyed-posts"), cut_lineage(book, "stored-book")


def match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every stored entry that could take each keyed request."""
    return mt.match_candidates(*_probe_inputs(spark, root))


def first_fit(spark: SparkSession, root: str) -> DataFrame:
    """The entry each keyed request would take if it came next."""
    return mt.first_fit(*_probe_inputs(spark, root))


def candidate_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many stored entries could take each request, and their capacity."""
    return coverage.candidate_counts(*_probe_inputs(spark, root))


def open_demand_fits(spark: SparkSession, root: str) -> DataFrame:
    """First-fit Supply entry for every stored Demand entry."""
    return mt.open_demand_fits(cut_lineage(mt.keyed_book(_stored(spark, root)), "stored-book"))


# Ordered replay ---------------------------------------------------------------


def allocate_capacity(spark: SparkSession, root: str, book_target: str | None = None) -> DataFrame:
    """Replay each market's keyed posts on an empty book; one row per request.

    Also writes the final book (see ``final_book``) as a snapshot.
    """
    run = al.LedgerRun(_invocations(spark, root), None)
    target = book_target or run_folder(spark, "allocated-book")
    write_book(run.book(), target)
    return run.allocations()


def final_book(spark: SparkSession, root: str) -> DataFrame:
    """Every market's book after replaying all its posts on an empty book."""
    return al.LedgerRun(_invocations(spark, root), None).book()


def ledger_run(
    spark: SparkSession,
    root: str,
    start_book: str | None = None,
    after_seq: int | None = None,
    upto_seq: int | None = None,
) -> al.LedgerRun:
    """Process the log against the stored book (or a written snapshot).

    ``after_seq``/``upto_seq`` select a slice of the log, so a run can
    resume from the book written by an earlier run over the preceding
    slice.
    """
    inv = _invocations(spark, root)
    if after_seq is not None:
        inv = inv.where(F.col("seq") > F.lit(after_seq))
    if upto_seq is not None:
        inv = inv.where(F.col("seq") <= F.lit(upto_seq))
    initial = read_book(spark, start_book) if start_book else _stored(spark, root)
    return al.LedgerRun(inv, initial, initial_is_table=bool(start_book))


def post_requests(
    spark: SparkSession,
    root: str,
    book_target: str | None = None,
    start_book: str | None = None,
    after_seq: int | None = None,
    upto_seq: int | None = None,
) -> DataFrame:
    """Validate, save and match every invocation; one status row per invocation.

    Writes the resulting book as a new snapshot (to ``book_target`` or a
    fresh folder); pass that folder as ``start_book`` with ``after_seq`` to
    continue after a stop.
    """
    run = ledger_run(spark, root, start_book, after_seq, upto_seq)
    target = book_target or run_folder(spark, "book")
    write_book(run.book(), target)
    return run.outcomes()


def book_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Entries added or updated by processing the log, as a merge to apply.

    Writes the stored book with the changes merged in as a new snapshot.
    """
    run = ledger_run(spark, root)
    after = run.book()
    changes = al.book_changes(run.initial, after)
    write_book(after, target or run_folder(spark, "merged-book"))
    return changes


def best_placement(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The most open demand that each market's open supply could serve after the log.

    Writes a placement that serves it (market, demand, supply, teu) to
    ``target`` or a fresh folder.
    """
    run = ledger_run(spark, root)
    entries = cut_lineage(pl.open_entries(run.book(), run.allocations()), "open-entries")
    target = target or run_folder(spark, "placement")
    pl.best_placement(entries).write.mode("errorifexists").parquet(target)
    return pl.placed_capacity(entries, spark.read.schema(pl.PLACEMENT).parquet(target))


def matched_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each match with the request and the entry it drew on."""
    return ledger_run(spark, root).matched_pairs()


def vendor_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Capacity that vendors passed to each other in each market, to settle accounts."""
    return ledger_run(spark, root).vendor_settlement()


def unmatched_demand(spark: SparkSession, root: str) -> DataFrame:
    """Accepted demands that found no supply when posted."""
    return ledger_run(spark, root).unmatched_demand()


def book_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Posts, reposts, matches and TEU drawn per market and week."""
    return ledger_run(spark, root).book_turnover(_invocations(spark, root))


def double_served_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demands matched when posted, then matched again by later supplies."""
    return ledger_run(spark, root).double_served_demand()


def supply_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """How much of each Supply entry matches have drawn since its last post."""
    return ledger_run(spark, root).supply_utilisation()


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Calls, rejects, matches, matched TEU and book size per market."""
    return ledger_run(spark, root).market_summary()


def vendor_positions(spark: SparkSession, root: str) -> DataFrame:
    """Open supply and demand per vendor in each market's resulting book."""
    return al.vendor_positions(ledger_run(spark, root).book())


def capacity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Open TEU per market, side and change date in the resulting book."""
    return al.capacity_timeline(ledger_run(spark, root).book())


def entry_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every post and draw that changed each book entry."""
    return ledger_run(spark, root).entry_ledger()


def book_as_of(spark: SparkSession, root: str, seq: int | None = None) -> DataFrame:
    """Every market's book right after invocation ``seq`` (default: the whole log)."""
    return ledger_run(spark, root, upto_seq=seq).book()
