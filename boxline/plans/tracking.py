"""Jobs on stored tracking lookups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions import iso6346
from boxline.functions.responses import usable

from boxline.operators import feed as fd
from boxline.operators import tracking as tr
from boxline.sources import sinks
from boxline.sources.tables import read_carriers, read_feed_table, read_tracking_responses
from boxline.util import cut_lineage, run_folder, table_path


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_tracking_responses(spark, table_path(root, "tracking_responses"))


def successful_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Lookups that completed, with any HTTP status."""
    return tr.successful_lookups(_responses(spark, root))


def maersk_documents(spark: SparkSession, root: str) -> DataFrame:
    """maersk bodies of 2xx lookups, unparsed."""
    return tr.maersk_documents(_responses(spark, root))


def cosco_documents(spark: SparkSession, root: str) -> DataFrame:
    """cosco bodies reporting code "200" and an empty notFound."""
    return tr.cosco_documents(_responses(spark, root))


def cmacgm_documents(spark: SparkSession, root: str) -> DataFrame:
    """cmacgm bodies with a top-level coscoCntrRecordList member."""
    return tr.cmacgm_documents(_responses(spark, root))


def extract_documents(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Usable documents of every carrier, appended to one collection per carrier.

    The raw responses are only read.  Returns the documents stored by this
    run (read back from a fresh target, so the parse runs once).
    """
    docs = tr.extract_documents(_responses(spark, root))
    fresh = target is None
    target = target or run_folder(spark, "documents")
    sinks.append_documents(docs, target, fmt, options)
    if fresh and fmt == "parquet":
        return sinks.read_documents(spark, target)
    return docs


def track_carrier(
    spark: SparkSession,
    root: str,
    carrier: str,
    transport: tr.Transport = tr.http_transport,
    raw_target: str | None = None,
    documents_target: str | None = None,
    tasks: int = 8,
    pause_ms: tuple[int, int] = (1000, 2999),
) -> DataFrame:
    """Look up one carrier's valid published numbers and store the results.

    Distinct valid numbers on the feed whose prefix belongs to ``carrier``
    are looked up once each, in ``tasks`` parallel tasks with a polite pause
    before every call.  The raw responses are written first (a retried task
    repeats its calls, so nothing downstream should trigger them again),
    then filtered to usable documents and appended to the carrier's
    collection.  Returns the documents stored.
    """
    recs = fd.distinct_records(read_feed_table(spark, table_path(root, "feed")))
    valid = recs.where(iso6346.is_valid(F.col("value")))
    urls = fd.tracking_urls(valid, read_carriers(spark, table_path(root, "carriers")))
    targets = urls.where(F.col("carrier") == F.lit(carrier))
    fetched = tr.fetch_tracking(targets, transport, tasks=tasks, pause_ms=pause_ms)
    # A folder of its own, so that only this run's responses are read back.
    raw_target = f"{raw_target or run_folder(spark, 'lookups')}/run={uuid.uuid4().hex}"
    fetched.write.parquet(raw_target)
    raw = spark.read.schema(tr.FETCHED).parquet(raw_target)
    docs = raw.where(usable(F.col("carrier"), F.col("status"), F.col("body"), F.col("error"))).select(
        "carrier", "container_number", "fetched_at", F.col("body").alias("document")
    )
    sinks.append_documents(docs, documents_target or run_folder(spark, f"documents-{carrier}"))
    return docs


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Newest usable document per carrier and container."""
    return tr.latest_documents(_responses(spark, root))


def container_events(spark: SparkSession, root: str) -> DataFrame:
    """What happened to each tracked container, where and when."""
    return tr.container_events(tr.extract_documents(_responses(spark, root)))


def container_stays(spark: SparkSession, root: str) -> DataFrame:
    """Where each tracked container has been and is now."""
    return tr.container_stays(container_events(spark, root))


def transit_times(spark: SparkSession, root: str) -> DataFrame:
    """How long containers take from place to place, to tell when one that has left will arrive."""
    return tr.transit_times(container_events(spark, root))


def idle_containers(spark: SparkSession, root: str) -> DataFrame:
    """Containers that stand longer than most did at their location, to find forgotten ones."""
    reported = tr.reported_events(tr.extract_documents(_responses(spark, root)))
    return tr.idle_containers(cut_lineage(reported, "reported-events"))


def fleet_ranges(spark: SparkSession, root: str, gap: int = 1000, target: str | None = None) -> DataFrame:
    """The serial ranges in which each carrier's containers exist, to try likely numbers first.

    Writes the numbers in these ranges that are still to be looked up to
    ``target`` or a fresh folder.
    """
    responses = _responses(spark, root)
    events = tr.container_events(tr.extract_documents(responses))
    ranges = cut_lineage(tr.fleet_ranges(events, gap), "fleet-ranges")
    untried = tr.untried_numbers(ranges, responses)
    target = target or run_folder(spark, "untried-numbers")
    untried.write.mode("errorifexists").parquet(target)
    return tr.fleet_range_report(ranges, spark.read.schema(untried.schema).parquet(target))


def lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How lookups ended, per carrier and UTC day."""
    return tr.lookup_outcomes(_responses(spark, root))


def lookup_latency(spark: SparkSession, root: str) -> DataFrame:
    """Lookup durations and time-outs per carrier and UTC day."""
    return tr.lookup_latency(_responses(spark, root))


def repeated_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Numbers looked up more than once."""
    return tr.repeated_lookups(_responses(spark, root))


def carrier_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each carrier's valid published numbers with a usable document."""
    recs = fd.distinct_records(read_feed_table(spark, table_path(root, "feed")))
    dim = read_carriers(spark, table_path(root, "carriers"))
    return tr.carrier_coverage(recs, dim, _responses(spark, root))


def untracked_containers(spark: SparkSession, root: str) -> DataFrame:
    """Valid published numbers of tracked carriers still lacking a document."""
    recs = fd.distinct_records(read_feed_table(spark, table_path(root, "feed")))
    dim = read_carriers(spark, table_path(root, "carriers"))
    return tr.untracked_containers(recs, dim, _responses(spark, root))
