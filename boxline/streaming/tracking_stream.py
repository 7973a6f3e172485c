"""Continuous tracking: documents from arriving lookups, and feed records followed to their documents.

Arriving lookups are filtered to usable documents and de-duplicated on
``response_id`` across micro-batches (the streaming state remembers every
stored id, so an exact copy arriving later or after a restart is skipped).
Each batch appends to the per-carrier collections under the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.responses import CARRIERS, usable
from boxline.operators import feed as fd
from boxline.operators import tracking as tr
from boxline.sources import sinks
from boxline.sources.tables import FEED, TRACKING_RESPONSES, read_feed_lookups, read_tracking_responses
from boxline.streaming.common import batch_folder, distinct_feed, run_stream, table_stream
from boxline.util import cut_lineage, run_folder, table_path

TRACKED = (
    "feed_partition int, feed_offset bigint, route string, container_number string, lookups bigint, "
    "outcome string, response_id bigint, batch_id bigint, document string"
)


def _store(documents: DataFrame, target: str, batch_id: int) -> None:
    """Put one micro-batch's documents into their carriers' collections."""
    for carrier in CARRIERS:
        own = documents.where(F.col("carrier") == F.lit(carrier)).drop("carrier")
        own.write.mode("overwrite").parquet(batch_folder(sinks.collection(target, carrier), batch_id))


def start_extract_documents(
    spark: SparkSession,
    source_folder: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start turning arriving lookups into per-carrier documents under ``target``."""
    src = table_stream(spark, source_folder, "tracking_responses", TRACKING_RESPONSES, max_files_per_trigger)
    # Copies are exact, so filtering before de-duplicating keeps only usable
    # ids in the state.
    docs = src.where(usable(F.col("carrier"), F.col("status"), F.col("body"), F.col("error")))
    docs = docs.dropDuplicates(["response_id"]).select("carrier", "response_id", "container_number", "fetched_at", F.col("body").alias("document"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _store(batch, target, batch_id)
        batch.unpersist()

    return run_stream(docs, handle, checkpoint, trigger, "extract_documents")


def extract_documents_stream(spark: SparkSession, root: str) -> DataFrame:
    """Extract documents from all stored lookups as a stream; the stored rows."""
    base = run_folder(spark, "extract-documents")
    q = start_extract_documents(spark, root, f"{base}/collections", f"{base}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return sinks.read_documents(spark, f"{base}/collections")


def start_track_feed(
    spark: SparkSession,
    source_folder: str,
    causes: DataFrame,
    responses: DataFrame,
    output: str,
    target: str,
    checkpoint: str,
    routes=CARRIERS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start following arriving feed records to their tracking documents.

    Recorded lookups answer for the carriers' services: ``responses`` holds
    them, ``causes`` tells which feed record each was made for.  They are
    judged once, at the start.  Every micro-batch writes how its records ended
    to ``output``, and their documents to the carriers' collections under
    ``target``; only then is it recorded as done.
    """
    answers = cut_lineage(tr.flagged_answers(causes, responses), "answers")
    src = distinct_feed(table_stream(spark, source_folder, "feed", FEED, max_files_per_trigger))
    routed = fd.route_feed(src, routes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Not "batch_id=": the rows have a column of that name, the lookup's.
        place = f"{output.rstrip('/')}/micro_batch={batch_id}"
        batch.persist()
        tracked = tr.tracked_records(batch, answers, responses)
        tracked.write.mode("overwrite").parquet(place)
        batch.unpersist()
        stored = spark.read.schema(tracked.schema).parquet(place).where("outcome = 'document'")
        _store(stored.select("carrier", "response_id", "container_number", "fetched_at", "document"), target, batch_id)

    return run_stream(routed, handle, checkpoint, trigger, "track_feed")


def track_feed(spark: SparkSession, root: str) -> DataFrame:
    """Follow the whole landed feed from its first record: how tracking ended for each routed record."""
    base = run_folder(spark, "track-feed")
    q = start_track_feed(
        spark, root, read_feed_lookups(spark, table_path(root, "feed_lookups")),
        read_tracking_responses(spark, table_path(root, "tracking_responses")),
        f"{base}/tracked", f"{base}/collections", f"{base}/checkpoint", trigger={"availableNow": True},
    )
    q.awaitTermination()
    return read_tracked(spark, f"{base}/tracked")


def read_tracked(spark: SparkSession, output: str) -> DataFrame:
    """How the records of all finished micro-batches ended."""
    return spark.read.schema(TRACKED).option("recursiveFileLookup", "true").parquet(output)
