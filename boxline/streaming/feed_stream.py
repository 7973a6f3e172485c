"""Continuous feed jobs: consume and route the feed, validate numbers as they arrive.

Redelivered copies share their original's (feed_partition, feed_offset), so
a streaming de-duplication on that position drops copies however late they
arrive.  Its state keeps every position seen: forgetting some would lose
records that are first delivered late, or let late copies through.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions import iso6346
from boxline.operators import feed as fd
from boxline.operators.tracking import Transport, fetch_tracking
from boxline.sources.tables import FEED, read_carriers
from boxline.streaming.common import batch_folder, distinct_feed, landing, run_stream, table_stream
from boxline.util import run_folder, table_path

FEED_OUT = ["feed_partition", "feed_offset", "key", "value"]


def start_validate_feed(
    spark: SparkSession,
    source_folder: str,
    clean_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start validating arriving feed records.

    Valid, well-formed records go to ``clean_sink``; the others go to
    ``quarantine_sink`` with their reason (missing, malformed,
    bad_check_digit).
    """
    src = table_stream(spark, source_folder, "feed", FEED, max_files_per_trigger)
    checked = distinct_feed(src).select(
        *FEED_OUT, fd.quarantine_reason(F.col("value")).alias("reason")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            batch_folder(clean_sink, batch_id)
        )
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            batch_folder(quarantine_sink, batch_id)
        )
        batch.unpersist()

    return run_stream(checked, handle, checkpoint, trigger, "validate_feed")


def validate_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Validate the whole landed feed as a stream; clean and quarantined rows together."""
    base = run_folder(spark, "validate-feed")
    clean, quarantine = f"{base}/clean", f"{base}/quarantine"
    q = start_validate_feed(spark, root, clean, quarantine, f"{base}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    schema = "feed_partition int, feed_offset bigint, key string, value string"
    ok = spark.read.schema(schema).parquet(clean).select(*FEED_OUT, F.lit(None).cast("string").alias("reason"))
    bad = spark.read.schema(schema + ", reason string").parquet(quarantine).select(*FEED_OUT, "reason")
    return ok.unionByName(bad)


def from_start(stream: DataFrame, source_folder: str, place: str, starting: str) -> DataFrame:
    """The records of a feed stream from its starting position on.

    For ``latest``, that is behind the last offset each feed partition has
    landed when the stream is first started.  The position is recorded at
    ``place``, so a restart goes on from the same one, whatever has landed since.
    """
    if starting not in ("latest", "earliest"):
        raise ValueError(f"unknown starting position {starting!r}")
    spark = stream.sparkSession
    try:
        landed = spark.read.schema(FEED).parquet(landing(source_folder, "feed"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        landed = spark.createDataFrame([], FEED)
    ends = landed.where((F.col("topic") == F.lit(fd.DEFAULT_TOPIC)) & F.lit(starting == "latest")).groupBy("feed_partition").agg(F.max("feed_offset").alias("skipped"))
    # A row of nulls tells a complete record from one whose writing failed.
    record = ends.unionByName(spark.createDataFrame([(None, None)], ends.schema)).coalesce(1)
    record.write.mode("ignore").parquet(place)
    if spark.read.schema(ends.schema).parquet(place).isEmpty():
        record.write.mode("append").parquet(place)
    skipped = spark.read.schema(ends.schema).parquet(place)
    return stream.join(skipped, "feed_partition", "left").where("skipped is null or feed_offset > skipped").select(*stream.columns)


def start_consume_feed(
    spark: SparkSession,
    source_folder: str,
    carriers_path: str,
    output: str,
    checkpoint: str,
    routes=fd.DEFAULT_ROUTES,
    starting: str = "latest",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    source_options: dict[str, str] | None = None,
    transport: Transport | None = None,
    lookups_sink: str | None = None,
    lookup_options: dict | None = None,
):
    """Start consuming the feed: route, attach URL and validity, hand to tracking.

    Each micro-batch writes its routed records to ``output`` (the tracking
    job's input).  With a ``transport``, the batch's valid routed numbers
    are also looked up at once and the raw responses appended to
    ``lookups_sink``.  ``starting`` is ``latest`` (skip what is there at the
    first start) or ``earliest``.
    """
    opts = dict(source_options or {})
    if source_format == "kafka":
        opts.setdefault("subscribe", fd.DEFAULT_TOPIC)
        opts.setdefault("startingOffsets", starting)
    src = table_stream(spark, source_folder, "feed", FEED, max_files_per_trigger, source_format, opts)
    if source_format == "kafka":
        src = src.select(
            F.col("partition").alias("feed_partition"), F.col("offset").alias("feed_offset"),
            F.col("topic"), F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"), F.col("timestamp").alias("published_at"),
        )
    else:
        src = from_start(src, source_folder, f"{checkpoint.rstrip('/')}-start", starting)
    routed = distinct_feed(src).withColumn("route", fd.route(F.col("key"), routes))
    routed = routed.where(F.col("route").isNotNull())
    dim = fd.carriers_by_prefix(read_carriers(spark, carriers_path)).select(
        F.col("prefix").alias("_prefix"), F.col("carrier").alias("_carrier"), F.col("endpoint").alias("_endpoint")
    )
    pre = F.when(F.length("value") >= 4, F.substring("value", 1, 4))
    enriched = routed.join(dim, pre == F.col("_prefix"), "left").select(
        *FEED_OUT, "route",
        F.when(F.col("_endpoint").isNotNull(), F.concat("_endpoint", "value")).alias("url"),
        iso6346.is_valid(F.col("value")).alias("is_valid"),
        F.col("_carrier").alias("carrier"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.drop("carrier").write.mode("overwrite").parquet(batch_folder(output, batch_id))
        if transport is not None and lookups_sink:
            targets = batch.where(F.col("is_valid") & F.col("url").isNotNull()).select(
                "carrier", F.col("value").alias("container_number"), "url"
            ).dropDuplicates(["carrier", "container_number"])
            fetched = fetch_tracking(targets, transport, **(lookup_options or {}))
            fetched.write.mode("overwrite").parquet(batch_folder(lookups_sink, batch_id))
        batch.unpersist()

    return run_stream(enriched, handle, checkpoint, trigger, "consume_feed")


def consume_feed(spark: SparkSession, root: str) -> DataFrame:
    """Consume the whole landed feed from its first record; the routed rows."""
    base = run_folder(spark, "consume-feed")
    q = start_consume_feed(
        spark, root, table_path(root, "carriers"), f"{base}/routed", f"{base}/checkpoint",
        starting="earliest", trigger={"availableNow": True},
    )
    q.awaitTermination()
    schema = "feed_partition int, feed_offset bigint, key string, value string, route string, url string, is_valid boolean"
    return spark.read.schema(schema).parquet(f"{base}/routed").select(*FEED_OUT, "route", "url", "is_valid")
