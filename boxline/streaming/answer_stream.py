"""How long each routed feed record waits for its first usable tracking document, live.

Lookups are made long after a record was published, and their answers arrive
in any order.  Two queries follow them:

* the first joins arriving lookups with the arriving log of what caused them,
  and appends each answer, without its body, to a table of its own;
* the second gathers records and answers by feed position.  A record is
  reported as waiting as soon as it arrives, and again whenever an answer
  changes its row.

Neither gives up on a record, so both keep all positions in Spark's state
store.  Rows that arrive twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxline.functions.responses import CARRIERS, usable
from boxline.operators import feed as fd
from boxline.sources.tables import FEED, FEED_LOOKUPS, TRACKING_RESPONSES
from boxline.streaming.common import batch_folder, table_stream
from boxline.util import run_folder

ANSWERS = "feed_partition int, feed_offset bigint, response_id bigint, fetched_at timestamp, usable boolean"
WAITS = "feed_partition int, feed_offset bigint, route string, published_at timestamp, answered_at timestamp, attempts bigint"


def start_answers(
    spark: SparkSession, source_folder: str, answers: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start appending to ``answers`` every lookup that a feed record caused, once both its parts have arrived."""
    causes = table_stream(spark, source_folder, "feed_lookups", FEED_LOOKUPS, max_files_per_trigger)
    causes = causes.where("feed_partition is not null and feed_offset is not null").select(*fd.POSITION, F.col("response_id").alias("cause"))
    responses = table_stream(spark, source_folder, "tracking_responses", TRACKING_RESPONSES, max_files_per_trigger)
    judged = responses.select("response_id", "fetched_at", usable(*map(F.col, ("carrier", "status", "body", "error"))).alias("usable"))
    found = judged.join(causes, F.col("response_id") == F.col("cause")).select(*fd.POSITION, "response_id", "fetched_at", "usable")
    # The second query may start before the first answer is there.
    spark.createDataFrame([], ANSWERS).write.mode("ignore").parquet(answers)
    writer = found.writeStream.format("parquet").option("path", answers).option("checkpointLocation", checkpoint).queryName("answers")
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_answer_waits(
    spark: SparkSession,
    source_folder: str,
    answers: str,
    output: str,
    checkpoint: str,
    routes=CARRIERS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start reporting records of the feed and what ``start_answers`` appends; ``read_answer_waits`` reads the report.

    Each micro-batch writes the rows it adds or changes to a folder of its own,
    which a repeated batch replaces.
    """
    feed = table_stream(spark, source_folder, "feed", FEED, max_files_per_trigger).where(F.col("topic") == F.lit(fd.DEFAULT_TOPIC))
    nothing = F.lit(None).cast("struct<response_id: bigint, fetched_at: timestamp>")
    records = feed.withColumn("route", fd.route(F.col("key"), routes)).where("route is not null").select(
        *fd.POSITION, "route", "published_at", nothing.alias("answer"), F.lit(None).cast("timestamp").alias("usable_at")
    )
    arrived = spark.readStream.schema(ANSWERS).parquet(answers).select(
        *fd.POSITION, F.lit(None).cast("string").alias("route"), F.lit(None).cast("timestamp").alias("published_at"),
        F.struct("response_id", "fetched_at").alias("answer"), F.when(F.col("usable"), F.col("fetched_at")).alias("usable_at"),
    )
    gathered = records.unionByName(arrived).groupBy(*fd.POSITION).agg(
        F.max("route").alias("route"), F.max("published_at").alias("published_at"),
        F.min("usable_at").alias("answered_at"), F.collect_set("answer").alias("answers"),
    )
    until = F.filter("answers", lambda a: F.col("answered_at").isNull() | (a["fetched_at"] <= F.col("answered_at")))
    waits = gathered.where("route is not null").select(
        *fd.POSITION, "route", "published_at", "answered_at", F.size(until).cast("bigint").alias("attempts")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    writer = waits.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint).queryName("answer_waits")
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_answer_waits(spark: SparkSession, output: str) -> DataFrame:
    """The newest row of each routed record."""
    rows = spark.read.schema(f"{WAITS}, batch_id bigint").parquet(output)
    newest = F.max_by(F.struct("route", "published_at", "answered_at", "attempts"), "batch_id").alias("row")
    return rows.groupBy(*fd.POSITION).agg(newest).select(*fd.POSITION, "row.*")


def answer_waits(spark: SparkSession, root: str) -> DataFrame:
    """How long each routed record of the whole feed waited for its first usable document."""
    base = run_folder(spark, "answer-waits")
    now = {"availableNow": True}
    start_answers(spark, root, f"{base}/answers", f"{base}/checkpoint-answers", now).awaitTermination()
    start_answer_waits(spark, root, f"{base}/answers", f"{base}/waits", f"{base}/checkpoint-waits", trigger=now).awaitTermination()
    return read_answer_waits(spark, f"{base}/waits")
