"""The carrier feed: distinct records, routing, validation and feed reports.

Feed records are (key, value) pairs published to the topic ``vendors``:
the key names a carrier, the value a container number.  The broker
redelivers some records; a redelivered copy has the same
(feed_partition, feed_offset) as the original, so that position is the
record's identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions import iso6346
from boxline.util import bounded_broadcast

POSITION = ["feed_partition", "feed_offset"]
DEFAULT_ROUTES = ("maersk",)
DEFAULT_TOPIC = "vendors"
# The carriers table is a dimension of a few rows per carrier prefix.
MAX_CARRIER_ROWS = 100_000


def distinct_records(feed: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One row per position; copies are exact, so any one of them is kept.

    ``dropDuplicates`` aggregates partially before its shuffle, so copies
    landing in the same task are dropped before they are sent.
    """
    if topic is not None:
        feed = feed.where(F.col("topic") == F.lit(topic))
    return feed.dropDuplicates(POSITION).select(
        *POSITION, "key", "value", "published_at"
    )


def route(key: Column, routes=DEFAULT_ROUTES) -> Column:
    """The first route prefix the key starts with (exact, case-sensitive), else null."""
    expr = None
    for p in routes:
        cond = key.startswith(F.lit(p))
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr if expr is not None else F.lit(None).cast("string")


def route_feed(records: DataFrame, routes=DEFAULT_ROUTES) -> DataFrame:
    routed = records.withColumn("route", route(F.col("key"), routes))
    return routed.where(F.col("route").isNotNull()).select(*POSITION, "key", "value", "route")


def validate(records: DataFrame) -> DataFrame:
    return records.select(
        *POSITION,
        "value",
        iso6346.is_valid(F.col("value")).alias("is_valid"),
        iso6346.well_formed(F.col("value")).alias("well_formed"),
    )


def carriers_by_prefix(carriers: DataFrame) -> DataFrame:
    """One carriers row per prefix, broadcast when its size allows."""
    dim = carriers.dropDuplicates(["prefix"]).select("prefix", "carrier", "endpoint")
    return bounded_broadcast(dim, MAX_CARRIER_ROWS)


def with_prefix_carrier(df: DataFrame, value_col: str, carriers: DataFrame) -> DataFrame:
    """Left-join the carrier whose prefix equals the first four characters."""
    dim = carriers_by_prefix(carriers).select(
        F.col("prefix").alias("_prefix"),
        F.col("carrier").alias("_carrier"),
        F.col("endpoint").alias("_endpoint"),
    )
    pre = F.when(F.length(value_col) >= 4, F.substring(value_col, 1, 4))
    return df.join(dim, pre == F.col("_prefix"), "left")


def feed_prefix_carriers(records: DataFrame, carriers: DataFrame) -> DataFrame:
    j = with_prefix_carrier(records, "value", carriers)
    agrees = F.coalesce(F.col("key") == F.col("_carrier"), F.lit(False))
    return j.select(
        *POSITION, "key", "value", F.col("_carrier").alias("prefix_carrier"), agrees.alias("key_agrees")
    )


def feed_quality(feed: DataFrame, routes=DEFAULT_ROUTES) -> DataFrame:
    """Per published key: records, copies, routed, valid, well-formed, nulls.

    One pass: raw rows are first reduced to one row per position with its
    delivery count (partial aggregation), then counted per key.  The
    distinct count of valid values is a separate partial aggregation per
    (key, value), so a hot key never gathers its values in one task.
    """
    per_pos = feed.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.first("key").alias("key"),
        F.first("value").alias("value"),
    )
    flagged = per_pos.select(
        "key", "value", "_deliveries",
        route(F.col("key"), routes).isNotNull().alias("_routed"),
        iso6346.is_valid(F.col("value")).alias("_valid"),
        iso6346.well_formed(F.col("value")).alias("_wf"),
    )
    counts = flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("_deliveries") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(F.col("_routed"), 1)).alias("routed"),
        F.count(F.when(F.col("_valid"), 1)).alias("valid"),
        F.count(F.when(F.col("_wf"), 1)).alias("well_formed"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count_distinct(F.when(F.col("_valid"), F.col("value"))).alias("distinct_valid"),
    )
    return counts.select(
        "key", "records", F.col("copies").cast("bigint").alias("copies"), "routed", "valid",
        "well_formed", "null_values", "distinct_valid",
    )


def top_published_containers(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most-published values per key, ties by value in byte order.

    The ``rank <= k`` filter over a row-number window lets Spark cut each
    key to its top k on every task before the shuffle (a partial window
    group limit), so a hot key sends at most k rows per task.
    """
    counted = (
        records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("key").orderBy(F.col("records").desc(), F.col("value").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("key", "rank", "value", "records")


def approx_distinct_containers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid values per key.

    ``rsd`` 0.01 keeps the estimate well inside 5%; the estimate is capped
    by the exact record count, which it can never truly exceed.
    """
    valid = records.where(F.col("key").isNotNull() & iso6346.is_valid(F.col("value")))
    agg = valid.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("value", rsd).alias("_approx"),
    )
    return agg.select(
        "key", "records", F.least(F.col("_approx"), F.col("records")).cast("double").alias("approx_containers")
    )


def tracking_urls(feed_values: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each distinct non-null value with its carrier, prefix and lookup URL."""
    values = feed_values.where(F.col("value").isNotNull()).select("value").distinct()
    j = with_prefix_carrier(values, "value", carriers).where(F.col("_carrier").isNotNull())
    return j.select(
        F.col("value").alias("container_number"),
        F.col("_carrier").alias("carrier"),
        F.col("_prefix").alias("prefix"),
        F.concat(F.col("_endpoint"), F.col("value")).alias("url"),
    )


def quarantine_reason(value: Column) -> Column:
    """Why a record cannot pass: missing, malformed or bad_check_digit; else null."""
    return (
        F.when(value.isNull() | (value == F.lit("")), F.lit("missing"))
        .when(~iso6346.well_formed(value), F.lit("malformed"))
        .when(~iso6346.is_valid(value), F.lit("bad_check_digit"))
    )


def recover_containers(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Container numbers of quarantined records whose value is only badly written.

    Full-width characters become ASCII, letters capitals, and white space and
    hyphens go; then a known prefix followed by seven digits is looked for
    anywhere.  The number counts when its check digit is right and no other
    number is found; nothing is guessed.
    """
    wide = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
    ascii_ = "".join(chr(c) for c in range(0x21, 0x7F))
    capitals = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    lower = "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.translate("value", wide + lower, ascii_.translate(capitals) + lower.upper()), " \t\r\n-", "")
    bad = records.select(*POSITION, "value", quarantine_reason(F.col("value")).alias("reason")).where(F.col("reason").isNotNull())
    # Numbers may overlap in the text, so every place is tried.
    found = F.array_distinct(F.regexp_extract_all(plain, F.lit(r"(?=([A-Z]{4}[0-9]{7}))"), 1))
    tried = bad.select(*POSITION, F.explode(found).alias("_number")).where(iso6346.is_valid(F.col("_number")))
    known = with_prefix_carrier(tried, "_number", carriers).where(F.col("_carrier").isNotNull())
    one = known.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_n"), F.first("_number").alias("container_number"), F.first("_carrier").alias("carrier")
    ).where(F.col("_n") == 1)
    return bad.join(one, POSITION, "left").select(*POSITION, "value", "reason", "container_number", "carrier")


def running_max_before(
    df: DataFrame, group_cols: list[str], order_col: str, value_col: str, buckets: int = 64
) -> DataFrame:
    """Add ``prior_max``: the largest ``value_col`` at a smaller ``order_col`` in the group.

    Rows are cut into ``buckets`` ranges of ``order_col``.  The maximum of
    every earlier range comes from a small per-(group, range) aggregate, and
    a window inside each (group, range) adds the rows before it in that
    range, so a group holding a third of all rows is still spread over many
    tasks.  ``order_col`` values must be unique within a group.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return df.withColumn("prior_max", F.lit(None).cast(df.schema[value_col].dataType))
    width = max(1, (bounds.hi - bounds.lo) // buckets + 1)
    b = df.withColumn("_b", F.expr(f"({order_col} - {bounds.lo}) div {width}"))
    per_bucket = b.groupBy(*group_cols, "_b").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group_cols, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*group_cols, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.max(value_col).over(inside))
    out = local.join(carried, [*group_cols, "_b"])
    return out.withColumn("prior_max", F.greatest("_carry", "_local")).drop("_b", "_carry", "_local")


def feed_lateness(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How late records are published relative to the feed order, per key.

    A record is late when an earlier offset of its feed partition already
    carries a later ``published_at``; its lateness is that gap in seconds.
    Per key (null keys form one row): records, late records, the largest
    lateness and an approximate 99th percentile of the late ones.  The
    largest lateness is the smallest event-time watermark delay under which
    the feed streams would drop none of these records.
    """
    prior = running_max_before(records, ["feed_partition"], "feed_offset", "published_at")
    gap = F.unix_micros("prior_max") - F.unix_micros("published_at")
    late = prior.select("key", F.when(gap > 0, gap / F.lit(1_000_000.0)).alias("_late"))
    return late.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_late").alias("late_records"),
        F.max("_late").alias("max_late_seconds"),
        F.percentile_approx("_late", 0.99, accuracy).alias("p99_late_seconds"),
    )
