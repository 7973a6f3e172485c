"""Capacity requests: ingest the invocation log, key requests, decode the book.

The ledger keeps a book of supply and demand requests under the key
``(type, id)`` within a market.  Invocations arrive as a function name plus
string arguments; a ``PostRequest`` with exactly one decodable JSON payload
becomes a typed request.  These operators turn the raw log and the stored
book into typed DataFrames and report on them; matching lives in
``boxline.operators.matching`` and the ordered replay in
``boxline.operators.allocation``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.payload import decode_payload, encode_request
from boxline.util import ship_package, spread_rows

REQUEST_FIELDS = ["type", "id", "vendor", "from_date", "to_date", "teu", "constraints"]
BOOK_KEY = ["market", "type", "id"]
# Characters the ledger cannot store in a key part: U+0000 and U+10FFFF.
FORBIDDEN_KEY_CHARS = ("\u0000", "\U0010ffff")

UNKNOWN_METHOD = "unknown_method"
WRONG_ARGUMENT_COUNT = "wrong_argument_count"
MALFORMED_PAYLOAD = "malformed_payload"
INVALID_KEY = "invalid_key"


def searched_side(type_col: Column) -> Column:
    """The book side a request searches: Supply for exactly 'Demand', else Demand."""
    return F.when(type_col == F.lit("Demand"), F.lit("Supply")).otherwise(F.lit("Demand"))


def ingest(invocations: DataFrame) -> DataFrame:
    """Typed requests with ``reject_reason``; keeps every invocation column.

    Checks run in order: the method must be exactly ``PostRequest``, there
    must be exactly one argument, and the payload must decode.  Rejected
    rows carry null request fields.
    """
    ship_package()
    is_post = F.col("fn").eqNullSafe(F.lit("PostRequest"))
    one_arg = F.col("args").isNotNull() & (F.size("args") == 1)
    payload = F.when(is_post & one_arg, F.element_at("args", 1))
    df = spread_rows(invocations).withColumn("_d", decode_payload(payload))
    reason = (
        F.when(~is_post, F.lit(UNKNOWN_METHOD))
        .when(~one_arg, F.lit(WRONG_ARGUMENT_COUNT))
        .when(~F.col("_d.ok"), F.lit(MALFORMED_PAYLOAD))
    )
    accepted = is_post & one_arg & F.col("_d.ok")
    fields = [F.when(accepted, F.col(f"_d.{f}")).alias(f) for f in REQUEST_FIELDS]
    return df.select(*invocations.columns, reason.alias("reject_reason"), *fields)


def ingest_requests(invocations: DataFrame) -> DataFrame:
    """One row per invocation in the published column order."""
    return ingest(invocations).select(
        "seq", "tx_id", "market", "type", "id", "vendor", "from_date", "to_date",
        "teu", "constraints", "reject_reason",
    )


def _has_forbidden(col: Column) -> Column:
    cond = F.lit(False)
    for ch in FORBIDDEN_KEY_CHARS:
        cond = cond | F.contains(col, F.lit(ch))
    return cond


def key(ingested: DataFrame) -> DataFrame:
    """Accepted requests with their book key.

    An id that is exactly empty becomes the transaction id.  Keys holding a
    character the ledger cannot store are rejected as ``invalid_key``.
    ``posted_id_empty`` records that the id was filled in.
    """
    acc = ingested.where(F.col("reject_reason").isNull())
    empty = F.col("id") == F.lit("")
    id_ = F.when(empty, F.col("tx_id")).otherwise(F.col("id"))
    bad = _has_forbidden(F.col("type")) | _has_forbidden(id_)
    others = [c for c in ingested.columns if c not in ("id", "reject_reason")]
    return acc.select(
        *others, id_.alias("id"), F.when(bad, F.lit(INVALID_KEY)).alias("reject_reason"),
        empty.alias("posted_id_empty"),
    )


def key_requests(ingested: DataFrame) -> DataFrame:
    return key(ingested).select(
        "seq", "market", "type", "id", "vendor", "from_date", "to_date", "teu",
        "constraints", "reject_reason",
    )


def keyed_posts(invocations: DataFrame) -> DataFrame:
    """Requests that the ledger stores: accepted and with a storable key."""
    return key(ingest(invocations)).where(F.col("reject_reason").isNull())


def statuses(invocations: DataFrame) -> DataFrame:
    """Every invocation with its keyed request fields and final reject reason.

    One projection over the decoded log: the key checks apply to the rows
    ingest accepted, and the first failing check gives the reason.
    """
    ing = ingest(invocations)
    accepted = F.col("reject_reason").isNull()
    empty = accepted & (F.col("id") == F.lit(""))
    id_ = F.when(empty, F.col("tx_id")).otherwise(F.col("id"))
    bad = accepted & (_has_forbidden(F.col("type")) | _has_forbidden(id_))
    reason = F.coalesce(F.col("reject_reason"), F.when(bad, F.lit(INVALID_KEY)))
    others = [c for c in ing.columns if c not in ("id", "reject_reason")]
    return ing.select(*others, id_.alias("id"), reason.alias("reject_reason"), empty.alias("posted_id_empty"))


def decode_book(open_book: DataFrame) -> DataFrame:
    """Typed book entries, with ``key_ok`` when the storage key matches the value."""
    ship_package()
    df = spread_rows(open_book).withColumn("_d", decode_payload(F.col("state_value")))
    ok = F.col("_d.ok")
    expected_key = F.concat(
        F.lit("\u0000"), F.col("_d.type"), F.lit("\u0000"), F.col("_d.id"), F.lit("\u0000")
    )
    key_ok = F.coalesce(ok & (F.col("state_key") == expected_key), F.lit(False))
    return df.select(
        "market",
        *[F.when(ok, F.col(f"_d.{f}")).alias(f) for f in REQUEST_FIELDS],
        "block_num",
        key_ok.alias("key_ok"),
    )


def stored_book(decoded: DataFrame) -> DataFrame:
    """The entries a market's book holds: decoded rows whose key agrees."""
    return decoded.where(F.col("key_ok")).select(
        "market", "type", "id", "vendor", "from_date", "to_date", "teu", "constraints",
        F.lit(None).cast("bigint").alias("last_seq"),
    )


def scan_book_side(decoded: DataFrame, side: str = "Supply", market: int | None = None) -> DataFrame:
    out = decoded.where(F.col("type") == F.lit(side))
    if market is not None:
        out = out.where(F.col("market") == F.lit(market))
    return out.select(
        "market", "type", "id", "vendor", "from_date", "to_date", "teu", "constraints", "block_num"
    )


def export_requests(decoded: DataFrame) -> DataFrame:
    """Each entry as the ledger stores it: compact JSON in fixed member order."""
    json = encode_request(
        F.col("id"), F.col("type"), F.col("vendor"), F.col("from_date"),
        F.col("to_date"), F.col("teu"), F.col("constraints"),
    )
    return decoded.select("market", "type", "id", F.when(F.col("id").isNotNull(), json).alias("json"))


def upsert(book: DataFrame, posts: DataFrame) -> DataFrame:
    """Last write per key wins; untouched entries keep their stored values.

    ``book`` has the book columns (``last_seq`` may be null); ``posts`` are
    keyed requests.  One shuffle on the key with partial aggregation, so a
    key posted many times does not overload a task.
    """
    fields = ["vendor", "from_date", "to_date", "teu", "constraints"]
    stored = book.select(
        *BOOK_KEY, *fields, "last_seq",
        F.struct(F.lit(0).alias("p"), F.coalesce("last_seq", F.lit(-(2**63))).alias("s")).alias("_o"),
    )
    new = posts.select(
        *BOOK_KEY, *fields, F.col("seq").alias("last_seq"),
        F.struct(F.lit(1).alias("p"), F.col("seq").alias("s")).alias("_o"),
    )
    both = stored.unionByName(new)
    win = F.max_by(F.struct(*fields, "last_seq"), F.col("_o")).alias("w")
    return both.groupBy(*BOOK_KEY).agg(win).select(*BOOK_KEY, *[F.col(f"w.{f}").alias(f) for f in fields], "w.last_seq")


def request_anomalies(keyed: DataFrame) -> DataFrame:
    ok = keyed.where(F.col("reject_reason").isNull())
    flags = {
        "inverted": F.col("from_date") > F.col("to_date"),
        "zero_teu": F.col("teu") == 0,
        "unsearched_type": ~F.col("type").isin("Demand", "Supply"),
        "empty_id": F.col("posted_id_empty"),
        "blank_vendor": F.col("vendor").rlike(r"^\s*\z"),
    }
    out = ok.select("seq", "market", "type", "id", *[v.alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.where(any_flag)


def reject_report(status_rows: DataFrame) -> DataFrame:
    rej = status_rows.where(F.col("reject_reason").isNotNull())
    return rej.groupBy("submitter", "reject_reason").agg(
        F.count(F.lit(1)).alias("invocations"),
        F.countDistinct("market").alias("markets"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def repost_history(posts: DataFrame, decoded: DataFrame) -> DataFrame:
    agg = (
        posts.groupBy(*BOOK_KEY)
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.countDistinct("teu").alias("distinct_teu"),
        )
        .where(F.col("posts") >= 2)
    )
    stored = decoded.where(F.col("key_ok")).select(*BOOK_KEY).distinct().withColumn("_in", F.lit(True))
    out = agg.join(stored, BOOK_KEY, "left")
    return out.select(
        *BOOK_KEY, "posts", "first_seq", "last_seq", "distinct_teu",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_open_book"),
    )


def book_side_totals(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("market", "type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("teu").alias("total_teu"),
        F.count(F.when(F.col("teu") == 0, 1)).alias("zero_teu"),
        F.count(F.when(F.col("from_date") > F.col("to_date"), 1)).alias("inverted"),
        F.min("from_date").alias("min_from"),
        F.max("to_date").alias("max_to"),
    )


def approx_teu_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of requested TEU per market and side.

    ``percentile_approx`` returns values that occur in the data, within
    ``1/accuracy`` of the group size in rank, and aggregates partially on
    each task, so a hot market costs no more than any other.
    """
    sides = posts.where(F.col("type").isin("Demand", "Supply"))
    q = F.percentile_approx("teu", [0.5, 0.9], accuracy)
    return sides.groupBy("market", F.col("type").alias("side")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q")
    ).select(
        "market", "side", "requests",
        F.col("_q")[0].cast("bigint").alias("median_teu"),
        F.col("_q")[1].cast("bigint").alias("p90_teu"),
    )


def rank_in_groups(df: DataFrame, group_cols: list[str], order_col: str, buckets: int = 64) -> DataFrame:
    """Add ``rank0`` (rows before this one in its group) and ``group_first``.

    ``order_col`` must be unique.  Rows are cut into ``buckets`` ranges of
    ``order_col``; ranks are computed per (group, range) and offset by the
    counts of earlier ranges, so even a group holding a third of all rows is
    ranked by many tasks instead of one.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return df.withColumn("rank0", F.lit(None).cast("bigint")).withColumn(
            "group_first", F.lit(None).cast(df.schema[order_col].dataType)
        )
    width = max(1, (bounds.hi - bounds.lo) // buckets + 1)
    b = df.withColumn("_b", F.expr(f"({order_col} - {bounds.lo}) div {width}"))
    counts = b.groupBy(*group_cols, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_b")
    counts = counts.select(
        *group_cols, "_b",
        (F.sum("_n").over(w) - F.col("_n")).alias("_offset"),
        F.min("_first").over(Window.partitionBy(*group_cols)).alias("group_first"),
    )
    local = Window.partitionBy(*group_cols, "_b").orderBy(order_col)
    ranked = b.withColumn("_local", F.row_number().over(local) - 1)
    out = ranked.join(counts, [*group_cols, "_b"])
    return out.withColumn("rank0", F.col("_offset") + F.col("_local")).drop("_b", "_local", "_offset")


def resent_payloads(invocations: DataFrame) -> DataFrame:
    posts = invocations.where(
        F.col("fn").eqNullSafe(F.lit("PostRequest")) & F.col("args").isNotNull() & (F.size("args") == 1)
    ).select("seq", "market", F.element_at("args", 1).alias("payload"))
    posts = posts.where(F.col("payload").isNotNull())
    ranked = rank_in_groups(posts, ["market", "payload"], "seq")
    return ranked.where(F.col("rank0") >= 1).select(
        "seq", "market", F.col("group_first").alias("original_seq"), F.col("rank0").alias("copies_before")
    )
