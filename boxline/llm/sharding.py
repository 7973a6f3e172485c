"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.util import cut_lineage

#: Bytes of a shard that each document takes beside its text.
OVERHEAD = 8


def _ranked(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``rank``, the rows before this one in its group, and ``group_size``.

    One distributed sort lays the rows out in ranges.  A row's rank is its
    place in its range plus the group's rows in earlier ranges, so that no task
    handles a whole group and only one count per group and range is summed up.
    """
    placed = cut_lineage(rows.orderBy(*groups, *order).withColumn("at", F.monotonically_increasing_id()), "sharding")
    placed = placed.withColumn("range", F.shiftright("at", 33))
    counts = placed.groupBy(*groups, "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    group = Window.partitionBy(*(groups or [F.lit(0)]))
    before = F.sum("n").over(group.orderBy("range")) - F.col("n")
    counts = counts.select(
        *[F.col(g).alias(f"own_{g}") for g in groups], F.col("range").alias("own_range"), "first", before.alias("before"), F.sum("n").over(group).alias("group_size")
    )
    same = F.col("range") == F.col("own_range")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"own_{g}"))
    return placed.join(counts, same).select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "group_size")


def _row_key(docs: DataFrame) -> Column:
    """Equal for equal rows: 128 bits, so that different rows do not share it by chance."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return F.struct(F.xxhash64(*columns).alias("low"), F.xxhash64(F.lit(1), *columns).alias("high"))


def shard_plan(
    docs: DataFrame, shards: int = 24, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Deal documents into shards whose row counts are at most one apart and whose sources are mixed alike.

    Documents are shuffled within their source by a seeded hash and spread
    evenly over the interval from 0 to 1 by their rank there.  In the order of
    these fractions every stretch holds the sources in their overall
    proportions; it is cut into ``shards`` runs of equal length.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (bytes
    of the text in UTF-8 and ``OVERHEAD``), ``text_crc32``, ``row_key``, ``shard``
    and ``slot``, the place in the shard, without gaps from 0.  A null text is an
    empty one; documents without a source are a source of their own.  Rows
    repeated in the input get a slot each.  With fewer rows than shards some
    shards stay empty.  Texts are read once and never moved.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        (F.length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        _row_key(docs).alias("row_key"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("shuffled"),
        # Tells repeated rows apart, so that the sort can spread them.
        F.monotonically_increasing_id().alias("copy"),
    )
    ranked = _ranked(cut_lineage(rows, "sharding"), ["source"], ["shuffled", "row_key", "copy"])
    # Each source starts at an offset of its own; else all small sources would crowd in the same places.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("source")), 11) / F.lit(float(1 << 53))
    spread = ranked.withColumn("fraction", (F.col("rank") + offset) / F.col("group_size")).drop("rank", "group_size")
    dealt = _ranked(spread, [], ["fraction", "source", "shuffled", "row_key", "copy"])
    shard = F.expr(f"rank * {shards} div group_size")
    first = F.expr(f"(shard * group_size + {shards - 1}) div {shards}")
    return (
        dealt.withColumn("shard", shard)
        .withColumn("slot", F.col("rank") - first)
        .select("doc_id", "source", "size", "text_crc32", "row_key", F.col("shard").cast("int").alias("shard"), "slot")
    )


def write_shards(docs: DataFrame, folder: str, **options) -> None:
    """Write all rows and columns of ``docs`` as Parquet under ``folder/shard=K``, each shard in the order of its slots.

    ``options`` are those of ``shard_plan``.  A large shard is written by
    several tasks, whose files follow each other in the order of their names.
    Where the documents have a column ``shard``, the folders are named ``shard_=K``.
    """
    plan = cut_lineage(shard_plan(docs, **options).select("row_key", F.col("shard").alias("dealt"), "slot"), "sharding")
    rows = docs.select(_row_key(docs).alias("own_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    if not plan.groupBy("row_key").count().filter("count > 1").isEmpty():
        rows = rows.dropDuplicates(["own_key"])
    name = "shard"
    while name in map(str.lower, docs.columns):
        name += "_"
    placed = plan.join(rows, F.col("row_key") == F.col("own_key")).repartitionByRange("dealt", "slot")
    ordered = placed.sortWithinPartitions("dealt", "slot").select("doc.*", F.col("dealt").alias(name))
    ordered.write.partitionBy(name).parquet(folder)
