"""Typed request books on disk, in parts by side and range of markets.

A scan of one side or market reads only its parts.  A merge writes new versions
of the parts that hold posted keys and leaves all other files alone; nothing is
ever deleted or rewritten.  A version counts once it is listed among the
commits, which happens after all its files are written, so what a failed merge
left behind is never read and the merge can be repeated.  One merge at a time
may run on a book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxline.operators.requests import upsert
from boxline.sources.tables import BOOK
from boxline.util import cut_lineage

#: Markets whose numbers agree in all but this many low bits share a part.
MARKET_BITS = 6
PART = ["side", "markets"]


def _side(kind: Column) -> Column:
    return F.when(kind.isin("Supply", "Demand"), kind).otherwise("other")


def _markets(market: Column) -> Column:
    return F.shiftright(market, MARKET_BITS)


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"side": _side(F.col("type")), "markets": _markets(F.col("market"))})


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType(BOOK.fields[:]).add("side", "string").add("markets", "long").add("version", "long")
    return spark.read.schema(schema).parquet(f"{folder}/entries")


def _newest(spark: SparkSession, folder: str, entries: DataFrame) -> DataFrame:
    """The entries in the newest committed version of their part."""
    commits = spark.read.schema("version bigint").parquet(f"{folder}/commits")
    versions = entries.groupBy(*PART, "version").agg(F.lit(1).alias("_")).join(commits, "version", "left_semi")
    return entries.join(versions.groupBy(*PART).agg(F.max("version").alias("version")), [*PART, "version"], "left_semi")


def _write(book: DataFrame, folder: str, version: int) -> None:
    # Rebalancing splits the part of a busy market over several tasks and files.
    parts = _with_part(book).withColumn("version", F.lit(version).cast("bigint")).hint("rebalance", *PART)
    mode = "append" if version else "errorifexists"
    parts.write.mode(mode).partitionBy(*PART, "version").parquet(f"{folder}/entries")
    book.sparkSession.range(version, version + 1).toDF("version").coalesce(1).write.mode(mode).parquet(f"{folder}/commits")


def write_book(book: DataFrame, folder: str) -> None:
    """Write a complete book to a new folder."""
    _write(book.select(*BOOK.names), folder.rstrip("/"), 0)


def read_book(spark: SparkSession, folder: str, side: str | None = None, market: int | None = None) -> DataFrame:
    """A written book, or its entries of one type or market."""
    folder = folder.rstrip("/")
    entries = _entries(spark, folder)
    if side is not None:
        entries = entries.where((F.col("side") == _side(F.lit(side))) & (F.col("type") == F.lit(side)))
    if market is not None:
        entries = entries.where((F.col("markets") == F.lit(market >> MARKET_BITS)) & (F.col("market") == F.lit(market)))
    return _newest(spark, folder, entries).select(*BOOK.names)


def merge_posts(posts: DataFrame, folder: str) -> None:
    """Merge keyed posts into a written book, the last write per key replacing the whole entry."""
    spark, folder = posts.sparkSession, folder.rstrip("/")
    posts = cut_lineage(posts, "posts")
    entries = _entries(spark, folder)
    touched = _with_part(posts).select(*PART).distinct()
    stored = _newest(spark, folder, entries.join(touched, PART, "left_semi"))
    latest = entries.agg(F.max("version")).first()[0]
    _write(upsert(stored.select(*BOOK.names), posts), folder, (latest or 0) + 1)
