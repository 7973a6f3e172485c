"""Declared schemas of the project's tables and readers that enforce them.

Each reader takes the path of a Parquet table (file or folder) and returns a
DataFrame with exactly the declared columns.  Reading checks the files'
schema against the declaration first (footers only, no data scan), so a
file with a missing column or a changed type fails loudly instead of
turning into silent nulls.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARRIERS = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("prefix_pos", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

TRACKING_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("container_number", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Which feed record caused each lookup; the position is null when none did.
FEED_LOOKUPS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

OPEN_BOOK = T.StructType(
    [
        T.StructField("market", T.LongType()),
        T.StructField("state_key", T.StringType()),
        T.StructField("state_value", T.StringType()),
        T.StructField("block_num", T.LongType()),
    ]
)

INVOCATIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("market", T.LongType()),
        T.StructField("fn", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("submitter", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# The typed book: one row per (market, type, id).
BOOK = T.StructType(
    [
        T.StructField("market", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("from_date", T.LongType()),
        T.StructField("to_date", T.LongType()),
        T.StructField("teu", T.LongType()),
        T.StructField("constraints", T.StringType()),
        T.StructField("last_seq", T.LongType()),
    ]
)


#: Files whose footers are read at the same time.
FOOTER_READERS = 32


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _problems(found: T.StructType, want: T.StructType, extra_ok: bool) -> list[str]:
    have = dict(_shape(found))
    problems = []
    for name, kind in _shape(want):
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != kind:
            problems.append(f"column {name} is {have[name]}, expected {kind}")
    if not extra_ok:
        problems += [f"unexpected column {n}" for n in have if n not in want.names]
    return problems


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, extra_ok: bool = False
) -> DataFrame:
    """Read a Parquet table, failing when any of its files differs from ``schema``.

    Only footers are read for the check, many at a time.  ``extra_ok`` allows
    additional columns in the files (they are not read).
    """
    table = spark.read.schema(schema).parquet(path)
    with ThreadPoolExecutor(FOOTER_READERS) as readers:
        found = readers.map(lambda file: (file, spark.read.parquet(file).schema), table.inputFiles())
        for file, own in found:
            if problems := _problems(own, schema, extra_ok):
                raise SchemaMismatch(f"{file}: " + "; ".join(problems))
    return table


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CARRIERS)


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, FEED)


def read_tracking_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, TRACKING_RESPONSES)


def read_feed_lookups(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, FEED_LOOKUPS)


def read_open_book(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, OPEN_BOOK)


def read_invocations(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, INVOCATIONS)
