"""Books in parts: scans read only theirs, merges write only theirs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from boxline.operators.requests import upsert
from boxline.sources import books
from boxline.sources.tables import BOOK

KINDS = ["Supply", "Demand", "demand", ""]


def entry(market, kind, id_, teu, seq=None):
    return market, kind, id_, "v", 1, 2, teu, "", seq


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.fixture
def book(spark, tmp_path):
    rows = [entry(market, kind, f"e{i}", i) for market in (-1, 0, 63, 64, 2**62) for kind in KINDS for i in range(3)]
    df = spark.createDataFrame(rows, BOOK)
    books.write_book(df, str(tmp_path / "book"))
    return df, str(tmp_path / "book")


def test_scans_read_only_their_parts(spark, book, capsys):
    df, folder = book
    assert sorted(books.read_book(spark, folder).collect()) == sorted(df.collect())
    for kind in KINDS:
        for market in (None, -1, 63):
            got = books.read_book(spark, folder, kind, market).collect()
            assert sorted(got) == sorted(df.where((F.col("type") == kind) & (F.lit(market is None) | (F.col("market") == F.lit(market)))).collect())
    books.read_book(spark, folder, "Supply", 63).explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    assert filters and all("Supply" in line and "markets" in line for line in filters if "side" in line)
    with pytest.raises(AnalysisException):
        books.write_book(df, folder)


def test_merge_writes_only_parts_with_posts(spark, book):
    df, folder = book
    before = files(folder)
    rows = [entry(63, "Supply", "e1", 50, 7), entry(63, "Supply", "e1", 60, 8), entry(1000, "Demand", "new", 1, 9)]
    posts = spark.createDataFrame(rows, BOOK).withColumnRenamed("last_seq", "seq")
    # A merge that failed before its commit leaves a version that nobody reads.
    books._with_part(df.limit(1)).withColumn("version", F.lit(1)).write.mode("append").partitionBy(*books.PART, "version").parquet(f"{folder}/entries")
    assert sorted(books.read_book(spark, folder).collect()) == sorted(df.collect())
    between = files(folder)
    books.merge_posts(posts, folder)
    want = upsert(df, posts).collect()
    assert sorted(books.read_book(spark, folder).collect(), key=str) == sorted(want, key=str)
    assert before < between < files(folder)
    written = {os.path.relpath(f, folder).rsplit("/", 1)[0] for f in files(folder) - between}
    assert written == {"commits", "entries/side=Supply/markets=0/version=2", "entries/side=Demand/markets=15/version=2"}
    books.merge_posts(posts.limit(0), folder)
    assert sorted(books.read_book(spark, folder).collect(), key=str) == sorted(want, key=str)
