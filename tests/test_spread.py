"""Decoding is spread over the cores however a table's rows lie in its files."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from boxline.operators import requests as rq
from boxline.sources.tables import INVOCATIONS, read_invocations


def test_a_table_with_one_row_group_is_decoded_by_many_tasks(spark, tmp_path):
    """Its file has many splits, but only one of them yields rows."""
    n, now = 4000, dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(k, f"tx{k}", 7, "PostRequest", [f'{{"id":"{k}"}}'], "org", now) for k in range(n)]
    columns = dict(zip(INVOCATIONS.names, map(list, zip(*rows))))
    path = f"{tmp_path}/invocations.parquet"
    pq.write_table(pa.table(columns), path, row_group_size=n)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = read_invocations(spark, path)
        assert table.rdd.getNumPartitions() > 8
        tasks = rq.ingest(table).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sum(task["count"] for task in tasks) == n
    assert len(tasks) >= 8 and max(task["count"] for task in tasks) < n / 4
