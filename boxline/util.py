"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHIPPED = False


def ship_package() -> None:
    """Make Python workers able to run this package's pandas functions.

    Functions of the package are pickled by value, so executors need no
    installed copy and no extra file on their path.
    """
    global _SHIPPED
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    import boxline

    cloudpickle.register_pickle_by_value(boxline)
    _SHIPPED = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a
    fresh private folder; a cluster session without one is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="boxline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/boxline/{job}/{uuid.uuid4().hex}"


def default_feed(spark: SparkSession, fmt: str) -> str:
    """Where records of the feed ``vendors`` go: the topic, or one folder for all runs."""
    return "vendors" if fmt == "kafka" else f"{checkpoint_root(spark).rstrip('/')}/boxline/feeds/vendors"


def table_path(root: str, name: str) -> str:
    """Path of one table in a folder holding one Parquet file per table."""
    return os.path.join(root, f"{name}.parquet")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count is capped at ``max_rows + 1`` so checking a large input stays
    cheap.  Above the bound the plain DataFrame is returned and Spark picks a
    shuffle join (or a broadcast of its own at runtime, under AQE).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core before costly per-row work.

    A small input held in one file is a single task; this spreads it round
    robin over the cluster's default parallelism.  Large inputs already have
    more splits than cores and pass through unchanged (no shuffle).  A stream
    is always spread, since a micro-batch may be a single file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def spread_rows(df: DataFrame) -> DataFrame:
    """Like ``spread``, and also when a few partitions of a stored table hold most of its rows.

    A Parquet row group is read by one task, however many splits its file
    has.  How many rows each split yields is known from the files' footers.
    """
    spread_out = spread(df)
    if df.isStreaming or spread_out is not df:
        return spread_out
    rows = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count(F.lit(1)).alias("rows"))
    most, total, splits = rows.agg(F.max("rows"), F.sum("rows"), F.count(F.lit(1))).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, splits)) if most and most * cores > 2 * total else df


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder; read it back.

    Used where a costly intermediate (a payload decode, a replay) feeds
    several outputs: later stages read the table instead of recomputing
    it, with column pruning and filter pushdown, and a lost executor does
    not send the work back to the start.  (``Dataset.checkpoint`` would run
    the plan twice, once to count and once to write.)
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
