"""Jobs on container numbers: enumerate, generate, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.operators import containers as ct
from boxline.sources import sinks
from boxline.sources.tables import read_carriers
from boxline.util import default_feed, table_path


def container_candidates(
    spark: SparkSession, root: str, boundary: int = ct.DEFAULT_BOUNDARY, carriers: list[str] | None = None
) -> DataFrame:
    """Every candidate number per chosen carrier prefix, before any check."""
    dim = read_carriers(spark, table_path(root, "carriers"))
    return ct.container_candidates(dim, boundary, carriers)


def generate_containers(
    spark: SparkSession, root: str, boundary: int = ct.DEFAULT_BOUNDARY, carriers: list[str] | None = None
) -> DataFrame:
    """All numbers with a correct check digit below the boundary."""
    dim = read_carriers(spark, table_path(root, "carriers"))
    return ct.generate_containers(dim, boundary, carriers)


def publish_containers(
    spark: SparkSession,
    root: str,
    carrier: str = "cmacgm",
    boundary: int = ct.DEFAULT_BOUNDARY,
    target: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Generate one carrier's valid numbers and append them to the feed.

    The feed is named ``vendors`` unless ``target`` says otherwise: that topic,
    or the folder of that name under the checkpoint folder.  Each record is keyed by the carrier code.  The feed does not
    de-duplicate, so a rerun appends the same records again.  Returns the
    records written.
    """
    dim = read_carriers(spark, table_path(root, "carriers"))
    numbers = ct.generate_containers(dim, boundary, [carrier])
    records = numbers.select(F.lit(carrier).alias("key"), F.col("container_number").alias("value"))
    target = target or default_feed(spark, fmt)
    sinks.append_feed(records, target, fmt, options)
    return records
