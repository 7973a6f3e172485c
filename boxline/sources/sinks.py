"""Writers for feeds and document collections.

Formats are parameters.  Parquet is the default everywhere; a Kafka topic or
a search index can be targeted by passing that connector's format name and
options, provided its package is on the cluster's class path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.responses import CARRIERS
from boxline.util import cut_lineage

FILE_FORMATS = ("parquet", "json", "orc", "text", "csv")
DOCUMENTS = "response_id bigint, container_number string, fetched_at timestamp, document string"


def append_feed(
    records: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append ``(key, value)`` records to a feed location.

    With ``fmt="kafka"``, ``target`` is the topic and ``options`` must name
    the brokers (``kafka.bootstrap.servers``).
    """
    out = records.select("key", "value")
    writer = out.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", target).save()
    else:
        writer.mode("append").format(fmt).save(target)


def collection(target: str, carrier: str) -> str:
    """Where the documents of one carrier are kept under ``target``."""
    return f"{target.rstrip('/')}/{carrier}/containers"


def append_documents(
    documents: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append tracking documents to the collection ``<carrier>/containers`` of their carrier.

    A collection is created when missing, also when there is nothing to
    store.  For file formats ``target`` is the folder above the collections;
    a search-index connector gets the collection's name as its index.  Documents
    are worked out once, into the checkpoint folder, and copied from there.
    """
    documents = cut_lineage(documents, "documents")
    for carrier in CARRIERS:
        own = documents.where(F.col("carrier") == F.lit(carrier)).drop("carrier")
        place = collection(target, carrier) if fmt in FILE_FORMATS else f"{carrier}/containers"
        own.write.options(**(options or {})).mode("append").format(fmt).save(place)


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """All documents stored under ``target`` as Parquet, with their carrier."""
    parts = [
        spark.read.schema(DOCUMENTS).option("recursiveFileLookup", "true").parquet(collection(target, c)).select(F.lit(c).alias("carrier"), "*")
        for c in CARRIERS
    ]
    return reduce(DataFrame.unionByName, parts)
