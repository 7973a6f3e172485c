"""Prepares a folder's documents for training: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm import language, line_dedup, mixing, packing, simhash
from boxline.llm.queries import held_out
from boxline.util import cut_lineage, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that label the documents.

    Where no document is labelled, all that have letters are kept.  Null and
    empty texts go; rows that repeat are judged alike.
    """
    models = language.learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language.identify_languages(rows, models).filter("not language.rejected").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove multi-line passages that an earlier document already has.

    All rows stay, also those whose text is null, empty, or left without lines.
    """
    return line_dedup.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, or one of those without ids.

    Texts without words, null ones included, are near-duplicates of each other.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources' words stand at their target weights.

    Documents without a source are a source of their own.
    """
    return mixing.mix(docs, weights=(5, 2, 1), max_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 token ids; one row per piece of a document."""
    return packing.pack(docs, length=2048)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces.

    Columns that no stage knows pass through all but the last unchanged,
    whatever their names.  A folder without documents gives no pieces.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
